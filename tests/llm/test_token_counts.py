"""Token counts against the tokenizer library itself."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelflife.llm.subwords import tokenizer_file
from shelflife.llm.token_counts import TokenCounter, merged_token_count


def definition():
    with open(tokenizer_file(), encoding="utf-8") as f:
        return f.read()


PLAIN, COUNTER = Tokenizer.from_file(tokenizer_file()), TokenCounter(definition())


def by_library(text):
    return len(PLAIN.encode(text or "", add_special_tokens=False).ids)


@given(st.lists(st.one_of(st.sampled_from(["<|endoftext|>", "don't ", " the", "  ", "\n\n", "aaaa", "12 345", "Straße", "\x1c", "\x85"]), st.text(max_size=8)), max_size=25))
@settings(max_examples=400, deadline=None)
def test_any_text_has_as_many_tokens_as_the_library_says(parts):
    text = "".join(parts)
    assert COUNTER.count([text]).tolist() == [by_library(text)]


def test_long_runs_without_a_space():
    rng = random.Random(5)
    texts = ["a" * 5001, "ab" * 2000, "aab" * 1500 + "b", "-" * 1023, "x" + "=" * 700, *[
        "".join(rng.choices(letters, k=4000)) for letters in ("ab", "aetn", "abcdefghijklmnopqrstuvwxyz", "Aé0-")]]
    assert COUNTER.count(texts).tolist() == [by_library(t) for t in texts]


def test_column_counts_whole_texts_and_defines_odd_ones(spark):
    texts = [None, "", "word " * 400_000, "same text", "same text", "<|endoftext|>"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    counted = rows.select("doc_id", merged_token_count(F.col("text"), tokenizer_file()).alias("n"))
    assert [r.n for r in counted.orderBy("doc_id").collect()] == [by_library(t) for t in texts]
    assert counted.limit(0).count() == 0
