"""Token files and packing: exact round trips and bounds."""

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelflife.llm.packing import best_fit, pack_documents, pack_group
from shelflife.llm.subwords import encoder, tokenizer_file
from shelflife.llm.token_files import WaveletMatrix, document_tokens, token_occurrences, write_token_files

TEXTS = ["Plain words, and more words.", "line\nbreaks \n odd  spaces\t", " lead", "", None, "é è ß ñ 日本語", "don't 12 345", "w " * 30_000, "Plain words, and more words.",
         "<|endoftext|> starts, splits<|endoftext|>words and ends <|endoftext|>"]


@given(st.lists(st.integers(0, 70_000), max_size=300))
@settings(max_examples=60, deadline=None)
def test_wavelet_matrix_restores_counts_and_finds(ids):
    built = WaveletMatrix.build(np.array(ids, np.uint32))
    matrix = WaveletMatrix(built.size, built.zeros, built.planes())
    assert matrix.decode().tolist() == ids
    assert [matrix.access(i) for i in range(len(ids))] == ids
    for token in {*ids[:5], 3, 70_001}:
        assert matrix.positions(token).tolist() == [i for i, x in enumerate(ids) if x == token]
        assert matrix.count(token) == ids.count(token)


@cache
def encoders(special_as_text):
    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    plain = Tokenizer.from_str(definition)
    if special_as_text:  # the library's default is to give such tokens their own ids
        plain.encode_special_tokens = True
    return encoder(definition, special_as_text), plain


@pytest.mark.parametrize("special_as_text", [False, True])
@given(st.lists(st.one_of(st.sampled_from(["<|endoftext|>", " <|endoftext|>", "a<|endoftext|>b ", "<|endoftext|>,", "\n"]),
                          st.text(alphabet=st.sampled_from("ab .,\n\t'sZé1   \x1c<|>"), max_size=9)), max_size=9))
@settings(max_examples=300, deadline=None)
def test_cached_words_give_the_tokenizers_ids(special_as_text, parts):
    tested, plain = encoders(special_as_text)
    text = "".join(parts)
    assert np.frombuffer(tested.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_files_restore_every_document_in_order(spark, tmp_path):
    rows = [(i * 5 % 11, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    write_token_files(docs, str(tmp_path / "files"), tokenizer_file(), 2, shard_documents=3)
    got = document_tokens(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(tokenizer_file()), 0
    for row, (doc, text, _) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.tokens, "<u4").tolist()) == (doc, start, len(ids), ids)
        start += len(ids)
    ends = token_occurrences(spark, str(tmp_path / "files"), 2).collect()
    assert {(r.doc_id, r.position) for r in ends} == {(r.doc_id, r.n_tokens - 1) for r in got}
    write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_file(), 2)
    assert document_tokens(spark, str(tmp_path / "none")).count() == 0


@given(st.lists(st.integers(1, 100), min_size=1, max_size=60))
@settings(max_examples=80, deadline=None)
def test_packing_holds_every_item_and_is_no_dearer_than_one_size(sizes):
    sizes, capacities = sorted(sizes, reverse=True), [20, 50, 100]
    cost, places, final = pack_group(sizes, capacities, 4)
    room = [0] * len(final)
    for size, (sequence, offset) in zip(sizes, places, strict=True):
        assert offset == room[sequence]
        room[sequence] += size
    assert all(c == min(x for x in capacities if x >= n) for c, n in zip(final, room, strict=True))
    assert cost <= best_fit(sizes, capacities, 100, 4)[0] and cost >= sum(sizes)


def test_documents_are_packed_whole(spark):
    rows = [(1, 250), (2, 30), (2, 30), (3, 0), (4, None), (None, 7), (5, 100)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long"), (20, 50, 100)).toPandas()
    assert got[got.doc_id == 1].sort_values("piece")[["start", "n_tokens"]].values.tolist() == [[0, 100], [100, 100], [200, 50]]
    assert got.n_tokens.sum() == sum(n or 0 for _, n in rows) and len(got) == len(rows) + 2
    assert got[got.n_tokens == 0].bin.isna().all() and (got.groupby("bin").n_tokens.sum() <= got.groupby("bin").capacity.first()).all()
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long"), ())


def test_an_id_on_most_rows_is_packed_in_many_groups(spark):
    rows = spark.range(6000).selectExpr("if(id % 3 = 0, id, 7) AS doc_id", "id % 50 + 1 AS n_tokens")
    got = pack_documents(rows, (20, 50, 100)).where("doc_id = 7")
    assert got.count() == 4000 + (7 % 3 == 0)
    assert got.selectExpr("bin >> 32 AS g").distinct().count() > 1


def test_each_sequence_opens_the_size_that_is_cheapest_for_it():
    # 90 and the ten fill a sequence of 100, the twelves nearly one of 50
    sizes, capacities = [90, 12, 12, 12, 12, 10], [50, 100, 1000]
    cost, places, final = best_fit(sizes, capacities, None, 1)
    assert final == [100, 50] and cost == 152 < best_fit(sizes, capacities, 1000, 1)[0]
    assert places == [(0, 0), (1, 0), (1, 12), (1, 24), (1, 36), (0, 90)]
