"""Spelling variants: words one edit apart, grouped under the form that is used most.

Comparing all words with each other is out of the question, so letters are
first hashed to a few symbols. If two words are one edit apart, so are their
reduced words, or these are equal. Each word is therefore looked up under its
own reduced word and everything one edit away from it, of which there are few as
the alphabet is small. Words that meet there are then compared as written.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
LETTERS = UPPER.lower() + "".join(map(chr, range(0xC0, 0x100)))
WORD = f"[{LETTERS[0]}-{LETTERS[25]}{LETTERS[26]}-{LETTERS[-1]}]+"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def common_words(docs: DataFrame, text_col: str, min_letters: int, min_count: int) -> DataFrame:
    """(word, n): the runs of Latin letters in all texts that are long and frequent enough, with their number."""
    words = docs.select(F.explode(F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(WORD), F.lit(0))).alias("word"))
    return (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def reduced(word: Column, symbols: int) -> Column:
    """The word in an alphabet of a few digits, each letter's by its hash."""
    return F.translate(word, LETTERS, "".join(str(crc32(letter.encode()) % symbols) for letter in LETTERS))


def one_edit_around(word: Column, symbols: int) -> Column:
    """Hashes of a reduced word and of every word one inserted, deleted or replaced symbol away from it, each once."""
    digits = [F.lit(str(d)) for d in range(symbols)]

    def at(i: Column) -> Column:
        before, here = F.substring(word, F.lit(1), i - 1), F.substring(word, i, F.lit(1))
        after = F.substring(word, i + 1, F.length(word))
        return F.array(F.xxhash64(F.concat(before, after)), *[F.xxhash64(F.concat(before, d, after)) for d in digits],
                       *[F.xxhash64(F.concat(before, d, here, after)) for d in digits])

    return F.array_distinct(F.concat(F.flatten(F.transform(F.sequence(F.lit(1), F.length(word)), at)),
                                     F.array(*[F.xxhash64(F.concat(word, d)) for d in digits])))


def neighbours(words: DataFrame, symbols: int) -> DataFrame:
    """(word, near, near_n): every two words (word, n) that are exactly one edit apart, in both directions."""
    short = reduced(F.col("word"), symbols)
    around = words.select("word", short.alias("short")).select("word", F.explode(one_edit_around(F.col("short"), symbols)).alias("key"))
    stored = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64(short).alias("key"))
    return around.join(stored, (around.key == stored.key) & (F.levenshtein("word", "near", 1) == 1)).drop("key")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's chain of forms ends.

    A step doubles how far every word has followed its chain. As a form is
    at least twice as frequent as its word, chains are short.
    """
    at = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = at.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                       F.col("further").isNotNull().alias("moved")).checkpoint()
        at = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return at


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3,
                      times: int = 2, symbols: int = 4) -> DataFrame:
    """One row per common word of all texts: (word, form, root, n, n_near, form_n).

    ``n`` counts the word's occurrences and ``n_near`` the other common words
    one edit away. ``form`` is the most frequent of these (of equals the first in
    code-point order), given that it occurs at least ``times`` as often as the
    word itself, and null otherwise. ``root`` is where following forms ends: the
    word itself if it has none. Null and empty texts have no words; repeated rows
    count again; an empty table gives no rows. Other columns are ignored.
    ``symbols`` (2 to 10) trades few lookups per word for few words per lookup.
    """
    if times < 2 or not 2 <= symbols <= 10:
        raise ValueError("times must be at least 2, so that forms never form a circle, and symbols from 2 to 10")
    words = common_words(docs, text_col, min_letters, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    found = neighbours(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.order") >= times * F.col("n")
    judged = words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.form")).alias("form"),
        F.when(leads, -F.col("best.order")).alias("form_n")).checkpoint()
    return (judged.join(_last_forms(judged.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
