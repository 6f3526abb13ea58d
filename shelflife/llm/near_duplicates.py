"""Near-duplicate texts by SimHash, linked through a grid over per-segment bit counts.

A fingerprint's 64 bits are cut into two-bit segments. The Manhattan distance
between two fingerprints' segment counts never exceeds the number of bits in
which they differ, so it can rule pairs out before the exact comparison. Only
pairs that share a grid cell are compared at all: the segments are dealt into
blocks, four more than the bits allowed to differ, so two fingerprints within
that distance are equal in at least four blocks. Each choice of four blocks is
one coordinate plane, and a cell holds the fingerprints that are equal there, in
their counts and in the bits behind them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.components import connected_components

HASH_SEED = 42
AGREEING_BLOCKS = 4
_CHUNK = 1 << 16  # shingles hashed at a time, which bounds memory for very long texts
_LOW_BITS = 0x5555555555555555


def simhash(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint: the bits set in over half the hashes of the text's word shingles.

    Words are separated by ASCII white space and A-Z is lower-cased. A text of
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - size + 1], ends[size - 1:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at: at + _CHUNK].tolist(), ends[at: at + _CHUNK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed long column."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of_texts(text)


def segment_counts(bits: Column) -> Column:
    """Each two-bit segment's count of set bits in unary (00, 01, 11), so that differing bits add up to the distance."""
    low, high = bits.bitwiseAND(_LOW_BITS), F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most max_bits bits, each pair once."""
    if not 0 < max_bits <= 28:
        raise ValueError("max_bits must be from 1 to 28, as every block needs a segment")
    blocks = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(32), max_bits + AGREEING_BLOCKS)]
    choices = [(n, _signed(sum(blocks[i] for i in chosen)), sum(1 << i for i in chosen), (2 << chosen[-1]) - 1)
               for n, chosen in enumerate(combinations(range(len(blocks)), AGREEING_BLOCKS))]
    choice = F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.lit(mask).cast("long").alias("mask"), F.lit(chosen).alias("chosen"),
                 F.lit(upto).alias("upto")) for n, mask, chosen, upto in choices]))
    cells = (fingerprints.select("fingerprint", choice.alias("c"))
             .select("fingerprint", F.xxhash64("c.n", F.col("fingerprint").bitwiseAND(F.col("c.mask"))).alias("cell"),
                     "c.chosen", "c.upto"))
    a, b = cells.alias("a"), cells.alias("b")
    apart = segment_counts(F.col("a.fingerprint")).bitwiseXOR(segment_counts(F.col("b.fingerprint")))
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    agree = sum((F.when(differing.bitwiseAND(F.lit(_signed(m)).cast("long")) == 0, 1 << i).otherwise(0)
                 for i, m in enumerate(blocks)), F.lit(0))
    return a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (F.bit_count(apart) <= max_bits)
                  & (F.bit_count(differing) <= max_bits)
                  # of the cells a pair shares, only that of its first four agreeing blocks reports it
                  & (agree.bitwiseAND(F.col("a.upto")) == F.col("a.chosen"))
                  ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and group: (id_col, fingerprint, component_id).

    Two documents are linked when their fingerprints differ in at most
    max_bits bits; a group holds all that can be reached over links and is
    named by its smallest id. Equal fingerprints are compared once, however
    many documents have them. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Repeated rows are returned repeated.
    Rows without an id take part, but name a group only if none of it has an
    id (component_id is then null). Other columns are ignored.
    """
    marked = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")
                         ).checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("n")).checkpoint()
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits), "a", "b").checkpoint()
    rooted = firsts.join(roots, firsts.fingerprint == roots.node, "left").select(
        "fingerprint", "first", "n", F.coalesce("root", "fingerprint").alias("root"), F.col("root").isNotNull().alias("linked"))
    names = rooted.where("linked").groupBy("root").agg(F.min("first").alias("name"))
    # a fingerprint of one document without links needs no lookup: it is its own group
    shared = (rooted.where("linked or n > 1").join(names, "root", "left")
              .select("fingerprint", F.when(F.col("linked"), F.col("name")).otherwise(F.col("first")).alias("name"),
                      F.lit(True).alias("found")))
    return marked.join(shared, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("found"), F.col("name")).otherwise(F.col("id")).alias("component_id"))
