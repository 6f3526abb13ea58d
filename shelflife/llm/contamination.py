"""Benchmark passages in documents, by winnowed fingerprints.

Of the word k-grams in each window of WINDOW_WORDS words only the one with the
smallest hash is kept as a fingerprint. Texts that share such a passage choose
the same fingerprint within it, so every shared passage is found. Where a
fingerprint is met, it is extended to every window that it stands for by
comparing the words themselves. A small benchmark is looked up where the documents
lie; a large one is joined to them by the passages whose fingerprints both sides have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_WORDS = 13
GRAM_WORDS = 6
INDEXED_BYTES = 1 << 22  # a benchmark of more text is joined instead of held by every worker
_FILTER_BITS = (1 << 20, 1 << 29)  # least and most bits of the filter of a large benchmark's fingerprints
_CHUNK_WORDS = 1 << 16
HITS = "n_words long, spans array<long>, items array<string>"

# ASCII letters are lower-cased; every other ASCII character but digits separates words.
_FOLD = bytes(c if c > 127 or chr(c).isdigit() or "a" <= chr(c) <= "z" else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least size of them; a worker keeps the longest so far."""
    if 0 not in _POWERS or len(_POWERS[0][0]) < size:
        size = max(1 << 16, 2 * size)
        _POWERS[0] = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]))
                           for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _POWERS[0]


class Words:
    """A text's words, joined by single spaces, with their byte positions."""

    def __init__(self, text: str | None):
        self.joined = b" ".join((text or "").encode("utf-8", "replace").translate(_FOLD).split())
        breaks = np.flatnonzero(np.frombuffer(self.joined, np.uint8) == 32)
        self.starts = np.concatenate([[0], breaks + 1]) if self.joined else np.zeros(0, np.int64)
        self.ends = np.concatenate([breaks, [len(self.joined)]]) if self.joined else np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, words: int) -> np.ndarray:
        """A hash of every run of so many words; empty if there are fewer."""
        if len(self) < words:
            return np.zeros(0, np.uint64)
        runs = []
        for at in range(0, len(self) - words + 1, _CHUNK_WORDS):  # bounds memory for very long texts
            starts = self.starts[at: at + _CHUNK_WORDS][: len(self) - words + 1 - at]
            ends = self.ends[at + words - 1: at + words - 1 + len(starts)]
            part = np.frombuffer(self.joined, np.uint8, ends[-1] - starts[0], starts[0]).astype(np.uint64) + np.uint64(1)
            up, down = _powers(len(part) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * down[: len(part)], dtype=np.uint64)])
            i, j = starts - starts[0], ends - starts[0]
            mixed = (sums[j] - sums[i]) * up[i]
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            runs.append(mixed ^ (mixed >> np.uint64(29)))
        return np.concatenate(runs)

    def fingerprints(self, window_words: int, gram_words: int) -> np.ndarray:
        """The smallest gram hash of every window of so many words; neighbouring windows mostly share it."""
        least, span, left = self.hashes(gram_words), 1, window_words - gram_words + 1
        while span < left:
            step = min(span, left - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        return least

    def run(self, start: int, words: int) -> bytes:
        return self.joined[self.starts[start]: self.ends[start + words - 1]]


@dataclass
class _Index:
    """A small benchmark: fingerprints of the long ones, and every item's windows."""

    marks: np.ndarray                 # sorted fingerprints of items of at least a window
    short: dict[int, np.ndarray]      # by number of words: sorted hashes of shorter items
    windows: dict[bytes, list[int]]   # a window's words: the items that have it
    items: list[str | None]


def _index(rows: list, window_words: int, gram_words: int) -> _Index:
    marks, short, windows, items = [], {}, {}, []
    for item, text in rows:
        words = Words(text)
        size = min(window_words, len(words))
        if not size:
            continue
        items.append(item)
        if size == window_words:
            marks.append(np.unique(words.fingerprints(window_words, gram_words)))
        else:
            short.setdefault(size, []).append(words.hashes(size))
        for run in {words.run(i, size) for i in range(len(words) - size + 1)}:
            windows.setdefault(run, []).append(len(items) - 1)
    return _Index(np.unique(np.concatenate([np.zeros(0, np.uint64), *marks])),
                  {n: np.unique(np.concatenate(parts)) for n, parts in short.items()}, windows, items)


def _known(hashes: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Positions of the hashes that the sorted index holds."""
    if not len(index) or not len(hashes):
        return np.zeros(0, np.int64)
    return np.flatnonzero(index[np.minimum(np.searchsorted(index, hashes), len(index) - 1)] == hashes)


def _hits(text: str | None, index: _Index, window_words: int, gram_words: int) -> tuple[int, list[int], list[str]]:
    """Number of words; spans of hit words as start, end, start, end ...; ids of the items whose windows occur."""
    words = Words(text)
    found: set[int] = set()
    hit: list[tuple[int, int]] = []

    def check(start: int, size: int) -> None:
        items = index.windows.get(words.run(start, size))
        if items is not None:
            found.update(items)
            hit.append((start, start + size))

    marks = words.fingerprints(window_words, gram_words)
    if len(marks):
        firsts = np.concatenate([[0], np.flatnonzero(marks[1:] != marks[:-1]) + 1, [len(marks)]])
        for n in _known(marks[firsts[:-1]], index.marks).tolist():
            for start in range(firsts[n], firsts[n + 1]):
                check(start, window_words)
    for size, known in index.short.items():
        for start in _known(words.hashes(size), known).tolist():
            check(start, size)
    spans: list[int] = []
    for start, end in sorted(hit):
        if spans and start <= spans[-1]:
            spans[-1] = max(spans[-1], end)
        else:
            spans += [start, end]
    return len(words), spans, sorted({index.items[i] for i in found} - {None})


def _covered(spans: Column) -> Column:
    """How many words lie in spans (start, end, start, end ...) that may overlap."""
    zero = F.lit(0).cast("long")
    pairs = F.array_sort(F.transform(F.sequence(F.lit(0), F.greatest(F.size(spans) - 2, F.lit(0)), F.lit(2)),
                                     lambda i: F.struct(F.get(spans, i).alias("start"), F.get(spans, i + 1).alias("end"))))
    return F.aggregate(
        pairs, F.struct(zero.alias("words"), zero.alias("upto")),
        lambda so_far, span: F.struct(
            (so_far["words"] + F.greatest(zero, span["end"] - F.greatest(span["start"], so_far["upto"]))).alias("words"),
            F.greatest(so_far["upto"], span["end"]).alias("upto")),
        lambda so_far: so_far["words"])


def _finder(shared: Broadcast, window_words: int, gram_words: int) -> Callable[[Column], Column]:
    """A column function looking texts up in a small benchmark, which each task indexes once."""
    @F.pandas_udf(HITS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = _index(shared.value, window_words, gram_words)
        for texts in batches:
            yield pd.DataFrame([_hits(t, index, window_words, gram_words) for t in texts],
                               columns=["n_words", "spans", "items"])

    return find


def _benchmark_windows(items: DataFrame, window_words: int, gram_words: int) -> DataFrame:
    """Every item's windows: number of words, fingerprint, digest of the words, item."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"], strict=True):
                words = Words(text)
                size = min(window_words, len(words))
                marks = words.fingerprints(window_words, gram_words) if size == window_words else words.hashes(size) if size else ()
                for at in range(0, len(marks), _CHUNK_WORDS):
                    part = marks[at: at + _CHUNK_WORDS]
                    yield pd.DataFrame({"size": size, "mark": part.view(np.int64), "item": item,
                                        "run": [_digest(words, at + i, size) for i in range(len(part))]})

    return items.mapInPandas(windows, "size int, mark long, item string, run binary")


def _digest(words: Words, start: int, size: int) -> bytes:
    return blake2b(words.run(start, size), digest_size=16).digest()


def _fingerprint_filter(windows: DataFrame) -> np.ndarray:
    """A bit per fingerprint, by its lowest bits, in an array of bounded size; unknown fingerprints rarely pass."""
    least, most = _FILTER_BITS
    size = min(most, max(least, 1 << (16 * windows.count()).bit_length()))
    at = F.pmod("mark", F.lit(size))
    parts = windows.groupBy(F.shiftright(at, 15).alias("part")).agg(F.bitmap_construct_agg(at % (1 << 15)).alias("bits"))
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _joined_hits(texts: DataFrame, items: DataFrame, window_words: int, gram_words: int) -> DataFrame:
    """Hit words and items of each text with a hit, by the text's key, for a benchmark of any size.

    Texts are read once. Only their windows with a fingerprint that the benchmark seems to have are shuffled, as digests.
    """
    windows = _benchmark_windows(items, window_words, gram_words).checkpoint()
    shorter = [row["size"] for row in windows.select("size").distinct().collect() if row["size"] < window_words]  # a few sizes
    shared = texts.sparkSession.sparkContext.broadcast(_fingerprint_filter(windows))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                words = Words(text)
                for size in (window_words, *shorter):
                    marks = words.fingerprints(window_words, gram_words) if size == window_words else words.hashes(size)
                    at = marks & np.uint64(8 * len(bits) - 1)
                    starts = np.flatnonzero(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
                    for i in range(0, len(starts), _CHUNK_WORDS):
                        part = starts[i: i + _CHUNK_WORDS]
                        yield pd.DataFrame({"key": key, "start": part, "size": size, "run": [_digest(words, n, size) for n in part]})

    found = texts.mapInPandas(candidates, "key string, start long, size int, run binary")
    known = windows.groupBy("size", "run").agg(F.array_sort(F.collect_set("item")).alias("items"))
    # copies of a text have the same key and give the same windows, which are combined before the shuffle
    per_text = found.join(known, ["size", "run"]).groupBy("key").agg(
        F.collect_set(F.array("start", F.col("start") + F.col("size"))).alias("spans"), F.collect_set("items").alias("items"))
    return per_text.select("key", _covered(F.flatten("spans")).alias("n_hit"),
                           F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


@F.pandas_udf(T.LongType())
def _word_count(texts: pd.Series) -> pd.Series:
    return pd.Series([len(Words(t)) for t in texts], dtype="int64")


def mark_contamination(docs: DataFrame, benchmark: DataFrame, as_col: str = "contamination", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                       gram_words: int = GRAM_WORDS) -> DataFrame:
    """Add a struct column (n_words, n_hit, items) to the documents; all rows and other columns stay.

    A window is window_words consecutive words of a benchmark item, or a whole
    shorter item. n_hit counts the document's words inside any occurrence of a
    window; items lists the ids, as sorted strings, of the items whose windows
    occur. Null and empty texts have no words, and such items no window. Items
    without an id mark words but aren't listed; repeated ids are listed once.

    A benchmark of up to INDEXED_BYTES of text is held by every worker, and no
    document is shuffled. Beyond that, the documents' windows whose fingerprints the benchmark has are joined to it,
    and what they hit is joined back by the texts' SHA-256. Both ways give the same result.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= INDEXED_BYTES:
        shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in items.collect()])
        found = docs.select(F.struct(*docs.columns).alias("doc"), _finder(shared, window_words, gram_words)(F.col(text_col)).alias("hits"))
        marked = F.struct(F.col("hits.n_words").alias("n_words"), _covered(F.col("hits.spans")).alias("n_hit"),
                          F.col("hits.items").alias("items"))
    else:
        text = F.col(text_col)
        hits = _joined_hits(docs.select(F.sha2(text, 256).alias("key"), text.alias("text")), items, window_words, gram_words)
        found = docs.select(F.struct(*docs.columns).alias("doc"), F.sha2(text, 256).alias("key"), _word_count(text).alias("n_words")
                            ).join(hits, "key", "left")
        marked = F.struct("n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                          F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return found.select("doc", marked.alias("marked")).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c != as_col], F.col("marked").alias(as_col))
