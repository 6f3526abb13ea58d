"""Token ids of a corpus as wavelet matrices: succinct bit planes with rank and select.

Each shard is one compressed Parquet file. Its rows are segments: whole
documents, in id order, whose ids are kept as one bit plane per bit of the
largest id, most significant first. From a segment alone a reader can restore
all ids, look up the id at a position, count an id and find its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflife.llm.subwords import encoder

SEGMENT_TOKENS = 1 << 17
FILE_SCHEMA = ("shard int, segment int, first_token long, n_tokens long, ids array<long>, lengths array<long>, "
               "zeros array<long>, planes binary")


def _split(bits: np.ndarray) -> tuple[np.ndarray, int]:
    """Positions of the unset, then of the set bits, and how many are unset."""
    unset = np.flatnonzero(~bits)
    return np.concatenate([unset, np.flatnonzero(bits)]), len(unset)


class WaveletMatrix:
    """A sequence of token ids, stored as bit planes.

    Plane by plane, from the most significant bit, ids are split stably into
    those with bit 0 and those with bit 1; zeros holds the size of each first part.
    """

    def __init__(self, size: int, zeros: list[int], planes: bytes):
        self.size, self.zeros = size, list(zeros)
        self._packed = np.frombuffer(planes, np.uint8).reshape(len(self.zeros), -1)
        self._ones: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        zeros, planes = [], []
        for level in reversed(range(width)):
            bit = (rest >> level & 1).astype(bool)
            planes.append(np.packbits(bit).tobytes())
            order, first = _split(bit)
            rest = rest.take(order)
            zeros.append(first)
        return cls(len(ids), zeros, b"".join(planes))

    def planes(self) -> bytes:
        return self._packed.tobytes()

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self._packed[plane], count=self.size).astype(bool)

    def _rank(self, plane: int, at: int) -> int:
        """Set bits of the plane before the position, from counts every 64 bytes."""
        if plane not in self._ones:
            each = np.bitwise_count(self._packed[plane])
            self._ones[plane] = np.concatenate([[0], np.cumsum(np.add.reduceat(each, np.arange(0, len(each), 64), dtype=np.int64))]) \
                if len(each) else np.zeros(1, np.int64)
        byte, bit = divmod(at, 8)
        start = byte // 64
        ones = int(self._ones[plane][start]) + int(np.bitwise_count(self._packed[plane][start * 64: byte]).sum())
        return ones + (int(self._packed[plane][byte]) >> (8 - bit)).bit_count() if bit else ones

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, np.uint32)
        for plane in reversed(range(len(self.zeros))):
            ids[self.zeros[plane]:] |= np.uint32(1 << (len(self.zeros) - 1 - plane))
            above = np.empty_like(ids)
            above[_split(self._bits(plane))[0]] = ids
            ids = above
        return ids

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self._packed[plane][at // 8]) >> (7 - at % 8) & 1
            ones = self._rank(plane, at)
            value, at = value << 1 | bit, zeros + ones if bit else at - ones
        return value

    def _range(self, token: int) -> tuple[int, int]:
        """Where all occurrences of the id lie together, below the last plane."""
        start, end = 0, self.size
        if token >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            before, until = self._rank(plane, start), self._rank(plane, end)
            if token >> (len(self.zeros) - 1 - plane) & 1:
                start, end = zeros + before, zeros + until
            else:
                start, end = start - before, end - until
        return start, end

    def count(self, token: int) -> int:
        start, end = self._range(token)
        return end - start

    def positions(self, token: int) -> np.ndarray:
        """Positions of every occurrence of the id, ascending: its range, selected back up through the planes."""
        start, end = self._range(token)
        at = np.arange(start, end)
        for plane in reversed(range(len(self.zeros))) if len(at) else ():
            one = token >> (len(self.zeros) - 1 - plane) & 1
            at = np.flatnonzero(self._bits(plane) == one)[at - (self.zeros[plane] if one else 0)]
        return at


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_documents: int = 5000,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append end_id and write the ids in ascending id order, a file per shard.

    A shard holds a contiguous range of ids, about shard_documents of them. Null and empty texts have the end id only; rows without an id
    come first; rows that share an id are kept, ordered by their text's hash.
    An empty table gives files without rows. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    schema = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("first_token", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("zeros", pa.list_(pa.int64())), ("planes", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(definition), np.array([end_id], "<u4").tobytes()
        shard, segment, first, held = TaskContext.get().partitionId(), 0, 0, []

        def packed() -> pa.RecordBatch:
            nonlocal segment, first, held
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(t for _, t in held), "<u4"))
            row = {"shard": shard, "segment": segment, "first_token": first, "n_tokens": matrix.size,
                   "ids": [i for i, _ in held], "lengths": [len(t) // 4 for _, t in held],
                   "zeros": matrix.zeros, "planes": matrix.planes()}
            segment, first, held = segment + 1, first + matrix.size, []
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches:
            for i, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                held.append((i, words.encode(text.as_py()) + end))
                size += len(held[-1][1])
                if size >= 4 * SEGMENT_TOKENS:
                    size = 0
                    yield packed()
        if held:
            yield packed()

    (texts.repartitionByRange(1 + docs.count() // shard_documents, "id").sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(path))


def _shard_starts(files: DataFrame) -> DataFrame:
    """Each shard's first token in the whole corpus; the window sorts one row per file."""
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))


def document_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Read the files back: (id_col, start, n_tokens, tokens), tokens as little-endian unsigned 32-bit integers.

    start counts the ids of all documents before this one.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"]).decode().astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["ids"], pa.int64()),
                    pa.array(starts + row["first_token"]), pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[4 * i: 4 * j] for i, j in zip(starts, ends, strict=True)], pa.binary())],
                    names=["shard", "id", "start", "n_tokens", "tokens"])

    decoded = files.mapInArrow(decode, "shard int, id long, start long, n_tokens long, tokens binary")
    # one row per file: small by construction
    return decoded.join(F.broadcast(_shard_starts(files)), "shard").select(
        F.col("id").alias(id_col), (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "tokens")


def token_occurrences(spark: SparkSession, path: str, token: int, id_col: str = "doc_id") -> DataFrame:
    """Every occurrence of one token id as (id_col, position in the document), found without decoding the files."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                at = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"]).positions(token)
                ends = np.cumsum(row["lengths"])
                doc = np.searchsorted(ends, at, side="right")
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["ids"][d] for d in doc], pa.int64()),
                    pa.array(at - (ends - row["lengths"])[doc], pa.int64())], names=["id", "position"])

    found = spark.read.schema(FILE_SCHEMA).parquet(path).mapInArrow(find, "id long, position long")
    return found.withColumnRenamed("id", id_col)


