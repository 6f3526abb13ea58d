"""Packing documents into training sequences of several permitted lengths.

Best fit, longest first: a document goes into the open sequence that it leaves
the least room in. If there is none, a new one is opened, in the length that
costs least per token once filled with documents still to come. In the end every sequence
is cut down to the shortest length that holds its contents. Opening the same
length throughout is tried as well, and the cheapest outcome is kept.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from operator import neg

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_DOCUMENTS = 1000
PACKED = "piece long, start long, n_tokens long, bin long, capacity long, offset long"


def cheapest_opening(sizes: list[int], at: int, capacities: list[int], per_sequence: float) -> int:
    """The capacity that costs least per token if filled with item ``at`` and then always the longest later item that fits."""
    def cost_per_token(capacity: int) -> float:
        used, following = sizes[at], at + 1
        while (following := bisect_left(sizes, used - capacity, following, key=neg)) < len(sizes):
            used += sizes[following]
            following += 1
        return (next(c for c in capacities if c >= used) + per_sequence) / used

    return min((c for c in capacities if c >= sizes[at]), key=cost_per_token)


def best_fit(sizes: list[int], capacities: list[int], opening: int | None, per_sequence: float) -> tuple[float, list[tuple[int, int]], list[int]]:
    """Pack sizes (longest first, none above the largest capacity) into sequences of the given opening size.

    An item that it can't hold opens the next larger size. Without an opening size each sequence has its own cheapest.
    Returns the cost, each item's (sequence, offset) and the sequences' final
    capacities. A sequence costs its length plus per_sequence.
    """
    room: list[tuple[int, int]] = []  # (free, sequence), sorted
    used: list[int] = []
    places = []
    for i, size in enumerate(sizes):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            fitting = next(c for c in capacities if c >= size)
            free = cheapest_opening(sizes, i, capacities, per_sequence) if opening is None else max(opening, fitting)
            sequence = len(used)
            used.append(0)
        places.append((sequence, used[sequence]))
        used[sequence] += size
        if free > size:
            insort(room, (free - size, sequence))
    final = [next(c for c in capacities if c >= n) for n in used]
    return sum(final) + per_sequence * len(final), places, final


def pack_group(sizes: list[int], capacities: list[int], per_sequence: float) -> tuple[float, list[tuple[int, int]], list[int]]:
    """The cheapest of the best-fit packings that open each sequence's cheapest size, or one size throughout."""
    return min((best_fit(sizes, capacities, opening, per_sequence) for opening in (None, *capacities)), key=lambda packed: packed[0])


def pack_documents(lengths: DataFrame, capacities: tuple[int, ...], per_sequence: float = 16.0,
                   id_col: str = "doc_id", length_col: str = "n_tokens") -> DataFrame:
    """Where every document's tokens go: (id_col, piece, start, n_tokens, bin, capacity, offset).

    A document longer than the largest capacity is cut into full sequences and
    a rest; piece counts its parts from 0 and start is a part's first token.
    bin names the sequence, capacity is its length and offset the part's place
    in it. Documents of null, zero or negative length need no room: one row
    with 0 tokens and no bin. Rows that repeat an id, or have none, are packed
    like any other. Other columns are ignored.

    Documents are dealt at random (by a hash of id and place) into groups of about
    GROUP_DOCUMENTS that are packed on their own, so memory is bounded and only
    ids and lengths are shuffled. A group wastes room in its last sequences
    only, and those are cut down.
    """
    sizes = sorted(set(capacities))
    if not sizes or sizes[0] < 1:
        raise ValueError("capacities must be positive")
    largest = sizes[-1]

    def pack(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["n", "id"], ascending=[False, True])
        parts, rows = [], []
        for doc, n in zip(docs["id"].astype("Int64"), docs["n"].tolist(), strict=True):
            if n <= 0:
                rows.append((doc, 0, 0, 0, None, None, None))
            for piece, start in enumerate(range(0, n, largest)):
                parts.append((min(largest, n - start), doc, piece, start))
        parts.sort(key=lambda part: -part[0])
        _, places, final = pack_group([p[0] for p in parts], sizes, per_sequence)
        first = int(key[0]) << 32
        rows += [(doc, piece, start, n, first + b, final[b], offset)
                 for (n, doc, piece, start), (b, offset) in zip(parts, places, strict=True)]
        return pd.DataFrame(rows, columns=["id", "piece", "start", "n_tokens", "bin", "capacity", "offset"], dtype="Int64")

    narrow = lengths.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(length_col), F.lit(0)).cast("long").alias("n"))
    narrow = narrow.checkpoint()
    groups = 1 + narrow.count() // GROUP_DOCUMENTS
    # rows that repeat an id, or have none, are told apart by their place in the written table
    group = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(groups))
    return (narrow.withColumn("group", group).groupBy("group").applyInPandas(pack, "id long, " + PACKED)
            .withColumnRenamed("id", id_col))
