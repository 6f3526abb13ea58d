"""Repair of conversations so that roles follow each other properly, with the fewest changes.

A proper conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn. Turns are kept, given another role
or deleted, and missing ones inserted. Which edits are cheapest is found by
parsing: a cell holds, for a span of turns and a nonterminal, the least
(cost, audit) with which the span can be made to match. The nonterminals say
where in the pattern a span begins and where it ends, so every rule joins two
neighbouring spans (x..z becomes x..y and y..z) or covers a single turn, with
insertions before it. A parse can be divided between any two turns, so one
division per span is enough, and spans are joined bottom-up by length.

A very long conversation is parsed in blocks. Only the costs of a block's cells
and the order of their audits are brought together, not its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = {"s": "system", "u": "user", "a": "assistant"}
INSERT, TRUNCATED, DELETE, REROLE = 5, 5, 2, 1  # costs; keeping a turn is free
BLANK = "[\\x20\\x09-\\x0D]"
_BLOCK = 12   # turns of one conversation are parsed in blocks of up to 2 ** _BLOCK,
_CHUNK = 6    # and its text is put together from chunks of up to 2 ** _CHUNK turns

# Places in the pattern: 0 at the beginning, 1 behind a system turn, 2 behind a user turn, 3 behind an assistant turn.
_FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WANTED = {0: "u", 1: "u", 2: "a", 3: "u"}  # the role that a new or changed turn gets there
_ENDS = (0, 3)
Cells = dict[tuple[int, int], tuple[int, str]]


def _join(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    best: Cells = {}
    for (start, middle), (cost, audit) in left.items():
        for (begin, end), (more, rest) in right.items():
            if begin == middle:
                found = (cost + more, audit + rest)
                best[start, end] = min(best.get((start, end), found), found)
    return best


def _insertions() -> Cells:
    """Cells of the empty span: how to get from one place of the pattern to another by insertions alone."""
    one = {(at, _FOLLOWS[at, role]): (INSERT, "I") for at, role in _WANTED.items()}
    none = {(at, at): (0, "") for at in _WANTED}
    return _join(none | one, none | one)


@lru_cache(maxsize=None)
def _turn(kind: str) -> Cells:
    """Cells of a single turn, insertions before it included.

    A kind is the initial of the turn's role (o: another role), in upper case
    if its text is truncated, or x if it has to go.
    """
    cells = {(at, at): (DELETE, "D") for at in _WANTED}
    more = TRUNCATED if kind.isupper() else 0
    for at, role in _WANTED.items() if kind != "x" else ():
        for end, found in ((_FOLLOWS[at, role], (REROLE + more, "R")), (_FOLLOWS.get((at, kind.lower())), (more, "K"))):
            if end is not None:
                cells[at, end] = min(cells.get((at, end), found), found)
    return _join(_insertions(), cells)


def _bottom_up(spans: list[Cells]) -> Cells:
    """The cells of all spans together, joined in rounds of doubling length."""
    while len(spans) > 1:
        spans = [_join(*spans[i: i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


@lru_cache(maxsize=10_000)
def parse(kinds: str) -> Cells:
    """The cells of a span of turns."""
    return _bottom_up([_turn(k) for k in kinds])


def _closing(place: int) -> str:
    """The insertions that complete the pattern behind the last turn."""
    return "I" * min(len(audit) for (at, end), (_, audit) in _insertions().items() if at == place and end in _ENDS)


def _summary(kinds: str) -> list[int]:
    """A block's cells in the order of their audits, each as 16 * cost + 4 * start + end."""
    cells = sorted(parse(kinds).items(), key=lambda cell: cell[1][1])
    return [16 * cost + 4 * start + end for (start, end), (cost, _) in cells]


def cheapest(blocks: list[list[int]]) -> list[int]:
    """The least cost of a whole conversation, followed by 4 * start + end of the cell to take in each of its blocks.

    Audits are compared by a letter per block for their place in its order.
    That is exact: audits of one block are never each other's beginnings, and
    those that start at the same place of the pattern differ.
    """
    spans = [{(c % 16 // 4, c % 4): (c // 16, chr(65 + i)) for i, c in enumerate(block)} for block in blocks]
    whole = _bottom_up(spans)
    ends = {end: (cost + INSERT * len(_closing(end)), order + _closing(end)) for (start, end), (cost, order) in whole.items() if start == 0}
    cost, order = min(ends.values())
    at, chosen = 0, []
    for span, letter in zip(spans, order, strict=False):
        end = next(end for (start, end), (_, here) in span.items() if start == at and here == letter)
        chosen.append(4 * at + end)
        at = end
    return [cost, *chosen]


def outcomes(kinds: str, cell: int, last: bool) -> list[str]:
    """What becomes of each turn of a block: its edits, each followed by the initial of the role it yields.

    Insertions stand with the turn that they precede, those at the end of the
    conversation with the last one.
    """
    at, made, turns = cell // 4, "", []
    audit = parse(kinds)[at, cell % 4][1]
    for edit in audit + (_closing(cell % 4) if last else ""):
        role = "" if edit == "D" else kinds[len(turns)].lower() if edit == "K" else _WANTED[at]
        at = _FOLLOWS[at, role] if role else at
        if len(turns) == len(kinds):
            turns[-1] += edit + role
            continue
        made += edit + role
        if edit != "I":
            turns.append(made)
            made = ""
    return turns


def ordered_turns(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """(conv, turn, role, text, pos, fault): all turns, numbered in the order of their conversations.

    Null roles and texts count as a single space. A conversation's turns are
    ordered by turn, nulls first, then by role and text. The first fault of a turn counts:
    blank, duplicate (role and text occurred earlier in the conversation) or
    truncated (doesn't end a sentence). Rows without a conversation id are left out.
    """
    space = F.lit(" ")
    rows = rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, space).alias("role"),
                       F.coalesce(text_col, space).alias("text")).where("conv IS NOT NULL")
    # the last key only lets rows that repeat very often go to several tasks
    order = ["conv", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text"), "copy"]
    turns = (rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
             .drop("copy").withColumn("pos", F.monotonically_increasing_id()).checkpoint())
    visible = F.regexp_replace("text", f"{BLANK}+$", "")
    first = turns.groupBy("conv", "role", "text").agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("first"))
    fault = (F.when(visible == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated"))
    return turns.join(first, "pos", "left").select("conv", "turn", "role", "text", "pos", fault.alias("fault"))


def _initial() -> Column:
    initial = F.substring("role", 1, 1)
    return F.when(initial.isin(*ROLES), initial).otherwise("o")


def _in_order(column: str) -> Column:
    """The one-letter values of a group of turns as a string."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", column))), lambda s: s[column]), "")


def _per_row(returns: str, f: Callable) -> Callable[..., Column]:
    """A function of plain values as a column function, run on Arrow batches."""
    @F.pandas_udf(returns)
    def column(*values: pd.Series) -> pd.Series:
        return pd.Series([f(*row) for row in zip(*values, strict=True)], dtype=object)

    return column


def find_repairs(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of ``ordered_turns``: (conv, cost, illegal) and (pos, outcome).

    ``illegal`` counts neighbouring turns whose roles can't follow each other.
    For ``outcome`` see ``outcomes``. Of equally cheap repairs the one whose
    edits come first in ASCII order is taken.
    """
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(_initial()))
            .otherwise(_initial()))
    blocks = (turns.select("conv", "pos", kind.alias("kind"), _initial().alias("initial"))
              .groupBy("conv", F.shiftright("pos", _BLOCK).alias("block"))
              .agg(F.min("pos").alias("start"), _in_order("kind").alias("kinds"), _in_order("initial").alias("initials"))
              .withColumn("cells", _per_row("array<long>", _summary)("kinds")).checkpoint())
    parts = F.array_sort(F.collect_list(F.struct("start", "cells", "initials")))
    # neighbours within blocks, and those on both sides of a cut
    pairs = F.transform(F.sequence(F.lit(1), F.length("initials")), lambda i: F.substring("initials", i, F.lit(2)))
    within = F.size(F.filter(pairs, _is_illegal))
    cuts = F.filter(F.transform("parts", lambda p, i: F.concat(
        F.right(F.get("parts", i - 1)["initials"], F.lit(1)), F.left(p["initials"], F.lit(1)))), _is_illegal)
    best = _per_row("array<long>", cheapest)
    whole = (blocks.withColumn("illegal", within).groupBy("conv").agg(parts.alias("parts"), F.sum("illegal").alias("illegal"))
             .select("conv", "parts", (F.col("illegal") + F.size(cuts)).alias("illegal"), best(F.col("parts.cells")).alias("best"))
             .select("conv", "illegal", F.get("best", F.lit(0)).alias("cost"), F.col("parts.start").alias("starts"),
                     F.slice("best", 2, F.size("parts")).alias("cells")).checkpoint())
    picks = whole.select(F.size("starts").alias("n"), F.posexplode(F.arrays_zip("starts", "cells")).alias("i", "pick")).select(
        F.col("pick.starts").alias("start"), F.col("pick.cells").alias("cell"), (F.col("i") == F.col("n") - 1).alias("last"))
    done = blocks.join(picks, "start").select(
        "start", F.posexplode(_per_row("array<string>", outcomes)("kinds", "cell", "last")).alias("i", "outcome"))
    return whole.select("conv", "cost", "illegal"), done.select((F.col("start") + F.col("i")).alias("pos"), "outcome")


def _is_illegal(pair: Column) -> Column:
    return (F.length(pair) == 2) & ~pair.isin("su", "ua", "au")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv, pos, edits, made): each turn with its edits and the (role, text) of the turns that take its place.

    Inserted turns have an empty text. A deleted turn yields none.
    """
    def new_turn(edit: Column) -> Column:
        kept, role = F.left(edit, F.lit(1)) == "K", F.right(edit, F.lit(1))
        named = reduce(lambda otherwise, r: F.when(role == r, ROLES[r]).otherwise(otherwise), ROLES, F.lit(None))
        return F.struct(F.when(kept, F.col("role")).otherwise(named).alias("role"),
                        F.when(F.left(edit, F.lit(1)) == "I", "").otherwise(F.col("text")).alias("text"))

    made = F.transform(F.regexp_extract_all("outcome", F.lit("[IKR][a-z]"), F.lit(0)), new_turn)
    return turns.join(edits, "pos").select("conv", "pos", F.regexp_replace("outcome", "[a-z]", "").alias("edits"), made.alias("made"))


def _checksums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The audit and the text's SHA-256 of conversations whose chunks arrive in order, one chunk in memory at a time."""
    conv, audit, digest = None, [], None

    def finished() -> pd.DataFrame:
        return pd.DataFrame({"conv": [conv], "audit": ["".join(audit)], "repaired_sha256": [digest.hexdigest()]})

    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if digest is None or row.conv != conv:
                done += [finished()] if digest else []
                conv, audit, digest, begun = row.conv, [], hashlib.sha256(), False
            audit.append(row.edits)
            if row.lines is not None:
                digest.update((("\n" if begun else "") + row.lines).encode())
                begun = True
        if done:
            yield pd.concat(done)
    if digest:
        yield finished()


def repair_report(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a checksum of the repaired text.

    Columns: conv_col, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated, illegal, cost, audit (the edits' initials:
    Keep, Rerole, Delete, Insert) and repaired_sha256 (of ``role:text`` lines). See
    ``ordered_turns`` for nulls, ties and repeated rows. An empty table gives no rows.
    """
    turns = ordered_turns(rows, conv_col, turn_col, role_col, text_col).checkpoint()
    totals, edits = find_repairs(turns)
    faults = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
    numbered = turns.groupBy("conv", "turn").agg(*faults).groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    lines = F.transform("made", lambda t: F.concat_ws(":", t["role"], t["text"]))
    chunk = F.array_sort(F.collect_list(F.struct("pos", "edits", F.when(F.size("made") > 0, F.array_join(lines, "\n")).alias("lines"))))
    chunks = (repaired_turns(turns, edits).groupBy("conv", F.shiftright("pos", _CHUNK).alias("chunk")).agg(chunk.alias("turns"))
              .select("conv", "chunk", F.array_join("turns.edits", "").alias("edits"),
                      F.filter("turns.lines", lambda line: line.isNotNull()).alias("lines"))
              .select("conv", "chunk", "edits", F.when(F.size("lines") > 0, F.array_join("lines", "\n")).alias("lines")))
    kind = turns.schema["conv"].dataType.simpleString()
    sums = (chunks.repartition("conv").sortWithinPartitions("conv", "chunk")
            .mapInPandas(_checksums, f"conv {kind}, audit string, repaired_sha256 string"))
    return totals.join(numbered, "conv").join(sums, "conv").select(
        F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
