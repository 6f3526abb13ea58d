"""Conversation repair against a search through all edits. All conversations are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from shelflife.llm.conversations import _summary, cheapest, outcomes, parse, repair_report

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def by_search(kinds):
    """The least (cost, audit, made roles), trying every edit at every place."""
    @cache
    def rest(i, last, inserted):
        found = [(0, "", "")] if i == len(kinds) and last in ("", "a") else []

        def go(cost, edit, role, onward, inserted=0):
            after = FOLLOWS.get((last, role)) if role else last
            if after is not None and (more := rest(onward, after, inserted)):
                found.append((cost + more[0], edit + more[1], role + more[2]))

        for role in "ua" if inserted < 3 else "":
            go(5, "I", role, i, inserted + 1)
        if i < len(kinds):
            go(2, "D", "", i + 1)
            if kinds[i] != "x":
                extra = 5 * kinds[i].isupper()
                go(extra, "K", kinds[i].lower(), i + 1)
                for role in "ua":
                    go(1 + extra, "R", role, i + 1)
        return min(found, default=None)

    return rest(0, "", 0)


@pytest.mark.parametrize("seed", range(4))
def test_parse_in_blocks_finds_the_cheapest_edits_and_the_first_of_equals(seed):
    rng = random.Random(seed)
    for _ in range(150):
        kinds = "".join(rng.choices("suaoSUAOx", [2, 6, 6, 1, 1, 1, 1, 1, 2], k=rng.randint(1, 14)))
        cuts = sorted({0, len(kinds), *rng.choices(range(1, len(kinds) + 1), k=2)})
        blocks = [kinds[i:j] for i, j in zip(cuts, cuts[1:])]
        cost, *cells = cheapest([_summary(b) for b in blocks])
        made = "".join(t for i, (b, c) in enumerate(zip(blocks, cells, strict=True)) for t in outcomes(b, c, i == len(blocks) - 1))
        audit, roles = "".join(x for x in made if x.isupper()), "".join(x for x in made if x.islower())
        assert (cost, audit, roles) == by_search(kinds), kinds
        assert all(len(outcomes(b, c, False)) == len(b) for b, c in zip(blocks, cells))


def test_a_long_conversation_costs_as_much_as_its_parts():
    assert parse("ua" * 50_000)[0, 3] == (0, "K" * 100_000)


def report(spark, rows, columns="conv_id long, turn long, role string, text string"):
    return {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, columns)).collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_counts_faults_and_mends_text(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 5, "assistant", "Hello."),
            (2, 3, "assistant", "No question came first."), (3, 0, "user", " \t"), (4, 0, "user", "cut of"), (4, 1, "assistant", "What?"),
            (5, None, "user", "First?"), (5, 2, None, "Second."), (None, 1, "user", "Whose?")]
    got = report(spark, rows)
    assert got == {
        1: (3, 0, 1, 0, 1, 2, "KKDK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (0, 0, 0, 0, 0, 2, "D", digest("")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")),
        4: (0, 0, 0, 1, 0, 4, "DD", digest("")),
        5: (0, 0, 0, 0, 1, 1, "KR", digest("user:First?", "assistant:Second."))}


def test_one_conversation_with_most_rows_and_many_copies(spark):
    turns = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(9000)]
    copies = [(8, 0, "user", "Again?")] * 3000 + [(8, 1, "assistant", "Yes.")]
    got = report(spark, turns + copies)
    assert got[7] == (0, 0, 0, 0, 0, 0, "K" * 9000, digest(*[f"{r}:{t}" for _, _, r, t in turns]))
    assert got[8][:-1] == (0, 0, 2999, 0, 2999, 5998, "K" + "D" * 2999 + "K")


def test_empty_tables_and_clashing_columns(spark):
    schema = "conv_id string, turn int, role string, text string, pos string, conv int, fault string"
    assert report(spark, [], schema) == {}
    assert report(spark, [("a", 1, "user", "Why?", "x", 1, "y"), ("a", 2, "assistant", "So.", "x", 1, "y")], schema)["a"][5:7] == (0, "KK")
