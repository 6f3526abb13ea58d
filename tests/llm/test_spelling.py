"""Spelling variants against a comparison of all words with each other. All texts are made up."""

import random
from collections import Counter

import pytest

from shelflife.llm.spelling import spelling_variants


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def by_comparing_all(words, times):
    n, forms, near = Counter(words), {}, {}
    common = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    for w in common:
        near[w] = sorted((x for x in common if edits(w, x) == 1), key=lambda x: (-common[x], x))
        forms[w] = near[w][0] if near[w] and common[near[w][0]] >= times * common[w] else None
    rows = set()
    for w in common:
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, common[w], len(near[w]), common.get(forms[w])))
    return rows


@pytest.mark.parametrize("symbols", [2, 4, 7])
def test_forms_equal_those_from_comparing_all_words(spark, symbols):
    rng = random.Random(symbols)
    stems = ["letter", "lettuce", "étéÿtes", "aaaaa", "aaaaaa", "straße", "q" * 40]
    words = []
    for _ in range(150):
        word = list(rng.choice(stems))
        for _ in range(rng.randrange(3)):
            word[rng.randrange(len(word))] = rng.choice(["", "a", "t", "é", "tt"])
        words += ["".join(word)] * rng.choice([1, 2, 3, 6, 6, 14])
    rng.shuffle(words)
    rows = [(" ".join(words[i: i + 50]), i, "clash") for i in range(0, len(words), 50)] + [(None, 1, ""), ("", 2, ""), ("12 .!", 3, "")]
    docs = spark.createDataFrame(rows, "text string, n long, word string")
    got = spelling_variants(docs, symbols=symbols).collect()
    assert {tuple(r) for r in got} == by_comparing_all(words, 2)
    assert len(got) == len({r.word for r in got})


def test_only_ascii_letters_lose_their_case_and_ties_go_to_the_first_word(spark):
    text = "HOUSE house house " + "mouse " * 6 + "douse " * 6 + "École École École école école école"
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert got["house"] == ("douse", "douse", 3, 2, 6)
    assert got["École"] == (None, "École", 3, 1, None)


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
