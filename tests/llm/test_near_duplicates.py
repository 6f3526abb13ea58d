"""SimHash groups against comparing all pairs, and connected components against a plain search."""

import random

import numpy as np

from shelflife.functions.components import connected_components
from shelflife.llm.near_duplicates import fingerprint_links, near_duplicate_groups, segment_counts, simhash


def roots(nodes, links):
    """Smallest reachable node of each node."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= (found[a], found[b]) != (low, low)
            found[a] = found[b] = low
    return found


def test_links_are_all_pairs_within_the_distance(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(25)} | {0, 1, 2**64 - 1}
    signed = sorted(int(np.uint64(p).view(np.int64)) for p in prints)
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for bits in (1, 3, 4):
        got = [tuple(r) for r in fingerprint_links(table, bits).collect()]
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
        assert len(got) == len(set(got)) and set(got) == want
    counts = [r[0] for r in table.select(segment_counts(table.fingerprint)).collect()]
    for a, x in zip(signed, counts, strict=True):  # the distance of the counts never exceeds that of the bits
        assert all(((x ^ y) & (2**64 - 1)).bit_count() <= ((a ^ b) & (2**64 - 1)).bit_count() for b, y in zip(signed, counts, strict=True))


def test_components_of_chains_stars_and_loose_ends(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 140)] + [(50, 50), (60, None), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert got == roots({n for link in real for n in link}, real)


def test_groups_match_all_pairs_on_odd_rows(spark):
    rng = random.Random(5)
    base = " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(i) for i in range(400))
    texts = [base, base, base.replace("alpha0", "other"), base + " more words", base.upper(), "", None, " \n", "one", "One",
             "two words", "x " * 70_000, "x " * 70_001]
    rows = [(i * 7 % 31, t, "clash", i) for i, t in enumerate(texts)] + [(0, base, "clash", 0), (None, "one", "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, fingerprint int")
    got = near_duplicate_groups(docs, 4, 4).collect()
    assert len(got) == len(rows)
    prints = {i: simhash(t, 4) for i, t, *_ in rows if i is not None}
    want = roots(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4])
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == {
        (i, f"{p:016x}", want[i]) for i, p in prints.items()}
    assert [r.component_id for r in got if r.doc_id is None] == [want[next(i for i, t, *_ in rows if t == "one")]]
    assert near_duplicate_groups(docs.limit(0), 4, 4).collect() == []
