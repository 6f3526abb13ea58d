"""Contamination, personal data, URLs, languages, toxicity, vectors and shards on made-up rows, against plain Python."""

import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from shelflife.llm.contamination import mark_contamination
from shelflife.llm.language import language_profiles, predict_language
from shelflife.llm.personal_data import estimate_reliability, find_personal_data, redact
from shelflife.llm.sharding import balanced_shards
from shelflife.llm.toxicity import train_toxicity
from shelflife.llm.url_filter import judge_urls
from shelflife.llm.vector_search import SortedLists, top_inner_products

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_contamination_marks_exactly_the_shared_windows(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = "a b c d é".split()
    item = [" ".join(rng.choices(vocabulary, k=n)) for n in (40, 13, 25, 5, 1)] + ["", None, "a a a a a a a a a a a a a a a a"]
    docs = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(20)]
    docs += ["x, " + i.upper() + "! y" for i in item if i] + [None, "", item[0][5:], "a " * 5000]
    bench = [(i % 6, t) for i, t in enumerate(item)] + [(None, "q r s")]
    want = []
    for text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, t in bench:
            x = words(t)
            n = min(13, len(x))
            runs = {tuple(x[i: i + n]) for i in range(len(x) - n + 1)} if n else set()
            for i in range(len(w) - n + 1) if n else ():
                if tuple(w[i: i + n]) in runs:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        want.append((len(w), len(hit), sorted(found - {"None"})))
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, hits int").withColumn("marked", F.col("hits"))
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    for indexed_bytes in (1 << 22, 60):  # held by the workers, and joined
        monkeypatch.setattr("shelflife.llm.contamination.INDEXED_BYTES", indexed_bytes)
        got = mark_contamination(table, benchmark).orderBy("doc_id").collect()
        assert {(r.hits, r.marked) for r in got} == {(0, 0)}
        assert [(r.contamination.n_words, r.contamination.n_hit, r.contamination["items"]) for r in got] == want
    assert {r.contamination.n_hit for r in mark_contamination(table, benchmark.limit(0)).collect()} == {0}


def test_personal_data_is_found_by_code_point_and_redacted(spark):
    # invented addresses and numbers
    texts = ["ü😀 write a.b@c.de_x@d.example.org now", "4111 1111 1111 1111 or 4111111111111112", "at 10.0.0.255 not 10.0.0.256",
             "+49 (30) 1234567-8 and +1 2", "1" * 30_000 + " " + "a" * 30_000, None, "", "1.2.3.4.5.6.7.8"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, doc int")
    found = find_personal_data(docs)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in found.collect()}
    assert {i: spans for i, spans in got.items() if i} == {1: [("card", 0, 19)], 2: [("ip", 3, 13)],
                   3: [("phone", 0, 18)], 4: [], 5: [], 6: [], 7: [("ip", 0, 7), ("ip", 8, 15)]}
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert got[0] == [("email", m.start(), m.end()) for m in pattern.finditer(texts[0])]
    clean = {r.doc_id: r.t for r in found.select("doc_id", redact(found.text, found.personal_data).alias("t")).collect()}
    assert clean[2] == "at [IP] not 10.0.0.256" and clean[7] == "[IP].[IP]" and clean[5] is None and clean[4] == texts[4]


def test_votes_decide_on_looser_candidates(spark):
    # invented phone numbers without a country code
    texts = ["call 212-555-0%03d today" % i for i in range(100)] + ["part 012-055-0%03d stock" % i for i in range(100)] + [
        "phone +1 212 555 0%03d" % i for i in range(50)]
    got = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    loose = [bool([s for s in r.personal_data if not s.confirmed]) for r in got]
    assert all(loose[:100]) and not any(loose[100:])
    real = estimate_reliability({("phone", "111", True): 50, ("phone", "111", False): 100, ("phone", "000", False): 100})
    assert real["phone", "111", False] > 0.9 > 0.1 > real["phone", "000", False]


def test_numbers_side_by_side_are_told_apart(spark):
    # invented phone numbers and addresses, and card numbers made for tests; the last one fails its checksum
    texts = ["x +1 (826) 555-4081 190.137.223.204 y", "4111 1111 1111 1111 4012888888881881", "1234 4111 1111 1111 1111 5678",
             "300.10.0.0.1", "4111111111111112"]
    known = ["+1 (212) 555-0%03d, 4111111111111111, 10.1.2.3" % i for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts + known)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, r.text[s.start:s.end], s.confirmed) for s in r.personal_data]
           for r in find_personal_data(docs).where("doc_id < 5").collect()}
    assert got == {0: [("phone", "+1 (826) 555-4081", False), ("ip", "190.137.223.204", True)],
                   1: [("card", "4111 1111 1111 1111", False), ("card", "4012888888881881", False)],
                   2: [("card", "4111 1111 1111 1111", False)],
                   3: [("ip", "10.0.0.1", False)], 4: []}


def test_listed_rules_decide_before_mined_ones(spark):
    urls = ["https://WWW.Example.com/en/1", "http://a.example.com/en/2?x", "http://example.com", "http://shop.com/de/", None,
            "no scheme", "https://bad.net/es/1", "https://bad.net/it/1", "http://x.org/#://", "http://notcom/en/"] + ["https://bad.net/fr/2"] * 30
    got = judge_urls(spark.createDataFrame([(u, "clash") for u in urls], "url string, verdict string"),
                     ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]).collect()
    by_url = {r.url: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert len(got) == len(urls)
    assert by_url[urls[0]] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert by_url[urls[1]] == ("a.example.com", "/en/2", "example.com/en/", "block")
    assert by_url["http://example.com"][:3] == ("example.com", "", None)
    assert by_url[None] == ("", "", None, "allow") and by_url["no scheme"] == ("", "", None, "allow")
    assert by_url["https://bad.net/it/1"] == ("bad.net", "/it/1", None, "block")  # learned from its neighbours
    assert by_url["http://notcom/en/"][2] is None


def test_telling_tokens_may_stand_anywhere_and_no_column_is_lost(spark):
    deep = ["http://a.b.c.d.e.f.{0}.com/p/q/r/{0}/s{1}", "http://{0}.a.b.c.d.e.com/p/q/{0}/x{1}"]
    rows = [(deep[i % 2].format("casino" if i % 3 else "garden", i), i, str(i), "kept") for i in range(240)]
    listed = [(f"http://{kind}.{i}.net/{kind}/", 1000 + i, "", "") for i in range(60) for kind in ("casino", "garden")]
    pages = spark.createDataFrame(rows + listed, "url string, _key long, _tokens string, page string")
    got = judge_urls(pages, [f"garden.{i}.net/" for i in range(60)], [f"casino.{i}.net/" for i in range(60)])
    assert got.columns == ["url", "_key", "_tokens", "page", "host", "path", "rule", "verdict"]
    judged = {r._key: r for r in got.collect()}
    assert all((judged[i].verdict, judged[i]._tokens, judged[i].page) == ("block" if i % 3 else "allow", str(i), "kept") for i in range(240))


def test_urls_of_an_empty_table_and_without_any_listed_rule(spark):
    pages = spark.createDataFrame([("http://a.com/x", 1)] * 2, "url string, n int")
    assert judge_urls(pages.limit(0), ["com/"], []).count() == 0
    assert [tuple(r) for r in judge_urls(pages, [], ["net/"]).collect()] == [("http://a.com/x", 1, "a.com", "/x", None, "allow")] * 2


def test_languages_are_told_apart_and_blank_texts_undetermined(spark):
    rng = random.Random(2)
    parts = {"en": "the ing tion and er".split(), "de": "der sch ung ein ü".split()}
    make = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(n))
    learned = [(make(lang, 80), lang) for lang in parts for _ in range(10)] + [(None, "en"), ("x", None)]
    profiles = language_profiles(spark.createDataFrame(learned, "text string, lang string"))
    asked = [(make(lang, 20), lang) for lang in parts for _ in range(20)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    table = spark.createDataFrame(asked, "text string, lang string")
    got = table.select("lang", predict_language(table.text, profiles).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in got)
    assert {r[0] for r in table.select(predict_language(table.text, {})["lang"]).collect()} == {"und"}


def test_toxic_texts_are_caught_on_held_out_rows(spark):
    rng = random.Random(4)
    plain = [f"word{i}" for i in range(300)]
    # "blargh" and "snorf" are invented insults
    text = lambda toxic: " ".join(rng.choices(plain, k=30) + (["you", "blarghs", "snorf"] if toxic else []))
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)] + [(1000, None, 0), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train_toxicity(docs.drop("label"), docs.where("doc_id < 400").select("doc_id", "label"), trees=3)
    got = {r.doc_id: r.toxicity for r in model.score(docs).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.7) == bool(label) for i, _, label in rows if label is not None)
    untrained = train_toxicity(docs, docs.select("doc_id", "label").limit(0))
    assert {r.toxicity for r in untrained.score(docs).collect()} == {0.0}


def test_top_products_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(150, 6)), 1)
    vectors[40:80] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (905, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products(table, "vec_id % 5 = 0", 7, 64).collect()}
    whole = np.floor(vectors * 64).astype(int)
    for q in range(0, 150, 5):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(150) if i != q)[:7]
        assert [got.pop((q, n + 1)) for n in range(7)] == [(i, -s) for s, i in best]
    assert not got


def test_lists_are_read_to_the_end_only_if_the_bounds_need_it():
    rng = np.random.default_rng(1)
    even = rng.integers(-50, 50, (2000, 8)).astype(float)
    skewed = even.copy()
    skewed[::100] *= 40  # a few long vectors are the best for every query
    for vectors, stops in ((skewed, True), (np.ones_like(even), False)):
        lists, queries = SortedLists(np.arange(2000), vectors), even[:20]
        allowed, scores = lists.best(queries, np.ones((20, 2000), bool), 5, np.full(20, -np.inf))
        exact = queries @ vectors.T
        assert (lists.depth < 1) == stops
        assert (scores[allowed] == exact[allowed]).all()
        assert (np.sort(scores, axis=1)[:, -5:] == np.sort(exact, axis=1)[:, -5:]).all()


def test_queries_in_several_blocks_find_the_same(spark, monkeypatch):
    rows = [(i, [float(i * 7 % 13), float(i * 5 % 11)]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    run = lambda: sorted(map(tuple, top_inner_products(table, "vec_id % 2 = 0", 3, 1).collect()))
    whole = run()
    monkeypatch.setattr("shelflife.llm.vector_search.QUERY_BLOCK", 9)
    assert run() == whole and len(whole) == 90


def test_shards_are_contiguous_and_nearly_equal(spark):
    rng = random.Random(6)
    texts = ["é" * rng.randint(0, 200) for _ in range(300)] + [None, None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int").repartition(5)
    got = balanced_shards(docs, 7).orderBy("doc_id").collect()
    assert [(r.size, r.text_crc32) for r in got] == [(len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts]
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    sums = [sum(r.size for r in got if r.shard == s) for s in range(7)]
    assert max(sums) - min(sums) <= 2 * 401
    for s in range(7):
        assert [r.slot for r in got if r.shard == s] == list(range(sum(r.shard == s for r in got)))
    assert balanced_shards(docs.limit(0), 7).collect() == []
