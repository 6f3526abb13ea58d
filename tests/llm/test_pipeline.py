"""Each stage of the corpus pipeline on small tables, and all of them together. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the and of that river stone under which house with morning they were little paper",
         "de": "der und die nicht über mit Straße werden durch haben Wasser unter kleine Blatt eine"}


def prose(seed, lang="en", words=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "", "", ",", str(rng.randrange(10))]) for _ in range(words))


def rows_of(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", None if text is None else len(text)) for i, text, lang in rows], SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_documents_without_a_language_go(spark):
    rows = [(i, prose(i, lang), lang) for i, lang in enumerate(["en", "de"] * 6)] + [(20, "123 !!", "en"), (21, None, "de"), (22, prose(22, "de"), None)]
    got = pipeline.keep_known_languages(spark, rows_of(spark, rows), "")
    assert {r.doc_id: r.lang for r in got.collect()} == {**{i: lang for i, _, lang in rows[:12]}, 22: "de"}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = prose(1, words=300), prose(2, words=300), prose(3, words=300)
    rows = [(5, a, "en"), (5, a, "en"), (7, a, "en"), (7, b, "en"), (None, c, "en"), (None, c, "en"), (8, c + " ", "en")]
    got = pipeline.drop_near_duplicates(spark, rows_of(spark, rows), "")
    assert got.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    assert kept(got) == sorted([(5, a), (7, b), (None, c)], key=str)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([("q1", prose(9, words=40))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_contaminated_documents_go(spark, folder):
    rows = [(1, prose(1) + " " + prose(9, words=40), "en"), (2, prose(2), "en"), (3, prose(3, words=2000) + " " + prose(9, words=40), "en"), (4, None, "en")]
    assert [i for i, _ in kept(pipeline.drop_contaminated(spark, rows_of(spark, rows), folder))] == [2, 3, 4]


def test_personal_data_is_replaced_and_counted_anew(spark):
    rows = [(1, "Write to ann.example@mail.example.org or call +49 30 1234567890.", "en"), (2, "Nothing here.", "en"), (3, None, "en")]
    got = {r.doc_id: (r.text, r.n_chars) for r in pipeline.redact_personal_data(spark, rows_of(spark, rows), "").collect()}
    text = "Write to [EMAIL] or call [PHONE]."
    assert got == {1: (text, len(text)), 2: ("Nothing here.", 13), 3: (None, None)}


def test_all_stages_in_turn(spark, folder):
    texts = {i: prose(i, lang, 200) for i, lang in enumerate(["en", "de"] * 8)}
    rows = [(i, t, "en" if i % 2 == 0 else "de") for i, t in texts.items()] + [(30, texts[3], "de"), (31, "4 5 6", "en"), (32, prose(9, words=40), "en")]
    rows_of(spark, rows).write.parquet(f"{folder}/documents.parquet")
    packed = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(texts)
    assert [name for name, _ in pipeline.STAGES] == ["language", "near_duplicates", "contamination", "personal_data", "packing"]
    ends = {}
    for r in sorted(packed, key=lambda r: (r.bin, r.offset)):
        assert r.offset == ends.get(r.bin, 0)
        ends[r.bin] = r.offset + r.n_tokens - r.start if r.piece else r.offset + r.n_tokens
        assert ends[r.bin] <= r.capacity


def test_empty_documents_stay_empty(spark, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, rows_of(spark, []), folder).count() == 0
