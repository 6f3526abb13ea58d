"""Toxicity scores from gradient-boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["lexicon_words", "lexicon_share", "lexicon_distinct", "near_you", "capitals", "punctuation",
            "hidden_letters", "hidden_lexicon"]
EXAMPLES = 20_000        # labelled texts that are learned from, at most
STEM_LENGTHS = (4, 5, 6)  # beginnings that stand for all forms of a word
YOU = frozenset(  # the second person in English, German, French and Spanish
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie tu toi te ton ta tes vous votre vos "
    "tú ti usted ustedes vosotros tus su sus".split())
_NEAR = 5  # words to either side
_PLAIN = str.maketrans("013457@$!", "oieastasi")  # letters that digits and signs are put for
_EDGES = ".,;:!?\"'()[]{}*#%&$|<>-_…¡¿"


def _terms(word: str) -> Iterator[str]:
    """The word itself and its beginnings, which are marked by a star."""
    yield word
    for n in STEM_LENGTHS:
        if len(word) > n:
            yield word[:n] + "*"


def _common_terms(examples: DataFrame, least_share: float, least_ratio: float) -> list[str]:
    """Terms in at least least_share of the toxic examples (and in five) whose share there is least_ratio times that in the others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
                words = {w.strip(_EDGES) for w in text.as_py().lower().split()}
                seen[int(label)].update({t for w in words if w for t in _terms(w)})
        for label, terms in seen.items():
            kept = list(terms)
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([float(label)] * len(kept), pa.float64()),
                                              pa.array([terms[t] for t in kept], pa.int64())], names=["term", "label", "n"])

    texts = examples.where("text is not null").groupBy("text").agg(F.max("label").alias("label"))
    toxic, clean = texts.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not toxic or not clean:
        return []
    counts = (texts.mapInArrow(count, "term string, label double, n long").groupBy("term")
              .agg(F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("label"))).alias("clean"))
              .where((F.col("toxic") >= max(5.0, least_share * toxic))
                     & (F.col("toxic") / toxic >= least_ratio * (F.col("clean") + 0.5) / clean)))
    # at least least_share of the texts have each term, so there are few of them
    return sorted(r.term for r in counts.collect())


def learn_lexicon(examples: DataFrame, docs: DataFrame, labels: DataFrame, least_share: float = 0.02,
                  least_ratio: float = 8.0) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with the logarithm of how much likelier they are there.

    The examples, a bounded draw of (text, label), propose terms by half the demands. These terms are then counted
    in every one of the docs (id, text) that labels (id, label) name; a term is kept if it is in at least least_share of the toxic
    texts (and in five), and its share there is least_ratio times that in the others. Texts are counted once
    however often they are repeated. Only ids and the terms found are shuffled, never texts.
    """
    place = {term: i for i, term in enumerate(_common_terms(examples, least_share / 2, least_ratio / 2))}
    if not place:
        return {}

    @F.pandas_udf("array<int>")
    def terms_in(texts: pd.Series) -> pd.Series:
        words = ({w.strip(_EDGES) for w in text.lower().split()} for text in texts)
        return pd.Series([np.array(sorted({place[t] for w in found for t in _terms(w) if t in place}), np.int32) for found in words],
                         dtype=object)

    found = (docs.where("text is not null").select("id", F.xxhash64("text").alias("key"), terms_in("text").alias("terms"))
             .join(labels, "id").groupBy("key").agg(F.max("label").alias("label"), F.first("terms").alias("terms")).checkpoint())
    toxic, clean = found.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    counts = found.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).collect()  # a row per proposed term
    terms = list(place)
    return {terms[r.term]: math.log(r.toxic / toxic) - math.log((r.clean + 0.5) / clean) for r in counts
            if r.toxic >= max(5.0, least_share * toxic) and r.toxic / toxic >= least_ratio * (r.clean + 0.5) / clean}


def text_features(text: str | None, lexicon: dict[str, float]) -> tuple[float, ...]:
    """The values named in FEATURES; all zero for null, empty and blank texts."""
    words = (text or "").split()
    if not words:
        return (0.0,) * len(FEATURES)
    low = [w.strip(_EDGES) for w in text.lower().split()]
    marked = [i for i, w in enumerate(low) if any(t in lexicon for t in _terms(w))]
    you = 0
    for i in marked:
        you += not YOU.isdisjoint(low[max(0, i - _NEAR): i + _NEAR + 1])
    mixed = [w for w in low if not w.isalpha() and any(map(str.isalpha, w))]
    hidden = sum(any(t in lexicon for t in _terms(w.translate(_PLAIN).replace(".", "").replace("-", "").replace("*", "")))
                 for w in mixed)
    letters = sum(map(len, low)) or 1
    return (math.log1p(len(marked)), len(marked) / len(words), float(len({low[i][:STEM_LENGTHS[0]] for i in marked})),
            you / len(words), sum(map(str.isupper, words)) / len(words),
            (text.count("!") + text.count("?")) / letters, len(mixed) / len(words), float(hidden))


def features(text: Column, lexicon: dict[str, float]) -> Column:
    """All features of whole texts as an array column."""
    @F.pandas_udf("array<double>")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(text_features(t, lexicon)) for t in texts], dtype=object)

    return of_texts(text)


class ToxicityModel:
    """A lexicon, trees over the text features, and the calibration of the trees' score."""

    def __init__(self, lexicon: dict[str, float], trees: GBTClassificationModel | None, calibration: IsotonicRegressionModel | None):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def score(self, docs: DataFrame, text_col: str = "text", as_col: str = "toxicity") -> DataFrame:
        """Add the probability, 0 to 1, that a text is toxic; without a trained model every score is 0."""
        if self.trees is None:
            return docs.withColumn(as_col, F.lit(0.0))
        columns = docs.columns
        inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(text_col).alias("text")) \
            .withColumn("x", features(F.col("text"), self.lexicon)).drop("text")
        scored = self.calibration.transform(_margin(self.trees, inner))
        return scored.select(*[F.col("doc")[c].alias(c) for c in columns if c != as_col],
                             F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias(as_col))


def _vectors(table: DataFrame) -> DataFrame:
    named = table.select("*", *[F.col("x")[i].alias(f"x_{i}") for i in range(len(FEATURES))])
    return VectorAssembler(inputCols=[f"x_{i}" for i in range(len(FEATURES))], outputCol="vector").transform(named)


def _margin(trees: GBTClassificationModel, table: DataFrame) -> DataFrame:
    return trees.transform(_vectors(table)).withColumn("margin", vector_to_array("probability")[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, trees: int = 20, depth: int = 4, seed: int = 7,
                   id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from the documents that labels, rows of (id_col, label), name as toxic (1) or not (0).

    The trees and the calibration learn from about EXAMPLES labels at most, drawn by a hash of the id; the
    lexicon's terms are counted in all labelled texts. Labels that are null or
    neither 0 nor 1 are left out. A quarter of the texts drawn is kept from the trees
    and used to calibrate their score. Without both labels there is nothing to
    learn and every text scores 0.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col("label").cast("double").alias("label")).where("label in (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    share = EXAMPLES / max(EXAMPLES, known.count())
    few = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    drawn = texts.join(F.broadcast(few), "id").select("text", "label").checkpoint()  # few has about EXAMPLES rows at most
    lexicon = learn_lexicon(drawn, texts, known)
    table = drawn.select("label", (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0).alias("calibrates"),
                         features(F.col("text"), lexicon).alias("x")).checkpoint()
    if table.groupBy("calibrates", "label").count().count() < 4:
        return ToxicityModel(lexicon, None, None)
    boosted = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=depth, seed=seed) \
        .fit(_vectors(table.where("not calibrates")).select("vector", "label").repartition(4))
    isotonic = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated")
    return ToxicityModel(lexicon, boosted, isotonic.fit(_margin(boosted, table.where("calibrates")).select("margin", "label")))
