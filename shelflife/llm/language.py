"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams in order. A
document goes to the language whose order differs least from its own: each of
its n-grams adds how far out of place it is in the profile, or the whole
profile's length if the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 400
UNDETERMINED = "und"
_BREAK = 1  # stands for everything between words
_CHUNK = 1 << 20
_MERGE_TEXTS = 500


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters and their counts.

    Letters are lower-cased, and whatever lies between words counts as one
    break. A gram packs its characters' code points into one integer; grams
    with a break inside, or of breaks only, are left out.
    """
    found, counts = [], []
    for at in range(0, len(text or ""), _CHUNK):
        codes = np.frombuffer(text[at: at + _CHUNK].lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        codes = np.concatenate([[_BREAK], np.where(_letters()[codes], codes, _BREAK), [_BREAK]])
        codes = codes[np.concatenate([[True], (codes[1:] != _BREAK) | (codes[:-1] != _BREAK)])]
        solid = codes != _BREAK
        if not solid.any():
            continue
        pairs = codes[:-1] << 21 | codes[1:]
        triples = pairs[:-1] << 21 | codes[2:]
        grams, n = np.unique(np.concatenate([codes[solid], pairs, triples[solid[1:-1]]]), return_counts=True)
        found.append(grams)
        counts.append(n)
    return _summed(found, counts)


def _summed(found: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if len(found) == 1:
        return found[0], counts[0]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, at = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def language_profiles(examples: DataFrame, text_col: str = "text", lang_col: str = "lang",
                      length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """Learn each language's most frequent n-grams, in order, from all labelled texts.

    Rows without a text or a language are left out. Counts are summed within
    each task before the shuffle; only the finished profiles come to the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                grams, n = _summed([g for g, _ in parts], [n for _, n in parts])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                                                 names=["lang", "gram", "n"])

        held: dict[str, list] = {}
        seen = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                held.setdefault(lang, []).append(letter_ngrams(text.as_py()))
                seen += 1
                if seen % _MERGE_TEXTS == 0:
                    held = {k: [_summed([g for g, _ in v], [n for _, n in v])] for k, v in held.items()}
        yield from summed()

    labelled = examples.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    grams = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in top.select("lang", "gram", "rank").orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def predict_language(text: Column, profiles: dict[str, list[int]], length: int = PROFILE_LENGTH) -> Column:
    """The nearest profile of a whole text, as a struct (lang, score).

    score is 1 for a text in the profile's very order and 0 for one that shares
    no n-gram with it. A text that is null or has no letters is undetermined,
    with score 0, and so is every text if there are no profiles. Of equally
    near languages the first in alphabetical order is taken.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([g for grams in profiles.values() for g in grams], np.int64))
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int32)  # the last row is for grams in no profile
    for i, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        grams, counts = letter_ngrams(text)
        if not len(grams) or not langs:
            return UNDETERMINED, 0.0
        grams = grams[np.lexsort((grams, -counts))[:length]]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        places = ranks[np.where(known[at] == grams, at, len(known))]
        out = np.where(places < 0, length, np.minimum(np.abs(places - np.arange(len(grams))[:, None]), length)).sum(0)
        best = int(out.argmin())
        return langs[best], 1 - float(out[best]) / (length * len(grams))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    # so marked, it runs once for each text, however often its result is used
    return predict.asNondeterministic()(text)
