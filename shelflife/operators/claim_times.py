"""What lengthens or shortens the time to a warranty claim."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from math import exp

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.current import CurrentView
from shelflife.functions.dates import DEFAULT_CUTOFF, SALES_START
from shelflife.functions.rules import NON_PHYSICAL, physical
from shelflife.sources.tables import RetailTables

FACTORS = ("category_name", "country")
RESULT = "factor string, level string, estimate double"


def observed_times(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                   non_physical=NON_PHYSICAL) -> DataFrame:
    """(category_name, country, log_price, time, claimed): days from each sale to its first claim, or to the cutoff if it has none yet."""
    v = CurrentView(tables, cutoff, start)
    first = F.array_min(F.transform("claim_days", lambda day: day["claim_date"]))
    claimed = first.isNotNull() & (first <= F.lit(cutoff))
    goods = (v.product_category("inner").where(physical(F.col("category_name"), non_physical) & (F.col("price") > 0))
             .select("product_id", "category_name", F.log(F.col("price").cast("double")).alias("log_price")))
    places = v.stores.where("country IS NOT NULL").select("store_id", "country")
    return (v.sales_with_claim_days().where("sale_date IS NOT NULL").join(goods, "product_id").join(places, "store_id")
            .select(*FACTORS, "log_price", (1.0 + F.datediff(F.when(claimed, first).otherwise(F.lit(cutoff)), "sale_date")).alias("time"),
                    F.when(claimed, 1.0).otherwise(0.0).alias("claimed")))


def _level_effects(x: np.ndarray, claims: np.ndarray, weights: np.ndarray, effects: np.ndarray) -> tuple[np.ndarray, float]:
    """The effects that maximise -claims.(x effects) - weights.exp(-x effects), and that maximum, by Newton's method."""
    def value(at: np.ndarray) -> float:
        return float(-claims @ (x @ at) - weights @ np.exp(-x @ at))

    best = value(effects)
    for _ in range(200):
        risk = weights * np.exp(-x @ effects)
        step = np.linalg.lstsq(x.T @ (x * risk[:, None]), x.T @ (risk - claims), rcond=None)[0]
        while not (reached := value(effects + step)) >= best - 1e-12 * abs(best) and np.abs(step).max() > 1e-14:
            step = step / 2
        effects, best = effects + step, reached
        if np.abs(step).max() < 1e-12:
            break
    return effects, best


def fit_weibull(times: DataFrame, cells: list, x: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Maximum likelihood of Weibull times: (effect of each column of ``x``, effect of log_price, shape).

    ``cells`` are the combinations of factors with their claims and means, ``x`` their
    rows of the design. Sales of a cell differ only in price and time, so six sums
    per cell are all that a Newton step needs: each step is one pass that
    shuffles a few rows, and the sales never become wide vectors.
    """
    claims = np.array([row.claims for row in cells])
    total, sales = claims.sum(), sum(row.sales for row in cells)
    # measured from their means, so that powers of the time stay small; only the intercept depends on it
    mid_time, mid_price = (sum(row[c] for row in cells) / sales for c in ("log_times", "log_prices"))
    t, p = F.log("time") - F.lit(mid_time), F.col("log_price") - F.lit(mid_price)
    claimed_t = sum(row.claimed_log_times for row in cells) - total * mid_time
    claimed_p = sum(row.claimed_log_prices for row in cells) - total * mid_price
    place = {tuple(row[factor] for factor in FACTORS): i for i, row in enumerate(cells)}

    def sums(shape: float, price: float) -> np.ndarray:
        w = F.exp(F.lit(shape) * t - F.lit(price) * p)
        found = np.zeros((len(cells), 6))
        for *cell, w0, wt, wp, wtt, wtp, wpp in times.groupBy(*FACTORS).agg(
                *[F.sum(w * c).alias(f"s{i}") for i, c in enumerate((F.lit(1.0), t, p, t * t, t * p, p * p))]).collect():
            if tuple(cell) in place:
                found[place[tuple(cell)]] = w0, wt, wp, wtt, wtp, wpp
        return found

    def fitted(at: np.ndarray, effects: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        found = sums(*at.tolist())
        effects, value = _level_effects(x, claims, found[:, 0], effects)
        return found, effects, value + total * np.log(at[0]) + at[0] * claimed_t - at[1] * claimed_p

    at = np.array([1.0, 0.0])  # shape, and price times shape
    found, effects, best = fitted(at, np.zeros(x.shape[1]))
    for _ in range(100):
        w0, wt, wp, wtt, wtp, wpp = (found * np.exp(-x @ effects)[:, None]).T
        slope = np.array([total / at[0] + claimed_t - wt.sum(), wp.sum() - claimed_p])
        bend = np.array([[total / at[0] ** 2 + wtt.sum(), -wtp.sum()], [-wtp.sum(), wpp.sum()]])
        # the levels' effects follow shape and price
        across = np.stack([-x.T @ wt, x.T @ wp], axis=1)
        follow = np.linalg.lstsq(x.T @ (x * w0[:, None]), across, rcond=None)[0]
        step = np.linalg.lstsq(bend - across.T @ follow, slope, rcond=1e-12)[0]
        while at[0] + step[0] <= 0:
            step = step / 2
        while np.abs(step).max() > 1e-10:
            trial = fitted(at + step, effects - follow @ step)
            if trial[2] >= best - 1e-12 * abs(best):
                break
            step = step / 2
        else:
            break
        at, (found, effects, best) = at + step, trial
    return effects / at[0], float(at[1] / at[0]), float(at[0])


def claim_time_factors(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START) -> DataFrame:
    """By how much category, country and price stretch the time to a claim: (factor, level, estimate).

    Fits Weibull times by maximum likelihood. Sales without a claim count for
    the time they have been watched, so recent sales don't make goods look
    better than they are. Estimates compare with the category and the country of most
    sales; above 1 claims come later. 'price, doubled' is what doubling the price does, and
    'shape, all' is above 1 if the risk grows with age. Categories and countries
    without claims have no finite estimate and are left out.
    """
    times = observed_times(tables, cutoff, start).persist()
    try:
        return _factors(times)
    finally:
        times.unpersist()


def _factors(times: DataFrame) -> DataFrame:
    spark = times.sparkSession
    # one row per category and country
    counted = times.groupBy(*FACTORS).agg(
        F.count("*").alias("sales"), F.sum("claimed").alias("claims"), F.sum(F.log("time")).alias("log_times"), F.sum("log_price").alias("log_prices"),
        F.sum(F.col("claimed") * F.log("time")).alias("claimed_log_times"), F.sum(F.col("claimed") * F.col("log_price")).alias("claimed_log_prices")).collect()
    claimed = {factor: {row[factor] for row in counted if row.claims} for factor in FACTORS}
    kept = [row for row in counted if all(row[factor] in claimed[factor] for factor in FACTORS)]
    levels = {}
    for factor in FACTORS:
        sales = Counter()
        for row in kept:
            sales[row[factor]] += row.sales
        levels[factor] = sorted(sales, key=lambda level: (-sales[level], level.encode()))
    if not kept:
        return spark.createDataFrame([], RESULT)
    dummies = [(factor, level) for factor in FACTORS for level in levels[factor][1:]]
    design = np.array([[1.0, *[float(row[factor] == level) for factor, level in dummies]] for row in kept])
    (_, *effects), price, shape = fit_weibull(times, kept, design)
    found = {pair: exp(effect) for pair, effect in zip(dummies, effects, strict=True)}
    rows = [(factor.removesuffix("_name"), level, found.get((factor, level), 1.0)) for factor in FACTORS for level in levels[factor]]
    return spark.createDataFrame([*rows, ("price", "doubled", 2 ** price), ("shape", "all", shape)], RESULT)
