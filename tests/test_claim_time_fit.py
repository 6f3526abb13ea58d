"""The fit of claim times, on times made up for the test."""

import numpy as np
import pytest

from shelflife.operators.claim_times import _factors


def test_every_level_is_expected_to_have_the_claims_it_has(spark):
    """What the likelihood's slopes of zero come to: a fit that stops early misses it."""
    random = np.random.default_rng(5)
    rows = [(f"C{i % 3}", f"L{i % 4}", float(np.log(5 + i % 50)), float(1 + random.integers(900)), float(random.random() < 0.3)) for i in range(400)]
    found = {(r.factor, r.level): r.estimate for r in _factors(
        spark.createDataFrame(rows, "category_name string, country string, log_price double, time double, claimed double")).collect()}
    shape, price = found["shape", "all"], np.log2(found["price", "doubled"])
    time, claimed, log_price = np.array([r[3] for r in rows]), np.array([r[4] for r in rows]), np.array([r[2] for r in rows])
    scale = np.array([found["category", r[0]] * found["country", r[1]] for r in rows]) * np.exp(price * log_price)
    expected = (time / scale) ** shape
    expected *= claimed.sum() / expected.sum()  # the intercept isn't returned
    for place in (0, 1):
        for level in {r[place] for r in rows}:
            of_level = np.array([r[place] == level for r in rows])
            assert expected[of_level].sum() == pytest.approx(claimed[of_level].sum(), rel=1e-8)
    assert (expected * log_price).sum() == pytest.approx((claimed * log_price).sum(), rel=1e-8)
