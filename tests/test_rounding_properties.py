"""Rounding and banding against plain-Python models over generated values."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perigee.functions.bands import PROXIMITY_BANDS, SIZE_BANDS, proximity_category, size_category
from perigee.functions.rounding import round_half_away


def python_round(x: float, places: int) -> float:
    """x times 10^places in double arithmetic, rounded half away from zero, divided back."""
    scaled = x * float(10**places)
    whole = Decimal(repr(scaled)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return float(whole) / float(10**places)


def band_label(x, bands, otherwise):
    if x is None:
        return otherwise
    for bound, label in bands:
        if x < bound:
            return label
    return otherwise


values = st.one_of(
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda i: i / 1000 + 0.0005),
    st.sampled_from([0.145, 0.0099996, 0.01, 0.1, 1.0, 1e6, 1e7, 5e7, -0.0, 2.5, -2.5]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(values, min_size=1, max_size=300))
def test_rounding_matches_python_model(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select(*[round_half_away(F.col("x"), n).alias(f"r{n}") for n in (2, 4, 6)]).collect()
    for x, row in zip(xs, got):
        for n in (2, 4, 6):
            expected = python_round(x, n)
            assert row[f"r{n}"] == expected or (row[f"r{n}"] == 0 and expected == 0), (x, n)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), values), min_size=1, max_size=300))
def test_bands_match_python_model(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select(size_category(F.col("x")).alias("s"), proximity_category(F.col("x")).alias("p")).collect()
    for x, row in zip(xs, got):
        assert row["s"] == band_label(x, SIZE_BANDS, "Very Large (1km+)")
        assert row["p"] == band_label(x, PROXIMITY_BANDS, "Distant (50M+ km)")
