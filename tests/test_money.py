"""Tests for monetary rounding and aggregation, using Python's Decimal as the reference."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

from citytrips.functions import money
from tests.tables import INF, NAN


def test_rounding_matches_decimal_half_up(spark):
    rng = random.Random(3)
    midpoints = [
        (rng.randrange(10 ** rng.randint(1, 9)) + 0.5) / 100 for _ in range(2000)
    ]
    amounts = [
        0.0,
        0.004,
        0.005,
        1.005,
        1.15,
        2.675,
        1e-300,
        99_999_999.994,
        *midpoints,
    ]
    amounts += [
        math.nextafter(midpoint, toward)
        for midpoint in midpoints
        for toward in (0, INF)
    ]
    amounts += [rng.uniform(0, 500) for _ in range(2000)]
    df = spark.createDataFrame(pa.table({"amount": amounts + [-x for x in amounts]}))

    rounded_df = df.select(
        "amount", money.to_money("amount"), money.rounded_cents("amount")
    )

    for amount, actual, cents in rounded_df.collect():
        expected = Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert (actual, cents) == (expected, expected * 100)


def test_non_finite_or_out_of_range_amounts_return_null(spark):
    amounts = [NAN, INF, -INF, 99_999_999.995, -99_999_999.995, 1e300]
    df = spark.createDataFrame(pa.table({"amount": amounts}))

    converted_df = df.select(money.fits_money("amount"), money.to_money("amount"))

    assert set(converted_df.collect()) == {(False, None)}


def test_mean_cents_rounds_once_half_away_from_zero(spark):
    df = spark.createDataFrame(
        pa.table({"cents": [5, -5, 4, 7, 0], "trips": [2, 2, 3, 4, 9]})
    )

    means = df.select(money.mean_cents("cents", "trips")).collect()

    assert [mean for (mean,) in means] == [3, -3, 1, 2, 0]


def test_format_dollars_uses_two_decimals_and_preserves_null(spark):
    df = spark.createDataFrame(pa.table({"price": [12.5, 1234.567, None]}))

    formatted = df.select(money.format_dollars("price")).collect()

    assert [text for (text,) in formatted] == ["12.50 $", "1234.57 $", None]
