"""Column helpers: exact half-away-from-zero ratios, calendar days, elapsed time, score validity."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from mercato.functions.expressions import calendar_days, elapsed_hours, is_valid_score, ratio, score_value


def _expected(num: Decimal, den: Decimal, factor: int, scale: int):
    if den == 0:
        return None
    return (num * factor / den).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_ratio_matches_exact_decimal_rounding(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        den = Decimal(rng.randint(-10**7, 10**7)) / 100
        num = Decimal(rng.randint(-10**9, 10**9)) / 100
        rows.append((num, den))
    # Exact ties at the last kept digit, in both signs, and a zero denominator.
    rows += [(Decimal("45.01") + Decimal("45.00"), Decimal("2")), (Decimal("-0.05"), Decimal("2")), (Decimal("1"), Decimal("0"))]
    df = spark.createDataFrame(rows, "num decimal(20,2), den decimal(20,2)")
    got = df.select("num", "den", ratio("num", "den").alias("r"), ratio("num", "den", factor=100).alias("pct")).collect()
    for r in got:
        assert r.r == _expected(r.num, r.den, 1, 2), r
        assert r.pct == _expected(r.num, r.den, 100, 2), r


def test_ratio_of_counts_and_a_twelve_digit_case(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (123456789012, 7)], "a bigint, b bigint")
    got = [r.x for r in df.select(ratio("a", "b", factor=100).alias("x")).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("1763668414457.14")]


def test_calendar_days_ignore_time_and_hours_are_exact(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2017, 12, 5, 23, 0), dt.datetime(2017, 12, 10, 1, 0))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(calendar_days("a", "b").alias("d"), elapsed_hours("a", "b").alias("h")).first()
    assert row.d == 5 and row.h == 98.0


def test_only_single_digit_one_to_five_is_a_score(spark):
    # Made-up score values, junk included.
    values = ["1", "5", " 5", "0", "6", "x", "", None, "55"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [(r.ok, r.v) for r in df.select(is_valid_score("s").alias("ok"), score_value("s").alias("v")).collect()]
    assert got == [(True, 1), (True, 5)] + [(False, None)] * 7


def test_elapsed_time_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:  # clocks went forward at that midnight
        df = spark.sql("SELECT TIMESTAMP_NTZ '2017-10-15 00:00:00' AS a, TIMESTAMP_NTZ '2017-10-16 00:00:00' AS b")
        assert df.select(elapsed_hours("a", "b")).first()[0] == 24.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
