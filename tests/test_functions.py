"""Edge cases of the cleaning expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from velostar.functions import clean


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("r")).first()["r"]


def test_upper_is_full_unicode_without_trimming(spark):
    assert one(spark, clean.upper_text, "mañana ") == "MAÑANA "
    assert one(spark, clean.upper_text, "miércoles") == "MIÉRCOLES"


@pytest.mark.parametrize("text,expected", [
    ("sí", True), ("SÍ", True), ("si", False), ("sí ", False),
    ("sí", False), ("no", False), (None, False),
])
def test_flag_is_true_only_for_precomposed_si(spark, text, expected):
    assert one(spark, clean.flag, text) is expected


@pytest.mark.parametrize("text,expected", [("ninguna", None), ("promo5", "PROMO5"), (None, None)])
def test_sentinel_becomes_null(spark, text, expected):
    assert one(spark, clean.null_if_sentinel, text) == expected


@pytest.mark.parametrize("text,expected", [
    # Made-up card numbers for the test.
    ("4111-1111-1111-0042", "0042"), ("1-2", "12"), ("9123 4567 8901 2345 ", "345 "), (None, None),
])
def test_mask_card_keeps_last_four_characters(spark, text, expected):
    assert one(spark, clean.mask_card, text) == expected


@pytest.mark.parametrize("text,scale,expected", [
    ("0.15", 2, Decimal("0.15")), ("1.005", 2, Decimal("1.01")), ("-1.005", 2, Decimal("-1.01")),
    ("0.15", 0, Decimal("0")), ("2.50", 0, Decimal("3")), ("9.99", 0, Decimal("10")),
])
def test_amount_rounds_half_away_from_zero(spark, text, scale, expected):
    assert one(spark, lambda c: clean.amount(c, scale), text) == expected


@pytest.mark.parametrize("text,expected", [("12.5", 13), ("-2.5", -3), ("15.0", 15), ("7", 7)])
def test_integer_rounds_half_away_from_zero(spark, text, expected):
    assert one(spark, clean.integer, text) == expected


def test_malformed_text_fails_the_job(spark):
    with pytest.raises(Exception):
        one(spark, clean.integer, "doce")
    with pytest.raises(Exception):
        one(spark, clean.as_date, "31/12/2022")


def test_dates_and_timestamps(spark):
    assert one(spark, clean.as_date, "2022-12-31 23:59:59") == dt.date(2022, 12, 31)
    assert one(spark, clean.as_timestamp, "2022-01-01 08:40:42") == dt.datetime(2022, 1, 1, 8, 40, 42)


def test_literal_keeps_wall_clock_time(spark):
    value = dt.datetime(2024, 5, 15, 0, 0, 0)
    got = spark.range(1).select(clean.literal(value).alias("t")).first()["t"]
    assert got == value
    assert spark.range(1).select(clean.literal(value).alias("t")).schema["t"].dataType.simpleString() == "timestamp_ntz"


def test_hour_start_and_epoch_stay_on_the_wall_clock(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT CAST('2023-03-12 02:30:00' AS TIMESTAMP_NTZ) AS t")
        row = df.select(clean.hour_start("t").alias("h"), clean.epoch_micros("t").alias("e")).first()
        assert row.h == dt.datetime(2023, 3, 12, 2, 0)
        assert row.e == int((dt.datetime(2023, 3, 12, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
