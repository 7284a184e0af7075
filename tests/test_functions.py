"""Tests for column expressions against examples and Python references. All notes are synthetic."""

import datetime as dt
import hashlib
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chartmill.functions.parsing import (
    age_at,
    parse_amount,
    parse_date,
    parse_timestamp,
)
from chartmill.functions.rows import hash_columns
from chartmill.functions.splits import SplitRatios, hash_bucket, bucket_to_split
from chartmill.functions.text import canonical_code, clean_note, survives_cleaning
from tests.sessions import session_settings


def evaluate_expression(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", expression("value")).collect())


def assert_maps(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_clean_note(spark):
    expected = {
        None: None,
        " \t\n": None,
        "  Chest   PAIN\tx2 ": "chest pain x2",
        "Stable.\nElectronically signed by Dr. A\nReturn in 2w": "stable. return in 2w",
        "Cough. This document is CONFIDENTIAL. Fever.": "cough.",
        "ok Printed on 1/2/2024 p1": "ok",
        "ok printed on ١/٢/٢٠٢٤": "ok",
        "Printed on 1/2/24": "printed on 1/2/24",
        "[Auto-Generated] stub": None,
        "electronically  signed by X": "electronically signed by x",
        "a [auto-generated] b\rc d": "a",
        "a [auto-generated] b\r\nc": "a c",
        "a\xa0b\x1fc\u200bd": "a b c\u200bd",
        "İ ΟΔΟΣ": "i\u0307 οδος",
    }
    assert_maps(spark, clean_note, expected)


def _clean_line_by_line(text):
    boilerplate_pattern = re.compile(
        r"this document is confidential|electronically signed by|\[auto-generated]"
        r"|printed on \d\d?/\d\d?/\d{4}"
    )
    cleaned_lines = (
        boilerplate_pattern.split(line)[0] for line in text.lower().split("\n")
    )
    return " ".join(word for line in cleaned_lines for word in line.split()) or None


def test_clean_note_and_survives_cleaning_match_python_on_random_text(spark):
    tokens = [
        *" \n\n\r\t\x1c\x85\xa0 \u3000\u200b\x00$\\İΣK🙂",
        "word",
        "PRINTED on ",
        "1/2/2024",
    ]
    tokens += [
        "Electronically signed by",
        "electronİcally signed by",
        "[auto-generated]",
    ]
    rng = random.Random(1)
    texts = {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(5000)}
    expected = {text: _clean_line_by_line(text) for text in texts}
    assert_maps(spark, clean_note, expected)
    assert_maps(
        spark,
        survives_cleaning,
        {raw: bool(cleaned) for raw, cleaned in expected.items()},
    )


def test_very_long_notes_are_cleaned_without_truncation(spark):
    texts = [
        "word " * 200_000 + "END",
        " " * 500_000 + "END",
        "\n \n" * 200_000 + "END",
    ]
    assert_maps(spark, clean_note, {text: _clean_line_by_line(text) for text in texts})
    assert_maps(spark, survives_cleaning, dict.fromkeys(texts, True))


def test_canonical_code(spark):
    variants = ["E11.9", " e11.9 ", "\tE119\n", "E.1.1.9", ". E119", "\xa0e119\x1f"]
    expected = dict.fromkeys(variants, "E119") | {"E11 9": "E11 9", ".": "", None: None}
    assert_maps(spark, canonical_code, expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_text_parses_to_null_regardless_of_ansi_mode(spark, ansi):
    dates = {
        "2024-03-05T23:30:00-05:00": dt.date(2024, 3, 5),
        " 2024-3 ": dt.date(2024, 3, 1),
        "2024": dt.date(2024, 1, 1),
    } | dict.fromkeys(["unknown", "01/02/2020", "2020-02-30", "", None])
    dates |= dict.fromkeys(["\x012020-01-01", "2020-01-01\x00", "2020-01-01\x7f"])
    epoch_seconds = {
        "1970-01-02": 86_400,
        " 1970-01-01 00:00:07 ": 7,
        "1970-01-01T00:00:00-01:30": 5_400,
    } | dict.fromkeys(["1970-1-1", "1970-01-01T24:00:00", "1970-01-01T00:00:00+18:01"])
    amounts = {" -7.5": Decimal("-7.50")} | dict.fromkeys(
        ["1,200.00", "1e3", "1.234", "n/a"]
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, parse_date, dates)
        assert_maps(
            spark, lambda column: F.unix_seconds(parse_timestamp(column)), epoch_seconds
        )
        assert_maps(spark, parse_amount, amounts)


def test_age_uses_365_day_years_and_truncates_toward_zero(spark):
    expected = {
        "2020-06-04": 39,
        "2020-06-05": 40,
        "1980-01-01": 0,
        "1979-01-01": -1,
        "?": None,
    }
    assert_maps(
        spark,
        lambda day: age_at(parse_date(day), F.lit(dt.date(1980, 6, 15))),
        expected,
    )


def test_hash_bucket_uses_full_digest(spark):
    keys = ["", "é", " E1", *(f"E{n}" for n in range(3000))]
    expected = {
        k: int.from_bytes(hashlib.md5(k.encode()).digest(), "big") % 100 for k in keys
    }
    assert_maps(spark, hash_bucket, expected | {None: None})


def test_splits_change_exactly_at_cut_points(spark):
    splits_for_buckets_69_70_84_85 = {
        "E1": "train",
        "E48": "val",
        "E58": "val",
        "E114": "test",
        None: None,
    }
    assert_maps(
        spark,
        lambda key: bucket_to_split(hash_bucket(key)),
        splits_for_buckets_69_70_84_85,
    )


@pytest.mark.parametrize(
    ("train", "val", "cuts"),
    [(0.7, 0.15, (70, 85)), (0.8, 0.2, (80, 100)), (0.7, 0.2, (70, 89))],
)
def test_cut_points_are_truncated(train, val, cuts):
    assert SplitRatios(train, val).cut_points == cuts


@pytest.mark.parametrize(
    ("train", "val"), [(-0.1, 0.5), (0.9, 0.2), (float("nan"), 0.1)]
)
def test_invalid_ratios_are_rejected(train, val):
    with pytest.raises(ValueError):
        SplitRatios(train, val)


def test_hash_columns_distinguishes_similar_rows(spark):
    values = [None, "", "-", "a", "1:a", "a-", "0:"]
    df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a string, b string"
    )
    assert df.select(hash_columns(["a", "b"])).distinct().count() == len(values) ** 2
