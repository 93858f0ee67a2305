"""Cleaning steps, column helpers and quarantine."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabula.functions import flag_to_int, flag_to_text, parse_number, to_truncated_int
from tabula.operators import cleaning
from tabula.operators.quarantine import quarantine
from tabula.sources.lines import parse_whitespace


def test_casts_follow_try_cast_rules(spark):
    df = spark.createDataFrame([("NA", "5.7", True), ("1.5", "-5.7", False), (None, "x", None)], "a string, b string, c boolean")
    out = df.select(
        parse_number("a").alias("a"),
        to_truncated_int("b").alias("b"),
        flag_to_int("c").alias("ci"),
        flag_to_text("c").alias("ct"),
    ).collect()
    assert [tuple(r) for r in out] == [(None, 5, 1, "true"), (1.5, -5, 0, "false"), (None, None, None, None)]


def test_cast_columns_in_one_projection(spark):
    df = spark.createDataFrame([("7", "3.5", True)], "age string, foot string, flag boolean")
    out = cleaning.cast_columns(df, {"age": "int", "foot": "double", "flag": "string"}).first()
    assert (out.age, out.foot, out.flag) == (7, 3.5, "true")


def test_derive_label_keeps_source(spark):
    df = spark.createDataFrame([("7",), ("5.7",), ("-5.7",), ("NA",), ("",)], "age string")
    out = cleaning.derive_label(df, "age").collect()
    assert [(r.age, r.label) for r in out] == [("7", 7), ("5.7", 5), ("-5.7", -5), ("NA", None), ("", None)]


def test_drop_missing_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    assert [r.x for r in cleaning.drop_missing(df).collect()] == [1.0]


def test_filter_rows_null_passes_neither_way(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "label boolean")
    assert cleaning.filter_rows(df, F.col("label")).count() == 1
    assert cleaning.filter_rows(df, ~F.col("label")).count() == 1


def test_token_sentinel_and_replacement_steps(spark):
    df = spark.createDataFrame([("7.4", "a,b,?"), (".", "a,b,c"), ("", None), (".5", "?")], "v string, line string")
    enc = cleaning.encode_missing(df, ["v"]).collect()
    assert [r.v for r in enc] == [7.4, -1.0, -1.0, 0.5]
    kept = cleaning.drop_token_rows(df, "line", "?", position=2)
    assert kept.count() == 3
    nums = spark.createDataFrame([(0.0, 1.0), (-1.0, 2.0), (None, 3.0), (-3.0, 1.0)], "a double, b double")
    assert cleaning.drop_sentinel_rows(nums, ["a", "b"]).collect()[0].a == 0.0
    assert cleaning.drop_sentinel_rows(nums, ["a", "b"]).count() == 1
    texts = spark.createDataFrame([("true",), ("false",), (None,)], "t string")
    assert [r.t for r in cleaning.replace_value(texts, "t", "true", "1").collect()] == ["1", "false", None]


def test_recode_and_nullify(spark):
    # Made-up field-sheet rows with dirty spellings.
    df = spark.createDataFrame([("Vic", "m", "NA"), ("other ", "f", "3"), ("VIC", "M", "4")], "Pop string, sex string, age string")
    out = cleaning.recode_categories(df, {"Pop": {"Vic": 1, "other": 2}, "sex": {"m": 1, "f": 2}})
    assert [(r.Pop, r.sex) for r in out.collect()] == [(1, 1), (None, 2), (None, None)]
    assert [r.age for r in cleaning.nullify_tokens(df, ["age"]).collect()] == [None, "3", "4"]


def test_select_and_drop_keep_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`case` int, site int, `a b` int")
    assert cleaning.select_columns(df, ["a b", "case"]).columns == ["a b", "case"]
    assert cleaning.drop_columns(df, ["case", "site"]).columns == ["a b"]


def test_quarantine_first_failing_reason(spark):
    df = spark.createDataFrame(
        [(1, None, 1.0), (2, 1.0, None), (3, None, float("nan")), (4, 2.0, 3.0)], "id int, a double, b double"
    )
    checks = [("a_missing", F.col("a").isNull()), ("b_missing", F.col("b").isNull() | F.isnan("b"))]
    passed, failed = quarantine(df, checks)
    assert [r.id for r in passed.collect()] == [4]
    assert sorted((r.id, r.reason) for r in failed.collect()) == [(1, "a_missing"), (2, "b_missing"), (3, "a_missing")]
    assert passed.count() + failed.count() == df.count()
    assert not math.isnan(passed.first().b)


def test_drop_token_rows_by_column_position(spark):
    df = spark.createDataFrame([(1, "?"), (2, "x"), (3, None)], "id int, v string")
    assert sorted(r.id for r in cleaning.drop_token_rows(df, 1, "?").collect()) == [2, 3]


def test_only_decimal_numbers_are_read_from_text(spark):
    """Made-up text that Java reads as numbers: a suffix, a hexadecimal, and the name of no number."""
    texts = ["7d", "0x1p3", "NaN", "Infinity", "1_0", " 7.9 ", "-7.9e0", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    expected = [None] * 5 + [7.9, -7.9, None]
    for target in ("double", "int"):
        want = [None if x is None else x if target == "double" else int(x) for x in expected]
        assert [r.t for r in cleaning.cast_columns(df, {"t": target}).collect()] == want
        assert [r.label for r in cleaning.derive_label(df, "t", dtype=target).collect()] == want
    line = spark.createDataFrame([(1, " 7d 0x1p3\tNaN 7.5 . ")], "line_no long, value string")
    assert tuple(parse_whitespace(line, list("abcde")).first()) == (1, None, None, None, 7.5, None)
