"""Reading CSV and text, parsing lines, ingest with quarantine, cached and published tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from tabula.catalog import CELL_FIELDS, SURVEY_FIELDS
from tabula.functions.numbers import parse_number
from tabula.sources import (
    cached,
    infer_schema,
    ingest_csv,
    parse_delimited,
    parse_whitespace,
    preview,
    publish_view,
    read_csv,
    read_lines,
    reject_tokens,
)


def _write(path: str, name: str, data: bytes) -> str:
    os.makedirs(path, exist_ok=True)
    target = os.path.join(path, name)
    with open(target, "wb") as fh:
        fh.write(data)
    return target


def test_read_csv_infers_types_with_crlf_and_no_final_newline(spark, scratch):
    path = _write(scratch, "a.csv", b"k,a b,x,y,label\r\n1,1.5,NA,,True\r\n2,2,3,4,False")
    df = read_csv(spark, path)
    assert df.dtypes == [("k", "int"), ("a b", "double"), ("x", "string"), ("y", "int"), ("label", "boolean")]
    assert df.collect()[0]["y"] is None
    with_na = read_csv(spark, path, null_value="NA")
    assert dict(with_na.dtypes)["x"] == "int"
    assert [r["x"] for r in with_na.orderBy("k").collect()] == [None, 3]


def test_line_endings_read_the_same(spark, scratch):
    lf = _write(scratch + "/lf", "a.csv", b"a,b\n1,x\n2,y\n")
    crlf = _write(scratch + "/crlf", "a.csv", b"a,b\r\n1,x\r\n2,y")
    assert sorted(read_csv(spark, lf).collect()) == sorted(read_csv(spark, crlf).collect())


def test_infer_schema_reports_positions_and_types(spark, scratch):
    path = _write(scratch, "p.csv", b"case,site,age\n3000000272,2,1\n5,3,NA\n")
    rows = infer_schema(spark, path).orderBy("pos").collect()
    assert [(r.pos, r.name, r.type, r.nullable) for r in rows] == [
        (0, "case", "bigint", True),
        (1, "site", "int", True),
        (2, "age", "string", True),
    ]


def test_read_lines_splits_on_lf_crlf_and_cr(spark, scratch):
    path = _write(scratch, "t.txt", b"a\r\nb\rc\n\nd\r")
    assert [r.value for r in read_lines(spark, path).collect()] == ["a", "b", "c", "", "d"]


def test_parse_delimited_handles_odd_lines(spark):
    # Made-up biopsy lines, damaged on purpose for the test.
    header = ",".join(["id", *CELL_FIELDS])
    lines = spark.createDataFrame(
        [
            (0, header),
            (1, "1,5,1,1,1,2,1,3,1,1,2"),
            (2, "2,5,1,1,1,2,?,3,1,1,2"),  # marker in field 6: rejected
            (3, "3,5,1,1,1,2, ?,3,1,1,4"),  # blank before the marker: kept, NULL
            (4, " 4, 5, 4, 4, 5, 7, 10, 3, 2, 1, 2\r"),
            (5, "5,5,1"),  # cut short
            (6, ""),
            (7, "7,5,1,1,1,2,1,3,1,1,2,junkjunk"),
        ],
        "line_no long, value string",
    )
    out = {r.line_no: r for r in parse_delimited(lines, CELL_FIELDS, reject={6: "?"}).collect()}
    assert sorted(out) == [0, 1, 3, 4, 5, 6, 7]
    assert all(v is None for v in list(out[0].asDict().values())[1:])
    assert out[1]["class"] == 2.0 and out[1]["clump_thickness"] == 5.0
    assert out[3]["bare_nuclei"] is None and out[3]["class"] == 4.0
    assert out[4]["bare_nuclei"] == 10.0 and out[4]["class"] == 2.0
    assert out[5]["clump_thickness"] == 5.0 and out[5]["unif_cell_size"] == 1.0 and out[5]["class"] is None
    assert all(v is None for v in list(out[6].asDict().values())[1:])
    assert out[7]["class"] == 2.0


def test_reject_tokens_keeps_everything_but_the_exact_marker(spark):
    lines = spark.createDataFrame(
        [(1, "a,b,c,d,e,f,?,h"), (2, "a,b,c,d,e,f, ?,h"), (3, "a,b"), (4, "")], "line_no long, value string"
    )
    assert sorted(r.line_no for r in reject_tokens(lines, 6, "?").collect()) == [2, 3, 4]


def test_parse_whitespace_with_and_without_sentinel(spark):
    # Made-up survey lines with markers, tabs and a short line.
    lines = spark.createDataFrame(
        [
            (1, "    .    1   28    0    0    2    2   15   13    .    1  128   24    5"),
            (2, "\t18\t2 43 0 2 0 1 27 14 5 5 168 41 5 99"),
            (3, " 7.4 .5 1 2 3 4 5 6 7 8 9 10"),  # twelve fields only
            (4, ""),
        ],
        "line_no long, value string",
    )
    plain = {r.line_no: r for r in parse_whitespace(lines, SURVEY_FIELDS).collect()}
    assert plain[1]["STR"] is None and plain[1]["OBS"] == 1.0 and plain[1]["NLV"] is None
    assert plain[2]["MST"] == 5.0 and plain[2]["STR"] == 18.0
    assert plain[3]["STR"] == 7.4 and plain[3]["OBS"] == 0.5 and plain[3]["AGLP"] is None
    assert all(v is None for v in list(plain[4].asDict().values())[1:])
    coded = {r.line_no: r for r in parse_whitespace(lines, SURVEY_FIELDS, missing=["."]).collect()}
    assert coded[1]["STR"] == -1.0 and coded[1]["NLV"] == -1.0
    assert coded[3]["OBS"] == 0.5 and coded[3]["MST"] is None
    assert coded[4]["STR"] is None


def test_ingest_csv_quarantines_bad_rows_with_their_line(spark, scratch):
    # Made-up rows; some are incomplete or unparsable on purpose.
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("q", T.IntegerType())]
    )
    path = _write(
        scratch + "/in",
        "w.csv",
        b"id,x,q\n1,0.5,5\n2,,6\n3,NaN,7\n4,abc,8\n5,1.5,5\n5,1.5,5\n6,7d,5\n",
    )
    clean, bad = ingest_csv(spark, path, schema, scratch + "/out")
    assert sorted(tuple(r) for r in clean.collect()) == [(1, 0.5, 5), (5, 1.5, 5), (5, 1.5, 5)]
    assert clean.columns == ["id", "x", "q"]
    assert sorted((r.line, r.reason) for r in bad.collect()) == [
        ("2,,6", "missing"),
        ("3,NaN,7", "nan"),
        ("4,abc,8", "unparsable"),
        ("6,7d,5", "unparsable"),
    ]


def test_cache_publish_and_preview(spark):
    df = spark.createDataFrame([(i % 7, float(i)) for i in range(50)], "k long, v double")
    with cached(df) as kept:
        assert kept.count() == 50
        assert kept.is_cached
    assert not df.is_cached
    view = publish_view(df, "tabula_test_view")
    other = spark.newSession()
    assert other.table("global_temp.tabula_test_view").count() == 50
    assert view.count() == 50
    top = preview(df, 3, order_by=["k", "v"]).collect()
    assert top == [Row(k=0, v=0.0), Row(k=0, v=7.0), Row(k=0, v=14.0)]


def test_parse_whitespace_applies_an_explicit_schema(spark):
    schema = T.StructType(
        [T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType()), T.StructField("c", T.DoubleType())]
    )
    lines = spark.createDataFrame([(1, "  7.9 . 3"), (2, "")], "line_no long, value string")
    out = {r.line_no: r for r in parse_whitespace(lines, schema).collect()}
    assert parse_whitespace(lines, schema).dtypes == [("line_no", "bigint"), ("a", "int"), ("b", "double"), ("c", "double")]
    assert (out[1].a, out[1].b, out[1].c) == (7, None, 3.0)
    assert (out[2].a, out[2].b, out[2].c) == (None, None, None)


def test_ingest_rejects_what_it_cannot_place(spark, scratch):
    schema = T.StructType.fromDDL("a int, b double")
    spark.createDataFrame([("a,b",), ("1,2.0",), ("3,4.0,99",)], "value string").coalesce(1).write.text(f"{scratch}/in")
    clean, bad = ingest_csv(spark, f"{scratch}/in", schema, f"{scratch}/out")
    assert [tuple(r) for r in clean.collect()] == [(1, 2.0)]
    assert [tuple(r) for r in bad.collect()] == [("3,4.0,99", "unparsable")]
    spark.createDataFrame([("b,a",), ("2.0,1",)], "value string").coalesce(1).write.text(f"{scratch}/moved")
    with pytest.raises(ValueError, match="another order"):
        ingest_csv(spark, f"{scratch}/moved", schema, f"{scratch}/out2")


def test_only_plain_numbers_are_numbers(spark):
    texts = ["7", " -1.5e2 ", ".5", "7d", "5f", "0x1p3", "NaN", "Infinity", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t")).collect()
    assert [r[0] for r in found] == [7.0, -150.0, 0.5] + [None] * 7
