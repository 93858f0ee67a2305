"""Property tests: operators against plain-Python versions on generated inputs.

The generated inputs include ties, NULLs, NaNs, repeated keys, empty lines
and stray markers.  Each example runs Spark jobs, so the example counts are small.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tabula.operators import metrics
from tabula.operators.split import assign_part
from tabula.sources import ingest_csv
from tabula.sources.lines import parse_delimited, parse_whitespace

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(keys=st.lists(st.integers(-(2**62), 2**62), min_size=1, max_size=60), partitions=st.integers(1, 6))
def test_keyed_split_depends_only_on_the_key(spark, keys, partitions):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key long, i long")
    a = {r.i: r.part for r in assign_part(df, [0.6, 0.4], 7, "key").collect()}
    b = {r.i: r.part for r in assign_part(df.repartition(partitions), [0.6, 0.4], 7, "key").collect()}
    assert a == b
    by_key = {}
    for i, k in enumerate(keys):
        by_key.setdefault(k, set()).add(a[i])
    assert all(len(parts) == 1 for parts in by_key.values())


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=50))
def test_class_metrics_match_plain_python(spark, pairs):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")
    n = len(pairs)
    acc = sum(a == b for a, b in pairs) / n
    f1 = 0.0
    for c in {a for a, _ in pairs}:
        n_c = sum(a == c for a, _ in pairs)
        p_c = sum(b == c for _, b in pairs)
        tp = sum(a == c and b == c for a, b in pairs)
        f1 += (n_c / n) * 2 * tp / (n_c + p_c)
    out = metrics.classification_summary(df).first()
    assert out.n == n and math.isclose(out.accuracy, acc) and math.isclose(out.weighted_f1, f1, abs_tol=1e-12)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 6), st.booleans()), min_size=2, max_size=40))
def test_roc_area_is_the_pairwise_win_rate(spark, rows):
    df = spark.createDataFrame([(s / 3.0, float(y)) for s, y in rows], "score double, label double")
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    got = metrics.roc_auc(df).first().auc_roc
    if not pos or not neg:
        assert got is None
        return
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    assert math.isclose(got, wins / (len(pos) * len(neg)), abs_tol=1e-12)


TOKEN = st.one_of(st.integers(-50, 500).map(str), st.sampled_from([".", "7.4", ".5", "x", "NaN?"]))


def _py_number(tok: str | None):
    if tok is None:
        return None
    try:
        return float(tok) if re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", tok) else None
    except ValueError:
        return None


@SETTINGS
@given(
    lines=st.lists(
        st.tuples(st.lists(TOKEN, max_size=16), st.sampled_from([" ", "  ", "\t", " \t "]), st.sampled_from(["", "  ", "\t"])),
        min_size=1,
        max_size=12,
    )
)
def test_whitespace_parser_matches_str_split(spark, lines):
    names = [f"f{i}" for i in range(14)]
    texts = [lead + sep.join(toks) for toks, sep, lead in lines]
    df = spark.createDataFrame(list(enumerate(texts)), "line_no long, value string")
    got = {r.line_no: [r[n] for n in names] for r in parse_whitespace(df, names, missing=["."]).collect()}
    for i, text in enumerate(texts):
        toks = text.split()[:14]
        expect = [(-1.0 if t == "." else _py_number(t)) for t in toks] + [None] * (14 - len(toks))
        assert got[i] == expect


@SETTINGS
@given(
    lines=st.lists(
        st.lists(st.one_of(st.integers(0, 12).map(str), st.sampled_from(["?", " ?", "", " 3", "4\r", "a"])), max_size=13),
        min_size=1,
        max_size=12,
    )
)
def test_comma_parser_matches_str_split(spark, lines):
    names = [f"f{i}" for i in range(10)]
    texts = [",".join(fields) for fields in lines]
    df = spark.createDataFrame(list(enumerate(texts)), "line_no long, value string")
    got = {r.line_no: [r[n] for n in names] for r in parse_delimited(df, names, reject={6: "?"}).collect()}
    for i, text in enumerate(texts):
        fields = text.split(",")
        if len(fields) > 6 and fields[6] == "?":
            assert i not in got
            continue
        values = [_py_number(f.strip(" \t\r")) for f in fields[1:11]]
        assert got[i] == values + [None] * (10 - len(values))


VALUE = st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 50), VALUE, VALUE, st.one_of(st.none(), st.integers(3, 8))), min_size=1, max_size=30))
def test_csv_ingest_round_trip_keeps_exactly_the_complete_rows(spark, rows):
    schema = T.StructType(
        [
            T.StructField("sample_id", T.LongType()),
            T.StructField("a", T.DoubleType()),
            T.StructField("b", T.DoubleType()),
            T.StructField("quality", T.IntegerType()),
        ]
    )
    root = tempfile.mkdtemp(prefix="tabula-roundtrip-")
    spark.createDataFrame(rows, schema).write.option("header", True).csv(f"{root}/csv")
    clean, bad = ingest_csv(spark, f"{root}/csv", schema, f"{root}/out")

    def complete(r):
        return all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in r)

    expected = sorted(r for r in rows if complete(r))
    assert sorted(tuple(r) for r in clean.collect()) == expected
    assert clean.count() + bad.count() == len(rows)
