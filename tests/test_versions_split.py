"""Current versions of keyed rows, and keyed splits."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
from pyspark.sql import functions as F

from tabula.operators.split import assign_part, split_rows


def _feed(spark):
    # A made-up feed with a replay, a revision and a late older revision.
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, "a", t0, 1.0),
        (1, "a", t0, 1.0),  # exact replay
        (1, "b", t0 + dt.timedelta(days=3), 2.0),  # revision, newer
        (2, "c", t0 + dt.timedelta(days=1), None),
        (3, "d", t0 + dt.timedelta(days=9), 4.0),
        (3, "e", t0 + dt.timedelta(days=2), 5.0),  # older revision arriving late
    ]
    return spark.createDataFrame(rows, "approach_id long, name string, ingested_at timestamp, v double")


def test_keyed_split_is_disjoint_exhaustive_and_layout_free(spark):
    df = spark.range(20000).withColumnRenamed("id", "key")
    parts = split_rows(df, [0.7, 0.3], seed=2210, key="key")
    n0, n1 = parts[0].count(), parts[1].count()
    assert n0 + n1 == 20000
    assert parts[0].join(parts[1], "key").count() == 0
    assert abs(n0 / 20000 - 0.7) < 0.01
    a = assign_part(df.repartition(3), [0.7, 0.3], 2210, "key").orderBy("key").collect()
    b = assign_part(df.repartition(11), [0.7, 0.3], 2210, "key").orderBy("key").collect()
    assert a == b


def test_keyed_split_matches_the_same_hash_in_duckdb(spark):
    keys = [1000000000 + i for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "approach_id long")
    ours = {r.approach_id: r.part for r in assign_part(df, (0.7, 0.3), 2210, "approach_id").collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT unnest(?) AS approach_id", [keys])
    theirs = dict(
        con.execute(
            "SELECT approach_id, CASE WHEN ('0x' || substr(md5('2210:' || CAST(approach_id AS VARCHAR)), 1, 8))"
            "::BIGINT % 10000 < 7000 THEN 0 ELSE 1 END FROM t"
        ).fetchall()
    )
    assert ours == theirs


def test_three_way_split_and_keys_sharing_a_part(spark):
    df = spark.createDataFrame([(k % 50, i) for i, k in enumerate(range(1000))], "key long, i long")
    parts = split_rows(df, [1, 1, 2], seed=3, key="key")
    assert sum(p.count() for p in parts) == 1000
    tagged = assign_part(df, [1, 1, 2], 3, "key")
    assert tagged.groupBy("key").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
