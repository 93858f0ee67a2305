"""Streams that count and alert, and reports on feeds and events, against plain versions and SQL."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_matches_sql
from tabula.operators.sessions import sessions
from tabula.operators.summaries import by_period, distribution_by_month
from tabula.plans import events
from tabula.streaming.changes import BUCKETS, watch_flag
from tabula.streaming.hourly import hourly_counts, split_hourly

UTC = dt.timezone.utc
START = dt.datetime(2025, 3, 1, tzinfo=UTC)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (events.event_sessions, events.EVENT_SESSIONS_SQL),
    ],
)
def test_job_agrees_with_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _arrivals(spark, source, rows, schema, i):
    """Let one more file arrive in the stream's folder."""
    staged = f"{source}-{i}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    os.makedirs(source, exist_ok=True)
    name = next(n for n in os.listdir(staged) if n.endswith(".parquet"))
    os.link(os.path.join(staged, name), os.path.join(source, f"{i:03d}.parquet"))


REPORT = "k bigint, who bigint, flag boolean, happened timestamp, arrived timestamp"


def _reports(n=400, days=20):
    """Made-up reports in order of arrival: copies, late ones, ones on the edge, and some of events yet to come."""
    draw = random.Random(3)
    rows = []
    for i in range(n):
        arrived = START + dt.timedelta(days=days * i / n)
        delay = draw.choice([0, 1, 40, 48, 48.0001, 60, 900, -5])
        rows.append((i, draw.choice([1, 1, 1, 2, 3]), draw.choice([True, False, False, None]), arrived - dt.timedelta(hours=delay), arrived))
        if i % 7 == 0:
            rows.append(draw.choice(rows[-5:]))
    return sorted(rows, key=lambda r: (r[4], r[0]))


def test_hourly_counts_survive_restarts_and_keep_late_rows(spark, scratch):
    rows, schema = _reports(), spark.createDataFrame([], REPORT).schema
    source = os.path.join(scratch, "source")
    run = lambda **options: split_hourly(
        spark, source, schema, "k", "happened", "arrived", os.path.join(scratch, "out"), os.path.join(scratch, "ck"), **options
    )
    for i in range(5):  # each run stops, the next one takes up its checkpoint
        _arrivals(spark, source, rows[i * len(rows) // 5 : (i + 1) * len(rows) // 5], schema, i)
        on_time, late = run(max_files_per_trigger=1)
    is_late = lambda r: r[4] - r[3] > dt.timedelta(days=2)
    assert Counter(map(tuple, late.select(F.col("k"), F.unix_micros("arrived")).collect())) == Counter(
        (r[0], round(r[4].timestamp() * 1e6)) for r in rows if is_late(r)
    )
    expected = defaultdict(lambda: (set(), []))
    for r in rows:
        on_time_keys, late_keys = expected[int(r[3].timestamp()) // 3600 * 3600]
        late_keys.append(r[0]) if is_late(r) else on_time_keys.add(r[0])
    counts = hourly_counts(on_time, late, "k", "happened").select(F.unix_seconds("hour"), "on_time", "late").collect()
    assert sorted(map(tuple, counts)) == sorted((h, len(a), len(b)) for h, (a, b) in expected.items())


def test_alerts_come_once_each_across_restarts_and_replays(spark, scratch):
    rows, schema = _reports(), spark.createDataFrame([], REPORT).schema
    source = os.path.join(scratch, "source")
    draw = random.Random(1)
    for i in range(4):
        part = rows[i * len(rows) // 4 : (i + 1) * len(rows) // 4]
        part += part[-2:] + (rows[:3] if i else [])  # copies, also of reports long seen
        _arrivals(spark, source, draw.sample(part, len(part)), schema, i)
        found = watch_flag(
            spark, source, schema, "who", "flag", "k", "arrived", os.path.join(scratch, "out"), os.path.join(scratch, "ck"), max_files_per_trigger=1
        )
    last, expected = {}, []
    for k, who, flag, _, _ in rows:
        if flag is not None:
            if last.get(who, flag) != flag:
                expected.append((who, k, flag))
            last[who] = flag
    assert sorted((r.who, r.k, r.flag) for r in found.collect()) == sorted(expected) and len(expected) > 50


def test_entities_share_the_states_of_a_bounded_number_of_groups(spark, scratch):
    schema = spark.createDataFrame([], REPORT).schema
    source, checkpoint = os.path.join(scratch, "source"), os.path.join(scratch, "ck")
    for i, flag in enumerate([True, False]):  # every entity changes once, but for the one that is NULL
        rows = [(5000 * i + who, who or None, flag if who else True, START, START + dt.timedelta(days=i)) for who in range(3000)]
        _arrivals(spark, source, rows, schema, i)
        found = watch_flag(spark, source, schema, "who", "flag", "k", "arrived", os.path.join(scratch, "out"), checkpoint)
    assert sorted((r.who, r.k, r.flag) for r in found.collect()) == [(who, 5000 + who, False) for who in range(1, 3000)]
    assert spark.read.format("statestore").load(checkpoint).count() <= BUCKETS + 1


def test_a_frequent_user_is_counted_by_cell_before_anything_is_ordered(spark):
    at = dt.datetime(2025, 3, 30, 0, 0)  # a night that some time zones shorten
    rows = [(1, at + dt.timedelta(seconds=i)) for i in range(9000)] + [(1, at + dt.timedelta(seconds=8999, minutes=30)), (2, None), (None, at)]
    rows.append((1, at + dt.timedelta(seconds=8999, minutes=60, microseconds=1)))
    found = sessions(spark.createDataFrame(rows, "u int, t timestamp_ntz"), "u", "t")
    assert sorted(map(tuple, found.collect())) == [(1, at, rows[9000][1], 9001), (1, rows[-1][1], rows[-1][1], 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.rindex("partial_count")  # printed from the last step to the first


def test_months_without_a_value_have_a_summary_of_nothing(spark):
    rows = [(START, None), (START, float("nan")), (START + dt.timedelta(days=40), 5.0)]
    months = distribution_by_month(spark.createDataFrame(rows, "at timestamp, v double"), "at", "v")
    merged = by_period(months, F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    assert sorted((r.period, str(r.start), r.n) for r in merged.collect()) == [
        ("all", "2025-03-01", 1), ("month", "2025-03-01", 0), ("month", "2025-04-01", 1), ("year", "2025-01-01", 1)
    ]
