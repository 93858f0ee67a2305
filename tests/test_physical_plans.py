"""The physical plans keep the properties large inputs depend on.

Scans read only the columns a job needs and receive its filters; keyed
reductions combine rows map-side before the shuffle; previews are top-k; no
job plans a cartesian product or a nested-loop join.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tabula.operators import metrics
from tabula.operators.jsontext import field_types, parse_objects
from tabula.plans import cells, neo, possum, survey, wine


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filters_and_pruning_reach_the_scan(spark, tiny):
    from pyspark.sql import functions as F

    from tabula.operators.cleaning import drop_missing

    df = drop_missing(neo.approaches(spark, tiny), ["label", "absolute_magnitude"]).select(
        F.col("label").cast("double").alias("label"), (-F.col("absolute_magnitude")).alias("score")
    )
    text = plan_text(df)
    assert "ReadSchema: struct<absolute_magnitude:double,label:boolean>" in text
    assert "IsNotNull(label)" in text and "IsNotNull(absolute_magnitude)" in text


def test_filter_rows_pushes_all_predicates(spark, tiny):
    text = plan_text(neo.neo_filter_rows(spark, tiny))
    assert "EqualTo(orbiting_body,Earth)" in text


def test_current_versions_combine_before_the_shuffle(spark, tiny):
    text = plan_text(neo.current_approaches(spark, tiny))
    assert "partial_max_by" in text
    assert text.index("partial_max_by") > text.index("Exchange")  # formatted plans list the scan side last


def test_class_metrics_reduce_to_counts_first(spark, tiny):
    scored = wine.complete_wine(spark, tiny).selectExpr("cast(quality as double) as label", "5.0 as prediction")
    text = plan_text(metrics.weighted_f1(scored))
    assert "partial_count" in text


def test_fields_of_json_text_are_found_in_one_scan(spark, tiny):
    text = plan_text(field_types(parse_objects(spark.read.parquet(f"{tiny}/events.parquet"), "props")))
    assert text.count("ReadSchema") == 1
    assert text.count("parseJson") == 2  # inside a list, and inside an object where that leaves a doubt


def test_preview_is_a_top_k(spark, tiny):
    assert "TakeOrderedAndProject" in plan_text(wine.wine_preview(spark, tiny))


@pytest.mark.parametrize(
    "job",
    [
        neo.neo_count_rows,
        neo.neo_split_rows,
        neo.neo_quarantine_incomplete,
        wine.wine_describe,
        wine.wine_index_quality,
        possum.possum_clean,
        cells.cell_lines_parse,
        survey.survey_drop_sentinel_rows,
    ],
    ids=lambda f: f.__name__,
)
def test_no_cartesian_or_nested_loop_joins(spark, tiny, job):
    text = plan_text(job(spark, tiny))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_line_parsers_tokenise_once_per_line(spark, tiny):
    text = plan_text(survey.survey_lines_parse(spark, tiny))
    assert text.count("regexp_extract_all(") == 1


def test_forest_evaluation_reads_only_key_label_and_features(spark, tiny):
    text = plan_text(neo.neo_forest_holdout(spark, tiny))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for schema in schemas:
        cols = {c.split(":")[0] for c in schema.split(",")}
        assert cols <= {"approach_id", "label", *neo.FOREST_FEATURES}
