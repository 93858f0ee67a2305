"""Jobs over raw web pages (``pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabula.operators.links import click_distance


def page_click_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clicks each page is away from the first one."""
    return click_distance(spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id")
