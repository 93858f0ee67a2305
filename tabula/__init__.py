"""Supervised learning on tables with Spark.

The package turns raw tables into trained models and reports:

* ``tabula.sources``   read CSV and text lines, parse delimited lines, cache, publish, preview
* ``tabula.functions`` column expressions for numbers, tokens and flags
* ``tabula.operators`` cleaning, versioned rows, keyed splits, features, models,
  model inspection and evaluation metrics
* ``tabula.plans``     the end-to-end jobs per dataset, each a function of
  ``(spark, data_dir)`` that returns a DataFrame
* ``tabula.streaming`` streaming ingest into a current table and streaming scoring

Everything is expressed with Spark's DataFrame API and ``pyspark.ml`` stages,
so the same job runs on a laptop or a cluster.  The caller owns the session.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
