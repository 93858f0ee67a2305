"""Where jobs keep the files they write.

Jobs that write intermediate tables, streaming checkpoints or saved models put
them under the shared folder the cluster names in ``spark.checkpoint.dir``.
That folder must be visible to every executor (HDFS, S3, a shared mount), so a
lost executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as set in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder path under the shared folder.

    The folder is not created; Spark writers create it on first write.
    """
    name = "/".join(p.strip("/") for p in parts if p)
    return f"{shared_root(spark)}/tabula/{name}/{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage.

    Later actions read the written files instead of recomputing the plan, and
    survive the loss of any executor.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
