"""Jobs over the user events (``events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabula.operators.jsontext import field_types, parse_objects, spread_fields
from tabula.operators.sessions import sessions
from tabula.session import fresh_dir, write_and_reload


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions, ended by more than half an hour of silence; copies of an event count once."""
    events = spark.read.parquet(f"{data_dir}/events.parquet")
    return sessions(events.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct(), "user_id", "ts")


EVENT_SESSIONS_SQL = """
WITH marked AS (
  SELECT user_id, ts, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS begins
  FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
  WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT user_id, ts, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM numbered GROUP BY user_id, session
"""


def event_props_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events with a column for every field of their JSON text; return the fields, by type."""
    parsed = parse_objects(spark.read.parquet(f"{data_dir}/events.parquet"), "props")
    types = write_and_reload(field_types(parsed), fresh_dir(spark, "event-field-types"))
    spread_fields(parsed, "props", types).write.parquet(fresh_dir(spark, "event-fields"))
    return types.drop("sql_type")
