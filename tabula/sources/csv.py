"""Delimited text with a header: reading, schema inference and quarantining ingest."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabula.functions.numbers import parse_number


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    schema: T.StructType | str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read delimited text.

    With ``schema`` the types are declared and no inference pass runs; without
    it Spark infers them from every value (an extra full pass over the input).
    Empty fields are NULL;
    ``null_value`` names one more marker (such as ``NA``) to read as NULL.  LF,
    CRLF and a missing final newline all read the same.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def schema_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per field of ``schema``: (pos, name, type, nullable).

    ``type`` is Spark's short type name (int, bigint, double, boolean, string …).
    """
    rows = [
        (i, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows, "pos int, name string, type string, nullable boolean"
    )


def infer_schema(
    spark: SparkSession, path: str, sep: str = ",", null_value: str | None = None
) -> DataFrame:
    """Infer column names, types and nullability of header CSV over all its rows.

    The inference pass itself runs distributed; only the schema returns.
    """
    df = read_csv(spark, path, sep=sep, header=True, null_value=null_value)
    # dates stay text, and whole numbers beyond bigint are doubles
    plain = {T.DateType: T.StringType(), T.TimestampType: T.StringType(), T.TimestampNTZType: T.StringType(), T.DecimalType: T.DoubleType()}
    fields = [T.StructField(f.name, plain.get(type(f.dataType), f.dataType), f.nullable) for f in df.schema]
    return schema_table(spark, T.StructType(fields))


#: Stands in no line, so that the CSV reader gives lines whole.
NO_SEPARATOR = "\x01\x1e\x01"
#: What Spark reports for a file whose first line is not the expected header.
OTHER_HEADER = "CSV header does not conform to the schema"


def data_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """All lines of header text files as ``line``, but for each file's first, which must be ``header``.

    A later line that equals the header is data; empty lines are none.  A file
    with another first line fails the job that reads it.
    """
    whole = {"header": True, "enforceSchema": False, "sep": NO_SEPARATOR, "quote": "", "escape": ""}
    return spark.read.schema(T.StructType([T.StructField(header, T.StringType())])).options(**whole).csv(path).toDF("line")


def ingest_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    out_path: str,
    sep: str = ",",
) -> tuple[DataFrame, DataFrame]:
    """Load header CSV with a declared schema, split clean rows from bad ones, write both.

    The files are read as lines so every rejected row keeps its raw text, which
    assumes one record per line (no line breaks inside quoted fields).  Each
    line is parsed with CSV quoting rules into text fields, and each field is
    converted to its declared type.  A row is clean when every field converts
    and none is empty or NaN, and there are no fields beyond the declared ones.
    Every file begins with a header, the schema's names joined by ``sep``; one
    that begins otherwise, such as with the names in another order, raises
    ``ValueError``.  Empty lines are skipped.

    One write puts both kinds under ``out_path``.  Returns them read back: clean
    rows with exactly the declared columns, and rejected ones as (line, reason),
    reason being ``unparsable``, ``missing`` or ``nan`` (first that applies).
    """
    names = [f.name for f in schema.fields]
    text_schema = ", ".join(f"`c{i}` STRING" for i in range(len(names) + 1))
    lines = data_lines(spark, path, sep.join(names))
    parsed = lines.select(
        "line",
        F.from_csv(F.col("line"), text_schema, {"sep": sep, "mode": "PERMISSIVE"}).alias("f"),
    )
    typed = []
    unparsable = [F.col(f"f.c{len(names)}").isNotNull()]
    missing = []
    nan = []
    for i, field in enumerate(schema.fields):
        raw = F.col(f"f.c{i}")
        if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            value = raw.try_cast(field.dataType)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            text = F.btrim(raw, F.lit(" "))
            value = F.when(text == "NaN", F.lit(float("nan"))).otherwise(parse_number(text)).cast(field.dataType)
        else:
            value = F.btrim(raw, F.lit(" ")).try_cast(field.dataType)
        typed.append(value.alias(field.name))
        missing.append(raw.isNull() | (raw == F.lit("")))
        unparsable.append(raw.isNotNull() & (raw != F.lit("")) & value.isNull())
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            nan.append(F.isnan(value))

    def any_of(conds):
        out = F.lit(False)
        for c in conds:
            out = out | F.coalesce(c, F.lit(False))
        return out

    reason = (
        F.when(any_of(unparsable), F.lit("unparsable"))
        .when(any_of(missing), F.lit("missing"))
        .when(any_of(nan), F.lit("nan"))
    )
    checked = parsed.select("line", *typed, reason.alias("reason"))
    return _write_split(checked, out_path)


def _write_split(checked: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows with and without a ``reason`` to partitions of one table; (clean, rejected) read back."""
    clean = F.col("reason").isNull()
    kept = checked.withColumns({"line": F.when(~clean, F.col("line")), "clean": clean})
    try:
        kept.write.partitionBy("clean").parquet(out_path)
    except (Py4JJavaError, PySparkException) as error:
        if OTHER_HEADER in str(error):
            raise ValueError("a file lacks the header or has its columns in another order") from error
        raise
    stored = checked.sparkSession.read.schema(kept.schema).parquet(out_path)
    return (
        stored.where("clean").drop("line", "reason", "clean"),
        stored.where("NOT clean").select("line", "reason"),
    )


def ingest_numbers(spark: SparkSession, path: str, out_path: str, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Load header CSV that holds only numbers, its columns known by the header's names.

    A line is used if it has as many fields as the header and each is a decimal
    number.  Others are set aside whole as (line, reason), reason being ``fields``
    or ``number``; none is cut or padded.  Every file begins with the same header
    (else ``ValueError``), and empty lines are skipped.  Returns (clean,
    rejected), read back from the one table written to ``out_path``.
    """
    first = spark.read.text(path).where("value <> ''").first()
    header = first["value"] if first else ""
    names = [name[1:-1] if len(name) > 1 and name[0] == name[-1] == '"' else name for name in header.split(sep)]
    fields = F.transform(F.split("line", f"\\Q{sep}\\E"), lambda f: F.regexp_replace(f, '^"(.*)"$', "$1"))
    lines = data_lines(spark, path, header).select("line", fields.alias("f"))
    numbers = [parse_number(F.get("f", F.lit(i))).alias(name) for i, name in enumerate(names)]
    reason = F.when(F.size("f") != len(names), "fields").when(
        F.exists("f", lambda f: parse_number(f).isNull()), "number"
    )
    return _write_split(lines.select("line", *numbers, reason.alias("reason")), out_path)
