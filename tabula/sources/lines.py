"""Raw text lines and the two line parsers.

The parsers turn a table of ``(line_no, value)`` lines into typed records with
column expressions only, so parsing is a projection fused into the scan; no
per-row Python runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabula.functions.numbers import parse_number, parse_number_or_sentinel
from tabula.functions.tokens import delimited_fields, whitespace_tokens


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, column ``value``.

    A line ends at LF, CRLF or a lone CR; the line end is not part of the value.
    """
    return spark.read.text(path)


def reject_tokens(
    lines: DataFrame, position: int, token: str = "?", sep: str = ",", col: str = "value"
) -> DataFrame:
    """Drop lines whose field ``position`` (0-based, untrimmed) is exactly ``token``.

    Short lines, empty lines and headers have no such field and are kept.
    """
    field = F.get(delimited_fields(F.col(col), sep), position)
    return lines.where(~field.eqNullSafe(F.lit(token)))


def _fields_from_array(lines: DataFrame, keep: Sequence[str], values, names: Sequence[str]) -> DataFrame:
    """Project an array of parsed values once per line, then name its elements.

    The array is one expression per line, so the tokeniser runs once per line
    even when a later filter on the named fields is pushed below this step.
    """
    staged = lines.select(*keep, values.alias("__values"))
    return staged.select(*keep, *[F.get(F.col("__values"), i).alias(n) for i, n in enumerate(names)])


def parse_delimited(
    lines: DataFrame,
    names: Sequence[str],
    sep: str = ",",
    skip: int = 1,
    reject: Mapping[int, str] | None = None,
    keep: Sequence[str] = ("line_no",),
    col: str = "value",
) -> DataFrame:
    """Split each line on ``sep`` and read fields ``skip`` … as doubles named ``names``.

    ``reject`` maps a field position to a marker; lines whose field there is
    exactly that marker are dropped.  Each field is trimmed of blanks, tabs and
    carriage returns before it is read; absent, empty and non-numeric fields
    are NULL, so headers, cut and empty lines give NULLs rather than errors.
    Fields after the last name are ignored.  ``keep`` columns pass through.
    """
    for position, token in (reject or {}).items():
        lines = reject_tokens(lines, position, token, sep=sep, col=col)
    fields = F.slice(delimited_fields(F.col(col), sep), skip + 1, len(names))
    values = F.transform(fields, lambda f: parse_number(f))
    return _fields_from_array(lines, keep, values, names)


def parse_whitespace(
    lines: DataFrame,
    names: Sequence[str] | T.StructType,
    missing: Sequence[str] | None = None,
    sentinel: float = -1.0,
    keep: Sequence[str] = ("line_no",),
    col: str = "value",
) -> DataFrame:
    """Split each line on runs of white space and read the tokens as doubles.

    Leading and trailing white space is ignored.  Token i becomes ``names[i]``;
    absent tokens are NULL and tokens past the last name are ignored.  With
    ``missing`` (such as ``['.']``), a token equal to a marker becomes
    ``sentinel``; otherwise markers and any non-numeric token are NULL.
    ``names`` may be an explicit schema; its fields are then read as doubles
    and cast to their declared types.
    """
    schema = names if isinstance(names, T.StructType) else None
    names = [f.name for f in schema.fields] if schema is not None else list(names)
    tokens = F.slice(whitespace_tokens(F.col(col)), 1, len(names))
    if missing:
        markers = list(missing)
        values = F.transform(tokens, lambda t: parse_number_or_sentinel(t, markers, sentinel, trim=False))
    else:
        values = F.transform(tokens, lambda t: parse_number(t, trim=False))
    parsed = _fields_from_array(lines, keep, values, names)
    if schema is not None:
        parsed = parsed.withColumns({f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields})
    return parsed
