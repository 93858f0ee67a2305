"""Projections, filters and cleaning steps.

Each step is a projection or a filter over column expressions, so Catalyst
merges consecutive steps, pushes filters towards the scan and prunes unused
columns.  Column names may contain blanks or be SQL keywords (``case``); the
steps always address columns through column objects, never SQL text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.functions.flags import replace_exact
from tabula.functions.numbers import is_missing, parse_number, parse_number_or_sentinel, to_truncated_int
from tabula.functions.tokens import delimited_fields


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the order given."""
    return df.select(*[df[c] for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the named columns; the rest keep their order."""
    return df.drop(*cols)


def cast_expression(c: Column, source_type: str, target: str) -> Column:
    """Retype one column without raising on malformed values.

    Text is read as a plain decimal number, so ``'5.7'`` truncates to the integer 5;
    booleans become 0/1 as numbers and ``true``/``false`` as text.
    """
    if source_type == "string" and target in ("int", "bigint", "smallint", "tinyint", "float", "double"):
        return parse_number(c).try_cast(target)
    if source_type == "boolean" and target == "string":
        return F.lower(c.cast("string"))
    return c.try_cast(target)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Retype several columns in one projection; malformed values become NULL."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {name: cast_expression(df[name], dtypes[name], t) for name, t in types.items()}
    )


def derive_label(df: DataFrame, source: str, out: str = "label", dtype: str = "int") -> DataFrame:
    """Add ``out`` as a typed copy of ``source``, keeping the source column.

    For integer types, values are truncated toward zero and text that is not a
    number gives NULL.
    """
    if dtype == "int":
        value = to_truncated_int(df[source])
    else:
        value = cast_expression(df[source], dict(df.dtypes)[source], dtype)
    return df.withColumn(out, value)


def missing_condition(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True when any of ``subset`` (default: all columns) is NULL, or NaN if floating."""
    dtypes = dict(df.dtypes)
    cond = F.lit(False)
    for c in subset if subset is not None else df.columns:
        cond = cond | is_missing(df[c], numeric=dtypes[c] in ("double", "float"))
    return cond


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any column of ``subset`` (default: all columns)."""
    return df.where(~missing_condition(df, subset))


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows where every predicate is true.

    A predicate that is NULL (a comparison with NULL) passes neither itself nor
    its negation, so such rows are dropped.
    """
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.where(cond)


def drop_token_rows(
    df: DataFrame, col: str | int, token: str = "?", position: int | None = None, sep: str = ","
) -> DataFrame:
    """Drop rows where a column (or field ``position`` of a delimited text column) is ``token``.

    ``col`` is a column name or its 0-based position.  The comparison is exact
    and NULL-safe: rows where the value is absent stay.
    """
    if isinstance(col, int):
        col = df.columns[col]
    value = df[col].cast("string")
    if position is not None:
        value = F.get(delimited_fields(value, sep), position)
    return df.where(~value.eqNullSafe(F.lit(token)))


def encode_missing(
    df: DataFrame, cols: Sequence[str], tokens: Iterable[str] = (".", ""), sentinel: float = -1.0
) -> DataFrame:
    """Text columns to double, with whole-token missing markers turned into ``sentinel``."""
    tokens = list(tokens)
    return df.withColumns(
        {c: parse_number_or_sentinel(df[c], tokens, sentinel) for c in cols}
    )


def drop_sentinel_rows(df: DataFrame, cols: Sequence[str], sentinel: float = -1.0) -> DataFrame:
    """Keep rows where every listed column is strictly above ``sentinel``.

    Lower values, the sentinel itself and NULLs all drop the row.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(df[c] > F.lit(sentinel), F.lit(False))
    return df.where(cond)


def replace_value(df: DataFrame, col: str, old, new, out: str | None = None) -> DataFrame:
    """Replace one exact value and pass the rest through."""
    return df.withColumn(out or col, replace_exact(df[col], old, new))


def recode_categories(df: DataFrame, codes: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Map categories to integer codes by exact match; unlisted values become NULL."""
    exprs = {}
    for col, mapping in codes.items():
        expr = None
        for value, code in mapping.items():
            expr = (F.when if expr is None else expr.when)(df[col] == F.lit(value), F.lit(int(code)))
        exprs[col] = expr.otherwise(F.lit(None).cast("int")) if expr is not None else F.lit(None)
    return df.withColumns(exprs)


def nullify_tokens(df: DataFrame, cols: Sequence[str], tokens: Iterable[str] = ("NA",)) -> DataFrame:
    """Turn marker values such as ``NA`` into NULL and keep the row."""
    tokens = list(tokens)
    return df.withColumns({c: F.when(~df[c].isin(*tokens), df[c]) for c in cols})
