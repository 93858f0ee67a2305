"""Fragments for the DuckDB SQL that states what some jobs return.

``is_nan`` tests NaN through the value's text: a plain ``isnan(x)`` filter can
be pushed into a Parquet scan and pruned with column statistics that leave
NaN out, which silently drops the NaN rows.
"""


def is_nan(col: str) -> str:
    return f"(lower(CAST({col} AS VARCHAR)) = 'nan')"


def present(col: str, floating: bool = True) -> str:
    """SQL: the column is neither NULL nor (for floating columns) NaN."""
    if not floating:
        return f"{col} IS NOT NULL"
    return f"({col} IS NOT NULL AND NOT {is_nan(col)})"
