"""Column expressions shared by the sources and operators.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation on the executors.
"""

from tabula.functions.numbers import (
    is_missing,
    parse_number,
    parse_number_or_sentinel,
    to_truncated_int,
)
from tabula.functions.flags import flag_to_int, flag_to_text, replace_exact
from tabula.functions.tokens import delimited_fields, whitespace_tokens

__all__ = [
    "is_missing",
    "parse_number",
    "parse_number_or_sentinel",
    "to_truncated_int",
    "flag_to_int",
    "flag_to_text",
    "replace_exact",
    "delimited_fields",
    "whitespace_tokens",
]
