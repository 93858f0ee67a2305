"""Numbers from text, and missing-value tests.

Spark 4 runs with ANSI mode on, where a plain cast of malformed text raises.
These helpers use ``try_cast`` so malformed text becomes NULL instead, which
is what cleaning jobs want.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around a field before it is read as a number:
# blank, tab and carriage return.
FIELD_PADDING = " \t\r"


#: A plain decimal number.  A cast alone would also take ``7d``, ``0x1p3`` and ``NaN``.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _plain_double(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, trim: bool = True) -> Column:
    """Text to double; NULL when absent, empty or not a number."""
    c = _col(c).cast("string")
    if trim:
        c = F.btrim(c, F.lit(FIELD_PADDING))
    return _plain_double(c)


def parse_number_or_sentinel(
    c: Column | str, tokens: Iterable[str] = (".",), sentinel: float = -1.0, trim: bool = True
) -> Column:
    """Text to double, with whole-token missing markers mapped to ``sentinel``.

    A token matches only as a whole: ``7.4`` and ``.5`` are numbers, not markers.
    Absent values stay NULL.
    """
    raw = _col(c).cast("string")
    if trim:
        raw = F.btrim(raw, F.lit(FIELD_PADDING))
    return F.when(raw.isin(*list(tokens)), F.lit(float(sentinel))).otherwise(_plain_double(raw))


def to_truncated_int(c: Column | str) -> Column:
    """A number or numeric text as int, truncated toward zero.

    ``'5.7'`` gives 5 and ``'-5.7'`` gives -5; text that is not a decimal number,
    and values outside the int range, give NULL.
    """
    return parse_number(c).try_cast("int")


def is_missing(c: Column | str, numeric: bool = True) -> Column:
    """True when the value is NULL, or NaN for a floating-point column."""
    c = _col(c)
    return c.isNull() | F.isnan(c) if numeric else c.isNull()
