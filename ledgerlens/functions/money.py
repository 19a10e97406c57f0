"""Exact, lenient parsing of money text.

Exports carry amounts as text.  A text that, trimmed of surrounding spaces,
is a plain decimal number (optional sign, digits, optional fraction, optional
exponent) has that exact value; anything else (null, blank, ``N/A``,
``inf``, ``$12.00``, ``1,234.56``, ``(3.00)``, values too large for the
target type) counts as 0.  More than four fraction digits round half-up,
which is what Spark's string-to-decimal cast does.

Everything here is a JVM expression, so parsing stays inside whole-stage
codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.config import ABSENT_COLUMNS, MONEY

NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_or_null(c, dtype: DecimalType = MONEY) -> Column:
    """The exact value of a valid number text, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def parse_money(c, dtype: DecimalType = MONEY) -> Column:
    """Money text to an exact decimal; junk, blanks and overflow become 0."""
    return F.coalesce(parsed_or_null(c, dtype), F.lit(0).cast(dtype))


def parse_cell(raw: DataFrame, column: str, dtype: DecimalType = MONEY) -> Column:
    """Money text of a raw table's column, but null in rows whose file does not have that column."""
    value = parse_money(F.col(f"`{column}`"), dtype)
    return F.when(~F.array_contains(ABSENT_COLUMNS, column), value) if ABSENT_COLUMNS in raw.columns else value


def bounded(amount: Column) -> Column:
    """A computed amount as money; one too large for it becomes the largest amount of its sign, so that one extreme cell stops no run."""
    largest = F.lit(Decimal("99999999999999.9999"))
    return F.greatest(F.least(amount, largest), -largest).cast(MONEY)


def is_number(c, dtype: DecimalType = MONEY) -> Column:
    """True when the text parses to a value (and so does not count as 0 by default)."""
    return F.coalesce(parsed_or_null(c, dtype).isNotNull(), F.lit(False))
