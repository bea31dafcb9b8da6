"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: Column | str) -> Column:
    """Manufacturer or state code compared as trimmed upper case."""
    return F.upper(F.trim(col(c)))


def blank_to_null(c: Column) -> Column:
    """An empty string after trimming counts as NULL."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def norm_state(c: Column | str) -> Column:
    return blank_to_null(norm_code(c))


def line_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """quantity * unit_price, exact; NULL if either side is NULL."""
    return col(quantity) * col(unit_price)


def money(c: Column) -> Column:
    """Cast a sum of amounts to the report type decimal(38,2)."""
    return c.cast(MONEY)


def too_long(c: Column | str, width: int) -> Column:
    """True when the text has more than ``width`` characters as stored; NULL passes."""
    return F.coalesce(F.char_length(col(c)) > F.lit(width), F.lit(False))


def decimal_lit(value: str | Decimal) -> Column:
    """An exact decimal literal (never a double)."""
    return F.lit(Decimal(str(value)))


def uplift(price: Column | str, pct: str | Decimal, damping: str | Decimal | None = None) -> Column:
    """price * (1 + pct [* damping]) computed exactly in decimal arithmetic."""
    factor = Decimal(str(pct))
    if damping is not None:
        factor = factor * Decimal(str(damping))
    return col(price) * decimal_lit(Decimal(1) + factor)


def round_half_away(c: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(c, scale)


def narrow_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round into decimal(p, s); a value that does not fit becomes NULL.

    A non-NULL input with a NULL result marks an overflow (see :func:`overflows`).
    """
    return F.round(c, scale).try_cast(T.DecimalType(precision, scale))


def overflows(c: Column, precision: int, scale: int) -> Column:
    return c.isNotNull() & narrow_decimal(c, precision, scale).isNull()


def message(prefix: str, key: Column | str, suffix: str = "") -> Column:
    """``prefix + CAST(key AS text) + suffix``; NULL when the key is NULL."""
    return F.concat(F.lit(prefix), col(key).cast("string"), F.lit(suffix))


def stamp_time(at=None) -> Column:
    """The statement time: a given timestamp, or the session's local time."""
    if at is None:
        return F.localtimestamp()
    return F.lit(at).cast(T.TimestampNTZType())


def stamp_user(user: str | None = None) -> Column:
    """The acting user: a given name, or the session user."""
    if user is None:
        return F.session_user()
    return F.lit(user)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(col(c), "month")


def last_first(last: Column | str, first: Column | str) -> Column:
    """'Last, First'; NULL when either part is NULL."""
    return F.concat(col(last), F.lit(", "), col(first))
