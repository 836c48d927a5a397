"""Scalar column functions of the mart, all built from Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_prefix(c: ColumnOrName, sep: str = "-") -> Column:
    """Text before the first ``sep``; the whole value when it has none.

    A value starting with ``sep`` gives the empty string and NULL stays NULL.
    """
    return F.substring_index(_col(c), sep, 1)


def model_category(model_id: ColumnOrName = "Model_ID") -> Column:
    """The category of a model: its ID up to the first hyphen."""
    return split_prefix(model_id, "-")


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def integer_text_ok(c: ColumnOrName, bits: int = 64) -> Column:
    """True when the text, trimmed of blanks, is a sign and digits within range.

    NULL input gives NULL.  ``1.5``, ``2.0``, ``x`` and values beyond the
    signed ``bits``-bit range are rejected.  Leading zeros are allowed.
    """
    text = F.trim(_col(c))
    target = "bigint" if bits == 64 else "int"
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        text.rlike(_INTEGER_TEXT) & text.try_cast(target).isNotNull()
    )


def parse_integer(c: ColumnOrName, bits: int = 64) -> Column:
    """Convert delivered text to a bigint (``bits=64``) or int (``bits=32``).

    Blanks around the digits are trimmed and an optional sign is accepted;
    anything else, including fractions and overflow, becomes NULL.  The
    shape test keeps out what a cast alone would accept or round.
    """
    target = "bigint" if bits == 64 else "int"
    text = F.trim(_col(c))
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(target)).otherwise(F.lit(None).cast(target))


def calendar_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """The date that ``year``, ``month`` and ``day`` form, or NULL if none."""
    y, m, d = _col(year), _col(month), _col(day)
    first = F.make_date(y, m, F.lit(1))
    parts_ok = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    # CASE evaluates make_date only for valid parts, which keeps ANSI mode quiet.
    return F.when(parts_ok & (d <= F.dayofmonth(F.last_day(first))), F.make_date(y, m, d))
