"""Typing rules for raw listing text: numbers, dates, text and yes/no flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Flag spellings read as true (after trimming and lower-casing).
TRUE_WORDS = ("1", "true", "yes", "y", "si", "sì")

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                  T.DoubleType, T.DecimalType)


# Characters stripped from both ends of text values: ASCII and common Unicode whitespace.
WHITESPACE = " \t\n\r\f\v\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def trim_text(col: Column) -> Column:
    """Strip leading and trailing whitespace of any kind (not only spaces)."""
    return F.btrim(col, F.lit(WHITESPACE))


def italian_number(col: Column) -> Column:
    """Text to double: keep digits and ``.,-``; drop one trailing ``.0``, then
    every dot; commas become the decimal point; anything else is null.

    ``'€ 6.200'`` is 6200, ``'5.500,50'`` is 5500.5, ``'2019.0'`` is 2019,
    ``'12.5'`` is 125 and ``'n.d.'`` is null.
    """
    s = F.regexp_replace(col, r"[^0-9.,\-]", "")
    s = F.regexp_replace(s, r"\.0$", "")
    # Dots are deleted and commas become the decimal point, in one pass.
    return F.translate(s, ",.", ".").try_cast("double")


def to_number(col_name: str, dtype: T.DataType) -> Column:
    """Numeric columns pass through as doubles; text follows ``italian_number``."""
    col = F.col(col_name)
    if isinstance(dtype, _NUMERIC_TYPES):
        value = col.cast("double")
        return F.when(~F.isnan(value), value)
    return italian_number(col.cast("string"))


def iso_date(col_name: str, dtype: T.DataType) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, impossible days included, is null."""
    col = F.col(col_name)
    if isinstance(dtype, T.DateType):
        return col
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return col.cast("date")
    text = col.cast("string")
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def norm_text(col_name: str) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(trim_text(F.col(col_name).cast("string")))


def yes_flag(col_name: str, dtype: T.DataType) -> Column:
    """True for the spellings in ``TRUE_WORDS``; anything else, null included, is false."""
    col = F.col(col_name)
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(col, F.lit(False))
    return F.coalesce(F.lower(trim_text(col.cast("string"))).isin(*TRUE_WORDS), F.lit(False))
