"""Calendar column expressions with the conventions business reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(c)), "month")


def week_from_jan1(c: Column | str) -> Column:
    """Week number counted in 7-day blocks from 1 January (1 January is week 1)."""
    return (F.floor((F.dayofyear(_c(c)) - 1) / 7) + 1).cast("int")


def weekday_sunday0(c: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_c(c)) - 1).cast("int")


def weekday_name(c: Column | str) -> Column:
    """English weekday name, capitalised (Monday ... Sunday)."""
    return F.date_format(_c(c), "EEEE")


def date_d_m_yy(c: Column | str) -> Column:
    """Parse 'd/M/yy' text (e.g. '9/4/18') to a date in 2000-2099; null if unparsable."""
    return F.try_to_date(F.trim(_c(c)), "d/M/yy")


def month_year_start(c: Column | str) -> Column:
    """First day of the month named by 'MM-YYYY' text; null if unparsable."""
    return F.try_to_date(F.concat(F.lit("01-"), F.trim(_c(c))), "dd-M-yyyy")
