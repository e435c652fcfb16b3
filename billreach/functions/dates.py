"""Month labels used by the payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billreach.functions.normalize import col_


def posting_month(close_day, as_of_date: Column) -> Column:
    """``MM-yyyy`` of the month a pending credit posts in.

    This month when the bill close day is at least today's day of month,
    otherwise (also for a missing or zero close day) next month. The close
    day is not clamped to the month's length, so 31 never counts as passed.
    """
    day = col_(close_day)
    this_month = F.coalesce((day != 0) & (day >= F.dayofmonth(as_of_date)), F.lit(False))
    month = F.when(this_month, as_of_date).otherwise(F.add_months(as_of_date, 1))
    return F.date_format(month, "MM-yyyy")


def bill_month(bill_date) -> Column:
    """``MM-yyyy`` of a bill date, ``''`` when there is none."""
    return F.coalesce(F.date_format(col_(bill_date), "MM-yyyy"), F.lit(""))


def next_bill_month(bill_date) -> Column:
    """``MM-yyyy`` of the month after a bill date, ``''`` when there is none."""
    return F.coalesce(F.date_format(F.add_months(col_(bill_date), 1), "MM-yyyy"), F.lit(""))


def month_label(bill_date) -> Column:
    """English ``Mon yyyy`` label of a bill date, as the extract reports it."""
    return F.date_format(col_(bill_date), "MMM yyyy")
