"""Timestamp parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export form of invoice_date: month/day/year hour:minute, 24-hour clock.
INVOICE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"


def parse_invoice_date(col: Column) -> Column:
    """Parse export dates strictly; any other text or an impossible date gives null."""
    return F.when(col.rlike(INVOICE_DATE_PATTERN),
                  F.try_to_timestamp(col, F.lit(INVOICE_DATE_FORMAT)))


def midnight_after(ts: Column) -> Column:
    """Midnight following the day of ``ts`` as a timestamp."""
    return F.date_add(F.to_date(ts), 1).cast("timestamp")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end, rounded down."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def month_index(year_month: Column) -> Column:
    """12 × year + month of a 'yyyy-MM' text."""
    return (F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int"))


def day_number(ts: Column) -> Column:
    """ISO day of week, 1 = Monday .. 7 = Sunday."""
    return (F.weekday(ts) + 1).cast("int")
