"""Calendar, clock and duration columns.

Every function here maps ``Column -> Column`` with built-in Spark expressions,
so it stays inside whole-stage code generation. Calendar parts are taken in
UTC from the epoch value of the timestamp, which makes them independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_UNIT = {"minutes": 60, "hours": 3600, "days": 86400}

# Portuguese weekday names, indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES_PT = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)


def floor_div(numerator: Column, divisor: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    d = F.lit(divisor)
    return ((numerator - F.pmod(numerator, d)) / d).cast("long")


def elapsed_time(end: Column, start: Column, unit: str) -> Column:
    """``end - start`` in minutes, hours or days, rounded half away from zero to 2 places.

    Both timestamps are first cut to whole epoch seconds. The rounding is done in
    integer arithmetic on the exact quotient, so no binary fraction can tip a tie.
    NULL on either side gives NULL; the sign is kept.
    """
    if unit not in SECONDS_PER_UNIT:
        raise ValueError(f"unit must be one of {sorted(SECONDS_PER_UNIT)}, got {unit!r}")
    u = SECONDS_PER_UNIT[unit]
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    hundredths = floor_div(F.abs(seconds) * 200 + u, 2 * u)
    return (F.when(seconds < 0, -hundredths).otherwise(hundredths) / F.lit(100.0)).cast("double")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp (NULL stays NULL)."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(ts), 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of the day, 0-23, of a timestamp read in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def time_parts(ts: Column) -> dict[str, Column]:
    """Hour, minute and second of a timestamp read in UTC, as named columns."""
    seconds = F.pmod(F.unix_seconds(ts), F.lit(86400))
    return {
        "hour": floor_div(seconds, 3600).cast("int"),
        "minute": floor_div(F.pmod(seconds, F.lit(3600)), 60).cast("int"),
        "second": F.pmod(seconds, F.lit(60)).cast("int"),
    }


def month_year_label(day: Column) -> Column:
    """``MM-yyyy`` label of a date, such as ``01-2019``."""
    return F.date_format(day, "MM-yyyy")


def weekday_number(day: Column) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(day)


def weekday_name(day: Column, names: tuple[str, ...] = WEEKDAY_NAMES_PT) -> Column:
    """Weekday name from a CASE chain over ``dayofweek``; NULL stays NULL."""
    dow = F.dayofweek(day)
    expr = F.when(dow == 1, F.lit(names[0]))
    for i, name in enumerate(names[1:], start=2):
        expr = expr.when(dow == i, F.lit(name))
    return expr


def weekend_flag(day: Column) -> Column:
    """True on Saturday or Sunday; NULL gives false."""
    return F.coalesce(F.dayofweek(day).isin(1, 7), F.lit(False))


def parse_us_date(text: Column) -> Column:
    """Parse ``M/D/YYYY`` text to a date; malformed or impossible dates give NULL."""
    ok = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(ok, F.try_to_date(text, "M/d/yyyy"))


def clock_seconds(text: Column) -> Column:
    """Seconds since midnight of ``HH:MM`` text within 00:00-23:59, else NULL."""
    pattern = r"^([01][0-9]|2[0-3]):([0-5][0-9])$"
    ok = text.rlike(pattern)
    hours = F.regexp_extract(text, pattern, 1).cast("int")
    minutes = F.regexp_extract(text, pattern, 2).cast("int")
    return F.when(ok, hours * 3600 + minutes * 60)


def combine_date_time(day: Column, clock_text: Column) -> Column:
    """Timestamp at ``day`` and the ``HH:MM`` clock of ``clock_text``, read as UTC."""
    seconds = F.unix_date(day).cast("long") * 86400 + clock_seconds(clock_text)
    return F.timestamp_seconds(seconds)


def overdue_flag(delivered: Column, estimated: Column) -> Column:
    """Estimated delivery strictly before actual delivery; NULL gives false."""
    return F.coalesce(estimated < delivered, F.lit(False))


def delivery_delay(delivered: Column, estimated: Column, unit: str) -> Column:
    """Lateness in ``unit`` when overdue, else 0.0; never NULL."""
    return F.when(overdue_flag(delivered, estimated), elapsed_time(delivered, estimated, unit)).otherwise(
        F.lit(0.0)
    )


def days_since(day: Column, anchor: Column) -> Column:
    """Calendar days from ``day`` to ``anchor``."""
    return F.date_diff(anchor, day)
