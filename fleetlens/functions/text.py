"""Text helpers: whitespace fields, values after a colon, recipient lists, time keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ws_fields(col: Column) -> Column:
    """Fields of a line split on runs of white space, ignoring leading/trailing blanks."""
    return F.filter(F.split(col, r"\s+"), lambda x: x != F.lit(""))


def field(fields: Column, index: int) -> Column:
    """1-based field, counted from the end when negative; null when absent."""
    return F.try_element_at(fields, F.lit(index))


def int_after_colon(line: Column) -> Column:
    """The text after the first ':' of a line, trimmed, read as an integer (else null)."""
    pos = F.instr(line, ":")
    tail = F.when(pos > 0, F.substr(line, pos + 1))
    return tail.try_cast("int")


def recipients(list_col: Column) -> Column:
    """Comma-separated address list -> distinct trimmed addresses, empty pieces dropped."""
    pieces = F.transform(F.split(F.coalesce(list_col, F.lit("")), ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def millis_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000.0)


def to_micros(moment: dt.datetime) -> int:
    """Microseconds since the epoch; a naive datetime is taken as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(micros: int) -> dt.datetime:
    """Naive UTC datetime from microseconds since the epoch."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def ts_lit(moment: dt.datetime) -> Column:
    """A UTC moment as a timestamp literal, independent of the Python process time zone."""
    return F.timestamp_micros(F.lit(to_micros(moment)))
