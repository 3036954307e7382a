"""Expressions over syslog auth lines of bastion hosts.

A failed SSH password line looks like
``May  7 02:33:25 bastion sshd[4311]: Failed password for [invalid user ]NAME from ADDR port N ssh2``.
The leading time has no year; the day is space- or zero-padded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import field, ws_fields

# Leading "Mon d HH:MM:SS" with a space- or zero-padded day.
SYSLOG_TIME = r"^([A-Z][a-z]{2})\s+(\d{1,2})\s+(\d{2}:\d{2}:\d{2})"


def is_failed_password(value: Column) -> Column:
    return value.contains("Failed password") & value.contains("ssh2")


def syslog_ts(value: Column, year: int) -> Column:
    """The line's leading time in ``year`` as a UTC instant (null when unreadable)."""
    mon = F.regexp_extract(value, SYSLOG_TIME, 1)
    day = F.lpad(F.regexp_extract(value, SYSLOG_TIME, 2), 2, "0")
    hms = F.regexp_extract(value, SYSLOG_TIME, 3)
    text = F.concat_ws(" ", F.lit(str(year)), mon, day, hms)
    return F.try_to_timestamp(text, F.lit("yyyy MMM dd HH:mm:ss"))


def source_address(value: Column) -> Column:
    """The 4th whitespace field from the end (the address of a failure line)."""
    return field(ws_fields(value), -4)


def is_invalid_user(value: Column) -> Column:
    return value.rlike(r"Failed password.*for invalid user ")


def user_name(value: Column) -> Column:
    """Word after 'for invalid user ' or else after 'for ', as written."""
    invalid = F.regexp_extract(value, r"Failed password.*?for invalid user (\S+)", 1)
    valid = F.regexp_extract(value, r"Failed password.*?for (\S+)", 1)
    return F.when(is_invalid_user(value), invalid).otherwise(valid)


def line_kind(value: Column) -> Column:
    """failed / accepted / closed / other, first match in that order."""
    return (F.when(is_failed_password(value), "failed")
            .when(value.contains("Accepted "), "accepted")
            .when(value.contains("Connection closed by") | value.contains("Received disconnect from"),
                  "closed")
            .otherwise("other"))


def login_address(value: Column) -> Column:
    """The word after the last ' from ' of an accepted login."""
    return field(ws_fields(F.substring_index(value, " from ", -1)), 1)


def login_user(value: Column) -> Column:
    """The word after the first ' for ' that follows 'Accepted', as written; null without one."""
    return F.nullif(F.regexp_extract(value, r"(?s)Accepted.*? for \s*(\S+)", 1), F.lit(""))
