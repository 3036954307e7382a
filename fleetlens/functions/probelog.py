"""Watcher log lines: parse any of the legacy layouts, render the newest one.

A probe line is ``TIME[ ]{0,2}LEVEL[ ]{0,2}MESSAGE[DURATION]`` where TIME is
``YYYY-MM-DD HH:MM:SS[.ffffff]``, LEVEL is info or error and MESSAGE starts
with ``API check: ok`` or ``<Outcome> check:``. The duration is the decimal
number ending the line, with an optional ``ms`` unit after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBE_LINE = (r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?) {0,2}(info|error) {0,2}"
              r"(API check: ok|ReadTimeout check:|ConnectionError check:|RequestException check:)")
TRAILING_NUMBER = r"(\d+(?:\.\d+)?)(?:ms)?$"

# Message prefix -> outcome name.
MESSAGE_OUTCOMES = {
    "API check: ok": "ok",
    "ReadTimeout check:": "ReadTimeout",
    "ConnectionError check:": "ConnectionError",
    "RequestException check:": "RequestException",
}


def is_probe_line(value: Column) -> Column:
    return value.rlike(PROBE_LINE)


def parsed_fields(value: Column) -> dict[str, Column]:
    ts_text = F.regexp_extract(value, PROBE_LINE, 1)
    message = F.regexp_extract(value, PROBE_LINE, 3)
    outcome = F.when(message == "API check: ok", "ok").otherwise(
        F.regexp_extract(message, r"^(\w+) check:", 1))
    number = F.regexp_extract(value, TRAILING_NUMBER, 1)
    return {
        "ts": ts_text.try_cast("timestamp"),
        "level": F.regexp_extract(value, PROBE_LINE, 2),
        "outcome": outcome,
        "duration_ms": F.when(number != "", number.try_cast("double")),
    }


def log_time(ts: Column) -> Column:
    """UTC time as 'YYYY-MM-DD HH:MM:SS.ffffff', without the fraction at whole seconds."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return F.when(F.unix_micros(ts) % 1_000_000 == 0, whole).otherwise(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def shortest_double(x: Column) -> Column:
    """A double as the shortest plain decimal text that reads back to the same value."""
    text = x.cast("string")
    # Scientific notation (very large or very small values) is spelled out.
    spelled = F.regexp_replace(
        F.regexp_replace(x.try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.regexp_replace(F.when(text.contains("E"), spelled).otherwise(text), r"\.0$", "")


# Line layouts of the legacy watchers, oldest first:
#   a  time, level, message and duration with no separator
#   b  two spaces after the time, then level+message, a space and the duration
#   c  single spaces and an "ms" unit after the duration
#   d  time, two spaces, level, two spaces, message, " response ms: " duration (newest)
#   e  as d without the duration
LAYOUTS = ("a", "b", "c", "d", "e")


def message(outcome: Column, error: Column) -> Column:
    """'API check: ok' for ok, else '<outcome> check: <error on one line>'."""
    flat_error = F.coalesce(F.regexp_replace(error, r"\r\n|\r|\n", " "), F.lit(""))
    return F.when(outcome == "ok", F.lit("API check: ok")).otherwise(
        F.concat(outcome, F.lit(" check: "), flat_error))


def render_line(ts: Column, outcome: Column, error: Column, duration_ms: Column,
                layout: str = "d") -> Column:
    """A probe attempt as a watcher log line in one of the layouts (default: newest)."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    level = F.when(outcome == "ok", "info").otherwise("error")
    msg = message(outcome, error)
    dur = shortest_double(duration_ms)
    has = duration_ms.isNotNull()
    if layout == "a":
        head, tail = F.concat(log_time(ts), level, msg), F.when(has, dur)
    elif layout == "b":
        head, tail = F.concat(log_time(ts), F.lit("  "), level, msg), F.when(has, F.concat(F.lit(" "), dur))
    elif layout == "c":
        head = F.concat_ws(" ", log_time(ts), level, msg)
        tail = F.when(has, F.concat(F.lit(" "), dur, F.lit("ms")))
    elif layout == "d":
        head = F.concat(log_time(ts), F.lit("  "), level, F.lit("  "), msg)
        tail = F.when(has, F.concat(F.lit(" response ms: "), dur))
    else:
        head, tail = F.concat(log_time(ts), F.lit("  "), level, F.lit("  "), msg), F.lit(None)
    return F.concat(head, F.coalesce(tail, F.lit("")))


# Exception classes of the HTTP client, by the outcome a watcher records for
# them (it tests ReadTimeout, then ConnectionError, then RequestException,
# then anything else; a response of any status is ok).
CONNECTION_ERRORS = ("ConnectionError", "ConnectTimeout", "ProxyError", "SSLError")
REQUEST_EXCEPTIONS = ("RequestException", "Timeout", "HTTPError", "TooManyRedirects",
                      "URLRequired", "MissingSchema", "InvalidSchema", "InvalidURL",
                      "InvalidHeader", "ChunkedEncodingError", "ContentDecodingError",
                      "StreamConsumedError", "RetryError", "UnrewindableBodyError",
                      "InvalidJSONError")


def classify_probe(error_class: Column) -> Column:
    """Outcome of an attempt from the class name of its exception (null: a response came)."""
    return (F.when(error_class.isNull(), "ok")
            .when(error_class == "ReadTimeout", "ReadTimeout")
            .when(error_class.isin(*CONNECTION_ERRORS), "ConnectionError")
            .when(error_class.isin(*REQUEST_EXCEPTIONS), "RequestException")
            .otherwise("Exception"))
