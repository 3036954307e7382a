"""Give web-archive revisit records the response they stand for.

A crawler that is told "304 Not Modified" stores only the new headers. The
page itself is in the latest earlier full response of the same address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.asof import asof_join

#: Header fields that describe the stored body or one connection; a revisit never changes them.
KEPT_FIELDS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
               "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """One spelling per address: no scheme, default port or fragment, host in lower case, parameters sorted.

    Null for null and for anything without a host.
    """
    parts = r"(?s)^\s*(?i:(https?):)?//(?:[^/?#@]*@)?([^/?#:]+)(?::(\d*))?([^?#]*)(?:\?([^#]*))?.*$"
    got = [F.regexp_extract(url, parts, i) for i in range(1, 6)]
    default = F.when(F.lower(got[0]) == "https", "443").otherwise("80")
    port = F.when((got[2] == "") | (got[2] == default), "").otherwise(F.concat(F.lit(":"), got[2]))
    query = F.array_join(F.array_sort(F.filter(F.split(got[4], "&"), lambda p: p != "")), "&")
    path = F.when(got[3] == "", "/").otherwise(got[3])
    return F.when(got[1] != "", F.concat(F.lower(got[1]), port, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query))))


def header_fields(block: Column) -> Column:
    """The fields of a raw header block as structs of ``name`` (lower case) and ``value``, in order."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: x.rlike(r"^[^\s:]+:"))
    return F.transform(lines, lambda x: F.struct(
        F.lower(F.substring_index(x, ":", 1)).alias("name"), F.trim(F.regexp_replace(x, r"^[^:]*:", "")).alias("value")))


def _field(fields: Column, name: str) -> Column:
    return F.get(F.filter(fields, lambda f: f["name"] == name), F.lit(0))["value"]


def _same_version(new: Column, old: Column) -> Column:
    """Whether the validators of a revisit agree with a response's: entity tags first, else the dates."""
    tag = [F.regexp_replace(_field(f, "etag"), "^W/", "") for f in (new, old)]
    date = [_field(f, "last-modified") for f in (new, old)]
    return F.coalesce(tag[0] == tag[1], date[0] == date[1], F.lit(True))


def merged_fields(new: Column, old: Column) -> Column:
    """A response's header fields, updated by those that a revisit may change."""
    allowed = F.filter(new, lambda f: ~f["name"].isin(KEPT_FIELDS))
    names = F.transform(allowed, lambda f: f["name"])
    return F.concat(F.filter(old, lambda f: ~F.array_contains(names, f["name"])), allowed)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit with the record it stands for, and its headers brought up to date.

    ``captures``: record_id, url, captured_at, warc_type (response or revisit),
    status (int), headers (raw block); more columns are ignored. Returns
    record_id, canonical, captured_at, outcome, body_of and fields. The outcome
    is ``resolved``; ``changed`` when the validators disagree, so the body on
    file is another version; or ``missing`` when no full response (200) came
    before. Only resolved rows have ``body_of`` (a record_id); the others keep
    the revisit's own fields. Of responses at one instant the largest record_id
    counts; repeated rows are all returned. A null url or time is ``missing``.
    """
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("canonical"), "captured_at", "warc_type",
                           "status", header_fields(F.col("headers")).alias("fields"))
    full = rows.where("warc_type = 'response' and status = 200")
    revisits = rows.where("warc_type = 'revisit'").drop("warc_type", "status")
    found = asof_join(revisits, full, ["canonical"], "captured_at", "captured_at",
                      {"of": F.col("record_id"), "old": F.col("fields")}, inclusive=False, tiebreak=[F.col("record_id")],
                      left_moments=revisits.select("canonical", "captured_at"))
    outcome = (F.when(F.col("of").isNull(), "missing")
               .when(_same_version(F.col("fields"), F.col("old")), "resolved").otherwise("changed"))
    return found.withColumn("outcome", outcome).select(
        "record_id", "canonical", "captured_at", "outcome", F.when(F.col("outcome") == "resolved", F.col("of")).alias("body_of"),
        F.when(F.col("outcome") == "resolved", merged_fields(F.col("fields"), F.col("old"))).otherwise(F.col("fields")).alias("fields"))


def with_bodies(resolved: DataFrame, captures: DataFrame) -> DataFrame:
    """``resolved`` with the ``body`` of the record each row stands for; null where there is none."""
    bodies = captures.where("warc_type = 'response' and status = 200").select(F.col("record_id").alias("_of"), "body")
    # Rows that stand for nothing look for themselves, so they don't meet in one task.
    return (resolved.withColumn("_of", F.coalesce("body_of", "record_id")).join(bodies.dropDuplicates(["_of"]), "_of", "left")
            .select(*resolved.columns, F.when(F.col("body_of").isNotNull(), F.col("body")).alias("body")))


def revisit_report(captures: DataFrame) -> DataFrame:
    """Every revisit with its outcome, current headers as text, and the size and checksum of the body."""
    lines = F.transform("fields", lambda f: F.concat_ws(": ", f["name"], f["value"]))
    # Bodies are measured where they lie, so that only their figures move.
    measured = captures.withColumn("body", F.struct(F.octet_length("body").cast("long").alias("bytes"),
                                                    F.crc32(F.col("body").cast("binary")).alias("crc32")))
    return with_bodies(resolve_revisits(captures), measured).select(
        "record_id", "canonical", "captured_at", "outcome", "body_of", F.array_join(lines, "\n").alias("headers"),
        F.col("body.bytes").alias("body_bytes"), F.col("body.crc32").alias("body_crc32"))
