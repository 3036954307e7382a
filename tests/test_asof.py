"""The bucketed as-of join against a brute-force search, on random made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.asof import _carried, asof_join

T0 = dt.datetime(2026, 5, 4)


def _brute(left, right, forward, inclusive):
    out = {}
    for lid, key, lts in left:
        best = None
        for rid, rkey, rts in right:
            if rkey != key:
                continue
            ok = (rts >= lts if inclusive else rts > lts) if forward else \
                 (rts <= lts if inclusive else rts < lts)
            if not ok:
                continue
            rank = (rts, rid)
            if best is None or (rank < best if forward else rank > best):
                best = rank
        out[lid] = best[1] if best else None
    return out


@pytest.mark.parametrize("forward", [False, True], ids=["backward", "forward"])
@pytest.mark.parametrize("inclusive", [True, False], ids=["inclusive", "strict"])
@pytest.mark.parametrize("moments", [False, True], ids=["all_buckets", "left_buckets"])
def test_matches_brute_force(spark, forward, inclusive, moments):
    rng = random.Random(7 + forward * 2 + inclusive)
    # Made-up keys and times: sparse and dense keys, gaps of several buckets, equal instants.
    def ts():
        return T0 + dt.timedelta(hours=rng.choice([rng.randint(0, 200), rng.randint(0, 5) * 24]),
                                 minutes=rng.choice([0, 0, rng.randint(0, 59)]))
    left = [(i, rng.choice("abc"), ts()) for i in range(300)]
    right = [(1000 + i, rng.choice("abd"), ts()) for i in range(60)]
    ldf = spark.createDataFrame(left, "lid long, key string, lts timestamp")
    rdf = spark.createDataFrame(right, "rid long, key string, rts timestamp")
    got = asof_join(ldf, rdf, ["key"], "lts", "rts", {"rid": F.col("rid")},
                    direction="forward" if forward else "backward", inclusive=inclusive,
                    tiebreak=[F.col("rid")], bucket_seconds=3 * 3600, left_moments=ldf if moments else None)
    got = {r.lid: r.rid for r in got.collect()}
    assert got == _brute(left, right, forward, inclusive)


@pytest.mark.parametrize("moments", [False, True], ids=["all_buckets", "left_buckets"])
def test_without_keys(spark, moments):
    left = [(i, "x", T0 + dt.timedelta(minutes=37 * i)) for i in range(50)]
    right = [(1000 + i, "x", T0 + dt.timedelta(minutes=95 * i + 3)) for i in range(20)]
    ldf = spark.createDataFrame(left, "lid long, key string, lts timestamp").drop("key")
    rdf = spark.createDataFrame(right, "rid long, key string, rts timestamp").drop("key")
    got = asof_join(ldf, rdf, [], "lts", "rts", {"rid": F.col("rid")}, inclusive=False,
                    bucket_seconds=3600, left_moments=ldf if moments else None)
    assert {r.lid: r.rid for r in got.collect()} == _brute(
        [(a, "x", c) for a, _, c in left], right, False, False)


@pytest.mark.parametrize("forward", [False, True], ids=["backward", "forward"])
def test_null_keys_never_match(spark, forward):
    # Keys compare with equality, so a null key on either side finds nothing,
    # even when the other side has a null key close in time.
    left = spark.createDataFrame(
        [(1, None, T0 + dt.timedelta(hours=5)), (2, "a", T0 + dt.timedelta(hours=5))],
        "lid int, k string, ts timestamp")
    right = spark.createDataFrame(
        [(10, None, T0 + dt.timedelta(hours=4 if not forward else 6)),
         (11, "a", T0 + dt.timedelta(hours=4 if not forward else 6))],
        "rid int, k string, ts timestamp")
    out = asof_join(left, right.withColumnRenamed("ts", "rts"), ["k"], "ts", "rts",
                    {"rid": F.col("rid")}, direction="forward" if forward else "backward")
    assert {r.lid: r.rid for r in out.collect()} == {1: None, 2: 11}


def test_years_between_right_rows_copy_nothing_into_empty_buckets(spark):
    days = spark.range(1).select(F.explode(F.array(F.lit(0), F.lit(4000))).alias("_b"), F.lit("a").alias("k"), F.lit("x").alias("_hit"))
    wanted = spark.createDataFrame([("a", 3999), ("a", 4000), ("a", 9000), ("a", 9000), ("b", 5), (None, 5)], "k string, _b int")
    assert sorted(tuple(r) for r in _carried(days, wanted, ["k"], False).collect()) == [
        ("a", "x", 3999), ("a", "x", 4000), ("a", "x", 9000)]
