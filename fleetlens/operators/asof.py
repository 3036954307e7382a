"""As-of join split by time bucket, so one busy key never lands in one task.

``asof_join`` attaches to every left row the payload of the nearest right row
with the same keys: the latest one at or before the left time (backward) or
the earliest one at or after it (forward).

Plan (backward; forward mirrors it), per key and time bucket (default a day):

1. the right side is reduced to its last row per (key, bucket);
2. every such summary is copied into each later bucket up to the key's next
   right bucket (``sequence`` + ``explode`` over the small summary), as the
   row carried into those buckets;
3. left rows, right rows and carried rows are unioned and one window
   partitioned by (key, bucket) takes the last non-null payload in time order;
4. left rows after the key's last right bucket take the key's last right row
   (one row per key, joined by key).

With ``left_moments``, steps 2 and 4 give way to one: each bucket that holds
left rows gets the key's nearest summary from outside it. Use it when right
rows are rare or their payload is wide, as nothing is copied into empty buckets.

The left side is read once. The big window is partitioned by (key, bucket),
so a host holding a third of all rows is still spread over as many tasks as
it has buckets; only the per-bucket summaries (one row per key and bucket)
are windowed by key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def _carried(per_bucket: DataFrame, wanted: DataFrame, keys: list[str], forward: bool) -> DataFrame:
    """For each (key, bucket) of ``wanted``, the summary of the nearest earlier (forward: later) bucket that has one."""
    order = F.col("_b").desc() if forward else F.col("_b").asc()
    outside = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return (per_bucket.unionByName(wanted.distinct().withColumn("_wanted", F.lit(True)), allowMissingColumns=True)
            .withColumn("_hit", F.last("_hit", ignorenulls=True).over(outside))
            .where(F.col("_wanted") & F.col("_hit").isNotNull()).select(*keys, "_hit", "_b"))


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_ts: str, right_ts: str,
              payload: dict[str, Column], *, direction: str = "backward",
              inclusive: bool = True, tiebreak: list[Column] | None = None,
              bucket_seconds: int = DAY_SECONDS, left_moments: DataFrame | None = None) -> DataFrame:
    """Left rows with the payload of the nearest right row of the same ``by`` keys.

    ``payload`` maps output names to expressions over ``right``; they are null
    when no right row qualifies. ``inclusive`` decides whether a right row at
    the same instant qualifies. Among right rows at the same instant the one
    with the largest ``tiebreak`` wins (backward) or the smallest (forward).
    With no ``by`` keys the whole table is one key. ``left_moments`` has the
    keys and ``left_ts`` of all left rows at least, and should be cheap to read.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    forward = direction == "forward"
    tiebreak = tiebreak or []
    keys = list(by) if by else ["_k"]
    if not by:
        left = left.withColumn("_k", F.lit(0))
        right = right.withColumn("_k", F.lit(0))
        left_moments = left_moments and left_moments.withColumn("_k", F.lit(0))

    rk = F.struct(F.col(right_ts).alias("t"),
                  *[c.alias(f"k{i}") for i, c in enumerate(tiebreak)])
    hit = F.struct(rk.alias("rk"), F.struct(*[e.alias(n) for n, e in payload.items()]).alias("v"))
    # Right rows with a null key never match (key equality), so they are dropped.
    r_ok = F.col(right_ts).isNotNull()
    for k in keys:
        r_ok = r_ok & F.col(k).isNotNull()
    r = (right.where(r_ok)
         .select(*[F.col(k) for k in keys], F.col(right_ts).alias("_ts"), hit.alias("_hit"))
         .withColumn("_b", _bucket(F.col("_ts"), bucket_seconds)))

    pick = F.min if forward else F.max
    per_bucket = r.groupBy(*keys, "_b").agg(pick("_hit").alias("_hit"))
    order = Window.partitionBy(*keys).orderBy("_b")
    if forward:
        # Buckets from the previous right bucket (inclusive) up to this one (exclusive).
        prev = F.lag("_b").over(order)
        span = F.when(prev.isNotNull(), F.sequence(prev, F.col("_b") - 1))
        edge_agg = F.min(F.struct("_b", "_hit"))
    else:
        # Buckets after this right bucket up to and including the next one.
        nxt = F.lead("_b").over(order)
        span = F.when(nxt.isNotNull(), F.sequence(F.col("_b") + 1, nxt))
        edge_agg = F.max(F.struct("_b", "_hit"))
    if left_moments is None:
        carry = (per_bucket.select(*keys, "_hit", span.alias("_span"))
                 .where(F.col("_span").isNotNull())
                 .select(*keys, "_hit", F.explode("_span").alias("_b")))
    else:
        carry = _carried(per_bucket, left_moments.select(*keys, _bucket(F.col(left_ts), bucket_seconds).alias("_b")),
                         keys, forward)
    carry = carry.withColumn("_ts", F.lit(None).cast("timestamp"))
    edge = (per_bucket.groupBy(*keys).agg(edge_agg.alias("_e"))
            .select(*keys, F.col("_e._b").alias("_eb"), F.col("_e._hit").alias("_ehit")))

    # Order inside a (key, bucket): carried row first, then by time; at equal
    # time a right row comes before the left row when it qualifies (inclusive).
    right_side, left_side = (0, 1) if inclusive else (2, 1)
    lt = F.col(left_ts)
    l_rows = (left.withColumn("_ts", lt).withColumn("_b", _bucket(lt, bucket_seconds))
              .withColumn("_side", F.lit(left_side)))
    allrows = (l_rows.unionByName(r.withColumn("_side", F.lit(right_side)),
                                  allowMissingColumns=True)
               .unionByName(carry.withColumn("_side", F.lit(-1)), allowMissingColumns=True))
    ts_order = F.col("_ts").desc_nulls_first() if forward else F.col("_ts").asc_nulls_first()
    hit_order = F.col("_hit.rk").desc() if forward else F.col("_hit.rk").asc()
    w = (Window.partitionBy(*keys, "_b").orderBy(ts_order, F.col("_side"), hit_order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (allrows.withColumn("_found", F.last("_hit", ignorenulls=True).over(w))
             .where(F.col("_side") == left_side))
    kept = [c for c in left.columns if c != "_k"]
    if left_moments is not None:
        return found.select(*kept, *[F.col("_found.v")[n].alias(n) for n in payload])
    beyond = (F.col("_b") < F.col("_eb")) if forward else (F.col("_b") > F.col("_eb"))
    best = F.coalesce(F.col("_found"), F.when(beyond, F.col("_ehit")))
    out = (found.join(edge, keys, "left").withColumn("_best", best)
           .select(*kept, *[F.col("_best.v")[n].alias(n) for n in payload]))
    return out
