"""An alarm for an order stream that falls silent.

Each task folds its orders into covered spans: stretches without a pause longer
than the limit. Spans of one batch are few however many orders there are, and
they join those kept in the state, so the pauses between the spans are the
stalls. A timer in the state raises the alarm while nothing arrives.

The sink holds events of a stall, each once: ``raised`` when it is noticed,
``resumed`` when the next order is there, and ``withdrawn`` when a late order
shows that it was none.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.session import fresh_path, prepare
from fleetlens.sources.tables import table_path
from fleetlens.streaming.io import finish, run_append_files, stream_table

LIMIT_S = 300
#: How far behind the newest order one may arrive. The state keeps only the pauses of that time.
LATENESS_S = 30 * 86_400
NEVER = -(2 ** 62)
Span = tuple[int, int]


def join_spans(spans: list[Span], limit_us: int) -> list[Span]:
    """The spans in time order, those no more than the limit apart as one."""
    joined: list[Span] = []
    for start, end in sorted(spans):
        if joined and start - joined[-1][1] <= limit_us:
            joined[-1] = joined[-1][0], max(joined[-1][1], end)
        else:
            joined.append((start, end))
    return joined


def _covered(limit_us: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spans: list[Span] = []
        for batch in batches:
            times = batch["ts_us"].sort_values().to_numpy()
            breaks = (times[1:] - times[:-1] > limit_us).nonzero()[0]
            if len(times):
                spans = join_spans(spans + list(zip(times[[0, *(breaks + 1)]].tolist(), times[[*breaks, -1]].tolist())), limit_us)
        yield pd.DataFrame([(0, *s) for s in spans], columns=["key", "start_us", "end_us"])

    return fold


def _watch(limit_us: int, lateness_us: int, live: bool):
    """Keep the spans and what was said about the pause after each; say what changed."""
    def step(_key, batches, state: GroupState):
        settled, starts, ends, raised = state.get if state.exists else (NEVER, [], [], [])
        known = dict(zip(ends, raised))  # by the last order before a pause: 1 raised, 2 resumed
        new = [(s, e) for b in batches for s, e in zip(b["start_us"].tolist(), b["end_us"].tolist())]
        # What comes later than allowed counts no more.
        spans = join_spans(list(zip(starts, ends)) + [(max(s, settled), e) for s, e in new if e >= settled], limit_us)
        now = time.time_ns() // 1000
        said, events = {}, []
        for i, (_, end) in enumerate(spans):
            stage = 2 if i < len(spans) - 1 else int(live and now - end > limit_us)
            before = known.pop(end, 0)
            said[end] = max(stage, before)
            events += [(end, kind) for n, kind in ((1, "raised"), (2, "resumed")) if before < n <= stage]
        events += [(end, "withdrawn") for end, stage in known.items() if stage]
        # Pauses that ended before the allowance are final.
        while len(spans) > 1 and spans[1][0] < spans[-1][1] - lateness_us:
            del spans[0]
            settled = spans[0][0]
        state.update((settled, [s for s, _ in spans], [e for _, e in spans], [said[e] for _, e in spans]))
        if live:
            rest = spans[-1][1] + limit_us - now if spans and not said[spans[-1][1]] else 3_600_000_000
            state.setTimeoutDuration(max(rest // 1000 + 1, 1))
        out = pd.DataFrame(events, columns=["last_us", "event"]).astype({"last_us": "int64"})
        yield out

    return step


def start_order_stalls(order_stream: DataFrame, out: str, limit_s: int = LIMIT_S, lateness_s: int = LATENESS_S,
                       available_now: bool = True, every: str = "30 seconds"):
    """Write the events of all pauses longer than ``limit_s`` in ``created_dt`` (nulls are skipped).

    A running stream looks at the clock ``every`` so often and raises a stall while
    it lasts. One that only drains what is there can't tell silence from the
    end of its input, so it reports a stall once the next order has come.
    """
    limit_us = limit_s * 1_000_000
    spans = (order_stream.where(F.col("created_dt").isNotNull()).select(F.unix_micros("created_dt").alias("ts_us"))
             .mapInPandas(_covered(limit_us), "key int, start_us long, end_us long"))
    timer = GroupStateTimeout.NoTimeout if available_now else GroupStateTimeout.ProcessingTimeTimeout
    events = (spans.groupBy("key").applyInPandasWithState(
        _watch(limit_us, lateness_s * 1_000_000, not available_now), "last_us long, event string",
        "settled long, starts array<long>, ends array<long>, said array<long>", "append", timer)
        .select(F.timestamp_micros("last_us").alias("last_order_ts"),
                F.timestamp_micros(F.col("last_us") + limit_us).alias("alert_ts"), "event",
                F.current_timestamp().alias("noted_at")))
    return run_append_files(events, os.path.join(out, "data"), os.path.join(out, "checkpoint"), None, available_now, every)


def read_order_stalls(spark: SparkSession, out: str, ongoing: bool = False) -> DataFrame:
    """Stalls that ended with another order, or with ``ongoing`` also one that still lasts."""
    rows = spark.read.schema("last_order_ts timestamp, alert_ts timestamp, event string").parquet(os.path.join(out, "data"))
    said = rows.groupBy("last_order_ts", "alert_ts").agg(F.collect_set("event").alias("events"))
    over = F.array_contains("events", "resumed") | F.lit(ongoing)
    return said.where(over & ~F.array_contains("events", "withdrawn")).select("last_order_ts", "alert_ts")


def stream_order_stalls(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stalls of the order table, read as a stream."""
    prepare(spark)
    out = fresh_path(spark, "stream-order-stalls")
    finish(start_order_stalls(stream_table(spark, table_path(base_dir, "ingest_rows"), "ingest_rows"), out))
    return read_order_stalls(spark, out)


ORDER_STALLS_SQL = """
SELECT last_order_ts, last_order_ts + INTERVAL 5 MINUTE AS alert_ts FROM (
  SELECT created_dt AS last_order_ts, lead(created_dt) OVER (ORDER BY created_dt) AS next_ts
  FROM ingest_rows WHERE created_dt IS NOT NULL)
WHERE next_ts - last_order_ts > INTERVAL 5 MINUTE"""
