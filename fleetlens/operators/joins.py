"""Join helpers: a broadcast that is only taken behind a size check."""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (nodes, policy, bans, per-host summaries) are broadcast only
# while they stay under this many rows; beyond it the join is left to the
# planner (shuffled sort-merge or shuffled hash join, AQE may still convert).
BROADCAST_MAX_ROWS = 2_000_000

# A job checks the same small table several times (policy, nodes); the answer
# is reused for a few minutes, so a long-running session re-checks tables
# that may have grown.
CHECK_TTL_SECONDS = 300.0

_checked: dict[tuple[str, int, int], list[tuple[DataFrame, bool, float]]] = {}
_lock = threading.Lock()


def _fits(df: DataFrame, max_rows: int) -> bool:
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    now = time.monotonic()
    with _lock:
        for other, fits, at in _checked.get(key, []):
            if now - at < CHECK_TTL_SECONDS and df.sameSemantics(other):
                return fits
    # Counting at most max_rows + 1 rows keeps the check cheap for a big table.
    fits = df.limit(max_rows + 1).count() <= max_rows
    with _lock:
        entries = [e for e in _checked.get(key, []) if now - e[2] < CHECK_TTL_SECONDS]
        entries.append((df, fits, now))
        _checked[key] = entries
    return fits


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if _fits(df, max_rows) else df
