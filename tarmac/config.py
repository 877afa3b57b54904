"""Run parameters shared by every job.

A run is identified by its time (stamped as load, creation and update time)
and an invocation id. Both are supplied by the caller so that a rerun of the
same inputs gives identical tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Validity end written on open type-2 versions.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)

# Lookback subtracted from the newest capture time to get an incremental cutoff.
SYNC_LOOKBACK_MINUTES = 30


@dataclass(frozen=True)
class RunContext:
    """Time and identifier of one warehouse run."""

    run_ts: dt.datetime
    run_id: str = "run-1"


# Reproducible default run used when a caller does not pass one.
DEFAULT_RUN = RunContext(run_ts=dt.datetime(2026, 7, 1), run_id="run-1")
