"""Where each car would rejoin if it stopped now, kept up to date lap by lap.

Only cars on the same lap matter. State is kept per race, as there are far fewer races than laps;
new laps update the cars on theirs and leave all others alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paddock.streaming import race_state

OUTPUT_DDL = (
    "raceId ARRAY<BIGINT>, lap ARRAY<INT>, driverId ARRAY<BIGINT>, rejoin_position ARRAY<INT>, places_lost ARRAY<INT>, "
    "gap_ahead_ms ARRAY<DOUBLE>, gap_behind_ms ARRAY<DOUBLE>"
)
GAPS = {"gap_ahead_ms": "bigint", "gap_behind_ms": "bigint"}

# The state function runs in Python workers that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rejoin_rows(drivers: np.ndarray, times: np.ndarray, stop_ms: int, laps: np.ndarray | None = None) -> pd.DataFrame:
    """For cars with these cumulative times after a lap, their place and gaps after a stop of ``stop_ms``.

    Cars of several laps can be given at once, with the ``laps`` they completed.
    """
    laps = np.zeros_like(drivers) if laps is None else laps
    order = np.lexsort((drivers, times, laps))
    drivers, times, laps = drivers[order], times[order], laps[order]
    start, end = np.searchsorted(laps, laps), np.searchsorted(laps, laps, side="right")
    own = np.arange(len(times))
    # Laps are laid one after the other on one axis, further apart than any car falls back.
    axis = (start * (times.max() - times.min() + abs(stop_ms) + 1)) + times
    after = times + stop_ms
    passed = np.searchsorted(axis, axis + stop_ms, side="right")  # behind the cars ahead and the car itself
    last = np.where(passed - 1 == own, passed - 2, passed - 1)
    ahead = pd.Series(after - times[np.maximum(last, 0)], dtype="Int64").mask(last < start)
    behind = pd.Series(times[np.minimum(passed, len(times) - 1)] - after, dtype="Int64").mask(passed == end)
    return pd.DataFrame(
        {
            "lap": laps.astype("int32"),
            "driverId": drivers,
            "rejoin_position": (passed - start).astype("int32"),
            "places_lost": (passed - own - 1).astype("int32"),
            "gap_ahead_ms": ahead,
            "gap_behind_ms": behind,
        }
    )


def rejoin_updates(events: DataFrame, stop_ms: int) -> DataFrame:
    """Streaming updates: all cars of a lap whenever another car completes it. Laps may arrive in any order."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = race_state.laps_of(batches)
        laps = race_state.merge_laps(*([race_state.unpack(state.get[0])] if state.exists else []), new)
        state.update((race_state.pack(laps),))
        driver, lap, total, _ = laps[:, np.isin(laps[1], new[1])]
        rows = rejoin_rows(driver, total, stop_ms, lap)
        rows.insert(0, "raceId", np.int64(key[0]))
        yield race_state.in_one_row({c: rows[c].to_numpy("float64", na_value=np.nan) if c in GAPS else rows[c].to_numpy() for c in rows})

    changed = events.groupBy("raceId").applyInPandasWithState(update, OUTPUT_DDL, race_state.STATE_DDL, "update", GroupStateTimeout.NoTimeout)
    return race_state.a_row_each(changed, GAPS)
