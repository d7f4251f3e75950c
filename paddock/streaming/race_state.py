"""Live race state: leaderboard, gaps, stints, pit-window alerts and momentum.

Ranking windows are not supported on streams, so a stateful operator
(``applyInPandasWithState``) keeps the laps of races. Each micro-batch
merges new laps into the race table, recomputes the derived values of their races on
NumPy arrays, and emits only rows whose values changed, so late or
out-of-order laps re-rank the affected laps instead of being lost. A race is kept
for good: its laps may arrive in any order and at any time.

Races with neighbouring ids share one state, as each call has a fixed cost far above that of
one race's laps. State size is bounded by these races, a few bytes per lap.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_DDL = (
    "raceId ARRAY<BIGINT>, lap ARRAY<INT>, driverId ARRAY<BIGINT>, position ARRAY<INT>, gap_to_leader_ms ARRAY<BIGINT>, stint_lap ARRAY<INT>, "
    "pit_flag ARRAY<BOOLEAN>, places_gained ARRAY<DOUBLE>, gap_change_ms ARRAY<DOUBLE>, pit_window ARRAY<BOOLEAN>"
)
STATE_DDL = "packed BINARY"
DERIVED = ["position", "gap_to_leader_ms", "stint_lap", "places_gained", "gap_change_ms", "pit_window"]
INPUT_COLUMNS = ["driverId", "lap", "cumulative_ms", "pit_flag"]
RACE_COLUMNS = ["raceId", *INPUT_COLUMNS]
DEFAULT_PIT_WINDOW = 20
#: How many neighbouring race ids share a state.
RACES = 32

# The state function runs in Python workers; ship this module with it by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def in_one_row(columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """Rows of a state function as one row of arrays: Spark takes each row back at a cost far above that of working it out."""
    return pd.DataFrame({name: [values] for name, values in columns.items()})


def a_row_each(changed: DataFrame, nullable: dict[str, str]) -> DataFrame:
    """Undo ``in_one_row``. Columns that may lack values come as doubles with NaN there and get the given types."""
    rows = changed.select(F.inline(F.arrays_zip(*changed.columns)))
    return rows.withColumns({name: F.when(~F.isnan(name), F.col(name)).cast(of) for name, of in nullable.items()})


def pack(laps: np.ndarray) -> bytes:
    """Laps as bytes: a race's sorted columns change little from row to row, so their differences compress well."""
    return zlib.compress(np.diff(laps, axis=1, prepend=0).tobytes(), 1)


def unpack(raw: bytes, columns: int = len(INPUT_COLUMNS)) -> np.ndarray:
    return np.frombuffer(zlib.decompress(raw), np.int64).reshape(columns, -1).cumsum(axis=1)


def laps_of(batches: Iterable[pd.DataFrame], columns: list[str] = INPUT_COLUMNS) -> np.ndarray:
    """These columns of all batches as rows of one array."""
    return np.concatenate([np.stack([b[c].to_numpy().astype(np.int64) for c in columns]) for b in batches], axis=1)


def _same_as_last(keys: np.ndarray) -> np.ndarray:
    """Which columns equal the one before."""
    return np.append(False, (keys[:, 1:] == keys[:, :-1]).all(axis=0))[: keys.shape[1]]


def _first_of_run(same: np.ndarray) -> np.ndarray:
    """For each place, where its run of equal keys starts."""
    return np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))


def merge_laps(*parts: np.ndarray) -> np.ndarray:
    """Laps sorted by their keys (all but the last two rows), one column each; of a lap that came again, the newest."""
    laps = np.concatenate(parts, axis=1)
    laps = laps[:, np.lexsort(laps[-3::-1])]  # a stable sort: the newest comes last
    return laps[:, np.append(~_same_as_last(laps[:-2])[1:], True)]


def _derived(laps: np.ndarray, pit_window: int) -> dict[str, np.ndarray]:
    """``DERIVED`` for the ``RACE_COLUMNS`` of laps sorted by race, driver and lap; NaN where a car has no previous lap."""
    race, driver, lap, total, pit = laps
    rows = np.arange(len(lap))
    order = np.lexsort((driver, total, lap, race))
    first = _first_of_run(_same_as_last(laps[[0, 2]][:, order]))
    position, gap = np.empty_like(lap), np.empty_like(lap)
    position[order] = rows - first + 1
    gap[order] = total[order] - total[order][first]
    same_car = _same_as_last(laps[:2])
    last_pit = np.append(-1, np.maximum.accumulate(np.where(pit != 0, rows, -1))[:-1])
    stint = np.where(last_pit >= _first_of_run(same_car), lap - lap[last_pit], lap)
    follows = same_car & np.append(False, lap[1:] == lap[:-1] + 1)
    change = lambda now, sign: np.where(follows, sign * (now - np.roll(now, 1)), np.nan)
    return dict(zip(DERIVED, (position, gap, stint, change(position, -1), change(gap, 1), stint == pit_window), strict=True))


def derive(race: pd.DataFrame, pit_window: int = DEFAULT_PIT_WINDOW) -> pd.DataFrame:
    """A race's laps (driverId, lap, cumulative_ms, pit_flag), one row per driver and lap, with their derived columns."""
    df = race.sort_values(["driverId", "lap"], kind="mergesort").reset_index(drop=True)
    found = _derived(laps_of([df.assign(raceId=0)], RACE_COLUMNS), pit_window)
    return df.assign(**found).astype({"places_gained": "Int64", "gap_change_ms": "Int64"})


def _changed(laps: np.ndarray, new: dict[str, np.ndarray], old_laps: np.ndarray, old: dict[str, np.ndarray]) -> np.ndarray:
    """Which laps are new or have other values than before."""
    # Laps are never taken away and both are sorted, so the old ones appear among the new in the same order.
    both = np.concatenate([laps[:3], old_laps[:3]], axis=1)
    order = np.lexsort(both[::-1])
    kept = np.zeros(laps.shape[1], bool)
    kept[order[np.flatnonzero(_same_as_last(both[:, order])) - 1]] = True
    differs = ~kept
    differs[kept] = laps[4, kept] != old_laps[4]
    for name in DERIVED:
        a, b = new[name][kept], old[name]
        differs[kept] |= (a != b) & ~((a != a) & (b != b))
    return differs


def make_race_updater(pit_window: int = DEFAULT_PIT_WINDOW):
    """The state function for ``applyInPandasWithState``: takes and keeps laps of any number of races."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        came = laps_of(batches, RACE_COLUMNS)
        known = unpack(state.get[0], len(RACE_COLUMNS)) if state.exists else came[:, :0]
        laps = merge_laps(known, came)
        state.update((pack(laps),))
        # Only races with new laps can change.
        laps, old = (part[:, np.isin(part[0], came[0])] for part in (laps, known))
        found = _derived(laps, pit_window)
        out = _changed(laps, found, old, _derived(old, pit_window)) if old.size else slice(None)
        if laps[0, out].size:
            rows = {
                "raceId": laps[0, out],
                "lap": laps[2, out].astype("int32"),
                "driverId": laps[1, out],
                "position": found["position"][out].astype("int32"),
                "gap_to_leader_ms": found["gap_to_leader_ms"][out],
                "stint_lap": found["stint_lap"][out].astype("int32"),
                "pit_flag": laps[4, out] != 0,
                "places_gained": found["places_gained"][out],
                "gap_change_ms": found["gap_change_ms"][out],
                "pit_window": found["pit_window"][out],
            }
            yield in_one_row(rows)

    return update


def race_updates(events: DataFrame, pit_window: int = DEFAULT_PIT_WINDOW) -> DataFrame:
    """Streaming updates of the race table: changed (race, lap, driver) rows per micro-batch."""
    shared = events.select(*RACE_COLUMNS, F.floor(F.col("raceId") / RACES).alias("_races"))
    changed = shared.groupBy("_races").applyInPandasWithState(
        make_race_updater(pit_window), OUTPUT_DDL, STATE_DDL, "update", GroupStateTimeout.NoTimeout
    )
    return a_row_each(changed, {"places_gained": "int", "gap_change_ms": "bigint"})
