"""Live-race jobs: lap events replayed as files and processed with Structured Streaming.

Every job builds lap events from the tables, publishes them as files cut by
event time into a fresh run folder, and runs its streaming queries with
``availableNow`` triggers and checkpoints in the shared folder. Results are
read back from the sinks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.common import Tables
from paddock.sources import run_folder
from paddock.streaming import events as ev
from paddock.streaming import classification, merging, podium_chance, race_state, rejoin, sinks

WATERMARK = "10 seconds"
WINDOW = "5 minutes"
REPLAY_FILES = 8
RACE_KEYS = ["raceId", "lap", "driverId"]


@dataclass
class Replay:
    root: str
    files_at_once: int = 1

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def input(self) -> str:
        return f"{self.root}/input"

    def sink(self, name: str) -> str:
        return f"{self.root}/sinks/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def stream(self, spark: SparkSession) -> DataFrame:
        return ev.lap_event_stream(spark, self.input, self.files_at_once)


def lap_events_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ev.lap_events(t.laps_s, t["races"], t["pit_stops"])


def _files(spark: SparkSession, tables_dir: str) -> int:
    """Stream files for the lap events of these tables, of which there are at most as many as lap rows."""
    return ev.files_for(Tables(spark, tables_dir)["lap_times"].count(), REPLAY_FILES)


def prepare_replay(spark: SparkSession, tables_dir: str, job: str) -> Replay:
    """Publish all lap events as stream files."""
    files = _files(spark, tables_dir)
    replay = Replay(run_folder(spark, job), ev.files_at_once(files, REPLAY_FILES))
    cuts = ev.event_time_cuts(Tables(spark, tables_dir)["races"], files)
    ev.publish_events(lap_events_of(spark, tables_dir), replay.input, cuts=cuts)
    return replay


def lap_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap events written as replay files ordered by event time; returns them read back."""
    replay = prepare_replay(spark, tables_dir, "lap_events")
    return spark.read.schema(ev.LAP_EVENT_SCHEMA).parquet(replay.input)


def _audit(spark: SparkSession, replay: Replay) -> None:
    sinks.run_to_end(sinks.start_audit_log(replay.stream(spark), replay.sink("audit"), replay.checkpoint("audit")))


def stream_lap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log of the lap stream: every event exactly once."""
    replay = prepare_replay(spark, tables_dir, "lap_audit")
    _audit(spark, replay)
    return spark.read.schema(ev.LAP_EVENT_SCHEMA).parquet(replay.sink("audit"))


def windowed_laps(stream: DataFrame) -> DataFrame:
    """Five-minute tumbling windows per race and driver under a ten-second watermark."""
    return (
        stream.withWatermark("lap_timestamp", WATERMARK)
        .groupBy(F.window("lap_timestamp", WINDOW), "raceId", "driverId")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.avg("lap_time_ms").alias("avg_lap_ms"),
            F.min("lap_time_ms").alias("best_lap_ms"),
        )
        .select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "raceId", "driverId", "laps", "avg_lap_ms", "best_lap_ms",
        )
    )


def stream_window_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed lap statistics, published in update mode to a keyed sink (final windows included).

    All files arrive in one trigger, so no lap is late."""
    replay = prepare_replay(spark, tables_dir, "window_agg")
    q = sinks.start_keyed_sink(
        windowed_laps(ev.lap_event_stream(spark, replay.input, None)), replay.sink("windows"), replay.checkpoint("windows")
    )
    sinks.run_to_end(q)
    return sinks.read_latest(spark, replay.sink("windows"), ["window_start", "raceId", "driverId"])


def stream_late_drop(spark: SparkSession, tables_dir: str, n_files: int = REPLAY_FILES) -> DataFrame:
    """Replay laps in arrival (source file) order and count rows the watermark drops.

    Arrival order is each lap key's first position in the source table, so laps
    delivered late by the source arrive late here too. Windows are published in
    update mode, so they hold every lap that was not dropped: what they lack is late.
    """
    t = Tables(spark, tables_dir)
    arrival = t["lap_times"].select("raceId", "driverId", "lap", F.monotonically_increasing_id().alias("_arrival"))
    first = arrival.groupBy("raceId", "driverId", "lap").agg(F.min("_arrival").alias("_arrival"))
    events = ev.lap_events(t.laps_s, t["races"], t["pit_stops"]).join(first, ["raceId", "driverId", "lap"])
    replay = Replay(run_folder(spark, "late_drop"))
    qs = [i / n_files for i in range(1, n_files)]
    cuts = sorted(set(arrival.agg(F.percentile_approx("_arrival", qs, 10_000).alias("q")).first()["q"]))
    slice_no = sum((F.when(F.col("_arrival") >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    staged = events.withColumn("slice", slice_no.cast("int")).drop("_arrival")
    staged.write.mode("overwrite").partitionBy("slice").parquet(replay.staging)
    ev.publish_slices(spark, replay.staging, replay.input, range(n_files), ev.TRIGGER_ROWS)
    stream = windowed_laps(ev.lap_event_stream(spark, replay.input))
    sinks.run_to_end(sinks.start_keyed_sink(stream, replay.sink("windows"), replay.checkpoint("windows")))
    windows = sinks.read_latest(spark, replay.sink("windows"), ["window_start", "raceId", "driverId"])
    kept, shown = windows.agg(F.coalesce(F.sum("laps"), F.lit(0)), F.count(F.lit(1))).first()
    arrived = spark.read.schema(ev.LAP_EVENT_SCHEMA).parquet(replay.input).count()
    return spark.createDataFrame(
        [(arrived, arrived - kept, shown)], "input_rows BIGINT, late_rows_dropped BIGINT, windows BIGINT"
    )


def _race_updates(spark: SparkSession, replay: Replay, pit_window: int) -> DataFrame:
    """Changed rows of the race table. Its state has no timeout, so laps behind the watermark still count."""
    return race_state.race_updates(replay.stream(spark).withWatermark("lap_timestamp", WATERMARK), pit_window)


def _run_race_queries(spark: SparkSession, replay: Replay, pit_window: int, stop_after: int | None = None) -> None:
    """Audit log, plus one stateful query feeding the race-table and per-car leaderboard sinks.

    With ``stop_after``, each query is stopped once it has taken in so many more files, whatever it is doing then.
    """
    sinks.run_to_end(sinks.start_audit_log(replay.stream(spark), replay.sink("audit"), replay.checkpoint("audit")), stop_after)
    targets = {replay.sink("race"): None, replay.sink("leaderboard"): sinks.latest_lap_per_car}
    updates = _race_updates(spark, replay, pit_window)
    sinks.run_to_end(sinks.start_fan_out(updates, targets, replay.checkpoint("race")), stop_after)


def race_table(spark: SparkSession, tables_dir: str, pit_window: int = race_state.DEFAULT_PIT_WINDOW) -> DataFrame:
    """Final state of the live race table after the whole lap stream."""
    replay = prepare_replay(spark, tables_dir, "race_dashboard")
    updates = _race_updates(spark, replay, pit_window)
    sinks.run_to_end(sinks.start_keyed_sink(updates, replay.sink("race"), replay.checkpoint("race")))
    return sinks.read_latest(spark, replay.sink("race"), RACE_KEYS)


def race_dashboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live race-engineer job: audit log, race table and leaderboard sink; returns the race table."""
    replay = prepare_replay(spark, tables_dir, "race_dashboard")
    _run_race_queries(spark, replay, race_state.DEFAULT_PIT_WINDOW)
    return sinks.read_latest(spark, replay.sink("race"), RACE_KEYS)


def stream_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_table(spark, tables_dir).select("raceId", "lap", "driverId", "position", "gap_to_leader_ms")


def stream_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_table(spark, tables_dir).select("raceId", "driverId", "lap", "stint_lap", "pit_flag")


def stream_pit_window(spark: SparkSession, tables_dir: str, threshold: int = race_state.DEFAULT_PIT_WINDOW) -> DataFrame:
    """Pit-window alerts: laps whose stint length reaches the threshold."""
    return race_table(spark, tables_dir, threshold).filter(F.col("stint_lap") == threshold).select(
        "raceId", "driverId", "lap", "stint_lap"
    )


def stream_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_table(spark, tables_dir).select(
        "raceId", "lap", "driverId", "position", "places_gained", "gap_change_ms"
    )


def stream_leaderboard_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each car's latest standing, published per trigger to a keyed sink."""
    replay = prepare_replay(spark, tables_dir, "leaderboard_sink")
    board = race_state.race_updates(replay.stream(spark), race_state.DEFAULT_PIT_WINDOW)
    sinks.run_to_end(
        sinks.start_keyed_sink(
            board, replay.sink("leaderboard"), replay.checkpoint("leaderboard"), reduce=sinks.latest_lap_per_car
        )
    )
    return sinks.compact(spark, replay.sink("leaderboard"), ["raceId", "driverId"], [F.col("lap").desc()])


def restarted_replay(spark: SparkSession, tables_dir: str, n_files: int = 4, first: int = 2) -> Replay:
    """Run the race queries on the same checkpoints: to the end of the ``first`` of ``n_files`` stretches of event time, then
    over the others but stopped while files are left, then to the end. Many laps have several files to a stretch."""
    files = ev.files_for(Tables(spark, tables_dir)["lap_times"].count(), n_files)
    replay = Replay(run_folder(spark, "restart"), ev.files_at_once(files, n_files))
    cuts = ev.event_time_cuts(Tables(spark, tables_dir)["races"], files)
    early = max(1, (len(cuts) + 1) * first // n_files)
    ev.stage_events(lap_events_of(spark, tables_dir), replay.staging, cuts[early - 1 : early])
    staged = spark.read.schema(ev.LAP_EVENT_DDL + ", slice INT").parquet(replay.staging)
    ev.publish_events(staged.filter(F.col("slice") == 0), replay.input, "append", cuts=cuts[: early - 1])
    _run_race_queries(spark, replay, race_state.DEFAULT_PIT_WINDOW)
    ev.publish_events(staged.filter(F.col("slice") == 1), replay.input, "append", cuts=cuts[early:])
    _run_race_queries(spark, replay, race_state.DEFAULT_PIT_WINDOW, stop_after=1)
    _run_race_queries(spark, replay, race_state.DEFAULT_PIT_WINDOW)
    return replay


def stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log after a stopped and restarted lap stream (each row exactly once)."""
    replay = restarted_replay(spark, tables_dir)
    return spark.read.schema(ev.LAP_EVENT_SCHEMA).parquet(replay.sink("audit"))


def stream_pit_rejoin(spark: SparkSession, tables_dir: str, stop_ms: int = 25_000) -> DataFrame:
    """After every lap, where each car would rejoin if a stop cost it ``stop_ms``, and the gaps around it there."""
    replay = prepare_replay(spark, tables_dir, "pit_rejoin")
    updates = rejoin.rejoin_updates(replay.stream(spark), stop_ms)
    sinks.run_to_end(sinks.start_keyed_sink(updates, replay.sink("rejoin"), replay.checkpoint("rejoin")))
    return sinks.read_latest(spark, replay.sink("rejoin"), RACE_KEYS)


def follow_races(spark: SparkSession, replay: Replay, files_per_trigger: int | None = None) -> merging.MergingTable:
    """Take in all laps that have arrived since the last run; the table can be read at any time meanwhile."""
    table = merging.MergingTable(spark, replay.sink("races"), classification.CAR_DDL, classification.furthest_laps)
    stream = ev.lap_event_stream(spark, replay.input, files_per_trigger or replay.files_at_once).writeStream.foreachBatch(table.add)
    sinks.run_to_end(stream.option("checkpointLocation", replay.checkpoint("races")).trigger(availableNow=True).start())
    return table


def race_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classification of all races in one compact table, followed live and corrected by late laps."""
    table = follow_races(spark, prepare_replay(spark, tables_dir, "race_archive"))
    return classification.classify(table.read())


def live_podium_chance(spark: SparkSession, tables_dir: str, first_year: int = 2022, last_year: int = 2024) -> DataFrame:
    """After every lap of these seasons, how often cars placed like that in earlier seasons reached the podium."""
    t = Tables(spark, tables_dir)
    events, files = lap_events_of(spark, tables_dir), _files(spark, tables_dir)
    replay = Replay(run_folder(spark, "podium_chance"), ev.files_at_once(files, REPLAY_FILES))
    of_years = lambda years: events.join(t["races"].filter(years), "raceId", "left_semi")
    past = podium_chance.podium_history(of_years(F.col("year") < first_year), t["results"])
    past.write.parquet(f"{replay.root}/history")  # Every trigger reads it.
    ev.publish_events(of_years(F.col("year").between(first_year, last_year)), replay.input, files=files)
    board = race_state.race_updates(replay.stream(spark))
    updates = podium_chance.with_chances(board, spark.read.parquet(f"{replay.root}/history"))
    sinks.run_to_end(sinks.start_keyed_sink(updates, replay.sink("chances"), replay.checkpoint("chances")))
    return sinks.read_latest(spark, replay.sink("chances"), RACE_KEYS)
