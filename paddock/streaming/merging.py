"""A keyed table fed by a stream that stays compact however many updates it takes.

Every micro-batch adds one small run of rows; as soon as ``FAN`` runs of one size class
have gathered, they are merged into one run of the next. Readers therefore meet few runs,
and a row is rewritten only as often as the table grows by that factor. The stream itself keeps no state: what it
knows of a key is in the table, so an update may arrive at any time.

A manifest lists the runs that make up the table and is written last. A batch that is stopped
before that leaves the table as it was and is done again; one that comes again afterwards is skipped.
Runs are never changed, so readers of an older manifest are not disturbed; merged runs can be deleted once nobody reads them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FAN = 4
MANIFEST_DDL = "epoch BIGINT, run STRING, level INT"


@dataclass(frozen=True)
class MergingTable:
    """The table at ``path``, with the columns ``ddl``. ``merge`` reduces rows to one per key; merging merged rows with others must give the same as merging all at once."""

    spark: SparkSession
    path: str
    ddl: str
    merge: Callable[[DataFrame], DataFrame]

    def _newest(self) -> int | None:
        """The last batch whose manifest was written whole."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/manifest/*/_SUCCESS")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return max((int(f.getPath().getParent().getName()) for f in files or []), default=None)

    def runs(self) -> list[tuple[str, int]]:
        """Folders of the current runs and their size class."""
        newest = self._newest()
        if newest is None:
            return []
        listed = self.spark.read.schema(MANIFEST_DDL).json(f"{self.path}/manifest/{newest}")
        return sorted((row.run, row.level) for row in listed.collect())

    def read(self) -> DataFrame:
        """One row per key; none before the first batch."""
        folders = [f"{self.path}/runs/{run}" for run, _ in self.runs()]
        return self.merge(self.spark.read.schema(self.ddl).parquet(*folders) if folders else self.spark.createDataFrame([], self.ddl))

    def add(self, batch: DataFrame, epoch: int) -> None:
        """Take in a micro-batch, exactly once. Fits ``foreachBatch``."""
        newest = self._newest()
        if newest is not None and epoch <= newest:
            return
        runs, level, rows = self.runs(), 0, batch
        while True:
            name = f"{epoch}-{level}"
            self.merge(rows).write.mode("overwrite").parquet(f"{self.path}/runs/{name}")
            runs.append((name, level))
            full = [run for run, of in runs if of == level]
            if len(full) < FAN:
                break
            rows = self.spark.read.parquet(*[f"{self.path}/runs/{run}" for run in full])
            runs, level = [r for r in runs if r[0] not in full], level + 1
        listed = self.spark.createDataFrame([(epoch, *run) for run in runs], MANIFEST_DDL)
        listed.coalesce(1).write.mode("overwrite").json(f"{self.path}/manifest/{epoch}")
