"""Parquet sinks and the shared work folder.

Jobs write under a run folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder. Only a local
session with no checkpoint folder configured gets one created for it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a fresh folder; a cluster session without one is an
    error, because a node-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="paddock-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running paddock jobs")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder that every run of a job on the same source writes to, each replacing the tables of the last."""
    return f"{shared_root(spark)}/{job}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
    rebalance: bool = False,
) -> None:
    """Overwrite a Parquet table.

    ``partition_by`` lays folders out by those columns. ``dynamic`` replaces only
    the partitions present in ``df`` (an incremental reload); the default static
    mode replaces the whole table (a full rebuild). ``rebalance`` groups rows by
    the partition columns with Spark's REBALANCE hint, so each write task covers
    one folder and writes few files; adaptive execution splits an oversized
    folder (a hot season) across tasks and merges small ones, without a sampling
    pass.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_counted(df: DataFrame, path: str, **kwargs) -> int:
    """Write a table like :func:`write_table` and return the rows written.

    The count reads the written files back (a scan that needs no columns), so
    it reports what landed rather than recomputing the input.
    """
    write_table(df, path, **kwargs)
    return int(df.sparkSession.read.parquet(path).count())


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent driver-side job submissions concurrently; {name: result}.

    Spark schedules jobs from several threads side by side, so many small table
    writes share the cluster instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def counts_frame(spark: SparkSession, counts: dict[str, int], **labels: str) -> DataFrame:
    """A small table of (labels..., table_name, row_count) from counts of written tables."""
    names = [*labels, "table_name", "row_count"]
    rows = [(*labels.values(), name, int(n)) for name, n in counts.items()]
    ddl = ", ".join([*(f"{k} STRING" for k in labels), "table_name STRING", "row_count BIGINT"])
    return spark.createDataFrame(rows, ddl).select(*names)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
