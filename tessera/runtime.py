"""Session-level helpers: shared scratch folders and lineage cutting.

Iterative jobs (PageRank, SGD) cut their lineage with reliable checkpoints and
write intermediate tables under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster, so
the library never falls back to a machine-local temporary folder there.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The context is pointed at it too, so ``DataFrame.checkpoint`` works.
    Without the setting, a cluster session is refused; a local session gets a
    new temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared "
                "storage (HDFS, S3, ...) before running iterative jobs")
        # A local master runs every executor on this machine, so a fresh
        # folder here is shared by all of them.
        root = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera-{name}-{uuid.uuid4().hex[:12]}"


def partitions_for(spark: SparkSession, rows: int, rows_per_task: int = 100_000) -> int:
    """The session's number of shuffle partitions, or as many as it takes to keep a task at
    ``rows_per_task``: with a fixed number, a task's memory would grow with the table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / rows_per_task))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint, computing its plan only once.

    The checkpoint write re-runs the plan unless the data is cached, so the
    table is cached for the duration of the write and released afterwards.

    Shuffle files of earlier steps are given up first.  Spark deletes them once the driver's
    JVM has collected the plans that wrote them, by itself only every half hour, so a
    job of many steps would otherwise keep the files of all of them.
    """
    df.sparkSession.sparkContext._jvm.System.gc()
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


class Materializer:
    """Keeps at most one materialized generation of an iterated table.

    Each generation is persisted and counted, so the plan of the next one
    starts from cached data; every ``checkpoint_every`` generations the table
    is written as a reliable checkpoint so a lost executor never forces a
    recomputation from the first round.  With ``lazy`` the generations in
    between are not materialised at all (for loops whose rounds read the
    previous round once, so the plan grows only linearly).
    """

    def __init__(self, spark: SparkSession, checkpoint_every: int = 5, lazy: bool = False):
        checkpoint_root(spark)
        self.every = max(1, int(checkpoint_every))
        self.lazy = lazy
        self.generation = 0
        self._current: DataFrame | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        self.generation += 1
        if self.generation % self.every == 0:
            out = reliable_checkpoint(df)
        elif self.lazy:
            # Generations that read their predecessor once chain linearly; they
            # run together in the next checkpoint's job.
            return df
        else:
            out = df.persist(StorageLevel.MEMORY_AND_DISK)
            out.count()
        if self._current is not None:
            self._current.unpersist()
        self._current = out
        return out

    def release(self) -> None:
        if self._current is not None:
            self._current.unpersist()
            self._current = None
