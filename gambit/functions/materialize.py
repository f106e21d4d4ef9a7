"""Cutting lineage for intermediate results that several branches of a plan read."""

from __future__ import annotations

import functools
import threading
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.session import work_folder

# Tables written by ``materialize`` inside the innermost open ``cut_scope`` of a thread.
_open_scopes = threading.local()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for all its readers.

    The result is written to the shared folder (see ``gambit.session.shared_dir``) as a Parquet
    table and read back, so a lost executor neither replays the whole lineage nor gives rows new
    numbers.  A read-back table claims no partitioning, unlike a checkpoint, whose recorded
    partitioning can disagree with the shuffle partition count of a later plan (a streaming
    micro-batch keeps the count the stream started with).
    """
    path = work_folder(df.sparkSession, "cut")
    scopes = getattr(_open_scopes, "stack", None)
    if scopes:
        scopes[-1].append((df.sparkSession, path))
    return written(df, path)


@contextmanager
def cut_scope():
    """Delete, on leaving, the tables ``materialize`` wrote inside the block.

    For jobs whose results are written before the block ends (a published snapshot),
    so a long-running stream does not leave one set of intermediate tables per
    micro-batch.  Only folders created here, in this run, are removed.
    """
    stack = getattr(_open_scopes, "stack", None)
    if stack is None:
        stack = _open_scopes.stack = []
    made: list[tuple[SparkSession, str]] = []
    stack.append(made)
    try:
        yield
    finally:
        stack.pop()
        for spark, path in made:
            _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def cleans_cuts(job):
    """Run ``job`` inside a ``cut_scope``: for functions that write all they produce."""
    @functools.wraps(job)
    def run(*args, **kwargs):
        with cut_scope():
            return job(*args, **kwargs)
    return run


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back.

    Used between steps whose results must not be recomputed differently (a sampled
    range partitioning, one round of an iteration): the read-back table has no
    lineage and survives the loss of the executors that computed it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def latest(spark: SparkSession, paths: list[str], *keys: str) -> DataFrame:
    """For every ``keys`` a row from the last of the tables at ``paths`` that has one.

    Gathers the result of an iteration whose passes leave out what has settled.
    """
    rows = spark.read.parquet(*paths)
    rest = [c for c in rows.columns if c not in keys]
    pass_number = F.regexp_extract(F.col("_metadata.file_path"), r"-(\d+)/[^/]*$", 1).cast("int")
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), pass_number).alias("_last")).select(*keys, "_last.*")


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over ``spark.sql.shuffle.partitions`` tasks.

    Placed before a grouped Python function whose input is small in bytes but costly
    to compute (a pairing search): adaptive execution would otherwise merge the whole
    input into a task or two.  The grouping that follows reuses this partitioning, so
    it adds no shuffle.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys)
