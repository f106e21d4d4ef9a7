"""Work on whole tournaments inside tasks, many at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T


# About how many rows of the store a task takes where it holds all of them in memory.
TASK_ROWS = 1_000_000


def deal_out(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition about ``n`` rows by ``keys`` so that each task's share fits its memory.

    Without a number of partitions, adaptive execution merges them up to a size on disk, where such rows
    take a small part of the room that they need in memory; tasks then spill.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(parts, -(-n // TASK_ROWS)), *keys)


def in_tasks(rows: DataFrame, order: list[str | Column], work: Callable[[pa.Table], pa.Table], ddl: str, at_once: int) -> DataFrame:
    """``work`` on tables that each hold all rows of some tournaments, sorted by tournament and ``order``.

    A table has about ``at_once`` rows, or one tournament if that has more, so the caller keeps
    tournaments out that are too large for a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= at_once:  # all but the last tournament are complete
                events = np.concatenate([b.column(T).to_numpy() for b in held])
                cut = int(np.searchsorted(events, events[-1]))
                if cut:
                    table = pa.Table.from_batches(held)
                    yield from work(table.slice(0, cut)).to_batches()
                    held, n = table.slice(cut).to_batches(), n - cut
        if n:
            yield from work(pa.Table.from_batches(held)).to_batches()

    # The row number brings a tournament's rows together in order, with no shuffle if they are already in one task.
    return rows.withColumn("_at", F.row_number().over(Window.partitionBy(T).orderBy(*order))).mapInArrow(run, ddl)
