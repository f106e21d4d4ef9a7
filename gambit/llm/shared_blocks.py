"""Tables that every task reads in blocks, from files in the folder all executors share.

For search against a stated set of queries or items that may be too large to broadcast: the driver
knows only file names, and a task holds one block at a time.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize


def stored_blocks(rows: DataFrame, size: int, measure: Column | None = None) -> list[str]:
    """Write ``rows`` as files of about ``size`` rows, or of that sum of ``measure``, and return their names."""
    total = rows.agg(F.sum(F.lit(1) if measure is None else measure)).first()[0]
    n_files = max(1, -(-(total or 0) // size))
    return sorted(materialize(rows.repartition(n_files)).inputFiles())


def read_block(name: str) -> pa.Table:
    files, path = pafs.FileSystem.from_uri(name)
    return pq.read_table(path, filesystem=files)
