"""Row numbers within groups that may be too large for one task.

``Window.partitionBy(key)`` sends every row of a key to one task, and one tournament can
hold a large share of all rows.  Positions inside a group are therefore computed from
exact counts over radix buckets of a long ordering value ``by``:

    position = rows of the group with smaller coarse values or in earlier top buckets (by >> 32)
             + rows in earlier middle buckets (by >> 16) of the same top bucket
             + row number inside the middle bucket.

For values below 2**48 and unique within the group (ids, sequence numbers, 40-bit
hashes with a tiebreak), every window covers at most 65,536 rows whatever the group
size.  Larger values stay correct but may gather more rows into the top-level window.
Counts are exact and deterministic, so the result does not depend on partitioning and
is the same when a task is retried.  Optional leading ``coarse`` columns must have few
distinct values per group, such as win counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_SHIFT = 32
MID_SHIFT = 16


def _exclusive_running_sum(counts: DataFrame, part: list[str], order: list[Column],
                           value: str, name: str) -> DataFrame:
    earlier = (Window.partitionBy(*part).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0)).cast("long"))


def ordinal(df: DataFrame, keys: Sequence[str], by: str | Column, name: str,
            descending: bool = False, coarse: Sequence[Column] = (),
            tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``keys`` group.

    Rows are ordered by the ``coarse`` values ascending (negate one to sort it
    descending; e.g. ``-F.col('wins')``), then by the long value ``by`` (descending
    if asked), then by ``tiebreak``.
    """
    keys = list(keys)
    by_col = F.col(by) if isinstance(by, str) else by
    work = df.withColumn("_by", (-by_col if descending else by_col).cast("long"))
    coarse_names = [f"_coarse{i}" for i in range(len(coarse))]
    for cname, value in zip(coarse_names, coarse):
        work = work.withColumn(cname, value)
    group = keys + coarse_names
    work = work.withColumn("_mid", F.shiftright("_by", MID_SHIFT))

    # All offsets come from one small table of counts, so the rows themselves are dealt out only once.
    counts = (work.groupBy(*group, "_mid").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_top", F.shiftright("_mid", TOP_SHIFT - MID_SHIFT)))
    tops = _exclusive_running_sum(
        counts.groupBy(*group, "_top").agg(F.sum("_n").alias("_n")),
        keys, [F.col(c) for c in (*coarse_names, "_top")], "_n", "_before_top").drop("_n")
    offsets = (_exclusive_running_sum(counts, group + ["_top"], [F.col("_mid")], "_n", "_before_mid")
               .join(tops, group + ["_top"])
               .select(*group, "_mid", (F.col("_before_mid") + F.col("_before_top")).alias("_before")))
    tie_cols = [F.col(t) if isinstance(t, str) else t for t in tiebreak]
    local = Window.partitionBy(*group, "_mid").orderBy(F.col("_by"), *tie_cols)
    return (work.withColumn("_local", F.row_number().over(local))
            .join(offsets, group + ["_mid"])
            .withColumn(name, (F.col("_local") + F.col("_before")).cast("long"))
            .drop("_by", "_mid", "_local", "_before", *coarse_names))
