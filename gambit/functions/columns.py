"""Column expressions used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label put in name2 of a bye row: the player is paired with themself.
BYE_LABEL = "Give a Bye"


def merged_flag(column: str) -> Column:
    """Aggregate of a boolean over a player's stored rows.

    True if any row is true, else NULL if any row is NULL, else false.
    """
    c = F.col(column)
    return (F.when(F.max(c.cast("int")) == 1, F.lit(True))
            .when(F.count(F.lit(1)) > F.count(c), F.lit(None).cast("boolean"))
            .otherwise(F.lit(False)))


def count_where(condition: Column) -> Column:
    """Number of rows in the group for which ``condition`` is true."""
    return F.sum(F.when(condition, 1).otherwise(0)).cast("long")


def low_id(a: str, b: str) -> Column:
    """Smaller of two non-null ids (use only after filtering NULL sides)."""
    return F.least(F.col(a), F.col(b))


def high_id(a: str, b: str) -> Column:
    return F.greatest(F.col(a), F.col(b))


def zero_if_null(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast("long").alias(column)


def both_sides(df, keys, left: str, right: str, names: tuple[str, str], **marks):
    """Every row twice: ``left`` and ``right`` as ``names``, then the other way round.

    ``marks`` adds columns with one value for each direction.  One pass over the rows
    produces both, so the input is computed once and no union claims a partitioning.
    """
    sides = [F.struct(F.col(a).alias(names[0]), F.col(b).alias(names[1]),
                      *[F.lit(values[n]).alias(name) for name, values in marks.items()])
             for n, (a, b) in enumerate(((left, right), (right, left)))]
    return df.select(*keys, F.explode(F.array(*sides)).alias("_side")).select(*keys, "_side.*")
