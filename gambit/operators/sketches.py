"""Cheap summaries: busiest tournaments and approximate quantiles and counts.

Quantiles come from ``percentile_approx`` and distinct counts from HyperLogLog++
(``approx_count_distinct``); both are merged map-side, so even a tournament holding a
large share of all rows is summarised without gathering its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.operators.records import match_rows, win_counts

# Rank error of percentile_approx is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 100_000
# Relative standard deviation asked of the distinct-name estimate (2% allowed).
NAME_SKETCH_BITS = 16


def busiest_tournaments(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k tournaments with the most distinct match rows, with their share.

    The ranking window runs over the k rows left after the top-k limit only."""
    per_t = match_rows(matches).groupBy(T).agg(F.count(F.lit(1)).alias("match_rows"))
    total = per_t.agg(F.sum("match_rows")).scalar()
    top = per_t.orderBy(F.col("match_rows").desc(), F.col(T)).limit(k)
    ranked = top.withColumn("place", F.row_number().over(
        Window.orderBy(F.col("match_rows").desc(), F.col(T))).cast("long"))
    return ranked.select("place", T, "match_rows",
                         (F.col("match_rows") / total).cast("double").alias("share"))


def field_size_quantiles(players: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate field-size quantiles over tournaments; q = 1.0 is the exact largest."""
    sizes = (players.groupBy(T).agg(F.count_distinct("id").alias("size")))
    summary = sizes.agg(F.percentile_approx("size", list(quantiles), QUANTILE_ACCURACY).alias("v"),
                        F.max("size").alias("top"))
    rows = [summary.select(F.lit(float(q)).alias("q"), F.col("v")[i].cast("long").alias("size"))
            for i, q in enumerate(quantiles)]
    rows.append(summary.select(F.lit(1.0).alias("q"), F.col("top").cast("long").alias("size")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def win_quantiles(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of wins per tournament."""
    return (win_counts(players, matches).groupBy(T)
            .agg(F.count(F.lit(1)).alias("players"),
                 F.percentile_approx("wins", [0.5, 0.9], QUANTILE_ACCURACY).alias("v"))
            .select(T, "players", F.col("v")[0].cast("long").alias("p50"),
                    F.col("v")[1].cast("long").alias("p90")))


def distinct_player_names(players: DataFrame) -> DataFrame:
    """Estimated number of different stored names, and the exact non-null name rows.

    Sketches skip empty strings, so every name gets one character in front.
    """
    name = F.concat(F.lit("_"), F.col("name"))
    return players.agg(F.hll_sketch_estimate(F.hll_sketch_agg(name, NAME_SKETCH_BITS)).alias("names"),
                       F.count("name").alias("rows"))


# Reference SQL (DuckDB) for the exact ranking.
BUSIEST_TOURNAMENTS_SQL = """
WITH m AS (SELECT DISTINCT tournament_id, id, winner_pid, loser_pid FROM matches),
per_t AS (SELECT tournament_id, count(*) AS match_rows FROM m GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY match_rows DESC, tournament_id) AS BIGINT) AS place,
       tournament_id, CAST(match_rows AS BIGINT) AS match_rows,
       CAST(match_rows AS DOUBLE) / (SELECT sum(match_rows) FROM per_t) AS share
FROM per_t ORDER BY match_rows DESC, tournament_id LIMIT 10
"""
