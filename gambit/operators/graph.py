"""Groups of players linked by games: connected components per tournament.

Components come from the large-star / small-star edge rewriting of Kiveris et al.
("Connected Components in MapReduce and Beyond", 2014).  Both steps replace every
edge by edges towards the smallest id of a neighbourhood, so each component shrinks
to a star around its smallest id in O(log^2 n) rounds whatever the shape of the
graph.  Tournaments with at most ``IN_TASK`` links need no rounds, as tasks label many of them
at once.  Every round is one aggregation and one join keyed by (tournament, player),
so a tournament holding a large share of all games is spread over many tasks.  Each
round's edges are written as a table under ``spark.checkpoint.dir`` and read back,
which cuts the lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.columns import both_sides
from gambit.functions.materialize import latest, written
from gambit.functions.whole import in_tasks
from gambit.operators.history import directed_games
from gambit.operators.records import registered_players
from gambit.session import work_folder

# Most links of a tournament, both directions counted, that one task takes; also about how many it takes at once.
IN_TASK = 1_000_000


def game_links(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Directed links (tournament_id, id, opponent) between registered players."""
    known = registered_players(players).select(T, "id")
    return (directed_games(matches).distinct()
            .join(known, [T, "id"], "left_semi")
            .join(known.select(T, F.col("id").alias("opponent")), [T, "opponent"], "left_semi"))


def _undirected(pairs: DataFrame) -> DataFrame:
    """Both directions of (tournament_id, u, v) edges, without loops or repeats."""
    return both_sides(pairs.where(F.col("u") != F.col("v")), [T], "u", "v", ("u", "v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest id around u (u included)."""
    low = edges.groupBy(T, "u").agg(F.min("v").alias("low"))
    return _undirected(edges.where(F.col("v") > F.col("u")).join(low, [T, "u"])
                       .select(T, F.col("v").alias("u"), F.least("u", "low").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("v") < F.col("u"))
    low = smaller.groupBy(T, "u").agg(F.min("v").alias("low"))
    return _undirected(smaller.join(low, [T, "u"])
                       .select(T, F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")))


def _unsettled(edges: DataFrame) -> DataFrame:
    """Tournaments whose edges are not all stars around their smallest id.

    In such stars a player with a smaller neighbour has no other neighbour.
    """
    return (edges.groupBy(T, "u").agg(F.min("v").alias("low"), F.count(F.lit(1)).alias("n"))
            .where((F.col("low") < F.col("u")) & (F.col("n") > 1)).select(T).distinct())


def smallest_reached(table: pa.Table) -> pa.Table:
    """``(tournament_id, u, v)``: for every linked player u the smallest id v of its component.

    ``table`` has both directions of all links of some tournaments.
    """
    events, event = np.unique(table[T].to_numpy(), return_inverse=True)
    ids, rank = np.unique(np.concatenate([table["u"].to_numpy(), table["v"].to_numpy()]), return_inverse=True)
    u, v = event * len(ids) + rank[:len(event)], event * len(ids) + rank[len(event):]
    players, u = np.unique(u, return_inverse=True)
    v = np.searchsorted(players, v)
    low, before = np.arange(len(players)), None
    while not np.array_equal(low, before):
        before = low.copy()
        np.minimum.at(low, low[u], before[v])  # the smallest player known so far takes over what its neighbours know
        np.minimum.at(low, u, before[v])
        low = low[low]
    return pa.table({T: events[players // len(ids)], "u": ids[players % len(ids)], "v": ids[players[low] % len(ids)]})


def opponent_components(players: DataFrame, matches: DataFrame, in_task: int = IN_TASK) -> DataFrame:
    """Each player's component (smallest id in it) and the component's size.

    Rounds of one large-star and one small-star run on the tournaments that have more than
    ``in_task`` links and are not yet stars; a tournament leaves as soon as all its components are.
    """
    spark = players.sparkSession
    folder = work_folder(spark, "components")
    links = written(game_links(players, matches).select(T, F.col("id").alias("u"), F.col("opponent").alias("v")), f"{folder}/links")
    # Few tournaments have so many links, so their ids can go to every task.
    large = written(links.groupBy(T).agg(F.count("*").alias("n")).where(F.col("n") > in_task).select(T), f"{folder}/large")
    some = not large.isEmpty()
    small = links.join(F.broadcast(large), T, "left_anti") if some else links
    stars = in_tasks(small, ["u"], smallest_reached, f"{T} long, u long, v long", IN_TASK)
    if some:
        stars = stars.unionByName(_stars_in_rounds(links.join(F.broadcast(large), T, "left_semi"), folder))
    labels = (registered_players(players).select(T, "id")
              .join(stars.withColumnRenamed("u", "id"), [T, "id"], "left")
              .select(T, "id", F.least("id", "v").alias("component")))
    sizes = labels.groupBy(T, "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, [T, "component"]).select(T, "id", "component", "size")


def _stars_in_rounds(links: DataFrame, folder: str) -> DataFrame:
    """``(tournament_id, u, v)``: v is a neighbour of u in the star that u's component has shrunk to."""
    edges = written(links, f"{folder}/round-0")
    for n in count(1):
        unsettled = written(_unsettled(edges), f"{folder}/unsettled-{n}")
        if unsettled.isEmpty():
            break
        stretched = written(_large_star(edges.join(unsettled, T, "left_semi")), f"{folder}/stretched-{n}")
        edges = written(_small_star(stretched), f"{folder}/round-{n}")
    # In a star any neighbour tells the centre: it is the smaller of the two.
    return latest(links.sparkSession, [f"{folder}/round-{k}" for k in range(n)], T, "u")


# Reference SQL (DuckDB): reachability by recursion, component = smallest id reached.
OPPONENT_COMPONENTS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT tournament_id, id FROM players WHERE id IS NOT NULL),
links AS (
  SELECT DISTINCT m.tournament_id, m.a, m.b FROM (
    SELECT tournament_id, winner_pid AS a, loser_pid AS b FROM matches
    UNION ALL SELECT tournament_id, loser_pid, winner_pid FROM matches) m
  JOIN p pa ON pa.tournament_id = m.tournament_id AND pa.id = m.a
  JOIN p pb ON pb.tournament_id = m.tournament_id AND pb.id = m.b
  WHERE m.a <> m.b),
reach(tournament_id, id, c) AS (
  SELECT tournament_id, id, id FROM p
  UNION
  SELECT r.tournament_id, l.b, r.c FROM reach r
  JOIN links l ON l.tournament_id = r.tournament_id AND l.a = r.id),
comp AS (SELECT tournament_id, id, min(c) AS component FROM reach GROUP BY 1, 2)
SELECT tournament_id, id, component,
       CAST(count(*) OVER (PARTITION BY tournament_id, component) AS BIGINT) AS size
FROM comp
"""
