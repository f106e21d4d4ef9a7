"""Player strength from who beat whom, and win chances for incoming games.

Strengths follow the Bradley-Terry model: player i beats j with chance
g_i / (g_i + g_j) = sigmoid(t_i - t_j), with t = log g.  Each player also gets one
win and one loss against a reference player of strength 1, which keeps every
strength finite (an unbeaten or winless player would otherwise run off to infinity
or zero) and fixes the scale.

The maximum-likelihood strengths are fitted per tournament by Newton steps on each
log-strength with the others held fixed:

    t_i <- t_i + (W_i + 1 - E_i) / V_i

where W_i counts i's wins, E_i is the number of wins the current strengths expect
(reference games included) and V_i its variance.  The log-likelihood is concave and
these steps reach its maximum in a few dozen rounds, four to five times fewer than
the classic minorise-maximise update; a step is clipped to one unit to keep early
rounds from overshooting, and carries on a part of the one before (see ``next_strengths``).

Tournaments don't affect each other.  Those with at most ``IN_TASK`` results are dealt out to tasks,
each of which takes all steps for many of them at once.  Only the players of larger ones are spread over
tasks, in blocks.  A block keeps its games in place and gets one array of strengths from every block that
it has games with; after each step it sends such arrays back.  So a step moves one number for each side of a game.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.columns import both_sides
from gambit.functions.materialize import materialize, written
from gambit.functions.whole import deal_out, in_tasks
from gambit.operators.history import games
from gambit.operators.ingest import distinct_batch
from gambit.operators.records import registered_players
from gambit.session import work_folder

# A tournament has settled when none of its log-strengths moves by more than this in one pass (about 0.004 rating points).
TOLERANCE = 1e-5
# Largest change of a log-strength in one pass.
MAX_STEP = 1.0
# Share of the last change that a step goes beyond the Newton step: it takes about a third fewer steps to settle.
MOMENTUM = 0.15
# Most results of a tournament that one task fits, and about how many rows it takes at once.
IN_TASK = 1_000_000
AT_ONCE = 400_000
# About how many sides of games a block of a larger tournament has, and how many steps are taken between two looks at them.
BLOCK_SIDES = 1_000_000
STEPS = 4
# Rating scale: 400 points per factor of ten in strength, 1500 for the reference player.
RATING_SCALE = 400.0
RATING_BASE = 1500.0


def rated_games(players: DataFrame, matches: DataFrame) -> DataFrame:
    """(tournament_id, id, opponent, games, won) for both sides of every pair of registered
    players who have met; byes, self-matches and unregistered ids are left out."""
    known = registered_players(players).select(T, "id")
    sides = both_sides(games(matches), [T], "winner_pid", "loser_pid", ("id", "opponent"), won=(1, 0))
    return (sides.groupBy(T, "id", "opponent").agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("won"))
            .join(known, [T, "id"], "left_semi")
            .join(known.select(T, F.col("id").alias("opponent")), [T, "opponent"], "left_semi"))


def newton_step(theta: np.ndarray, own: np.ndarray, other: np.ndarray, games: np.ndarray | None, wins: np.ndarray) -> np.ndarray:
    """The next change of every log-strength; ``own`` and ``other``: player and opponent's log-strength of each side of a game."""
    n, p, ref = len(theta), 1 / (1 + np.exp(other - theta[own])), 1 / (1 + np.exp(-theta))
    chance, spread = (p, p * (1 - p)) if games is None else (games * p, games * p * (1 - p))
    expected = np.bincount(own, chance, n) + 2 * ref
    spread = np.bincount(own, spread, n) + 2 * ref * (1 - ref)
    return np.clip((wins + 1 - expected) / spread, -MAX_STEP, MAX_STEP)


def next_strengths(theta: np.ndarray, before: np.ndarray, step: np.ndarray) -> np.ndarray:
    return theta + step + MOMENTUM * (theta + step - before)


FITTED_DDL = f"{T} long, id long, name string, games long, wins long, theta double"


def fit_tournaments(table: pa.Table) -> pa.Table:
    """Names, games, wins and log-strengths of all players of some tournaments.

    Rows: a player's by id and name (the first counts), and results with match, winner_pid and loser_pid.
    """
    stored = table.filter(table["id"].is_valid()).select([T, "id", "name"])
    event, pid = stored[T].to_numpy(), stored["id"].to_numpy()
    first = np.flatnonzero((np.diff(event, prepend=-1) != 0) | (np.diff(pid, prepend=-1) != 0) | (np.arange(len(pid)) == 0))
    stored, event, pid = stored.take(pa.array(first)), event[first], pid[first]
    # Exact repeats of a result count once.
    results = table.filter(table["id"].is_null()).group_by([T, "match", "winner_pid", "loser_pid"]).aggregate([])
    played, winner, loser = (results[c].to_numpy() for c in (T, "winner_pid", "loser_pid"))
    events, ids = np.unique(np.concatenate([event, played])), np.unique(np.concatenate([pid, winner, loser]))

    def key(tournament: np.ndarray, player: np.ndarray) -> np.ndarray:
        return np.searchsorted(events, tournament) * len(ids) + np.searchsorted(ids, player)

    players, n = key(event, pid), len(pid)
    sides = [key(played, side) for side in (winner, loser)]
    at = [np.minimum(np.searchsorted(players, side), max(0, n - 1)) for side in sides]
    known = (players[at[0]] == sides[0]) & (players[at[1]] == sides[1]) if n else np.zeros(len(played), bool)
    won, lost = at[0][known], at[1][known]
    own, other = np.concatenate([won, lost]), np.concatenate([lost, won])
    wins, theta, before, step = np.bincount(won, minlength=n), np.zeros(n), np.zeros(n), np.full(n, MAX_STEP)
    while np.abs(step).max(initial=0) > TOLERANCE / 10:
        step = newton_step(theta, own, theta[other], None, wins)
        theta, before = next_strengths(theta, before, step), theta
    for name, values in (("games", np.bincount(own, minlength=n)), ("wins", wins), ("theta", theta)):
        stored = stored.append_column(name, pa.array(values))
    return stored


def fit_strengths(players: DataFrame, matches: DataFrame) -> DataFrame:
    """(tournament_id, id, name, games, wins, strength) for every registered player."""
    stored = players.where(F.col("id").isNotNull()).select(T, "id", "name")
    results = matches.where("winner_pid <> loser_pid").select(T, F.col("id").alias("match"), "winner_pid", "loser_pid")
    # Few tournaments have so many results, so their ids can go to every task.
    large = materialize(results.groupBy(T).agg(F.count("*").alias("n")).where(F.col("n") > IN_TASK))
    some = not large.isEmpty()
    rows = stored.unionByName(results, allowMissingColumns=True)
    if some:
        rows = rows.join(F.broadcast(large), T, "left_anti")
    dealt = deal_out(rows, players.count() + matches.count(), T)
    fitted = in_tasks(dealt, [F.col("id").asc_nulls_last(), F.col("name").asc_nulls_last()], fit_tournaments, FITTED_DDL, AT_ONCE)
    if some:
        players, matches = (rows.join(F.broadcast(large), T, "left_semi") for rows in (players, matches))
        found = _fit_in_blocks(rated_games(players, matches), 2 * large.agg(F.sum("n")).first()[0])
        fitted = fitted.unionByName(registered_players(players).select(T, "id", "name").join(found, [T, "id"], "left")
                                    .fillna(0, ["games", "wins", "theta"]))
    # Players with the same record have the same strength, whatever the order in which their games were added up.
    return fitted.select(T, "id", "name", "games", "wins", F.exp(F.round("theta", 9)).alias("strength"))


BLOCK_DDL = "block long, tournaments array<long>, ids array<long>, wins array<long>, own array<int>, games array<int>, others array<long>, ends array<long>"
SENT_DDL = "block long, source long, strengths array<double>, moved double"
# ``source`` of the row with a block's own log-strengths.
ITSELF = -1


def block_of_games(table: pa.Table) -> pa.Table:
    """Grouped function: the players of one block and their sides of games, by the opponent's block and by pair.

    Both blocks of a pair have it at the same place in their order, so strengths travel without ids.
    """
    tid, pid, opponent, other, games, won = (table[c].to_numpy() for c in (T, "id", "opponent", "other", "games", "won"))
    order = np.lexsort((pid, np.maximum(pid, opponent), np.minimum(pid, opponent), tid, other))
    players, own = np.unique(np.stack([tid, pid]), axis=1, return_inverse=True)
    own = own.ravel()
    others, starts = np.unique(other[order], return_index=True)
    columns = {"tournaments": players[0], "ids": players[1], "wins": np.bincount(own, won).astype(np.int64), "own": own[order].astype(np.int32),
               "games": games[order].astype(np.int32), "others": others, "ends": np.append(starts[1:], len(order))}
    return pa.table({"block": table["block"].slice(0, 1), **{name: pa.array([values]) for name, values in columns.items()}})


def _cell(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def block_step(block: pa.Table, came: pa.Table) -> pa.Table:
    """Grouped function: a step of one block from the strengths that came, and what it sends to each block."""
    own, others, ends = (_cell(block, c) for c in ("own", "others", "ends"))
    me, n = block["block"][0].as_py(), len(block["ids"][0])
    theta, before, other = np.zeros(n), np.zeros(n), np.zeros(len(own))
    if came.num_rows:
        came = came.sort_by("source")  # the block's own strengths come first, now and a step before
        theta, before, other = np.split(_cell(came, "strengths"), [n, 2 * n])
    step = newton_step(theta, own, other, _cell(block, "games"), _cell(block, "wins"))
    theta, before = next_strengths(theta, before, step), theta
    sent = [np.concatenate([theta, before])]
    for to, a, b in zip(others.tolist(), [0, *ends.tolist()], ends.tolist()):
        sides = own[a:b]
        # Within the block, a pair's two sides lie together and get each other's strength.
        sent.append(theta[sides.reshape(-1, 2)[:, ::-1].ravel() if to == me else sides])
    return pa.table({"block": pa.array([me, *others], pa.int64()), "source": pa.array([ITSELF] + [me] * len(others), pa.int64()),
                     "strengths": pa.array(sent, pa.list_(pa.float64())), "moved": [float(np.abs(step).max()), *[0.0] * len(others)]})


def block_result(block: pa.Table, came: pa.Table) -> pa.Table:
    """Grouped function: the players of one block with their games, wins and log-strengths."""
    ids, own, games = (_cell(block, c) for c in ("ids", "own", "games"))
    return pa.table({T: _cell(block, "tournaments"), "id": ids, "games": np.bincount(own, games, len(ids)).astype(np.int64),
                     "wins": _cell(block, "wins"), "theta": _cell(came, "strengths")[:len(ids)]})


def _fit_in_blocks(sides: DataFrame, n_sides: int) -> DataFrame:
    """``(tournament_id, id, games, wins, theta)`` of players with games, in tournaments too large for a task."""
    spark, folder = sides.sparkSession, work_folder(sides.sparkSession, "strength")
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_sides // BLOCK_SIDES))
    block, other = (F.pmod(F.xxhash64(T, c), F.lit(n)).cast("long") for c in ("id", "opponent"))
    placed = sides.select(T, "id", "opponent", "games", "won", block.alias("block"), other.alias("other")).repartition(n, "block")
    blocks = written(placed.groupBy("block").applyInArrow(block_of_games, BLOCK_DDL), f"{folder}/blocks")
    # Kept where they are, so that a step deals out only the strengths.
    blocks = blocks.repartition(n, "block").persist(StorageLevel.MEMORY_AND_DISK)
    sent = spark.createDataFrame([], SENT_DDL)
    for k in count():
        for _ in range(STEPS):
            sent = blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(block_step, SENT_DDL)
        sent = written(sent, f"{folder}/step-{k}")
        if sent.where(F.col("moved") > TOLERANCE).isEmpty():
            break
    own = sent.where(F.col("source") == ITSELF)
    found = written(blocks.groupBy("block").cogroup(own.groupBy("block"))
                    .applyInArrow(block_result, f"{T} long, id long, games long, wins long, theta double"), f"{folder}/fitted")
    blocks.unpersist()
    return found


def player_strength_model(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Fitted strength and rating of every registered player.

    Columns: tournament_id, id, name, games, wins, strength, rating (400 points per
    factor of ten in strength, 1500 for a player as strong as the reference).
    """
    return (fit_strengths(players, matches)
            .select(T, "id", "name", "games", "wins", "strength",
                    (F.lit(RATING_BASE) + F.lit(RATING_SCALE) * F.log10("strength"))
                    .alias("rating")))


def win_chance(strengths: DataFrame, pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Add ``p_first``: the chance that ``first`` beats ``second`` in ``pairs``.

    A player without a fitted strength (not registered, or new) counts as the
    reference player, strength 1.
    """
    strengths = materialize(strengths.select(T, "id", "strength"))
    a = strengths.select(T, F.col("id").alias(first), F.col("strength").alias("_a"))
    b = strengths.select(T, F.col("id").alias(second), F.col("strength").alias("_b"))
    sa, sb = F.coalesce("_a", F.lit(1.0)), F.coalesce("_b", F.lit(1.0))
    return (pairs.join(a, [T, first], "left").join(b, [T, second], "left")
            .withColumn("p_first", sa / (sa + sb)).drop("_a", "_b"))


def result_prediction(players: DataFrame, matches: DataFrame, reports: DataFrame) -> DataFrame:
    """Score every incoming game report with the strengths learnt from the store.

    One row per distinct reported game (two different non-null sides): tournament_id,
    seq, winner_pid, loser_pid, p_reported (chance the reported winner wins),
    favourite (the side more likely to win; the smaller id on an even chance) and
    upset (the reported winner was the underdog).
    """
    incoming = (reports.select(T, "seq", "winner_pid", "loser_pid").distinct()
                .where(F.col("winner_pid").isNotNull() & F.col("loser_pid").isNotNull()
                       & (F.col("winner_pid") != F.col("loser_pid"))))
    scored = win_chance(fit_strengths(players, matches), incoming, "winner_pid", "loser_pid")
    p = F.col("p_first")
    favourite = (F.when(p > 0.5, F.col("winner_pid")).when(p < 0.5, F.col("loser_pid"))
                 .otherwise(F.least("winner_pid", "loser_pid")))
    return scored.select(T, "seq", "winner_pid", "loser_pid", p.alias("p_reported"),
                         favourite.alias("favourite"), (p < 0.5).alias("upset"))


def strength_calibration(players: DataFrame, matches: DataFrame, reports: DataFrame) -> DataFrame:
    """Predicted chances against the results that arrived, per tournament and band of chances.

    Every reported game between two registered players counts once, seen from the smaller id:
    ``band`` is its chance to win in tenths, ``wins`` counts the games it won, and ``gap`` is the
    share of games won less the mean chance.  Strengths come from the stored matches alone.
    """
    known = registered_players(players).select(T, "id")
    w, l = F.col("winner_pid"), F.col("loser_pid")
    reported = (distinct_batch(reports).where(w != l)
                .select(T, F.least(w, l).alias("low"), F.greatest(w, l).alias("high"), (w < l).cast("int").alias("won"))
                .join(known.withColumnRenamed("id", "low"), [T, "low"], "left_semi")
                .join(known.withColumnRenamed("id", "high"), [T, "high"], "left_semi"))
    scored = win_chance(fit_strengths(players, matches), reported, "low", "high")
    band = F.least(F.floor(F.col("p_first") * 10), F.lit(9)).cast("long")
    return (scored.groupBy(T, band.alias("band"))
            .agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"), F.avg("p_first").alias("mean_chance"))
            .withColumn("gap", F.col("wins") / F.col("games") - F.col("mean_chance")))
