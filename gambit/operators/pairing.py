"""Next-round pairing: brackets, first-round shuffle, rematch-free search, next round.

Per tournament the first rule that applies decides (see ``gambit.operators.status``):
a first round is shuffled; an incomplete round, a decided winner or a missing bye
candidate give no round; otherwise the bye is set aside, the field is split into even
score brackets and each bracket takes its first rematch-free pairing.

The bracket search takes many whole fields in one task.  Only a field too large for that is
spread over tasks, and then searched only from the first bracket on where a neighbouring pair has
already met: when no neighbours clash, the neighbour pairing is the first candidate and is taken as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.columns import BYE_LABEL, both_sides
from gambit.functions.materialize import materialize
from gambit.functions.ordinal import ordinal
from gambit.functions.whole import deal_out, in_tasks
from gambit.operators import search
from gambit.operators.blocks import BLOCK_PLAYERS, EARLY_PLAYERS, search_segments
from gambit.operators.records import player_table_with_opponents
from gambit.operators.status import (FIRST_ROUND, READY, round_status_from,
                                     select_bye_from)

PAIRED = "paired"
NO_VALID_PAIRING = "no_valid_pairing"
DEFAULT_SEED = 42
# Most players of a field that one task pairs alone, and about how many players it takes at once.
IN_TASK = 100_000
AT_ONCE = 50_000


def split_by_size(table: DataFrame, status: DataFrame, in_task: int) -> tuple[DataFrame, DataFrame | None]:
    """The rows of tournaments with at most ``in_task`` players, and those of larger ones (None if there are none).

    There are few large ones, as each has so many players, so their ids can go to every task.
    """
    large = materialize(status.where(F.col("players") > in_task).select(T))
    if large.isEmpty():
        return table, None
    return table.join(F.broadcast(large), T, "left_anti"), table.join(F.broadcast(large), T, "left_semi")


class Round:
    """The shared intermediate results of one pairing run over one store snapshot.

    ``table`` has the players with their records and ``opponents``, the ids that each has met.
    """

    def __init__(self, players: DataFrame, matches: DataFrame, in_task: int = IN_TASK):
        everybody = materialize(player_table_with_opponents(players, matches))
        self._start(everybody.where("registered").drop("registered"), everybody, in_task)

    @classmethod
    def after(cls, table: DataFrame, met: DataFrame) -> Round:
        """A run over stored tables: the players with their records, and who has met whom."""
        return cls.of(materialize(table.join(opponents_of(table, met), [T, "id"], "left")))

    @classmethod
    def of(cls, table: DataFrame, in_task: int = IN_TASK, only: DataFrame | None = None) -> Round:
        """A run over a stored table of players with their records and opponents.

        With ``only`` just the tournaments listed there are paired.
        """
        rnd = cls.__new__(cls)
        rnd._start(table, table, in_task, only)
        return rnd

    def _start(self, table: DataFrame, everybody: DataFrame, in_task: int, only: DataFrame | None = None) -> None:
        self.table, self.in_task, self._everybody = table, in_task, everybody
        status = round_status_from(table)
        self.status = materialize(status if only is None else status.join(only, T, "left_semi"))
        self.bye = materialize(select_bye_from(table, self.status))
        self._brackets: DataFrame | None = None
        self._pairs: DataFrame | None = None

    @property
    def met(self) -> DataFrame:
        """Who has met whom: tournament_id, lo, hi."""
        both = self._everybody.select(T, "id", F.explode("opponents").alias("opponent"))
        return both.select(T, F.least("id", "opponent").alias("lo"), F.greatest("id", "opponent").alias("hi")).distinct()

    def field(self, table: DataFrame | None = None) -> DataFrame:
        """Players of ready tournaments (only those in ``table``, if given), bye player removed.

        ``odd`` tells whether their tournament gives a bye.
        """
        byes = self.bye.select(T, F.col("id").alias("_bye"))
        ready = self.status.where(F.col("status") == READY).select(T).join(byes, T, "left")
        # Everybody has played in a ready tournament, so the others need not be dealt out for the join.
        return ((self.table if table is None else table).where("matches > 0").join(ready, T)
                .where(~F.col("id").eqNullSafe(F.col("_bye"))).withColumn("odd", F.col("_bye").isNotNull()).drop("_bye"))

    def brackets(self) -> DataFrame:
        if self._brackets is None:
            self._brackets = materialize(balance_brackets_of(self.field().select(T, "id", "wins")))
        return self._brackets

    def named_pairs(self) -> DataFrame:
        """The pairs of every ready tournament with their names: see ``pair_brackets_of``.

        Fields of at most ``in_task`` players are paired many to a task; larger ones are spread over tasks.
        """
        if self._pairs is None:
            small, large = split_by_size(self.table, self.status, self.in_task)
            # Dealt out before the joins, which then leave the players where they are paired.
            pairs = in_tasks(self.field(deal_out(small, self.table.count(), T)).select(T, "id", "name", "odd", "wins", "opponents"),
                             ["wins", "id"], search.pair_fields, search.FIELD_DDL, AT_ONCE)
            if large is not None:
                field = materialize(self.field(large))
                brackets = balance_brackets_of(field.select(T, "id", "wins"))
                found = pair_field_in_blocks(materialize(brackets.join(field.select(T, "id", "opponents"), [T, "id"])))
                for n in "12":
                    found = found.join(field.select(T, F.col("id").alias(f"id{n}"), F.col("name").alias(f"name{n}")), [T, f"id{n}"], "left")
                odd = F.broadcast(field.select(T, "odd").distinct())  # one row for each of few tournaments
                pairs = pairs.unionByName(found.join(odd, T))
            self._pairs = materialize(pairs)
        return self._pairs

    def pairs(self) -> DataFrame:
        return self.named_pairs().drop("name1", "name2", "odd")


def balance_brackets_of(field: DataFrame) -> DataFrame:
    """Number the field by (wins, id) from 0 and give each player its bracket.

    A win group's bracket starts at the group's first position rounded up to even; a
    group whose only player sits at an odd position joins the bracket below.  This is
    what pulling the head of the next group into every odd group produces, and it is
    computed from per-(tournament, wins) counts without any loop.
    """
    numbered = ordinal(field, [T], "id", "pos", coarse=[F.col("wins")])
    numbered = numbered.withColumn("pos", F.col("pos") - 1)
    by_wins = Window.partitionBy(T).orderBy("wins")
    groups = (field.groupBy(T, "wins").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(
                  by_wins.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("opens", F.when((F.col("start") % 2 == 0) | (F.col("n") > 1),
                                          F.col("wins")))
              .withColumn("below", F.last("opens", ignorenulls=True).over(
                  by_wins.rowsBetween(Window.unboundedPreceding, -1)))
              .select(T, "wins", "start", "below"))
    joined = numbered.join(groups, [T, "wins"])
    head_joins_below = (F.col("pos") == F.col("start")) & (F.col("start") % 2 == 1)
    return joined.select(T, "id", "wins", "pos",
                         F.when(head_joins_below, F.col("below")).otherwise(F.col("wins"))
                         .cast("long").alias("bracket"))


def most_opponents(met: DataFrame) -> DataFrame:
    """Per tournament the most opponents that anybody has met: tournament_id, degree."""
    return (met.where(F.col("lo") != F.col("hi"))
            .select(T, F.explode(F.array("lo", "hi")).alias("id"))
            .groupBy(T, "id").agg(F.count(F.lit(1)).alias("d"))
            .groupBy(T).agg(F.max("d").alias("degree")))


def _segments(brackets: DataFrame, degree: DataFrame) -> DataFrame:
    """Per bracket: start, end and the independent search segment it belongs to.

    With R the most opponents any player of the tournament has met, a bracket of at
    least 2R + 2 players always has a rematch-free pairing (Dirac's theorem), so a
    widened bracket never grows past 2R + 2 players.  A bracket of at least 4R + 4
    players therefore stays solvable whatever the brackets below take from it, and the
    bracket above it starts where it always did: a safe cut.  Segments between safe
    cuts are searched independently, and only the last bracket of a segment can be large.
    """
    by_start = Window.partitionBy(T).orderBy("bracket_start")
    return (brackets.groupBy(T, "bracket")
            .agg(F.min("pos").alias("bracket_start"), (F.max("pos") + 1).alias("bracket_end"))
            .join(degree, T, "left")
            .withColumn("_size_below", F.lag(F.col("bracket_end") - F.col("bracket_start"))
                        .over(by_start))
            .withColumn("_cut", (F.col("_size_below")
                                 >= 4 * F.coalesce("degree", F.lit(0)) + 4).cast("int"))
            .withColumn("segment", F.sum(F.coalesce("_cut", F.lit(0))).over(
                by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .select(T, "bracket", "bracket_start", "bracket_end", "segment",
                    F.coalesce("degree", F.lit(0)).alias("degree")))


def neighbour_pairs(field: DataFrame) -> DataFrame:
    """Positions 2k and 2k+1 as pairs, with whether the two have met (see ``opponents``)."""
    met = F.coalesce(F.array_contains("opponents", F.col("id1")), F.lit(False))
    return (field.groupBy(T, (F.col("pos") / 2).cast("long").alias("half"))
            .agg(F.min_by("id", "pos").alias("id1"), F.max_by(F.struct("id", "opponents"), "pos").alias("_second"),
                 F.first("bracket").alias("bracket"))
            .select(T, "half", "id1", F.col("_second.id").alias("id2"), "bracket", F.col("_second.opponents").alias("opponents"))
            .select(T, "half", "id1", "id2", "bracket", met.alias("met")))


def opponents_of(players: DataFrame, met: DataFrame) -> DataFrame:
    """The ids that each of ``players`` has met, in one list: tournament_id, id, opponents."""
    return (both_sides(met, [T], "lo", "hi", ("id", "opp"))
            .where(F.col("id") != F.col("opp"))
            .join(players.select(T, "id"), [T, "id"], "left_semi")
            .groupBy(T, "id").agg(F.collect_list("opp").alias("opponents")))


def pair_brackets_of(brackets: DataFrame, met: DataFrame, block_players: int = BLOCK_PLAYERS,
                     early_players: int = EARLY_PLAYERS) -> DataFrame:
    """Pairs of every ready tournament: tournament_id, pair_no, id1, id2, solved.

    A bracket whose neighbour pairs (positions 2k, 2k+1) have never met takes them
    as they are.  Inside a segment (see ``_segments``), brackets below the first one
    holding a clash are settled that way; from that bracket to the segment's end the
    search runs (see ``gambit.operators.blocks``), with only those players and their
    opponents.  A tournament whose top bracket cannot be paired gets one row
    with solved false and no pairs.
    """
    return pair_field_in_blocks(materialize(brackets.join(opponents_of(brackets, met), [T, "id"], "left")), block_players, early_players)


def pair_field_in_blocks(field: DataFrame, block_players: int = BLOCK_PLAYERS, early_players: int = EARLY_PLAYERS) -> DataFrame:
    """``pair_brackets_of`` for a stored field whose players have their opponents with them."""
    degree = field.groupBy(T).agg(F.max(F.size("opponents")).alias("degree"))
    segments = materialize(_segments(field, degree))
    neighbours = materialize(neighbour_pairs(field))
    search_from = (neighbours.where("met").select(T, "bracket").distinct().join(segments, [T, "bracket"])
                   .groupBy(T, "segment").agg(F.min("bracket_start").alias("search_from")))
    searches = F.coalesce(F.col("bracket_start") >= F.col("search_from"), F.lit(False))
    parts = materialize(segments.join(search_from, [T, "segment"], "left")
                        .select(T, "bracket", "segment", "bracket_end", searches.alias("searched")))
    settled = (neighbours.join(parts.where("not searched").select(T, "bracket"), [T, "bracket"], "left_semi")
               .select(T, (F.col("half") + 1).alias("pair_no"), "id1", "id2", F.lit(True).alias("solved")))
    to_search = (field.join(parts.where("searched").drop("searched"), [T, "bracket"])
                 .select(T, "segment", "pos", "id", "bracket_end", "opponents"))
    searched = search_segments(to_search, segments, block_players, early_players)
    failed = searched.where(~F.col("solved")).select(T).distinct()
    return (settled.unionByName(searched.where(F.col("solved")).drop("segment"))
            .join(failed, T, "left_anti")
            .unionByName(failed.select(T, F.lit(None).cast("long").alias("pair_no"),
                                       F.lit(None).cast("long").alias("id1"),
                                       F.lit(None).cast("long").alias("id2"),
                                       F.lit(False).alias("solved"))))


def shuffle_key(seed: int) -> Column:
    """Seeded, partitioning-independent random order: 40 bits of md5(seed:tournament:id).

    Ties (rare) are broken by id."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(T).cast("string"), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 10), 16, 10).cast("long")


def first_round_pairings_of(table: DataFrame, status: DataFrame,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Shuffled pairs for tournaments that have not played; an odd field's first
    player gets the bye on board 1."""
    starting = status.where(F.col("status") == FIRST_ROUND).select(T, F.col("players").alias("n"))
    shuffled = (table.where("matches = 0").join(starting, T).withColumn("_key", shuffle_key(seed)))
    shuffled = ordinal(shuffled, [T], "_key", "rn", tiebreak=["id"])
    odd = (F.col("n") % 2).cast("long")
    k = F.col("rn") - odd
    board = F.when(k == 0, F.lit(1)).otherwise(((k + 1) / 2).cast("long") + odd)
    seats = shuffled.select(T, "id", "name", board.cast("long").alias("board"),
                            F.when(k == 0, F.lit(0)).otherwise(2 - k % 2).alias("seat"))
    boards = (seats.groupBy(T, "board")
              .agg(F.min_by(F.struct("id", "name"), "seat").alias("a"),
                   F.max_by(F.struct("id", "name"), "seat").alias("b"),
                   F.count(F.lit(1)).alias("seated")))
    bye = F.col("seated") == 1
    return boards.select(T, "board", F.col("a.id").alias("id1"), F.col("a.name").alias("name1"),
                         F.col("b.id").alias("id2"),
                         F.when(bye, F.lit(BYE_LABEL)).otherwise(F.col("b.name")).alias("name2"))


def round_outcome(rnd: Round) -> DataFrame:
    """Final status per tournament: 'ready' becomes 'paired' or 'no_valid_pairing'."""
    outcome = rnd.pairs().groupBy(T).agg(F.bool_and("solved").alias("solved"))
    return (rnd.status.select(T, "status", "players")
            .join(outcome, T, "left")
            .withColumn("status", F.when(F.col("status") != READY, F.col("status"))
                        .when(F.col("solved") == F.lit(False), F.lit(NO_VALID_PAIRING))
                        .otherwise(F.lit(PAIRED))))


def next_round_of(rnd: Round, seed: int = DEFAULT_SEED) -> DataFrame:
    """Pairings and status of every tournament with players.

    Columns: tournament_id, board, id1, name1, id2, name2, status.  Tournaments that
    get no pairs have one row with a NULL board.
    """
    status = round_outcome(rnd)
    paired = status.where(F.col("status") == PAIRED).select(T)
    bye_rows = (rnd.bye.join(paired, T)
                .select(T, F.lit(1).cast("long").alias("board"), F.col("id").alias("id1"),
                        F.col("name").alias("name1"), F.col("id").alias("id2"),
                        F.lit(BYE_LABEL).alias("name2")))
    board = F.col("pair_no") + F.col("odd").cast("long")
    pair_rows = rnd.named_pairs().where(F.col("solved")).select(T, board.alias("board"), "id1", "name1", "id2", "name2")
    boards = bye_rows.unionByName(pair_rows).withColumn("status", F.lit(PAIRED))
    first = (first_round_pairings_of(rnd.table, rnd.status, seed)
             .withColumn("status", F.lit(FIRST_ROUND)))
    empty = (status.where(~F.col("status").isin(PAIRED, FIRST_ROUND))
             .select(T, F.lit(None).cast("long").alias("board"),
                     F.lit(None).cast("long").alias("id1"), F.lit(None).cast("string").alias("name1"),
                     F.lit(None).cast("long").alias("id2"), F.lit(None).cast("string").alias("name2"),
                     "status"))
    return boards.unionByName(first).unionByName(empty)


def next_round(players: DataFrame, matches: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return next_round_of(Round(players, matches), seed)


def balance_brackets(players: DataFrame, matches: DataFrame) -> DataFrame:
    return Round(players, matches).brackets()


def pair_brackets(players: DataFrame, matches: DataFrame) -> DataFrame:
    return Round(players, matches).pairs()


def first_round_pairings(players: DataFrame, matches: DataFrame,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    rnd = Round(players, matches)
    return first_round_pairings_of(rnd.table, rnd.status, seed)
