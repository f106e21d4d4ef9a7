"""Streams of sign-ups and reports applied to a snapshot store, exactly once.

Each stream reads its table with ``readStream`` and a declared schema and hands every
micro-batch to ``foreachBatch``.  A micro-batch is applied like a batch job on the
current snapshot and published as the next snapshot under the key
``<stream>:<query id>:<epoch>``; the stream's checkpoint keeps source progress.  When a restarted
query replays an epoch whose snapshot was already published, the epoch is skipped, and
rows repeated with a seq already taken in are dropped against the store's log, so
restarts neither lose nor repeat rows.

Within a micro-batch rows are ordered by arrival (received_at, then seq).  Micro-batches
themselves arrive in that order, so ids and statuses do not depend on where the batch
boundaries fall.  Standings, round states and next rounds of the tournaments a report
micro-batch touched are refreshed in the same snapshot.  Only the sections of the store that hold
the tournaments of a micro-batch are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gambit import TOURNAMENT as T
from gambit.functions.materialize import cleans_cuts, materialize
from gambit.operators import ingest, pairing, records
from gambit.operators.status import round_status_from
from gambit.plans.jobs import _marks_after, players_with_byes, tournaments_of
from gambit.sources.schemas import TABLES
from gambit.sources.snapshots import SnapshotStore


def read_stream(spark: SparkSession, folder: str, table: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table in ``folder``: all files and folders named ``<table>*.parquet``."""
    reader = spark.readStream.schema(TABLES[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _unseen(batch: DataFrame, store: SnapshotStore, log: str, snap, named: DataFrame) -> DataFrame:
    batch = ingest.distinct_batch(batch)
    if log in snap.tables:
        batch = batch.join(store.read(log, snap, named).select(T, "seq"), [T, "seq"], "left_anti")
    return batch


@cleans_cuts
def apply_registrations(store: SnapshotStore, batch: DataFrame, key: str) -> None:
    """One micro-batch of sign-ups: new ids in arrival order, players appended."""
    if store.published_batch(key) is not None:
        return
    snap, named = store.current(), tournaments_of(batch)
    players, marks = (store.read(name, snap, named) for name in ("players", "id_marks"))
    fresh = _unseen(batch, store, "registered", snap, named)
    new_players = materialize(ingest.registration_intake(fresh, players, marks, arrival=True))
    store.publish(key, based_on=snap,
                  append={"players": new_players.select(*TABLES["players"].fieldNames()),
                          "registered": new_players},
                  update={"id_marks": (named, _marks_after(marks, new_players, "last_player_id"))})


def _refresh(store: SnapshotStore, snap, name: str, fresh: DataFrame,
             touched: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """An update that replaces the rows of the touched tournaments in a live table."""
    if name not in snap.tables:
        return None, fresh
    return touched, store.read(name, snap, touched).join(touched, T, "left_anti").unionByName(fresh)


def _round_status(table: DataFrame) -> DataFrame:
    return round_status_from(table).select(T, "status", "players", "rounds")


# Live tables that are worked out from the players with their records.
LIVE_TABLES = {"live_standings": records.standings_from, "live_round_status": _round_status}


@cleans_cuts
def apply_reports(store: SnapshotStore, batch: DataFrame, key: str) -> None:
    """One micro-batch of reports: judged in arrival order, results appended, bye
    flags set, refused rows quarantined, live tables of touched tournaments refreshed.

    The live standings and round states cover every tournament (the first micro-batch
    computes them for the whole store); the live next round covers the tournaments
    that have received an accepted report.
    """
    if store.published_batch(key) is not None:
        return
    snap, named = store.current(), tournaments_of(batch)
    players, matches, marks = (store.read(name, snap, named) for name in ("players", "matches", "id_marks"))
    fresh = _unseen(batch, store, "judged", snap, named)
    judged = materialize(ingest.judge_reports(fresh, players, matches, marks, arrival=True))
    new_matches = ingest.accepted_matches(judged)
    touched = tournaments_of(judged.where(F.col("status") == ingest.ACCEPTED))

    started = all(name in snap.tables for name in LIVE_TABLES)
    if started:
        players, matches = (rows.join(touched, T, "left_semi") for rows in (players, matches))
    else:
        players, matches = store.read("players", snap), store.read("matches", snap)
    # A player has had a bye if any of their rows says so.
    byes = ingest.accepted_byes(judged).withColumn("had_bye", F.lit(True))
    everybody = materialize(records.player_table_with_opponents(players.unionByName(byes, allowMissingColumns=True),
                                                                matches.unionByName(new_matches)))
    table = everybody.where("registered").drop("registered")
    live = {name: _refresh(store, snap, name, compute(table), touched) if started else (None, compute(table))
            for name, compute in LIVE_TABLES.items()}
    pairings = pairing.next_round_of(pairing.Round.of(table, only=touched))
    live["live_next_round"] = _refresh(store, snap, "live_next_round", pairings, touched)
    store.publish(key, based_on=snap,
                  append={"matches": new_matches, "judged": judged,
                          "quarantine": judged.where(F.col("status") != ingest.ACCEPTED)
                          .drop("match_id")},
                  update={"players": players_with_byes(store, snap, judged),
                          "id_marks": (named, _marks_after(marks, new_matches, "last_match_id")),
                          **live})


@cleans_cuts
def apply_counts(store: SnapshotStore, counts: DataFrame, key: str) -> None:
    """One micro-batch of running sign-up counts (update mode): replace those rows."""
    if store.published_batch(key) is not None:
        return
    snap = store.current()
    fresh = materialize(counts)
    store.publish(key, based_on=snap,
                  update={"live_signups": _refresh(store, snap, "live_signups", fresh,
                                                   fresh.select(T))})


def _batch_name(batch: DataFrame, stream: str, epoch: int) -> str:
    """Names a micro-batch by its query's id, which lives as long as the checkpoint.

    A new checkpoint counts its epochs from 0 again; its batches must not pass for those
    of an earlier query on the same store.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{stream}:{query}:{epoch}"


def start_stream(stream: DataFrame, store: SnapshotStore, checkpoint: str, name: str,
                 apply, output_mode: str = "append", once: bool = True) -> StreamingQuery:
    """Start a query that applies every micro-batch to ``store`` under ``name``."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: apply(store, df, _batch_name(df, name, epoch))))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def registration_stream(spark: SparkSession, source: str, store: SnapshotStore,
                        checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    stream = read_stream(spark, source, "registrations", files_per_trigger)
    return start_stream(stream, store, checkpoint, "registration_stream", apply_registrations)


def report_stream(spark: SparkSession, source: str, store: SnapshotStore,
                  checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    stream = read_stream(spark, source, "reports", files_per_trigger)
    return start_stream(stream, store, checkpoint, "report_stream", apply_reports)


def signup_count_stream(spark: SparkSession, source: str, store: SnapshotStore,
                        checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of distinct sign-ups per tournament, kept by the stream's own
    state store (retried copies dropped by a stateful de-duplication on seq)."""
    stream = read_stream(spark, source, "registrations", files_per_trigger)
    counts = (stream.dropDuplicates([T, "seq"]).groupBy(T)
              .agg(F.count(F.lit(1)).alias("signups")))
    return start_stream(counts, store, checkpoint, "signup_count_stream", apply_counts,
                        output_mode="update")


def live_player_counts(store: SnapshotStore) -> DataFrame:
    """Players of every catalogued tournament: stored ids plus streamed sign-ups."""
    snap = store.current()
    stored = (store.read("players", snap).where(F.col("id").isNotNull())
              .groupBy(T).agg(F.countDistinct("id").alias("stored")))
    out = store.read("tournaments", snap).select(T).distinct().join(stored, T, "left")
    if "live_signups" in snap.tables:
        out = out.join(store.read("live_signups", snap), T, "left")
    else:
        out = out.withColumn("signups", F.lit(0))
    return out.select(T, (F.coalesce("stored", F.lit(0)) + F.coalesce("signups", F.lit(0)))
                      .cast("long").alias("players"))
