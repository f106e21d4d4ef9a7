"""Declared schemas of the stored and incoming tables; nothing is inferred."""

from pyspark.sql.types import (BooleanType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


TOURNAMENTS = _schema(("tournament_id", LongType()), ("title", StringType()),
                      ("opened_at", TimestampType()))
PLAYERS = _schema(("tournament_id", LongType()), ("id", LongType()),
                  ("name", StringType()), ("had_bye", BooleanType()))
MATCHES = _schema(("tournament_id", LongType()), ("id", LongType()),
                  ("winner_pid", LongType()), ("loser_pid", LongType()))
ID_MARKS = _schema(("tournament_id", LongType()), ("last_player_id", LongType()),
                   ("last_match_id", LongType()))
REGISTRATIONS = _schema(("tournament_id", LongType()), ("seq", LongType()),
                        ("name", StringType()), ("received_at", TimestampType()))
REPORTS = _schema(("tournament_id", LongType()), ("seq", LongType()),
                  ("winner_pid", LongType()), ("loser_pid", LongType()),
                  ("received_at", TimestampType()))
PURGE_REQUESTS = _schema(("tournament_id", LongType()), ("seq", LongType()),
                         ("scope", StringType()), ("requested_at", TimestampType()))
MATCH_TIMES = _schema(("tournament_id", LongType()), ("match_id", LongType()),
                      ("played_at", TimestampType()))
WITHDRAWALS = _schema(("tournament_id", LongType()), ("seq", LongType()),
                      ("player_id", LongType()), ("requested_at", TimestampType()))

TABLES = {
    "tournaments": TOURNAMENTS,
    "players": PLAYERS,
    "matches": MATCHES,
    "id_marks": ID_MARKS,
    "registrations": REGISTRATIONS,
    "reports": REPORTS,
    "purge_requests": PURGE_REQUESTS,
    "match_times": MATCH_TIMES,
    "withdrawals": WITHDRAWALS,
}
