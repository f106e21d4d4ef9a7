"""Mixed requests against a plain loop over them, on invented stores and on the samples."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from gambit import TOURNAMENT as T
from gambit.operators.ingest import registration_intake
from gambit.plans import job_queries, jobs
from gambit.session import work_folder
from gambit.sources.schemas import TABLES
from gambit.sources.snapshots import SnapshotStore
from gambit.sources.tables import Tables
from tests.oracle import data_dir

STORED = ("players", "matches", "id_marks")
REQUESTS = ("registrations", "reports", "purge_requests")


def one_by_one(tables):
    """Apply every request in its order to plain lists; returns the outcomes and the store."""
    players, matches = list(tables["players"]), list(tables["matches"])
    last = {}
    for tid, player, match in tables["id_marks"]:
        last[tid] = [player, match]
    for k, rows in enumerate((players, matches)):
        for tid, i, *_ in rows:
            last.setdefault(tid, [0, 0])[k] = max(last.get(tid, [0, 0])[k], i or 0)
    queue = [(r[-1], k, r[1], r) for k, name in enumerate(REQUESTS) for r in {r[:2]: r for r in tables[name]}.values()]
    out = []
    for _, k, seq, r in sorted(queue, key=lambda q: q[:3] + (q[3][0],)):
        tid, new = r[0], None
        ids = {p[1] for p in players if p[0] == tid and p[1] is not None}
        if k == 0:
            status, new = "accepted", last.setdefault(tid, [0, 0])[0] + 1
            last[tid][0] = new
            players.append((tid, new, r[2], False))
        elif k == 1:
            named = [p for p in r[2:4] if p is not None]
            if not named or not ids.issuperset(named):
                status = "unknown_player"
            elif r[3] is None and any(p[3] for p in players if p[:2] == (tid, r[2])):
                status = "already_had_bye"
            else:
                status, new = "accepted", last.setdefault(tid, [0, 0])[1] + 1
                last[tid][1] = new
                matches.append((tid, new, r[2], r[3]))
                if r[3] is None:
                    players = [(*p[:3], True) if p[:2] == (tid, r[2]) else p for p in players]
        else:
            scope, results = (r[2] or "").strip(" ").lower(), any(m[0] == tid for m in matches)
            status = "bad_scope" if scope not in ("matches", "players") else "has_results" if scope == "players" and results else "done"
            if status == "done" and scope == "matches":
                matches = [m for m in matches if m[0] != tid]
            elif status == "done":
                players = [p for p in players if p[0] != tid]
        out.append((tid, ("registration", "report", "purge")[k], seq, status, new))
    return Counter(out), Counter(players), Counter(matches), last


def invented(tournaments=150):
    """Made-up stores and requests: few players, many purges, equal times, retries, unknown ids."""
    rng, rows, seq = random.Random(5), {name: [] for name in TABLES}, 0
    for tid in range(1, tournaments + 1):
        for i in range(1, rng.randint(0, 4) + 1):
            rows["players"] += [(tid, i, f"p{i}", rng.choice([True, False, False, None]))] * rng.choice([1, 1, 2])
        if rng.random() < .3:
            rows["matches"].append((tid, 2, 1, None))
        if rng.random() < .8:
            rows["id_marks"].append((tid, 4, rng.randint(2, 5)))
        for _ in range(rng.randint(1, 25)):
            seq += 1
            at = datetime(2026, 1, 5) + timedelta(hours=rng.randint(0, 12))
            kind = rng.choices(REQUESTS, [3, 6, 3])[0]
            ids = [None, *range(1, 9)]
            body = {"registrations": (rng.choice([None, "", "new"]),), "reports": (rng.choice(ids), rng.choice([None, *ids])),
                    "purge_requests": (rng.choice(["matches", " Players ", "players", "players", "all", None]),)}[kind]
            rows[kind] += [(tid, seq, *body, at)] * rng.choice([1, 1, 2])
    return rows


def check(spark, tables, store):
    frames = {name: spark.createDataFrame(tables[name], TABLES[name]) for name in REQUESTS}
    for _ in range(2):  # A rerun changes nothing.
        jobs.apply_requests_job(spark, store, *frames.values())
    # Tournaments don't affect each other.
    by_tournament = defaultdict(lambda: {name: [] for name in STORED + REQUESTS})
    for name in STORED + REQUESTS:
        for row in tables[name]:
            by_tournament[row[0]][name].append(row)
    applied, players, matches, last = Counter(), Counter(), Counter(), {}
    for part in by_tournament.values():
        for total, some in zip((applied, players, matches, last), one_by_one(part)):
            total.update(some)
    assert Counter(map(tuple, store.read("applied").collect())) == applied
    assert Counter(map(tuple, store.read("players").collect())) == players
    assert Counter(map(tuple, store.read("matches").collect())) == matches
    marks = {r[0]: list(r[1:]) for r in store.read("id_marks").collect()}
    for tid, kind, _, _, new in applied:
        if new is not None:
            k = kind == "report"
            assert marks[tid][k] == last[tid][k]
    refused = {r[:4] for r in applied if r[3] not in ("accepted", "done")}
    assert {tuple(r) for r in store.read("request_quarantine").collect()} == refused
    return {r[3] for r in applied}


def test_equals_a_loop_over_invented_requests(spark):
    tables = invented()
    store = SnapshotStore(spark, f"{work_folder(spark, 'requests-test')}/store")
    store.publish("start", replace={name: spark.createDataFrame(tables[name], TABLES[name]) for name in STORED})
    assert len(check(spark, tables, store)) == 6


def test_equals_a_loop_over_a_sample_store(spark):
    t = Tables(spark, data_dir("odd"))
    named = t.registrations.select(T).union(t.reports.select(T)).union(t.purge_requests.select(T)).distinct()
    tables = {name: [tuple(r) for r in getattr(t, name).join(named, T, "left_semi").collect()] for name in STORED + REQUESTS}
    store = SnapshotStore(spark, f"{work_folder(spark, 'requests-test')}/store")
    store.publish("start", replace={name: spark.createDataFrame(tables[name], TABLES[name]) for name in STORED})
    assert "accepted" in check(spark, tables, store)


def test_sign_ups_alone_get_the_ids_of_an_intake_by_arrival(spark):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    expected = registration_intake(t.registrations, t.players, t.id_marks, arrival=True).select(T, "seq", "id")
    got = job_queries.apply_requests(spark, root).where("kind = 'registration'").select(T, "seq", "id")
    assert got.exceptAll(expected).isEmpty() and got.count() == expected.count()
