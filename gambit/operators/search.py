"""Rematch-free pairing of score brackets: the search inside one block of players.

Self-contained (standard library, numpy and pyarrow only) so it can be shipped to executors by
value.  Players arrive in position order (wins, then id); a bracket is a contiguous
range of positions.  The pairing of a bracket is the first rematch-free candidate in
lexicographic order: the first unpaired player takes the earliest unpaired partner it
has not met, backtracking when the rest cannot be paired.

The search is bounded with Dirac's theorem: if nobody in a set has met more than R of
its members, any even subset of at least 2R + 2 players has a Hamiltonian cycle in the
not-met graph, hence a perfect matching.  So while that many players remain, the
earliest not-met partner is always the right choice and no backtracking is needed; only
the last 2R + 2 players are searched exhaustively, with failed subsets remembered.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa


def first_pairing(members: list[int], met: dict[int, set[int]]) -> list[tuple[int, int]] | None:
    """Lexicographically first rematch-free pairing of ``members`` (in order), or None."""
    if len(members) % 2:
        return None
    neighbours = list(zip(members[::2], members[1::2]))
    if all(q not in met.get(p, ()) for p, q in neighbours):
        return neighbours
    inside = set(members)
    degree = max((len(met.get(v, set()) & inside) for v in members), default=0)
    alive = deque(members)
    pairs: list[tuple[int, int]] = []
    while len(alive) >= 2 * degree + 4:
        p = alive.popleft()
        seen = met.get(p, set())
        for i, q in enumerate(alive):
            if q not in seen:
                del alive[i]
                pairs.append((p, q))
                break
    rest = _exhaustive(list(alive), met)
    if rest is None:
        return None
    return pairs + rest


def _exhaustive(members: list[int], met: dict[int, set[int]]) -> list[tuple[int, int]] | None:
    size = len(members)
    if size == 0:
        return []
    clash = [0] * size
    for i, v in enumerate(members):
        seen = met.get(v, set())
        for j, w in enumerate(members):
            if w in seen:
                clash[i] |= 1 << j
    dead: set[int] = set()

    def solve(mask: int) -> list[tuple[int, int]] | None:
        if mask == 0:
            return []
        if mask in dead:
            return None
        p = (mask & -mask).bit_length() - 1
        options = mask & ~(1 << p) & ~clash[p]
        while options:
            low = options & -options
            q = low.bit_length() - 1
            tail = solve(mask & ~(1 << p) & ~low)
            if tail is not None:
                return [(members[p], members[q])] + tail
            options &= ~low
        dead.add(mask)
        return None

    return solve((1 << size) - 1)


def pair_while_possible(alive: deque[int], met: dict[int, set[int]]) -> list[tuple[int, int]]:
    """Give the first player the earliest partner it has not met, until there is none in ``alive``.

    Removes the paired from ``alive``.  Who is left depends only on the players given, not on
    those that follow, so the pairing goes on from there once more players have come.
    """
    pairs: list[tuple[int, int]] = []
    while alive:
        seen = met.get(alive[0], set())
        at = next((i for i, q in enumerate(alive) if i and q not in seen), None)
        if at is None:
            break
        partner = alive[at]
        del alive[at]
        pairs.append((alive.popleft(), partner))
    return pairs


def pair_field(order: list[int], bracket_ends: list[int], met: dict[int, set[int]],
               goes_on: bool = False) -> tuple[list[tuple[int, int]], list[int]] | None:
    """Pair brackets from the lowest up, widening a failed bracket by two players.

    ``order`` lists the players by position; ``bracket_ends`` are the exclusive end
    positions of the brackets, ascending, the last equal to ``len(order)``.  With
    ``goes_on`` the last bracket continues beyond ``order`` by at least 2R + 4 players (R:
    most opponents met), so it needs no backtracking here.  Returns the pairs in board order
    and the players left for what follows, or None when the top bracket cannot be paired.
    """
    n = len(order)
    pairs: list[tuple[int, int]] = []
    lo = 0
    while lo < n:
        hi = next(end for end in bracket_ends if end > lo)
        while True:
            if goes_on and hi >= n:
                alive = deque(order[lo:])
                return pairs + pair_while_possible(alive, met), list(alive)
            found = first_pairing(order[lo:hi], met)
            if found is not None:
                pairs.extend(found)
                lo = hi
                break
            if hi >= n:
                return None
            hi += 2
    return pairs, []


PAIR = pa.struct([("id1", pa.int64()), ("id2", pa.int64())])
SEARCH_SCHEMA = pa.schema([("tournament_id", pa.int64()), ("segment", pa.int64()), ("block", pa.int64()),
                           ("came", pa.list_(pa.int64())), ("remained", pa.list_(pa.int64())),
                           ("first_pair", pa.int64()), ("pairs", pa.list_(PAIR)), ("solved", pa.bool_())])
SEARCH_DDL = ("tournament_id long, segment long, block long, came array<long>, remained array<long>, "
              "first_pair long, pairs array<struct<id1: long, id2: long>>, solved boolean")


def search_block(table: pa.Table) -> pa.Table:
    """Grouped function: one block of a search segment in, one row with its pairs out.

    Input columns: tournament_id, segment, block, early, goes_on (more blocks follow), pos, id,
    bracket_end (exclusive end position of the player's bracket), opponents (ids met).  Early
    players belong to the blocks below: those of them that find no partner among themselves
    come into this one (``came``), and ``remained`` are those that this block leaves to the
    next.  Pair numbers continue from the pairs below.
    """
    rows = sorted(table.to_pylist(), key=lambda r: r["pos"])
    own = [r for r in rows if not r["early"]]
    tid, segment, block, start, goes_on = (own[0][c] for c in ("tournament_id", "segment", "block", "pos", "goes_on"))
    met = {r["id"]: set(r["opponents"] or ()) for r in rows}
    before = deque(r["id"] for r in rows if r["early"])
    pair_while_possible(before, met)
    came = list(before)
    order = came + [r["id"] for r in own]
    ends = sorted({min(r["bracket_end"] - start + len(came), len(order)) for r in own})
    found = pair_field(order, ends, met, goes_on)
    pairs, remained = found or ([], [])
    row = {"tournament_id": tid, "segment": segment, "block": block, "came": came, "remained": remained,
           "first_pair": (start - len(came)) // 2 + 1, "pairs": [{"id1": a, "id2": b} for a, b in pairs],
           "solved": found is not None}
    return pa.Table.from_pylist([row], schema=SEARCH_SCHEMA)


def bracket_ends_of(wins: list[int]) -> list[int]:
    """Exclusive end positions of a field's even score brackets, from its win counts in ascending order.

    The first player of a win group at an odd position joins the bracket below.
    """
    n = len(wins)
    return sorted({k + k % 2 for k in range(1, n) if wins[k] != wins[k - 1]} | {n})


def each_tournament(table: pa.Table) -> list[tuple[int, int, int]]:
    """``(tournament_id, first row, end)`` of the tournaments in ``table``, whose rows lie together."""
    tids = table["tournament_id"].to_numpy()
    starts = np.flatnonzero(np.diff(tids, prepend=tids[0] - 1)).tolist()
    return [(int(tids[a]), a, b) for a, b in zip(starts, [*starts[1:], len(tids)])]


FIELD_DDL = "tournament_id long, pair_no long, id1 long, name1 string, id2 long, name2 string, solved boolean, odd boolean"
FIELD_SCHEMA = pa.schema([("tournament_id", pa.int64()), ("pair_no", pa.int64()), ("id1", pa.int64()), ("name1", pa.string()),
                          ("id2", pa.int64()), ("name2", pa.string()), ("solved", pa.bool_()), ("odd", pa.bool_())])


def pair_fields(table: pa.Table) -> pa.Table:
    """The pairs of whole fields: tournament_id, id, name, odd, wins, opponents, by tournament, wins and id.

    Each pair keeps ``odd``, whether the tournament also gives a bye.
    """
    ids, wins, opponents = (table[c].to_pylist() for c in ("id", "wins", "opponents"))
    tids, numbers, first, second = [], [], [], []
    for tid, a, b in each_tournament(table):
        at = dict(zip(ids[a:b], range(a, b)))
        found = pair_field(ids[a:b], bracket_ends_of(wins[a:b]), {v: set(opponents[k] or ()) for v, k in at.items()})
        pairs = [(None, None)] if found is None else [(at[p], at[q]) for p, q in found[0]]
        tids += [tid] * len(pairs)
        numbers += [None] if found is None else range(1, len(pairs) + 1)
        first += [p for p, _ in pairs]
        second += [q for _, q in pairs]
    one, two = (table.select(["id", "name", "odd"]).take(pa.array(side, pa.int64())).combine_chunks() for side in (first, second))
    numbers = pa.array(numbers, pa.int64())
    return pa.Table.from_arrays([pa.array(tids, pa.int64()), numbers, one["id"], one["name"].cast(pa.string()), two["id"],
                                 two["name"].cast(pa.string()), numbers.is_valid(), one["odd"]], schema=FIELD_SCHEMA)


FORECAST_DDL = "tournament_id long, rounds_played long, rounds_more long, outcome string, winner_id long, winner_wins long"
FORECAST_SCHEMA = pa.schema([("tournament_id", pa.int64()), ("rounds_played", pa.int64()), ("rounds_more", pa.int64()),
                             ("outcome", pa.string()), ("winner_id", pa.int64()), ("winner_wins", pa.int64())])


def play_on(wins: dict[int, int], met: dict[int, set[int]], open_byes: set[int],
            outcomes: tuple[str, str, str]) -> tuple[int, str, int | None, int | None]:
    """Rounds that a tournament still gets, favourites winning, what ends it, and its winner with their wins.

    ``outcomes`` names the ends: a sole leader, nobody left for the bye, no rematch-free pairing.
    """
    decided, no_bye, unpaired = outcomes
    for n in range(len(wins) + 1):  # nobody meets an opponent twice
        top = max(wins.values())
        leaders = [v for v, w in wins.items() if w == top]
        if len(leaders) == 1:
            return n, decided, leaders[0], top
        order = sorted(wins, key=lambda v: (wins[v], v))
        bye = next((v for v in order if v in open_byes), None) if len(order) % 2 else None
        if len(order) % 2 and bye is None:
            return n, no_bye, None, None
        order = [v for v in order if v != bye]
        found = pair_field(order, bracket_ends_of([wins[v] for v in order]), met)
        if found is None:
            return n, unpaired, None, None
        for p, q in found[0]:
            met[p].add(q)
            met[q].add(p)
        winners = [min(pair, key=lambda v: (-wins[v], v)) for pair in found[0]]
        for v in winners if bye is None else [*winners, bye]:
            wins[v] += 1
        open_byes.discard(bye)
    raise AssertionError("a tournament went on after everybody had met")


def forecasts(table: pa.Table, outcomes: tuple[str, str, str]) -> pa.Table:
    """Tournaments ready for a round, played on: tournament_id, id, wins, matches, had_bye, opponents."""
    ids, wins, matches, had_bye, opponents = (table[c].to_pylist() for c in ("id", "wins", "matches", "had_bye", "opponents"))
    rows = []
    for tid, a, b in each_tournament(table):
        met = {ids[k]: set(opponents[k] or ()) for k in range(a, b)}
        more, *end = play_on(dict(zip(ids[a:b], wins[a:b])), met, {ids[k] for k in range(a, b) if had_bye[k] is False}, outcomes)
        if more:
            rows.append((tid, matches[a], more, *end))
    return pa.Table.from_pylist([dict(zip(FORECAST_SCHEMA.names, r)) for r in rows], schema=FORECAST_SCHEMA)


FEASIBILITY_SCHEMA = pa.schema([("tournament_id", pa.int64()), ("feasible", pa.bool_())])
FEASIBILITY_DDL = "tournament_id long, feasible boolean"


def feasibility(table: pa.Table) -> pa.Table:
    """Grouped function: whether a tournament's field has any rematch-free pairing.

    Input columns: tournament_id, id, opponents.  Brackets and wins are ignored.
    """
    ids = sorted(table.column("id").to_pylist())
    met = dict(zip(table.column("id").to_pylist(),
                   (set(o or ()) for o in table.column("opponents").to_pylist())))
    tid = table.column("tournament_id")[0].as_py()
    return pa.table([[tid], [first_pairing(ids, met) is not None]], schema=FEASIBILITY_SCHEMA)
