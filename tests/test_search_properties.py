"""The bounded pairing search against plain enumeration, on random fields."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gambit.operators import search


def _enumerate_first(members, met):
    """First rematch-free pairing in lexicographic order, trying every option."""
    if not members:
        return []
    head, rest = members[0], members[1:]
    for i, partner in enumerate(rest):
        if partner in met.get(head, set()):
            continue
        tail = _enumerate_first(rest[:i] + rest[i + 1:], met)
        if tail is not None:
            return [(head, partner)] + tail
    return None


@st.composite
def fields(draw):
    size = draw(st.integers(min_value=0, max_value=7)) * 2
    members = draw(st.permutations(list(range(1, size + 1)))) if size else []
    pairs = [(a, b) for a in range(1, size + 1) for b in range(a + 1, size + 1)]
    # Sparse histories too, so the greedy part of the search (low degree) is reached.
    limit = draw(st.sampled_from([size // 2, size, len(pairs)])) if pairs else 0
    chosen = draw(st.lists(st.sampled_from(pairs), unique=True, max_size=limit)) if pairs else []
    met = {}
    for a, b in chosen:
        met.setdefault(a, set()).add(b)
        met.setdefault(b, set()).add(a)
    return list(members), met


@settings(max_examples=300, deadline=None)
@given(fields())
def test_first_pairing_equals_enumeration(field):
    members, met = field
    assert search.first_pairing(members, met) == _enumerate_first(members, met)


@settings(max_examples=200, deadline=None)
@given(fields())
def test_a_block_pairs_everyone_without_rematches(field):
    members, met = field
    if not members:
        return
    table = pa.Table.from_pylist([
        {"tournament_id": 1, "segment": 0, "block": 0, "early": False, "goes_on": False, "pos": pos, "id": m,
         "bracket_end": len(members), "opponents": sorted(met.get(m, ()))} for pos, m in enumerate(members)])
    row, = search.search_block(table).to_pylist()
    expected = _enumerate_first(members, met)
    assert row["solved"] == (expected is not None)
    assert [(p["id1"], p["id2"]) for p in row["pairs"]] == (expected or [])
    assert (row["came"], row["remained"], row["first_pair"]) == ([], [], 1)
