"""Prefix trie of conversations, with totals over the subtree of every node.

Conversations that begin with the same turns share the nodes of these turns, so a trie shows how
many tokens a training run saves by computing shared openings once.  A node stands for one
sequence of turns; the root for the empty one.

Totals are rolled up by centroid decomposition of the parent edges: a component is split at its
centroid, the total of what lies below the centroid is added to the nodes on the path from it to
the component's top, and the parts are split in the same way.  A node needs few such steps even in
a trie that is one long chain.

Components are first cut where the number of conversations falls below a power of ``CUT``.  At any
depth such a component has fewer than ``CUT`` nodes, however many conversations share its first
turn, so every component fits one task.  The totals of its top go to the node above, which is in
a component of the next pass.

Edge cases: null roles and texts are empty ones; a null turn number comes first, and turns of one
conversation with equal numbers are ordered by a digest of role and text, repeated rows included;
rows without a conversation id belong to no conversation and are left out; a conversation without
turns ends at the root; an empty table has no nodes.  One conversation has to fit one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize

CUT = 1024
#: Nodes decomposed together, and characters of joined ids that are passed on at a time.
TOGETHER, JOINED = 1 << 17, 1 << 16
TOTALS = ("n_leaves", "saved_bytes")


class Trie(NamedTuple):
    """``nodes(node, parent, depth, conv_id, n_convs, n_bytes, n_children, n_leaves, saved_bytes,
    parent_conv_id)`` and ``ends(node, conv_id)``, the node at which each conversation ends.

    ``conv_id`` is the smallest conversation through a node, ``n_bytes`` the length of its last
    text; ``saved_bytes`` counts that length for every conversation but the first.
    """

    nodes: DataFrame
    ends: DataFrame


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` with a digest and the text length of each turn, in order.

    Texts are replaced by digests before the shuffle, which therefore does not grow with them.
    """
    role, text = (F.coalesce(conversations[c].cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(conversations["turn"].cast("long").alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    return (conversations.select(conversations["conv_id"].cast("long").alias("conv_id"), turn.alias("turn")).where("conv_id is not null")
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["n_bytes"].alias("n_bytes"))).alias("turns")))


def _paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, nodes, sizes)``: the node after each turn, root first, and the text lengths."""
    schema = pa.schema([("conv_id", pa.int64()), ("nodes", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64()))])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes = [], []
            for own in batch.column(1).to_pylist():
                path = [b""]
                for turn in own:
                    path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=16).digest())
                nodes.append(path)
                sizes.append([0, *[turn["n_bytes"] for turn in own]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, schema.field(1).type), pa.array(sizes, schema.field(2).type)], schema=schema)

    return turns.select("conv_id", "turns").mapInArrow(name, "conv_id long, nodes array<binary>, sizes array<long>")


def subtree_totals(parent: np.ndarray, depth: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the subtree of every node of a forest, by centroid decomposition.

    ``parent`` holds row numbers, -1 for a top; ``values`` has one row a node.
    """
    n = len(parent)
    by_depth = np.argsort(depth, kind="stable")
    size = np.ones(n, np.int64)
    for level in reversed(np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)):
        inner = level[parent[level] >= 0]
        np.add.at(size, parent[inner], size[inner])
    below = np.zeros_like(values)  # what earlier splits took away from under a node
    result = np.zeros_like(values)
    settled = np.zeros(n, bool)
    rest = by_depth
    top = _tops(parent, settled, rest, n)
    while len(rest):
        # The deepest node that holds half of its component; the others of that kind lie above it.
        half = rest[2 * size[rest] >= size[top[rest]]]
        choice = np.full(n, -1)
        choice[top[half]] = half
        centroid = choice[choice >= 0]
        old_top = top[centroid]
        before = _sums(top, rest, values)
        settled[centroid] = True
        rest = rest[~settled[rest]]
        top = _tops(parent, settled, rest, n)
        after = _sums(top, rest, values)
        inside = centroid != old_top
        own = before[old_top]
        own[inside] -= after[old_top[inside]]
        result[centroid] = own + below[centroid]
        at, up, gone = parent[centroid[inside]], own[inside], size[centroid[inside]]
        while len(at):
            below[at] += up
            size[at] -= gone
            more = top[at] != at
            at, up, gone = parent[at[more]], up[more], gone[more]
    return result


def _tops(parent: np.ndarray, settled: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """The highest node that each node of ``rest`` reaches without passing a settled one."""
    up = np.arange(n)
    above = parent[rest]
    up[rest] = np.where((above < 0) | settled[above], rest, above)
    while len(rest):
        further = up[up[rest]]
        moved = further != up[rest]
        up[rest] = further
        rest = rest[moved]
    return up


def _sums(top: np.ndarray, rest: np.ndarray, values: np.ndarray) -> np.ndarray:
    total = np.zeros_like(values)
    np.add.at(total, top[rest], values[rest])
    return total


def _roll_up(components: DataFrame) -> DataFrame:
    """``components`` with their ``TOTALS`` summed over subtrees; ``top`` names the component."""
    columns = components.columns
    kept = [c for c in columns if c not in TOTALS]

    def rolled(table: pa.Table) -> Iterator[pa.RecordBatch]:
        row = {node: k for k, node in enumerate(table["node"].to_pylist())}
        parent = np.fromiter((row.get(p, -1) for p in table["parent"].to_pylist()), np.int64, len(row))
        values = np.stack([table[c].to_numpy() for c in TOTALS], axis=1)
        totals = subtree_totals(parent, table["depth"].to_numpy(), values)
        done = table.select(kept)
        for k, name in enumerate(TOTALS):
            done = done.append_column(name, pa.array(totals[:, k]))
        yield from done.select(columns).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= TOGETHER:
                table = pa.Table.from_batches(held)
                last = table["top"].to_pylist()
                cut = next((k for k in range(n - 1, 0, -1) if last[k - 1] != last[-1]), 0)
                if cut:
                    yield from rolled(table.slice(0, cut))
                    held, n = table.slice(cut).to_batches(), n - cut
        if n:
            yield from rolled(pa.Table.from_batches(held))

    return components.repartition("top").sortWithinPartitions("top").mapInArrow(run, components.schema)


def prefix_trie(turns: DataFrame, cut: int = CUT) -> Trie:
    """The trie of the given ``(conv_id, turns)``, as ``ordered_turns`` makes them."""
    paths = materialize(_paths(turns))
    step = F.transform("nodes", lambda node, k: F.struct(
        node.alias("node"), F.when(k > 0, F.get("nodes", k - 1)).alias("parent"), k.alias("depth"), F.get("sizes", k).alias("n_bytes")))
    visits = paths.select("conv_id", F.explode(step).alias("step")).select("conv_id", "step.*")
    nodes = materialize(visits.groupBy("node", "parent", "depth", "n_bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))

    n_convs, limits = nodes.agg(F.max("n_convs")).first()[0] or 0, []
    while n_convs > cut ** (len(limits) + 1):
        limits.append(cut ** (len(limits) + 1))

    def rank(n):
        """How many of the limits a number of conversations exceeds."""
        return sum((F.when(n > limit, 1).otherwise(0) for limit in limits), F.lit(0))

    # The nodes over a limit are the first ones of every path through them.
    first = F.array(F.get("nodes", F.lit(0)))
    tops = paths.select("conv_id", first.alias("tops"))
    if limits:
        frequent = nodes.where(F.col("n_convs") > cut).select("node", rank(F.col("n_convs")).alias("rank"))
        above = visits.select("conv_id", "node").join(frequent, "node").groupBy("conv_id").agg(
            F.array(*[F.count_if(F.col("rank") > k) for k in range(len(limits) + 1)]).alias("above"))
        tops = paths.join(above, "conv_id").select("conv_id", F.transform("above", lambda n: F.get("nodes", n.cast("int"))).alias("tops"))

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    n_children = F.coalesce("n_children", F.lit(0)).cast("long")
    placed = materialize(nodes.join(children, "node", "left").join(tops, "conv_id").select(
        *nodes.columns, n_children.alias("n_children"), rank(F.col("n_convs")).alias("rank"), F.get("tops", rank(F.col("n_convs"))).alias("top"),
        F.when(n_children == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes")))

    done: list[DataFrame] = []
    for k in range(len(limits) + 1):
        part = placed.where(F.col("rank") == k)
        if done:
            from_below = (reduce(DataFrame.unionByName, done).where("node = top").groupBy(F.col("parent").alias("node"))
                          .agg(*[F.sum(c).alias(f"{c}_below") for c in TOTALS]))
            part = part.join(from_below, "node", "left").select(
                *[(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) if c in TOTALS else F.col(c) for c in placed.columns])
        done.append(materialize(_roll_up(part)))
    rolled = reduce(DataFrame.unionByName, done).drop("rank", "top")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(rolled.join(parents, "parent", "left").select(*rolled.columns, "parent_conv_id"),
                paths.select(F.element_at("nodes", -1).alias("node"), "conv_id"))


def ids_digest(ends: DataFrame) -> DataFrame:
    """``(node, ids_sha256)``: SHA-256 of each node's ascending ids, joined by commas.

    Very many conversations may end at one node.  Their ids are sorted and joined in ranges, in
    many tasks; the task that hashes a node reads these strings one after the other.
    """
    joined_schema = pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
    digest_schema = pa.schema([("node", pa.binary()), ("ids_sha256", pa.string())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[bytes, int, list[str]]] = []
            size = 0
            for node, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not out or out[-1][0] != node or size > JOINED:
                    out.append((node, conv_id, []))
                    size = 0
                out[-1][2].append(str(conv_id))
                size += len(out[-1][2][-1]) + 1
            yield pa.RecordBatch.from_pylist([{"node": a, "first": b, "ids": ",".join(c)} for a, b, c in out], schema=joined_schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if own == node:
                    state.update(b",")
                else:
                    if state:
                        out.append({"node": node, "ids_sha256": state.hexdigest()})
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist(out, schema=digest_schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ids_sha256": state.hexdigest()}], schema=digest_schema)

    strings = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
               .mapInArrow(join, "node binary, first long, ids string"))
    return (strings.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node binary, ids_sha256 string"))
