"""Hard negatives: rows of another label that score high against an anchor, but not too high.

For every anchor the best rows of its own label are its positives.  The hard negatives of an
anchor and positive are the best rows of other labels whose score lies between two shares of the
positive's.  Scores are inner products of integer vectors.

Rows are indexed in multiway hyperplane trees.  A node has several split points; every row belongs
to the subtree of the nearest one, and for each split point the node keeps the range of its
distances to the rows of every subtree.  A search is for rows in a ring around the anchor.  By
the triangle inequality a subtree holds none of them if the ring around some split point that they
would have to lie in misses the subtree's range.  Rows in leaves are scored exactly.

Distances are angles: a vector gets one more component, so that all have the same length, and then a score is the
cosine of an angle to the anchor times a constant, and a window of scores is a ring of angles.

Each task indexes its own rows, in parts of bounded size, and reads the anchors block by block from
the shared folder, so neither a frequent label nor a frequent vector has to meet in one task.

Edge cases: rows with a null label or vector, or with null or non-finite components, take no part;
vectors of different lengths are not compared; a row is never its own partner, nor is another row
with the anchor's id; ties go to the smaller id; an anchor without positives has no negatives; anchors with one
id are anchors of their own.  Inner products have to fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize
from gambit.llm.shared_blocks import read_block, stored_blocks
from gambit.llm.vectors import by_length, integer_vectors, products_are_exact_in_float, top

#: Split points of a node, rows of a leaf, rows indexed together and anchors searched together.
WAYS, LEAF, INDEXED, SEARCHED = 12, 256, 1 << 16, 2048
#: Angles are computed a little less exactly than this.
SLACK = 1e-6
EVERYTHING = 1 << 62


class Tree:
    """A multiway hyperplane tree over unit vectors; ``rows`` are their numbers."""

    def __init__(self, directions: np.ndarray, rows: np.ndarray, rng: np.random.Generator):
        self.rows, self.children = rows, []
        if len(rows) <= LEAF:
            return
        own = directions[rows]
        splits = own[self._far_apart(own, rng)]
        angles = _angles(own, splits)
        nearest = angles.argmin(axis=1)
        parts = [np.flatnonzero(nearest == k) for k in range(len(splits))]
        parts = [part for part in parts if len(part)]
        if len(parts) < 2:  # copies of one vector
            return
        self.splits = splits
        #: Smallest and largest angle between split point (row) and subtree (column).
        self.least = np.stack([angles[part].min(axis=0) for part in parts], axis=1)
        self.most = np.stack([angles[part].max(axis=0) for part in parts], axis=1)
        self.children = [Tree(directions, rows[part], rng) for part in parts]

    @staticmethod
    def _far_apart(own: np.ndarray, rng: np.random.Generator) -> list[int]:
        """Split points: each the farthest, among some candidates, from those chosen before."""
        some = rng.choice(len(own), min(len(own), 8 * WAYS), replace=False)
        chosen = [0]
        closest = own[some] @ own[some[0]]
        for _ in range(WAYS - 1):
            chosen.append(int(closest.argmin()))
            closest = np.maximum(closest, own[some] @ own[some[chosen[-1]]])
        return some[chosen].tolist()

    def reachable(self, anchors: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """For each anchor and subtree, whether rows between the angles ``near`` and ``far`` can be there."""
        angle = _angles(anchors, self.splits)[:, :, None]
        least, most = self.least[None], self.most[None]
        closest = np.maximum(np.maximum(angle - most, least - angle), 0)
        # Beyond the opposite point of the sphere, angles become smaller again.
        farthest = np.where(angle + most <= np.pi, angle + most, np.where(angle + least >= np.pi, 2 * np.pi - angle - least, np.pi))
        return ((closest <= far[:, None, None] + SLACK) & (farthest >= near[:, None, None] - SLACK)).all(axis=1)


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


class Index:
    """Some rows of one vector length with their tree."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.length = max(1.0, float(np.sqrt(squares.max())) * (1 + 1e-12))
        lift = np.sqrt(np.maximum(self.length ** 2 - squares, 0))
        self.tree = Tree(np.column_stack([vectors, lift]) / self.length, np.arange(len(ids)), np.random.default_rng(len(ids)))

    def search(self, anchors: Anchors, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Up to k best ``(window, id, score)`` of every window."""
        exact = products_are_exact_in_float(anchors.vectors, self.vectors)
        mine, theirs = (x.astype(np.float64) if exact else x for x in (anchors.vectors, self.vectors))
        low, held, waiting, n_waiting = anchors.low.copy(), (np.empty(0, np.int64),) * 3, [], 0
        todo = [(self.tree, np.arange(len(anchors.ids)))]
        while todo:
            tree, who = todo.pop()
            if tree.children:
                near, far = anchors.ring(who, low, self.length)
                there = tree.reachable(anchors.directions[who], near, far)
                todo += [(child, who[there[:, n]]) for n, child in enumerate(tree.children) if there[:, n].any()]
                continue
            for at in range(0, len(tree.rows), LEAF):
                rows = tree.rows[at:at + LEAF]
                scores = (mine[who] @ theirs[rows].T).astype(np.int64)
                fits = (anchors.labels[who][:, None] == self.labels[rows]) == same_label
                fits &= anchors.ids[who][:, None] != self.ids[rows]
                place = np.full(len(anchors.ids), -1)
                place[who] = np.arange(len(who))
                window = np.flatnonzero(place[anchors.owner] >= 0)
                line = place[anchors.owner[window]]
                of_window = scores[line]
                w, r = np.nonzero(fits[line] & (of_window >= low[window][:, None]) & (of_window <= anchors.high[window][:, None]))
                waiting.append((window[w], self.ids[rows[r]], of_window[w, r]))
                n_waiting += len(w)
                if n_waiting > 4 * k * len(low):
                    held, waiting, n_waiting = top(*map(np.concatenate, zip(held, *waiting, strict=True)), k), [], 0
                    full = np.flatnonzero(np.bincount(held[0], minlength=len(low)) >= k)
                    low[full] = np.maximum(low[full], held[2][np.searchsorted(held[0], full, side="right") - 1])
        return top(*map(np.concatenate, zip(held, *waiting, strict=True)), k)


class Anchors:
    """Some anchors of one vector length, each with windows of scores."""

    def __init__(self, table: pa.Table, vectors: np.ndarray):
        self.rows, self.ids, self.labels = (table[c].to_numpy() for c in ("row", "vec_id", "label"))
        self.vectors = vectors
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.null = length == 0  # scores zero with everything
        self.length = np.maximum(length, 1)
        self.directions = np.column_stack([vectors / self.length[:, None], np.zeros(len(vectors))])
        windows = table["windows"].combine_chunks()
        self.owner = np.repeat(np.arange(len(self.ids)), windows.value_lengths().to_numpy(zero_copy_only=False))
        self.low, self.high = (windows.flatten().field(n).to_numpy(zero_copy_only=False) for n in ("low", "high"))
        self.number = np.arange(len(self.owner)) - np.searchsorted(self.owner, self.owner, side="left")

    def ring(self, who: np.ndarray, low: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
        """Angles between which rows lie that fit any window of the anchors ``who``."""
        lowest, highest = np.full(len(self.ids), EVERYTHING), np.full(len(self.ids), -EVERYTHING)
        np.minimum.at(lowest, self.owner, low)
        np.maximum.at(highest, self.owner, self.high)
        scale = self.length[who] * length
        near, far = (np.arccos(np.clip(x[who] / scale, -1, 1)) for x in (highest, lowest))
        return np.where(self.null[who], 0, near), np.where(self.null[who], np.pi, far)


def _best_in_windows(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``(row, number, vec_id, score, rank)``: the k best ``rows`` in every window of the ``anchors``.

    ``rows`` has ``vec_id, label, v``; ``anchors`` also ``row``, a key, and ``windows``, a list of
    ``low`` and ``high`` scores that ``number`` counts.
    """
    files = stored_blocks(anchors, SEARCHED)
    names = ("row", "number", "vec_id", "score")
    schema = pa.schema([(n, pa.int64()) for n in names])

    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, labels = (table[c].to_numpy() for c in ("vec_id", "label"))
        indexes = {v.shape[1]: Index(ids[at], labels[at], v) for at, v in by_length(table["v"])}
        for name in files:
            block = read_block(name)
            for at, v in by_length(block["v"]):
                if v.shape[1] in indexes:
                    own = Anchors(block.take(pa.array(at)), v)
                    window, found, scores = indexes[v.shape[1]].search(own, k, same_label)
                    columns = own.rows[own.owner[window]], own.number[window], found, scores
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= INDEXED:
                yield from search(pa.Table.from_batches(held))
                held, n = [], 0
        if n:
            yield from search(pa.Table.from_batches(held))

    found = rows.select("vec_id", "label", "v").mapInArrow(run, ", ".join(f"{n} long" for n in names))
    rank = F.row_number().over(Window.partitionBy("row", "number").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(table: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``table`` has ``vec_id, embedding, label``; components become ``floor(scale * x)``.  A
    negative's score lies between the two ``percent`` of the positive's.
    """
    rows = materialize(integer_vectors(table, scale, "label").where("label is not null"))
    anchors = materialize(rows.where(is_anchor).withColumn("row", F.monotonically_increasing_id()))
    whole = F.array(F.struct(F.lit(-EVERYTHING).alias("low"), F.lit(EVERYTHING).alias("high")))
    positives = materialize(_best_in_windows(rows, anchors.withColumn("windows", whole), n_positives, same_label=True)
                            .select("row", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Whole numbers between the shares: rounded up at the lower end, down at the upper one.
    score = F.col("positive_score")
    low, high = (score * percent[0] + F.pmod(-score * percent[0], F.lit(100))), (score * percent[1] - F.pmod(score * percent[1], F.lit(100)))
    window = F.struct("place", F.expr("low div 100").alias("low"), F.expr("high div 100").alias("high"))
    windows = positives.withColumns({"low": low, "high": high}).groupBy("row").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    negatives = _best_in_windows(rows, anchors.join(windows, "row"), n_negatives, same_label=False)
    return (negatives.select("row", (F.col("number") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(positives, ["row", "place"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
