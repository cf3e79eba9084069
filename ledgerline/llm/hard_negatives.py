"""Mine hard negatives: vectors that score nearly as high as an anchor's positives, under another label.

Vectors are dealt by id into blocks of about ``BLOCK_ROWS``, and a cover tree is
built over each. A vector gets one more component that gives all of a block the
same length, so that nodes are balls on a sphere: with an anchor ``a``, every
inner product in a ball around ``c`` with radius ``r`` lies within
``|a| * r`` of ``a . c``. The search opens the ball with the highest possible
product first, skips balls that lie outside the wanted scores, and computes the
products in the leaves exactly.

Anchors come in tiles; each tile meets each tree once, so a task holds one
tile and one tree, whatever the size of the table or of a label.
"""

from __future__ import annotations

import heapq
import io
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import new_work_folder

#: Vectors in one tree, about, and anchors in one tile.
BLOCK_ROWS = 8192
#: A leaf holds at most this many vectors, unless they are all alike or too far apart to divide.
LEAF_ROWS = 512
#: Radius of a node's children, as a share of its own.
SHRINK = 0.85
#: Doubles add integers exactly up to here.
EXACT = 2.0**53


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, scaled)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; short ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return out


def _products(points: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    if np.abs(points).max(initial=0.0) * np.abs(anchor).max(initial=0.0) * len(anchor) < EXACT:
        return (points @ anchor).astype(np.int64)
    whole = [int(x) for x in anchor]
    return np.array([sum(int(x) * y for x, y in zip(point, whole)) for point in points], dtype=np.int64)


def cover_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree over the rows of ``points``.

    ``order`` lists the rows leaf by leaf. Node ``n`` has the row ``centre[n]``
    in its middle and ``radius[n]`` around it; its children are the nodes with
    ``parent == n``. Leaves cover ``order[start[n]:end[n]]``; others have
    ``end == 0``.
    """
    squares = (points**2).sum(axis=1)
    lifted = np.column_stack([points, np.sqrt(squares.max(initial=0.0) - squares)])
    nodes, order = [], []
    pending = [(-1, np.arange(len(points)))] if len(points) else []
    while pending:
        parent, rows = pending.pop()
        away = np.sqrt(((lifted[rows] - lifted[rows[0]]) ** 2).sum(axis=1))
        radius, number = away.max(), len(nodes)
        # A little slack covers rounding in the distances.
        nodes.append([parent, rows[0], radius * (1 + 1e-9) + 1e-6, 0, 0])
        if len(rows) <= LEAF_ROWS or radius == 0:
            nodes[-1][3:] = len(order), len(order) + len(rows)
            order.extend(rows)
            continue
        rest, scattered, lone = rows, [], 0
        while len(rest) and lone < 16:
            near = ((lifted[rest] - lifted[rest[0]]) ** 2).sum(axis=1) <= (radius * SHRINK) ** 2
            if near.sum() * 8 < LEAF_ROWS:
                scattered.append(rest[near])
                lone += 1
            else:
                pending.append((number, rest[near]))
                lone = 0
            rest = rest[~near]
        # What no child covers in numbers stays in leaves with the bounds of this node.
        scattered = np.concatenate([*scattered, rest])
        for at in range(0, len(scattered), LEAF_ROWS):
            part = scattered[at : at + LEAF_ROWS]
            nodes.append([number, rows[0], nodes[number][2], len(order), len(order) + len(part)])
            order.extend(part)
    table = np.array(nodes, dtype=float).reshape(-1, 5)
    whole = table[:, [0, 1, 3, 4]].astype(np.int64)
    return {
        "order": np.array(order, dtype=np.int64),
        "parent": whole[:, 0],
        "centre": whole[:, 1],
        "radius": table[:, 2],
        "start": whole[:, 2],
        "end": whole[:, 3],
    }


class Search:
    """Best-first search of one stored tree."""

    def __init__(self, tree: dict[str, np.ndarray]):
        order = tree["order"]
        self.centres = tree["points"][tree["centre"]]
        self.points, self.ids, self.labels = tree["points"][order], tree["ids"][order], tree["labels"][order]
        self.radius, self.start, self.end = tree["radius"], tree["start"], tree["end"]
        self.children = [[] for _ in self.radius]
        for node, parent in enumerate(tree["parent"]):
            if parent >= 0:
                self.children[parent].append(node)

    def best(self, anchor, anchor_id, label, same_label: bool, windows, count: int):
        """For each window ``(low, high)`` the ``count`` best rows as ``(ids, scores)``.

        Rows have the anchor's label, or another one, and a score within the
        window. Higher scores come first, then smaller ids.
        """
        middle, reach = self.centres @ anchor, np.sqrt(anchor @ anchor) * self.radius
        slack = 1e-9 * np.abs(middle) + 1e-3
        top, bottom = middle + reach + slack, middle - reach - slack
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        floors = [low for low, _ in windows]
        heap = [(-top[0], 0)]
        while heap:
            highest, node = heapq.heappop(heap)
            wanted = [w for w, (_, high) in enumerate(windows) if -highest >= floors[w] and bottom[node] <= high]
            if not wanted:
                if -highest < min(floors):
                    break
                continue
            if not self.end[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-top[child], child))
                continue
            leaf = slice(self.start[node], self.end[node])
            scores = _products(self.points[leaf], anchor)
            right = (self.labels[leaf] == label) if same_label else (self.labels[leaf] != label)
            right &= self.ids[leaf] != anchor_id
            for w in wanted:
                hits = np.flatnonzero(right & (scores >= floors[w]) & (scores <= windows[w][1]))
                if not len(hits):
                    continue
                ids = np.concatenate([found[w][0], self.ids[leaf][hits]])
                values = np.concatenate([found[w][1], scores[hits]])
                first = np.lexsort((ids, -values))[:count]
                found[w] = ids[first], values[first]
                if len(first) == count:
                    floors[w] = max(floors[w], values[first[-1]])
        return found


def _stored_trees(vectors: DataFrame, blocks: int, width: int) -> DataFrame:
    """One row per block: its tree and vectors as a compressed file."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        points = _matrix(rows["vector"], width)
        parts = cover_tree(points) | {
            "points": points,
            "ids": rows["vec_id"].to_numpy(np.int64),
            "labels": rows["label"].to_numpy(np.int64),
        }
        file = io.BytesIO()
        np.savez_compressed(file, **parts)
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "tree": [file.getvalue()]})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return dealt.groupBy("block").applyInPandas(build, "block int, tree binary")


def _search(trees: DataFrame, anchors: DataFrame, blocks: int, tiles: int, width: int, same_label: bool, count: int):
    """The best rows of every tree for every anchor and window: ``anchor_id, high, vec_id, score``."""

    def meet(tree: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(tree) and len(tile):
            with np.load(io.BytesIO(tree["tree"].iloc[0])) as stored:
                search = Search({name: stored[name] for name in stored.files})
            points = _matrix(tile["vector"], width)
            for point, own, label, windows in zip(points, tile["anchor_id"], tile["label"], tile["windows"]):
                windows = [(w["low"], w["high"]) for w in windows]
                for (_, high), (ids, scores) in zip(windows, search.best(point, own, label, same_label, windows, count)):
                    out.append(pd.DataFrame({"anchor_id": own, "high": high, "vec_id": ids, "score": scores}))
        empty = pd.DataFrame({c: np.empty(0, np.int64) for c in ("anchor_id", "high", "vec_id", "score")})
        return pd.concat(out, ignore_index=True) if out else empty

    everywhere = trees.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    dealt = anchors.withColumn("tile", F.pmod(F.xxhash64("anchor_id", F.lit(1)), F.lit(tiles)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    return (
        everywhere.groupBy("block", "tile")
        .cogroup(dealt.groupBy("block", "tile"))
        .applyInPandas(meet, "anchor_id long, high long, vec_id long, score long")
    )


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` highest scores of each key with their ``rank``; ties go to the smaller id."""
    order = W.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    vectors: DataFrame, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100
) -> DataFrame:
    """Hard negatives for the anchors among ``vectors``.

    ``vectors`` needs ``vec_id``, ``label`` (whole numbers), ``vector`` (whole
    numbers as doubles, see :func:`whole_numbers`) and ``anchor`` (boolean). A
    score is the inner product with the anchor and must fit in 64 bits. An
    anchor's positives are its ``positives`` best other rows of the same label.
    Its negatives for a positive are the ``negatives`` best rows of other
    labels that score between ``low_percent`` and ``high_percent`` of the
    positive's score. Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows with a null in a needed column take no part, rows
    with the same id count once, short vectors end in zeros, other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = new_work_folder(spark, "negatives")
    needed = ["vec_id", "label", "vector", "anchor"]
    once = vectors.select(needed).dropna().groupBy("vec_id").agg(F.min(F.struct(*needed[1:])).alias("row"))
    once.select("vec_id", "row.*").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    rows, anchor_rows, width = vectors.agg(
        F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    blocks, tiles = (max(1, math.ceil(n / BLOCK_ROWS)) for n in (rows, anchor_rows))
    _stored_trees(vectors, blocks, width).write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")

    anchors = vectors.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    all_scores = F.array(F.struct(F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high")))
    near = _search(trees, anchors.withColumn("windows", all_scores), blocks, tiles, width, True, positives)
    _first(near, ["anchor_id"], positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).write.parquet(f"{folder}/positives")
    chosen = spark.read.parquet(f"{folder}/positives")

    # The lowest and highest whole scores within the two percentages.
    score = F.col("positive_score").cast("decimal(20,0)")
    low, high = F.ceil(score * low_percent / 100).cast("long"), F.floor(score * high_percent / 100).cast("long")
    bounded = chosen.withColumns({"low": low, "high": high})
    windows = (
        bounded.where("low <= high")
        .groupBy("anchor_id")
        .agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    )
    found = _search(trees, anchors.join(windows, "anchor_id"), blocks, tiles, width, False, negatives)
    best = _first(found, ["anchor_id", "high"], negatives)
    return bounded.join(best, ["anchor_id", "high"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
