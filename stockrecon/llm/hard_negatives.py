"""Hard negatives for contrastive training, by exact search in a tree of vectors.

Every node of the tree has a few split points, and each vector belongs to the nearest of them.
For every child the node keeps the range of distances from each split point to the child's
vectors. A query that looks for scores within a window needs vectors within a ring around it; a
child is left out if by one of these ranges it has no vector in the ring. What remains is
compared exactly, so nothing is lost.

Spark holds the top node: its children are spread over tasks in blocks of bounded size, and each
task builds the nodes below for its block. A query visits its own child first. The scores found
there narrow its window before it visits the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.llm.staging import staged

FANOUT = 16
LEAF_ROWS = 512
BLOCK_ROWS = 1 << 15
BLOCK_ANCHORS = 1 << 12

_NO_ID = np.iinfo(np.int64).max
# The largest score: the greatest long that is also a double. No score is as low as _NO_SCORE.
_MOST = (1 << 63) - 1024
_NO_SCORE = -_MOST - 1
_QUERY = ["anchor_id", "positive_id"]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _squares(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return (vectors * vectors).sum(axis=1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = _squares(a)[:, None] + _squares(b) - 2 * (a.astype(np.float64) @ b.T.astype(np.float64))
    return np.sqrt(np.maximum(squares, 0))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``, at most ``_MOST`` either way."""
    rough = a.astype(np.float64) @ b.T.astype(np.float64)
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (a, b)]
    if a.shape[1] * largest[0] * largest[1] < 1 << 53:
        return rough.astype(np.int64)
    # Whole numbers wrap around on the way, but a sum that fits comes out right.
    fits = np.abs(rough) < _MOST
    return np.where(fits, np.clip(a @ b.T, -_MOST, _MOST), np.where(rough > 0, _MOST, -_MOST))


def _bounds(column: pa.ChunkedArray) -> np.ndarray:
    """Whole scores; infinite ones become the largest or smallest."""
    values = column.to_numpy()
    return values.copy() if values.dtype == np.int64 else np.clip(values, -_MOST, _MOST).astype(np.int64)


@dataclass
class _Child:
    """Distances from all split points of the node, and squared lengths, of a child's vectors."""

    near: np.ndarray
    far: np.ndarray
    shortest: float
    longest: float

    def reached(self, distances: np.ndarray, squares: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which queries can have a vector of this child with a score from ``low`` to ``high``.

        ``distances`` are those from the queries to the split points, ``squares`` the queries'
        squared lengths. Some slack covers rounding, which grows with the vectors' lengths.
        """
        low = np.where(low <= -_MOST, -np.inf, low.astype(np.float64))
        high = np.where(high >= _MOST, np.inf, high.astype(np.float64))
        outer = (squares + self.longest) * (1 + 1e-12) - 2 * low
        inner = np.sqrt(np.maximum(squares + self.shortest - 2 * high, 0))[:, None]
        possible = (low <= high) & (outer >= 0)
        outer = np.sqrt(np.maximum(outer, 0))[:, None]
        slack = 1e-6 * (1 + distances + np.sqrt(squares + self.longest)[:, None])
        ring = (self.near <= distances + outer + slack) & (
            self.far >= np.maximum(distances - outer, inner - distances) - slack
        )
        return possible & ring.all(axis=1)


class _Search:
    """The best vectors found so far for some queries, in one block."""

    def __init__(self, queries: pa.Table, rows: pa.Table, width: int, wanted: int, same_label: bool):
        self.vectors = _matrix(queries["vector"], width)
        self.squares = _squares(self.vectors)
        self.anchors = queries["anchor_id"].to_numpy()
        self.labels = queries["label"].to_numpy()
        self.low, self.high = _bounds(queries["low"]), _bounds(queries["high"])
        self.wanted, self.same_label = wanted, same_label
        self.scores = np.full((len(self.anchors), wanted), _NO_SCORE)
        self.ids = np.full((len(self.anchors), wanted), _NO_ID)
        order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
        self.row_ids, self.row_labels = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.rows = _matrix(rows["vector"], width)[order]
        self._node(np.arange(len(order)), np.arange(len(self.anchors)))

    def _node(self, rows: np.ndarray, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if len(rows) <= LEAF_ROWS:
            self._leaf(rows, queries)
            return
        vectors = self.rows[rows]
        splits = np.unique(vectors[:: len(rows) // FANOUT][:FANOUT], axis=0)
        distances = _distances(vectors, splits)
        nearest = distances.argmin(axis=1)
        if (nearest == nearest[0]).all():
            for first in range(0, len(rows), LEAF_ROWS):
                self._leaf(rows[first : first + LEAF_ROWS], queries)
            return
        lengths = _squares(vectors)
        from_queries = _distances(self.vectors[queries], splits)
        for child in np.argsort(from_queries.mean(axis=0)):
            own = nearest == child
            if own.any():
                node = _Child(distances[own].min(axis=0), distances[own].max(axis=0), lengths[own].min(), lengths[own].max())
                reached = node.reached(from_queries, self.squares[queries], self.low[queries], self.high[queries])
                self._node(rows[own], queries[reached])

    def _leaf(self, rows: np.ndarray, queries: np.ndarray) -> None:
        for first in range(0, len(queries), 1024):
            self._compare(rows, queries[first : first + 1024])

    def _compare(self, rows: np.ndarray, queries: np.ndarray) -> None:
        scores = _products(self.vectors[queries], self.rows[rows])
        same = self.labels[queries][:, None] == self.row_labels[rows]
        fits = (same == self.same_label) & (self.anchors[queries][:, None] != self.row_ids[rows])
        fits &= (scores >= self.low[queries][:, None]) & (scores <= self.high[queries][:, None])
        some = fits.any(axis=1)
        queries, scores = queries[some], np.where(fits[some], scores[some], _NO_SCORE)
        # Rows come in order of their ids, so a stable sort puts the smaller id first on a tie.
        best = np.argsort(-scores, axis=1, kind="stable")[:, : self.wanted]
        found = np.take_along_axis(scores, best, axis=1)
        ids = np.where(found > _NO_SCORE, self.row_ids[rows][best], _NO_ID)
        scores = np.concatenate([self.scores[queries], found], axis=1)
        ids = np.concatenate([self.ids[queries], ids], axis=1)
        order = np.lexsort((ids, -scores))[:, : self.wanted]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.ids[queries] = np.take_along_axis(ids, order, axis=1)
        self.low[queries] = np.maximum(self.low[queries], self.scores[queries, -1])


class _Tree:
    """The top node: split points and, for every child, its ranges and number of blocks."""

    def __init__(self, vectors: DataFrame):
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FANOUT).select("vector").toPandas()
        self.width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
        points = np.zeros((len(sample), self.width), dtype=np.int64)
        for k, vector in enumerate(sample["vector"]):
            points[k, : len(vector)] = vector
        points = self.points = np.unique(points, axis=0)
        width = self.width

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = _distances(_matrix(batch.column("vector"), width), points).argmin(axis=1)
                yield batch.append_column("cell", pa.array(cells, pa.int32()))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, cells = _matrix(batch.column("vector"), width), batch.column("cell").to_numpy()
                distances, squares = _distances(rows, points), _squares(rows)
                found = [
                    {"cell": int(c), "near": distances[cells == c].min(axis=0), "far": distances[cells == c].max(axis=0),
                     "shortest": squares[cells == c].min(), "longest": squares[cells == c].max(), "size": int((cells == c).sum())}
                    for c in np.unique(cells)
                ]
                yield pa.RecordBatch.from_pylist(found, _RANGES)

        schema = "vec_id long, label long, vector array<long>, is_anchor boolean, cell int"
        self.rows = staged(vectors.mapInArrow(assign, schema), "vectors")
        # A child's ranges over all batches; the result has one row for each of the few children.
        least = [F.min(F.col("near")[k]).alias(f"near{k}") for k in range(len(points))]
        most = [F.max(F.col("far")[k]).alias(f"far{k}") for k in range(len(points))]
        ranges = (
            self.rows.mapInArrow(measure, "cell int, near array<double>, far array<double>, shortest double, longest double, size long")
            .groupBy("cell")
            .agg(*least, *most, F.min("shortest").alias("shortest"), F.max("longest").alias("longest"), F.sum("size").alias("size"))
            .collect()
        )
        self.children = {
            row["cell"]: _Child(
                np.array([row[f"near{k}"] for k in range(len(points))]),
                np.array([row[f"far{k}"] for k in range(len(points))]),
                row["shortest"],
                row["longest"],
            )
            for row in ranges
        }
        sizes = {row["cell"]: -(-row["size"] // BLOCK_ROWS) for row in ranges}
        counts = [F.lit(sizes.get(k, 1)) for k in range(max(len(points), 1))]
        self.blocks = F.element_at(F.array(*counts), F.col("cell") + 1)

    def elsewhere(self, queries: DataFrame) -> DataFrame:
        """The queries once for each child, other than their own, that can hold what they seek."""
        points, children, width = self.points, self.children, self.width

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors, home = _matrix(batch.column("vector"), width), batch.column("cell").to_numpy()
                distances, squares = _distances(vectors, points), _squares(vectors)
                low, high = batch.column("low").to_numpy(), batch.column("high").to_numpy()
                for cell, child in children.items():
                    go = child.reached(distances, squares, low, high) & (home != cell)
                    part = batch.filter(pa.array(go))
                    at = batch.schema.get_field_index("cell")
                    yield part.set_column(at, "cell", pa.array(np.full(part.num_rows, cell), pa.int32()))

        return queries.mapInArrow(route, queries.schema)

    def visit(self, queries: DataFrame, anchors: int, wanted: int, same_label: bool) -> DataFrame:
        """The best rows of each query in every block of the child that it is sent to."""
        groups, width = -(-anchors // BLOCK_ANCHORS), self.width
        keys = ["cell", "block", "part"]
        sent = queries.withColumn("block", F.explode(F.sequence(F.lit(0), self.blocks - 1))).withColumn(
            "part", F.pmod(F.xxhash64("anchor_id"), F.lit(max(groups, 1))).cast("int")
        )
        # Spark deals keys of both sides to the same task only if their types are equal too.
        held = self.rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), self.blocks).cast("int")).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1)))
        )

        def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
            if not asked.num_rows or not rows.num_rows:
                return _FOUND.empty_table()
            done = _Search(asked, rows, width, wanted, same_label)
            query, place = np.nonzero(done.ids != _NO_ID)
            return pa.table(
                [
                    asked["anchor_id"].take(pa.array(query)),
                    asked["positive_id"].take(pa.array(query)),
                    pa.array(done.ids[query, place]),
                    pa.array(done.scores[query, place]),
                ],
                schema=_FOUND,
            )

        return sent.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
            search, "anchor_id long, positive_id long, found_id long, score long"
        )

    def best(self, queries: DataFrame, anchors: int, wanted: int, same_label: bool) -> DataFrame:
        """The ``wanted`` rows with the highest scores for each query, numbered by ``rank``."""
        order = Window.partitionBy(*_QUERY).orderBy(F.desc("score"), "found_id")

        def ranked(found: DataFrame) -> DataFrame:
            return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

        home = staged(ranked(self.visit(queries, anchors, wanted, same_label)), "found-at-home")
        last = home.where(F.col("rank") == wanted).select(*[F.col(c).alias(f"of_{c}") for c in _QUERY], "score")
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in _QUERY]
        narrowed = queries.join(last, same, "left").withColumn(
            "low", F.greatest("low", F.coalesce("score", "low"))
        )
        others = self.visit(self.elsewhere(narrowed.select(*queries.columns)), anchors, wanted, same_label)
        return staged(ranked(home.drop("rank").union(others)), "found")


_RANGES = pa.schema(
    [("cell", pa.int32()), ("near", pa.list_(pa.float64())), ("far", pa.list_(pa.float64())),
     ("shortest", pa.float64()), ("longest", pa.float64()), ("size", pa.int64())]
)
_FOUND = pa.schema(
    [("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("found_id", pa.int64()), ("score", pa.int64())]
)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, rows of another label that
    are nearly as near.

    Reads ``vec_id``, ``label`` and ``embedding``; ``anchors`` tells which rows are anchors. Each
    component becomes a whole number of ``1 / scale``, rounded down, and rows are scored by their
    inner product with the anchor. The best ``positives`` rows of the anchor's label are its
    positives. A negative has ``lowest`` to ``highest`` percent of the positive's score; the best
    ``negatives`` of them are returned, numbered by ``rank``. The smaller vec_id goes first on a
    tie. A positive with a negative score has no negatives.

    Rows without a vec_id, label or vector, or with a component that is null or not finite, take no
    part. Rows that repeat a vec_id count once, as the smallest of them by label and vector. Of
    vectors with unequal lengths the shorter ones are filled up with zeros. Scores are exact while
    they stay 1024 below 2**63; larger ones count as that.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = (
        vectors.where("vec_id is not null and label is not null and embedding is not null")
        .where(usable)
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), anchors.alias("is_anchor")).alias("row"),
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )
    tree = _Tree(staged(rows, "whole-vectors"))
    chosen = tree.rows.where("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), F.lit(None).cast("long").alias("positive_id"), "label", "vector", "cell",
        F.lit(-_MOST).alias("low"), F.lit(_MOST).alias("high"),
    )
    count = chosen.count()
    near = tree.best(chosen, count, positives, same_label=True).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # Whole scores within the window: at least the lower bound rounded up, at most the upper one
    # rounded down. Hundreds are taken apart, so that large scores neither overflow nor lose digits.
    hundreds, rest = F.expr("positive_score div 100"), F.col("positive_score") % 100
    low = hundreds * lowest - F.floor(-rest * lowest / 100)
    high = hundreds * highest + F.floor(rest * highest / 100)
    windows = (
        chosen.drop("positive_id", "low", "high")
        .join(near.where(low <= high), "anchor_id")
        .select("anchor_id", "positive_id", "label", "vector", "cell",
                low.alias("low"), high.alias("high"))
    )
    return (
        tree.best(staged(windows, "score-windows"), count, negatives, same_label=False)
        .join(near, _QUERY)
        .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
