"""Hard negatives for embedding training: rows of another label that score close to an anchor's positives.

Anchors meet all rows in tiles of bounded size, dealt evenly whatever the labels are. A tile's
scores are one exact integer matrix product by Strassen's recursion. Each tile keeps only its
best rows for every anchor, and those short lists merge into the best of all rows. Two passes
are made: the first finds the positives, whose scores set the windows of the second.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.session import cut_lineage

TILE_ROWS = 1 << 16
_PIECE_ANCHORS, _PIECE_ROWS, _LEAF = 512, 4096, 16


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by seven half-sized products instead of eight.

    Odd sides are padded with zeros. Sums that pass 64 bits on the way wrap around and
    back, so the result is right whenever it fits itself.
    """
    if min(*a.shape, b.shape[1]) <= _LEAF:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    if (rows | a.shape[1] | columns) & 1:
        odd = a.shape[1] & 1
        a, b = np.pad(a, ((0, rows & 1), (0, odd))), np.pad(b, ((0, odd), (0, columns & 1)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    both, low = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11)
    right, left = multiply(a11, b12 - b22), multiply(a22, b21 - b11)
    high = multiply(a11 + a12, b22)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n] = both + left - high + multiply(a12 - a22, b21 + b22)
    out[:m, n:] = right + high
    out[m:, :n] = low + left
    out[m:, n:] = both - low + right + multiply(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) of rows that are complete, each component x as floor(scale * x)."""
    x = vectors["embedding"]
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    return vectors.where(vectors["vec_id"].isNotNull() & vectors["label"].isNotNull() & x.isNotNull() & finite).select(
        vectors["vec_id"].cast("bigint").alias("vec_id"), vectors["label"].cast("bigint").alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("bigint")).alias("vector"))


def _side(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels, vectors (shorter ones end in zeros) and table rows, by id; of an id's rows the greatest counts."""
    table = table.combine_chunks()
    ids, labels = (table[c].to_numpy() for c in ("vec_id", "label"))
    lists = table["vector"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(ids), int(lengths.max(initial=1))), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
    order = order[np.append(ids[order][1:] != ids[order][:-1], True)]
    return ids[order], labels[order], vectors[order], order


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` greatest scores in falling order; among equal ones the first places."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.argsort(-scores[places], kind="stable")[:count]]


def _in_tiles(anchors: DataFrame, rows: DataFrame, work: Callable, schema: str, tile_rows: int) -> DataFrame:
    """Run `work` on every pair of a part of the anchors and a part of the rows, each of about `tile_rows`.

    `work(anchor_table, sides, scores, at)` gets the anchors' table, both sides as of `_side`, the
    scores of one piece and the piece's first anchor and row, and yields columns of results.
    """
    spark = rows.sparkSession
    row_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // tile_rows + 1)
    anchor_parts = anchors.count() // tile_rows + 1
    names = [f.split()[0] for f in schema.split(", ")]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = _side(left), _side(right)
        width = max(a[2].shape[1], b[2].shape[1])
        x, y = (np.pad(side[2], ((0, 0), (0, width - side[2].shape[1]))) for side in (a, b))
        if float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * width * 100 >= 2.0 ** 63:
            raise OverflowError("embedding components are too large for exact 64-bit scores")
        found = [np.zeros((0, len(names)), np.int64)]
        for i in range(0, len(x) if len(y) else 0, _PIECE_ANCHORS):
            for j in range(0, len(y), _PIECE_ROWS):
                scores = multiply(x[i:i + _PIECE_ANCHORS], np.ascontiguousarray(y[j:j + _PIECE_ROWS].T))
                found += work(left, a, b, scores, i, j)
        return pa.table(list(np.concatenate(found).T), names)

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_parts - 1).cast("bigint"))))

    return dealt(anchors, "_a", anchor_parts, "_b", row_parts).groupBy("_a", "_b").cogroup(
        dealt(rows, "_b", row_parts, "_a", anchor_parts).groupBy("_a", "_b")).applyInArrow(
        lambda left, right: run(left, right), schema)


def _leading(found: DataFrame, keys: list[str], other: str, score: str, count: int) -> DataFrame:
    """The best `count` rows of each key with their rank; tasks drop what can't be among them before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Hard negatives of the anchors among `vectors` (vec_id, label, embedding), searched in all of its rows.

    A score is the inner product of two vectors whose components x became floor(scale * x).
    Anchors are the rows whose vec_id is divisible by `every`. An anchor's positives are the
    first `positives` other rows of its label. For each of them, the first `negatives` rows
    of other labels with a score of `low` to `high` percent of the positive's are returned.
    Higher scores come first, ties by smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows with a null id, label, vector or component, or one that isn't finite,
    take no part. Of rows that share a vec_id the one with the greatest label, then vector,
    counts. A shorter vector is taken as ending in zeros. An empty table gives no rows.
    """
    rows = cut_lineage(whole_vectors(vectors, scale))
    anchors = rows.where(F.col("vec_id") % every == 0)

    def alike(left, a, b, scores, i, j) -> Iterator[np.ndarray]:
        columns = b[1][j:j + scores.shape[1]]
        places = {label: np.flatnonzero(columns == label) for label in np.unique(a[1][i:i + len(scores)])}
        for at, line in enumerate(scores, i):
            same = places[a[1][at]]
            same = same[b[0][j + same] != a[0][at]]
            best = same[_best(line[same], positives)]
            yield np.column_stack([np.full(len(best), a[0][at]), b[0][j + best], line[best]])

    found = _in_tiles(anchors, rows, alike, "anchor_id bigint, positive_id bigint, positive_score bigint", tile_rows)
    chosen = _leading(found, ["anchor_id"], "positive_id", "positive_score", positives)
    lists = chosen.groupBy("anchor_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", "positive_id", "positive_score"))).alias("chosen"))
    judged = cut_lineage(anchors.join(lists, anchors["vec_id"] == lists["anchor_id"]).select(
        "vec_id", "label", "vector", F.col("chosen.positive_id").alias("ids"),
        F.col("chosen.positive_score").alias("limits")))

    def unlike(left, a, b, scores, i, j) -> Iterator[np.ndarray]:
        columns = b[1][j:j + scores.shape[1]]
        for at, line in enumerate(scores, i):
            ids, limits = (np.array(left[c][int(a[3][at])].as_py(), np.int64) for c in ("ids", "limits"))
            least, most = -((-low * limits) // 100), high * limits // 100
            near = np.flatnonzero((line >= least.min()) & (line <= most.max()) & (columns != a[1][at]))
            for one, score, floor, top in zip(ids, limits, least, most):
                fits = near[(line[near] >= floor) & (line[near] <= top)]
                best = fits[_best(line[fits], negatives)]
                yield np.column_stack([np.broadcast_to([a[0][at], one, score], (len(best), 3)), b[0][j + best], line[best]])

    found = _in_tiles(judged, rows, unlike, "anchor_id bigint, positive_id bigint, positive_score bigint, "
                      "negative_id bigint, negative_score bigint", tile_rows)
    return _leading(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
