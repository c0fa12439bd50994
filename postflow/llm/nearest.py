"""Approximate nearest neighbours by Euclidean distance, through a low-dimensional projection.

Every vector is projected by one Gaussian matrix to a few dimensions. There, the squared
distance of two vectors divided by their true squared distance follows a chi-square
distribution with as many degrees of freedom as the projection has dimensions. So when the
k-th best neighbour of a query is known to lie within some distance, neighbours that lie far
beyond it in the projection are unlikely to be better. Candidates are verified in the order of
their projected distance until the chi-square test says that one more success is too unlikely.

A kd-tree over the projected vectors cuts the table into leaves of nearby vectors. Its splits
are fitted to a sample; all vectors are put into leaves. Leaves are packed into blocks of a
fixed size, and blocks of queries meet only the blocks that their test can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, gamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import stored

#: Vectors to which the tree's splits are fitted, at most.
SAMPLE = 20_000
#: Vectors in a block; a task holds one block of them and one of queries at a time.
BLOCK = 4096
#: Most leaves of the tree; it bounds the boxes that every task is sent.
MOST_LEAVES = 4096


def chi_square_quantile(p: float, m: int) -> float:
    """The value below which a chi-square variable with ``m`` (even) degrees of freedom lies
    with probability ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        above = exp(-x / 2) * sum((x / 2) ** k / gamma(k + 1) for k in range(m // 2))
        low, high = (x, high) if 1 - above < p else (low, x)
    return high


def fit_tree(points: np.ndarray, leaves: int) -> list[tuple[int, float]]:
    """Splits of a kd-tree as a heap: node k has the children 2k + 1 and 2k + 2. Each node halves
    its points on the dimension in which they spread most."""
    splits, groups = [], [points]
    while len(groups) < leaves:
        below = []
        for group in groups:
            axis = int(np.ptp(group, axis=0).argmax()) if len(group) else 0
            at = float(np.median(group[:, axis])) if len(group) else 0.0
            splits.append((axis, at))
            below += [group[group[:, axis] <= at], group[group[:, axis] > at]]
        groups = below
    return splits


def leaf_of(points: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    """The leaf of each point, counted from 0."""
    node = np.zeros(len(points), np.int64)
    axes, cuts = (np.array(x) for x in zip(*splits)) if splits else (np.empty(0, int), np.empty(0))
    for _ in range((len(splits) + 1).bit_length() - 1):
        node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] > cuts[node])
    return node - len(splits)


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _usable(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows that hold ``width`` finite components, not all zero."""
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    usable = lengths == width
    flat = vectors.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    usable[usable] = np.isfinite(flat).all(axis=1) & (flat != 0).any(axis=1)
    return usable


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` least scores, ties by id."""
    return np.lexsort((ids, scores))[:k]


def nearest(vectors: DataFrame, every: int = 100, k: int = 10, dimensions: int = 16, certainty: float = 0.98, seed: int = 7) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Queries are the rows of ``vectors(vec_id, embedding)`` whose ``vec_id`` is divisible by
    ``every``; candidates are all rows with another ``vec_id``. The score is the Euclidean
    distance of the original vectors in double precision; ties go to the smaller ``vec_id``.
    A candidate is passed over only if, were it better than the k-th best, its projected
    distance would be exceeded with a probability under 1 - ``certainty``.

    Vectors that are null or zero, hold null or non-finite components or differ in length from
    the most common length take no part. Rows that repeat both id and vector count once. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    widths = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return spark.createDataFrame([], empty)
    width = widths.width
    plane = np.random.default_rng(seed).standard_normal((width, dimensions))
    reach = chi_square_quantile(certainty, dimensions) ** 0.5

    def limits(bounds: np.ndarray, points: np.ndarray) -> np.ndarray:
        """The projected distance at which each query's test holds, with room for rounding."""
        return reach * bounds + 1e-9 * (1 + np.abs(points).max(axis=-1))

    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()["embedding"].combine_chunks()
    usable = sample.filter(pa.array(_usable(sample, width))).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    leaves = 1 << min(MOST_LEAVES.bit_length() - 1, max(0, (total // BLOCK).bit_length() - 1))
    splits = fit_tree(usable @ plane, leaves)

    def project(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Usable vectors as bytes with their leaf."""
        for batch in rows:
            batch = batch.filter(pa.array(_usable(batch.column("embedding"), width)))
            data = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            leaf = leaf_of(data @ plane, splits)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(leaf), pa.array([v.tobytes() for v in data], pa.binary())], ["vec_id", "leaf", "vector"])

    placed = stored(vectors.mapInArrow(project, "vec_id long, leaf long, vector binary").distinct(), "nearest")
    # A leaf with many vectors, such as copies of one, is spread over several blocks.
    sizes = {r.leaf: 1 + r["count"] // BLOCK for r in placed.groupBy("leaf").count().collect()}
    if not sizes:
        return spark.createDataFrame([], empty)
    parts = spark.createDataFrame(list(sizes.items()), "leaf long, parts long")
    spread = placed.join(parts, "leaf").select("leaf", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), "vec_id", "vector")

    def packed(rows: pa.Table) -> pa.Table:
        """One block of vectors in a row, with its projected box. Its queries get a first bound on
        their k-th distance from the vectors around them."""
        ids, data = rows.column("vec_id").to_numpy(), _matrix(rows.column("vector"), np.float64, width)
        points = data @ plane
        asked = np.flatnonzero(ids % every == 0)
        bounds = np.full(len(asked), np.inf)
        for n, q in enumerate(asked):
            away = np.sqrt(((data[ids != ids[q]] - data[q]) ** 2).sum(axis=1))
            if len(away) >= k:
                bounds[n] = np.partition(away, k - 1)[k - 1]
        box = np.concatenate([points.min(axis=0), points.max(axis=0)])
        return pa.table(
            {
                "leaf": rows.column("leaf")[:1],
                "part": rows.column("part")[:1],
                "ids": [ids.tobytes()],
                "vectors": [data.tobytes()],
                "box": [box.tolist()],
                "query_ids": [ids[asked].tobytes()],
                "queries": [data[asked].tobytes()],
                "bounds": [bounds.tobytes()],
            }
        )

    blocks = stored(
        spread.groupBy("leaf", "part").applyInArrow(
            packed, "leaf long, part long, ids binary, vectors binary, box array<double>, query_ids binary, queries binary, bounds binary"
        ),
        "nearest",
    )
    boxes = blocks.groupBy("leaf").agg(
        *[F.min(F.col("box")[i]).alias(f"low{i}") for i in range(dimensions)],
        *[F.max(F.col("box")[dimensions + i]).alias(f"high{i}") for i in range(dimensions)],
    ).toPandas().to_numpy()
    leaf_ids, low, high = boxes[:, 0].astype(np.int64), boxes[:, 1 : dimensions + 1], boxes[:, dimensions + 1 :]

    def reachable(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block of queries with the blocks of vectors that some query's test can reach."""
        for batch in rows:
            for row in batch.to_pylist():
                points = np.frombuffer(row["queries"], np.float64).reshape(-1, width) @ plane
                if not len(points):
                    continue
                limit = limits(np.frombuffer(row["bounds"], np.float64), points)
                gap = np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0)
                near = (np.sqrt((gap**2).sum(axis=2)) <= limit[:, None]).any(axis=0)
                targets = [(leaf, part) for leaf in leaf_ids[near].tolist() for part in range(sizes[leaf])]
                n = len(targets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t[i] for t in targets], pa.int64()) for i in (0, 1)] + [pa.array([row[c]] * n, pa.binary()) for c in ("query_ids", "queries", "bounds")],
                    ["leaf", "part", "query_ids", "queries", "bounds"],
                )

    def verified(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of one block for each query, going outwards in the projection."""
        for batch in rows:
            for i in range(len(batch)):
                ids, query_ids = (np.frombuffer(batch.column(c)[i].as_py(), np.int64) for c in ("ids", "query_ids"))
                data, queries = (np.frombuffer(batch.column(c)[i].as_py(), np.float64).reshape(-1, width) for c in ("vectors", "queries"))
                bounds = np.frombuffer(batch.column("bounds")[i].as_py(), np.float64)
                points = data @ plane
                found = []
                for query_id, query, bound in zip(query_ids, queries, bounds):
                    point = query @ plane
                    away = np.sqrt(((points - point) ** 2).sum(axis=1))
                    order = np.argsort(away)
                    order = order[ids[order] != query_id]
                    best, scores, at = np.empty(0, np.int64), np.empty(0), 0
                    while at < len(order) and away[order[at]] <= limits(bound, point):
                        step = order[at : at + 256]
                        at += 256
                        best = np.r_[best, ids[step]]
                        scores = np.r_[scores, np.sqrt(((data[step] - query) ** 2).sum(axis=1))]
                        top = _best(scores, best, k)
                        best, scores = best[top], scores[top]
                        if len(best) == k:
                            bound = min(bound, scores[-1])
                    found.append((np.full(len(best), query_id), best, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    meetings = blocks.select("query_ids", "queries", "bounds").mapInArrow(reachable, "leaf long, part long, query_ids binary, queries binary, bounds binary")
    candidates = meetings.join(blocks.select("leaf", "part", "ids", "vectors"), ["leaf", "part"]).mapInArrow(verified, "query_id long, vec_id long, score double")
    # At most k rows of each block come in, so a query's candidates are few.
    best = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)
    return (
        candidates.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "found"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")
    )
