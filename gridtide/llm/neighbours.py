"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Each hash function is a random projection, stored as a sorted array. A vector collides with a query
when its projection falls in a window centred on the query's projection. Widening the windows
replaces rehashing at a larger radius, and only vectors that reach the collision threshold are
scored exactly (Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest
Neighbor Search", 2015).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.errors import ConfigError
from gridtide.llm.corpus import deduplicate_by_id
from gridtide.llm.joins import explode_buckets, hash_bucket

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LshParams:
    """LSH search parameters. Radii are Euclidean distances between unit vectors.

    The window half-width is ``reach`` times the radius, which grows by at most a factor of
    ``growth`` per iteration. The collision threshold is ``slack`` standard deviations below the
    expected count for a vector at exactly the radius. Higher slack improves recall at the cost of
    more exact comparisons.
    """

    n_projections: int = 128
    reach: float = 1.2
    first_radius: float = 0.1
    growth: float = 1.5
    slack: float = 1.5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.n_projections, self.reach, self.first_radius, self.growth - 1) <= 0:
            raise ConfigError(f"{self} has no projection, or windows that never widen")

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to be scored exactly."""
        prob = math.erf(self.reach / math.sqrt(2))
        n = self.n_projections
        lower_bound = n * prob - self.slack * math.sqrt(n * prob * (1 - prob))
        return min(max(math.floor(lower_bound), 1), n)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    params: LshParams = LshParams(),
    block_rows: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` vectors for each query, ranked by cosine similarity.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact cosine similarity as ``score``; ties go to the smaller id. A query
    never matches its own id, and matches all other vectors if there are at most ``k``. All vectors
    are indexed in blocks of about ``block_rows``, and each block is paired with every query block.
    Blocks are assigned by id hash, so duplicate embeddings do not cause skew.

    Null vectors, zero vectors and vectors with null or non-finite elements are skipped, and only
    vectors of the same dimension are compared. Rows with a null id are dropped and the rest are
    deduplicated by id. Other columns are ignored. Empty input returns no rows.
    """
    vectors, queries = (
        deduplicate_by_id(
            df.select(F.col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
        )
        for df in (vectors, queries)
    )
    n_blocks, n_bands = (
        max(-(-df.count() // block_rows), 1) for df in (vectors, queries)
    )
    bucketed_vectors = vectors.select(
        hash_bucket(n_blocks, "vec_id"), explode_buckets(n_bands), "*"
    )
    bucketed_queries = queries.select(
        explode_buckets(n_blocks), hash_bucket(n_bands, "vec_id"), "*"
    )
    left, right = (
        df.toDF("block", "band", "vec_id", "embedding").groupBy("block", "band")
        for df in (bucketed_vectors, bucketed_queries)
    )

    def search_block(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        vectors_by_dim = _group_by_dimension(vector_block)
        queries_by_dim = _group_by_dimension(query_block)
        results = []
        for dim in vectors_by_dim.keys() & queries_by_dim.keys():
            index = CollisionIndex(*vectors_by_dim[dim], params)
            for query_id, query in zip(*queries_by_dim[dim], strict=True):
                ids, scores = index.search(query, k, query_id)
                results.append((np.full(len(ids), query_id), ids, scores))
        if not results:
            return _NEIGHBOUR_SCHEMA.empty_table()
        return pa.table(
            [np.concatenate(parts) for parts in zip(*results)], schema=_NEIGHBOUR_SCHEMA
        )

    candidates = left.cogroup(right).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


class CollisionIndex:
    """An LSH index that stores the sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, params: LshParams):
        self.n_verified = 0
        self._ids = ids
        self._vectors = vectors
        self._hashing = params
        self._norms = np.sqrt(np.square(vectors).sum(axis=1))
        self._directions = _directions(vectors.shape[1], params)
        projected = self._directions @ (vectors / self._norms[:, None]).T
        order = np.argsort(projected, axis=1)
        # Shift the arrays into disjoint ranges and flatten them so one searchsorted covers all.
        self._extent = math.sqrt(vectors.shape[1]) + 1
        self._bases = 3 * self._extent * np.arange(params.n_projections)
        self._values = (
            np.take_along_axis(projected, order, 1) + self._bases[:, None]
        ).ravel()
        self._rows = order.ravel().astype(np.min_scalar_type(len(ids)))

    def search(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and cosine scores, stopping once all are within the radius."""
        norm = np.sqrt(np.square(query).sum())
        centres = self._directions @ (query / norm)
        threshold = self._hashing.threshold
        collisions = np.zeros(len(self._ids), np.int64)
        is_pending = self._ids != query_id
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        radius = self._hashing.first_radius
        lows = highs = self._positions(centres)
        while k > 0 and is_pending.any():
            half_width = self._hashing.reach * radius
            new_lows, new_highs = self._positions(
                centres - half_width
            ), self._positions(centres + half_width)
            new_hits = [
                self._rows[a:b] for a, b in zip(new_lows + highs, lows + new_highs)
            ]
            collisions += np.bincount(
                np.concatenate(new_hits), minlength=len(collisions)
            )
            lows, highs = new_lows, new_highs

            rows = np.flatnonzero(is_pending & (collisions >= threshold))
            is_pending[rows] = False
            self.n_verified += len(rows)
            # Use row-wise sums instead of a matrix product so duplicate vectors tie exactly.
            cosines = (self._vectors[rows] * query).sum(axis=1) / (
                self._norms[rows] * norm
            )
            ids = np.append(ids, self._ids[rows])
            scores = np.append(scores, cosines)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]

            kth_distance = (
                math.sqrt(max(2 - 2 * scores[-1], 0)) if len(ids) == k else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * self._hashing.growth, kth_distance)
        return ids, scores

    def _positions(self, values: np.ndarray) -> list[int]:
        clipped = np.clip(values, -self._extent, self._extent)
        return np.searchsorted(self._values, clipped + self._bases).tolist()


def _directions(dim: int, params: LshParams) -> np.ndarray:
    """Generate random projection directions in orthogonal sets.

    Orthogonal directions give lower-variance collision counts than independent ones. They are
    scaled so that the standard deviation of a projected difference equals the distance.
    """
    rng = np.random.default_rng(params.seed)
    n = params.n_projections
    samples = (rng.standard_normal((dim, min(dim, n))) for _ in range(-(-n // dim)))
    return np.vstack([np.linalg.qr(sample)[0].T for sample in samples])[:n] * math.sqrt(
        dim
    )


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group valid vectors by dimension, returning the ids and a float64 matrix for each group."""
    dims = pc.list_value_length(table["embedding"])
    groups = {}
    for dim in filter(None, pc.unique(dims).to_pylist()):
        group = table.filter(pc.equal(dims, dim))
        matrix = (
            pc.list_flatten(group["embedding"])
            .to_numpy()
            .astype(float)
            .reshape(-1, dim)
        )
        max_abs = np.abs(matrix).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        if is_valid.any():
            # Scaling by a power of two preserves cosines and prevents overflow when squaring.
            scaled = np.ldexp(
                matrix[is_valid], -np.frexp(max_abs[is_valid])[1][:, None]
            )
            groups[dim] = group["vec_id"].to_numpy()[is_valid], scaled
    return groups
