"""Exact top-k search by integer inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector dimension maps to two terms, one per sign. Candidates are partitioned into shards and queries into tiles,
and each task searches one shard for one tile, emitting only the top k results per query. Vectors in a shard are
ordered by similarity, because a block's upper bound is tight only if its vectors are similar.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from visitcast.core.frames import top_n_per_group
from visitcast.llm.tasks import ship_library, task_count

TOP_K = 20
SCALE = 64
BLOCK_ROWS = 8
SHARD_ROWS = 32_768
TILE_ROWS = 32_768

# Blocks are scored in batches that grow by this factor. Upper bounds are checked before each batch.
_WAVE_GROWTH = 4
_SPLIT_REFINEMENTS = 3
_SCORE_LIMITS = (-(1 << 63), (1 << 63) - 1)


def quantize(
    vectors: DataFrame,
    scale: float = SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``(id, terms)`` with each component x quantized to floor(scale * x), stored as a double.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    scaled_expr = f"transform({vector_column}, x -> double(x) * {float(scale)!r}D)"
    scaled_df = vectors.selectExpr(
        f"bigint({id_column}) AS id", f"{scaled_expr} AS terms"
    )
    valid_df = scaled_df.filter(
        "id IS NOT NULL AND forall(terms, x -> abs(x) < double('inf'))"
    )
    return valid_df.withColumn(
        "terms", expr("transform(terms, x -> IF(rint(x) > x, rint(x) - 1, rint(x)))")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = TOP_K,
    shard_rows: int = SHARD_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product: query_id, rank (1-based), vec_id and score.

    Both inputs must be in the format returned by ``quantize``. Candidates with the query's own id are excluded, and
    ties are broken by ascending id. Shorter vectors are zero-padded. Queries are deduplicated by id, keeping the
    smallest vector; duplicate candidates are ranked separately. Scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    ship_library(spark)
    n_tiles = max(1, math.ceil(queries.count() / tile_rows))
    n_shards = math.ceil(
        max(
            candidates.count() / shard_rows,
            spark.sparkContext.defaultParallelism / n_tiles,
        )
    )
    n_tasks = task_count(spark, n_shards * n_tiles)

    def group_by_cell(df: DataFrame, shard_expr: str, tile_expr: str) -> GroupedData:
        cells = df.selectExpr(
            "id", "terms", f"{shard_expr} AS shard", f"{tile_expr} AS tile"
        )
        cells = cells.selectExpr(
            f"bigint(shard) * {n_tiles} + tile AS cell", "id", "terms"
        )
        cells = cells.selectExpr(f"int(cell % {n_tasks})", "*").toDF(
            "task", "cell", "id", "terms"
        )
        return cells.repartitionById(n_tasks, "task").groupBy("task", "cell")

    hash_expr = "pmod(xxhash64(id), {})".format
    replicate_expr = "explode(sequence(0, {} - 1))".format
    unique_queries = queries.groupBy("id").agg(F.min("terms").alias("terms"))
    cells = group_by_cell(
        unique_queries, replicate_expr(n_shards), hash_expr(n_tiles)
    ).cogroup(group_by_cell(candidates, hash_expr(n_shards), replicate_expr(n_tiles)))
    local_top_k = cells.applyInArrow(
        lambda tile, shard: _search_cell(tile, shard, k),
        "query_id long, vec_id long, score long",
    )
    ranked = top_n_per_group(local_top_k, ["query_id"], "score DESC, vec_id", k)
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")


@dataclass(frozen=True)
class BlockIndex:
    """Block-max index for one shard: a forward index and per-term maxima for each block of similar vectors."""

    ids: np.ndarray  # shape: (block, row)
    is_real: np.ndarray  # shape: (block, row); False for padding in the last block
    forward: np.ndarray  # shape: (block, row, dimension)
    maxima: np.ndarray  # shape: (block, term)

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "BlockIndex":
        """Build an index. Requires at least one vector."""
        slots = np.arange(-(-len(ids) // BLOCK_ROWS) * BLOCK_ROWS).reshape(
            -1, BLOCK_ROWS
        )
        points = (vectors / max(1, np.abs(vectors).max())).astype(np.float32)
        indices = _order_by_similarity(points, np.argsort(ids)).take(slots, mode="clip")
        forward = vectors[indices]
        return cls(
            ids[indices],
            slots < len(ids),
            forward,
            np.hstack((forward.max(axis=1), (-forward).max(axis=1))),
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores in descending score order, and the number of blocks scored."""
        bounds = _to_int64_scores(
            self.maxima @ np.concatenate((np.maximum(query, 0), np.maximum(-query, 0)))
        )
        pending = np.argsort(bounds)[::-1]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size = 2 * k
        n_scored = 0
        kth_score = _SCORE_LIMITS[0]
        # A block whose bound equals the kth score may still contain a tie with a smaller id.
        while len(
            blocks := pending[:batch_size][bounds[pending[:batch_size]] >= kth_score]
        ):
            batch_scores = _to_int64_scores(
                self.forward.take(blocks, axis=0).reshape(-1, len(query)) @ query
            )
            hits = np.flatnonzero(batch_scores >= kth_score)
            block, row = np.divmod(hits, BLOCK_ROWS)
            hit_ids = self.ids[blocks[block], row]
            is_valid = self.is_real[blocks[block], row] & (hit_ids != query_id)
            ids = np.append(ids, hit_ids[is_valid])
            scores = np.append(scores, batch_scores[hits[is_valid]])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            kth_score = scores[-1] if len(top_indices) == k else kth_score
            pending = pending[batch_size:]
            batch_size = batch_size * _WAVE_GROWTH
            n_scored = n_scored + len(blocks)
        return ids, scores, n_scored


def _order_by_similarity(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order row indices by recursive bisection along a high-variance direction, splitting at block boundaries."""
    if len(indices) <= BLOCK_ROWS:
        return indices
    centred = points[indices] - points[indices].mean(axis=0)
    projection = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(_SPLIT_REFINEMENTS):
        projection = centred @ (np.sign(projection) @ centred)
    halves = np.split(
        indices[np.argsort(projection, kind="stable")],
        [math.ceil(len(indices) / 2 / BLOCK_ROWS) * BLOCK_ROWS],
    )
    return np.concatenate([_order_by_similarity(points, half) for half in halves])


def _search_cell(tile: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_ids, results = tile["id"].to_numpy(), []
    if len(tile) and len(shard):
        n_dims = max(
            1,
            *(
                pc.max(pc.list_value_length(table["terms"])).as_py()
                for table in (tile, shard)
            ),
        )
        queries, vectors = _cast_to_exact_dtype(
            _to_matrix(tile["terms"], n_dims), _to_matrix(shard["terms"], n_dims)
        )
        index = BlockIndex.of(shard["id"].to_numpy(), vectors)
        for query_id, query in zip(query_ids, queries):
            ids, scores, _ = index.search(query_id, query, k)
            results.append(np.column_stack((np.full(len(ids), query_id), ids, scores)))
    return pa.table(
        list(np.vstack([np.empty((0, 3), np.int64), *results]).T),
        names=["query_id", "vec_id", "score"],
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), n_dims))
    matrix[np.arange(n_dims) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that represents every partial sum exactly."""
    max_sum = (
        math.prod(max(1, int(np.abs(matrix).max())) for matrix in (queries, vectors))
        * queries.shape[1]
    )
    for dtype, precision_bits in ((np.float32, 24), (np.float64, 53)):
        if max_sum <= 1 << precision_bits:
            return queries.astype(dtype), vectors.astype(dtype)
    to_integers = np.frompyfunc(int, 1, 1)
    return to_integers(queries), to_integers(vectors)


def _to_int64_scores(sums: np.ndarray) -> np.ndarray:
    return (np.clip(sums, *_SCORE_LIMITS) if sums.dtype == object else sums).astype(
        np.int64
    )
