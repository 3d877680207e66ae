"""Approximate nearest neighbour cosine search over balanced posting lists (Chen et al., 2021).

Each vector is assigned to its nearest centroid's posting list and replicated to lists that are
almost as close. A query traverses the centroid graph and probes the lists within a given ratio of
the nearest centroid's distance. Only the centroids are broadcast; postings and queries are
cogrouped in blocks of bounded size.

Input rows have `vec_id` and `embedding` columns. A row is skipped if its id is null, or if its
vector is null, empty, zero, not of the index's dimension or has a null or non-finite component.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
    l2_normalize,
)
from tallyhouse.llm.tasks import expose_library, stored
from tallyhouse.operators.dedup import top_n_per_group
from tallyhouse.sources.scratch import create_small_df

log = logging.getLogger(__name__)

SAMPLE_SIZE = 65_536
LIST_SIZE = 128
REPLICAS = 4
REPLICA_RATIO = 1.15
TARGET_RECALL = 0.98
TUNING_QUERIES = 256

_SAMPLES_PER_CENTROID = 8
_POSTINGS_PER_BLOCK = 2048
_QUERIES_PER_BLOCK = 512
_PAIRS_PER_STEP = 8192
# Number of lists whose blocks are searched together, with matches merged before the shuffle.
_LISTS_PER_CELL = 4
_POSTINGS_SCHEMA = "list long, is_home boolean, vec_id long, embedding array<double>"
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index with one row in `postings` per (vector, list) pair.

    For each list, `sizes` counts all postings and `homes` counts distinct primary assignments.
    """

    graph: CentroidGraph
    postings: DataFrame
    sizes: np.ndarray
    homes: np.ndarray

    @property
    def dimension(self) -> int:
        return self.graph.centroids.shape[1]

    def lists_for(self, num_vectors: int) -> int:
        """Return a probe count guaranteed to cover `num_vectors` distinct vectors, or all lists."""
        return int(np.searchsorted(np.cumsum(np.sort(self.homes)), num_vectors)) + 1


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
    rows = rows.where(
        isnotnull("vec_id") & (squared_norm > 0) & (squared_norm < float("inf"))
    )
    return rows if dimension is None else rows.where(F.size("embedding") == dimension)


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pa.table(rows)["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1)
    )


def _sample(rows: DataFrame, count: int, size: int) -> pa.Table:
    """Deterministically sample up to `size` of the `count` rows by hashing their ids."""
    sample_key = pmod(xxhash64("vec_id"), lit(max(count, 1)))
    return (
        rows.where(sample_key < 2 * size + 64)
        .orderBy(sample_key, *rows.columns)
        .limit(size)
        .toArrow()
    )


def build_index(
    vectors: DataFrame,
    list_size: int = LIST_SIZE,
    replicas: int = REPLICAS,
    replica_ratio: float = REPLICA_RATIO,
    sample_size: int = SAMPLE_SIZE,
) -> VectorIndex:
    """Index all valid vectors of the most common dimension. Other columns are ignored.

    Centroids are fitted on at most `sample_size` vectors. There is one centroid per `list_size`
    input vectors, capped at an eighth of the sample size; beyond that cap, lists grow. Each vector
    is assigned to up to `replicas` lists within `replica_ratio` times its distance to the nearest
    centroid.
    """
    spark = vectors.sparkSession
    expose_library(spark)
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    dimension, count = dimension_counts.orderBy(desc("count"), "dimension").first() or (
        1,
        0,
    )
    rows = _filter_valid_vectors(vectors, dimension)
    sample = _sample(rows, count, sample_size)
    num_lists = min(count // list_size, len(sample) // _SAMPLES_PER_CENTROID) + 1
    points = l2_normalize(
        _to_matrix(sample) if len(sample) else np.ones((1, dimension))
    )
    centroids = spark.sparkContext.broadcast(fit_balanced_centroids(points, num_lists))

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids, distances = find_nearest_centroids(
                l2_normalize(_to_matrix(batch)), centroids.value, replicas
            )
            row_indices, ranks = np.nonzero(
                distances <= replica_ratio * distances[:, :1]
            )
            columns = [
                list_ids[row_indices, ranks],
                ranks == 0,
                *batch.take(row_indices).columns,
            ]
            yield pa.record_batch(columns, ["list", "is_home", *batch.schema.names])

    postings = stored(rows.mapInArrow(assign_to_lists, _POSTINGS_SCHEMA))
    counts = np.zeros((2, len(centroids.value)), np.int64)
    primary_count = count_distinct(when(col("is_home"), col("vec_id")))
    for list_id, *sizes in (
        postings.groupBy("list").agg(F.count("*"), primary_count).collect()
    ):
        counts[:, list_id] = sizes
    return VectorIndex(CentroidGraph(centroids.value), postings, *counts)


def _find_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest candidates for each query, excluding the query's own id.

    Candidates are shortlisted by matrix multiplication, then rescored pair by pair so that scores
    are bitwise identical across blocks and equal vectors tie.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    if not (len(queries) and len(candidates)):
        return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)})
    left = _to_matrix(queries)
    right = _to_matrix(candidates)
    non_self_mask = query_ids[:, None] != ids
    approx_scores = np.where(
        non_self_mask, l2_normalize(left) @ l2_normalize(right).T, -np.inf
    )
    shortlist_size = min(k + len(ids) - len(np.unique(ids)), len(ids))
    threshold = (
        np.partition(approx_scores, -shortlist_size, axis=1)[:, [-shortlist_size]]
        - 1e-9
    )
    query_idx, match_idx = np.nonzero((approx_scores >= threshold) & non_self_mask)

    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        scores[chunk] = (left[query_idx[chunk]] * right[match_idx[chunk]]).sum(axis=1)
    scores /= (
        np.linalg.norm(left, axis=1)[query_idx]
        * np.linalg.norm(right, axis=1)[match_idx]
    )
    pairs = pa.table(
        {"query_id": query_ids[query_idx], "vec_id": ids[match_idx], "score": scores}
    )
    return _select_top_k_pairs(pairs, k)


def _find_top_k_in_lists(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest candidates across the lists it probes within one cell."""
    per_list = [
        _find_top_k(
            *(
                table.filter(pc.field("list") == list_id)
                for table in (queries, candidates)
            ),
            k,
        )
        for list_id in queries["list"].unique()
    ]
    return _select_top_k_pairs(
        pa.concat_tables(per_list or [_find_top_k(queries, candidates, k)]), k
    )


def _select_top_k_pairs(pairs: pa.Table, k: int) -> pa.Table:
    ranked = pairs.to_pandas().sort_values(["score", "vec_id"], ascending=[False, True])
    top_k = ranked.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
    return pairs.take(top_k.index.to_numpy())


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_n_per_group(
        deduplicated, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def tune_pruning_ratio(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_size: int = TUNING_QUERIES,
) -> float:
    """Increase the pruning ratio until `search` reaches `target_recall`, and return that ratio.

    Recall is measured on up to `sample_size` queries against a brute-force search of all vectors.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("Recall lies between 0 and 1.")
    queries = _filter_valid_vectors(queries, index.dimension)
    sample = _sample(queries, queries.count(), sample_size)
    sample = sample.take(np.unique(sample["vec_id"].to_numpy(), return_index=True)[1])

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pa.table(batch).to_batches(_POSTINGS_PER_BLOCK):
                yield from _find_top_k(sample, pa.table(block), k).to_batches()

    ground_truth = _rank_matches(
        index.postings.where("is_home").mapInArrow(search_brute_force, _MATCHES_SCHEMA),
        k,
    )
    neighbour_postings = index.postings.join(broadcast(ground_truth), "vec_id")
    neighbour_lists = (
        neighbour_postings.groupBy("query_id", "vec_id")
        .agg(collect_set("list"))
        .collect()
    )
    if not neighbour_lists:
        return 1.0

    points = dict(zip(sample["vec_id"].to_pylist(), l2_normalize(_to_matrix(sample))))
    ratio, min_probes = 1.0, index.lists_for(k + 1)
    while True:
        probed = {
            query_id: index.graph.search(point, ratio, min_probes)
            for query_id, point in points.items()
        }
        recall = np.mean(
            [
                not set(list_ids).isdisjoint(probed[query_id])
                for query_id, _, list_ids in neighbour_lists
            ]
        )
        if recall >= target_recall:
            log.info(
                "Pruning ratio %.2f: recall %.3f on %d queries",
                ratio,
                recall,
                len(points),
            )
            return ratio
        ratio += 0.02 + (ratio - 1) / 10


def search(index: VectorIndex, queries: DataFrame, k: int, ratio: float) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    The score is the double-precision cosine similarity of the original vectors, with ties broken
    by lowest id. Self-matches are excluded. Each query probes every list within `ratio`, and enough
    lists to find `k` vectors (all lists if the index has fewer vectors). Rows sharing an id are
    treated as one vector and use their highest score. An empty index or query set returns no rows.

    Lists are never truncated: large or frequently probed lists are split into multiple blocks.
    """
    spark = queries.sparkSession
    graph = spark.sparkContext.broadcast(index.graph)
    min_probes = index.lists_for(k + 1)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids = [
                graph.value.search(point, ratio, min_probes)
                for point in l2_normalize(_to_matrix(batch))
            ]
            yield batch.append_column("lists", pa.array(list_ids, pa.list_(pa.int64())))

    valid_queries = _filter_valid_vectors(queries, index.dimension)
    routes = stored(
        valid_queries.mapInArrow(
            route_queries, f"{valid_queries.schema.toDDL()}, lists array<long>"
        )
    )
    probes = routes.select(explode("lists").alias("list"), "vec_id", "embedding")
    # This collects at most one row per centroid.
    block_counts = [
        (
            list_id,
            count // _QUERIES_PER_BLOCK + 1,
            index.sizes[list_id] // _POSTINGS_PER_BLOCK + 1,
        )
        for list_id, count in probes.groupBy("list").count().collect()
    ]
    block_grid = broadcast(
        create_small_df(
            spark, block_counts, "list long, query_block long, list_block long"
        )
    )

    def group_into_blocks(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> GroupedData:
        """Hash rows into their list's `salt_col` blocks and copy to every `replica_col` block."""
        salt = pmod(xxhash64("vec_id"), salt_col).alias(salt_col)
        replicas = explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col)
        salted = rows.join(block_grid, "list").select(
            "list", salt, replicas, "vec_id", "embedding"
        )
        cell = floor(col("list") / _LISTS_PER_CELL)
        return salted.withColumn("cell", cell).groupBy(
            "cell", "query_block", "list_block"
        )

    query_blocks = group_into_blocks(probes, "query_block", "list_block")
    cogrouped = query_blocks.cogroup(
        group_into_blocks(index.postings, "list_block", "query_block")
    )
    return _rank_matches(
        cogrouped.applyInArrow(
            lambda a, b: _find_top_k_in_lists(a, b, k), _MATCHES_SCHEMA
        ),
        k,
    )
