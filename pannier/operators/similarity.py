"""Nearest neighbours by cosine similarity of learned features. All-zero vectors are excluded from the search."""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    posexplode,
    sort_array,
)

from pannier.functions.arrays import (
    top_k_indices,
    iter_slices,
    to_list_array,
    to_matrix,
)
from pannier.functions.draws import random_fraction
from pannier.functions.halving import Halvings
from pannier.functions.vectors import is_nonzero, l2_normalize
from pannier.operators.catalogue import Catalogue
from pannier.operators.scoring import explode_ranked_products, top_baskets, top_products
from pannier.session import checkpoint, create_local_df, get_parallelism
from pannier.settings import SEED

log = logging.getLogger(__name__)

NEIGHBOURHOOD = 8192
MAX_ORDERINGS = 64
_FIRST_ORDERINGS = 2
# Spread small inputs over several tasks too, as long as each partition has enough candidates.
_FEW_PARTS, _SMALLEST_PART = 8, 64
_PARTS_PER_TASK = 32
_PROBES = 200
# Size of the sample used to fit the trees: vectors per partition, and a cap on the total number of elements.
_SAMPLED_PER_PART = 64
_MOST_SAMPLED_NUMBERS = 2**22
_LARGEST_NUDGE = 1e-9
# Each row of similarities is max-pooled by this factor before top-N selection.
_FOLDS = 16
_COSINES_PER_STRIPE = 2**18
_FOUND_SCHEMA = (
    "basket_key string, nearest array<struct<negated:double,neighbor_key:string>>"
)


def find_nearest_products(products: DataFrame, top_n: int) -> DataFrame:
    """Return the exact `top_n` nearest neighbours of each product, excluding the product itself."""
    normalized = products.filter(is_nonzero("features")).select(
        "product_id",
        "product",
        l2_normalize("features").alias("features"),
        lit(0.0).alias("bias"),
    )
    queries = normalized.select("product", "features", array("product").alias("itself"))
    ranked = explode_ranked_products(
        top_products(queries, Catalogue.of(normalized), top_n, exclude="itself")
    )
    return ranked.selectExpr(
        "product as product_name",
        "rank",
        "product_name as neighbor_name",
        "score as similarity",
    )


def find_nearest_baskets(
    baskets: DataFrame,
    top_n: int,
    *,
    recall: float = 0.9,
    neighbourhood: int = NEIGHBOURHOOD,
    seed: int = SEED,
) -> DataFrame:
    """Return the approximate `top_n` nearest neighbours of each basket, with their exact cosine similarities.

    Each random hyperplane tree (an *ordering*) recursively bisects the baskets into partitions of about
    `neighbourhood` rows or fewer, which are searched exhaustively. Groups of identical vectors are split too.
    The trees are fitted on a sample of at most 32 MiB, then applied to every basket.
    Trees are added until a sample of baskets with known exact neighbours reaches the target `recall`.
    Raises `RuntimeError` if `MAX_ORDERINGS` trees are not enough.
    """
    normalized = baskets.filter(is_nonzero("features")).select(
        "basket_key", l2_normalize("features").alias("features")
    )
    points = checkpoint(
        normalized.withColumn(
            "nudge", random_fraction(seed, "nudge", "basket_key") * _LARGEST_NUDGE
        )
    )
    n_points = points.count()
    if n_points < 2:
        return _explode_neighbours(
            create_local_df(points.sparkSession, [], _FOUND_SCHEMA)
        )
    part_size = max(
        min(neighbourhood, max(n_points / _FEW_PARTS, _SMALLEST_PART)), 4 * top_n + 4
    )
    depth = max(math.ceil(math.log2(n_points / part_size)), 0)

    sample = _sample_points(
        points, n_points, max(_SAMPLED_PER_PART * 2**depth, 2 * _PROBES), seed
    )
    depth = min(depth, max(sample.num_rows // 8, 1).bit_length() - 1)
    queries = points.sparkSession.createDataFrame(sample[:_PROBES], points.schema)
    thresholds = checkpoint(_compute_exact_thresholds(points, queries, top_n))

    def search_trees(tree_ids: range) -> DataFrame:
        trees = {
            n: Halvings.fit(
                *_to_numpy_arrays(sample), depth, np.random.default_rng([seed, n])
            )
            for n in tree_ids
        }
        assigned = points.mapInArrow(
            partial(_place, trees=trees), f"{points.schema.toDDL()}, part int"
        )
        return _search_partitions(
            assigned,
            len(trees) * 2**depth,
            partial(_search_partition, top_n=top_n, size=part_size, seed=seed),
        )

    def estimate_recall(neighbours: DataFrame) -> float:
        query_results = _explode_neighbours(
            neighbours.join(broadcast(thresholds), "basket_key"), "bar"
        )
        return query_results.agg(expr("avg(int(similarity >= bar - 1e-9))")).first()[0]

    def has_missing_neighbours(neighbours: DataFrame) -> bool:
        return (
            neighbours.filter(F.size("nearest") < min(top_n, n_points - 1)).count() > 0
        )

    n_trees = _FIRST_ORDERINGS
    neighbours = checkpoint(_merge_neighbours(search_trees(range(n_trees)), top_n))
    while (
        current_recall := estimate_recall(neighbours)
    ) < recall or has_missing_neighbours(neighbours):
        if n_trees >= MAX_ORDERINGS:
            raise RuntimeError(
                f"{n_trees} orderings reach a recall of only {current_recall:.3f}; widen the neighbourhood"
            )
        # Each tree finds a slightly smaller fraction of the remaining neighbours than the previous one.
        n_required = (
            1.1
            * n_trees
            * math.log(max(1 - recall, 1e-3))
            / math.log(np.clip(1 - current_recall, 1e-3, 0.99))
        )
        new_tree_ids = range(
            n_trees, min(max(math.ceil(n_required), n_trees + 1), MAX_ORDERINGS)
        )
        neighbours, n_trees = (
            checkpoint(
                _merge_neighbours(neighbours.union(search_trees(new_tree_ids)), top_n)
            ),
            new_tree_ids.stop,
        )
    log.info(
        "%d orderings reach a recall of %.3f; the aim is %.3f",
        n_trees,
        current_recall,
        recall,
    )
    return _explode_neighbours(neighbours)


def _sample_points(
    points: DataFrame, n_points: int, sample_size: int, seed: int
) -> pa.Table:
    """Collect about `sample_size` points in random order, subject to the cap on total vector elements."""
    sample_size = min(
        sample_size, _MOST_SAMPLED_NUMBERS // len(points.first().features)
    )
    with_random_key = points.withColumn(
        "draw", random_fraction(seed, "sample", "basket_key")
    )
    sample = with_random_key.filter(col("draw") < sample_size / n_points).toArrow()
    return sample.sort_by(
        [("draw", "ascending"), ("basket_key", "ascending")]
    ).drop_columns("draw")


def _compute_exact_thresholds(
    points: DataFrame, queries: DataFrame, top_n: int
) -> DataFrame:
    """Return the lowest similarity among each query's exact `top_n` neighbours, in one scan of all points."""
    as_products = queries.select(
        col("basket_key").alias("product"), "features", lit(0.0).alias("bias")
    )
    exact = top_baskets(
        points.withColumn("products", array("basket_key")),
        Catalogue.of(as_products),
        top_n,
    )
    return exact.groupBy(col("product_name").alias("basket_key")).agg(
        F.min("score").alias("bar")
    )


def _search_partitions(
    points: DataFrame, n_partitions: int, search: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Find each point's `nearest` neighbours within its `part`. Similarities are negated so the highest sorts first."""
    n_tasks = min(
        n_partitions,
        max(get_parallelism(points.sparkSession), n_partitions // _PARTS_PER_TASK),
    )
    partitions = points.repartitionById(n_tasks, "part").groupBy("part")
    return partitions.applyInArrow(lambda part: search(part), _FOUND_SCHEMA)


def _merge_neighbours(neighbours: DataFrame, top_n: int) -> DataFrame:
    distinct = array_distinct(flatten(collect_list("nearest")))
    return neighbours.groupBy("basket_key").agg(
        F.slice(sort_array(distinct), 1, top_n).alias("nearest")
    )


def _explode_neighbours(neighbours: DataFrame, *kept: str) -> DataFrame:
    entries = neighbours.select(
        "basket_key", *kept, posexplode("nearest").alias("place", "entry")
    )
    output_exprs = [
        "place + 1 as rank",
        "entry.neighbor_key",
        "-entry.negated as similarity",
    ]
    return entries.selectExpr("basket_key", *output_exprs, *kept)


def _to_numpy_arrays(
    points: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return (
        to_matrix(points["features"], len(points["features"][0])),
        points["nudge"].to_numpy(),
    )


def _place(
    batches: Iterator[pa.RecordBatch], trees: dict[int, Halvings]
) -> Iterator[pa.RecordBatch]:
    """Yield each point once per tree, with a partition id (`part`) that is unique across trees."""
    for batch in filter(len, batches):
        vectors, jitter = _to_numpy_arrays(batch)
        for tree_id, tree in trees.items():
            partition_ids = tree_id * 2 ** len(tree.levels) + tree.cells(
                vectors, jitter
            )
            yield batch.append_column("part", pa.array(partition_ids, pa.int32()))


def _search_partition(part: pa.Table, top_n: int, size: float, seed: int) -> pa.Table:
    """Search one partition, first splitting it further if sampling error left it much larger than `size`."""
    part = part.sort_by("basket_key")
    if part.num_rows < 2 * size:
        return _search_exhaustively(part, top_n)
    depth = int(math.log2(part.num_rows / size))
    rng = np.random.default_rng([seed, part["part"][0].as_py(), 1])
    vectors, jitter = _to_numpy_arrays(part)
    leaf_ids = Halvings.fit(vectors, jitter, depth, rng).cells(vectors, jitter)
    return pa.concat_tables(
        _search_exhaustively(part.filter(leaf_ids == leaf), top_n)
        for leaf in np.unique(leaf_ids)
    )


def _top_n_per_row(
    similarities: np.ndarray, top_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (rows, columns) of each row's `top_n` similarities. Row length must be a multiple of `_FOLDS`."""
    grouped = similarities.reshape(len(similarities), _FOLDS, -1)
    n_groups = grouped.shape[2]
    if n_groups <= 2 * top_n:
        return top_k_indices(similarities, top_n)
    # The top N similarities must lie in the N groups with the highest maxima.
    rows, groups = top_k_indices(grouped.max(axis=1), top_n)
    rows, positions = top_k_indices(
        grouped[rows, :, groups].reshape(len(similarities), top_n * _FOLDS), top_n
    )
    return (
        rows,
        positions % _FOLDS * n_groups + groups[rows * top_n + positions // _FOLDS],
    )


def _search_exhaustively(part: pa.Table, top_n: int) -> pa.Table:
    vectors, _ = _to_numpy_arrays(part)
    candidates = np.ascontiguousarray(
        np.pad(vectors, [(0, -len(vectors) % _FOLDS), (0, 0)]).T
    )
    top_indices = []
    for row_slice in iter_slices(
        len(vectors), max(_COSINES_PER_STRIPE // len(vectors), 64)
    ):
        similarities = vectors[row_slice] @ candidates
        similarities[:, len(vectors) :] = -np.inf
        np.fill_diagonal(similarities[:, row_slice], -np.inf)
        rows, columns = _top_n_per_row(similarities, top_n)
        top_indices.append((rows + row_slice.start, columns))
    rows, columns = np.hstack(top_indices)

    # Recompute each pair's similarity separately so it is bit-identical in every partition that finds the pair.
    similarities = np.clip((vectors[rows] * vectors[columns]).sum(axis=1), -1.0, 1.0)
    keys = part["basket_key"].combine_chunks()
    entries = pa.StructArray.from_arrays(
        [-similarities, keys.take(columns)], ["negated", "neighbor_key"]
    )
    return pa.table(
        {
            "basket_key": keys,
            "nearest": to_list_array(entries, np.bincount(rows, minlength=len(keys))),
        }
    )
