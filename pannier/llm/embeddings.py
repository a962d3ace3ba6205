"""Near-duplicate vector detection using spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their cosine similarity exceeds the cap height. The directions
form a random product code, so a vector's filters can be enumerated from a few short sorted lists instead of by
brute force. Vectors that share a filter are compared exactly, in tiles of bounded size that emit only neighbour
counts and a spanning forest. Each pair is counted once, in the largest filter bucket that contains both vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from pannier.functions.arrays import (
    list_parent_indices,
    list_sizes,
    list_values,
    to_matrix,
)
from pannier.llm.components import (
    connected_components,
    local_connected_components,
    with_components,
)
from pannier.llm.frames import (
    join_null_safe,
    having,
    checkpoint_with_salt,
    rebatch_by_group,
    with_group_aggregates,
    with_udf_columns,
)
from pannier.session import checkpoint, get_parallelism
from pannier.settings import SEED

# Lower and upper bounds on the target number of vectors per strip when a large filter bucket is split.
TILE_SIDES = (64, 2048)

_N_BLOCKS = 3
_LEAST_BLOCK_LENGTH = 16
_FILTERS_PER_VECTOR = 256
_CAPS_PER_VECTOR = 16
_TINY_TILE = 8
_BUCKET = ["filter", "label", "length"]


@dataclass(frozen=True)
class ProductCode:
    """A random product code of `n_words ** 3` directions, with one codeword for each third of a randomly rotated vector.

    A vector passes the filters whose caps contain it. Where the code is sparse, the caps are widened until the
    vector passes at least `least_filters` filters, including all within `margin` of its best direction, so that
    it still shares a filter with its neighbours.
    """

    n_words: int
    threshold: float
    least_filters: int = 40
    seed: int = SEED
    _words: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    @classmethod
    def for_size(cls, n_vectors: int, threshold: float) -> "ProductCode":
        """Create a code with enough filters that unrelated vectors rarely collide."""
        return cls(
            max(16, math.ceil((_FILTERS_PER_VECTOR * n_vectors) ** (1 / _N_BLOCKS))),
            threshold,
        )

    def words(self, dim: int) -> np.ndarray:
        """Return the codewords, indexed by block and word, rotated back into the `dim`-dimensional input space."""
        if dim not in self._words:
            rng = np.random.default_rng([self.seed, dim])
            block_length = self._block_length(dim)
            rotation, _ = np.linalg.qr(rng.normal(size=(_N_BLOCKS * block_length, dim)))
            codewords = _l2_normalize(
                rng.normal(size=(_N_BLOCKS, self.n_words, block_length))
            ) / math.sqrt(_N_BLOCKS)
            self._words[dim] = codewords @ rotation.reshape(
                _N_BLOCKS, block_length, dim
            )
        return self._words[dim]

    def cap_height(self, dim: int) -> float:
        """Return the cosine threshold at which a vector passes `_CAPS_PER_VECTOR` filters on average."""
        return -self._spread(dim) * NormalDist().inv_cdf(
            _CAPS_PER_VECTOR / self.n_words**_N_BLOCKS
        )

    def margin(self, dim: int) -> float:
        """Return the expected shift in the gap between two directions' cosines from a vector to its furthest neighbour."""
        return self._spread(dim) * math.sqrt(8 * (1 - self.threshold) / math.pi)

    def decode(self, vector: np.ndarray) -> np.ndarray:
        """Return the sorted ids of all filters a vector passes, pruning code prefixes that cannot reach the cap."""
        scores = self.words(len(vector)) @ _l2_normalize(np.asarray(vector, float))
        best_scores = scores.max(axis=1)
        min_filters = self.least_filters
        slack = max(
            best_scores.sum() - self.cap_height(len(vector)), self.margin(len(vector))
        )

        def select_candidates(losses: np.ndarray) -> np.ndarray:
            return np.flatnonzero(
                losses <= max(slack, np.sort(losses)[:min_filters][-1])
            )

        filters, losses = np.zeros(1, np.int64), np.zeros(1)
        for block_losses in best_scores[:, None] - scores:
            codeword_ids = select_candidates(block_losses)
            losses = np.add.outer(losses, block_losses[codeword_ids]).ravel()
            selected = select_candidates(losses)
            filters, losses = (
                np.add.outer(filters * self.n_words, codeword_ids).ravel()[selected],
                losses[selected],
            )
        return filters

    def _spread(self, dim: int) -> float:
        return 1 / math.sqrt(_N_BLOCKS * self._block_length(dim))

    @staticmethod
    def _block_length(dim: int) -> int:
        return max(_LEAST_BLOCK_LENGTH, math.ceil(dim / _N_BLOCKS))


def group_similar_vectors(
    rows: DataFrame,
    *,
    threshold: float = 0.98,
    within: str | None = None,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors into connected components.

    Adds `n_links` (the row's neighbour count), `component_id` (the smallest id in its component) and `kept`
    (true for rows with that id).

    Two rows are neighbours if their vectors have the same dimension, their double-precision cosine similarity is
    at least `threshold` and their `within` values are equal. A row has no neighbours and is kept if its id or
    `within` value is null, or if its vector is null, empty, all zeros or contains a null or non-finite value.
    Duplicate rows are neighbours of each other, and rows that share an id belong to the same component.
    """
    vector = col(embedding).cast("array<double>")
    label = col(within) if within else lit(0)
    digest = unhex(
        concat(
            *(lpad(F.hex(xxhash64(lit(i), label, vector)), 16, "0") for i in range(2))
        )
    )
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col(vec_id).isNotNull()
        & label.isNotNull()
        & is_finite
        & exists(vector, lambda x: x != 0)
    )
    row_keys = {"row_id": col(vec_id).cast("bigint"), "digest": when(is_valid, digest)}
    valid_df = rows.select(
        *(value.alias(name) for name, value in row_keys.items()),
        label.alias("label"),
        col(embedding).alias("vector"),
    ).filter("digest is not null")

    code = ProductCode.for_size(rows.count(), threshold)
    min_id = F.min("row_id").alias("id")
    distinct_df = valid_df.groupBy("digest", "label", "vector").agg(
        min_id, count("*").alias("copies")
    )
    decoded_df = with_udf_columns(
        distinct_df,
        lambda values: (code.decode(values),),
        "filters array<bigint>",
        "vector",
    )
    candidates_df = _assign_shared_filters(
        checkpoint_with_salt(decoded_df.withColumn("length", F.size("vector")))
    )
    matches_df = checkpoint(_compare_tiles(_assign_tiles(candidates_df), threshold))

    degrees_df = matches_df.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    members_df = with_group_aggregates(
        checkpoint_with_salt(valid_df.select(*row_keys)),
        ["digest"],
        min_id,
        count("*").alias("copies"),
        then=lambda vectors_df: vectors_df.join(degrees_df, "digest", "left").filter(
            "copies > 1 or n_links > 0"
        ),
    )
    members_df = checkpoint(
        members_df.selectExpr(
            *row_keys, "id", "coalesce(n_links, 0) + copies - 1 as n_links"
        ).distinct()
    )
    components_df = connected_components(
        matches_df.select("id", "root").union(members_df.select("row_id", "id"))
    )
    with_degrees_df = join_null_safe(rows, members_df.drop("id"), row_keys).withColumn(
        "n_links", coalesce("n_links", lit(0))
    )
    return with_components(with_degrees_df, components_df, vec_id)


def _assign_shared_filters(vectors_df: DataFrame) -> DataFrame:
    """Return the vectors that share a filter with another vector.

    `filters` is reduced to the shared filters, ordered by descending bucket size. The first is the vector's `home`.
    """
    exploded_df = vectors_df.select(
        "digest", "salt", "label", "length", explode("filters").alias("filter")
    )
    ranked_df = (
        with_group_aggregates(
            exploded_df, _BUCKET, count("*").alias("n"), then=having("n > 1")
        )
        .groupBy("digest")
        .agg(
            sort_array(
                collect_list(struct((-col("n")).alias("order"), "filter"))
            ).alias("ranked")
        )
        .selectExpr("digest", "ranked.filter as filters", "ranked[0] as home")
    )
    return checkpoint_with_salt(vectors_df.drop("filters").join(ranked_df, "digest"))


def _assign_tiles(vectors_df: DataFrame) -> DataFrame:
    """Assign vectors to tiles for a blocked self-join. Each filter bucket is split into strips, with one tile per pair.

    Vectors that share a `home` in another bucket are already compared there. Those from the largest such `home`
    go in the last strips, which are not paired with each other, so a dense cluster is compared only once rather
    than once per filter.
    """
    members_df = vectors_df.select("*", posexplode("filters").alias("place", "filter"))
    one_tile_per_task_size = col("n") / math.sqrt(
        2 * get_parallelism(vectors_df.sparkSession)
    )
    strip_size = least(
        greatest(one_tile_per_task_size, lit(TILE_SIDES[0])), lit(TILE_SIDES[1])
    )
    strip_counts_df = (
        members_df.groupBy(*_BUCKET, "home")
        .agg(count("*").alias("n"), count_if(col("place") > 0).alias("n_met"))
        .groupBy(*_BUCKET)
        .agg(F.sum("n").alias("n"), F.min(struct("home", "n_met")).alias("fullest"))
        .withColumn("n_open", ceil((col("n") - col("fullest.n_met")) / strip_size))
        .withColumn("n_closed", ceil(col("fullest.n_met") / strip_size))
        .filter("n_open > 0")
    )
    already_compared = (col("home") == col("fullest.home")) & (col("place") > 0)
    strip_hash = xxhash64("digest")
    assigned_df = with_group_aggregates(
        members_df,
        _BUCKET,
        then=lambda buckets_df: buckets_df.join(strip_counts_df, _BUCKET),
    ).select(
        "digest",
        "filter",
        "place",
        when(already_compared, col("n_open") + pmod(strip_hash, "n_closed"))
        .otherwise(pmod(strip_hash, "n_open"))
        .alias("strip"),
        (col("n_open") + when(already_compared, 0).otherwise(col("n_closed"))).alias(
            "n_to_meet"
        ),
    )
    return (
        assigned_df.join(vectors_df.drop("salt", "home"), "digest")
        .withColumn("filters", F.slice("filters", 1, col("place")))
        .withColumn("other", explode(sequence(lit(0), col("n_to_meet") - 1)))
        .withColumns(
            {"first": least("strip", "other"), "second": greatest("strip", "other")}
        )
        .drop("place", "other", "n_to_meet")
    )


def _compare_tiles(tiled_df: DataFrame, threshold: float) -> DataFrame:
    tile_keys = [*_BUCKET, "first", "second"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, starts in rebatch_by_group(batches, tile_keys):
            for start, size in _find_candidate_tiles(
                tiles["vector"], starts, threshold
            ):
                yield from _find_tile_edges(
                    tiles.slice(start, size), threshold
                ).to_batches()

    sorted_df = tiled_df.repartition(*tile_keys).sortWithinPartitions(*tile_keys)
    return sorted_df.mapInArrow(
        compare_partition, "digest binary, id bigint, root bigint, n_links bigint"
    )


def _find_candidate_tiles(
    vectors: pa.ChunkedArray, starts: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Return the (start, size) of each tile that may contain an edge.

    Most tiles are tiny and have no edges, so they are pruned together in a vectorized check.
    """
    dims = list_sizes(vectors)
    sizes = np.diff(starts, append=len(vectors))
    padded = np.zeros((len(vectors), dims.max()))
    padded[np.arange(dims.max()) < dims[:, None]] = list_values(vectors)
    unit_vectors = _l2_normalize(padded)
    tile_ids = np.repeat(np.arange(len(starts)), sizes)
    is_candidate = sizes > _TINY_TILE
    for offset in range(1, _TINY_TILE):
        is_similar = (
            np.einsum("ij,ij->i", unit_vectors[offset:], unit_vectors[:-offset])
            >= threshold - 1e-9
        )
        is_candidate[tile_ids[offset:][is_similar]] = True
    return zip(starts[is_candidate], sizes[is_candidate])


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the number of neighbouring rows and the local component root for each vector with an edge in the tile.

    `filters` lists each vector's higher-ranked filters. Pairs that share one are counted there and skipped here.
    """
    first_strip = tile["first"][0].as_py()
    second_strip = tile["second"][0].as_py()
    strips, ids, copies = (tile[name].to_numpy() for name in ("strip", "id", "copies"))
    unit_vectors = _l2_normalize(to_matrix(tile["vector"], len(tile["vector"][0])))
    left = np.flatnonzero(strips == first_strip)
    right = np.flatnonzero(strips == second_strip)
    is_edge = unit_vectors[left] @ unit_vectors[right].T >= threshold
    if first_strip == second_strip:
        is_edge = np.triu(is_edge, 1)
    if is_edge.any():
        prior_filters, columns = np.unique(
            list_values(tile["filters"]), return_inverse=True
        )
        membership = np.zeros((len(tile), len(prior_filters)), np.float32)
        membership[list_parent_indices(tile["filters"]), columns] = 1
        is_edge &= membership[left] @ membership[right].T == 0

    left_matches, right_matches = np.nonzero(is_edge)
    roots = local_connected_components(
        len(tile), left[left_matches], right[right_matches]
    )
    degrees = np.zeros(len(tile), np.int64)
    degrees[left] += is_edge @ copies[right]
    degrees[right] += copies[left] @ is_edge
    return pa.table(
        {"digest": tile["digest"], "id": ids, "root": ids[roots], "n_links": degrees}
    ).filter(degrees > 0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
