"""Near-duplicate detection using an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

1. Documents with identical shingle sets are deduplicated.
2. Each tree sorts the signatures from a different offset. A region (LSH bucket) is a run that shares the first four
   values. Within it, a document descends to the first depth at which at most `leaf_size` documents share its prefix.
   Its candidates are those documents and its neighbour with the longest common prefix.
3. This skips some pairs in dense regions (larger than `leaf_size`). The exact search in `overlap` covers them.
4. Candidate pairs are verified against the full shingle sets, then grouped into connected components.

A pair is missed only if it shares no region. With 32 trees, the false negative rate is 5 per million at
similarity 0.75 and falls as similarity increases.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    posexplode,
    row_number,
    size,
)

from pannier.functions.arrays import iter_slices
from pannier.llm.components import connected_components, with_components
from pannier.llm.frames import (
    having,
    coalesce_batches,
    checkpoint_with_salt,
    encode_utf8,
    with_group_aggregates,
    with_udf_columns,
)
from pannier.llm.overlap import PrefixIndex, verify_candidate_pairs
from pannier.operators.joins import broadcast_if_small
from pannier.session import checkpoint
from pannier.settings import SEED

# A signature keeps 16 bits of each MinHash value, so a 64-bit word holds the four values that identify a region.
_VALUES_PER_WORD = 4
_SHINGLE_BATCH_SIZE = 1024
_ENTRY_BATCH_SIZE = 250_000
_DENSE_REGION_NEIGHBOURS = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"


@dataclass(frozen=True)
class LSHForest:
    shingle_words: int = 5
    n_trees: int = 32
    leaf_size: int = 8
    seed: int = SEED

    def shingles(self, data: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. Fewer than `shingle_words` words form one shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, data.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            mixed = hashes[:-1] * _HASH_MULTIPLIER
            hashes = (mixed ^ (mixed >> np.uint64(29))) + word_hashes[offset:]
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]).view(
            np.int64
        )

    def sketch(self, data: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the size, digest and MinHash signature of a text's shingle set."""
        shingles = self.shingles(data)
        if not len(shingles):
            return 0, None, None
        values, (multipliers, offsets) = (
            shingles.astype(np.uint32)[:, None],
            self._permutations,
        )
        batches = iter_slices(len(values), _SHINGLE_BATCH_SIZE)
        min_hashes = np.min(
            [(values[batch] * multipliers + offsets).min(axis=0) for batch in batches],
            axis=0,
        )
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            min_hashes.astype(np.uint16).view(np.int64),
        )

    def neighbours(self, entries: pa.Table) -> pa.Table:
        """Return candidate pairs among consecutive sorted entries as (id, other, depth, crowded) rows.

        The first and last regions may extend beyond this batch, so they are treated as dense regardless of size.
        """
        tree, region, path, ids = (
            entries[name].to_numpy() for name in ("tree", "region", "path", "id")
        )
        values = path.view(np.uint16).reshape(-1, _VALUES_PER_WORD)[:, ::-1]
        lcp = np.cumprod(values[1:] == values[:-1], axis=1).sum(axis=1)
        # Longest common prefix (LCP) length of each entry's path with the previous one, or -1 at a region start.
        prev_lcp = np.append(
            -1, np.where((tree[1:] == tree[:-1]) & (region[1:] == region[:-1]), lcp, -1)
        )
        next_lcp = np.append(prev_lcp[1:], -1)

        nodes = [np.cumsum(prev_lcp < depth) for depth in range(_VALUES_PER_WORD + 1)]
        leaf_depths = sum(np.bincount(node)[node] > self.leaf_size for node in nodes)
        is_dense = (
            (leaf_depths > 0) | (nodes[0] == nodes[0][0]) | (nodes[0] == nodes[0][-1])
        )

        dense_idx = np.flatnonzero(is_dense)
        max_lcp = np.maximum(prev_lcp, next_lcp)
        nearest_idx = dense_idx + np.where(prev_lcp >= next_lcp, -1, 1)[dense_idx] * (
            max_lcp[dense_idx] >= 0
        )
        pairs = [(dense_idx, nearest_idx, max_lcp[dense_idx])]
        pair_lcp = next_lcp
        for distance in range(1, self.leaf_size):
            left = np.flatnonzero(pair_lcp >= leaf_depths[: len(pair_lcp)])
            pairs += [
                (left, left + distance, pair_lcp[left]),
                (left + distance, left, pair_lcp[left]),
            ]
            pair_lcp = np.minimum(pair_lcp[:-1], next_lcp[distance:])
        src, dst, depth = map(np.concatenate, zip(*pairs))
        depth = (depth + _VALUES_PER_WORD).astype(np.int64)
        return pa.table(
            {
                "id": ids[src],
                "other": ids[dst],
                "depth": depth,
                "crowded": is_dense[src],
            }
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.n_trees * _VALUES_PER_WORD)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        return multipliers | np.uint32(1), offsets


@dataclass(frozen=True)
class NearDuplicates:
    """Result of near-duplicate detection.

    `sizes` has (doc_id, n_shingles) for each input row. `components` lists all but the first document of each group.
    """

    sizes: DataFrame
    components: DataFrame

    @classmethod
    def among(
        cls,
        docs: DataFrame,
        *,
        threshold: float = 0.75,
        forest: LSHForest = LSHForest(),
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> "NearDuplicates":
        """Link documents whose shingle sets (with A-Z lowercased) have a Jaccard similarity of at least `threshold`.

        Rows with a null id, null text or no words match nothing and are kept. Rows that share an id count as one
        document with the matches of all its texts, so duplicate rows are kept or dropped together. Empty input
        produces no groups.
        """
        similarity = Fraction(threshold).limit_denominator(10_000)
        texts = docs.select(
            col(doc_id).cast("bigint").alias("doc_id"), encode_utf8(text).alias("data")
        )
        sketches = checkpoint_with_salt(
            with_udf_columns(texts, forest.sketch, _SKETCH_SCHEMA, "data").drop("data")
        )

        eligible = sketches.filter("n_shingles > 0 and doc_id is not null")
        min_id = F.min("doc_id").alias("id")
        exact_dups = with_group_aggregates(
            eligible, ["digest"], min_id, count("*").alias("n"), then=having("n > 1")
        )
        candidates = checkpoint(
            _find_candidates(
                eligible.groupBy("digest", "signature").agg(min_id), forest
            )
        )

        candidate_texts = texts.toDF("id", "data").join(
            broadcast_if_small(candidates.select("id", "crowded")), "id"
        )
        sets = with_udf_columns(
            candidate_texts,
            lambda data: (forest.shingles(data),),
            "shingles array<bigint>",
            "data",
        )
        sets = checkpoint_with_salt(
            sets.select("id", "crowded", "shingles").filter(size("shingles") > 0)
        )

        index = PrefixIndex.of(sets.filter("crowded"), similarity)
        pairs = candidates.select("id", explode("others")).union(index.likely_pairs())
        initial_components = connected_components(
            verify_candidate_pairs(pairs, sets, similarity).union(
                exact_dups.select("doc_id", "id")
            )
        )
        missed_edges = checkpoint(
            verify_candidate_pairs(
                index.remaining_pairs(initial_components), sets, similarity
            )
        )
        components = (
            connected_components(initial_components.union(missed_edges))
            if missed_edges.count()
            else initial_components
        )
        return cls(sketches.select("doc_id", "n_shingles"), components)

    def report(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` for each input row."""
        return with_components(self.sizes, self.components, "doc_id")

    def drop_from(self, docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
        """Deduplicate `docs`, keeping the first document of each group and all ungrouped documents."""
        duplicate_ids = self.components.select("id").hint("shuffle_hash")
        return docs.join(
            duplicate_ids, docs[doc_id] == duplicate_ids["id"], "left_anti"
        )


def _find_candidates(signatures: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the dense-region flag (`crowded`) and candidate ids (`others`) for each document with a neighbour."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_batches(batches, _ENTRY_BATCH_SIZE):
            yield from forest.neighbours(entries).to_batches()

    sort_keys = ["tree", "region", "path", "id"]
    doc_window = Window.partitionBy("id")
    return (
        signatures.select(
            "id", "signature", posexplode("signature").alias("tree", "region")
        )
        .withColumn("path", col("signature")[(col("tree") + 1) % forest.n_trees])
        .select(*sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            generate_pairs, "id bigint, other bigint, depth bigint, crowded boolean"
        )
        .repartition("id")
        .groupBy("id", "other")
        .agg(F.sum("depth").alias("depth"), F.max("crowded").alias("crowded"))
        .withColumn("crowded", F.max("crowded").over(doc_window))
        .withColumn(
            "place", row_number().over(doc_window.orderBy(desc("depth"), "other"))
        )
        .filter(~col("crowded") | (col("place") <= _DENSE_REGION_NEIGHBOURS))
        .groupBy("id", "crowded")
        .agg(collect_list("other").alias("others"))
    )
