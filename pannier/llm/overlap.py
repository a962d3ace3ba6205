"""Exact similarity joins on full shingle sets: verify candidate pairs and find pairs missed in large groups.

Uses prefix and positional filtering: with shingles sorted by ascending frequency, two similar sets share a prefix
shingle, and the position of their first shared shingle bounds their overlap (Xiao et al., Efficient Similarity
Joins for Near Duplicate Detection, 2008). Documents that share only boilerplate are pruned early, and pairs
already in the same connected component are never generated.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    sort_array,
    struct,
    when,
)

from pannier.llm.frames import having, checkpoint_with_salt, with_group_aggregates
from pannier.operators.joins import HotKeys
from pannier.session import checkpoint


def verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter a two-column DataFrame of id pairs to those whose shingle sets meet the Jaccard threshold."""
    candidates = pairs.select(
        greatest(*pairs.columns).alias("id"), least(*pairs.columns).alias("other")
    )
    candidates = checkpoint(candidates.filter("id != other").distinct())
    if not candidates.count():
        return candidates
    hot_keys = HotKeys.of(candidates, "id", "other")
    shingle_sets = shingle_sets.select("id", "shingles")
    joined = hot_keys.join(
        hot_keys.join(candidates, shingle_sets, ["id"]),
        shingle_sets.toDF("other", "other_shingles"),
        ["other"],
    )
    sizes = map(
        F.size,
        (array_intersect("shingles", "other_shingles"), "shingles", "other_shingles"),
    )
    return joined.filter(_meets_jaccard_threshold(*sizes, threshold)).select(
        "id", "other"
    )


@dataclass(frozen=True)
class PrefixIndex:
    """An inverted index with one entry per prefix shingle on which a set may match a similar set.

    An entry has the set's `id` and `size`, the number of shingles from this one onward (`rest`), and the shingle's
    `hub`: the set in which it appears earliest, which is the most likely match for all the others.
    """

    entries: DataFrame
    similarity: Fraction

    @classmethod
    def of(cls, shingle_sets: DataFrame, threshold: Fraction) -> "PrefixIndex":
        """Build the index from salted rows of (id, shingles)."""
        size = F.size("shingles").cast("bigint").alias("size")
        # `variant` distinguishes the shingle sets of rows that share an id.
        postings = shingle_sets.select(
            "id", "salt", size, F.hash("shingles").alias("variant"), "shingles"
        )
        postings = postings.select(
            "id", "salt", "size", "variant", explode("shingles").alias("shingle")
        )
        shared_postings = with_group_aggregates(
            postings, ["shingle"], count("*").alias("n"), then=having("n > 1")
        )
        # Shingles unique to one set would sort first and can never match, so they can be omitted.
        min_overlap = f"ceil(size * {threshold.numerator} / {threshold.denominator})"
        prefixes = (
            shared_postings.repartition("id")
            .groupBy("id", "size", "variant")
            .agg(
                sort_array(collect_set(struct("n", "shingle")))["shingle"].alias(
                    "shared"
                )
            )
            .withColumn(
                "prefix",
                expr(
                    f"slice(shared, 1, int(greatest(0, size(shared) - {min_overlap} + 1)))"
                ),
            )
            .select(
                "id",
                "size",
                F.size("shared").alias("n_shared"),
                posexplode("prefix").alias("place", "shingle"),
            )
            .selectExpr("shingle", "id", "size", "n_shared - place as rest")
        )
        entries = with_group_aggregates(
            checkpoint_with_salt(prefixes),
            ["shingle"],
            F.min(when(_in_indexing_prefix(threshold), col("size"))).alias(
                "least_size"
            ),
            F.min(struct(col("size") - col("rest"), "size", "id", "rest")).alias("hub"),
        )
        candidates = entries.filter(
            _meets_jaccard_threshold(
                col("rest"), col("size"), col("least_size"), threshold
            )
        )
        return cls(checkpoint(candidates.drop("salt", "least_size")), threshold)

    def likely_pairs(self) -> DataFrame:
        """Pair each set with the hubs of its shingles, which connects a near-duplicate cluster with few edges."""
        return self.entries.filter(self._may_meet("hub")).select(
            "id", col("hub.id").alias("other")
        )

    def remaining_pairs(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs that are not yet connected in `components`."""
        labelled = self.entries.drop("hub").join(components, "id", "left")
        labelled = checkpoint(
            labelled.withColumn("component_id", coalesce("component_id", "id"))
        )
        indexed = labelled.filter(_in_indexing_prefix(self.similarity))
        bounds = indexed.groupBy(
            "shingle", col("component_id").alias("other_component")
        ).agg(
            struct(F.min("size").alias("size"), F.max("rest").alias("rest")).alias(
                "best"
            )
        )
        members = indexed.select(
            "shingle",
            col("component_id").alias("other_component"),
            struct("id", "size", "rest").alias("other"),
        )
        hot_keys = HotKeys.of(labelled, "shingle")
        is_cross_component = col("component_id") != col("other_component")
        probes = hot_keys.join(labelled, bounds, ["shingle"]).filter(
            is_cross_component & self._may_meet("best")
        )
        candidates = hot_keys.join(
            members, probes, ["shingle", "other_component"]
        ).filter(self._may_meet("other"))
        return candidates.select("id", col("other.id").alias("other"))

    def _may_meet(self, other_col: str) -> Column:
        return _meets_jaccard_threshold(
            least("rest", f"{other_col}.rest"),
            col("size"),
            col(f"{other_col}.size"),
            self.similarity,
        )


def _in_indexing_prefix(threshold: Fraction) -> Column:
    """Check whether an entry is in the indexing prefix, the shorter prefix that suffices for a pair's smaller set."""
    return _meets_jaccard_threshold(col("rest"), col("size"), col("size"), threshold)


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether overlap / union meets the threshold, using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("bigint") * (numerator + denominator)
        >= (size.cast("bigint") + other_size) * numerator
    )
