"""Mix sources to target weights in fixed-size word blocks, using only DataFrame functions.

Each source's documents are concatenated in random order and split into blocks. Every output shard samples how
many of its slots each source fills; a source's n-th slot is assigned the n-th block of a pseudorandom permutation,
with a new permutation for each epoch. All sampling is hash-based, so reruns and retries are deterministic.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from pannier.functions.draws import random_bits, random_fraction, random_index
from pannier.llm.frames import WHITESPACE_PATTERN, WORD_PATTERN
from pannier.session import checkpoint, get_parallelism
from pannier.settings import SEED

_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixPlan:
    """Mixing settings. `budget` is the mix size as a multiple of the corpus; `max_epochs` caps passes per source."""

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = SEED


@dataclass(frozen=True)
class Mix:
    """A sampled mix. The `stream` column wraps the source name in a struct to make it a null-safe join key.

    - `layout`: per input row, its `doc` key, `size`, and `offset` in the stream.
    - `sources`: per stream, its `source_size` and `target`.
    - `spans`: per `shard`, the blocks by `slot_order`, and each block's document spans (`first_word`, `n_words`).
    """

    layout: DataFrame
    sources: DataFrame
    spans: DataFrame
    doc_key: Column

    def taken_words(self) -> DataFrame:
        """Return each input row's doc_id, size, source_size, target, source, and words `taken` including repeats."""
        word_counts = self.spans.groupBy("stream", "offset", "size").agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.layout.join(word_counts, ["stream", "offset", "size"], "left")
        return joined.join(
            _replicate_per_range(self.sources, self.layout), ["stream", "range"]
        ).select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "stream.source",
        )

    def documents(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return one row of `docs` per sampled document and epoch, with its text trimmed to the sampled words."""
        sampled_spans = self.spans.groupBy("doc", "offset", "size", "epoch").agg(
            when(
                F.sum("n_words") < col("size"),
                sort_array(collect_list(struct("first_word", "n_words"))),
            ).alias("spans")
        )
        unique_docs = docs.select(
            self.doc_key.alias("doc"), struct("*").alias("row")
        ).dropDuplicates(["doc"])
        full_text = col("row")[text]
        words = regexp_extract_all(
            full_text,
            lit(f"{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
            0,
        )

        def extract_span_text(all_words: Column) -> Column:
            parts = transform(
                "spans",
                lambda span: F.slice(
                    all_words, span["first_word"] + 1, span["n_words"]
                ),
            )
            return array_join(flatten(parts), "")

        sampled_text = when(col("spans").isNull(), full_text).otherwise(
            transform(array(words), extract_span_text)[0]
        )
        mixed = unique_docs.join(sampled_spans, "doc").select(
            col("row").withField(f"`{text}`", sampled_text).alias("row")
        )
        return mixed.select(inline(array("row")))


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    plan: MixPlan = MixPlan(),
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> Mix:
    """Sample a mix. `weight_fn` adds a `weight` to a DataFrame with one row per `source`; a null weight is 0.

    The budget is allocated by weight. Any share that a source cannot supply within `max_epochs` is redistributed to
    the others. Each source's last block is truncated so that it meets its target to the nearest word.

    A null source is treated as a separate source. Null or empty texts are never sampled, long texts span multiple
    blocks, and duplicate rows and rows with a null id count as ordinary documents. Empty input gives an empty mix.
    """
    doc_key = struct(
        col(doc_id).alias("doc_id"),
        xxhash64(isnull(source), source, text).alias("digest"),
    )
    doc_sizes = docs.select(
        doc_key.alias("doc"),
        struct(col(source).alias("source")).alias("stream"),
        coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size"),
    ).withColumn("draw", random_fraction(plan.seed, "document order", "doc"))
    doc_sizes = checkpoint(_with_range_bucket(doc_sizes, col("draw")))
    layout = checkpoint(
        _with_offset(doc_sizes, "size", order=["draw", "doc"], within=["stream"]).drop(
            "draw"
        )
    )

    source_sizes = doc_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    weighted = weight_fn(source_sizes.withColumn("source", col("stream.source")))
    weighted = checkpoint(
        weighted.select(
            "stream", "source_size", coalesce("weight", lit(0.0)).alias("weight")
        )
    )
    sources = _with_targets(weighted, plan)

    slots = _assign_blocks_to_slots(_allocate_shard_draws(sources, plan), plan)
    # Force a sort-merge join: the planner estimates `slots` at its pre-explode size and would broadcast it.
    spans = (
        slots.hint("merge")
        .join(_explode_blocks(layout, plan.block_words), ["stream", "block"])
        .withColumn("n_words", least("n_words", col("words_left") - col("place")))
        .filter("n_words > 0")
        .drop("words_left")
    )
    return Mix(layout, sources, spans, doc_key)


def round_robin_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = asc_nulls_last("source")
        partitioned = sources.repartitionByRange(order).withColumns(
            {"range": spark_partition_id(), "one": lit(1)}
        )
        numbered = _with_offset(checkpoint(partitioned), "one", order=[order])
        return numbered.withColumn(
            "weight", lit(list(map(float, weights)))[col("offset") % len(weights)]
        )

    return assign_weights


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `size - 1`, determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and supports any size.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - position, size)
        return when(
            xxhash64(key, round_num, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _with_range_bucket(df: DataFrame, fraction: Column) -> DataFrame:
    return df.withColumn(
        "range", floor(fraction * 4 * get_parallelism(df.sparkSession))
    )


def _replicate_per_range(sources: DataFrame, df: DataFrame) -> DataFrame:
    """Replicate each source for every `range` bucket it occupies in `df`, to avoid skew when joining the two."""
    return df.select("stream", "range").distinct().join(sources, "stream")


def _with_offset(
    df: DataFrame, value_col: str, order: Sequence, within: Sequence[str] = ()
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `value_col`. `range` splits the order into buckets of one task each."""

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_col)

    keys = [*within, "range"]
    bucket_totals = df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    bucket_offsets = bucket_totals.select(
        *keys,
        exclusive_prefix_sum(Window.partitionBy(*within).orderBy("range")).alias(
            "offset"
        ),
    )
    local_offset = exclusive_prefix_sum(Window.partitionBy(*keys).orderBy(*order))
    return df.join(bucket_offsets, keys).withColumn(
        "offset", col("offset") + local_offset
    )


def _with_targets(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    cap = col("source_size") * float(plan.max_epochs)
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight,
            (plan.budget * total_words - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _allocate_shard_draws(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """Allocate a range of each source's draws, [`first_draw`, `end_draw`), to each shard.

    Each slot samples a `ticket`, and a source owns one ticket per block of its quota, so a shard's counts are
    multinomial. Draws beyond a quota are discarded, and trailing shards backfill any source left under its quota.
    """
    target_words = F.round("target").cast("bigint")
    size = col("source_size")
    block_words = plan.block_words
    quotas = (
        sources.select(
            "stream",
            "source_size",
            target_words.alias("wanted"),
            ceil(size / block_words).alias("n_blocks"),
        )
        .filter("wanted > 0")
        .withColumn(
            "quota",
            expr(
                f"(wanted div source_size) * n_blocks + ceil(wanted % source_size / {block_words})"
            ),
        )
        .withColumn("draw", random_fraction(plan.seed, "ticket order", "stream"))
    )
    quotas = checkpoint(
        _with_offset(
            _with_range_bucket(quotas, col("draw")), "quota", order=["draw", "stream"]
        )
    )
    n_slots, n_sources = quotas.agg(
        coalesce(F.sum("quota"), lit(0)), count("*")
    ).first()

    # Range-join tickets to sources through equal-width bins. The number of bins does not grow with the corpus.
    bin_width = n_slots // (n_sources + 4 * get_parallelism(sources.sparkSession)) + 1
    bins = expr(
        f"explode(sequence(offset div {bin_width}, (offset + quota - 1) div {bin_width}))"
    )
    sampled_counts = (
        sources.sparkSession.range(n_slots)
        .withColumn(
            "ticket", random_index(max(n_slots, 1), plan.seed, "source of slot", "id")
        )
        .selectExpr(
            f"id div {plan.shard_blocks} as shard",
            "ticket",
            f"ticket div {bin_width} as cell",
        )
        .join(quotas.select("stream", "offset", "quota", bins.alias("cell")), "cell")
        .filter("ticket >= offset and ticket < offset + quota")
        .groupBy("stream", "shard")
        .count()
    )
    n_shards = math.ceil(n_slots / plan.shard_blocks)
    backfill_counts = quotas.selectExpr(
        "stream", f"{n_shards}L as shard", "quota as count"
    )
    # Shards per source grow with the corpus, so compute the prefix sum per range bucket rather than in one task.
    counts = checkpoint(
        _with_range_bucket(
            sampled_counts.unionByName(backfill_counts), col("shard") / (n_shards + 1)
        )
    )
    limits = _replicate_per_range(
        quotas.select("stream", "source_size", "wanted", "n_blocks", "quota"), counts
    )
    return (
        _with_offset(counts, "count", order=["shard"], within=["stream"])
        .withColumnRenamed("offset", "first_draw")
        .join(limits, ["stream", "range"])
        .withColumn("end_draw", least(col("first_draw") + col("count"), "quota"))
        .filter("first_draw < end_draw")
    )


def _assign_blocks_to_slots(allocations: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per filled slot. A partial block stays last in each epoch, so a draw's word offset is known."""
    index = col("draw") % col("n_blocks")
    n_full_blocks = expr(f"source_size div {plan.block_words}")
    block = permute_index(index, n_full_blocks, col("key"))
    return (
        allocations.repartition(
            get_parallelism(allocations.sparkSession), "stream", "shard"
        )
        .withColumn("draw", explode(sequence("first_draw", col("end_draw") - 1)))
        .withColumn("epoch", expr("draw div n_blocks"))
        .withColumn("key", random_bits(plan.seed, "block order", "stream", "epoch"))
        .select(
            expr(f"shard + (draw - first_draw) div {plan.shard_blocks}").alias("shard"),
            random_bits(plan.seed, "slot order", "stream", "draw").alias("slot_order"),
            "stream",
            "epoch",
            when(index < n_full_blocks, block).otherwise(index).alias("block"),
            (expr("wanted - epoch * source_size") - index * plan.block_words).alias(
                "words_left"
            ),
        )
    )


def _explode_blocks(layout: DataFrame, block_words: int) -> DataFrame:
    """Return one row for each block that a document overlaps. `place` is its start position within the block."""
    return (
        layout.filter("size > 0")
        .selectExpr(
            "*",
            f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words})) as block",
        )
        .selectExpr("*", f"greatest(offset, block * {block_words}) as start")
        .selectExpr(
            "stream",
            "block",
            "doc",
            "offset",
            "size",
            f"start % {block_words} as place",
            "start - offset as first_word",
            f"least(offset + size, (block + 1) * {block_words}) - start as n_words",
        )
    )
