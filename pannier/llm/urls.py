"""URL filtering by allow/block lists and association rules mined from labels, using only DataFrame functions.

A listed rule specifies a host and a path prefix. If none matches, a URL is blocked when it contains every token
of an itemset that FP-growth associates with bad pages. Both rule types are applied with joins, so neither table
has to be small.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
)

from pannier.llm.frames import join_null_safe
from pannier.operators.joins import HotKeys, is_broadcastable
from pannier.session import checkpoint, create_local_df, get_parallelism

ALLOW, BLOCK = "allow", "block"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first `://` up to `/`, `?` or `#`; empty if there is no `://`."""
    return translate(
        _part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def extract_path(url: Column) -> Column:
    return _part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct lowercase runs of letters or of digits, each prefixed with its URL component."""

    def prefixed_tokens(component: str, group_index: int) -> Column:
        tokens = regexp_extract_all(
            lower(_part(url, group_index)), lit(r"\p{L}+|\p{N}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{component}:"), token))

    return array_distinct(
        concat(
            prefixed_tokens("host", 1),
            prefixed_tokens("path", 2),
            prefixed_tokens("query", 3),
        )
    )


def create_listed_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create a (rule, verdict) DataFrame from a mapping such as {"example.org/ads/": "block"}."""
    entries = map_from_arrays(
        *(
            lit(list(items)).cast("array<string>")
            for items in (verdicts, verdicts.values())
        )
    )
    return spark.range(1, numPartitions=1).select(
        explode(entries).alias("rule", "verdict")
    )


def mine_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.001,
    min_count: int = 10,
    min_confidence: float = 0.8,
    tree_depth: int = 10,
    url: str = "url",
    is_bad: str = "is_bad",
) -> DataFrame:
    """Mine all minimal itemsets of `tokens` that predict a bad page, with their exact `confidence` and `support`.

    An itemset must occur on at least `min_count` bad pages, making up at least `min_support` of all labelled pages.
    `tree_depth` bounds FP-growth memory usage and never changes the result. Rows with a null label are ignored,
    duplicate rows are counted separately, and empty input yields no rules.
    """
    pages = labelled.select(
        tokenize_url(col(url)).alias("tokens"), col(is_bad).alias("is_bad")
    )
    pages = checkpoint(
        pages.filter("is_bad is not null").withColumn(
            "page", monotonically_increasing_id()
        )
    )
    n_pages = pages.count()
    miner = _RuleMiner(
        max(1, min_count, min_support * n_pages), min_confidence, tree_depth
    )

    # Assign IDs to frequent tokens by ascending frequency, so a sorted itemset starts with its rarest token.
    page_tokens = pages.select("page", "is_bad", explode("tokens").alias("name"))
    frequent = (
        _count_pages(page_tokens, "name").filter(miner.is_frequent).orderBy("n", "name")
    )
    frequent = checkpoint(frequent.withColumn("token", monotonically_increasing_id()))
    low_confidence_tokens = frequent.filter(~miner.is_confident).select("name", "token")
    baskets = _join_lookup(page_tokens, low_confidence_tokens, "name").groupBy(
        "page", "is_bad"
    )
    baskets = checkpoint(baskets.agg(sort_array(collect_list("token")).alias("held")))

    single_token_rules = frequent.filter(miner.is_confident).select(
        array("token").alias("tokens"), "n", "n_bad"
    )
    rule_tokens = single_token_rules.unionByName(miner.smallest_rules(baskets)).select(
        col("tokens").alias("numbers"), "n", "n_bad", explode("tokens").alias("token")
    )
    return checkpoint(
        _join_lookup(rule_tokens, frequent.select("token", "name"), "token")
        .groupBy("numbers", "n", "n_bad")
        .agg(
            min_by("name", "token").alias("token"),
            sort_array(collect_list("name")).alias("tokens"),
        )
        .selectExpr(
            "token",
            "tokens",
            "n_bad / n as confidence",
            f"n_bad / {max(n_pages, 1)} as support",
        )
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    *,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching listed `rule`, the tokens of the matching `mined_rule`, and the `verdict`.

    A listed rule matches its host and all subdomains by path prefix. The longest rule wins; ties go to the last
    by name, then to block over allow. Otherwise any matching mined rule blocks, and the most confident is reported.
    A URL that is null or has no `://` has an empty host and path and is allowed. Duplicate rows get the same result.
    """
    keys = {"id": col(page_id), "address": col(url)}
    urls = pages.select(*(column.alias(name) for name, column in keys.items()))
    url_col = col("address")

    listed_rules = listed_rules.select(
        "rule", "verdict", substring_index("rule", "/", 1).alias("suffix")
    )
    max_host_depth = (
        listed_rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    )
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_host_depth + 1)))
    )
    parsed_urls = urls.withColumns(
        {"host": extract_host(url_col), "path": extract_path(url_col)}
    )
    listed_matches = (
        _join_lookup(
            parsed_urls.withColumn("suffix", explode(suffixes)), listed_rules, "suffix"
        )
        .filter(concat("suffix", "path").startswith(col("rule")))
        .select(*keys, struct(length("rule"), "rule", "verdict").alias("listed"))
    )
    mined_matches = _match_rules(
        urls.withColumn("held", tokenize_url(url_col)), mined_rules
    ).select(*keys, struct("confidence", "support", "tokens").alias("mined"))
    decisions = (
        listed_matches.unionByName(mined_matches, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max("listed").alias("listed"),
            F.max("mined")["tokens"].alias("mined_rule"),
        )
        .select(
            *keys,
            "listed.rule",
            "mined_rule",
            coalesce("listed.verdict", lit(BLOCK)).alias("verdict"),
        )
    )
    output_cols = {
        "host": extract_host(col(url)),
        "path": extract_path(col(url)),
        "verdict": coalesce("verdict", lit(ALLOW)),
    }
    return join_null_safe(pages, decisions, keys).withColumns(output_cols)


@dataclass(frozen=True)
class _RuleMiner:
    """Association rule miner for (is_bad, held) baskets, where `held` is a page's sorted token IDs.

    Since n tokens form 2**n itemsets, FP-growth uses only the first `depth` tokens of each bad page. Any frequent
    itemset it misses is a shorter frequent one plus a later token of a truncated page, so itemsets are extended
    until no new ones appear (based on Toivonen, Sampling Large Databases for Association Rules, 1996).
    """

    least: float
    min_confidence: float
    depth: int

    @property
    def is_frequent(self) -> Column:
        return col("n_bad") >= self.least

    @property
    def is_confident(self) -> Column:
        return col("n_bad") / col("n") >= self.min_confidence

    def smallest_rules(self, baskets: DataFrame) -> DataFrame:
        """Return each itemset of `tokens` that is a rule while no proper subset is, with its page counts."""
        prefixes = baskets.filter("is_bad").select(
            F.slice("held", 1, self.depth).alias("items")
        )
        if (n_bad := prefixes.count()) < self.least:
            return create_local_df(
                baskets.sparkSession, [], "tokens array<bigint>, n bigint, n_bad bigint"
            )
        fp_growth = FPGrowth(
            minSupport=(self.least - 1e-6) / n_bad,
            numPartitions=get_parallelism(baskets.sparkSession),
        )
        seed_itemsets = fp_growth.fit(prefixes).freqItemsets.select(
            sort_array("items").alias("tokens")
        )

        basket_counts = checkpoint(_count_pages(baskets, "held"))
        singletons = basket_counts.select(explode("held").alias("token")).select(
            array("token")
        )
        long_baskets = basket_counts.filter(
            (col("n_bad") > 0) & (size("held") > self.depth)
        )
        itemsets = frontier = self._frequent(
            seed_itemsets.union(singletons), basket_counts
        )
        while not (long_baskets.isEmpty() or frontier.isEmpty()):
            frontier = self._frequent(
                self._extended(frontier, itemsets, long_baskets).subtract(
                    itemsets.select("tokens")
                ),
                basket_counts,
            )
            itemsets = itemsets.unionByName(frontier)

        rules = itemsets.filter(self.is_confident)
        redundant = (
            _match_rules(rules.select(col("tokens").alias("held")), rules)
            .filter("tokens != held")
            .select("held")
        )
        return rules.join(redundant, col("tokens") == col("held"), "left_anti").drop(
            "token"
        )

    def _frequent(self, candidates: DataFrame, basket_counts: DataFrame) -> DataFrame:
        """Return the candidate itemsets that are frequent when counted over all pages without truncation."""
        index = checkpoint(candidates.distinct().withColumn("token", col("tokens")[0]))
        totals = (F.sum(col_name).alias(col_name) for col_name in ("n", "n_bad"))
        return checkpoint(
            _match_rules(basket_counts, index)
            .groupBy("token", "tokens")
            .agg(*totals)
            .filter(self.is_frequent)
        )

    def _extended(
        self, frontier: DataFrame, itemsets: DataFrame, long_baskets: DataFrame
    ) -> DataFrame:
        """Extend each frontier itemset that could still yield a minimal rule with one token past the depth limit.

        An itemset is pruned if it or a subset is already a rule, or if one of its tokens excludes no good page.
        """
        n_good = col("n") - col("n_bad")
        subsets = frontier.withColumn(
            "part",
            explode(transform("tokens", lambda token: array_remove("tokens", token))),
        )
        subset_stats = itemsets.select("tokens", n_good, self.is_confident).toDF(
            "part", "n_good", "is_rule"
        )
        pruned = (
            subsets.join(subset_stats, "part")
            .filter(col("is_rule") | (col("n_good") == n_good))
            .select("tokens")
        )
        extendable = checkpoint(
            frontier.filter(~self.is_confident)
            .join(pruned, "tokens", "left_anti")
            .select("token", "tokens")
        )
        return (
            _match_rules(long_baskets, extendable)
            .select(
                "tokens",
                explode(F.slice("held", self.depth + 1, size("held"))).alias("later"),
            )
            .filter(col("later") > array_max("tokens"))
            .select(array_append("tokens", col("later")).alias("tokens"))
        )


def _count_pages(pages: DataFrame, key: str) -> DataFrame:
    return pages.groupBy(key).agg(
        count("*").alias("n"), count_if("is_bad").alias("n_bad")
    )


def _part(url: Column, group_index: int) -> Column:
    return coalesce(
        regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group_index), lit("")
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's `held` tokens.

    `rules` is an inverted index keyed by each rule's rarest `token`, which limits the candidate rows per rule.
    """
    candidates = _join_lookup(df.withColumn("token", explode("held")), rules, "token")
    return candidates.filter(size(array_except("tokens", "held")) == 0)


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough; otherwise salt the hot keys."""
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return HotKeys.of(df, key).join(df, lookup_df, [key], how)
