"""Text quality filters, run as a cascade that short-circuits at the first rule to reject a text.

Each rule's cost and selectivity are profiled on a sample, and rules are ordered by rejections per second among
the texts that pass earlier rules (Babu et al., Adaptive Ordering of Pipelined Stream Filters, 2004).
The order affects runtime and which rule a rejection is attributed to, but never whether a text is kept.
"""

import operator
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from pannier.llm.frames import encode_utf8, with_udf_columns
from pannier.settings import SEED

SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))


class TextMetrics:
    """Metrics used by the quality rules. Each is computed lazily over the full text."""

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.data.translate(None, b" \t\n\v\f\r").decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        repeated = {
            trigram for trigram, count in Counter(trigrams).items() if count > 1
        }
        starts = (
            compress(range(len(trigrams)), map(repeated.__contains__, trigrams))
            if repeated
            else ()
        )
        return len({start + offset for start in starts for offset in range(3)})

    @cached_property
    def n_doubled_words(self) -> int:
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def n_capital_words(self) -> int:
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_letterless_words(self) -> int:
        candidates = (
            word.decode(errors="replace")
            for word in self.words
            if not (word.islower() or word.istitle())
        )
        return sum(not any(map(str.isalpha, word)) for word in candidates)

    @cached_property
    def n_bullet_lines(self) -> int:
        return sum(line.lstrip().startswith(_BULLETS) for line in self.lines)

    @cached_property
    def n_cut_off_lines(self) -> int:
        return sum(line.rstrip().endswith(_ELLIPSES) for line in self.lines)


Rules = Mapping[str, Callable[[TextMetrics], bool]]

# Each rule returns True to reject the text. Most follow Rae et al., Scaling Language Models, 2021, appendix A.
RULES: Rules = {
    "too_short": lambda metrics: metrics.n_words < 50,
    "repeated_phrases": lambda metrics: 100 * metrics.n_repeat_words
    > 50 * metrics.n_words,
    "repeated_lines": lambda metrics: (
        metrics.n_dup_lines > 0.3 * len(metrics.lines)
        and metrics.dup_line_bytes > 0.2 * len(metrics.data)
    ),
    "doubled_words": lambda metrics: metrics.n_doubled_words > 0.2 * metrics.n_words,
    "odd_word_length": lambda metrics: not 3 * metrics.n_words
    <= metrics.word_chars
    <= 10 * metrics.n_words,
    "symbols": lambda metrics: metrics.n_symbols > 0.1 * metrics.n_words,
    "few_letters": lambda metrics: metrics.n_letterless_words > 0.2 * metrics.n_words,
    "capitals": lambda metrics: metrics.n_capital_words > 0.5 * metrics.n_words,
    "exclamations": lambda metrics: metrics.data.count(b"!") > 0.3 * metrics.n_words,
    "bullets": lambda metrics: metrics.n_bullet_lines > 0.9 * len(metrics.lines),
    "cut_off_lines": lambda metrics: metrics.n_cut_off_lines
    > max(1, 0.3 * len(metrics.lines)),
}


def order_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    *,
    text: str = "text",
    sample_rows: int = 2000,
) -> Rules:
    """Order rules by rejections per unit cost, timing each in isolation on about `sample_rows` texts.

    Rules that add no rejections come last, cheapest first. Empty input leaves the order unchanged.
    """

    def profile_rules(data: bytes) -> tuple:
        rejected_by, costs = [], []
        for name, rule in rules.items():
            start_ns = time.perf_counter_ns()
            if rule(TextMetrics(data)):
                rejected_by.append(name)
            costs.append(time.perf_counter_ns() - start_ns)
        return rejected_by, costs

    texts = docs.select(encode_utf8(text).alias("data"))
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), SEED)
    outcomes = (
        with_udf_columns(
            sample,
            profile_rules,
            "rejecting array<string>, costs array<bigint>",
            "data",
        )
        .groupBy("rejecting")
        .agg(
            F.count("*").alias("n"),
            array(*(F.sum(col("costs")[i]) for i in range(len(rules)))).alias("costs"),
        )
        .collect()
    )
    costs = {
        name: 1 + sum(outcome.costs[i] for outcome in outcomes)
        for i, name in enumerate(rules)
    }
    order = greedy_rule_order(
        costs, {frozenset(outcome.rejecting): outcome.n for outcome in outcomes}
    )
    return {name: rules[name] for name in order}


def greedy_rule_order(
    costs: Mapping[str, float], outcomes: Mapping[frozenset[str], int]
) -> list[str]:
    """Order rules greedily. `outcomes` counts the sampled texts by the set of rules that reject them."""
    order = []
    remaining = sorted(costs, key=costs.get)
    while remaining:
        gains = [
            sum(n for rejected_by, n in outcomes.items() if name in rejected_by)
            / costs[name]
            for name in remaining
        ]
        order.append(remaining.pop(gains.index(max(gains))))
        outcomes = {
            rejected_by: n
            for rejected_by, n in outcomes.items()
            if order[-1] not in rejected_by
        }
    return order


def apply_cascade(
    docs: DataFrame, rules: Rules, *, text: str = "text", report: Sequence[str] = ()
) -> DataFrame:
    """Add a `kept` flag and `rejected_by`, the first of `rules` to reject the row. Requires no shuffle.

    `report` lists `TextMetrics` counts to add as columns for every row, even if the cascade exits before using
    them. Null text is treated as empty, with no words. Duplicate rows get the same result.
    """

    def evaluate_rules(data: bytes) -> tuple:
        metrics = TextMetrics(data)
        rejected_by = next(
            (name for name, rule in rules.items() if rule(metrics)), None
        )
        return (
            *(getattr(metrics, name) for name in report),
            rejected_by is None,
            rejected_by,
        )

    schema = ", ".join(
        [*(f"{name} bigint" for name in report), "kept boolean", "rejected_by string"]
    )
    return with_udf_columns(docs, evaluate_rules, schema, encode_utf8(text))
