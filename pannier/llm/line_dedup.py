"""Cross-document line deduplication, using two Bloom filters to select candidate duplicates.

A hash already in the once-seen filter is added to the twice-seen filter. Both filters are sharded and sized from
the line count. The twice-seen filter is sparse, so it is compacted by OR-folding until it is just large enough,
capped at the broadcast limit. Lines probe it map-side, and only the matches are shuffled and counted exactly by
the SHA-256 of their key. A higher false positive rate adds work but does not change the result.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    count,
    flatten,
    octet_length,
    xxhash64,
)

from pannier.functions.rows import map_rows
from pannier.llm.frames import (
    join_null_safe,
    having,
    checkpoint_with_salt,
    encode_utf8,
    with_group_aggregates,
    with_udf_columns,
)
from pannier.session import checkpoint, get_parallelism
from pannier.settings import BROADCAST_BYTES

# The low bits of a hash select four bits within a 64-bit word; the remaining bits select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
_HASHES_PER_FLUSH = 2**19


def dedup_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_documents: int = 3,
    keep_last: bool = False,
    bits_per_line: float = 16,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop cross-document duplicate lines from `text`, and add `n_lines` (before dropping) and `n_dropped`.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least `min_chars`
    code points and appears in at least `min_documents` rows, only the row with the lowest id (highest with
    `keep_last`) keeps it, including any repeats. `bits_per_line` sizes the filters and never changes the result.

    Null or empty text counts as one empty line and is unchanged. Duplicate rows each count as a document, and all
    rows with the chosen id keep the line. A null id is chosen only if there is no other. Empty input returns no rows.
    """
    if min_documents < 2:
        raise ValueError("A shared line is in at least two documents")
    join_keys = {"id": col(doc_id).cast("bigint"), "text_hash": xxhash64(text)}
    texts = docs.select(
        *(expr.alias(name) for name, expr in join_keys.items()),
        encode_utf8(text).alias("data"),
    )
    duplicates = with_group_aggregates(
        checkpoint_with_salt(
            TwiceSeen.of(texts, min_chars, bits_per_line).suspects(texts)
        ),
        ["digest"],
        count("*").alias("n_documents"),
        (F.max if keep_last else F.min)("id").alias("keeper"),
        then=having(col("n_documents") >= min_documents),
    )
    lines_to_drop = (
        duplicates.filter(~col("id").eqNullSafe(col("keeper")))
        .groupBy(*join_keys)
        .agg(flatten(collect_set("lines")).alias("n_dropped"))
    )
    # `n_dropped` temporarily holds the line numbers to drop; the UDF replaces them with their count.
    joined = join_null_safe(docs, lines_to_drop.hint("shuffle_hash"), join_keys)
    return with_udf_columns(
        joined,
        _drop_lines,
        f"`{text}` string, n_lines bigint, n_dropped bigint",
        text,
        "n_dropped",
    )


@dataclass(frozen=True)
class TwiceSeen:
    """Bloom filter of line keys that appear in multiple texts. `n_words` is its size in words before folding."""

    folded: Broadcast
    n_words: int
    min_chars: int

    @classmethod
    def of(cls, texts: DataFrame, min_chars: int, bits_per_hash: float) -> "TwiceSeen":
        spark = texts.sparkSession
        n_shards = get_parallelism(spark)

        def build_packets(rows: Iterator[tuple]) -> Iterator[tuple]:
            return _build_shard_updates(
                (
                    _hash_key(key)
                    for (data,) in rows
                    for key in _index_lines_by_key(data, min_chars)
                ),
                n_shards,
            )

        packets = checkpoint(
            map_rows(
                texts.select("data"),
                build_packets,
                "shard int, hashes binary, repeats binary",
                n_shards,
            )
        )
        n_hashes = packets.agg(F.sum(octet_length("hashes") / 8)).first()[0] or 1
        shard_words = math.ceil(n_hashes * bits_per_hash / 64 / n_shards)
        by_shard = packets.repartition("shard").sortWithinPartitions("shard")
        build_filters = partial(
            _build_bloom_filters, n_shards=n_shards, shard_words=shard_words
        )
        nonzero = checkpoint(
            map_rows(by_shard, build_filters, "word bigint, bits bigint")
        )

        folded = np.zeros(
            max(1, min(nonzero.count(), BROADCAST_BYTES.of(spark) // 8)), np.int64
        )
        merged = (
            nonzero.groupBy((col("word") % len(folded)).alias("word"))
            .agg(bit_or("bits").alias("bits"))
            .toArrow()
        )
        folded[merged["word"].to_numpy()] = merged["bits"].to_numpy()
        return cls(
            spark.sparkContext.broadcast(folded), n_shards * shard_words, min_chars
        )

    def suspects(self, texts: DataFrame) -> DataFrame:
        """Return candidate duplicates: for each text, the digest and line numbers of every key matching the filter."""

        def probe(rows: Iterator[tuple]) -> Iterator[tuple]:
            words = self.folded.value
            for *row_key, data in rows:
                entries = list(_index_lines_by_key(data, self.min_chars).items())
                hashes = np.array([_hash_key(key) for key, _ in entries], np.int64)
                missing_bits = (
                    _bloom_masks(hashes)
                    & ~words[(hashes >> _WORD_SHIFT) % self.n_words % len(words)]
                )
                for key, line_numbers in map(
                    entries.__getitem__, np.flatnonzero(missing_bits == 0)
                ):
                    yield *row_key, hashlib.sha256(key).digest(), line_numbers

        return map_rows(
            texts, probe, "id bigint, text_hash bigint, digest binary, lines array<int>"
        )


def _index_lines_by_key(data: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Map each normalized line of at least `min_chars` characters to its line numbers."""
    index = defaultdict(list)
    for line_number, line in enumerate(data.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            index[key].append(line_number)
    return index


def _hash_key(key: bytes) -> int:
    return xxhash.xxh3_64_intdigest(key) >> 1


def _bloom_masks(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(1 << ((hashes[:, None] >> _BIT_SHIFTS) & 63), axis=1)


def _build_shard_updates(hashes: Iterator[int], n_shards: int) -> Iterator[tuple]:
    """Yield (shard, distinct hashes, repeated hashes) update packets for each batch of a task's hashes."""
    for batch in batched(hashes, _HASHES_PER_FLUSH):
        distinct, counts = np.unique(np.array(batch, np.int64), return_counts=True)
        shards = (distinct >> _WORD_SHIFT) % n_shards
        order = np.argsort(shards)
        for indices in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
            yield int(shards[indices[0]]), distinct[indices].tobytes(), distinct[
                indices[counts[indices] > 1]
            ].tobytes()


def _build_bloom_filters(
    packets: Iterator[tuple], n_shards: int, shard_words: int
) -> Iterator[tuple]:
    """Stream each shard's packets into its two filters and yield the nonzero words of the twice-seen filter."""

    def locate_bits(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.frombuffer(packed, np.int64)
        return (hashes >> _WORD_SHIFT) // n_shards % shard_words, _bloom_masks(hashes)

    for shard, shard_packets in groupby(packets, key=lambda packet: packet[0]):
        once_seen, twice_seen = np.zeros((2, shard_words), np.int64)
        for _, hashes, repeats in shard_packets:
            word_indices, masks = locate_bits(hashes)
            was_seen = (once_seen[word_indices] & masks) == masks
            np.bitwise_or.at(twice_seen, word_indices[was_seen], masks[was_seen])
            np.bitwise_or.at(twice_seen, *locate_bits(repeats))
            np.bitwise_or.at(once_seen, word_indices, masks)
        nonzero = np.flatnonzero(twice_seen)
        yield from zip(nonzero * n_shards + shard, twice_seen[nonzero])


def _drop_lines(text: str | None, line_numbers: np.ndarray | None) -> tuple:
    if line_numbers is None:
        return text, (text or "").count("\n") + 1, 0
    lines = text.split("\n")
    to_drop = set(line_numbers.tolist())
    return (
        "\n".join(line for i, line in enumerate(lines) if i not in to_drop),
        len(lines),
        len(to_drop),
    )
