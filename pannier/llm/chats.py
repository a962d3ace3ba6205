"""Format chats as prefix trees, so that conversations with a common prefix share its tokens.

Sorting conversations by their turns puts them in depth-first order of the global prefix tree. They are then
range-partitioned and packed into trees that fit a training sequence, so a heavily skewed first turn or whole
conversation is spread across many tasks and trees.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pannier.functions.rows import map_rows
from pannier.llm.frames import having, checkpoint_with_salt, with_group_aggregates
from pannier.llm.pieces import Encoder, Vocabulary
from pannier.session import checkpoint

Turn = tuple[str, str]
Interval = tuple[int, int]

TRAINED_ROLE = "assistant"
# Opening and closing markers for the standard roles. The fallback markers delimit any other role's name and text.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
# Each marker is a single special token. Ids are assigned in this order, starting after the last vocabulary id.
MARKERS = [
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_ROLE_MARKERS,
]

TREE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "nodes array<struct<start:int, end:int, n_conversations:int, ancestors:array<struct<start:int, end:int>>>>, "
    "conversations array<struct<conv_id:bigint, node:int>>"
)
CONVERSATION_SCHEMA = "conv_id bigint, formatted string, turns array<struct<role:string,text:string>>, loss_text string"

_CONVERSATION_BATCH_SIZE = 500
_MARKER_PATTERN = "|".join(map(re.escape, MARKERS))
_ESCAPE_PATTERN = re.compile(rf"\\|(?={_MARKER_PATTERN}).")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Escape backslashes by doubling them, and markers by inserting a backslash after their first character."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into (role, text) turns."""
    turns, role = [], ""
    parts = re.split(f"({_MARKER_PATTERN})", formatted)
    for marker, content in zip(parts[1::2], map(unescape, parts[2::2])):
        if marker == FALLBACK_ROLE_MARKERS[0]:
            role = content
        elif marker == FALLBACK_ROLE_MARKERS[1] or marker in _ROLE_BY_MARKER:
            turns.append((_ROLE_BY_MARKER.get(marker, role), content))
    return turns


def build_prefix_trees(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    max_tokens: int = 8192,
    max_conversations: int = 256,
) -> DataFrame:
    """Pack (conv_id, turn, role, text) rows into prefix trees, returning one `TREE_SCHEMA` row per tree.

    Each node is a turn. Its tokens are stored once, in depth-first order, with `position_ids` relative to their
    conversation. They attend to the node's `ancestors` intervals and, causally, to the node itself. `loss_mask`
    covers assistant text only, and `n_conversations` is the weight of a shared node. Each conversation references
    its last node.

    A new tree is started when the current one is full. Conversations longer than `max_tokens` are not truncated.
    A null role or text is treated as an empty string. Turns are ordered by turn number (nulls last), then by role
    and text, and duplicate rows are kept as repeated turns. Each row with a null conv_id is a separate
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    encoder = Encoder(vocabulary)

    def pack_partition(conversations: Iterator[tuple]) -> Iterator[tuple]:
        tree = _PrefixTree()
        for conv_id, path in _tokenize_conversations(conversations, encoder):
            n_shared = tree.count_shared(path)
            n_added = sum(len(turn.ids) for turn in path[n_shared:])
            is_full = (
                len(tree.conversations) == max_conversations
                or n_added
                and tree.n_tokens + n_added > max_tokens
            )
            if tree.nodes and (is_full or not n_shared):
                yield tree.as_row()
                tree, n_shared = _PrefixTree(), 0
            tree.add(conv_id, path, n_shared)
        if tree.nodes:
            yield tree.as_row()

    return map_rows(
        _sort_depth_first(turns_df), pack_partition, TREE_SCHEMA, batch_rows=64
    )


def decode_conversations(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each conversation into a `CONVERSATION_SCHEMA` row from the tokens its last node attends to."""
    decode = vocabulary.with_added(MARKERS).spell

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for ids, loss_mask, nodes, conversations in rows:
            for conversation in conversations:
                node = nodes[conversation["node"]]
                indices = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in (*node["ancestors"], node)
                    ]
                )
                formatted = decode(ids[indices])
                loss_text = unescape(decode(ids[indices[loss_mask[indices]]]))
                yield conversation["conv_id"], formatted, parse_turns(
                    formatted
                ), loss_text

    input_df = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return map_rows(input_df, decode_partition, CONVERSATION_SCHEMA, batch_rows=256)


def _sort_depth_first(turns_df: DataFrame) -> DataFrame:
    """Group turns into one row per conversation. Only conversations that share a first turn need to be sorted."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn_struct = struct(
        isnull("turn").alias("is_unnumbered"), "turn", role, text
    ).alias("row")
    packed_df = turns_df.select(col("conv_id").cast("bigint"), turn_struct)
    by_conversation = packed_df.filter("conv_id is not null").groupBy("conv_id")

    def hash_turn(row: Column) -> Column:
        return xxhash64(row["role"], row["text"])

    first_turn_hash = F.min(
        struct("row.is_unnumbered", "row.turn", hash_turn(col("row")).alias("digest"))
    )["digest"]
    first_turns_df = checkpoint_with_salt(
        by_conversation.agg(first_turn_hash.alias("first"))
    )
    shared_prefix_df = with_group_aggregates(
        first_turns_df, ["first"], count("*").alias("n"), then=having("n > 1")
    )
    shared_prefix_df = checkpoint(shared_prefix_df.select("conv_id"))

    conversations_df = by_conversation.agg(
        sort_array(collect_list("row")).alias("turns")
    )
    sorted_df = (
        conversations_df.join(shared_prefix_df, "conv_id", "left_semi")
        .union(packed_df.filter("conv_id is null").select("conv_id", array("row")))
        .withColumn("path", transform("turns", hash_turn))
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )
    unique_prefix_df = conversations_df.join(shared_prefix_df, "conv_id", "left_anti")
    return sorted_df.union(unique_prefix_df).select(
        "conv_id", "turns.role", "turns.text"
    )


@dataclass(frozen=True)
class _FormattedTurn:
    turn: Turn
    ids: np.ndarray
    loss_mask: np.ndarray

    @classmethod
    def of(cls, turn: Turn, text_ids: np.ndarray, encoder: Encoder) -> "_FormattedTurn":
        role = turn[0]
        first_marker_id = len(encoder.vocabulary.pieces)
        *opening, closing = (
            [first_marker_id + MARKERS.index(marker)]
            for marker in ROLE_MARKERS.get(role, FALLBACK_ROLE_MARKERS)
        )
        if role not in ROLE_MARKERS:
            opening.insert(1, encoder.encode(escape(role)))
        ids = np.concatenate([*opening, text_ids, closing], dtype=np.int32)
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[1:-1] = role == TRAINED_ROLE
        return cls(turn, ids, loss_mask)


def _tokenize_conversations(
    conversations: Iterator[tuple], encoder: Encoder
) -> Iterator[tuple[int | None, list[_FormattedTurn]]]:
    """Tokenize each conversation's turns, encoding every distinct turn once per batch of conversations."""
    for batch in batched(conversations, _CONVERSATION_BATCH_SIZE):
        unique_turns = list(
            {turn for _, roles, texts in batch for turn in zip(roles, texts)}
        )
        encoded = encoder.encode_all(escape(text) for _, text in unique_turns)
        formatted = {
            turn: _FormattedTurn.of(turn, ids, encoder)
            for turn, ids in zip(unique_turns, encoded)
        }
        yield from (
            (conv_id, [formatted[turn] for turn in zip(roles, texts)])
            for conv_id, roles, texts in batch
        )


@dataclass
class _Node:
    number: int
    content: _FormattedTurn
    span: Interval
    ancestors: list[Interval]
    n_conversations: int = 0

    def visible(self) -> list[Interval]:
        """Return the intervals a child attends to: this node and its ancestors, with adjacent intervals merged."""
        if self.ancestors and self.ancestors[-1][1] == self.span[0]:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.span[1])]
        return [*self.ancestors, self.span]

    def position_ids(self) -> np.ndarray:
        return np.arange(len(self.content.ids), dtype=np.int32) + sum(
            end - start for start, end in self.ancestors
        )


@dataclass
class _PrefixTree:
    """A prefix tree built depth-first. `branch` is the path from the root to the latest conversation's last node."""

    nodes: list[_Node] = field(default_factory=list)
    branch: list[_Node] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].span[1] if self.nodes else 0

    def count_shared(self, path: list[_FormattedTurn]) -> int:
        return [
            *(
                node.content.turn == content.turn
                for node, content in zip(self.branch, path)
            ),
            False,
        ].index(False)

    def add(
        self, conv_id: int | None, path: list[_FormattedTurn], n_shared: int
    ) -> None:
        del self.branch[n_shared:]
        for content in path[n_shared:]:
            span = (self.n_tokens, self.n_tokens + len(content.ids))
            node = _Node(
                len(self.nodes),
                content,
                span,
                self.branch[-1].visible() if self.branch else [],
            )
            self.nodes.append(node)
            self.branch.append(node)
        for node in self.branch:
            node.n_conversations += 1
        self.conversations.append((conv_id, self.branch[-1].number))

    def as_row(self) -> tuple:
        return (
            np.concatenate([node.content.ids for node in self.nodes]),
            np.concatenate([node.position_ids() for node in self.nodes]),
            np.concatenate([node.content.loss_mask for node in self.nodes]),
            [(*node.span, node.n_conversations, node.ancestors) for node in self.nodes],
            self.conversations,
        )
