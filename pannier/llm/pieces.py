"""SentencePiece encoding and decoding: one Viterbi pass over each word, driven by an Aho-Corasick automaton.

For a unigram model the best path has the highest sum of piece scores. A BPE model scores merges instead,
so transitions are restricted to pairs of pieces that remain adjacent after merging. Exactly one path satisfies
this constraint, and it is the BPE encoding (Berglund and van der Merwe, Formalizing BPE Tokenization, 2023).
"""

import math
import os
import re
from array import array
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pannier.llm.frames import with_batch_udf_columns, with_udf_columns

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_NO_PIECE = -1
_BYTE_PENALTY = 10.0
_CACHE_ENTRIES = 400_000
_MAX_CACHED_CHARS = 5_000_000
# No piece crosses a boundary between matches of this pattern, so each match is encoded independently.
_WORD_PATTERN = re.compile(r" *+[^ \n]+| +|\n")


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces indexed by id, with plain spaces for U+2581. Control and byte ids have an empty piece."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    is_bpe: bool

    @classmethod
    def load(cls, model_path: str | None = None) -> "Vocabulary":
        """Load a lossless model (byte fallback, no normalisation). The default model is read from TOKENIZER_DIR."""
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = [
            "" if any(check(i) for check in special_checks) else model.id_to_piece(i)
            for i in ids
        ]
        pieces = [piece.replace(_SPACE_MARK, " ") for piece in pieces]
        scores = [model.get_score(i) for i in ids]
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

        probe = " A  ﬁ\n"
        preserves_text = model.normalize(probe).replace(_SPACE_MARK, " ") == f" {probe}"
        if not (
            preserves_text
            and all(map(model.is_byte, byte_ids))
            and all(map(_WORD_PATTERN.fullmatch, filter(None, pieces)))
        ):
            raise ValueError(
                f"{path} normalises text, lacks byte fallback or has pieces of several words"
            )
        # BPE merge ranks are integers, whereas unigram log probabilities are not.
        return cls(
            pieces, scores, byte_ids, is_bpe=all(score.is_integer() for score in scores)
        )

    def with_added(self, pieces: Iterable[str]) -> "Vocabulary":
        """Return a vocabulary for decoding, with `pieces` appended at the next available ids."""
        added = list(pieces)
        return Vocabulary(
            [*self.pieces, *added],
            [*self.scores, *[0.0] * len(added)],
            self.byte_ids,
            self.is_bpe,
        )

    def spell(self, ids: np.ndarray) -> str:
        """Decode ids to text. Null or out-of-range ids and invalid UTF-8 bytes become U+FFFD."""
        indices = np.where(
            (ids >= 0) & (ids < len(self.pieces)), ids, len(self.pieces)
        ).astype(np.int32)
        parts = pa.ListArray.from_arrays([0, len(ids)], self._spellings.take(indices))
        return pc.binary_join(parts, b"")[0].as_py().decode(errors="replace")

    @cached_property
    def _spellings(self) -> pa.Array:
        bytes_by_id = {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        return pa.array(
            [
                bytes_by_id.get(i, piece.encode())
                for i, piece in enumerate([*self.pieces, "\ufffd"])
            ]
        )


class PieceAutomaton:
    """An Aho-Corasick automaton over pieces.

    `longest[state]` is the longest piece that ends at the current input position, and `output_link[piece]`
    is the next shorter one.
    """

    def __init__(self, pieces: Mapping[str, int]):
        self.goto: list[dict[str, int]] = [{}]
        piece_by_state = {}
        for piece, piece_id in pieces.items():
            state = 0
            for character in piece:
                if character not in self.goto[state]:
                    self.goto[state][character] = len(self.goto)
                    self.goto.append({})
                state = self.goto[state][character]
            piece_by_state[state] = piece_id

        self.failure = [0] * len(self.goto)
        self.longest = [_NO_PIECE] * len(self.goto)
        self.output_link = [_NO_PIECE] * (max(pieces.values(), default=0) + 1)
        queue = deque(self.goto[0].values())
        while queue:
            state = queue.popleft()
            suffix_piece = self.longest[self.failure[state]]
            self.longest[state] = piece_by_state.get(state, suffix_piece)
            if state in piece_by_state:
                self.output_link[piece_by_state[state]] = suffix_piece
            for character, child in self.goto[state].items():
                self.failure[child] = self.step(self.failure[state], character)
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        while state and character not in self.goto[state]:
            state = self.failure[state]
        return self.goto[state].get(character, 0)


class _Cache(dict):
    """A bounded memoisation cache that evicts all entries when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: object) -> object:
        if len(self) >= _CACHE_ENTRIES:
            self.clear()
        self[key] = result = self._function(key)
        return result


class Encoder:
    """Encodes text as piece ids. Only the vocabulary is pickled: each task builds the automaton and bounded caches."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        piece_to_id = {piece: i for i, piece in enumerate(vocabulary.pieces) if piece}
        self._automaton = PieceAutomaton(piece_to_id)
        self._lengths = [len(piece) for piece in vocabulary.pieces]
        self._merge_scores = {
            piece: vocabulary.scores[i] for piece, i in piece_to_id.items()
        }
        self._path_scores = (
            [0.0] * len(self._lengths) if vocabulary.is_bpe else vocabulary.scores
        )
        self._byte_score = min(self._path_scores) - _BYTE_PENALTY
        self._steps, self._merges = _Cache(self._is_step), _Cache(self._list_merges)
        self._paths: dict[str, bytes] = {}
        self._n_remembered_chars = 0

    def __reduce__(self) -> tuple:
        return Encoder, (self.vocabulary,)

    def encode(self, text: str) -> np.ndarray:
        """Encode the text as is, without adding a leading space."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Encode a batch of texts, reusing cached segmentations of recently seen words."""
        if self._n_remembered_chars > _MAX_CACHED_CHARS:
            self._paths, self._n_remembered_chars = {}, 0
        words_per_text = [_WORD_PATTERN.findall(text) for text in texts]
        new_words = sorted(set().union(*words_per_text).difference(self._paths))
        self._paths.update(zip(new_words, self._best_paths(new_words)))
        self._n_remembered_chars += sum(map(len, new_words))
        return [
            np.frombuffer(b"".join(map(self._paths.__getitem__, words)), np.int32)
            for words in words_per_text
        ]

    def _best_paths(self, words: Iterable[str]) -> Iterator[bytes]:
        """Yield each word's best segmentation, resuming Viterbi after the prefix shared with the previous word.

        Each position stores the automaton state, the best path score, and that path's last piece as a backpointer.
        """
        automaton = self._automaton
        lengths = self._lengths
        scores = self._path_scores
        is_valid_transition = self._steps
        goto = automaton.goto
        longest = automaton.longest
        output_link = automaton.output_link
        states = [0]
        best_scores = [0.0]
        backpointers = [_NO_PIECE]
        prev_word = ""
        for word in words:
            prefix_len = 0
            for character, prev_character in zip(word, prev_word):
                if character != prev_character:
                    break
                prefix_len += 1
            del (
                states[prefix_len + 1 :],
                best_scores[prefix_len + 1 :],
                backpointers[prefix_len + 1 :],
            )

            state, prev_word = states[-1], word
            for character in word[prefix_len:]:
                state = goto[state].get(character) or automaton.step(state, character)
                score = best_scores[-1] + self._byte_score
                best_piece = _NO_PIECE
                piece = longest[state]
                # Scores are never positive, so a path that scores zero is already optimal.
                while piece != _NO_PIECE and score < 0.0:
                    start = len(best_scores) - lengths[piece]
                    if (
                        best_scores[start] + scores[piece] > score
                        and is_valid_transition[backpointers[start], piece]
                    ):
                        score = best_scores[start] + scores[piece]
                        best_piece = piece
                    piece = output_link[piece]
                states.append(state)
                best_scores.append(score)
                backpointers.append(best_piece)
            yield self._trace_back(word, backpointers)

    def _trace_back(self, word: str, backpointers: list[int]) -> bytes:
        """Return the packed ids of a word's best path. Characters that no piece covers use byte fallback."""
        path, end = [], len(word)
        while end:
            if (piece := backpointers[end]) == _NO_PIECE:
                end -= 1
                path += [
                    self.vocabulary.byte_ids[byte]
                    for byte in reversed(word[end].encode())
                ]
            else:
                path.append(piece)
                end -= self._lengths[piece]
        return array("i", path[::-1]).tobytes()

    def _is_step(self, transition: tuple[int, int]) -> bool:
        """Check whether a piece may follow another. For BPE, merging their characters must yield exactly that pair."""
        if not self.vocabulary.is_bpe:
            return True
        prev_piece, piece = transition
        left_merges = self._merges[prev_piece]
        right_merges = self._merges[piece]
        i = 0
        j = 0
        while True:
            (left_score, _, left_last), (right_score, right_first, _) = (
                left_merges[i],
                right_merges[j],
            )
            boundary_score = (
                self._merge_scores.get(left_last + right_first, -math.inf)
                if left_last
                else -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return right_first == self.vocabulary.pieces[piece]
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _list_merges(self, piece: int) -> list[tuple[float, str, str]]:
        """Run BPE on a piece in isolation. Return each merge's score with the first and last symbols prior to it."""
        symbols = [""] if piece == _NO_PIECE else list(self.vocabulary.pieces[piece])
        merges = []
        while True:
            scores = [
                self._merge_scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            merges.append((max(scores, default=-math.inf), symbols[0], symbols[-1]))
            if merges[-1][0] == -math.inf:
                return merges
            index = scores.index(merges[-1][0])
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text", verify: bool = False
) -> DataFrame:
    """Add `token_ids` and, with `verify`, a `round_trip` flag for whether they decode to the input. Needs no shuffle.

    Null text gives null and empty text gives no ids. Duplicate rows encode identically, texts are never truncated,
    and ties go to the longer last piece. The ids match the SentencePiece library, except that a literal U+2581
    uses byte fallback instead of being treated as a space, so that every text decodes losslessly.
    """
    encoder = Encoder(vocabulary)

    def encode_batch(texts: list[str | None]) -> list[tuple]:
        encoded = encoder.encode_all(f" {value}" if value else "" for value in texts)
        pairs = (
            (value, None if value is None else ids)
            for value, ids in zip(texts, encoded)
        )
        return [
            (ids, _decode(ids, vocabulary) == value) if verify else (ids,)
            for value, ids in pairs
        ]

    return with_batch_udf_columns(
        docs,
        encode_batch,
        "token_ids array<int>" + (", round_trip boolean" if verify else ""),
        text,
    )


def decode_texts(
    df: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids", into: str = "text"
) -> DataFrame:
    """Add the decoded text of each row's ids. Null stays null, control ids are skipped, invalid ids become U+FFFD."""
    return with_udf_columns(
        df, lambda value: (_decode(value, vocabulary),), f"`{into}` string", ids
    )


def _decode(ids: np.ndarray | None, vocabulary: Vocabulary) -> str | None:
    return None if ids is None else vocabulary.spell(ids).removeprefix(" ")
