import itertools
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pannier.llm.frames import read_corpus_table
from pannier.llm.jobs import tokenize_documents
from pannier.llm.pieces import (
    DEFAULT_MODEL,
    Encoder,
    PieceAutomaton,
    Vocabulary,
    decode_texts,
    encode_texts,
)
from pannier.session import create_local_df
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
)

PIECES = st.dictionaries(
    st.text("ab", min_size=1, max_size=4), st.floats(-9, -0.1), min_size=1
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


@given(PIECES, st.text("abc"))
def test_output_links_list_all_suffix_matches_longest_first(piece_scores, text):
    pieces, state = list(piece_scores), 0
    automaton = PieceAutomaton(
        {piece: piece_id for piece_id, piece in enumerate(pieces)}
    )
    for end, character in enumerate(text, 1):
        state = automaton.step(state, character)
        matches = []
        piece_id = automaton.longest[state]
        while piece_id >= 0:
            matches.append(pieces[piece_id])
            piece_id = automaton.output_link[piece_id]
        assert matches == sorted(
            filter(text[:end].endswith, pieces), key=len, reverse=True
        )


@given(PIECES, st.text("ab", min_size=1, max_size=9))
@settings(deadline=None)
def test_unigram_encoder_finds_highest_scoring_segmentation(piece_scores, text):
    scores = {"a": -5.5, "b": -5.5, **piece_scores}
    model = Vocabulary(list(scores), list(scores.values()), [], is_bpe=False)
    tokens = [model.pieces[i] for i in Encoder(model).encode(text)]
    splits = (
        offsets
        for n in range(len(text))
        for offsets in itertools.combinations(range(1, len(text)), n)
    )
    best_score = max(
        sum(
            scores.get(text[i:j], -1e9)
            for i, j in itertools.pairwise([0, *split, None])
        )
        for split in splits
    )
    assert "".join(tokens) == text and sum(map(scores.get, tokens)) == pytest.approx(
        best_score
    )


def test_tie_break_prefers_longer_last_piece():
    model = Vocabulary(["a", "aa"], [-1.5, -1.5], [], is_bpe=False)
    assert Encoder(model).encode("aaa").tolist() == [0, 1]


@given(
    st.lists(
        st.one_of(
            st.integers(259, 31_999),
            st.text(" \n\ta.=-é", max_size=20),
            st.text(max_size=3),
        )
    )
)
@settings(max_examples=1000, deadline=None)
def test_bpe_token_ids_match_sentencepiece(encoder, library, parts):
    text = "a" + "".join(
        encoder.vocabulary.pieces[part] if isinstance(part, int) else part
        for part in parts
    )
    assert encoder.vocabulary.spell(encoder.encode(text)) == text
    assert "▁" in text or encoder.encode(f" {text}").tolist() == library.encode(text)


def test_edge_case_texts_round_trip_without_shuffle(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        " <s> twice ",
        " <s> twice ",
        generate_text(30_000, 0),
        "ab" * 20_000,
    ]
    result = decode_texts(
        encode_texts(documents(spark, ((None, text) for text in texts)), vocabulary),
        vocabulary,
    )
    rows = result.collect()
    assert [row.text for row in rows] == texts and [
        row.token_ids for row in rows[:2]
    ] == [None, []]
    assert "Exchange" not in get_executed_plan(result)
    assert_conflicting_columns_preserved(result)
    assert encode_texts(documents(spark, []), vocabulary).collect() == []


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary):
    invalid_df = spark.sql("select cast(x'61ff62' as string) as text")
    assert (
        decode_texts(encode_texts(invalid_df, vocabulary), vocabulary).first().text
        == "a\ufffdb"
    )


def test_control_and_invalid_ids_decode_without_error(spark, vocabulary):
    tokens_df = create_local_df(
        spark,
        [([1, None, -5, 10**6, vocabulary.byte_ids[0xFF], 2],)],
        "token_ids array<int>",
    )
    assert decode_texts(tokens_df, vocabulary).first().text == "\ufffd" * 4


def test_job_matches_sentencepiece(spark, small_dir, library):
    result = tokenize_documents(spark, small_dir).join(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "full"
    )
    for row in result.collect():
        assert (row.token_ids, row.n_tokens, row.round_trip) == (
            library.encode(row.text),
            len(row.token_ids),
            True,
        )
