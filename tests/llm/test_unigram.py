import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallylake.llm import defaults, queries
from tallylake.llm.unigram import PieceCounter, count_tokens
from tests.llm import corpus

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
# Appending this protobuf field to a serialized SentencePiece model sets its type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path() -> str:
    return defaults.resolve_tokenizer_path(defaults.PIECE_MODEL)


@pytest.fixture(scope="module")
def library_count(model_path):
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(model.get_piece_size())
    ]
    unigram = Unigram(pieces, model.unk_id(), True)
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("ab▁é漢", max_size=24),
    st.booleans(),
)
def test_counts_match_tokenizers_for_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    unigram = Unigram([("<unk>", 0.0), *scores.items(), *BYTE_PIECES], 0, byte_fallback)
    assert PieceCounter(scores, byte_fallback).count(text) == len(
        unigram.tokenize(text)
    )


def test_tie_break_prefers_longest_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert PieceCounter(scores, byte_fallback=False).count("abcd") == 3


def test_short_text_counts_match_sentencepiece_best_path(model_path):
    with open(model_path, "rb") as file:
        model = SentencePieceProcessor(model_proto=file.read() + UNIGRAM_TRAINER_SPEC)
    counter = PieceCounter.of(model)
    suffixes = ["<s>", "<0x41>", "unbelievably", "Straße", "1,234.5"]
    for seed in range(300):
        text = f"{corpus.prose(seed, 20)} {random.Random(seed).choice(suffixes)}"
        # Use n-best encoding because SentencePiece's default encoder can return a slightly suboptimal path.
        best_path = model.nbest_encode(text, nbest_size=2)[0]
        assert counter.count(model.normalize(text)) == len(best_path)


@pytest.mark.parametrize("rows", [[], corpus.EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_counts_tokens_for_every_row_without_truncation(
    spark, model_path, library_count, rows
):
    docs = corpus.add_colliding_columns(corpus.frame(spark, rows))
    actual = count_tokens(docs, model_path, output="size").collect()
    expected = [(doc_id, text, library_count(text)) for doc_id, text in rows]
    assert corpus.to_multiset(
        (r.doc_id, r.text, r.size) for r in actual
    ) == corpus.to_multiset(expected)
    corpus.assert_colliding_columns_preserved(actual, "size")


def test_query_counts_match_tokenizers(spark, library_count):
    docs = pq.read_table(f"{corpus.get_sample_folder()}/documents.parquet").to_pylist()
    counts = dict(queries.token_counts(spark, corpus.get_sample_folder()).collect())
    assert counts == {doc["doc_id"]: library_count(doc["text"]) for doc in docs}
