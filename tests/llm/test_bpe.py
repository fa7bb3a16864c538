import hashlib
import itertools
import json
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm import bpe, defaults, queries
from tests.comparison import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import frame

FRAGMENTS = [
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "'",
    "ll",
    "l",
    "s",
    "re",
    " ",
    "   ",
    "\n",
]
FRAGMENTS += [
    "\t",
    "the",
    "aaaa",
    "1234",
    "!?",
    "=====",
    "é",
    "漢",
    "👍",
    " ",
    "\x1c",
    "\x85",
    "²",
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return defaults.load_bpe_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(defaults.resolve_tokenizer_path(defaults.BPE_MODEL))


def encode_in_chunks(encoder: bpe.Encoder, text: str, chunk_size: int) -> list[int]:
    packed = [
        encoder.feed(text[i : i + chunk_size]) for i in range(0, len(text), chunk_size)
    ]
    return np.frombuffer(b"".join([*packed, encoder.finish()]), "<u4").tolist()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30),
    st.integers(1, 20),
)
def test_encoding_matches_reference_for_any_chunk_size(
    vocabulary, library, fragments, chunk_size
):
    text = "".join(fragments)
    assert (
        encode_in_chunks(bpe.Encoder(vocabulary), text, chunk_size)
        == library.encode(text).ids
    )


def test_pre_tokenization_matches_reference_for_each_character(vocabulary, library):
    code_points = itertools.chain(range(0xD800), range(0xE000, 0x34000))
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    pieces = regex.findall(vocabulary.piece_pattern, text, regex.V1)
    expected = [
        end - start for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert list(map(len, pieces)) == expected


@pytest.mark.parametrize("alphabet", "a|ab|etaoinsr|=-|-| |\n |01|ÃÂ|漢é".split("|"))
def test_streams_long_word_with_bounded_buffer(vocabulary, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=12_000))
    encoder, emitted = bpe.Encoder(vocabulary), []
    for end in range(500, len(text) + 1, 500):
        emitted += np.frombuffer(encoder.feed(text[end - 500 : end]), "<u4").tolist()
        buffered = len(text[:end].encode()) - sum(
            len(vocabulary.token_bytes[i]) for i in emitted
        )
        assert buffered <= 4 * vocabulary.lookahead + 64 < 3000
    assert (
        emitted + np.frombuffer(encoder.finish(), "<u4").tolist()
        == library.encode(text).ids
    )


def test_lookahead_equals_longest_merge_chain():
    token_bytes = {n: bytes([97 + n]) for n in range(4)} | {
        4: b"cd",
        5: b"bc",
        6: b"ab",
    }
    right_to_left_merges = [(2, 3, 4), (1, 2, 5), (0, 1, 6)]
    assert bpe.compute_lookahead(right_to_left_merges, token_bytes) == 3
    assert bpe.compute_lookahead(right_to_left_merges[::-1], token_bytes) == 1
    with pytest.raises(ValueError):
        bpe.compute_lookahead([(6, 2, 5)], token_bytes)


@pytest.mark.parametrize("seed", range(20))
def test_appending_text_preserves_tokens_before_lookahead_window(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 5:
        left, right = rng.randrange(len(tokens)), rng.randrange(len(tokens))
        if (merged := tokens[left] + tokens[right]) not in tokens and len(merged) < 5:
            merges.append((left, right, len(tokens)))
            tokens.append(merged)
    lookahead = bpe.compute_lookahead(merges, dict(enumerate(tokens)))

    def get_token_ends(word: tuple) -> list[int]:
        text = "".join(map(str, word))
        for left, right, merged_id in merges:
            text = text.replace(f"{left}{right}", str(merged_id))
        return list(itertools.accumulate(len(tokens[int(token)]) for token in text))

    for word in (tuple(rng.choices((0, 1), k=24)) for _ in range(100)):
        final_ends = get_token_ends(word)
        for prefix_len in range(len(word)):
            stable_ends = [
                end
                for end in get_token_ends(word[:prefix_len])
                if end <= prefix_len - lookahead
            ]
            assert stable_ends == final_ends[: len(stable_ends)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(50_250, 50_260) | st.integers(0, 50_256))
)
def test_incremental_decoding_matches_reference(vocabulary, library, ids):
    decoder = bpe.Decoder(vocabulary)
    text = "".join([*(decoder.feed([i]) for i in ids), decoder.finish()])
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer(tmp_path, library):
    spec = json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Vocabulary.from_file(str(tmp_path / "lower.json"))


@pytest.mark.parametrize("rows", [[], corpus.EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_rows_round_trip_and_are_encoded_once(spark, vocabulary, library, rows):
    encoded = bpe.encode(
        corpus.add_colliding_columns(frame(spark, rows)), vocabulary, output="key"
    )
    decoded = bpe.decode(encoded, vocabulary, "key", output="row")
    assert get_physical_plan(decoded).count("bpe_encode") <= 1
    actual = decoded.collect()
    assert corpus.to_multiset(row[:2] for row in actual) == corpus.to_multiset(rows)
    corpus.assert_colliding_columns_preserved(actual, "key", "row")
    for row in actual:
        assert (row.key, row.row) == (
            library.encode(row.text or "").ids,
            row.text or "",
        )


def test_round_trip_encodes_and_decodes_in_one_udf(spark, vocabulary, library):
    docs = frame(spark, corpus.EDGE_CASE_ROWS).selectExpr(
        "*", "0 AS token_ids", "0 AS decoded"
    )
    result = bpe.round_trip(docs, vocabulary)
    assert get_physical_plan(result).count("bpe_round_trip") == 1
    for _, text, ids, decoded in result.collect():
        assert (ids, decoded) == (library.encode(text or "").ids, text or "")


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = frame(
        spark, [(None,), ([],), ([None, 64, -1, 10**6],)], "token_ids array<int>"
    )
    assert [row.text for row in bpe.decode(ids_df, vocabulary).collect()] == [
        "",
        "",
        "a",
    ]


def test_query_digests_match_reference(spark, library):
    expected = []
    for doc in pq.read_table(
        f"{corpus.get_sample_folder()}/documents.parquet"
    ).to_pylist():
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids, False).encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert corpus.to_multiset(
        queries.bpe_round_trip(spark, corpus.get_sample_folder())
    ) == corpus.to_multiset(expected)
