"""Byte-level BPE as a streaming transducer, matching the output of the ``tokenizers`` library.

Further input can only change tokens within a lookahead distance determined by the merge list
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder computes that
lookahead once. It then keeps a sliding window a few times that size and emits every token far
enough from the window's end, so its state has constant size even for a gigabyte-long word. The
decoder only buffers an incomplete UTF-8 sequence, three bytes at most.

Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import codecs
import json
import struct
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from tallylake.llm.batches import BoundedCache, to_list_array, limit_arrow_batch_size
from tallylake.llm.columns import sanitize_text

# Byte-level pre-tokenization splits text into pieces to merge; L and N are letters and numbers.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
_CHUNK_SIZE = 1 << 14
_NO_MERGE_RANK = sys.maxsize


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model. `ranks` maps id pairs to merge ranks, `merged` maps ranks to ids."""

    token_bytes: dict[int, bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged: list[int]
    special_ids: dict[str, int]
    piece_pattern: str
    lookahead: int

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``tokenizer.json``. The file only needs to exist on the driver."""
        config = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        regular_tokens = ids.keys() - special_ids.keys()
        token_bytes = {
            ids[token]: bytes(map(char_to_byte.get, token)) for token in regular_tokens
        }
        token_bytes |= {i: content.encode() for content, i in special_ids.items()}
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            token_bytes,
            [ids[char] for char in byte_to_char],
            {(left, right): rank for rank, (left, right, _) in enumerate(merges)},
            [result for *_, result in merges],
            special_ids,
            _PRETOKENIZE_PATTERN.format(
                L=_character_class("L"), N=_character_class("N")
            ),
            compute_lookahead(merges, token_bytes),
        )


def compute_lookahead(
    merges: list[tuple[int, int, int]], token_bytes: dict[int, bytes]
) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    Instability starts at the end of the input and propagates left by one token whenever that token
    could merge with the unstable one after it. Merges apply in rank order, so the next step needs a
    later merge whose right operand was built from the token just passed. The lookahead is the
    length in bytes of the longest such chain.
    """
    left_child: dict[int, int | None] = {
        i: None for i, b in token_bytes.items() if len(b) == 1
    }
    chain_bytes = dict.fromkeys(token_bytes, 0)
    for left, right, result in merges:
        if left not in left_child or right not in left_child or result in left_child:
            raise ValueError(
                "each merge must make a new token from the results of earlier ones"
            )
        unstable_bytes, prefix = 0, right
        while prefix is not None:
            unstable_bytes = max(unstable_bytes, chain_bytes[prefix])
            prefix = left_child[prefix]
        chain_bytes[left] = max(
            chain_bytes[left], unstable_bytes + len(token_bytes[left])
        )
        left_child[result] = left
    return max(chain_bytes.values())


class Encoder:
    """Incrementally encodes text into token ids, packed as little-endian unsigned 32-bit integers.

    The combined output of `feed` and `finish` does not depend on chunk boundaries.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._pieces = regex.compile(vocabulary.piece_pattern, regex.V1).findall
        specials = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, specials)) or '(?!)'})"
        )
        self._special_reach = max(map(len, specials), default=1) - 1
        self._whole_pieces = BoundedCache(self._close_piece)
        self._unscanned = ""  # possible prefix of a special token
        self._unsplit = ""  # may be pre-tokenized differently once more text arrives
        self._unstable = b""  # trailing bytes of an incomplete piece

    def feed(self, chunk: str) -> bytes:
        """Consume a chunk of text and return the tokens that have become stable."""
        *segments, remainder = self._specials.split(self._unscanned + chunk)
        encoded = []
        for text, special in zip(segments[::2], segments[1::2]):
            encoded += self._split(text, last=True), _pack_ids(
                [self._vocabulary.special_ids[special]]
            )
        safe_end = max(len(remainder) - self._special_reach, 0)
        self._unscanned = remainder[safe_end:]
        return b"".join([*encoded, self._split(remainder[:safe_end], last=False)])

    def finish(self) -> bytes:
        """Flush the remaining tokens and reset the encoder."""
        remainder, self._unscanned = self._unscanned, ""
        return self._split(remainder, last=True)

    def encode(self, text: str) -> bytes:
        return b"".join([*map(self.feed, _iter_chunks(text)), self.finish()])

    def _split(self, text: str, last: bool) -> bytes:
        pieces, partial_piece, self._unsplit = (
            self._pieces(self._unsplit + text),
            "",
            "",
        )
        if pieces and not last:
            if len(pieces[-1]) > len("'ll"):
                # A run of one character class: buffer two characters so the regex resumes the run.
                run = pieces.pop()
                partial_piece, self._unsplit = run[:-2], run[-2:]
            else:
                pieces, self._unsplit = pieces[:-2], "".join(pieces[-2:])
        flushed_ids = (
            self._close_piece(pieces.pop(0)) if pieces and self._unstable else b""
        )
        complete_ids = b"".join(map(self._whole_pieces.__getitem__, pieces))
        return flushed_ids + complete_ids + self._extend_piece(partial_piece.encode())

    def _extend_piece(self, data: bytes) -> bytes:
        """Append bytes to the current piece and slide the window, emitting the stable tokens."""
        lookahead = self._vocabulary.lookahead
        token_bytes = self._vocabulary.token_bytes
        data = self._unstable + data
        start = 0
        stable_ids = []
        window_size = 4 * lookahead + 1
        while len(data) - start >= window_size:
            stable_end = start + window_size - lookahead
            for token in self._merge(data[start : start + window_size]):
                if start + len(token_bytes[token]) > stable_end:
                    break
                stable_ids.append(token)
                start += len(token_bytes[token])
        self._unstable = data[start:]
        return _pack_ids(stable_ids) if stable_ids else b""

    def _close_piece(self, suffix: str) -> bytes:
        stable_ids = self._extend_piece(suffix.encode())
        remainder, self._unstable = self._unstable, b""
        return stable_ids + _pack_ids(self._merge(remainder))

    def _merge(self, window: bytes) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until none applies."""
        get_rank = self._vocabulary.ranks.get
        merged = self._vocabulary.merged
        tokens = list(map(self._vocabulary.byte_ids.__getitem__, window))
        ranks = [get_rank(pair, _NO_MERGE_RANK) for pair in pairwise(tokens)]
        while ranks and (rank := min(ranks)) != _NO_MERGE_RANK:
            i = ranks.index(rank)
            tokens[i] = token = merged[rank]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], token), _NO_MERGE_RANK)
            if i < len(ranks):
                ranks[i] = get_rank((token, tokens[i + 1]), _NO_MERGE_RANK)
        return tokens


class Decoder:
    """Incrementally decodes token ids into text, buffering incomplete UTF-8 sequences."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._bytes_of = vocabulary.token_bytes.get
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self._characters.decode(b"".join(filter(None, map(self._bytes_of, ids))))

    def finish(self) -> str:
        """Flush any incomplete UTF-8 sequence as U+FFFD and reset the decoder."""
        return self._characters.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        return "".join(
            [*(self.feed(chunk.tolist()) for chunk in _iter_chunks(ids)), self.finish()]
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Encode each full text into an ``array<int>`` of token ids, adding or replacing `output`.

    A null or empty text gives an empty array. Special tokens in the text are mapped to their ids,
    but none are inserted. Rows are encoded independently, regardless of their other columns.
    """

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield _unpack_id_lists([encoder.encode(text.as_py()) for text in texts])

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(output, bpe_encode(sanitize_text(text_column)))


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode each array of token ids into text, adding or replacing `output`.

    A null or empty array gives an empty string. Null and unknown ids are skipped, special tokens
    are decoded to their strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = Decoder(vocabulary)

    def decode_row(ids: pa.ListScalar) -> str:
        return decoder.decode(ids.values.drop_null().to_numpy()) if ids.is_valid else ""

    # Avoid an iterator UDF: Spark would fuse it with the encoder, then encode again for the ids.
    @arrow_udf("string")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(map(decode_row, id_lists), pa.string())

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(output, bpe_decode(ids_column))


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    *,
    packed: bool = False,
) -> DataFrame:
    """Encode text into ``token_ids`` and decode those into ``decoded``, using one worker per task.

    With `packed`, the ids are ``binary``: little-endian unsigned 32-bit integers, the format that
    training data loaders memory-map. Both outputs replace existing columns of the same name.
    """

    @arrow_udf(f"token_ids {'binary' if packed else 'array<int>'}, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for texts in batches:
            ids = [encoder.encode(text.as_py()) for text in texts]
            decoded = pa.array(
                (decoder.decode(np.frombuffer(i, "<u4")) for i in ids), pa.string()
            )
            ids_array = pa.array(ids, pa.binary()) if packed else _unpack_id_lists(ids)
            yield pa.StructArray.from_arrays(
                [ids_array, decoded], ["token_ids", "decoded"]
            )

    limit_arrow_batch_size(docs.sparkSession)
    result = bpe_round_trip(sanitize_text(text_column))
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})


def _unpack_id_lists(packed: list[bytes]) -> pa.Array:
    return to_list_array(
        np.frombuffer(b"".join(packed), "<i4"), [len(ids) // 4 for ids in packed]
    )


def _iter_chunks(sequence: str | np.ndarray) -> Iterator:
    return (sequence[i : i + _CHUNK_SIZE] for i in range(0, len(sequence), _CHUNK_SIZE))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 upward."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _character_class(category: str) -> str:
    """Build a regex class for a Unicode category, minus characters too new for ``tokenizers``."""
    pattern = rf"\p{{{category}}}"
    all_chars = "".join(map(chr, range(0x40000)))
    new_chars = [
        c for c in regex.findall(pattern, all_chars) if unicodedata.category(c) == "Cn"
    ]
    unsupported = set(
        map(
            ord,
            normalizers.Replace(Regex(pattern), "").normalize_str("".join(new_chars)),
        )
    )
    if not unsupported:
        return pattern
    starts = sorted(
        code_point for code_point in unsupported if code_point - 1 not in unsupported
    )
    ends = sorted(
        code_point for code_point in unsupported if code_point + 1 not in unsupported
    )
    ranges = "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))
    # Check the bounding range first, so common characters skip the individual ranges.
    return f"[{pattern}--[{chr(starts[0])}-{chr(ends[-1])}&&[{ranges}]]]"


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            t[flag]
            for t in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
