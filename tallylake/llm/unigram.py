"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text, ordered by end position. The
Viterbi recurrence tracks only the best score and its piece count, over a window as long as the
longest piece. It stores no lattice, backpointers or token ids.

Segmentation follows the SentencePiece and ``tokenizers`` unigram models. A path replaces another
only if it scores strictly higher, so ties go to the path with the longest final piece. An
out-of-vocabulary character scores 10 less than the lowest-scoring piece. With byte fallback it
counts as one piece per UTF-8 byte; otherwise consecutive unknown characters are fused into one
piece. Scores are summed in double precision, as in ``tokenizers``.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tallylake.llm.batches import BoundedCache, limit_arrow_batch_size
from tallylake.llm.columns import sanitize_text

_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_FUSES = 0


class PieceCounter:
    """Counts the pieces in the highest-scoring segmentation of a normalized text."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._span = max(map(len, scores)) + 1
        # If no piece crosses a word boundary, words can be counted independently and cached.
        can_split = _SPACE in scores and not any(
            _SPACE in piece.lstrip(_SPACE) for piece in scores
        )
        self._words = re.compile(
            f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+" if can_split else "(?s).+"
        )
        self._word_counts = BoundedCache(self._viterbi)

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> PieceCounter:
        """Build a counter from a model. Control, unknown, byte and unused pieces never match text."""
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (i for i in ids if not any(check(i) for check in reserved_checks))
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, ids)))

    def count(self, normalized_text: str) -> int:
        return sum(
            map(self._word_counts.__getitem__, self._words.findall(normalized_text))
        )

    def _viterbi(self, text: str) -> int:
        span, last_end = self._span, -1
        best = [
            (0.0, 0, None)
        ] * span  # Ring buffer of (score, total pieces, pieces in last match)
        for end, (length, score, num_pieces) in self._matches(text):
            path_score, count, prev_num_pieces = best[(end - length) % span]
            path_score += score
            if end != last_end or path_score > best[end % span][0]:
                best[end % span] = (
                    path_score,
                    count + (num_pieces or prev_num_pieces != _FUSES),
                    num_pieces,
                )
                last_end = end
        return best[last_end % span][1]

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """Return all matches by end position, longest first. Every position has at least one."""
        vocab_matches = self._automaton.iter(text)
        if self._alphabet.issuperset(text):
            return vocab_matches
        unknown_matches = (
            (
                i,
                (
                    1,
                    self._unknown_score,
                    len(c.encode()) if self._byte_fallback else _FUSES,
                ),
            )
            for i, c in enumerate(text)
            if c not in self._alphabet
        )
        return heapq.merge(vocab_matches, unknown_matches, key=itemgetter(0))


def count_tokens(
    docs: DataFrame,
    model_path: str,
    text_column: str = "text",
    output: str = "n_tokens",
) -> DataFrame:
    """Add the token count of each full text as `output`, replacing any column of that name.

    The SentencePiece model file is only needed on the driver. It supplies the normalization rules
    and the pieces with their scores, which are treated as a unigram vocabulary regardless of the
    declared model type. Null and empty texts have 0 tokens. Rows are counted independently, without
    a shuffle.
    """
    model = SentencePieceProcessor(model_file=model_path)
    counter = PieceCounter.of(model)

    @arrow_udf("long")
    def count_pieces(texts: pa.Array) -> pa.Array:
        return pa.array(
            (counter.count(model.normalize(t.as_py())) for t in texts), pa.int64()
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(output, count_pieces(sanitize_text(text_column)))
