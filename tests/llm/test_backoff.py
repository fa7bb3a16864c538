import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from tallylake.llm import backoff, queries, statements
from tallylake.llm.backoff import compute_backoff_scores
from tallylake.settings import overridden
from tests.comparison import QueryResult, assert_same_rows, in_order, get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import frame, prose


def count_ngrams(text: str | None, order: int) -> tuple[list[str], Counter]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    spans = ((i, i + n) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    return words, Counter({(): len(words)}) + Counter(
        tuple(words[a:b]) for a, b in spans
    )


def compute_reference_scores(
    rows: list[tuple], train_rows: list[tuple] | None, order: int
) -> list[tuple]:
    corpus_counts = sum(
        (count_ngrams(t, order)[1] for _, t in train_rows or rows), Counter()
    )
    expected = []
    for doc_id, text in rows:
        words, held_out = count_ngrams(text, order)
        held_out = Counter() if train_rows else held_out
        log_score = 0.0
        matched = [0] * (order + 1)
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            factor = 1.0
            while ngram and corpus_counts[ngram] == held_out[ngram]:
                ngram, factor = ngram[1:], factor * 0.4
            count = corpus_counts[ngram] - held_out[ngram] if ngram else 1
            log_score += math.log10(
                factor
                * count
                / max(corpus_counts[ngram[:-1]] - held_out[ngram[:-1]], 1)
            )
            matched[len(ngram)] += 1
        perplexity = 10 ** (-log_score / len(words)) if words else None
        expected.append((doc_id, len(words), log_score, perplexity, matched))
    return in_order(expected)


def test_score_matches_hand_computed_value(spark):
    train_df = frame(spark, [(1, "the cat sat"), (2, "The cat ran; a dog sat.")])
    [row] = compute_backoff_scores(
        frame(spark, [(9, "the cat sat dog sat down")]), train_df
    ).collect()
    factors = [2 / 9, 2 / 2, 1 / 2, 0.4**2 * 1 / 9, 0.4 * 1 / 1, 0.4**3 * 1 / 9]
    assert row.log10_score == pytest.approx(math.log10(math.prod(factors)))
    assert row.matched == [1, 2, 2, 1]


@pytest.mark.parametrize(("order", "other_corpus"), [(1, False), (4, False), (2, True)])
def test_scores_match_reference_on_edge_cases(
    shuffling_spark, monkeypatch, order, other_corpus
):
    monkeypatch.setattr(backoff, "_BLOCKS_PER_LOT", 1)
    rows = [
        *corpus.EDGE_CASE_ROWS,
        *((100 + n, prose(n % 20, 10 + n)) for n in range(30)),
    ]
    train_rows = [(None, prose(n, 200)) for n in range(10)] if other_corpus else None
    docs = corpus.add_colliding_columns(frame(shuffling_spark, rows)).repartition(3)
    train_df = frame(shuffling_spark, train_rows) if train_rows else None
    scores = compute_backoff_scores(docs, train_df, order=order, shard_ngrams=5000)
    assert_same_rows(
        in_order(scores.collect()), compute_reference_scores(rows, train_rows, order)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "?!")], [(1, "all alone, all alone")]]
)
def test_handles_corpus_with_no_training_ngrams(spark, rows):
    scores = compute_backoff_scores(frame(spark, rows), order=2)
    assert_same_rows(
        in_order(scores.collect()), compute_reference_scores(rows, None, 2)
    )


def test_aggregates_shard_counts_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = [(n, f"the {prose(n % 5, 4)} the") for n in range(20)]
    scores = compute_backoff_scores(frame(session, rows), order=2)
    assert_same_rows(
        in_order(scores.collect()), compute_reference_scores(rows, None, 2)
    )


def test_count_and_join_reuse_ngram_shuffle(spark):
    ngrams = backoff._extract_ngrams(
        backoff._tokenize_into_blocks(frame(spark, [(1, "a b a b")])), 2, shards=4
    )
    with overridden(spark, backoff._SEQUENTIAL_SHUFFLE_CONF):
        joined = backoff._join_ngram_counts(
            ngrams, backoff._count_ngrams(ngrams, 1), lots=2
        )
        joined.collect()
    plan = get_physical_plan(joined).partition("Initial Plan")[0]
    assert (plan.count("- Exchange"), plan.count("ReusedExchange")) == (2, 1)


def test_query_matches_reference_sql(spark):
    folder = corpus.get_sample_folder()
    answer = QueryResult.of(queries.language_model_scores(spark, folder), folder)
    answer.assert_same("FROM answer", statements.LANGUAGE_MODEL_SCORES_SQL)


def test_intermediate_tables_have_bounded_row_groups(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    text_expr = "array_join(sequence(id * 1000, id * 1000 + 999), ' ') AS text"
    docs = session.range(1200, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    paths = compute_backoff_scores(docs, order=1).inputFiles()
    footers = [
        pq.read_metadata(path.removeprefix("file://")).to_dict() for path in paths
    ]
    row_groups = [group for footer in footers for group in footer["row_groups"]]
    assert (
        max(column["num_values"] for group in row_groups for column in group["columns"])
        < 700_000
    )
