"""The insults and the credential in this module are synthetic test data."""

import hashlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallylake.llm import defaults
from tallylake.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import to_multiset, insulting, prose

PASSWORD = hashlib.md5(b"3").hexdigest()
LABELLED = [(1000 + n, (prose if n % 5 else insulting)(n + 10, 40)) for n in range(200)]
DUPLICATE_ROWS = [
    (2000, LABELLED[1][1]),
    (2001, prose(1, 69_900)),
    (2002, LABELLED[2][1].upper().lower()),
]
LEAKED_SECRET_ROW = (3000, f"{prose(777, 30)} password={PASSWORD} {prose(778, 30)}")
ROWS = corpus.make_documents(
    [*LABELLED, *corpus.EDGE_CASE_ROWS, *DUPLICATE_ROWS, LEAKED_SECRET_ROW]
)


def write_corpus(folder, rows: list[tuple]) -> str:
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in LABELLED if rows]
    return corpus.write_tables(
        folder,
        documents=corpus.table(rows, corpus.DOCUMENTS_DDL),
        labels=corpus.table(labels, corpus.LABELS_DDL),
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Run the pipeline stages in order and return the input and each stage's output by name."""
    folder = write_corpus(tmp_path_factory.mktemp("corpus"), ROWS)
    docs = corpus.add_colliding_columns(defaults.read_table(spark, folder, "documents"))
    results = {"input": docs.collect()}
    schema = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, folder))
        results[name] = docs.collect()
    return results


def test_removes_only_toxic_documents(stages):
    removed = to_multiset(stages["input"]) - to_multiset(stages["toxicity"])
    assert sorted(row[0] for row in removed) == list(range(1000, 1200, 5))


def test_deduplication_keeps_one_document_per_cluster(stages):
    removed = to_multiset(r[:2] for r in stages["toxicity"]) - to_multiset(
        r[:2] for r in stages["near_duplicates"]
    )
    assert sorted(doc_id for doc_id, _ in removed.elements()) == [
        1,
        2,
        3,
        2000,
        2001,
        2002,
    ]


def test_redacts_secrets_and_updates_n_chars(stages):
    input_rows = stages["near_duplicates"]
    expected = [
        (row.doc_id, row.text and row.text.replace(PASSWORD, "[SECRET]"))
        for row in input_rows
    ]
    assert to_multiset(row[:2] for row in stages["secrets"]) == to_multiset(expected)
    assert all(
        r.n_chars == (None if r.text is None else len(r.text))
        for r in stages["secrets"]
    )


def test_mixing_upsamples_small_sources_and_downsamples_large_source(stages):
    mixed = to_multiset(stages["mixing"])
    [large_source] = {row.source for row in stages["secrets"] if row.doc_id == 9}
    assert {
        mixed[tuple(row)] for row in stages["secrets"] if row.source != large_source
    } == {3}
    assert {
        mixed[tuple(row)] for row in stages["secrets"] if row.source == large_source
    } == {0, 1}
    corpus.assert_colliding_columns_preserved(stages["mixing"])


def test_every_mixed_row_is_tokenized(stages):
    tokenizer = Tokenizer.from_file(defaults.resolve_tokenizer_path(defaults.BPE_MODEL))
    expected = [
        (row.doc_id, *tokenizer.encode(row.text or "").ids) for row in stages["mixing"]
    ]
    assert to_multiset(
        (row.doc_id, *row.token_ids) for row in stages["bpe"]
    ) == to_multiset(expected)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in stages["bpe"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
