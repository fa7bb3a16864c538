import pytest
from pyspark.sql.functions import lit

from tallylake.llm import queries, sketches
from tests.comparison import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import to_multiset, frame, prose


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def collect_estimates(spark, pairs: list[tuple], k: int) -> list:
    pairs_df = frame(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "n long, a string, b string",
    )
    sketches_df = pairs_df.withColumns(
        {column: sketches.sketch(column, k) for column in "ab"}
    )
    estimates_df = sketches_df.select(
        "n",
        sketches.estimate_jaccard("a", "b", k),
        sketches.estimate_containment("a", "b", k),
        sketches.distinct_shingles("a", k),
    )
    return [row[1:] for row in sorted(estimates_df.collect())]


def compute_exact_overlap(left: str | None, right: str | None) -> tuple:
    a, b = shingles(left), shingles(right)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_when_all_shingles_fit_in_sketch(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS[:-1],
        prose(5, 40),
        prose(5, 60),
        "two WORDS",
        "WORDS Two",
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert collect_estimates(spark, pairs, 128) == [
        pytest.approx(compute_exact_overlap(*pair)) for pair in pairs
    ]


def test_estimates_for_long_texts_are_within_tolerance(spark):
    words = prose(7, 30_000).split()
    pairs = [
        (" ".join(words[:10_000]), " ".join(words[offset:]))
        for offset in (0, 2500, 5000, 10_000)
    ]
    for (jaccard, containment, distinct_count), pair in zip(
        collect_estimates(spark, pairs, 512), pairs
    ):
        assert (jaccard, containment) == pytest.approx(
            compute_exact_overlap(*pair)[:2], abs=0.1
        )
        assert distinct_count == pytest.approx(
            compute_exact_overlap(*pair)[2], rel=0.15
        )


def test_containment_is_null_when_subset_is_too_small_to_estimate(spark):
    [(_, containment, _)] = collect_estimates(
        spark, [(prose(1, 5), prose(1, 70_000))], 16
    )
    assert containment is None


def test_merged_chunk_sketches_match_full_text_sketch(shuffling_spark):
    words = prose(9, 3000).split()
    chunks = [(1, " ".join(words[i : i + 104])) for i in range(0, 3000, 100)]
    chunks += [(2, " ".join(words)), (None, None), (None, ""), *chunks[:3]]
    sketches_df = frame(shuffling_spark, chunks).withColumn(
        "sketch", sketches.sketch("text")
    )
    merged_df = sketches.merge_sketches_by_key(
        corpus.add_colliding_columns(sketches_df), ["doc_id"]
    )
    assert "Partial" in get_physical_plan(merged_df).split("WindowGroupLimit")[-1]
    sketch_by_id = dict(merged_df.collect())
    assert (
        sketch_by_id[1] == sketch_by_id[2]
        and len(sketch_by_id[1]) == 128
        and sketch_by_id[None] == []
    )
    half_sketches = (
        sketches.sketch(lit(" ".join(half))) for half in (words[:1504], words[1500:])
    )
    assert (
        shuffling_spark.range(1)
        .select(sketches.merge_sketches(*half_sketches))
        .first()[0]
        == sketch_by_id[2]
    )


def test_compare_versions_works_per_row_and_preserves_other_columns(spark):
    texts = [*corpus.EDGE_CASE_TEXTS[:-1], prose(5, 40), prose(5, 60)]
    rows = 2 * [*zip(texts, texts[1:] + texts[:1], texts)]
    docs = corpus.add_colliding_columns(
        frame(spark, rows, "text string, draft string, twin string")
    )
    comparison_df = sketches.compare_versions(
        docs.withColumn("sketch", lit(0)), ["draft", "twin"]
    )
    corpus.assert_native_plan(comparison_df)
    assert (
        "Exchange" not in get_physical_plan(comparison_df)
        and comparison_df.columns.count("sketch") == 1
    )
    actual = comparison_df.collect()
    assert to_multiset(
        (row.text, row.draft, row.twin) for row in actual
    ) == to_multiset(rows)
    for row in actual:
        estimates = row.near_draft, row.contained_in_draft, row.distinct_shingles
        assert estimates == pytest.approx(compute_exact_overlap(row.text, row.draft))
        assert (row.twin_sketch, row.near_twin, row.contained_in_twin) == (
            row.sketch,
            1,
            1,
        )
    corpus.assert_colliding_columns_preserved(actual)
    assert sketches.compare_versions(docs.limit(0), ["draft"]).isEmpty()


def test_query_fingerprints_match_iff_shingle_sets_match(spark, tmp_path):
    texts = [*corpus.EDGE_CASE_TEXTS, prose(4, 50), prose(4, 50), prose(6, 20)]
    docs = corpus.table(corpus.make_documents(enumerate(texts)), corpus.DOCUMENTS_DDL)
    result_df = queries.document_fingerprints(
        spark, corpus.write_tables(tmp_path, documents=docs)
    )
    corpus.assert_native_plan(result_df)
    rows_with_shingles = [
        *zip(sorted(result_df.collect()), map(shingles, texts), strict=True)
    ]
    for row, row_shingles in rows_with_shingles:
        assert row.distinct_shingles == pytest.approx(len(row_shingles), rel=0.3)
        assert all(
            (row.fingerprint == r.fingerprint) == (row_shingles == other_shingles)
            for r, other_shingles in rows_with_shingles
        )
