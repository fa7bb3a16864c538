from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from tallylake.llm import mixing, queries
from tallylake.llm.columns import word_count
from tests.comparison import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import to_multiset, frame

SOURCES_DDL = "source string, source_size long, weight double"


def compute_reference_allocation(sources: list[tuple], share=1, max_rate=3) -> dict:
    """Allocate the budget by weight, repeatedly capping at max_rate and redistributing the rest."""
    targets = {name: 0 for name, *_ in sources}
    budget = Fraction(share) * sum(size for _, size, _ in sources)
    uncapped = {
        name: (size, Fraction(weight))
        for name, size, weight in sources
        if (weight or 0) > 0
    }
    while uncapped:
        budget_per_weight = budget / sum(weight for _, weight in uncapped.values())
        over_cap = [
            name
            for name, (size, weight) in uncapped.items()
            if weight * budget_per_weight > max_rate * size
        ]
        if not over_cap:
            targets |= {
                name: weight * budget_per_weight
                for name, (_, weight) in uncapped.items()
            }
            break
        for name in over_cap:
            targets[name] = max_rate * uncapped.pop(name)[0]
            budget -= targets[name]
    return {name: float(target) for name, target in targets.items()}


@pytest.mark.parametrize("share", [0.5, 1, 10])
def test_redistributes_targets_until_none_exceeds_cap(shuffling_spark, share):
    sources = [
        ("tiny", 10, 5.0),
        ("over only after resharing", 700, 2.0),
        ("large", 9000, 1.0),
        ("empty", 0, 5.0),
        ("unwanted", 50, 0.0),
        ("unweighed", 50, None),
        (None, 2000, 2.0),
    ]
    rates = mixing.compute_sampling_rates(
        frame(shuffling_spark, sources, SOURCES_DDL), share=share
    ).collect()
    assert {r.source: r.target for r in rates} == pytest.approx(
        compute_reference_allocation(sources, share)
    )
    assert all(
        r.rate <= 3 and r.rate * r.source_size == pytest.approx(r.target) for r in rates
    )


def test_assigns_weights_by_name_or_in_code_point_order_with_nulls_last(spark):
    names = ["src10", None, "src2", "Z", "é", "\U0001f600", "￿"]
    sources = frame(
        spark, [(name, 1) for name in names], "source string, source_size long"
    )
    round_robin = {
        r.source: r.weight
        for r in mixing.assign_weights_round_robin(sources, [5, 2, 1]).collect()
    }
    assert [round_robin[name] for name in names] == [2, 5, 1, 5, 5, 1, 2]
    by_name_df = mixing.assign_weights_by_name(sources, {"Z": 3}, others=0.5)
    assert to_multiset(by_name_df.select("weight")) == {(3.0,): 1, (0.5,): 6}


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_copy_count_is_stochastically_rounded_rate(request, session):
    source = when(col("id") % 4 == 0, "rare").otherwise("hot").alias("source")
    docs = request.getfixturevalue(session).range(20_000).select("id", source)
    docs = docs.withColumnRenamed("id", "doc_id")
    weighted_df = mixing.assign_weights_by_name(
        mixing.compute_source_sizes(docs, lit(1)), {"rare": 3, "hot": 2}
    )
    rates = mixing.compute_sampling_rates(weighted_df)
    mixed = to_multiset(mixing.resample_sources(docs, rates))
    rare_counts, hot_counts = (
        [n for (_, s), n in mixed.items() if s == name] for name in ("rare", "hot")
    )
    assert (set(rare_counts), set(hot_counts)) == ({2, 3}, {1})
    assert (sum(rare_counts), sum(hot_counts)) == pytest.approx(
        (12_000, 8_000), rel=0.02
    )
    assert to_multiset(mixing.resample_sources(docs.repartition(5), rates)) == mixed
    assert to_multiset(mixing.resample_sources(docs, rates, seed=1)) != mixed
    assert (
        "hashpartitioning" in get_physical_plan(mixing.resample_sources(docs, rates))
    ) == (session != "spark")


def test_preserves_edge_case_rows_and_colliding_columns(spark):
    rows = corpus.make_documents(corpus.EDGE_CASE_ROWS)
    docs = corpus.add_colliding_columns(frame(spark, rows, corpus.DOCUMENTS_DDL))
    sources = mixing.assign_weights_by_name(
        mixing.compute_source_sizes(docs, word_count("text")), {}, others=1
    )
    rates = mixing.compute_sampling_rates(sources, share=2, max_rate=2).filter(
        "NOT source <=> 'a'"
    )
    mixed = mixing.resample_sources(docs, rates)
    assert mixed.columns == docs.columns
    assert to_multiset(mixed) == {
        row: 2 * n for row, n in to_multiset(docs).items() if row[3] != "a"
    }
    corpus.assert_colliding_columns_preserved(
        mixing.with_copy_counts(docs, rates).collect(), "target", "copies"
    )


@pytest.mark.parametrize("count", [0, len(corpus.EDGE_CASE_TEXTS)])
def test_query_computes_size_of_every_document(spark, tmp_path, count):
    rows = corpus.make_documents(enumerate(corpus.EDGE_CASE_TEXTS[:count]))
    folder = corpus.write_tables(
        tmp_path, documents=corpus.table(rows, corpus.DOCUMENTS_DDL)
    )
    result = queries.source_mixture(spark, folder)
    corpus.assert_native_plan(result)
    sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, *_ in rows}
    totals = {
        name: sum(sizes[r[0]] for r in rows if r[3] == name) for name in (*"abc", None)
    }
    targets = compute_reference_allocation(
        [(*total, weight) for total, weight in zip(totals.items(), (5, 2, 1, 5))]
    )
    actual = result.collect()
    assert {r.doc_id: r.size for r in actual} == sizes
    for row in actual:
        assert row.source_size == totals[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
