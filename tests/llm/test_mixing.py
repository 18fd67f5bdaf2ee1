import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    uses_python_udf,
    read_texts,
)
from tests.support import final_plan, create_df, collect_sorted
from threadloom.llm import queries
from threadloom.llm.mixing import (
    MixSettings,
    mix_sources,
    plan_mix,
    round_robin_weights,
    sainte_lague,
)
from threadloom.llm.queries import MIX, MIX_WEIGHTS


def assert_on_target(rows, shards=1):
    """Assert that ``(source, size, source_size, target, copies)`` rows meet each source's target within tolerance."""
    by_source = defaultdict(list)
    for source, *row in rows:
        by_source[source].append(row)
    sizes = {
        source: sum(row[0] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in brute_force.mix_targets(sizes).items():
        doc_sizes, source_sizes, targets, copies = zip(*by_source[source])
        assert set(source_sizes) == {sizes[source]}
        assert targets == pytest.approx([target] * len(targets), rel=1e-12)
        nonempty_copies = [count for size, count in zip(doc_sizes, copies) if size]
        assert (
            max(copies) <= 2
            and max(nonempty_copies, default=0) - min(nonempty_copies, default=0) <= 1
        )
        sampled_size = sum(size * count for size, count in zip(doc_sizes, copies))
        assert (
            abs(sampled_size - target)
            <= shards * max(doc_sizes) / 2
            + 0.002 * sum(sizes.values()) / len(sizes)
            + 1
        )


def collect_mix_plan(docs, settings=MIX, size=None):
    plan = plan_mix(docs, round_robin_weights(docs, MIX_WEIGHTS), settings, size)
    return collect_sorted(
        plan.select(
            "doc.doc_id", "doc.source", "size", "source_size", "target", "copies"
        )
    )


def test_source_mix_meets_targets(spark, data_dir):
    mix_df = queries.source_mix(spark, data_dir)
    assert collect_sorted(mix_df.select("doc_id", "size")) == [
        (doc_id, len(brute_force.split_words(text)))
        for doc_id, text in read_texts(data_dir)
    ]
    assert_on_target(
        collect_sorted(
            mix_df.select("source", "size", "source_size", "target", "copies")
        )
    )
    assert mix_df.filter("taken != copies * size").isEmpty()
    assert not uses_python_udf(final_plan(mix_df))


def test_handles_edge_case_rows(odd_docs):
    rows = collect_mix_plan(odd_docs)
    assert len(rows) == len(edge_case_rows())
    assert_on_target([row[1:] for row in rows])


def test_skewed_source_is_sharded_and_sampling_is_deterministic_per_seed(
    spark, no_broadcasts
):
    source = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        (F.col("id") % 7).cast("string")
    )
    docs = spark.range(4_000).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    settings = replace(MIX, shard_docs=200)
    size = F.col("doc_id") % 90 + 10
    rows = collect_mix_plan(docs, settings, size)
    assert_on_target([row[1:] for row in rows], shards=10)
    assert collect_mix_plan(docs.repartition(3), settings, size) == rows
    assert collect_mix_plan(docs, replace(settings, seed=1), size) != rows


def test_handles_many_rows_with_same_id_and_size(spark):
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    docs = spark.range(3_000).select(
        "id", doc_id, (2 - F.col("id") % 3).cast("string").alias("source")
    )

    def collect_plan(df):
        plan = plan_mix(df, round_robin_weights(df, MIX_WEIGHTS), MIX, F.lit(10))
        return collect_sorted(
            plan.select(
                "doc.id", "doc.source", "size", "source_size", "target", "copies"
            )
        )

    rows = collect_plan(docs)
    assert [row[0] for row in rows] == list(range(3_000))
    assert {row[-1] for row in rows[::3]} == {0, 1}
    assert_on_target([row[1:] for row in rows])
    assert collect_plan(docs.repartition(5)) == rows


def test_does_not_shuffle_document_text(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    plan = final_plan(mix_sources(docs, round_robin_weights(docs, MIX_WEIGHTS), MIX))
    assert "partitioning" not in plan and plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "votes, seats",
    [
        ([53, 24, 23], 7),
        ([5, 5, 5, 0], 4),
        ([1, 1000], 1),
        ([random.Random(n).random() ** 4 for n in range(40)], 1_234),
    ],
)
def test_sainte_lague_matches_brute_force(spark, votes, seats):
    parties_df = create_df(
        spark, enumerate(map(float, votes)), "party int, votes double"
    )
    actual = collect_sorted(
        sainte_lague(parties_df, "party", "votes", seats).select("party", "seats")
    )
    assert [count for _, count in actual] == brute_force.allocate_sainte_lague(
        votes, seats
    )


def test_upsamples_whole_rows_and_drops_unweighted_sources(spark, odd_docs):
    weights_df = create_df(
        spark,
        [("Books", 1.0), (None, 3.0), ("web", None), ("absent", 9.0)],
        "source string, weight double",
    )
    mixed_df = mix_sources(odd_docs, weights_df, MixSettings(budget=5, max_copies=3))
    assert mixed_df.columns == odd_docs.columns
    assert Counter(collect_sorted(mixed_df.select("doc_id", "source"))) == {
        (-4, "Books"): 3,
        (2**62, "Books"): 3,
        (None, None): 3,
    }


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert collect_mix_plan(no_docs) == []
    assert collect_mix_plan(create_documents_df(spark, [(1, None, "a")])) == [
        (1, "a", 0, 0, 0.0, 0)
    ]
