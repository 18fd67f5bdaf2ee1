"""Tests for distributed row numbering, skew handling and sampling, and for the physical plans that use them."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    final_plan,
    create_df,
    read_table,
    run_sql,
    collect_sorted,
)
from threadloom.operators.numbering import (
    sort_lines_within_partitions,
    number_lines,
    number_rows,
    number_rows_per_group,
)
from threadloom.operators.sampling import (
    default_fit_sample_size,
    random_sample,
    stride_sample,
)
from threadloom.operators.skew import lookup_join, shard_hot_keys, top_per_group
from threadloom.plans import (
    ingest,
    ingest_sql,
    selection,
    topics,
    topics_sql,
    vocabulary,
    vocabulary_sql,
)
from threadloom.runtime import checkpoint, ensure_checkpoint_dir
from threadloom.sources.archives import list_archives
from threadloom.sources.dataset import Dataset


def max_partition_size(df):
    return max(
        size for _, size in collect_sorted(df.groupBy(F.spark_partition_id()).count())
    )


def test_row_numbering_is_contiguous_across_partitions_and_splits_skewed_groups(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3_000).withColumn(
        "group", F.when(F.col("id") < 2_000, -1).otherwise(F.col("id") % 10)
    )
    global_df = number_rows(df, [F.desc("id")], "n", start=5)
    assert collect_sorted(global_df.select("n", "id")) == list(
        enumerate(range(2_999, -1, -1), 5)
    )
    per_group_df = number_rows_per_group(df, "group", ["id"], "n")
    assert collect_sorted(per_group_df.select("id", "n")) == [
        (i, i + 1 if i < 2_000 else i // 10 - 199) for i in range(3_000)
    ]
    assert max_partition_size(per_group_df) < 1_000


@pytest.mark.parametrize("interleaved", [False, True])
def test_number_lines_shuffles_only_when_partitions_interleave(spark, interleaved):
    lines_df = spark.range(30_000, numPartitions=7).selectExpr(
        "id",
        "string(2 - id div 10000) file_name",
        "id % 10000 line_no",
        "id % 3 > 0 kept",
    )
    sorted_df = checkpoint(
        sort_lines_within_partitions(
            lines_df.repartition(3) if interleaved else lines_df, "kept"
        )
    )
    numbered_df = number_lines(
        sorted_df.filter("kept"), [F.desc("file_name")], "num", start=5
    ).select("num", "id")
    assert collect_sorted(numbered_df) == list(
        enumerate((i for i in range(30_000) if i % 3), 5)
    )
    assert final_plan(numbered_df).count("partitioning(") == interleaved


def test_timeline_does_not_reshuffle_sorted_posts(spark, data_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = final_plan(topics.cumulative_timeline(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_requested_archives_are_restored(spark, awkward_dir):
    archive_dir = Dataset(spark, awkward_dir).archive_folder(["RS_2020-06", "RC_"])
    assert [archive.file_name for archive in list_archives(spark, archive_dir)] == [
        "RC_2020-06_0.zst",
        "RS_2020-06_0.zst",
    ]


def test_top_per_group_handles_large_limit_on_skewed_group(spark):
    df = spark.range(5_000).withColumn("group", F.lit(0))
    assert collect_sorted(
        top_per_group(df, ["group"], ["id"], 1_500).drop("group")
    ) == [(i, i + 1) for i in range(1_500)]


def test_hot_keys_are_split_into_bounded_shards(spark):
    df = spark.range(3_000).withColumn(
        "key", F.when(F.col("id") < 1_000, 0).when(F.col("id") < 2_000, F.col("id"))
    )
    sharded_df, lookup_df = shard_hot_keys(
        df, spark.range(2).toDF("key"), ["key"], ["id"], shard_rows=100
    )
    assert (
        max(
            row[2] for row in collect_sorted(sharded_df.groupBy("key", "shard").count())
        )
        < 150
    )
    assert collect_sorted(lookup_df) == [*((0, shard) for shard in range(10)), (1, 0)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_oversized_lookup_falls_back_to_sort_merge_join(spark, monkeypatch, how):
    monkeypatch.setattr("threadloom.operators.skew.BROADCAST_BYTES", 1_000)
    monkeypatch.setattr("threadloom.operators.skew.JOIN_SHARD_ROWS", 20)
    df = create_df(
        spark,
        enumerate(["hot"] * 200 + [None] * 100 + ["cold", "absent"]),
        "num bigint, key string",
    )
    lookup_df = create_df(
        spark,
        [("hot", "x" * 2_000), ("cold", None), (None, "never")],
        "key string, value string",
    )
    joined_df = lookup_join(df, lookup_df, "key", ["num"], how)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))
    assert "SortMergeJoin" in final_plan(joined_df)


@pytest.mark.parametrize(
    "query, statement",
    [
        (ingest.upsert_submissions, ingest_sql.SUBMISSIONS_AFTER_MERGE),
        (topics.reply_topics, topics_sql.COMMENT_THREADS),
        (topics.cluster_authors, topics_sql.AUTHORS_PER_TOPIC),
        (vocabulary.cluster_tfidf, vocabulary_sql.TFIDF_MATRIX),
    ],
    ids=["merge", "replies", "authors", "tfidf"],
)
def test_queries_match_reference_sql_without_broadcasts(
    spark, awkward_dir, no_broadcasts, configure, query, statement
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        query(spark, awkward_dir).toArrow(), run_sql(statement, awkward_dir)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "GreaterThan(score,20), GreaterThan(num_comments,10)" in final_plan(
        selection.engaged_ids(spark, data_dir)
    )
    assert "ReadSchema: struct<num:bigint>" in final_plan(
        topics.topic_sizes(spark, data_dir)
    )


def test_top_terms_applies_partial_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 50, Partial" in final_plan(
        vocabulary.top_terms(spark, data_dir)
    )


def test_checkpoint_keeps_iterative_self_joins_plannable(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(18):
        df = checkpoint(df.join(df, "id").join(df, "id"))
    assert df.count() == 3


def test_non_local_master_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("size", [0, 1, 777, 4_999, 5_000, 9_000])
def test_random_sample_has_exact_size_and_is_independent_of_partitioning(spark, size):
    df = spark.range(-100, 14_900, 3).toDF("num")
    sample = collect_sorted(random_sample(df, size))
    assert len(set(sample)) == len(sample) == min(size, 5_000)
    assert collect_sorted(random_sample(df.repartition(5), size)) == sample


def test_random_sample_is_uniform_and_depends_on_seed(spark, data_dir):
    nums = np.sort(read_table(data_dir, "submissions")["num"])
    is_sampled = np.isin(nums, collect_sorted(selection.random_sample(spark, data_dir)))
    assert is_sampled.sum() == default_fit_sample_size(len(nums)) == -(-len(nums) // 10)
    for decile in np.array_split(is_sampled, 10):
        assert abs(decile.sum() - len(decile) / 10) <= 4 * np.sqrt(len(decile) / 10)
    df = spark.range(1_000).toDF("num")
    assert (
        len(
            set(collect_sorted(random_sample(df, 100, seed=1)))
            & set(collect_sorted(random_sample(df, 100, seed=2)))
        )
        < 25
    )


@pytest.mark.parametrize(
    "start, stop, step", [(0, 100, 2), (3, 8, 1), (1, 9, 3), (0, 4, 2), (0, 0, 1)]
)
def test_stride_sample_slices_by_row_position(spark, start, stop, step):
    nums = [i**3 for i in range(-2, 9)]
    sample_df = stride_sample(
        create_df(spark, zip(reversed(nums)), "num bigint"), start, stop, step
    )
    assert [num for num, _ in collect_sorted(sample_df)] == nums[start:stop:step]
