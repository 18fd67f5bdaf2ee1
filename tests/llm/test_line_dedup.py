from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
    uses_python_udf,
    read_texts,
)
from tests.support import final_plan, collect_sorted
from threadloom.llm import line_dedup, queries
from threadloom.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    build_keep_bitmaps,
)


def run_dedup_lines(docs):
    return collect_sorted(
        dedup_lines(docs).select("doc.doc_id", "n_lines", "n_dropped", "kept_text")
    )


def test_line_dedup_matches_brute_force(spark, data_dir):
    expected = brute_force.without_repeated_lines(read_texts(data_dir))
    result_df = queries.repeated_lines(spark, data_dir)
    assert collect_sorted(result_df) == [
        (*row[:3], brute_force.sha256(row[3])) for row in expected
    ]
    assert not uses_python_udf(final_plan(result_df))


def test_handles_edge_case_rows(odd_docs):
    assert run_dedup_lines(odd_docs) == sort_rows(
        brute_force.without_repeated_lines([row[:2] for row in edge_case_rows()])
    )


def test_preserves_other_columns_and_null_text(odd_docs):
    deduped_df = drop_repeated_lines(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_sorted(deduped_df.drop("text")) == collect_sorted(
        odd_docs.drop("text")
    )
    assert collect_sorted(deduped_df.filter("doc_id = 1").select("text")) == [(None,)]


def test_dedup_keys_lowercase_only_ascii_and_require_ten_code_points(spark):
    first = "ten chars!\nnine char\nÉcole de nuit\n\xa0padded line\nten chars!"
    second = "\tTEN CHARS! \nnine char\nécole de nuit\npadded line\nten chars!"
    assert run_dedup_lines(
        create_documents_df(spark, [(1, first), (2, second), (3, "Ten Chars!")])
    ) == [
        (1, 5, 0, first),
        (2, 5, 2, "nine char\nécole de nuit\npadded line"),
        (3, 1, 1, ""),
    ]


def test_bitmaps_run_length_encode_kept_lines(spark):
    docs = create_documents_df(
        spark,
        [(1, "common line"), (2, "common line\na\nb\ncommon line\ncommon line\nc")],
    )
    assert collect_sorted(
        build_keep_bitmaps(docs).select("row.doc_id", "run_starts", "run_lengths")
    ) == [(2, [1, 5], [2, 1])]


def test_skewed_line_is_distributed_across_range_partitions(
    spark, no_broadcasts, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (doc_id, f"{random_text(doc_id, 5)}\nthe same footer") for doc_id in range(600)
    ]
    docs = create_documents_df(spark, rows)
    assert run_dedup_lines(docs) == brute_force.without_repeated_lines(rows)
    by_partition = line_dedup._with_owners(
        line_dedup._line_hashes(docs, 10), 1_200
    ).groupBy(F.spark_partition_id())
    assert (
        max(size for _, size in collect_sorted(by_partition.agg(F.count("owner"))))
        < 300
    )


def test_handles_empty_input(no_docs):
    assert run_dedup_lines(no_docs) == []
