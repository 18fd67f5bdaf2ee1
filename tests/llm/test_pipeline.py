from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import read_texts
from tests.support import create_df, collect_sorted
from threadloom.llm import queries


def test_each_stage_consumes_previous_stage_output(spark, data_dir, tmp_path):
    docs_df = queries.read_table(spark, data_dir, "documents")
    expected_dtypes = docs_df.dtypes
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        stage_outputs.append(docs_df := spark.read.parquet(str(tmp_path / name)))
    filtered, line_deduped, near_deduped, mixed = (
        collect_sorted(df.select("doc_id", "text")) for df in stage_outputs[:-1]
    )

    kept_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, data_dir).filter("kept").collect()
    }
    assert filtered == [doc for doc in read_texts(data_dir) if doc[0] in kept_ids]
    assert (
        line_deduped
        == [(row[0], row[3]) for row in brute_force.without_repeated_lines(filtered)]
        != filtered
    )
    assert (
        near_deduped
        == [
            doc
            for doc, row in zip(line_deduped, brute_force.near_duplicates(line_deduped))
            if row[3]
        ]
        != line_deduped
    )
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(brute_force.split_words(text)) for _, text in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    ids = brute_force.token_ids(
        queries.PACK_TOKENIZER, [text for _, text in mixed], queries.PACK_END_ID
    )
    packed_lengths_df = (
        stage_outputs[-1].groupBy("doc_id", "row_id").sum("length").drop("row_id")
    )
    assert collect_sorted(packed_lengths_df) == [
        (doc_id, len(token_ids)) for (doc_id, _), token_ids in zip(mixed, ids)
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, large_dir, tmp_path, monkeypatch
):
    calls = []

    def run_pipeline(input_dir, last_condition):
        def make_stage(name, condition):
            return name, lambda spark, docs_df, sf_dir: calls.append(
                name
            ) or docs_df.select("doc_id").filter(condition)

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("first", "doc_id < 4"), make_stage("last", last_condition)],
        )
        return collect_sorted(corpus_pipeline.run(spark, input_dir, str(tmp_path)))

    with pytest.raises(Exception, match="the machine is gone"):
        run_pipeline(data_dir, "raise_error('the machine is gone') IS NULL")
    assert (
        run_pipeline(data_dir, "doc_id > 1")
        == run_pipeline(data_dir, "doc_id > 1")
        == [(2,), (3,)]
    )
    assert calls == ["first", "last", "last"]
    run_pipeline(large_dir, "doc_id > 1")
    assert calls[3:] == ["first", "last"]


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_end_to_end_on_edge_case_and_empty_tables(spark, request, tmp_path, name):
    request.getfixturevalue(name).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [(5, None)], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_doc_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    }
    assert packed_doc_ids == ({None, -4, 5, 2**62} if name == "odd_docs" else set())
