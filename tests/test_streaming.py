from functools import partial

import pytest

from tests.awkward_tables import submission_line
from tests.support import (
    assert_same_rows,
    final_plan,
    create_df,
    run_sql,
    collect_sorted,
)
from threadloom import schemas
from threadloom.operators.records import SUBMISSIONS
from threadloom.plans import ingest_sql, streams
from threadloom.sources.tables import Table
from threadloom.streaming.monitors import DailyActivity, KeywordRanking, TopicTerms
from threadloom.streaming.posts import label_arriving, get_batch_labels, load_arriving
from threadloom.streaming.sinks import KeyedTable
from threadloom.streaming.sources import (
    read_parquet_stream,
    run_available_now,
    replay,
    create_stream_session,
)

POSTS_SCHEMA = (
    "topic int, created_utc bigint, author string, subreddit string, title string"
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the input directory, then run a streaming job from its checkpoint on all available data."""

    def append_and_run(job, rows, schema):
        input_dir = str(tmp_path / "inbox")
        if rows:
            create_df(spark, rows, schema).write.mode("append").parquet(input_dir)
        run_available_now(
            job(
                read_parquet_stream(spark, input_dir, schema),
                str(tmp_path / "progress"),
            )
        )

    return append_and_run


def test_streamed_submissions_are_written_exactly_once(spark, any_data_dir):
    table = streams.stream_ingest_submissions(spark, any_data_dir).toArrow()
    assert sorted(table["num"].to_pylist()) == list(range(len(table)))
    assert_same_rows(
        table.drop_columns("num"), run_sql(ingest_sql.KEPT_SUBMISSIONS, any_data_dir)
    )


def test_new_stream_is_not_treated_as_retry_of_previous_stream(spark, tmp_path):
    table = Table(spark, tmp_path, schemas.SUBMISSIONS)
    for post_id in ("first", "second"):
        lines_df = create_df(
            spark, [("a", 0, submission_line(id=post_id))], schemas.LINES
        )
        replay(lines_df, partial(load_arriving, table=table, kind=SUBMISSIONS))
    assert collect_sorted(table.read().select("num", "id")) == [
        (0, "first"),
        (1, "second"),
    ]


@pytest.mark.parametrize("recorded", [False, True])
def test_daily_counts_recover_from_failure_and_include_late_data(
    spark, tmp_path, deliver, dying_write, recorded
):
    activity = DailyActivity(spark, str(tmp_path / "days"))
    deliver(
        activity.follow,
        [(1, 10, "ann", "a"), (1, 400 * 86_400, None, None)],
        POSTS_SCHEMA,
    )
    with dying_write(recorded=recorded):
        deliver(
            activity.follow, [(1, 20, "ann", "b"), (1, 30, "bob", None)], POSTS_SCHEMA
        )
    deliver(activity.follow, [(1, 40, "bob", "b"), (1, None, "eve", "c")], POSTS_SCHEMA)
    assert [row[2:] for row in collect_sorted(activity.read())] == [
        (4, 2, 2),
        (1, 0, 0),
    ]


def test_keyword_ranking_recovers_from_failure_between_writes(
    spark, tmp_path, deliver, dying_write
):
    ranking = KeywordRanking(spark, str(tmp_path / "keywords"), ["ferry"])
    deliver(
        ranking.follow,
        [(1, 5, None, None, "ferry"), (2, 6, None, None, "crane")],
        POSTS_SCHEMA,
    )
    assert collect_sorted(ranking.read()) == [(1, 1, 5, 5, 1)]
    with dying_write("ranking"):
        deliver(
            ranking.follow,
            [(2, None, None, None, "ferry"), (2, 3, None, None, "ferry ferry")],
            POSTS_SCHEMA,
        )
    deliver(ranking.follow, [], POSTS_SCHEMA)
    assert collect_sorted(ranking.read()) == [(1, 1, 5, 5, 2), (2, 2, 3, 3, 1)]


def test_top_terms_are_updated_after_each_batch(spark, tmp_path, deliver):
    terms = TopicTerms(
        spark,
        str(tmp_path / "terms"),
        create_df(spark, [("the",)], schemas.STOP_WORDS),
        count=1,
    )
    deliver(
        terms.follow,
        [{"topic": 1, "title": "the ferry, the ferry, the ferry"}],
        POSTS_SCHEMA,
    )
    assert collect_sorted(terms.read()) == [(1, 1, "ferry", 1.0)]
    deliver(terms.follow, [{"topic": 1, "title": "crane " * 4}], POSTS_SCHEMA)
    assert collect_sorted(terms.read()) == [(1, 1, "crane", 0.8)]


def test_batch_key_range_is_pushed_down_to_label_scan(
    spark, tmp_path, deliver, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    spark.range(100).selectExpr("id num", "int(id % 3) topic").write.parquet(
        str(tmp_path / "labels")
    )
    labels_df = spark.read.parquet(str(tmp_path / "labels"))
    output_dir = str(tmp_path / "outbox")
    for rows in ([(97,), (100,)], [], [(5,)]):
        deliver(
            partial(label_arriving, outbox=output_dir, labels=labels_df),
            rows,
            "num bigint",
        )
    assert collect_sorted(spark.read.parquet(f"{output_dir}/*")) == [(5, 2), (97, 1)]
    plan = final_plan(
        get_batch_labels(create_df(spark, [(90,), (95,)], "num bigint"), labels_df)
    )
    assert "GreaterThanOrEqual(num,90), LessThanOrEqual(num,95)" in plan


def test_stream_session_inherits_config_and_isolates_overrides(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    stream_conf = create_stream_session(spark, 2).conf
    partitions_key = "spark.sql.shuffle.partitions"
    assert stream_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert (stream_conf.get(partitions_key), spark.conf.get(partitions_key)) == (
        "2",
        "8",
    )


def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("threadloom.streaming.sinks.COMPACT_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    for value, key in enumerate(["a", None, "a", "b", None]):
        table.upsert(create_df(spark, [(key, value)], "key string, value int"))
    assert collect_sorted(table.read()) == [(None, 4), ("a", 2), ("b", 3)]
    assert len(table.changes.folders()) <= 2
