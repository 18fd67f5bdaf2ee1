"""Tests for archive I/O and ingestion. All archive content, valid or malformed, is synthetic."""

from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward_tables import compress
from tests.support import (
    arrow_table,
    assert_same_rows,
    final_plan,
    create_df,
    read_table,
    collect_sorted,
)
from threadloom import schemas
from threadloom.operators.records import SUBMISSIONS
from threadloom.plans import ingest
from threadloom.sources.archives import (
    list_archives,
    read_lines,
    restore_files,
    write_lines,
)
from threadloom.sources.tables import Table


def lines_by_file(data_dir):
    files = read_table(data_dir, "dump_files").sort_by("file_name").to_pylist()
    return {
        file["file_name"]: brute_force.archive_lines(file["zst_bytes"])
        for file in files
    }


def numbered_posts(data_dir, prefixes, predicate, schema):
    lines = [
        line
        for name, lines in lines_by_file(data_dir).items()
        if name.startswith(prefixes)
        for line in lines
    ]
    posts = [brute_force.parse_post(line) for line in lines if predicate(line)]
    return arrow_table([post | {"num": num} for num, post in enumerate(posts)], schema)


def test_scan_returns_numbered_lines(spark, any_data_dir):
    files = lines_by_file(any_data_dir)
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    assert collect_sorted(ingest.scan_zst_lines(spark, any_data_dir)) == expected


def test_audit_counts_lines_by_status(spark, any_data_dir):
    expected = []
    for name, lines in lines_by_file(any_data_dir).items():
        counts = Counter(
            brute_force.classify_line(line, name.startswith("RC_")) for line in lines
        )
        expected.append(
            (name, len(lines), counts["kept"], counts["filtered"], counts["bad"])
        )
    assert collect_sorted(ingest.ingest_audit(spark, any_data_dir)) == expected


def test_ingests_submissions_for_selected_months(spark, any_data_dir):
    def passes_quality_filter(line):
        return brute_force.classify_line(line, is_comment=False) == "kept"

    expected = numbered_posts(
        any_data_dir,
        ("RS_2020-05", "RS_2020-06"),
        passes_quality_filter,
        schemas.SUBMISSIONS,
    )
    assert_same_rows(ingest.ingest_months(spark, any_data_dir).toArrow(), expected)


def test_ingests_unfiltered_comments_for_selected_months(spark, any_data_dir):
    def has_body(line):
        return "body" in (brute_force.parse_json_object(line) or {})

    expected = numbered_posts(
        any_data_dir, ("RC_2020-05", "RC_2020-06"), has_body, schemas.COMMENTS
    )
    assert_same_rows(
        ingest.ingest_comment_months_unfiltered(spark, any_data_dir).toArrow(), expected
    )


def test_large_archive_is_read_in_batches_and_repartitioned(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("threadloom.sources.archives.LARGE_ARCHIVE_BYTES", (0, 2_000))
    monkeypatch.setattr("threadloom.sources.archives._BATCH_BYTES", 1_000)
    lines = [
        f"línea {line_no}" if line_no % 9_000 else "x" * 300_000
        for line_no in range(20_000)
    ]
    (tmp_path / "large.zst").write_bytes(
        compress("\n".join(lines).encode(), window_log=31)
    )
    (tmp_path / "small.zst").write_bytes(compress(b"one\n"))
    lines_df = read_lines(spark, list_archives(spark, str(tmp_path)))
    assert collect_sorted(lines_df) == [
        *(("large.zst", line_no, line) for line_no, line in enumerate(lines)),
        ("small.zst", 0, "one"),
    ]
    assert (
        max(
            size
            for _, size in collect_sorted(
                lines_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < len(lines) / 2
    )


def test_small_file_listing_does_not_trigger_broadcast_of_lines(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    (tmp_path / "a.zst").write_bytes(compress(b"one\n"))
    lines_df = read_lines(spark, list_archives(spark, str(tmp_path)))
    assert "Broadcast" not in final_plan(lines_df.join(lines_df, "line"))


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.zst").write_bytes(compress(b"some line\n" * 100)[:-2])
    with pytest.raises(PythonException, match="cut off"):
        read_lines(spark, list_archives(spark, str(tmp_path))).count()


def test_written_archives_are_standard_zstd(spark, tmp_path):
    lines = ["", "", '"quoted"', " padded ", "return\r", "line separator"]
    file_names = write_lines(
        create_df(spark, zip([*lines, None]), "line string"), str(tmp_path)
    )
    actual = [
        line
        for name in file_names
        for line in brute_force.archive_lines((tmp_path / name).read_bytes())
    ]
    assert sorted(actual) == sorted(lines)


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain file name"):
        restore_files(
            create_df(spark, [("../outside.zst", b"")], schemas.ARCHIVE_FILES),
            str(tmp_path / "inside"),
        )
