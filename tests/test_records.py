"""Table-driven tests for record parsing and the quality filter. The malformed lines are synthetic."""

import pytest

from tests.awkward_tables import (
    MISSING,
    comment_line,
    malformed_variants,
    submission_line,
)
from tests.support import final_plan, create_df, collect_sorted
from threadloom import schemas
from threadloom.operators.records import (
    COMMENTS,
    SUBMISSIONS,
    select_kept_posts,
    parse_lines,
)
from threadloom.plans.ingest import filter_submissions

VALID_LINE = submission_line()

# Each case is (line, status with the quality filter on, reason with it on, status with it off).
SUBMISSION_CASES = [
    (VALID_LINE, "kept", None, "kept"),
    (f"\t{VALID_LINE} \r", "kept", None, "kept"),
    ('{"score": 1, ' + VALID_LINE[1:], "kept", None, "kept"),
    (submission_line(title="🙂" * 20), "filtered", "title", "kept"),
    (submission_line(title=" " * 21), "kept", None, "kept"),
    (submission_line(title=None), "bad", "title", "kept"),
    (submission_line(title=10**25), "bad", "title", "kept"),
    (submission_line(score=20), "filtered", "score", "kept"),
    (submission_line(score="21"), "kept", None, "kept"),
    (submission_line(score="NaN"), "bad", "score", "kept"),
    (submission_line(score=MISSING), "bad", "score", "kept"),
    (submission_line(num_comments=10.0), "filtered", "num_comments", "kept"),
    (submission_line(media={}), "filtered", "media", "filtered"),
    (
        '{"media": {"a": 1, "a": 2}, ' + submission_line(media=MISSING)[1:],
        "filtered",
        "media",
        "filtered",
    ),
    (
        '{"media": {"b": [{"a": 1, "a": 2}], "title": 0}, '
        + submission_line(media=MISSING)[1:],
        "filtered",
        "media",
        "filtered",
    ),
    (" { } ", "bad", "title", "bad"),
    (submission_line(media="null"), "filtered", "media", "filtered"),
    (submission_line(media=False), "filtered", "media", "filtered"),
    (submission_line(media=MISSING), "bad", "media", "bad"),
    (submission_line(media=MISSING, title="short"), "filtered", "title", "bad"),
    (submission_line(extra=float("nan")), "bad", "json", "bad"),
    (VALID_LINE[:-1] + ",}", "bad", "json", "bad"),
    (VALID_LINE + ',{"_seal":0}]', "bad", "json", "bad"),
    (None, "bad", "json", "bad"),
    *((line, "bad", "json", "bad") for line in malformed_variants(VALID_LINE)),
]
COMMENT_CASES = [
    (comment_line(), "kept", None, "kept"),
    (comment_line(body="b" * 20), "filtered", "body", "kept"),
    (comment_line(body=None), "bad", "body", "kept"),
    (comment_line(body=MISSING, title="t" * 30), "bad", "body", "bad"),
]


def create_lines_df(spark, lines):
    return create_df(
        spark,
        [("file", line_no, line) for line_no, line in enumerate(lines)],
        schemas.LINES,
    )


@pytest.mark.parametrize(
    "kind, cases", [(SUBMISSIONS, SUBMISSION_CASES), (COMMENTS, COMMENT_CASES)]
)
def test_parse_lines_assigns_status_and_reason(spark, kind, cases):
    lines_df = create_lines_df(spark, [case[0] for case in cases])
    strict_rows = parse_lines(lines_df, kind).orderBy("line_no").collect()
    lenient_rows = (
        parse_lines(lines_df, kind, quality_filter=False).orderBy("line_no").collect()
    )
    assert [
        (strict.line, strict.status, strict.reason, lenient.status)
        for strict, lenient in zip(strict_rows, lenient_rows)
    ] == cases


def test_unparseable_fields_are_null(spark):
    lines = [
        submission_line(score="-7", created_utc=2**62 + 1, upvote_ratio=1, author=""),
        submission_line(
            score=3e1, created_utc="12.0", upvote_ratio="0.25", author="null"
        ),
        submission_line(
            score=2**31, created_utc=1.5, upvote_ratio="Infinity", author=5
        ),
        submission_line(
            score=True, created_utc=[1], upvote_ratio={}, author={"name": "ann"}
        ),
    ]
    posts_df = select_kept_posts(
        parse_lines(create_lines_df(spark, lines), SUBMISSIONS, quality_filter=False)
    )
    assert collect_sorted(
        posts_df.select("line_no", "score", "created_utc", "upvote_ratio", "author")
    ) == [
        (0, -7, 2**62 + 1, 1.0, ""),
        (1, 30, 12, 0.25, "null"),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]


def test_json_is_parsed_once_without_python_udfs(spark, data_dir):
    plan = final_plan(filter_submissions(spark, data_dir))
    assert plan.count("from_json") == 1
    assert "Python" not in plan
