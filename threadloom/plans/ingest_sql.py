"""DuckDB reference SQL for the ingestion queries."""


def _json_string(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN json_extract_string(doc, '$.{key}') END"


def _json_number(key: str) -> str:
    return f"TRY_CAST(json_extract_string(doc, '$.{key}') AS DOUBLE)"


def _json_integer(key: str, data_type: str) -> str:
    return f"CASE WHEN {_json_number(key)} % 1 = 0 THEN TRY_CAST({_json_number(key)} AS {data_type}) END"


def _json_documents(lines_table: str) -> str:
    return f"""(
        SELECT file_name, line_no, CASE WHEN json_type(value) = 'OBJECT' THEN value END AS doc
        FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS value FROM {lines_table})
    )"""


_SUBMISSION_LINES = f"""
SELECT *, verdict[1] AS status, verdict[2] AS reason
FROM (
    SELECT *, CASE
        WHEN doc IS NULL THEN ['bad', 'json']
        WHEN {_json_string("title")} IS NULL THEN ['bad', 'title']
        WHEN length({_json_string("title")}) <= 20 THEN ['filtered', 'title']
        WHEN json_type(doc, '$.media') IS NULL THEN ['bad', 'media']
        WHEN json_type(doc, '$.media') <> 'NULL' THEN ['filtered', 'media']
        WHEN {_json_number("score")} IS NULL THEN ['bad', 'score']
        WHEN {_json_number("score")} <= 20 THEN ['filtered', 'score']
        WHEN {_json_number("num_comments")} IS NULL THEN ['bad', 'num_comments']
        WHEN {_json_number("num_comments")} <= 10 THEN ['filtered', 'num_comments']
        ELSE ['kept', NULL] END AS verdict
    FROM {_json_documents("submission_lines")}
)"""

_COMMENT_LINES = f"""
SELECT *, CASE WHEN body IS NULL THEN 'bad' WHEN length(body) > 20 THEN 'kept' ELSE 'filtered' END AS status
FROM (SELECT *, {_json_string("body")} AS body FROM {_json_documents("comment_lines")})"""

_SUBMISSION_FIELDS = f"""
{_json_string("subreddit")} AS subreddit, {_json_integer("score", "INT")} AS score, {_json_string("author")} AS author,
{_json_integer("created_utc", "BIGINT")} AS created_utc, {_json_string("title")} AS title, {_json_string("id")} AS id,
{_json_integer("num_comments", "INT")} AS num_comments, {_json_number("upvote_ratio")} AS upvote_ratio"""

_POSITION = "row_number() OVER (ORDER BY file_name, line_no) - 1"

LINE_OCCURRENCE_COUNTS = (
    "SELECT line, count(*) AS copies FROM comment_lines GROUP BY line"
)

SUBMISSION_LINE_STATUSES = (
    f"SELECT file_name, line_no, status, reason FROM ({_SUBMISSION_LINES})"
)

COMMENT_LINE_COUNTS = f"""
SELECT file_name, count(*) AS lines_read, count(*) FILTER (status = 'kept') AS kept,
       count(*) FILTER (status = 'filtered') AS filtered, count(*) FILTER (status = 'bad') AS bad
FROM ({_COMMENT_LINES}) GROUP BY file_name"""

KEPT_SUBMISSIONS = f"SELECT file_name, line_no, {_SUBMISSION_FIELDS} FROM ({_SUBMISSION_LINES}) WHERE status = 'kept'"

KEPT_COMMENTS = f"""
SELECT file_name, line_no, {_json_integer("score", "INT")} AS score, {_json_string("subreddit")} AS subreddit,
       {_json_string("author")} AS author, {_json_integer("created_utc", "BIGINT")} AS created_utc, body AS title,
       {_json_string("id")} AS id, {_json_string("parent_id")} AS parent_id
FROM ({_COMMENT_LINES}) WHERE status = 'kept'"""

NUMBERED_SUBMISSIONS_WITH_ORIGIN = f"""
SELECT {_POSITION} AS num, * EXCLUDE (file_name, line_no), file_name, line_no FROM ({KEPT_SUBMISSIONS})"""

NUMBERED_SUBMISSIONS_WITHOUT_MEDIA = f"""
SELECT {_POSITION} AS num, {_SUBMISSION_FIELDS}
FROM {_json_documents("submission_lines")} WHERE json_type(doc, '$.media') = 'NULL'"""

SUBMISSIONS_AFTER_APPEND = f"""
SELECT * FROM submissions
UNION ALL
SELECT {_POSITION} + (SELECT coalesce(max(num) + 1, 0) FROM submissions), * EXCLUDE (file_name, line_no)
FROM ({KEPT_SUBMISSIONS})"""

COMMENTS_AFTER_APPEND = f"""
SELECT * FROM post_comments
UNION ALL
SELECT {_POSITION} + (SELECT coalesce(max(num) + 1, 0) FROM post_comments), * EXCLUDE (file_name, line_no)
FROM ({KEPT_COMMENTS})"""

SUBMISSIONS_AFTER_MERGE = f"""
WITH winners AS (
    SELECT * FROM ({KEPT_SUBMISSIONS}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM submissions ANTI JOIN winners USING (id)
UNION ALL
SELECT s.num, w.* EXCLUDE (file_name, line_no) FROM submissions s JOIN winners w ON s.id = w.id
UNION ALL
SELECT {_POSITION} + (SELECT coalesce(max(num) + 1, 0) FROM submissions), * EXCLUDE (file_name, line_no)
FROM winners ANTI JOIN submissions USING (id)"""
