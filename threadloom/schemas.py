"""Schemas of the tables passed between pipeline stages. ``num`` is the row number assigned at load time."""

SUBMISSIONS = (
    "num bigint, subreddit string, score int, author string, created_utc bigint, title string, id string, "
    "num_comments int, upvote_ratio double"
)
COMMENTS = (
    "num bigint, score int, subreddit string, author string, created_utc bigint, title string, id string, "
    "parent_id string"
)
ARCHIVE_FILES = "file_name string, zst_bytes binary"
LINES = "file_name string, line_no bigint, line string"
LINE_COUNTS = (
    "file_name string, lines_read bigint, kept bigint, filtered bigint, bad bigint"
)
VECTORS = "num bigint, embedding array<float>"
COORDINATES = "num bigint, coords array<double>"
LABELS = "num bigint, topic int"
KEYWORDS = "term string"
STOP_WORDS = "word string"
COMMUNITY_LISTS = "subreddit string, list_name string"
