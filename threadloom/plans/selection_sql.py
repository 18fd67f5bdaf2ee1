"""DuckDB reference SQL for the selection queries."""

from threadloom.plans.common_sql import DURING_EVENT, MENTIONS_KEYWORD, POSTS_CTE

ALL_SUBMISSION_NUMS = "SELECT num FROM submissions ORDER BY num"

ENGAGED_SUBMISSIONS = "SELECT num, score, num_comments FROM submissions WHERE score > 20 AND num_comments > 10"

SUBMISSIONS_IN_CHOSEN_COMMUNITIES = """
SELECT num, subreddit FROM submissions
WHERE subreddit IN (SELECT subreddit FROM community_lists WHERE list_name = 'chosen')"""

SUBMISSIONS_OUTSIDE_FOREIGN_COMMUNITIES = """
SELECT num, subreddit, title FROM submissions s
WHERE NOT EXISTS (FROM community_lists l WHERE list_name = 'foreign' AND l.subreddit = lower(s.subreddit))"""

SUBMISSIONS_WITH_KEYWORD = (
    f"SELECT num, title FROM submissions WHERE {MENTIONS_KEYWORD}"
)

COMMUNITY_POSTS_DURING_EVENT = f"""
WITH {POSTS_CTE}
SELECT num, topic, author, created_utc, title FROM posts
WHERE subreddit = 'SaveQuillmereDocks' AND topic <> -1 AND {DURING_EVENT} AND author <> '[deleted]'"""

TITLE_BATCHES = """
SELECT num, num - num % 100000 AS batch_start,
       (row_number() OVER (PARTITION BY num // 100000 ORDER BY num) - 1)::INT AS position, title
FROM submissions WHERE num >= 0 AND num < 100000000"""

EVERY_SECOND_SUBMISSION = """
SELECT * FROM (SELECT num, row_number() OVER (ORDER BY num) - 1 AS position FROM submissions)
WHERE position < 2000000 AND position % 2 = 0"""

TABLE_STATS = """
SELECT 'submissions' AS table_name, count(*) AS row_count, coalesce(max(num) + 1, 0) AS next_num FROM submissions
UNION ALL
SELECT 'post_comments', count(*), coalesce(max(num) + 1, 0) FROM post_comments"""

STAGE_COVERAGE = """
SELECT num IN (SELECT num FROM submissions) AS has_post, num IN (SELECT num FROM submission_vectors) AS has_vector,
       num IN (SELECT num FROM submission_topics) AS has_topic,
       count(*) AS nums, min(num) AS first_num, max(num) AS last_num
FROM (SELECT num FROM submissions UNION SELECT num FROM submission_vectors UNION SELECT num FROM submission_topics)
GROUP BY ALL"""
