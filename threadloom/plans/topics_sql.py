"""DuckDB reference SQL for the topic size, participant and activity queries."""

from threadloom.plans.common_sql import DAY, DURING_EVENT, POSTS_CTE


def _size_ranks(condition: str) -> str:
    return f"""
    WITH {POSTS_CTE}
    SELECT topic, row_number() OVER (ORDER BY count(*) DESC, topic)::INT AS rank, count(*) AS size
    FROM posts WHERE topic <> -1 AND {condition} GROUP BY topic"""


LABELLED_SUBMISSIONS = f"WITH {POSTS_CTE} SELECT * FROM posts"

COMMENT_THREADS = """
WITH RECURSIVE
    threads AS (SELECT 't3_' || id AS parent_id, min(num) AS submission_num FROM submissions GROUP BY id),
    parents AS (SELECT 't1_' || id AS parent_id, min(num) AS parent FROM post_comments GROUP BY id),
    placed AS (
        SELECT num, submission_num, 1 AS depth FROM post_comments JOIN threads USING (parent_id)
        UNION ALL
        SELECT c.num, p.submission_num, p.depth + 1
        FROM placed p JOIN parents ON parents.parent = p.num JOIN post_comments c USING (parent_id)
    )
SELECT c.num, submission_num, depth, topic
FROM post_comments c LEFT JOIN placed USING (num) LEFT JOIN submission_topics t ON t.num = submission_num"""

TOPIC_SIZES = (
    f"WITH {POSTS_CTE} SELECT topic, count(*) AS size FROM posts GROUP BY topic"
)

SIZE_RANKS = _size_ranks("true")

EVENT_SIZE_RANKS = _size_ranks(DURING_EVENT)

RANK_SIZE_FIT = f"""
WITH points AS (SELECT ln(size) AS x, ln(rank) AS y FROM ({SIZE_RANKS})),
line AS (
    SELECT count(*) AS n, CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS alpha,
           avg(x) AS mean_x, avg(y) AS mean_y, count(*) * var_pop(x) AS sxx, count(*) * var_pop(y) AS syy
    FROM points
),
residuals AS (
    SELECT *, (SELECT sum((y - mean_y - alpha * (x - mean_x)) ** 2) FROM points) AS sse,
           CASE WHEN n > 2 THEN n - 2 END AS freedom
    FROM line
),
fit AS (
    SELECT n AS topics, alpha, mean_y - alpha * mean_x AS beta, 1 - sse / syy AS r2,
           1 - sse / syy * (n - 1) / freedom AS adjusted_r2, sqrt(sse / freedom / sxx) AS alpha_se,
           sqrt(sse / freedom * (1 / n + mean_x ** 2 / sxx)) AS beta_se
    FROM residuals
)
SELECT *, CASE WHEN 1 - r2 >= 1e-12 THEN alpha / alpha_se END AS alpha_t, alpha_t ** 2 AS f_statistic FROM fit"""

SIZE_REPORT = f"""
WITH fit AS ({RANK_SIZE_FIT})
SELECT 'all' AS scope, *, (SELECT alpha FROM fit) AS alpha, (SELECT beta FROM fit) AS beta FROM ({SIZE_RANKS})
UNION ALL
SELECT 'event', *, NULL, NULL FROM ({EVENT_SIZE_RANKS})"""

EVENT_SHIFT = f"""
WITH {POSTS_CTE},
counts AS (
    SELECT topic, count(*) AS size, count(*) FILTER (created_utc <= 1590425826) AS posts_before,
           count(*) FILTER ({DURING_EVENT}) AS posts_during, count(*) FILTER (created_utc >= 1592006399) AS posts_after
    FROM posts GROUP BY topic
)
SELECT counts.*, overall.rank AS overall_rank, during.rank AS event_rank, overall.rank - during.rank AS rank_gain
FROM counts JOIN ({SIZE_RANKS}) overall USING (topic) LEFT JOIN ({EVENT_SIZE_RANKS}) during USING (topic)"""

TOPICS_PER_COMMUNITY = f"""
WITH {POSTS_CTE}
SELECT subreddit, topic, count(*) AS posts,
       row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, topic)::INT AS rank
FROM posts WHERE subreddit IS NOT NULL GROUP BY subreddit, topic"""

COMMUNITIES_PER_TOPIC = f"""
WITH {POSTS_CTE}
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, subreddit NULLS LAST)::INT AS rank,
       subreddit, count(*) AS posts
FROM posts GROUP BY topic, subreddit"""

TOP_COMMUNITIES = f"""
WITH ranked AS (
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY rank)::INT AS rank, subreddit, posts
    FROM ({COMMUNITIES_PER_TOPIC}) WHERE subreddit IS NOT NULL
)
SELECT topic, rank, subreddit, false AS is_other, posts FROM ranked WHERE rank <= 40
UNION ALL
SELECT topic, 41, 'Other', true,
       (SELECT coalesce(sum(posts), 0)::BIGINT FROM ranked WHERE ranked.topic = sizes.topic AND rank > 40)
FROM ({TOPIC_SIZES}) sizes"""

AUTHORS_PER_TOPIC = f"""
WITH {POSTS_CTE}
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, author NULLS LAST) AS rank,
       author, count(*) AS posts
FROM posts GROUP BY topic, author"""

AUTHOR_HISTOGRAM = f"""
SELECT topic, posts AS submission_count, count(*) AS author_count
FROM ({AUTHORS_PER_TOPIC}) WHERE author <> '[deleted]' GROUP BY ALL"""

TOPIC_CONCENTRATION = f"""
WITH authors AS (SELECT DISTINCT ON (topic) * FROM ({AUTHORS_PER_TOPIC}) WHERE author <> '[deleted]' ORDER BY rank),
places AS (SELECT DISTINCT ON (topic) * FROM ({COMMUNITIES_PER_TOPIC}) WHERE subreddit IS NOT NULL ORDER BY rank)
SELECT topic, size, author AS top_author, coalesce(authors.posts, 0) / size AS author_share,
       subreddit AS top_subreddit, coalesce(places.posts, 0) / size AS subreddit_share
FROM ({TOPIC_SIZES}) LEFT JOIN authors USING (topic) LEFT JOIN places USING (topic)"""

DAILY_ACTIVITY = f"""
WITH {POSTS_CTE}
SELECT topic, {DAY} AS day, count(*) AS posts, count(DISTINCT author) AS authors,
       count(DISTINCT subreddit) AS subreddits
FROM posts WHERE created_utc IS NOT NULL GROUP BY ALL"""

DAILY_SERIES = f"""
SELECT topic, day, unnest(['submissions', 'authors', 'unique subreddits']) AS measure,
       unnest([posts, authors, subreddits]) AS amount
FROM ({DAILY_ACTIVITY})"""

CUMULATIVE_TIMELINE = f"""
WITH {POSTS_CTE}
SELECT num, topic, make_timestamp(created_utc * 1000000) AS created_at,
       row_number() OVER (PARTITION BY topic ORDER BY created_utc NULLS LAST, num) AS running_count
FROM posts"""
