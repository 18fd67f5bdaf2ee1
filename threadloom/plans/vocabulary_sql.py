"""DuckDB reference SQL for the term and keyword queries."""

from threadloom.plans import topics_sql
from threadloom.plans.common_sql import (
    DAY,
    DURING_EVENT,
    MENTIONS_KEYWORD,
    POSTS_CTE,
    TITLE_TOKENS,
)


def _tfidf(condition: str) -> str:
    return f"""
    WITH {POSTS_CTE},
    chosen AS (SELECT * FROM posts WHERE {condition}),
    counts AS (
        SELECT topic, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT topic, unnest({TITLE_TOKENS}) AS term FROM chosen)
        WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY topic, term
    ),
    weights AS (
        SELECT *, tf * (ln((1 + (SELECT count(DISTINCT topic) FROM chosen)) / (1 + df)) + 1) AS weight FROM counts
    ),
    lengths AS (SELECT topic, sqrt(list_sum(list_sort(list(weight * weight)))) AS length FROM weights GROUP BY topic)
    SELECT topic, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, tf, df, weight / length AS score
    FROM weights JOIN lengths USING (topic)"""


def _top_terms(condition: str) -> str:
    return f"""
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY score DESC, term)::INT AS rank, term, score
    FROM ({_tfidf(condition)}) QUALIFY rank <= 50"""


TFIDF_MATRIX = _tfidf("true")

TOP_TERMS = _top_terms("true")

EVENT_TOP_TERMS = _top_terms(DURING_EVENT)

TOPIC_SUMMARY = f"""
SELECT topic, coalesce(rank, 0) AS rank, size, term, score
FROM ({topics_sql.TOPIC_SIZES}) LEFT JOIN ({TOP_TERMS}) USING (topic)"""

TOPIC_COHERENCE = f"""
WITH {POSTS_CTE},
best AS (SELECT topic, term FROM ({TOP_TERMS}) WHERE rank <= 10),
holding AS (FROM (SELECT DISTINCT num, unnest({TITLE_TOKENS}) AS term FROM posts) SEMI JOIN best USING (term)),
shares AS (
    SELECT x.term AS a, y.term AS b, count(*) / (SELECT count(*) FROM posts) AS p
    FROM holding x JOIN holding y USING (num) GROUP BY ALL
),
scored AS (
    SELECT x.topic, count_if(ab.p IS NULL) AS unseen,
           avg(CASE WHEN ab.p IS NULL THEN -1 WHEN ab.p = 1 THEN 1
                    ELSE ln(ab.p / (aa.p * bb.p)) / -ln(ab.p) END) AS mean
    FROM best x JOIN best y ON x.topic = y.topic AND x.term < y.term
    JOIN shares aa ON aa.a = x.term AND aa.b = x.term JOIN shares bb ON bb.a = y.term AND bb.b = y.term
    LEFT JOIN shares ab ON ab.a = x.term AND ab.b = y.term GROUP BY x.topic
)
SELECT topic, (SELECT count(*) FROM best WHERE best.topic = topics.topic)::INT AS terms,
       coalesce(unseen, 0)::INT AS unseen_pairs, mean AS coherence
FROM (SELECT DISTINCT topic FROM posts) topics LEFT JOIN scored USING (topic)"""

SIMILAR_TOPICS = f"""
WITH kept AS (SELECT * FROM ({TOP_TERMS}) WHERE topic <> -1),
pairs AS (
    SELECT a.topic, b.topic AS other_topic, count(*)::INT AS shared_terms,
           list_sum(list_sort(list(a.score * b.score))) AS similarity
    FROM kept a JOIN kept b ON a.term = b.term AND a.topic <> b.topic GROUP BY a.topic, b.topic
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY similarity DESC, other_topic)::INT AS rank,
       other_topic, shared_terms, similarity
FROM pairs QUALIFY rank <= 5"""

TOPIC_DOCUMENTS = f"""
WITH {POSTS_CTE}
SELECT topic, floor(num / 100000)::BIGINT AS piece, count(title) AS titles,
       string_agg(title, ',' ORDER BY num) AS document
FROM posts GROUP BY ALL"""

KEYWORD_MATCHES = f"WITH {POSTS_CTE} SELECT topic, count(*) AS matches FROM posts WHERE {MENTIONS_KEYWORD} GROUP BY topic"

KEYWORD_RANKING = f"SELECT *, row_number() OVER (ORDER BY matches DESC, topic)::INT AS rank FROM ({KEYWORD_MATCHES})"

TIMED_KEYWORD_RANKING = f"""
WITH {POSTS_CTE}
SELECT topic, count(*) AS matches, min(created_utc) AS first_utc, max(created_utc) AS last_utc,
       row_number() OVER (ORDER BY count(*) DESC, topic)::INT AS rank
FROM posts WHERE {MENTIONS_KEYWORD} GROUP BY topic"""

FOCUS_TOPIC = f"SELECT * FROM ({KEYWORD_MATCHES}) WHERE topic <> -1 ORDER BY matches DESC, topic LIMIT 1"

KEYWORD_TIMELINE = f"""
WITH dated AS (
    SELECT title, {DAY} AS day, count(*) OVER (PARTITION BY {DAY}) AS day_posts
    FROM submissions WHERE created_utc IS NOT NULL
)
SELECT term, day, count(*) AS matches, count(*) / day_posts AS share
FROM dated JOIN (SELECT DISTINCT term FROM search_terms) ON title LIKE '%' || term || '%'
GROUP BY term, day, day_posts"""

KEYWORD_COMMUNITY_AGREEMENT = f"""
WITH {POSTS_CTE},
counts AS (
    SELECT topic, count(*) AS size, count(*) FILTER (hit) AS matches, count(*) FILTER (inside) AS community_posts,
           count(*) FILTER (hit AND inside) AS both_posts
    FROM (SELECT topic, {MENTIONS_KEYWORD} AS hit, subreddit = 'SaveQuillmereDocks' AS inside FROM posts)
    GROUP BY topic
)
SELECT *, matches / size AS match_share, community_posts / nullif(sum(community_posts) OVER (), 0) AS community_share
FROM counts WHERE matches > 0 OR community_posts > 0"""

KEYWORD_REPORT = f"""
WITH sizes AS ({topics_sql.TOPIC_SIZES}),
places AS ({topics_sql.COMMUNITIES_PER_TOPIC}),
ranking AS ({KEYWORD_RANKING}),
leaders AS (SELECT topic, row_number() OVER (ORDER BY rank) AS place FROM ranking WHERE topic <> -1 QUALIFY place <= 3),
sections AS (
    SELECT 'total' AS section, NULL::INT AS topic, NULL::VARCHAR AS name, count(*)::DOUBLE AS amount
    FROM sizes WHERE sizes.topic <> -1
    UNION ALL SELECT 'matches', topic, NULL, matches FROM ranking
    UNION ALL SELECT 'size', topic, NULL, size FROM sizes JOIN leaders USING (topic)
    UNION ALL SELECT 'terms' || place, topic, term, score FROM ({TOP_TERMS}) JOIN leaders USING (topic)
    UNION ALL SELECT 'communities', topic, subreddit, posts FROM places JOIN leaders USING (topic) WHERE place = 1
    UNION ALL SELECT 'community_topics', topic, NULL, posts FROM places WHERE subreddit = 'SaveQuillmereDocks'
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY amount DESC, topic, name NULLS LAST)::INT AS rank,
       topic, name, amount
FROM sections"""

FOCUS_TOPIC_PROFILE = f"""
WITH sections AS (
    SELECT measure AS section, topic, strftime(day, '%Y-%m-%d') AS name, amount, day - DATE '1970-01-01' AS place
    FROM ({topics_sql.DAILY_SERIES})
    UNION ALL
    SELECT 'histogram', topic, submission_count::VARCHAR, author_count, submission_count
    FROM ({topics_sql.AUTHOR_HISTOGRAM})
    UNION ALL
    SELECT CASE WHEN is_other THEN 'other' ELSE 'communities' END, topic, subreddit, posts, rank
    FROM ({topics_sql.TOP_COMMUNITIES})
    UNION ALL
    SELECT 'author_posts', topic, author, posts, rank FROM ({topics_sql.AUTHORS_PER_TOPIC})
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY place)::INT AS rank, topic, name, amount
FROM sections SEMI JOIN ({FOCUS_TOPIC}) USING (topic)"""
