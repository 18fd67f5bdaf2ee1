"""DuckDB reference SQL for the vector queries. Pairwise distances are computed by brute force."""

from threadloom.plans.common_sql import POSTS_CTE, TITLE_TOKENS
from threadloom.plans.ingest_sql import KEPT_COMMENTS


def _hashed_vectors(posts_relation: str, key_columns: str) -> str:
    return f"""
    WITH slots AS (
        SELECT {key_columns}, [
            {{'at': ('0x' || md5(token)[:8])::BIGINT % 384, 'sign': CASE WHEN md5(token)[9] < '8' THEN 1 ELSE -1 END}}
            FOR token IN coalesce({TITLE_TOKENS}, [])
        ] AS slots
        FROM {posts_relation}
    ),
    sums AS (
        SELECT {key_columns},
               [coalesce(list_sum([s.sign FOR s IN slots IF s."at" = i]), 0)::DOUBLE FOR i IN range(384)] AS sums
        FROM slots
    )
    SELECT {key_columns}, [(x / length)::FLOAT FOR x IN sums] AS embedding
    FROM (SELECT *, greatest(sqrt(list_dot_product(sums, sums)), 1) AS length FROM sums)"""


_VALUES_CTE = """
entries AS (
    SELECT num, (generate_subscripts(embedding, 1) - 1)::INT AS dimension, unnest(embedding)::DOUBLE AS x
    FROM submission_vectors
)"""

_LEVELS_CTE = f"""
{_VALUES_CTE},
levels AS (
    SELECT *, CASE WHEN hi = lo THEN 0 ELSE (x - lo) * 255 / (hi - lo) END AS level
    FROM entries JOIN (SELECT dimension, min(x) AS lo, max(x) AS hi FROM entries GROUP BY dimension) USING (dimension)
)"""

_CENTROIDS_CTE = """
centres AS (
    SELECT topic, list(mean ORDER BY dimension) AS centre
    FROM (SELECT topic, dimension, avg(x) AS mean FROM members JOIN entries USING (num) GROUP BY ALL) GROUP BY topic
)"""

HASHED_SUBMISSIONS = _hashed_vectors("submissions", "num")

HASHED_COMMENTS = _hashed_vectors("post_comments", "num")

HASHED_COMMENT_LINES = _hashed_vectors(f"({KEPT_COMMENTS})", "file_name, line_no, id")

ENGAGED_VECTORS = """
SELECT * FROM submission_vectors WHERE num IN (SELECT num FROM submissions WHERE score > 20 AND num_comments > 10)"""

BYTE_CODES = f"""
WITH {_LEVELS_CTE}
SELECT num, list(trunc(level - 128)::TINYINT ORDER BY dimension) AS int8_codes,
       list(trunc(level)::SMALLINT ORDER BY dimension) AS uint8_codes
FROM levels GROUP BY num"""

SIGN_BITS = f"""
WITH {_VALUES_CTE},
bytes AS (
    SELECT num, dimension // 8 AS place, sum(CASE WHEN x > 0 THEN 128 >> (dimension % 8) ELSE 0 END) AS code
    FROM entries GROUP BY ALL
)
SELECT num, list(code::SMALLINT ORDER BY place) AS ubinary_codes,
       list((code - 128)::TINYINT ORDER BY place) AS binary_codes
FROM bytes GROUP BY num"""

QUANTIZATION_ERROR = f"""
WITH {_LEVELS_CTE}
SELECT dimension, lo, hi, avg(loss) AS mean_error, max(loss) AS max_error
FROM (SELECT *, (level - floor(level)) * (hi - lo) / 255 AS loss FROM levels) GROUP BY ALL"""

TOPIC_EXEMPLARS = f"""
WITH {POSTS_CTE}, {_VALUES_CTE}, members AS (SELECT * FROM posts WHERE topic <> -1), {_CENTROIDS_CTE}
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY distance, num)::INT AS rank, num, title, distance
FROM (
    SELECT *, list_distance(embedding::DOUBLE[], centre) AS distance
    FROM members JOIN submission_vectors USING (num) JOIN centres USING (topic)
)
QUALIFY rank <= 10"""

NEAREST_TOPICS_OF_UNLABELLED = f"""
WITH {_VALUES_CTE}, members AS (SELECT * FROM submission_topics WHERE topic <> -1), {_CENTROIDS_CTE}
SELECT DISTINCT ON (num) num, topic, list_distance(embedding::DOUBLE[], centre) AS distance
FROM (FROM submission_vectors ANTI JOIN submission_topics USING (num)) LEFT JOIN centres ON true
ORDER BY distance, topic"""

NEAREST_NEIGHBORS = """
WITH vectors AS (SELECT num, embedding::DOUBLE[] AS vector FROM submission_vectors)
SELECT num, row_number() OVER (PARTITION BY num ORDER BY distance, neighbor)::INT AS rank, neighbor, distance
FROM (
    SELECT a.num, b.num AS neighbor, list_distance(a.vector, b.vector) AS distance
    FROM vectors a JOIN vectors b ON a.num <> b.num
)
QUALIFY rank <= 60"""
