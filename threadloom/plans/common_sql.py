"""DuckDB SQL fragments shared by several queries."""

POSTS_CTE = "posts AS (SELECT * FROM submissions JOIN submission_topics USING (num))"

DAY = "DATE '1970-01-01' + floor(created_utc / 86400)::INT"

DURING_EVENT = "created_utc > 1590425826 AND created_utc < 1592006399"

MENTIONS_KEYWORD = "EXISTS (FROM search_terms k WHERE title LIKE '%' || k.term || '%')"

# DuckDB lowercases per character, so handle Unicode's two special cases first: dotted I and final sigma.
TITLE_TOKENS = r"""
regexp_extract_all(
    lower(regexp_replace(replace(title, 'İ', 'i̇'), '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g')),
    '[\p{L}\p{N}_]{2,}'
)"""
