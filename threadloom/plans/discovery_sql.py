"""DuckDB reference SQL for the clustering queries that can be expressed in SQL."""

CORE_DISTANCES = """
SELECT a.num, min(list_distance(a.coords, b.coords), 75)[-1] AS core_distance
FROM comment_coords a, comment_coords b GROUP BY a.num"""
