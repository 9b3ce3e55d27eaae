"""Reference SQL (DuckDB dialect) for the fixed-centre home clustering."""

from quarry.plans.homes import FIELDS

_POINT = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FIELDS) + "]"
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FIELDS)

_ASSIGN = f"""
WITH raw AS (SELECT DISTINCT * FROM home_rows),
pts AS (SELECT home_id, {_POINT} AS p FROM raw WHERE {_COMPLETE}),
cent AS (SELECT CAST(row_number() OVER (ORDER BY home_id) - 1 AS INTEGER) AS cluster, p AS c
         FROM pts ORDER BY home_id LIMIT 4),
d AS (SELECT pts.home_id, cent.cluster,
             list_sum(list_transform(list_zip(pts.p, cent.c), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS sq
      FROM pts, cent),
best AS (SELECT home_id, arg_min(cluster, [sq, cluster]) AS cluster, min(sq) AS sq_distance FROM d GROUP BY home_id)
"""

HOME_FIXED_CENTRE_ASSIGNMENT_SQL = _ASSIGN + "SELECT home_id, cluster, sq_distance FROM best"

HOME_FIXED_CENTRE_COST_SQL = (
    _ASSIGN
    + """, ids AS (SELECT CAST(range AS INTEGER) AS cluster FROM range(4))
SELECT ids.cluster, count(best.home_id) AS homes, coalesce(sum(best.sq_distance), 0.0) AS cost
FROM ids LEFT JOIN best ON best.cluster = ids.cluster GROUP BY ids.cluster"""
)
