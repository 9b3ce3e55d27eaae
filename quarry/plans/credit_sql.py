"""Reference SQL (DuckDB dialect) for the credit jobs."""

from quarry.plans.credit import FIELDS, ONE_BASED

_COMPLETE = " AND ".join(f'"{c}" IS NOT NULL' for c in FIELDS)
_REBASED = ", ".join(f'CAST("{c}" AS DOUBLE) - 1 AS "{c}"' if c in ONE_BASED else f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in FIELDS)

CREDIT_RECORDS_REBASED_SQL = f"""
WITH raw AS (SELECT DISTINCT * FROM credit_rows)
SELECT application_id, {_REBASED} FROM raw WHERE {_COMPLETE}
"""

# Pairs (positive, negative) won by the positive, ties counting one half,
# computed over per-score counts.
CREDIT_SCORE_AUC_SQL = """
WITH raw AS (SELECT DISTINCT application_id, creditability, duration FROM credit_rows),
s AS (SELECT duration AS score, count(*) FILTER (WHERE creditability = 0) AS pos,
             count(*) FILTER (WHERE creditability <> 0) AS neg FROM raw GROUP BY duration),
c AS (SELECT score, pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc FROM c
"""

CREDIT_RULE_REGRESSION_METRICS_SQL = """
WITH raw AS (SELECT DISTINCT application_id, creditability, duration FROM credit_rows),
s AS (SELECT CASE WHEN creditability = 0 THEN 1.0 ELSE 0.0 END AS label,
             CASE WHEN duration > 24 THEN 1.0 ELSE 0.0 END AS prediction FROM raw),
m AS (SELECT avg(label) AS m FROM s)
SELECT count(*) AS n, avg((prediction - label) ^ 2) AS mse, sqrt(avg((prediction - label) ^ 2)) AS rmse,
       avg(abs(prediction - label)) AS mae,
       1 - sum((prediction - label) ^ 2) / sum((label - m.m) ^ 2) AS r2,
       avg((prediction - m.m) ^ 2) AS explained_variance
FROM s, m GROUP BY m.m
"""
