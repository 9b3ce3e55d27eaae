"""Reference SQL (DuckDB dialect) for the letter labelled points."""

from quarry.plans.letters import FEATURES

_FEATS = ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)

LETTER_LABELED_POINTS_SQL = f"""
WITH raw AS (SELECT DISTINCT * FROM letter_rows)
SELECT sample_id, CAST(strpos('ABCDEFGHIJKLMNOPQRSTUVWXYZ', letter) - 1 AS DOUBLE) AS label, [{_FEATS}] AS features
FROM raw WHERE length(letter) = 1 AND strpos('ABCDEFGHIJKLMNOPQRSTUVWXYZ', letter) > 0
"""
