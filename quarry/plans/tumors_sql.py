"""Reference SQL (DuckDB dialect) for the tumour labelled points."""

from quarry.plans.tumors import MEASUREMENTS, PROGNOSIS_FEATURES


def _points(table: str, label: str, cols) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    feats = ", ".join(f"CAST({c} AS DOUBLE)" for c in cols)
    return f"""
WITH raw AS (SELECT DISTINCT * FROM {table})
SELECT patient_id, {label} AS label, [{feats}] AS features FROM raw WHERE {complete}
"""


DIAGNOSIS_LABELED_POINTS_SQL = _points("tumor_diagnosis", "CASE WHEN diagnosis = 'B' THEN 1.0 ELSE 0.0 END", MEASUREMENTS)
PROGNOSIS_LABELED_POINTS_SQL = _points("tumor_prognosis", "CASE WHEN outcome = 'N' THEN 1.0 ELSE 0.0 END", PROGNOSIS_FEATURES)
