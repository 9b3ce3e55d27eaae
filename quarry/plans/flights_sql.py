"""Reference SQL (DuckDB dialect) for the flight jobs.

The hash split is restated with DuckDB's md5: the first eight hex digits of
``md5('<seed>:<flight_id>')`` divided by 2^32 give each flight's draw.
"""

_ACCEPTED = r"""
raw AS (SELECT DISTINCT * FROM flight_rows),
n AS (
  SELECT flight_id, CASE WHEN dep_delay > 60 THEN 1.0 ELSE 0.0 END AS label, dep_delay AS delay,
         CAST(day_of_month - 1 AS DOUBLE) AS month_day, CAST(day_of_week - 1 AS DOUBLE) AS week_day,
         CAST(crs_dep_time AS DOUBLE) AS crs_dep_time, CAST(crs_arr_time AS DOUBLE) AS crs_arr_time,
         carrier, crs_elapsed_time,
         upper(regexp_replace(origin, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS origin,
         upper(regexp_replace(dest, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS dest
  FROM raw),
acc AS (SELECT * FROM n WHERE delay IS NOT NULL AND crs_elapsed_time IS NOT NULL AND carrier IS NOT NULL
        AND origin <> '' AND dest <> '')
"""

_INDEX = r"""
, stacked AS (SELECT 'carrier' AS column_name, carrier AS value FROM acc
              UNION ALL SELECT 'origin', origin FROM acc UNION ALL SELECT 'dest', dest FROM acc),
idx AS (SELECT column_name, value, count(*) AS flights,
               CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC) - 1 AS DOUBLE) AS index
        FROM stacked GROUP BY column_name, value)
"""

FLIGHT_DELAY_LABELS_SQL = "WITH " + _ACCEPTED + "SELECT * FROM acc"

FLIGHT_CATEGORY_INDEX_SQL = "WITH " + _ACCEPTED + _INDEX + "SELECT * FROM idx"

FLIGHT_FEATURE_VECTORS_SQL = (
    "WITH "
    + _ACCEPTED
    + _INDEX
    + """SELECT a.flight_id, a.label,
       [a.month_day, a.week_day, a.crs_dep_time, a.crs_arr_time, c.index, a.crs_elapsed_time, o.index, d.index] AS features
FROM acc a
JOIN idx c ON c.column_name = 'carrier' AND c.value = a.carrier
JOIN idx o ON o.column_name = 'origin' AND o.value = a.origin
JOIN idx d ON d.column_name = 'dest' AND d.value = a.dest"""
)

FLIGHT_TRAIN_TEST_SPLIT_SQL = (
    "WITH "
    + _ACCEPTED
    + """SELECT flight_id,
       CASE WHEN ('0x' || substr(md5('12345:' || CAST(flight_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS split
FROM acc"""
)

FLIGHT_DELAY_DOWNSAMPLE_SQL = (
    "WITH "
    + _ACCEPTED
    + """SELECT flight_id, label FROM acc
WHERE label = 1.0 OR ('0x' || substr(md5('7:' || CAST(flight_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.15"""
)

FLIGHT_DELAY_SHARE_BY_ORIGIN_SQL = (
    "WITH "
    + _ACCEPTED
    + """SELECT origin, count(*) AS flights, CAST(sum(label) AS BIGINT) AS delayed, avg(label) AS delayed_share,
       avg(delay) AS mean_delay
FROM acc GROUP BY origin"""
)

FLIGHT_DELIVERY_LAG_SQL = """
WITH raw AS (SELECT DISTINCT flight_id, fl_date, loaded_at FROM flight_rows),
l AS (SELECT CAST(date_diff('day', fl_date, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days, count(*) AS flights
      FROM raw GROUP BY 1)
SELECT lag_days, flights, flights / sum(flights) OVER () AS share,
       sum(flights) OVER (ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(flights) OVER () AS cumulative_share
FROM l
"""

# Groups of flights with one origin (or carrier) and day, each compared with all earlier ones.
FLIGHT_DELAY_HISTORY_SQL = (
    "WITH "
    + _ACCEPTED
    + """, f AS (SELECT acc.*, r.fl_date, r.loaded_at FROM acc JOIN raw r USING (flight_id)),
o AS (SELECT t.origin, t.fl_date, count(h.flight_id) AS n, avg(h.label) AS share FROM (SELECT DISTINCT origin, fl_date FROM f) t
      LEFT JOIN f h ON h.origin = t.origin AND h.fl_date BETWEEN t.fl_date - 30 AND t.fl_date - 1 AND h.loaded_at < t.fl_date GROUP BY ALL),
c AS (SELECT t.carrier, t.fl_date, count(h.flight_id) AS n, avg(h.label) AS share FROM (SELECT DISTINCT carrier, fl_date FROM f) t
      LEFT JOIN f h ON h.carrier = t.carrier AND h.fl_date BETWEEN t.fl_date - 30 AND t.fl_date - 1 AND h.loaded_at < t.fl_date GROUP BY ALL)
SELECT flight_id, label, o.n AS origin_flights, o.share AS origin_delayed_share, c.n AS carrier_flights, c.share AS carrier_delayed_share
FROM f JOIN o USING (origin, fl_date) JOIN c USING (carrier, fl_date)"""
)

AIRPORT_DAILY_DELAYS_SQL = (
    "WITH "
    + _ACCEPTED
    + """SELECT fl_date, acc.origin, count(*) AS flights, CAST(sum(label) AS BIGINT) AS delayed, avg(label) AS delayed_share
FROM acc JOIN raw USING (flight_id) GROUP BY ALL"""
)

FLIGHTS_SQL = "SELECT DISTINCT * REPLACE (nullif(carrier, '') AS carrier, nullif(origin, '') AS origin, nullif(dest, '') AS dest) FROM flight_rows"
