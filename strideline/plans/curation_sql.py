"""Reference SQL (DuckDB dialect) stating what the curation and profile queries return.

Views: ``customers``, ``accelerometer``, ``step_trainer``. Device times are read
with a regular expression and integer arithmetic, without a zone database, as
a check of the Spark column expression that does the same.
"""

from .validation_sql import EVENT_TS_SQL, TAGGED_READINGS_CTE

# Device time: yyyy-MM-dd, T or space, HH:mm:ss, optional fraction, optional zone.
_DEVICE_TIME_RE = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?$"

DEVICE_READINGS_CTE = f"""
st_parts AS (
  SELECT sensorReadingTime, serialNumber, distanceFromObject,
         regexp_full_match(coalesce(sensorReadingTime, ''), '{_DEVICE_TIME_RE}') AS ok,
         regexp_extract(sensorReadingTime, '{_DEVICE_TIME_RE}',
                        ['yy', 'mo', 'dd', 'hh', 'mi', 'ss', 'fr_dot', 'fr', 'zn']) AS p
  FROM step_trainer
),
st_vals AS (
  SELECT *,
         CASE WHEN ok AND p.yy <> '0000' THEN try_cast(p.yy || '-' || p.mo || '-' || p.dd AS DATE) END AS d,
         CASE WHEN ok THEN TRY_CAST(p.hh AS INT) END AS hh, CASE WHEN ok THEN TRY_CAST(p.mi AS INT) END AS mi,
         CASE WHEN ok THEN TRY_CAST(p.ss AS INT) END AS ss,
         CASE WHEN ok AND p.fr <> '' THEN TRY_CAST(rpad(p.fr[1:6], 6, '0') AS BIGINT) ELSE 0 END AS frac_us,
         CASE WHEN NOT ok OR p.zn IN ('', 'Z') THEN 0
              ELSE (CASE WHEN p.zn[1] = '-' THEN -1 ELSE 1 END)
                   * (TRY_CAST(p.zn[2:3] AS INT) * 3600 + TRY_CAST(p.zn[5:6] AS INT) * 60) END AS off_s,
         CASE WHEN NOT ok OR p.zn IN ('', 'Z') THEN TRUE
              ELSE TRY_CAST(p.zn[2:3] AS INT) <= 23 AND TRY_CAST(p.zn[5:6] AS INT) <= 59 END AS zone_ok
  FROM st_parts
),
st AS (
  SELECT sensorReadingTime, serialNumber, distanceFromObject,
         CASE WHEN ok AND d IS NOT NULL AND hh <= 23 AND mi <= 59 AND ss <= 59 AND zone_ok
              THEN make_timestamp((date_diff('day', DATE '1970-01-01', d) * 86400 + hh * 3600 + mi * 60 + ss - off_s)
                                  * 1000000 + frac_us) END AS sensor_ts
  FROM st_vals
)"""

# Leading real yyyy-MM-dd of a birth date string.
BIRTH_DATE_SQL = (
    "CASE WHEN regexp_matches(birthDay, '^\\d{4}-\\d{2}-\\d{2}') AND birthDay[1:4] <> '0000' "
    "THEN try_cast(birthDay[1:10] AS DATE) END"
)

SUBJECTS_WITH_DEVICE_CTE = f"""
owners AS (
  SELECT email, customerName, serialNumber, {BIRTH_DATE_SQL} AS birthDay_date FROM customers
)"""

CURATED_CTE = f"""WITH {TAGGED_READINGS_CTE}, {DEVICE_READINGS_CTE}, {SUBJECTS_WITH_DEVICE_CTE},
valid AS (
  SELECT t.*, o.customerName, o.serialNumber, o.birthDay_date, o.email
  FROM tagged t JOIN owners o ON t."user" = o.email WHERE t.reject_reason IS NULL
),
curated AS (
  SELECT v.email, v.customerName, v.birthDay_date, v.serialNumber, v.event_ts, v.x, v.y, v.z, st.distanceFromObject
  FROM valid v JOIN st ON v.serialNumber = st.serialNumber AND v.event_ts = st.sensor_ts
)"""

NORMALIZED_DEVICE_READINGS_SQL = f"WITH {DEVICE_READINGS_CTE}\nSELECT * FROM st"

CURATED_READINGS_SQL = f"{CURATED_CTE}\nSELECT * FROM curated"

PREVIEW_CURATED_SQL = f"""{CURATED_CTE}
SELECT * FROM curated
ORDER BY serialNumber NULLS FIRST, event_ts NULLS FIRST, email NULLS FIRST, distanceFromObject NULLS FIRST,
         x NULLS FIRST, y NULLS FIRST, z NULLS FIRST
LIMIT 10"""

CURATED_TABLE_STATS_SQL = f"""{CURATED_CTE}
SELECT count(*)::BIGINT AS rows, min(event_ts) AS min_ts, max(event_ts) AS max_ts,
       count(DISTINCT serialNumber)::BIGINT AS devices
FROM curated"""

CURATED_STATS_BY_DEVICE_SQL = f"""{CURATED_CTE}
SELECT serialNumber, count(*)::BIGINT AS rows, min(event_ts) AS min_ts, max(event_ts) AS max_ts,
       count(DISTINCT email)::BIGINT AS users, avg(distanceFromObject) AS avg_distance,
       count(*) FILTER (WHERE distanceFromObject IS NULL)::BIGINT AS null_distance_rows
FROM curated GROUP BY 1"""

CURATED_DAILY_DEVICE_SUMMARY_SQL = f"""{CURATED_CTE}
SELECT serialNumber, CAST(event_ts AS DATE) AS event_date, count(*)::BIGINT AS rows,
       avg(distanceFromObject) AS avg_distance, min(distanceFromObject) AS min_distance,
       max(distanceFromObject) AS max_distance, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
       avg(sqrt(x * x + y * y + z * z)) AS mean_magnitude
FROM curated GROUP BY 1, 2"""

_MATCHED_CTE = f"""{CURATED_CTE},
marks AS (SELECT DISTINCT serialNumber, sensor_ts FROM st WHERE sensor_ts IS NOT NULL),
flagged AS (
  SELECT v."user", v.event_ts, v.serialNumber,
         EXISTS (SELECT 1 FROM marks m WHERE m.serialNumber = v.serialNumber AND m.sensor_ts = v.event_ts) AS matched
  FROM valid v
)"""

UNMATCHED_READINGS_SQL = f"""{_MATCHED_CTE}
SELECT "user", event_ts, serialNumber FROM flagged WHERE NOT matched"""

ALIGNMENT_COVERAGE_BY_DEVICE_SQL = f"""{_MATCHED_CTE}
SELECT serialNumber, count(*)::BIGINT AS valid_events,
       count(*) FILTER (WHERE matched)::BIGINT AS matched_events,
       count(*) FILTER (WHERE NOT matched)::BIGINT AS unmatched_events,
       (count(*) FILTER (WHERE matched))::DOUBLE / count(*) AS match_rate
FROM flagged GROUP BY 1"""

RUN_METRICS_SQL = f"""{CURATED_CTE}
SELECT (SELECT count(*) FROM customers)::BIGINT AS customers,
       (SELECT count(*) FROM tagged)::BIGINT AS accelerometer_raw,
       (SELECT count(*) FROM tagged WHERE reject_reason IS NULL)::BIGINT AS accelerometer_validated,
       (SELECT count(*) FROM curated)::BIGINT AS curated,
       (SELECT count(*) FROM tagged WHERE reject_reason IS NOT NULL)::BIGINT AS accelerometer_dropped"""

OWNED_READINGS_SQL = f"""WITH {SUBJECTS_WITH_DEVICE_CTE}
SELECT o.email, o.customerName, o.birthDay_date, o.serialNumber, {EVENT_TS_SQL} AS event_ts, a.x, a.y, a.z
FROM accelerometer a JOIN owners o ON a."user" = o.email"""

ALIGNED_READINGS_SQL = f"""WITH {DEVICE_READINGS_CTE}, {SUBJECTS_WITH_DEVICE_CTE},
owned AS (
  SELECT o.email, o.customerName, o.birthDay_date, o.serialNumber, {EVENT_TS_SQL} AS event_ts, a.x, a.y, a.z
  FROM accelerometer a JOIN owners o ON a."user" = o.email)
SELECT w.*, st.distanceFromObject FROM owned w
JOIN st ON w.serialNumber = st.serialNumber AND w.event_ts = st.sensor_ts"""

NEAREST_READINGS_SQL = f"""{CURATED_CTE},
cand AS (
  SELECT v.email, v.customerName, v.birthDay_date, v.serialNumber, v.event_ts, v.x, v.y, v.z,
         st.distanceFromObject, st.sensor_ts,
         CAST(floor((epoch_us(st.sensor_ts) - epoch_us(v.event_ts)) / 1000000) AS BIGINT) AS gap_seconds,
         abs(epoch_us(st.sensor_ts) - epoch_us(v.event_ts)) AS abs_gap_us,
         epoch_us(st.sensor_ts) - epoch_us(v.event_ts) AS gap_us
  FROM valid v JOIN st ON v.serialNumber = st.serialNumber
   AND st.sensor_ts BETWEEN v.event_ts - INTERVAL 3 SECOND AND v.event_ts + INTERVAL 3 SECOND
),
nearest AS (
  SELECT *, first_value(sensor_ts) OVER (PARTITION BY email, event_ts ORDER BY abs_gap_us, gap_us) AS best_ts
  FROM cand
)
SELECT email, customerName, birthDay_date, serialNumber, event_ts, x, y, z, distanceFromObject, sensor_ts, gap_seconds
FROM nearest WHERE sensor_ts = best_ts"""

CUSTOMERS_PARSED_SQL = f"""
SELECT *, {BIRTH_DATE_SQL} AS birthDay_date,
       make_timestamp(registrationDate * 1000000) AS registration_ts,
       make_timestamp(lastUpdateDate * 1000000) AS last_update_ts,
       CASE WHEN shareWithResearchAsOfDate IS NOT NULL
            THEN make_timestamp(shareWithResearchAsOfDate * 1000000) END AS consent_ts
FROM customers"""

CUSTOMERS_WITHOUT_CONSENT_SQL = """
SELECT c.email, c.customerName, make_timestamp(c.registrationDate * 1000000) AS registration_ts,
       (SELECT count(*) FROM accelerometer a WHERE a."user" = c.email)::BIGINT AS event_rows
FROM customers c WHERE c.shareWithResearchAsOfDate IS NULL"""

UNKNOWN_USER_COUNTS_SQL = """
WITH per_user AS (SELECT "user", count(*) AS rows FROM accelerometer GROUP BY 1),
loose AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS k FROM customers WHERE email IS NOT NULL)
SELECT p."user", p.rows::BIGINT AS rows,
       coalesce(p."user" IS NOT NULL
                AND lower(regexp_replace(p."user", '^\\s+|\\s+$', '', 'g')) IN (SELECT k FROM loose), FALSE) AS loose_match
FROM per_user p
WHERE p."user" IS NULL OR p."user" NOT IN (SELECT email FROM customers WHERE email IS NOT NULL)"""

SHARED_SERIAL_NUMBERS_SQL = """
SELECT serialNumber, count(*)::BIGINT AS customers,
       list_sort(list(email) FILTER (WHERE email IS NOT NULL)) AS emails
FROM customers WHERE serialNumber IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

EMAIL_DUPLICATES_SQL = """
SELECT email, count(*)::BIGINT AS rows FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

DUPLICATE_EVENT_GROUPS_SQL = """
SELECT "user", "timestamp", count(*)::BIGINT AS rows,
       count(DISTINCT (coalesce(CAST(x AS VARCHAR), 'null'), coalesce(CAST(y AS VARCHAR), 'null'),
                       coalesce(CAST(z AS VARCHAR), 'null')))::BIGINT AS payloads
FROM accelerometer GROUP BY 1, 2 HAVING count(*) > 1"""

DEVICE_READING_DUPLICATES_SQL = f"""WITH {DEVICE_READINGS_CTE}
SELECT serialNumber, sensor_ts, count(*)::BIGINT AS rows,
       count(DISTINCT coalesce(CAST(distanceFromObject AS VARCHAR), 'null'))::BIGINT AS distances
FROM st WHERE sensor_ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

DEVICE_TIME_PARSE_FAILURES_SQL = f"""WITH {DEVICE_READINGS_CTE}
SELECT serialNumber, sensorReadingTime, count(*)::BIGINT AS rows FROM st WHERE sensor_ts IS NULL GROUP BY 1, 2"""

BIRTH_DATE_PARSE_FAILURES_SQL = f"""
SELECT email, birthDay FROM customers WHERE birthDay IS NOT NULL AND ({BIRTH_DATE_SQL}) IS NULL"""
