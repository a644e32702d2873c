"""Reference SQL (DuckDB dialect) stating what the validation queries return.

The statements read the feed tables registered as views named ``customers``,
``accelerometer`` and ``step_trainer``. They rank duplicates with a window,
the plainest way to state the rule, and serve as an independent check of the
Spark plans, which resolve duplicates with an aggregate instead.
"""

# Reading instant: whole epoch seconds, NULL when absent or unrepresentable.
EVENT_TS_SQL = (
    'CASE WHEN "timestamp" BETWEEN -9223372036854 AND 9223372036854 '
    'THEN make_timestamp("timestamp" * 1000000) END'
)

# Every reading tagged with the first rule it fails (NULL when valid).
TAGGED_READINGS_CTE = f"""
ev AS (
  SELECT "user", "timestamp", x, y, z, {EVENT_TS_SQL} AS event_ts,
         CASE WHEN x IS NULL OR y IS NULL OR z IS NULL THEN 'null_axis'
              WHEN NOT (x >= -5.0 AND x <= 5.0 AND y >= -5.0 AND y <= 5.0 AND z >= -5.0 AND z <= 5.0)
              THEN 'out_of_range' END AS axis_reason
  FROM accelerometer
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY axis_reason IS NULL, "user", event_ts
           ORDER BY x ASC NULLS FIRST, y ASC NULLS FIRST, z ASC NULLS FIRST, "timestamp" ASC NULLS FIRST) AS rn
  FROM ev
),
subjects AS (
  SELECT email, customerName, serialNumber,
         CASE WHEN shareWithResearchAsOfDate IS NOT NULL
              THEN make_timestamp(shareWithResearchAsOfDate * 1000000) END AS consent_ts
  FROM customers
),
tagged AS (
  SELECT r."user", r."timestamp", r.x, r.y, r.z, r.event_ts,
         CASE WHEN r.axis_reason IS NOT NULL THEN r.axis_reason
              WHEN r.rn > 1 THEN 'duplicate'
              WHEN s.consent_ts IS NULL THEN 'no_consent'
              WHEN r.event_ts IS NULL THEN 'null_event_ts'
              WHEN r.event_ts < s.consent_ts THEN 'pre_consent' END AS reject_reason
  FROM ranked r LEFT JOIN subjects s ON r."user" = s.email
)"""

_COUNTERS = """
  count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE reject_reason = 'null_axis')::BIGINT AS null_axis_rows,
  count(*) FILTER (WHERE reject_reason = 'out_of_range')::BIGINT AS out_of_range_rows,
  count(*) FILTER (WHERE reject_reason = 'duplicate')::BIGINT AS duplicate_rows,
  count(*) FILTER (WHERE reject_reason = 'no_consent')::BIGINT AS no_consent_rows,
  count(*) FILTER (WHERE reject_reason = 'null_event_ts')::BIGINT AS null_event_ts_rows,
  count(*) FILTER (WHERE reject_reason = 'pre_consent')::BIGINT AS pre_consent_rows,
  count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS valid_rows"""

NORMALIZED_READINGS_SQL = f"""
SELECT "user", "timestamp", x, y, z, {EVENT_TS_SQL} AS event_ts FROM accelerometer
"""

READINGS_WITH_ALL_AXES_SQL = """
SELECT * FROM accelerometer WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
"""

READINGS_IN_RANGE_SQL = """
SELECT * FROM accelerometer
WHERE x >= -5.0 AND x <= 5.0 AND y >= -5.0 AND y <= 5.0 AND z >= -5.0 AND z <= 5.0
"""

ONE_READING_PER_KEY_SQL = f"""
SELECT "user", "timestamp", x, y, z, event_ts FROM (
  SELECT *, {EVENT_TS_SQL} AS event_ts,
         row_number() OVER (PARTITION BY "user", {EVENT_TS_SQL}
                            ORDER BY x ASC NULLS FIRST, y ASC NULLS FIRST, z ASC NULLS FIRST,
                                     "timestamp" ASC NULLS FIRST) AS rn
  FROM accelerometer) WHERE rn = 1
"""

READINGS_WITH_CONSENT_SQL = f"""
SELECT a."user", a."timestamp", a.x, a.y, a.z, {EVENT_TS_SQL} AS event_ts,
       CASE WHEN c.shareWithResearchAsOfDate IS NOT NULL
            THEN make_timestamp(c.shareWithResearchAsOfDate * 1000000) END AS consent_ts
FROM accelerometer a LEFT JOIN customers c ON a."user" = c.email
"""

READINGS_AFTER_CONSENT_SQL = f"""
SELECT a."user", a."timestamp", a.x, a.y, a.z, {EVENT_TS_SQL} AS event_ts
FROM accelerometer a JOIN customers c ON a."user" = c.email
WHERE c.shareWithResearchAsOfDate IS NOT NULL AND {EVENT_TS_SQL} IS NOT NULL
  AND {EVENT_TS_SQL} >= make_timestamp(c.shareWithResearchAsOfDate * 1000000)
"""

TAGGED_READINGS_SQL = f"WITH {TAGGED_READINGS_CTE}\nSELECT * FROM tagged"

VALID_READINGS_SQL = f"""WITH {TAGGED_READINGS_CTE}
SELECT "user", "timestamp", x, y, z, event_ts FROM tagged WHERE reject_reason IS NULL"""

REJECTED_READINGS_SQL = f"WITH {TAGGED_READINGS_CTE}\nSELECT * FROM tagged WHERE reject_reason IS NOT NULL"

VALIDATION_SUMMARY_SQL = f"""WITH {TAGGED_READINGS_CTE}
SELECT total_rows, total_rows - valid_rows AS dropped_rows, null_axis_rows, out_of_range_rows,
       duplicate_rows, no_consent_rows, null_event_ts_rows, pre_consent_rows
FROM (SELECT {_COUNTERS} FROM tagged)"""

RULE_COUNTS_SQL = f"""WITH {TAGGED_READINGS_CTE},
reasons(reason) AS (VALUES ('null_axis'), ('out_of_range'), ('duplicate'), ('no_consent'),
                           ('null_event_ts'), ('pre_consent'), ('valid')),
counted AS (SELECT coalesce(reject_reason, 'valid') AS reason, count(*) AS n FROM tagged GROUP BY 1)
SELECT r.reason, coalesce(c.n, 0)::BIGINT AS rows FROM reasons r LEFT JOIN counted c USING (reason)"""

DAILY_VALIDATION_COUNTS_SQL = f"""WITH {TAGGED_READINGS_CTE}
SELECT CAST(event_ts AS DATE) AS event_date, {_COUNTERS} FROM tagged GROUP BY 1"""

REJECTS_BY_USER_SQL = f"""WITH {TAGGED_READINGS_CTE}
SELECT "user", {_COUNTERS} FROM tagged GROUP BY 1"""

PRE_CONSENT_LOSS_BY_CUSTOMER_SQL = f"""WITH {TAGGED_READINGS_CTE},
per_user AS (
  SELECT "user", count(*) FILTER (WHERE reject_reason = 'pre_consent') AS pre,
         count(*) FILTER (WHERE reject_reason IS NULL) AS valid
  FROM tagged GROUP BY 1)
SELECT s.email, s.consent_ts, coalesce(p.pre, 0)::BIGINT AS pre_consent_rows,
       coalesce(p.valid, 0)::BIGINT AS valid_rows
FROM subjects s LEFT JOIN per_user p ON s.email = p."user"
WHERE s.consent_ts IS NOT NULL"""
