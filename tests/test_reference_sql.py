"""Each job against an independent DuckDB statement of its result.

Runs over the smallest scale and over the deliberately irregular copy of the
tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from strideline import jobs
from strideline.plans import curation_sql as C
from strideline.plans import validation_sql as V

from .conftest import assert_same_rows, duck_for, duck_rows, spark_rows, tables_dir

CASES = {
    "normalize_phone_events": (jobs.normalize_phone_events, V.NORMALIZED_READINGS_SQL),
    "require_not_null": (jobs.require_not_null, V.READINGS_WITH_ALL_AXES_SQL),
    "require_in_range": (jobs.require_in_range, V.READINGS_IN_RANGE_SQL),
    "dedupe_events": (jobs.dedupe_events, V.ONE_READING_PER_KEY_SQL),
    "consent_lookup": (jobs.consent_lookup, V.READINGS_WITH_CONSENT_SQL),
    "consent_gate": (jobs.consent_gate, V.READINGS_AFTER_CONSENT_SQL),
    "tag_reject_reasons": (jobs.tag_reject_reasons, V.TAGGED_READINGS_SQL),
    "validate_accelerometer": (jobs.validate_accelerometer, V.VALID_READINGS_SQL),
    "quarantine_rejected_events": (jobs.quarantine_rejected_events, V.REJECTED_READINGS_SQL),
    "validation_summary": (jobs.validation_summary, V.VALIDATION_SUMMARY_SQL),
    "rule_counts": (jobs.rule_counts, V.RULE_COUNTS_SQL),
    "daily_validation_counts": (jobs.daily_validation_counts, V.DAILY_VALIDATION_COUNTS_SQL),
    "rejects_by_user": (jobs.rejects_by_user, V.REJECTS_BY_USER_SQL),
    "pre_consent_loss_by_customer": (jobs.pre_consent_loss_by_customer, V.PRE_CONSENT_LOSS_BY_CUSTOMER_SQL),
    "normalize_device_readings": (jobs.normalize_device_readings, C.NORMALIZED_DEVICE_READINGS_SQL),
    "resolve_device": (jobs.resolve_device, C.OWNED_READINGS_SQL),
    "align_readings": (jobs.align_readings, C.ALIGNED_READINGS_SQL),
    "curate_readings": (jobs.curate_readings, C.CURATED_READINGS_SQL),
    "preview_curated": (jobs.preview_curated, C.PREVIEW_CURATED_SQL),
    "inspect_curated_stats": (jobs.inspect_curated_stats, C.CURATED_TABLE_STATS_SQL),
    "curated_stats_by_device": (jobs.curated_stats_by_device, C.CURATED_STATS_BY_DEVICE_SQL),
    "curated_daily_device_summary": (jobs.curated_daily_device_summary, C.CURATED_DAILY_DEVICE_SUMMARY_SQL),
    "unmatched_events": (jobs.unmatched_events, C.UNMATCHED_READINGS_SQL),
    "alignment_coverage_by_device": (jobs.alignment_coverage_by_device, C.ALIGNMENT_COVERAGE_BY_DEVICE_SQL),
    "run_metrics": (jobs.run_metrics_job, C.RUN_METRICS_SQL),
    "sensor_curation_run": (jobs.sensor_curation_run, C.RUN_METRICS_SQL),
    "customers_parsed": (jobs.customers_parsed, C.CUSTOMERS_PARSED_SQL),
    "customers_without_consent": (jobs.customers_without_consent, C.CUSTOMERS_WITHOUT_CONSENT_SQL),
    "unknown_user_counts": (jobs.unknown_user_counts, C.UNKNOWN_USER_COUNTS_SQL),
    "shared_serial_numbers": (jobs.shared_serial_numbers, C.SHARED_SERIAL_NUMBERS_SQL),
    "email_uniqueness_check": (jobs.email_uniqueness_check, C.EMAIL_DUPLICATES_SQL),
    "duplicate_event_groups": (jobs.duplicate_event_groups, C.DUPLICATE_EVENT_GROUPS_SQL),
    "device_reading_duplicates": (jobs.device_reading_duplicates, C.DEVICE_READING_DUPLICATES_SQL),
    "device_time_parse_failures": (jobs.device_time_parse_failures, C.DEVICE_TIME_PARSE_FAILURES_SQL),
    "birthdate_parse_failures": (jobs.birthdate_parse_failures, C.BIRTH_DATE_PARSE_FAILURES_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    base = tables_dir(dataset)
    actual = spark_rows(job(spark, base))
    expected = duck_rows(duck_for(base), sql)
    assert_same_rows(actual, expected, ordered=name == "preview_curated")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_nearest_reading_join_matches_reference_sql(spark, dataset):
    base = tables_dir(dataset)
    actual = spark_rows(jobs.nearest_reading_join(spark, base))
    expected = duck_rows(duck_for(base), C.NEAREST_READINGS_SQL)
    assert_same_rows(actual, expected)
