"""Ready-to-run jobs over a folder of feed tables.

Each job takes a SparkSession and the folder holding ``customers.parquet``,
``accelerometer.parquet``, ``step_trainer.parquet`` and ``landing_lines.parquet``
and returns a DataFrame. Jobs that must write tables do so under the shared
work folder named by ``spark.checkpoint.dir`` and return what they wrote, read
back from storage.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import consent as consent_ops
from .operators import quality
from .plans import alerts, analytics, audit, curation, handoff, keys, profiles, refresh, research, subjects, typos
from .plans import validation, walks
from .plans.run import RUN_SETTINGS, RunSetting, compare_run_settings, run_metrics, run_sensor_curation
from .schemas import AXES, CURATED_COLUMNS, FEED_SCHEMAS
from .session import folder_key, work_path
from .sources import inference, landing
from .sources.tables import read_feed, read_parquet, read_table, table_path, write_parquet


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "accelerometer")


def _step(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "step_trainer")


def _feeds(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_feed(spark, base, "customers"), _events(spark, base), _step(spark, base)


def _validation(spark: SparkSession, base: str, check_emails: bool = True) -> validation.Validation:
    customers = read_feed(spark, base, "customers")
    if check_emails:
        consent_ops.assert_unique_emails(customers)
    return validation.build_validation(_events(spark, base), customers)


def _curated(spark: SparkSession, base: str) -> DataFrame:
    customers, events, step = _feeds(spark, base)
    consent_ops.assert_unique_emails(customers)
    return curation.curated_readings(events, customers, step)


def _stored_validation(spark: SparkSession, base: str, job: str) -> validation.Validation:
    """The validation with its key-level frame written once, for jobs that use it several times."""
    v = _validation(spark, base)
    path = write_parquet(v.survivors, f"{_output(spark, job, base)}/_validation")
    return replace(v, survivors=read_parquet(spark, path))


def _stored_step(spark: SparkSession, base: str, job: str) -> DataFrame:
    """Device readings with their parsed instants, written once."""
    readings = curation.normalize_device_readings(_step(spark, base)).drop("sensorReadingTime")
    return read_parquet(spark, write_parquet(readings, f"{_output(spark, job, base)}/_step_trainer"))


def _stored_curated(spark: SparkSession, base: str, job: str, columns: Sequence[str] = CURATED_COLUMNS) -> DataFrame:
    """The curated rows, written once with the columns that the job needs."""
    curated = _curated(spark, base).select(*columns)
    return read_parquet(spark, write_parquet(curated, f"{_output(spark, job, base)}/_curated"))


def _output(spark: SparkSession, job: str, base: str) -> str:
    """Where a job writes for an input folder; a rerun replaces it."""
    return work_path(spark, job, folder_key(base))


# -- normalization ---------------------------------------------------------


def customers_parsed(spark: SparkSession, base: str) -> DataFrame:
    """Write the normalized customer registry as a table and return it."""
    path = _output(spark, "customers_parsed", base)
    write_parquet(consent_ops.normalize_customers(read_feed(spark, base, "customers")), path)
    return read_parquet(spark, path)


def normalize_phone_events(spark: SparkSession, base: str) -> DataFrame:
    """Every phone reading with its instant from epoch seconds."""
    return quality.with_event_ts(_events(spark, base))


def normalize_device_readings(spark: SparkSession, base: str, source_zone: str = "UTC") -> DataFrame:
    """Every device reading with its parsed instant."""
    return curation.normalize_device_readings(_step(spark, base), source_zone)


# -- single rules ----------------------------------------------------------


def require_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Phone readings whose three axes are all present."""
    return quality.require_not_null(_events(spark, base))


def require_in_range(spark: SparkSession, base: str, min_g: float = -5.0, max_g: float = 5.0) -> DataFrame:
    """Phone readings whose axes all lie within the inclusive bounds."""
    return quality.require_in_range(_events(spark, base), min_g, max_g)


def dedupe_events(spark: SparkSession, base: str) -> DataFrame:
    """One phone reading per (user, event_ts), the smallest (x, y, z)."""
    return quality.dedupe_events(quality.with_event_ts(_events(spark, base)))


def consent_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every phone reading with its owner's research consent instant."""
    customers, events, _ = _feeds(spark, base)
    consent_ops.assert_unique_emails(customers)
    return consent_ops.consent_lookup(quality.with_event_ts(events), customers)


def consent_gate(spark: SparkSession, base: str) -> DataFrame:
    """Phone readings at or after their owner's research consent."""
    customers, events, _ = _feeds(spark, base)
    consent_ops.assert_unique_emails(customers)
    return consent_ops.consent_gate(quality.with_event_ts(events), customers)


def resolve_device(spark: SparkSession, base: str) -> DataFrame:
    """Phone readings of known owners with identity and device serial."""
    customers, events, _ = _feeds(spark, base)
    return curation.resolve_device(events, customers)


def align_readings(spark: SparkSession, base: str) -> DataFrame:
    """Unvalidated pairs of phone and device readings at the same instant."""
    customers, events, step = _feeds(spark, base)
    return curation.align_readings(events, customers, step)


# -- validation ------------------------------------------------------------


def tag_reject_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Every phone reading labelled with the first rule it fails (NULL when valid)."""
    customers = read_feed(spark, base, "customers")
    consent_ops.assert_unique_emails(customers)
    # Written with their ids, so every use of the readings sees the same id for the same one.
    events = _events(spark, base).withColumn("_reading_id", F.monotonically_increasing_id())
    path = write_parquet(events, f"{_output(spark, 'tag_reject_reasons', base)}/_readings")
    tagged = validation.tag_reject_reasons(read_parquet(spark, path), customers, row_id="_reading_id")
    return tagged.drop("_reading_id")


def validate_accelerometer(spark: SparkSession, base: str) -> DataFrame:
    """Valid phone readings."""
    return _validation(spark, base).valid()


def validation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Input rows, dropped rows and rows lost to each rule."""
    return validation.validation_summary(_validation(spark, base))


def rule_counts(spark: SparkSession, base: str) -> DataFrame:
    """Seven rows: readings per rejecting rule plus the valid ones."""
    return validation.rule_counts(_validation(spark, base))


def daily_validation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Validation counters per UTC day of reading."""
    return validation.daily_validation_counts(_validation(spark, base))


def rejects_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Validation counters per phone user string."""
    return validation.rejects_by_user(_validation(spark, base))


def pre_consent_loss_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Per consenting customer: readings before consent against readings kept."""
    customers = read_feed(spark, base, "customers")
    v = _validation(spark, base)
    return validation.pre_consent_loss_by_customer(v, customers)


def quarantine_rejected_events(spark: SparkSession, base: str) -> DataFrame:
    """Write every rejected reading with its reason, partitioned by reason, and return it."""
    tagged = tag_reject_reasons(spark, base)
    rejected = tagged.filter(F.col("reject_reason").isNotNull())
    path = _output(spark, "quarantine", base)
    write_parquet(rejected, path, partition_by=["reject_reason"])
    return read_parquet(spark, path, rejected.schema)


# -- curation --------------------------------------------------------------


def curate_readings(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings aligned with device readings, sorted by serial and instant."""
    return _curated(spark, base).orderBy("serialNumber", "event_ts")


def run_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Headline counts of a run, computed without writing outputs."""
    customers, _, step = _feeds(spark, base)
    return run_metrics(customers, _validation(spark, base), step)


def compare_settings(spark: SparkSession, base: str, settings: Sequence[RunSetting] = RUN_SETTINGS) -> DataFrame:
    """The counts of a full run under several axis bounds and dedupe keys, side by side."""
    customers, events, step = _feeds(spark, base)
    consent_ops.assert_unique_emails(customers)
    return compare_run_settings(customers, events, step, settings)


def sensor_curation_run(spark: SparkSession, base: str) -> DataFrame:
    """Full run: write customers_parsed, accelerometer_validated and curated; return metrics."""
    customers, events, step = _feeds(spark, base)
    output = _output(spark, "sensor_curation_run", base)
    return run_sensor_curation(spark, customers, events, step, output)


def inspect_curated_stats(spark: SparkSession, base: str) -> DataFrame:
    """Write the curated table, read it back and summarize it.

    The table is written unsorted, as its summary does not depend on the order of its rows.
    """
    return curation.curated_table_stats(_stored_curated(spark, base, "inspect_curated_stats"))


def preview_curated(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` curated rows in a fixed order."""
    return curation.preview(_curated(spark, base), n)


def unmatched_events(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings with no device reading at the same instant."""
    return curation.unmatched_events(_validation(spark, base), _step(spark, base))


def alignment_coverage_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Per device: valid readings, matched and unmatched ones, and the match rate."""
    return curation.alignment_coverage_by_device(_validation(spark, base), _step(spark, base))


def curated_stats_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Per device summary of the curated table."""
    return curation.curated_stats_by_device(_curated(spark, base))


def curated_daily_device_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per device and UTC day features of curated readings."""
    return curation.curated_daily_device_summary(_curated(spark, base))


# -- analytics -------------------------------------------------------------


def approx_distinct_devices(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows and an estimate of distinct devices."""
    return analytics.approx_distinct_devices(_curated(spark, base))


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: valid readings and an estimate of distinct users."""
    return analytics.approx_daily_active_users(_validation(spark, base).valid())


def approx_distance_quantiles_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Per device: approximate distance percentiles."""
    return analytics.approx_distance_quantiles_by_device(_step(spark, base))


def distance_linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares fit of distance on the three axes over curated rows."""
    return analytics.distance_linear_fit(_stored_curated(spark, base, "distance_linear_fit", [*AXES, "distanceFromObject"]))


def rule_loss_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a rule begins to reject clearly more readings than usual."""
    return alerts.rule_loss_alerts(daily_validation_counts(spark, base))


def audit_tree(spark: SparkSession, base: str) -> DataFrame:
    """Write digests of the curated table by day, month and as a whole beside it, and return them."""
    output = _output(spark, "audit_tree", base)
    curated = _stored_curated(spark, base, "audit_tree")
    days = read_parquet(spark, write_parquet(audit.day_digests(curated), f"{output}/_days"))
    return read_parquet(spark, write_parquet(audit.audit_tree(days), f"{output}/tree"))


# -- profiles --------------------------------------------------------------


def email_typo_links(spark: SparkSession, base: str) -> DataFrame:
    """Unknown user strings with the customer emails at most one typo away."""
    customers, events, _ = _feeds(spark, base)
    return typos.email_typo_links(events, customers)


def discover_keys(spark: SparkSession, base: str, max_repeat_share: float = 0.01) -> DataFrame:
    """The smallest column sets that identify a row in each feed, apart from a few repeats."""
    found = [
        keys.discover_keys(read_table(spark, base, feed), max_repeat_share).select(F.lit(feed).alias("feed"), "*")
        for feed in FEED_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, found)


def email_uniqueness_check(spark: SparkSession, base: str) -> DataFrame:
    """Emails held by more than one customer row."""
    return consent_ops.email_duplicates(read_feed(spark, base, "customers"))


def customers_without_consent(spark: SparkSession, base: str) -> DataFrame:
    """Customers who never consented, with their reading counts."""
    customers, events, _ = _feeds(spark, base)
    return profiles.customers_without_consent(customers, events)


def unknown_user_counts(spark: SparkSession, base: str) -> DataFrame:
    """User strings that match no customer email."""
    customers, events, _ = _feeds(spark, base)
    return profiles.unknown_user_counts(events, customers)


def shared_serial_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Serials registered to more than one customer."""
    return profiles.shared_serial_numbers(read_feed(spark, base, "customers"))


def duplicate_event_groups(spark: SparkSession, base: str) -> DataFrame:
    """(user, timestamp) keys occurring more than once, with distinct payloads."""
    return quality.duplicate_event_groups(_events(spark, base))


def device_reading_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Device instants with more than one reading."""
    return profiles.device_reading_duplicates(_step(spark, base))


def device_time_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    """Device time strings that cannot be parsed, per device."""
    return profiles.device_time_parse_failures(_step(spark, base))


def birthdate_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose birth date text is not a real date."""
    return profiles.birthdate_parse_failures(read_feed(spark, base, "customers"))


# -- landing hand-off ------------------------------------------------------


def _landing(spark: SparkSession, base: str) -> DataFrame:
    return landing.read_landing(spark, table_path(base, "landing_lines"))


def _load_landing_feed(spark: SparkSession, base: str, feed: str) -> DataFrame:
    path = _output(spark, f"landing_{feed}", base)
    write_parquet(landing.load_feed(_landing(spark, base), feed), path)
    return read_parquet(spark, path)


def load_landing_accelerometer(spark: SparkSession, base: str) -> DataFrame:
    """Write the hand-off's accelerometer lines as a typed table and return it."""
    return _load_landing_feed(spark, base, "accelerometer")


def load_landing_customers(spark: SparkSession, base: str) -> DataFrame:
    """Write the hand-off's customer lines as a typed table and return it."""
    return _load_landing_feed(spark, base, "customers")


def load_landing_step_trainer(spark: SparkSession, base: str) -> DataFrame:
    """Write the hand-off's step-trainer lines as a typed table and return it."""
    return _load_landing_feed(spark, base, "step_trainer")


def landing_malformed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write the malformed hand-off lines to a quarantine table and return them."""
    path = _output(spark, "landing_quarantine", base)
    write_parquet(landing.malformed_lines(landing.parse_landing(_landing(spark, base))), path)
    return read_parquet(spark, path)


def landing_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per hand-off file: lines, empty, malformed and parsed lines."""
    return landing.line_counts(landing.parse_landing(_landing(spark, base)))


def landing_unknown_fields(spark: SparkSession, base: str) -> DataFrame:
    """Undeclared fields per feed with the number of lines carrying them."""
    return landing.unknown_fields(landing.parse_landing(_landing(spark, base)))


def infer_feed_schema(spark: SparkSession, base: str) -> DataFrame:
    """The fields of each raw feed with their kinds of values and the narrowest type for all."""
    return inference.infer_feed_schema(_landing(spark, base))


def subject_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write an index of the hand-off files that hold data about each person, and return it."""
    path = f"{_output(spark, 'subject_file_index', base)}/index"
    subjects.write_index(subjects.subject_file_index(_stored_landing(spark, base, "subject_file_index")), path)
    return read_parquet(spark, path)


def landing_failfast_load(spark: SparkSession, base: str) -> DataFrame:
    """Strict accelerometer load: fail naming a malformed line, else the typed rows."""
    lines = _landing(spark, base).filter(F.col("feed") == F.lit("accelerometer"))
    parsed = landing.parse_landing(lines)
    landing.assert_no_malformed(parsed)
    return landing.typed_feed(parsed, "accelerometer")


def landing_curation_run(spark: SparkSession, base: str) -> DataFrame:
    """The full curation run over the parsed hand-off instead of the typed tables."""
    lines = _landing(spark, base)
    customers = landing.load_feed(lines, "customers", keep_keys=False)
    events = landing.load_feed(lines, "accelerometer", keep_keys=False)
    step = landing.load_feed(lines, "step_trainer", keep_keys=False)
    output = _output(spark, "landing_curation_run", base)
    staged = {}
    for name, df in (("customers", customers), ("accelerometer", events), ("step_trainer", step)):
        staged[name] = read_parquet(spark, write_parquet(df, f"{output}/_landing_{name}"))
    return run_sensor_curation(spark, staged["customers"], staged["accelerometer"], staged["step_trainer"], output)


def nearest_reading_join(spark: SparkSession, base: str, max_gap_seconds: int = 3) -> DataFrame:
    """Valid readings aligned with the nearest device reading within a tolerance."""
    return curation.nearest_readings(_validation(spark, base), _step(spark, base), max_gap_seconds)


def device_clock_offset(spark: SparkSession, base: str) -> DataFrame:
    """Per device: estimated clock offset against the owner's phone, and a status."""
    job = "device_clock_offset"
    return curation.device_clock_offset(_stored_validation(spark, base, job), _stored_step(spark, base, job))


def skew_corrected_curation(spark: SparkSession, base: str) -> DataFrame:
    """Curated readings after correcting each device's estimated clock offset."""
    job = "skew_corrected_curation"
    return curation.skew_corrected_curation(_stored_validation(spark, base, job), _stored_step(spark, base, job))


# -- walks, research export and previews -----------------------------------


def walk_sessions(spark: SparkSession, base: str, max_pause_seconds: int = 300) -> DataFrame:
    """Each owner's curated readings split into walks, with motion and distance per walk."""
    parts = walks.day_parts(_curated(spark, base), max_pause_seconds)
    parts = read_parquet(spark, write_parquet(parts, f"{_output(spark, 'walk_sessions', base)}/_parts"))
    return walks.join_parts(parts, max_pause_seconds)


def deidentified_research_export(spark: SparkSession, base: str, secret: str | None = None) -> DataFrame:
    """Write the curated readings without personal data and return them.

    ``secret`` keys the pseudonyms. Without it the setting ``spark.strideline.secret`` is
    used, or else a new random one: pseudonyms of different exports then can't be linked.
    """
    secret = secret or spark.conf.get("spark.strideline.secret", None) or secrets.token_hex(32)
    customers, events, step = _feeds(spark, base)
    consent_ops.assert_unique_emails(customers)
    curated = curation.curated_readings(curation.of_consenting(events, customers), customers, step)
    path = _output(spark, "deidentified_research_export", base)
    return read_parquet(spark, write_parquet(research.without_personal_data(curated, secret), path))


def k_anonymous_export(spark: SparkSession, base: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Write the curated readings with dates that at least ``k`` people share, and return them.

    ``secret`` keys the pseudonyms. By default it is a new random one: one that another
    export uses as well would let readers link the two.
    """
    columns = ["email", "birthDay_date", *research.READING_COLUMNS]
    curated = _stored_curated(spark, base, "k_anonymous_export", columns)
    export = research.k_anonymous(curated, read_feed(spark, base, "customers"), secret or secrets.token_hex(32), k)
    return read_parquet(spark, write_parquet(export, f"{_output(spark, 'k_anonymous_export', base)}/export"))


def preview_table(spark: SparkSession, base: str, table: str = "accelerometer", n: int = 3) -> DataFrame:
    """The first ``n`` rows of a raw feed, or of an output that ``sensor_curation_run`` wrote."""
    if table in FEED_SCHEMAS:
        return curation.first_rows(read_table(spark, base, table), n)
    return curation.first_rows(read_parquet(spark, f"{_output(spark, 'sensor_curation_run', base)}/{table}"), n)


# -- merging and tracing a hand-off ----------------------------------------


def _stored_landing(spark: SparkSession, base: str, job: str) -> DataFrame:
    """The parsed hand-off lines, written once."""
    path = f"{_output(spark, job, base)}/_parsed_lines"
    return read_parquet(spark, write_parquet(landing.parse_landing(_landing(spark, base)), path))


def landing_reading_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Write the fate of every phone-reading line of the hand-off and return it."""
    parsed = _stored_landing(spark, base, "landing_reading_lineage")
    consent_ops.assert_unique_emails(handoff.handed_off(parsed, "customers"))
    path = f"{_output(spark, 'landing_reading_lineage', base)}/lineage"
    return read_parquet(spark, write_parquet(handoff.reading_lineage(parsed), path))


def merge_landing_handoff(spark: SparkSession, base: str) -> DataFrame:
    """Merge the hand-off into the standing feeds, run the curation over them and return its metrics.

    Writes the merged feeds, the three outputs of a run and a quarantine of what was not merged.
    """
    output = _output(spark, "merge_landing_handoff", base)
    parsed = _stored_landing(spark, base, "merge_landing_handoff")
    standing, events, step = _feeds(spark, base)
    consent_ops.assert_unique_emails(standing)
    write_parquet(handoff.not_merged(parsed), f"{output}/quarantine")
    merged = {
        "customers": handoff.merge_customers(standing, handoff.handed_off(parsed, "customers", keep_keys=True)),
        "accelerometer": events.unionByName(handoff.handed_off(parsed, "accelerometer")),
        "step_trainer": step.unionByName(handoff.handed_off(parsed, "step_trainer")),
    }
    feeds = {name: read_parquet(spark, write_parquet(df, f"{output}/feeds/{name}.parquet")) for name, df in merged.items()}
    changes = feeds["customers"].agg(
        F.count_if("added").alias("customers_added"), F.count_if("updated").alias("customers_updated")
    )
    registry = feeds["customers"].drop("added", "updated")
    metrics = run_sensor_curation(spark, registry, feeds["accelerometer"], feeds["step_trainer"], output)
    return metrics.select(*[F.lit(n).alias(c) for c, n in changes.first().asDict().items()], *metrics.columns)


def incremental_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Bring the published curated table up to date with the hand-off and return what changed.

    The table is published from the standing feeds first where there is none. Running the
    job again over the same hand-off returns the same changes and applies nothing twice.
    """
    output = _output(spark, "incremental_refresh", base)
    parsed = _stored_landing(spark, base, "incremental_refresh")
    before = refresh.Feeds(*_feeds(spark, base))
    consent_ops.assert_unique_emails(before.customers)
    new_events, new_step = (handoff.handed_off(parsed, feed) for feed in ("accelerometer", "step_trainer"))
    merged = handoff.merge_customers(before.customers, handoff.handed_off(parsed, "customers", keep_keys=True))
    merged = read_parquet(spark, write_parquet(merged.drop("added", "updated"), f"{output}/_customers"))
    after = refresh.Feeds(merged, before.events.unionByName(new_events), before.step.unionByName(new_step))

    emails = refresh.changed_customers(before.customers, merged)
    emails = read_parquet(spark, write_parquet(emails, f"{output}/_emails"))
    registries = [consent_ops.normalize_customers(c) for c in (before.customers, merged)]
    instants = refresh.touched_instants(registries, new_events, new_step)
    instants = read_parquet(spark, write_parquet(instants, f"{output}/_instants"))
    changes = refresh.curated_changes(before, after, emails, instants)
    changes = read_parquet(spark, write_parquet(changes, f"{output}/changes"))

    published = f"{output}/published"
    if not refresh.is_published(spark, published):
        events = curation.of_consenting(before.events, before.customers)
        refresh.publish(curation.curated_readings(events, before.customers, before.step), published)
    refresh.apply_changes(changes, landing.fingerprint(_landing(spark, base)), published)
    return changes
