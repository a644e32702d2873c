"""Consent: the customer registry as the gate for phone readings.

Readings belong to the customer whose ``email`` equals the reading's ``user``
exactly: case and white space count and NULL never matches. The registry is
joined without a broadcast hint; Spark broadcasts it only when its measured
size is under the configured threshold and otherwise shuffles both sides, with
adaptive execution splitting the partition of a very active account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import epoch_seconds_to_ts, leading_date


class DuplicateEmailError(ValueError):
    """The customer registry holds an email more than once."""


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Add ``birthDay_date``, ``registration_ts``, ``last_update_ts`` and ``consent_ts``.

    All raw columns are kept, including those of customers who never
    consented; consent gates readings, not the registry itself.
    """
    return customers.withColumns(
        {
            "birthDay_date": leading_date("birthDay"),
            "registration_ts": epoch_seconds_to_ts("registrationDate"),
            "last_update_ts": epoch_seconds_to_ts("lastUpdateDate"),
            "consent_ts": epoch_seconds_to_ts("shareWithResearchAsOfDate"),
        }
    )


def email_duplicates(customers: DataFrame, email: str = "email") -> DataFrame:
    """Non-NULL emails held by more than one customer row, with their row count."""
    return (
        customers.filter(F.col(email).isNotNull())
        .groupBy(email)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def assert_unique_emails(customers: DataFrame, email: str = "email") -> None:
    """Fail with a clear message when an email occurs on more than one customer row.

    Joins on email would otherwise multiply readings. The check is one
    aggregate that stops at the first offending email.
    """
    offending = email_duplicates(customers, email).limit(1).collect()
    if offending:
        row = offending[0]
        raise DuplicateEmailError(
            f"customer email {row[email]!r} occurs on {row['rows']} rows; "
            "emails must be unique before readings can be joined to customers"
        )


def owner_match(events: DataFrame, subjects: DataFrame, user: str = "user", email: str = "email") -> Column:
    return events[user] == subjects[email]


def consent_lookup(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach ``consent_ts`` to every reading; unknown or unconsented owners get NULL."""
    subjects = customers.select(
        F.col("email").alias("_email"), epoch_seconds_to_ts("shareWithResearchAsOfDate").alias("consent_ts")
    )
    joined = events.join(subjects, events["user"] == subjects["_email"], "left")
    return joined.select(*[events[c] for c in events.columns], subjects["consent_ts"])


def consent_gate(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep readings at or after their owner's research consent (inclusive).

    A semi join: each reading is kept at most once and no customer columns
    are added. Unknown users, NULL users and unconsented owners are dropped.
    """
    subjects = customers.filter(F.col("shareWithResearchAsOfDate").isNotNull()).select(
        F.col("email").alias("_email"),
        epoch_seconds_to_ts("shareWithResearchAsOfDate").alias("_consent_ts"),
    )
    cond = (events["user"] == subjects["_email"]) & (events["event_ts"] >= subjects["_consent_ts"])
    return events.join(subjects, cond, "left_semi")


def consent_reason(event_ts: Column, consent_ts: Column) -> Column:
    """Reason for a deduplicated reading after the consent lookup, NULL when valid."""
    return (
        F.when(consent_ts.isNull(), F.lit("no_consent"))
        .when(event_ts.isNull(), F.lit("null_event_ts"))
        .when(event_ts < consent_ts, F.lit("pre_consent"))
    )
