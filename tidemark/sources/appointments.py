"""Outpatient appointment records: validation, typing and features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import parse_iso_utc_stamp
from tidemark.functions.times import as_event_time
from tidemark.sources.ratings import Checked

CLEAN_COLUMNS = [
    "appointment_id", "patient_id", "gender", "scheduled_at", "appointment_at", "age", "neighbourhood",
    "scholarship", "hypertension", "diabetes", "alcoholism", "handicap", "sms_received", "label",
]


def binary_code(c: F.Column, zero_value: str) -> F.Column:
    """0 when ``c`` equals ``zero_value`` exactly (case and spaces matter), else 1."""
    return F.when(c == F.lit(zero_value), F.lit(0)).otherwise(F.lit(1))


def check_appointments(raw: DataFrame, watermark: str | None = None) -> Checked:
    """Typed clean appointments and rejected rows with a reason.

    A row is clean when its age is at least 0 and both day strings parse as
    ``yyyy-MM-ddTHH:mm:ssZ`` wall-clock times. Repeated rows give one row (rows
    equal in ``appointment_id`` are copies, so the id is the de-duplication key).
    Bookings dated after the appointment are kept; a null neighbourhood stays null.
    On a stream, pass ``watermark``: copies share their booking time, so the
    de-duplication state is keyed by (id, booking time) and evicted once the
    watermark on the booking time passes.
    """
    typed = raw.withColumn("scheduled_at", parse_iso_utc_stamp(F.col("scheduled_day"))).withColumn(
        "appointment_at", parse_iso_utc_stamp(F.col("appointment_day"))
    )
    problem = (
        F.when(F.col("age").isNull() | (F.col("age") < 0), F.lit("negative age"))
        .when(F.col("scheduled_at").isNull(), F.lit("unparsable scheduled_day"))
        .when(F.col("appointment_at").isNull(), F.lit("unparsable appointment_day"))
    )
    typed = typed.withColumn("_problem", problem)
    kept = typed.where(F.col("_problem").isNull())
    if watermark is None:
        kept = kept.distinct()
    else:
        kept = (
            kept.withColumn("_event", as_event_time(F.col("scheduled_at")))
            .withWatermark("_event", watermark)
            .dropDuplicates(["appointment_id", "_event"])
        )
    clean = (
        kept
        .withColumn("label", binary_code(F.col("no_show"), "No"))
        .select(*CLEAN_COLUMNS)
    )
    quarantine = typed.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason").drop(
        "scheduled_at", "appointment_at"
    )
    return Checked(clean, quarantine)


def clean_appointments(raw: DataFrame) -> DataFrame:
    return check_appointments(raw).valid


# The 16 model features in order: gender, booking date and time (6), appointment
# date (3), age, scholarship, hypertension, diabetes, alcoholism, SMS received.
FEATURE_NAMES = [
    "gender", "booked_year", "booked_month", "booked_day", "booked_hour", "booked_minute", "booked_second",
    "appointment_year", "appointment_month", "appointment_day", "age", "scholarship", "hypertension",
    "diabetes", "alcoholism", "sms_received",
]


def feature_columns(clean: DataFrame) -> list[F.Column]:
    s, a = F.col("scheduled_at"), F.col("appointment_at")
    parts = [
        binary_code(F.col("gender"), "F"),
        F.year(s), F.month(s), F.dayofmonth(s), F.hour(s), F.minute(s), F.second(s),
        F.year(a), F.month(a), F.dayofmonth(a),
        F.col("age"), F.col("scholarship"), F.col("hypertension"), F.col("diabetes"), F.col("alcoholism"),
        F.col("sms_received"),
    ]
    return [p.cast("double") for p in parts]


def appointment_features(clean: DataFrame) -> DataFrame:
    """``appointment_id, label double, features array<double>`` from clean appointments."""
    return clean.select(
        "appointment_id",
        F.col("label").cast("double").alias("label"),
        F.array(*feature_columns(clean)).alias("features"),
    )
