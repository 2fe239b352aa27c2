"""Rating streams: exactly-once de-duplicated ingest, hourly counts with a late
side output, and the current-rating merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.ratings import RATING_COLUMNS, accepted_ratings, rating_problem
from tidemark.sources.schemas import RATINGS
from tidemark.streaming.batches import read_batches, write_batches
from tidemark.streaming.files import table_stream
from tidemark.functions.times import as_event_time, as_wall_clock


def rating_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The rating files under ``source`` read as a stream with the explicit schema."""
    return table_stream(spark, source, RATINGS, max_files)


def run_current_rating_merge(spark: SparkSession, source: str, target: str, max_files: int | None = None) -> DataFrame:
    """Each user's current rating of each film, from rating events that arrive over time.

    Every batch adds its own current ratings to one table, and reading takes the preferred one of each user and film. The preference is
    a total order, so it does not matter how the events were cut into batches. See ``write_batches`` for stops and restarts."""
    from tidemark.operators.merge import latest_per_key
    from tidemark.plans.ratings import current_rating_rank

    def current(ratings: DataFrame) -> DataFrame:
        return latest_per_key(ratings, ["user_id", "film_id"], current_rating_rank(), RATING_COLUMNS)

    write_batches(rating_stream(spark, source, max_files), target, {"table": (RATINGS, lambda batch, _: current(accepted_ratings(batch)))})
    return current(read_batches(spark, f"{target}/table", RATINGS))


def run_rating_dedup(spark: SparkSession, source: str, target: str, max_files: int | None = None) -> DataFrame:
    """Add each valid rating exactly once to ``<target>/ratings``, and invalid ones (null or out of range) with a reason to
    ``<target>/quarantine``.

    A batch adds the rows that the table does not hold yet, so repeats are found however far apart they arrive, and no rating is
    lost for being late. Repeats are alike in their time of arrival too, so only the part of the table is read that
    lies between the first and the last arrival of the batch. Returns the valid ratings."""
    rejected = T.StructType([*RATINGS.fields, T.StructField("reason", T.StringType())])

    def unseen(batch: DataFrame, table: DataFrame) -> DataFrame:
        valid = accepted_ratings(batch)
        first, last = valid.agg(F.min("received_at"), F.max("received_at")).first()
        return valid.subtract(table.where(F.col("received_at").between(first, last)).select(*RATING_COLUMNS))

    def invalid(batch: DataFrame, _: DataFrame) -> DataFrame:
        return batch.withColumn("reason", rating_problem(F.col("rating"))).where("reason is not null")

    write_batches(rating_stream(spark, source, max_files), target, {"ratings": (RATINGS, unseen), "quarantine": (rejected, invalid)})
    return read_batches(spark, f"{target}/ratings", RATINGS)


LATE_AFTER = "6 hours"


def run_hourly_counts(spark: SparkSession, source: str, target: str, max_files: int | None = None) -> DataFrame:
    """Valid, distinct, on-time ratings counted per hour of rated_at; ratings
    received more than six hours after they were made are late and go to a
    side output instead.

    On-time rows are at most six hours older than anything received before
    them, so a six-hour watermark on rated_at never drops one, and lets both
    the de-duplication state and closed windows be evicted. Counts are written
    once per window, in append mode, when the watermark closes it; an
    update-mode change log alongside keeps the windows a bounded input leaves
    open, so the result has one row per window either way."""
    from tidemark.streaming.changelog import final_then_open, write_changes, write_final

    stream = rating_stream(spark, source, max_files)
    valid = stream.where(rating_problem(F.col("rating")).isNull())
    is_late = F.col("received_at") > F.col("rated_at") + F.expr(f"INTERVAL {LATE_AFTER}")
    late = valid.where(is_late)
    counts = (
        valid.where(~is_late)
        .withColumn("_event", as_event_time(F.col("rated_at")))
        .withWatermark("_event", LATE_AFTER)
        .dropDuplicates([*RATING_COLUMNS, "_event"])
        .groupBy(F.window("_event", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
        .select(as_wall_clock(F.col("window.start")).alias("window_start"), "n_ratings", "mean_rating")
    )
    side = late.writeStream.format("parquet").option("path", f"{target}/late").option(
        "checkpointLocation", f"{target}/checkpoint/late"
    ).trigger(availableNow=True).start()
    queries = (side, write_final(counts, f"{target}/counts"), write_changes(counts, f"{target}/counts"))
    for q in queries:
        q.awaitTermination()
    schema = "window_start timestamp_ntz, n_ratings bigint, mean_rating double"
    return final_then_open(spark, f"{target}/counts", ["window_start"], schema)
