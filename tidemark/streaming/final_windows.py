"""Hourly means of ratings from a stream that ends, each hour published once, when it is complete.

A rating counts if it arrives within six hours. So an hour is complete as soon as some such rating arrives
six hours or more after the hour ended, or when the input has ended. Spark closes groups once the
watermark passes them, and the watermark follows the newest time it has seen. Two things are added to the
ratings to make it follow arrivals instead of the times of rating: every hour in which a rating arrived, and, at the end of
the input, a time that lies after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import as_wall_clock, ntz_micros
from tidemark.session import state_on_disk
from tidemark.sources.ratings import RATING_COLUMNS, VALID_RATINGS
from tidemark.streaming.ratings import rating_stream

ON_TIME_HOURS = 6
HOUR = 3_600_000_000
END = "9999-01-01 00:00:00"


def _mid_hour(time: Column) -> Column:
    """The middle of an hour stands for it: unlike its borders, it lies clearly on one side of a watermark at a full hour."""
    return F.timestamp_micros(F.floor(ntz_micros(time) / HOUR) * HOUR + HOUR // 2)


def _counted_and_arrived(ratings: DataFrame) -> DataFrame:
    """Ratings that arrive on time, each under ``_hour`` of rating; and the hours of their arrival, with nulls for a rating."""
    on_time = ratings.where(F.col("rating").isin(*VALID_RATINGS)).where(
        F.col("received_at") <= F.col("rated_at") + F.expr(f"INTERVAL {ON_TIME_HOURS} HOURS")
    )
    hours = F.array_distinct(F.array(_mid_hour(F.col("rated_at")), _mid_hour(F.col("received_at"))))
    counts = F.col("_hour") == _mid_hour(F.col("rated_at"))
    return on_time.select("*", F.explode(hours).alias("_hour")).select("_hour", *[F.when(counts, F.col(c)).alias(c) for c in RATING_COLUMNS])


def run_final_hourly_means(spark: SparkSession, source: str, target: str, ended: bool = True, max_files: int | None = None) -> DataFrame:
    """Count and average the distinct valid ratings of each hour of ``rated_at``.

    The files under ``source`` must arrive in the order of ``received_at``; how they fall into batches does not matter.
    A run takes up what has arrived and appends the hours that this completes to ``<target>/hours``. A
    run with ``ended`` then closes all others, and later files are no longer counted. A stopped run
    goes on where it was, and no hour is written twice. Returns all hours written so far: ``window_start, n_ratings,
    mean_rating`` and ``closed_by``, which is 'stream' or 'end'.
    """
    signals = spark.range(1).select(F.lit(END).cast("timestamp_ntz").alias("ended_at"))
    signals.limit(0).write.mode("ignore").parquet(f"{target}/end")

    def take_up() -> bool:
        at_end = not spark.read.schema(signals.schema).parquet(f"{target}/end").isEmpty()
        end = spark.readStream.schema(signals.schema).parquet(f"{target}/end").select(_mid_hour(F.col("ended_at")).alias("_hour"))
        hours = (
            _counted_and_arrived(rating_stream(spark, source, max_files)).unionByName(end, allowMissingColumns=True)
            .withWatermark("_hour", f"{60 * ON_TIME_HOURS + 30} minutes")  # ends at a full hour, as ``_hour`` is half past
            .dropDuplicates()
            .groupBy("_hour").agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
            .where("n_ratings > 0")
            .select(
                as_wall_clock(F.timestamp_micros(F.unix_micros("_hour") - HOUR // 2)).alias("window_start"),
                "n_ratings", "mean_rating", F.lit("end" if at_end else "stream").alias("closed_by"),
            )
        )
        writer = hours.writeStream.format("parquet").option("path", f"{target}/hours").option("checkpointLocation", f"{target}/checkpoint")
        with state_on_disk(spark):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return at_end

    if not take_up() and ended:
        signals.write.mode("append").parquet(f"{target}/end")
        take_up()
    return spark.read.schema("window_start timestamp_ntz, n_ratings long, mean_rating double, closed_by string").parquet(f"{target}/hours")
