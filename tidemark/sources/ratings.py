"""Rating events: validation, de-duplication and quarantine."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ["user_id", "film_id", "rating", "rated_at", "received_at", "channel"]
VALID_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0]


class Checked(NamedTuple):
    """A validated table: the rows kept and the rows set aside with a reason."""

    valid: DataFrame
    quarantine: DataFrame


def rating_problem(rating: F.Column) -> F.Column:
    """Why a rating is rejected, or null when it is one of 1..5."""
    return (
        F.when(rating.isNull(), F.lit("missing rating"))
        .when(~rating.isin(*VALID_RATINGS), F.lit("rating out of range"))
    )


def accepted_ratings(raw: DataFrame) -> DataFrame:
    """Rows whose rating is one of 1..5, repeated rows included. The scan takes this filter."""
    return raw.where(F.col("rating").isin(*VALID_RATINGS)).select(*RATING_COLUMNS)


def check_ratings(raw: DataFrame) -> Checked:
    """Split raw rating events into valid ratings, each distinct row once, and
    rejected rows with a reason. Rows equal in every column count once; a
    re-rating of the same film at another time is a separate row."""
    reasons = raw.select(*RATING_COLUMNS, rating_problem(F.col("rating")).alias("reason"))
    return Checked(accepted_ratings(raw).distinct(), reasons.where("reason is not null"))


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Distinct rows whose rating is one of 1..5."""
    return check_ratings(raw).valid
