"""Binary classification curves over a scored table (columns ``score`` and a 0/1
``label``): thresholds, precision, recall, ROC points and the area under ROC.

For a threshold t, TP(t) and FP(t) count positive and negative rows with score
>= t; P and N are the class totals. Rows are first reduced to one row per
distinct score (a partial aggregate), so tied scores move together; the running
counts over descending scores are then computed range by range
(``with_running_totals``), never in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import range_splits, with_running_totals
from tidemark.session import cut_lineage


def _rate(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score: ``threshold, pos, neg``."""
    positive = (F.col(label) == 1).cast("long")
    return scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum(positive).alias("pos"), F.sum(1 - positive).alias("neg")
    )


def cumulative_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score: ``threshold, pos, neg, tp, fp, point`` (point = 1-based
    rank in descending score), plus the class totals ``p`` and ``n``."""
    # One row per distinct score, read several times below: keep it.
    counts = score_counts(scored, score, label).persist(StorageLevel.MEMORY_AND_DISK)
    desc = [F.col("threshold").desc()]
    run = with_running_totals(
        counts, desc, -F.col("threshold"),
        {"tp": F.col("pos"), "fp": F.col("neg"), "point": F.lit(1).cast("long")},
    )
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return run.withColumn("p", totals.select("p").scalar()).withColumn("n", totals.select("n").scalar())


def score_thresholds(scored: DataFrame, score: str = "score") -> DataFrame:
    """The distinct scores, as doubles."""
    return scored.select(F.col(score).cast("double").alias("threshold")).distinct()


def precision_by_threshold(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    cum = cumulative_counts(scored, score, label)
    return cum.select("threshold", _rate(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def recall_by_threshold(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    cum = cumulative_counts(scored, score, label)
    return cum.select("threshold", _rate(F.col("tp"), F.col("p")).alias("recall"))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC points: point 0 is (0, 0), then one point per distinct score in
    descending order, then (1, 1) once more."""
    cum = cumulative_counts(scored, score, label)
    inner = cum.select(
        F.col("point").cast("int").alias("point"),
        _rate(F.col("fp"), F.col("n")).alias("fpr"),
        _rate(F.col("tp"), F.col("p")).alias("tpr"),
    )
    spark = scored.sparkSession
    last = cum.agg(F.count(F.lit(1)).alias("m")).select((F.col("m") + 1).cast("int").alias("point"))
    ends = spark.createDataFrame([(0, 0.0, 0.0)], "point int, fpr double, tpr double").unionByName(
        last.select("point", F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    )
    return ends.unionByName(inner)


def threshold_curves(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision, recall and ROC of one scored table from one pass: ``metric, x, y``."""
    cum = cumulative_counts(scored, score, label)
    points = [
        ("precision", F.col("threshold"), _rate(F.col("tp"), F.col("tp") + F.col("fp"))),
        ("recall", F.col("threshold"), _rate(F.col("tp"), F.col("p"))),
        ("roc", _rate(F.col("fp"), F.col("n")), _rate(F.col("tp"), F.col("p"))),
    ]
    inner = cum.select(F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), x.alias("x"), y.alias("y")) for m, x, y in points))))
    ends = scored.sparkSession.createDataFrame([("roc", 0.0, 0.0), ("roc", 1.0, 1.0)], inner.schema)
    return inner.union(ends)


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact trapezoid area under the ROC points (ties move together), as one row."""
    cum = cumulative_counts(scored, score, label)
    fpr, tpr = _rate(F.col("fp"), F.col("n")), _rate(F.col("tp"), F.col("p"))
    fpr_prev = _rate(F.col("fp") - F.col("neg"), F.col("n"))
    tpr_prev = _rate(F.col("tp") - F.col("pos"), F.col("p"))
    pieces = cum.select(
        ((fpr - fpr_prev) * (tpr + tpr_prev) / 2).alias("a"), fpr.alias("x"), tpr.alias("y"), "point"
    )
    # The closing segment runs from the lowest score's point to the final (1, 1).
    closing = pieces.agg(F.max_by(F.struct("x", "y"), "point").alias("last")).select(
        ((1 - F.col("last.x")) * (1 + F.col("last.y")) / 2).alias("c")
    )
    return pieces.agg(F.sum("a").alias("a")).select(
        (F.coalesce(F.col("a"), F.lit(0.0)) + F.coalesce(closing.select("c").scalar(), F.lit(0.5))).alias("area_under_roc")
    )


def areas_under_roc(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """The exact area under the ROC curve of each group: ``by`` and ``area_under_roc``.

    It is the share of pairs of a positive and a negative row in which the positive one scores higher, ties counting half, and 0.5
    where a group lacks one of the classes. All groups are ordered together, range by range, so none is ordered in a single task."""
    positive = (F.col(label) == 1).cast("long")
    counts = scored.groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(F.sum(positive).alias("pos"), F.sum(1 - positive).alias("neg"))
    counts = cut_lineage(counts)
    # One row for each group: a bounded table, so one task and a broadcast are safe.
    before = Window.orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    groups = counts.groupBy(*by).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).withColumn("group", F.row_number().over(Window.orderBy(*by)))
    groups = groups.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    size = F.signum("threshold") * F.log1p(F.abs("threshold"))
    lead = 2 * F.col("group") + size / (1 + F.abs(size))  # ascends with the group, and with the score inside it
    ranked = with_running_totals(counts.join(F.broadcast(groups), list(by)), [F.col("group"), F.col("threshold")], lead, {"upto": F.col("neg")})
    halves = F.sum((F.col("pos") * (2 * (F.col("upto") - F.col("earlier")) - F.col("neg"))).cast("decimal(38,0)")).cast("double")
    return ranked.groupBy(*by, "p", "n").agg(F.coalesce(F.try_divide(halves, 2.0 * F.col("p") * F.col("n")), F.lit(0.5)).alias("area_under_roc")).drop("p", "n")


def binned_area_under_roc(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """Area under ROC after grouping scores into at most ``bins`` ranges of
    consecutive values (boundaries from ``approxQuantile``).

    Rows are reduced map-side to per-bin counts, a table of at most ``bins``
    rows; only that bounded table is ordered, in one task."""
    # Two narrow columns read twice (quantiles, then bin counts): keep them.
    base = scored.select(F.col(score).cast("double").alias("_s"), F.col(label).alias("label")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    splits = range_splits(base, "_s", bins)
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_bin").transform(base)
    counts = score_counts(binned.select(F.col("_bin").alias("score"), "label"))
    desc = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy()
    cum = counts.select(
        "pos", "neg",
        F.sum("pos").over(desc).alias("tp"), F.sum("neg").over(desc).alias("fp"),
        F.sum("pos").over(totals).alias("p"), F.sum("neg").over(totals).alias("n"),
    )
    fpr, tpr = _rate(F.col("fp"), F.col("n")), _rate(F.col("tp"), F.col("p"))
    fpr_prev = _rate(F.col("fp") - F.col("neg"), F.col("n"))
    tpr_prev = _rate(F.col("tp") - F.col("pos"), F.col("p"))
    # With both classes present the last bin reaches (1, 1); otherwise close the curve there.
    closing = (1 - F.max(fpr)) * (1 + F.max(tpr)) / 2
    area = F.sum((fpr - fpr_prev) * (tpr + tpr_prev) / 2) + closing
    return cum.agg(F.coalesce(area, F.lit(0.5)).alias("area_under_roc"))
