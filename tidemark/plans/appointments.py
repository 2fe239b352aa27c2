"""Appointment jobs: ingest, features, keyed split, no-show models, and the
binary-curve reports over a simple stand-in score.

Clean appointments are the distinct rows with age >= 0 whose two day strings
parse as ``yyyy-MM-ddTHH:mm:ssZ`` wall-clock times (see
``sources.appointments``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import split_side
from tidemark.functions.times import ntz_micros
from tidemark.operators import curves, models
from tidemark.operators.drift import drift
from tidemark.operators.history import known_before
from tidemark.operators.ranking import with_positions
from tidemark.operators.splits import kfold_assign
from tidemark.operators.metrics import accuracy
from tidemark.session import cut_lineage, run_dir
from tidemark.sources import read_table
from tidemark.sources.appointments import appointment_features as features_of
from tidemark.sources.appointments import FEATURE_NAMES, check_appointments, clean_appointments, feature_columns
from tidemark.sources.files import scan_typed_csv
from tidemark.sources.schemas import APPOINTMENTS
from tidemark.sources.sinks import write_table


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_appointments(read_table(spark, tables_dir, "appointments"))


def appointment_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate raw appointments, write the typed clean table and a quarantine
    table (rejected rows with a reason); return the clean table as written."""
    checked = check_appointments(read_table(spark, tables_dir, "appointments"))
    out = run_dir(spark, "appointment_ingest")
    write_table(checked.quarantine, f"{out}/quarantine")
    path = write_table(checked.valid, f"{out}/clean")
    return spark.read.parquet(path)


def load_appointment_exports(spark: SparkSession, path: str) -> DataFrame:
    """Raw appointment records from comma-separated exports, typed and otherwise as written. Records that do not fit the types are
    written to a quarantine table with a reason."""
    checked = scan_typed_csv(spark, path, APPOINTMENTS)
    write_table(checked.quarantine, f"{run_dir(spark, 'appointment_exports')}/quarantine")
    return checked.valid


def appointment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the 16 model features of each clean appointment."""
    return features_of(_clean(spark, tables_dir))


def appointment_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each patient had come or not come to earlier appointments when this one was booked.

    Only appointments of days before the booking day count, as the outcome of others was not known yet."""
    clean = _clean(spark, tables_dir).select(
        "appointment_id", "patient_id", F.to_date("scheduled_at").alias("booked"), F.to_date("appointment_at").alias("held"), "label"
    )
    past = known_before(clean, "patient_id", "booked", "held", "label")
    return past.select(
        "appointment_id", "patient_id", F.col("n_past").cast("long"), F.col("n_hits").cast("long").alias("n_missed"),
        F.date_diff("booked", "last_known").alias("days_since_last"),
    )


DRIFT_MEASURES = ["gender", "booked_hour", "age", "scholarship", "hypertension", "diabetes", "alcoholism", "sms_received"]


def appointment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the appointments of each month have moved from all earlier ones, measure by measure: a sign that the
    no-show models need training anew."""
    clean = _clean(spark, tables_dir).withColumn("month", F.trunc("appointment_at", "month"))
    features = dict(zip(FEATURE_NAMES, feature_columns(clean), strict=True))
    measures = {name.replace("booked", "booking"): features[name] for name in DRIFT_MEASURES} | {"label": F.col("label")}
    return drift(clean, "month", measures)


def keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or test side of each clean appointment: hash of the id, seed 11, 80/20."""
    return _clean(spark, tables_dir).select("appointment_id", split_side(F.col("appointment_id")).alias("side"))


def stand_in_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A simple score for exercising the curves: scholarship + SMS + alcoholism
    (0..3), against the no-show label."""
    clean = _clean(spark, tables_dir)
    return clean.select(
        (F.col("scholarship") + F.col("sms_received") + F.col("alcoholism")).cast("double").alias("score"),
        F.col("label"),
    )


def score_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.score_thresholds(stand_in_scores(spark, tables_dir))


def precision_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.precision_by_threshold(stand_in_scores(spark, tables_dir))


def recall_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.recall_by_threshold(stand_in_scores(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.roc_curve(stand_in_scores(spark, tables_dir))


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.area_under_roc(stand_in_scores(spark, tables_dir))


def binned_area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned area under ROC of a fine score: booking lead time in seconds."""
    clean = _clean(spark, tables_dir)
    lead = (ntz_micros(F.col("appointment_at")) - ntz_micros(F.col("scheduled_at"))) / 1e6
    return curves.binned_area_under_roc(clean.select(lead.cast("double").alias("score"), "label"), bins=1000)


def accuracy_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct predictions per neighbourhood, with SMS received as the
    stand-in prediction of a missed appointment."""
    clean = _clean(spark, tables_dir).select(
        "neighbourhood", F.col("sms_received").alias("prediction"), "label"
    )
    return accuracy(clean, by=["neighbourhood"])


NO_SHOW_MODELS = ("tree", "naive_bayes", "logistic", "svm")


def _fit(name: str, train: DataFrame):
    if name == "tree":
        return models.tree_classifier(train)
    if name == "naive_bayes":
        return models.naive_bayes(train)
    if name == "logistic":
        return models.logistic_classifier(train)
    if name == "svm":
        return models.svm_classifier(train)
    raise ValueError(name)


def no_show_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean appointments as ``appointment_id, label, features`` (ML vector)."""
    feats = features_of(_clean(spark, tables_dir))
    return feats.withColumn("features", array_to_vector("features"))


def compare_models(train: DataFrame, test: DataFrame, names=NO_SHOW_MODELS) -> DataFrame:
    """Fit each named model on the same training rows (fits run concurrently)
    and score the same test rows: ``model, prediction, label`` per test row and model."""
    train = models.compact(train)
    fitted = models.fit_all([lambda n=n: _fit(n, train) for n in names], parallelism=len(names))
    scored = None
    for name, model in zip(names, fitted):
        part = models.score_rows(model, test).withColumn("model", F.lit(name))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def no_show_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of a tree, naive Bayes, logistic regression and a linear
    SVM at predicting a missed appointment, all trained on the same 80% split."""
    rows = no_show_rows(spark, tables_dir).withColumn("side", split_side(F.col("appointment_id")))
    scored = compare_models(rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test"))
    return accuracy(scored, by=["model"]).select("model", F.col("n").alias("n_test"), "accuracy")


def _fit_no_show_models(spark: SparkSession, tables_dir: str) -> tuple[dict, DataFrame]:
    """The four models by name, fitted on the same training rows, and the held-out rows."""
    rows = no_show_rows(spark, tables_dir).withColumn("side", split_side(F.col("appointment_id")))
    train = models.compact(rows.where(F.col("side") == "train"))
    fitted = models.fit_all([lambda n=n: _fit(n, train) for n in NO_SHOW_MODELS], parallelism=len(NO_SHOW_MODELS))
    return dict(zip(NO_SHOW_MODELS, fitted, strict=True)), rows.where(F.col("side") == "test")


def _score(name: str) -> Column:
    """A model's probability of a missed appointment, or the margin of the linear SVM."""
    return vector_to_array("rawPrediction" if name == "svm" else "probability")[1]


def no_show_threshold_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and ROC of the four models' raw scores on the held-out appointments.

    The tree, naive Bayes and logistic regression score by their probability of a missed
    appointment, the linear SVM by its margin. Rows: ``model, metric, x, y``."""
    fitted, test = _fit_no_show_models(spark, tables_dir)
    test = test.persist()
    parts = []
    for name, model in fitted.items():
        scored = model.transform(test).select(_score(name).alias("score"), "label")
        parts.append(curves.threshold_curves(scored).select(F.lit(name).alias("model"), "metric", "x", "y"))
    return reduce(DataFrame.union, parts)


def _shuffled_one_by_one(rows: DataFrame) -> DataFrame:
    """Each row once as it is (``feature`` null), and once for each feature with its value taken from another row.

    All rows take part in one random ring, and each takes values from the next, so every value is used once."""
    ring = with_positions(rows, [F.xxhash64("appointment_id", F.lit("ring")), F.col("appointment_id")])
    others = ring.select((F.col("position") - 1).alias("position"), F.col("features").alias("other"))
    n = ring.count()
    last = F.when(F.col("position") == 0, n).otherwise(F.col("position"))
    ring = ring.join(others.withColumn("position", last), "position")
    names = F.array(F.lit(None), *[F.lit(name.replace("booked", "booking")) for name in FEATURE_NAMES])
    ring = ring.select("label", "features", "other", F.posexplode(names).alias("place", "feature"))
    changed = F.transform("features", lambda value, i: F.when(i + 1 == F.col("place"), F.col("other")[i]).otherwise(value))
    return ring.select("label", "feature", array_to_vector(changed).alias("features"))


def no_show_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each no-show model relies on each feature: by how much the area under its ROC curve drops on the held-out appointments
    once they exchange their values of the feature at random. The models are fitted once."""
    fitted, test = _fit_no_show_models(spark, tables_dir)
    variants = cut_lineage(_shuffled_one_by_one(test.withColumn("features", vector_to_array("features"))))
    scored = [model.transform(variants).select(F.lit(name).alias("model"), "feature", "label", _score(name).alias("score")) for name, model in fitted.items()]
    named = reduce(DataFrame.union, scored).withColumn("feature", F.coalesce("feature", F.lit("")))
    areas = cut_lineage(curves.areas_under_roc(named, ["model", "feature"]))
    base = areas.where("feature = ''").select("model", F.col("area_under_roc").alias("base_area"))
    return areas.where("feature != ''").join(base, "model").select("model", "feature", "base_area", (F.col("base_area") - F.col("area_under_roc")).alias("area_drop"))


def no_show_kfold_accuracy(spark: SparkSession, tables_dir: str, k: int = 5, parallelism: int = 8) -> DataFrame:
    """Accuracy of the four models on each of ``k`` contiguous folds of the
    appointments ordered by id, each trained on the other folds. All model and
    fold fits are independent and run concurrently."""
    rows = no_show_rows(spark, tables_dir)
    folded = cut_lineage(kfold_assign(rows, [F.col("appointment_id")], F.col("appointment_id"), k=k))
    folded = models.compact(folded)  # kept once; each training set is a filter over it
    trains = {f: folded.where(F.col("fold") != f) for f in range(1, k + 1)}
    jobs = [(name, f) for f in range(1, k + 1) for name in NO_SHOW_MODELS]
    fitted = models.fit_all([lambda n=n, f=f: _fit(n, trains[f]) for n, f in jobs], parallelism=parallelism)
    scored = None
    for (name, f), model in zip(jobs, fitted):
        part = models.score_rows(model, folded.where(F.col("fold") == f)).select(
            F.lit(name).alias("model"), F.lit(f).alias("fold"), "prediction", "label"
        )
        scored = part if scored is None else scored.unionByName(part)
    report = accuracy(scored, by=["model", "fold"])
    return report.select("model", F.col("fold").cast("int"), F.col("n").alias("n_test"), "accuracy")


# What each job returns, stated in SQL (DuckDB dialect) over the raw tables; the tests compare the jobs with it.

_STAMP = "'%Y-%m-%dT%H:%M:%SZ'"

CLEAN_APPOINTMENTS_SQL = f"""
SELECT DISTINCT appointment_id, patient_id, gender,
       try_strptime(scheduled_day, {_STAMP}) AS scheduled_at,
       try_strptime(appointment_day, {_STAMP}) AS appointment_at,
       age, neighbourhood, scholarship, hypertension, diabetes, alcoholism, handicap, sms_received,
       CAST(CASE WHEN no_show = 'No' THEN 0 ELSE 1 END AS INTEGER) AS label
FROM appointments
WHERE age >= 0 AND try_strptime(scheduled_day, {_STAMP}) IS NOT NULL
  AND try_strptime(appointment_day, {_STAMP}) IS NOT NULL
"""

APPOINTMENT_INGEST_SQL = CLEAN_APPOINTMENTS_SQL

APPOINTMENT_HISTORY_FEATURES_SQL = f"""
WITH c AS (SELECT appointment_id, patient_id, scheduled_at::DATE AS booked, appointment_at::DATE AS held, label FROM ({APPOINTMENT_INGEST_SQL}))
SELECT a.appointment_id, a.patient_id, count(p.held) AS n_past, count(*) FILTER (p.label = 1) AS n_missed,
       CAST(a.booked - max(p.held) AS INTEGER) AS days_since_last
FROM c a LEFT JOIN c p ON p.patient_id = a.patient_id AND p.appointment_id <> a.appointment_id AND p.held < a.booked
GROUP BY a.appointment_id, a.patient_id, a.booked
"""

APPOINTMENT_FEATURES_SQL = f"""
WITH c AS ({CLEAN_APPOINTMENTS_SQL})
SELECT appointment_id, CAST(label AS DOUBLE) AS label,
       [CASE WHEN gender = 'F' THEN 0 ELSE 1 END,
        year(scheduled_at), month(scheduled_at), day(scheduled_at),
        hour(scheduled_at), minute(scheduled_at), second(scheduled_at),
        year(appointment_at), month(appointment_at), day(appointment_at),
        age, scholarship, hypertension, diabetes, alcoholism, sms_received]::DOUBLE[] AS features
FROM c
"""

APPOINTMENT_DRIFT_SQL = f"""
WITH c AS (SELECT date_trunc('month', appointment_at)::DATE AS month, CASE WHEN gender = 'F' THEN 0 ELSE 1 END AS gender,
                  hour(scheduled_at) AS booking_hour, age, scholarship, hypertension, diabetes, alcoholism, sms_received, label
           FROM ({CLEAN_APPOINTMENTS_SQL})),
v AS (UNPIVOT (SELECT month, COLUMNS(* EXCLUDE month)::BIGINT FROM c) ON COLUMNS(* EXCLUDE month) INTO NAME measure VALUE value),
m AS (SELECT DISTINCT month FROM c),
p AS (SELECT DISTINCT measure, value FROM v),
s AS (SELECT m.month, p.measure, p.value, count(*) FILTER (v.month = m.month) AS n, count(*) FILTER (v.month < m.month) AS n_before,
             count(*) FILTER (v.month = m.month AND v.value <= p.value) AS low, count(*) FILTER (v.month < m.month AND v.value <= p.value) AS low_before
      FROM m, p JOIN v ON v.measure = p.measure GROUP BY ALL)
SELECT month, measure, n, n_before, max(abs(low / n - low_before / n_before)) AS distance FROM s WHERE n_before > 0 GROUP BY ALL
"""

KEYED_SPLIT_SQL = f"""
WITH c AS ({CLEAN_APPOINTMENTS_SQL})
SELECT appointment_id,
       CASE WHEN ('0x' || substr(md5('11:' || CAST(appointment_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 >= 0.8
            THEN 'test' ELSE 'train' END AS side
FROM c
"""

_SCORES_SQL = f"""
SELECT CAST(scholarship + sms_received + alcoholism AS DOUBLE) AS score, label
FROM ({CLEAN_APPOINTMENTS_SQL})
"""

SCORE_THRESHOLDS_SQL = f"SELECT DISTINCT score AS threshold FROM ({_SCORES_SQL})"

_CUMULATIVE_SQL = f"""
WITH c AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM ({_SCORES_SQL}) GROUP BY score),
r AS (SELECT score, pos, neg,
             sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
             row_number() OVER (ORDER BY score DESC) AS point,
             sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM c)
SELECT * FROM r
"""

PRECISION_BY_THRESHOLD_SQL = f"""
SELECT score AS threshold, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END::DOUBLE AS precision
FROM ({_CUMULATIVE_SQL})
"""

RECALL_BY_THRESHOLD_SQL = f"""
SELECT score AS threshold, CASE WHEN p > 0 THEN tp / p ELSE 0 END::DOUBLE AS recall
FROM ({_CUMULATIVE_SQL})
"""

ROC_CURVE_SQL = f"""
WITH r AS ({_CUMULATIVE_SQL})
SELECT 0 AS point, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT CAST(point AS INTEGER), CASE WHEN n > 0 THEN fp / n ELSE 0 END::DOUBLE,
       CASE WHEN p > 0 THEN tp / p ELSE 0 END::DOUBLE FROM r
UNION ALL
SELECT CAST(count(*) + 1 AS INTEGER), 1.0, 1.0 FROM r
"""

AREA_UNDER_ROC_SQL = f"""
WITH pts AS ({ROC_CURVE_SQL}),
seg AS (SELECT (fpr - lag(fpr) OVER (ORDER BY point)) * (tpr + lag(tpr) OVER (ORDER BY point)) / 2 AS a FROM pts)
SELECT coalesce(sum(a), 0)::DOUBLE AS area_under_roc FROM seg
"""

ACCURACY_BY_GROUP_SQL = f"""
SELECT neighbourhood, count(*) AS n, avg(CASE WHEN sms_received = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({CLEAN_APPOINTMENTS_SQL}) GROUP BY neighbourhood
"""
