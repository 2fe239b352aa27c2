"""Jobs over the sparse labelled samples (``svm_lines``): scanning, export,
classifiers on the 'binary' dataset, regressors on the 'regression' dataset,
and spectral methods.

Valid samples are parsed by ``sources.samples``; a dataset's vector width is
the largest index among its valid lines. Training and test rows are chosen by
the keyed hash split of ``sample_id`` (seed 11, 20% test).
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import split_side
from tidemark.operators import curves, models
from tidemark.operators.metrics import accuracy, regression_errors as errors_of
from tidemark.operators.spectral import pca_project as project, singular_values
from tidemark.session import run_dir
from tidemark.sources import read_table
from tidemark.sources.samples import check_sample_lines, format_sample_line, with_vector_features
from tidemark.sources.sinks import write_table


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_sample_lines(read_table(spark, tables_dir, "svm_lines")).valid


def _dataset(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Valid samples of one dataset with sparse ``features`` and the split ``side``."""
    rows = _valid(spark, tables_dir).where(F.col("dataset") == name)
    return with_vector_features(rows).withColumn("side", split_side(F.col("sample_id")))


def _train_test(spark, tables_dir, name):
    # Parsed once: the training rows are fitted on, the test rows scored.
    rows = _dataset(spark, tables_dir, name).persist(StorageLevel.MEMORY_AND_DISK)
    return models.compact(rows.where(F.col("side") == "train")), rows.where(F.col("side") == "test")


def svm_lines_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed valid samples (label, zero-based indices, values, dataset width);
    malformed lines are written to a quarantine table with a reason."""
    checked = check_sample_lines(read_table(spark, tables_dir, "svm_lines"))
    write_table(checked.quarantine, f"{run_dir(spark, 'svm_lines_scan')}/quarantine")
    return checked.valid


def svm_samples_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid samples written back as clean LIBSVM text, one folder per dataset;
    returns each sample's id, dataset and exported line."""
    valid = _valid(spark, tables_dir)
    lines = valid.select("sample_id", "dataset", format_sample_line(F.col("label"), F.col("indices"), F.col("values")).alias("line"))
    path = f"{run_dir(spark, 'svm_samples_export')}/samples"
    lines.select("dataset", "line").write.partitionBy("dataset").text(path)
    return lines


def regression_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of a stand-in predictor on the regression samples: 10 times the
    value at file index 1 (0 when absent), against the label."""
    rows = _valid(spark, tables_dir).where(F.col("dataset") == "regression")
    first = F.try_element_at(F.map_from_arrays("indices", "values"), F.lit(0))
    scored = rows.select((F.coalesce(first, F.lit(0.0)) * 10).alias("prediction"), "label")
    return errors_of(scored).select(F.col("n").cast("long"), "mae", "mse", "rmse")


def naive_bayes_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class priors and per-feature likelihoods of multinomial naive Bayes (add-one
    smoothing) fitted on the binary training samples, one row per class and feature."""
    train, _ = _train_test(spark, tables_dir, "binary")
    model = models.naive_bayes(train)
    pi = np.exp(model.pi.toArray())
    theta = np.exp(model.theta.toArray())
    rows = [
        (float(c), int(j), float(pi[c]), float(theta[c, j]))
        for c in range(theta.shape[0])
        for j in range(theta.shape[1])
    ]
    return spark.createDataFrame(rows, "label double, feature int, prior double, likelihood double")


def naive_bayes_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of multinomial naive Bayes on the binary samples."""
    train, test = _train_test(spark, tables_dir, "binary")
    scored = models.score_rows(models.naive_bayes(train), test)
    return accuracy(scored).select(F.col("n").alias("n_test"), "accuracy")


def tree_classifier_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of each held-out binary sample from a Gini tree of depth 10."""
    train, test = _train_test(spark, tables_dir, "binary")
    return models.score_rows(models.tree_classifier(train), test, keep=("sample_id", "label"))


def tree_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of a Gini tree of depth 10 on the binary samples."""
    scored = tree_classifier_predictions(spark, tables_dir)
    return accuracy(scored).select(F.col("n").alias("n_test"), "accuracy")


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of a logistic regression (no intercept, no penalty) on the binary
    training samples, one row per zero-based feature."""
    train, _ = _train_test(spark, tables_dir, "binary")
    weights = models.logistic_classifier(train).coefficients.toArray()
    return spark.createDataFrame([(int(j), float(w)) for j, w in enumerate(weights)], "feature int, weight double")


def logistic_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and recall by threshold, and ROC points of logistic
    regression on held-out binary samples, scored by its 0/1 predictions."""
    train, test = _train_test(spark, tables_dir, "binary")
    scored = models.score_rows(models.logistic_classifier(train), test).persist()
    acc = accuracy(scored).select(F.lit("accuracy").alias("metric"), F.lit(None).cast("double").alias("x"), F.col("accuracy").alias("y"))
    by_score = scored.select(F.col("prediction").alias("score"), "label")
    prec = curves.precision_by_threshold(by_score).select(F.lit("precision").alias("metric"), F.col("threshold").alias("x"), F.col("precision").alias("y"))
    rec = curves.recall_by_threshold(by_score).select(F.lit("recall").alias("metric"), F.col("threshold").alias("x"), F.col("recall").alias("y"))
    roc = curves.roc_curve(by_score).select(F.lit("roc").alias("metric"), F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    return acc.unionByName(prec).unionByName(rec).unionByName(roc)


def svm_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw linear-SVM margins w·x of the held-out binary samples with their labels."""
    train, test = _train_test(spark, tables_dir, "binary")
    return models.score_margin(models.svm_classifier(train), test, keep=("sample_id", "label"))


def svm_holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under ROC of the SVM margins on held-out binary samples."""
    margins = svm_margins(spark, tables_dir).persist()
    area = curves.area_under_roc(margins.select(F.col("margin").alias("score"), "label"))
    n = margins.agg(F.count(F.lit(1)).alias("n_test"))
    return n.select("n_test", area.select("area_under_roc").scalar().alias("area_under_roc"))


def pca_project(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Projections of each binary sample on the top ``k`` principal components."""
    rows = _dataset(spark, tables_dir, "binary")
    projected, _ = project(rows, k)
    return projected.select("sample_id", "label", "projection")


def pca_tree_accuracy(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Held-out accuracy of a Gini tree of depth 10 on ``k`` principal components,
    the components fitted on all binary samples (test rows included)."""
    rows = _dataset(spark, tables_dir, "binary")
    projected, _ = project(rows, k)
    projected = projected.withColumn("features", array_to_vector("projection"))
    train = projected.where(F.col("side") == "train")
    test = projected.where(F.col("side") == "test")
    scored = models.score_rows(models.tree_classifier(train), test)
    return accuracy(scored).select(F.col("n").alias("n_test"), "accuracy")


def singular_spectrum(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` singular values of the uncentred matrix of binary sample vectors."""
    rows = _dataset(spark, tables_dir, "binary")
    values = singular_values(rows, k)
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "k int, singular_value double")


def tree_regressor_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted value of each held-out regression sample from a depth-10 regression tree."""
    train, test = _train_test(spark, tables_dir, "regression")
    return models.score_rows(models.tree_regressor(train), test, keep=("sample_id", "label"))


def regression_tree_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out MAE, MSE and RMSE of a depth-10 regression tree."""
    scored = tree_regressor_predictions(spark, tables_dir)
    return errors_of(scored).select(F.col("n").alias("n_test"), "mae", "mse", "rmse")


def elastic_net_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of an elastic-net linear regression (λ 0.3,
    α 0.8) fitted on all regression samples."""
    rows = _dataset(spark, tables_dir, "regression")
    model = models.elastic_net(rows)
    terms = [("intercept", float(model.intercept))]
    terms += [(f"w{j + 1}", float(w)) for j, w in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, value double")


# What each job returns, stated in SQL (DuckDB dialect) over the raw tables; the tests compare the jobs with it.

VALID_SAMPLES_SQL = r"""
WITH d AS (SELECT DISTINCT sample_id, dataset, line,
                  regexp_replace(line, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS txt FROM svm_lines),
t AS (SELECT sample_id, dataset, regexp_split_to_array(txt, '[\s\x0b]+') AS tok
      FROM d WHERE txt <> '' AND NOT starts_with(txt, '#')),
q AS (SELECT sample_id, dataset, TRY_CAST(tok[1] AS DOUBLE) AS label, tok[2:] AS pairs,
             list_transform(tok[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
             list_transform(tok[2:], lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
      FROM t),
v AS (SELECT * FROM q
      WHERE label IS NOT NULL AND isfinite(label)
        AND len(list_filter(pairs, lambda x: NOT regexp_full_match(x, '[0-9]+:[^:]+'))) = 0
        AND len(list_filter(idx, lambda i: i IS NULL OR i < 1)) = 0
        AND len(list_filter(vals, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND (len(idx) <= 1 OR (list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx)))),
w AS (SELECT dataset, max(idx[len(idx)]) AS width FROM v GROUP BY dataset)
SELECT v.sample_id, v.dataset, v.label, CAST(coalesce(w.width, 0) AS INTEGER) AS size,
       list_transform(idx, lambda i: i - 1) AS indices, vals AS "values"
FROM v JOIN w USING (dataset)
"""

SVM_LINES_SCAN_SQL = VALID_SAMPLES_SQL

REGRESSION_ERRORS_SQL = f"""
WITH s AS (SELECT coalesce(list_extract(list_filter(list_zip(indices, "values"), lambda z: z[1] = 0), 1)[2], 0) * 10
                  AS prediction, label FROM ({VALID_SAMPLES_SQL}) WHERE dataset = 'regression')
SELECT count(*) AS n, avg(abs(prediction - label)) AS mae, avg((prediction - label) ^ 2) AS mse,
       sqrt(avg((prediction - label) ^ 2)) AS rmse FROM s
"""

_BINARY_TRAIN_SQL = f"""
SELECT * FROM ({VALID_SAMPLES_SQL})
WHERE dataset = 'binary'
  AND ('0x' || substr(md5('11:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
"""

NAIVE_BAYES_PARAMETERS_SQL = f"""
WITH tr AS ({_BINARY_TRAIN_SQL}),
d AS (SELECT max(size) AS d FROM ({VALID_SAMPLES_SQL}) WHERE dataset = 'binary'),
classes AS (SELECT label, count(*) AS n_c FROM tr GROUP BY label),
n AS (SELECT sum(n_c) AS n, count(*) AS k FROM classes),
cells AS (SELECT label, unnest(indices) AS feature, unnest("values") AS x FROM tr),
s AS (SELECT label, feature, sum(x) AS s_cj FROM cells GROUP BY label, feature),
tot AS (SELECT label, sum(s_cj) AS s_c FROM s GROUP BY label),
grid AS (SELECT c.label, CAST(r.j AS INTEGER) AS feature FROM classes c, d, range(0, d.d) AS r(j))
SELECT g.label, g.feature, (c.n_c + 1.0) / (n.n + n.k) AS prior,
       (coalesce(s.s_cj, 0) + 1.0) / (tot.s_c + d.d) AS likelihood
FROM grid g JOIN classes c ON c.label = g.label JOIN tot ON tot.label = g.label
     LEFT JOIN s ON s.label = g.label AND s.feature = g.feature, n, d
"""

NAIVE_BAYES_HOLDOUT_ACCURACY_SQL = f"""
WITH params AS ({NAIVE_BAYES_PARAMETERS_SQL}),
te AS (SELECT * FROM ({VALID_SAMPLES_SQL})
       WHERE dataset = 'binary'
         AND ('0x' || substr(md5('11:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 >= 0.8),
cells AS (SELECT sample_id, unnest(indices) AS feature, unnest("values") AS x FROM te),
priors AS (SELECT DISTINCT label, prior FROM params),
sums AS (SELECT cl.sample_id, p.label AS cls, sum(cl.x * ln(p.likelihood)) AS s
         FROM cells cl JOIN params p ON p.feature = cl.feature GROUP BY cl.sample_id, p.label),
best AS (SELECT sums.sample_id, first(sums.cls ORDER BY ln(pr.prior) + sums.s DESC, sums.cls) AS predicted
         FROM sums JOIN priors pr ON pr.label = sums.cls GROUP BY sums.sample_id),
fallback AS (SELECT first(label ORDER BY prior DESC, label) AS predicted FROM priors)
SELECT count(*) AS n_test,
       avg(CASE WHEN coalesce(b.predicted, f.predicted) = t.label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM te t LEFT JOIN best b USING (sample_id), fallback f
"""
