import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans import appointments as A
from tests.oracle import assert_same_rows, duck

EXACT = [
    (A.appointment_ingest, A.APPOINTMENT_INGEST_SQL),
    (A.appointment_features, A.APPOINTMENT_FEATURES_SQL),
    (A.keyed_split, A.KEYED_SPLIT_SQL),
    (A.score_thresholds, A.SCORE_THRESHOLDS_SQL),
    (A.precision_by_threshold, A.PRECISION_BY_THRESHOLD_SQL),
    (A.recall_by_threshold, A.RECALL_BY_THRESHOLD_SQL),
    (A.roc_curve, A.ROC_CURVE_SQL),
    (A.area_under_roc, A.AREA_UNDER_ROC_SQL),
    (A.accuracy_by_group, A.ACCURACY_BY_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


def test_binned_area_close_to_exact(spark, small_dir):
    got = A.binned_area_under_roc(spark, small_dir).first().area_under_roc
    scores = f"""SELECT CAST(epoch(appointment_at) - epoch(scheduled_at) AS DOUBLE) AS score, label
                 FROM ({A.CLEAN_APPOINTMENTS_SQL})"""
    exact = duck(
        small_dir,
        f"""WITH s AS ({scores}), p AS (SELECT * FROM s WHERE label = 1), n AS (SELECT * FROM s WHERE label = 0)
            SELECT (sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
                   / count(*)) AS auc FROM p, n""",
    ).auc[0]
    assert abs(got - exact) <= 0.01


def _split_counts(tables_dir):
    return duck(
        tables_dir,
        f"""SELECT count(*) FILTER (WHERE ('0x' || substr(md5('11:' || CAST(appointment_id AS VARCHAR)), 1, 8))::BIGINT
                                         / 4294967296.0 >= 0.8) AS n_test, count(*) AS n
            FROM ({A.CLEAN_APPOINTMENTS_SQL})""",
    )


def test_model_comparison_uses_one_split(spark, tiny_dir):
    rows = {r.model: r for r in A.no_show_model_comparison(spark, tiny_dir).collect()}
    assert set(rows) == {"tree", "naive_bayes", "logistic", "svm"}
    n_test = int(_split_counts(tiny_dir).n_test[0])
    assert all(r.n_test == n_test and 0.0 <= r.accuracy <= 1.0 for r in rows.values())


def test_kfold_accuracy_folds(spark, tiny_dir):
    rows = A.no_show_kfold_accuracy(spark, tiny_dir).collect()
    n = int(_split_counts(tiny_dir).n[0])
    sizes = [n // 5 + (1 if f < n % 5 else 0) for f in range(5)]
    assert len(rows) == 20
    for r in rows:
        assert r.n_test == sizes[r.fold - 1] and 0.0 <= r.accuracy <= 1.0


@pytest.fixture(scope="module")
def predictable(spark, tiny_dir):
    """Appointments with outcomes made up for the tests: everyone over 40 misses theirs."""
    folder = tempfile.mkdtemp(prefix="tidemark-scratch-")
    outcome = F.when(F.col("age") > 40, "Yes").otherwise("No")
    spark.read.parquet(f"{tiny_dir}/appointments.parquet").withColumn("no_show", outcome).write.parquet(f"{folder}/appointments.parquet")
    return folder


@pytest.mark.parametrize("job", [A.no_show_model_comparison, A.no_show_kfold_accuracy])
def test_models_learn_a_clear_outcome(spark, predictable, job):
    """The linear SVM, which is trained on unscaled features, need only beat the commonest outcome on average."""
    missed = A.no_show_rows(spark, predictable).agg(F.avg("label")).first()[0]
    found = {}
    for r in job(spark, predictable).collect():
        found.setdefault(r.model, []).append(r.accuracy)
    assert min(min(found[m]) for m in ("tree", "naive_bayes", "logistic")) > 0.9
    assert sum(found["svm"]) / len(found["svm"]) > max(missed, 1 - missed)


def test_no_show_curves_follow_their_laws(spark, tiny_dir):
    curves = {}
    for r in A.no_show_threshold_curves(spark, tiny_dir).collect():
        curves.setdefault((r.model, r.metric), []).append((r.x, r.y))
    assert len(curves) == 12
    for model in A.NO_SHOW_MODELS:
        precision, recall, roc = (sorted(curves[model, metric]) for metric in ("precision", "recall", "roc"))
        assert [x for x, _ in precision] == [x for x, _ in recall] and len(roc) == len(recall) + 2
        assert recall[0][1] == 1 and [y for _, y in roc] == sorted(y for _, y in roc)
