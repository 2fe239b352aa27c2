import numpy as np
import pytest

from pyspark.sql import functions as F

from tidemark.plans import samples as S
from tidemark.sources.samples import check_sample_lines
from tests.oracle import assert_same_rows, duck

EXACT = [
    (S.svm_lines_scan, S.SVM_LINES_SCAN_SQL),
    (S.regression_errors, S.REGRESSION_ERRORS_SQL),
    (S.naive_bayes_parameters, S.NAIVE_BAYES_PARAMETERS_SQL),
    (S.naive_bayes_holdout_accuracy, S.NAIVE_BAYES_HOLDOUT_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


def test_malformed_lines_are_quarantined(spark):
    # Made-up lines for the test: comments, blanks, and each kind of malformed line.
    rows = [
        (1, "binary", "# a comment"),
        (2, "binary", "   "),
        (3, "binary", "1 1:2.0 3:4.0  "),
        (4, "binary", "0 2:1.0"),
        (5, "binary", "1 0:1.0"),
        (6, "binary", "1 3:1.0 2:1.0"),
        (7, "binary", "1 2:abc"),
        (8, "binary", "1 2:1.0 2:3.0"),
        (9, "binary", "x 1:1"),
        (3, "binary", "1 1:2.0 3:4.0  "),
        (10, "binary", "1\t1:0.0\t"),
    ]
    raw = spark.createDataFrame(rows, "sample_id long, dataset string, line string")
    checked = check_sample_lines(raw)
    valid = {r.sample_id: (r.label, r.size, list(r.indices), list(r.values)) for r in checked.valid.collect()}
    assert valid == {
        3: (1.0, 3, [0, 2], [2.0, 4.0]),
        4: (0.0, 3, [1], [1.0]),
        10: (1.0, 3, [0], [0.0]),
    }
    reasons = {r.sample_id: r.reason for r in checked.quarantine.collect()}
    assert set(reasons) == {5, 6, 7, 8, 9}


def test_export_reads_back_as_the_scan(spark, small_dir):
    exported = S.svm_samples_export(spark, small_dir)
    again = check_sample_lines(exported).valid
    cols = ["sample_id", "dataset", "label", "size", "indices", "values"]
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(
        map(tuple, S.svm_lines_scan(spark, small_dir).select(*cols).collect())
    )


def test_singular_values_match_numpy(spark, small_dir):
    got = [r.singular_value for r in S.singular_spectrum(spark, small_dir).orderBy("k").collect()]
    rows = duck(small_dir, f"SELECT size, indices, \"values\" FROM ({S.VALID_SAMPLES_SQL}) WHERE dataset = 'binary'")
    x = np.zeros((len(rows), int(rows["size"].max())))
    for r, (idx, val) in enumerate(zip(rows["indices"], rows["values"])):
        x[r, list(idx)] = list(val)
    want = np.linalg.svd(x, compute_uv=False)[:20]
    assert np.allclose(got, want, rtol=1e-9)


def test_pca_matches_numpy_eigenvectors(spark, small_dir):
    got = {r.sample_id: r.projection for r in S.pca_project(spark, small_dir).collect()}
    rows = duck(small_dir, f"SELECT sample_id, size, indices, \"values\" FROM ({S.VALID_SAMPLES_SQL}) WHERE dataset = 'binary'")
    x = np.zeros((len(rows), int(rows["size"].max())))
    for r, (idx, val) in enumerate(zip(rows["indices"], rows["values"])):
        x[r, list(idx)] = list(val)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:20]]
    top = top * np.where(top[np.abs(top).argmax(axis=0), range(20)] >= 0, 1.0, -1.0)
    want = x @ top
    for r, sid in enumerate(rows["sample_id"]):
        assert np.allclose(got[sid], want[r], atol=1e-6 * np.abs(want).max())


def _majority_share(spark, small_dir, dataset="binary"):
    rows = duck(
        small_dir,
        f"""SELECT label FROM ({S.VALID_SAMPLES_SQL}) WHERE dataset = '{dataset}'
            AND ('0x' || substr(md5('11:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 >= 0.8""",
    )
    return rows.label.value_counts(normalize=True).max(), len(rows)


def test_classifiers_beat_the_majority_class(spark, small_dir):
    share, n = _majority_share(spark, small_dir)
    tree = S.tree_holdout_accuracy(spark, small_dir).first()
    assert tree.n_test == n and tree.accuracy > share
    auc = S.svm_holdout_auc(spark, small_dir).first()
    assert auc.n_test == n and auc.area_under_roc > 0.5
    pca = S.pca_tree_accuracy(spark, small_dir).first()
    assert pca.n_test == n and pca.accuracy > share


def test_logistic_report_laws(spark, small_dir):
    rows = S.logistic_holdout_report(spark, small_dir).collect()
    roc = [(r.x, r.y) for r in rows if r.metric == "roc"]
    assert roc[0] == (0.0, 0.0) or (0.0, 0.0) in roc
    xs = sorted(roc)
    assert all(a[1] <= b[1] for a, b in zip(xs, xs[1:]))
    recalls = sorted((r.x, r.y) for r in rows if r.metric == "recall")
    assert recalls[0][1] == 1.0


def test_regression_tree_laws(spark, small_dir):
    err = S.regression_tree_errors(spark, small_dir).first()
    assert abs(err.rmse**2 - err.mse) < 1e-9
    preds = S.tree_regressor_predictions(spark, small_dir).collect()
    assert len(preds) == err.n_test


def test_elastic_net_is_the_minimiser(spark, small_dir):
    got = {r.term: r.value for r in S.elastic_net_coefficients(spark, small_dir).collect()}
    rows = duck(small_dir, f"SELECT label, size, indices, \"values\" FROM ({S.VALID_SAMPLES_SQL}) WHERE dataset = 'regression'")
    d = int(rows["size"].max())
    x = np.zeros((len(rows), d))
    for r, (idx, val) in enumerate(zip(rows["indices"], rows["values"])):
        x[r, list(idx)] = list(val)
    y = rows["label"].to_numpy()
    lam, alpha = 0.3, 0.8
    sx, sy = x.std(axis=0), y.std()

    def objective(w, b):
        r = y - b - x @ w
        return (r @ r) / (2 * len(y)) + lam * (alpha * np.sum(sx * np.abs(w)) + (1 - alpha) / (2 * sy) * np.sum(sx**2 * w**2))

    w = np.array([got[f"w{j + 1}"] for j in range(d)])
    b = got["intercept"]
    best = objective(w, b)
    rng = np.random.default_rng(0)
    for _ in range(200):
        step = rng.normal(scale=1e-3, size=d)
        assert objective(w + step, b) >= best - 1e-9
    assert objective(w, b + 1e-3) >= best - 1e-9 and objective(w, b - 1e-3) >= best - 1e-9


def test_regression_tree_predictions_within_training_labels(spark, small_dir):
    rows = duck(
        small_dir,
        f"""SELECT label FROM ({S.VALID_SAMPLES_SQL}) WHERE dataset = 'regression'
            AND ('0x' || substr(md5('11:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8""",
    )
    lo, hi = rows.label.min(), rows.label.max()
    for r in S.tree_regressor_predictions(spark, small_dir).collect():
        assert lo - 1e-9 <= r.prediction <= hi + 1e-9


def test_logistic_weights_fit_the_training_rows(spark, small_dir):
    weights = {r.feature: r.weight for r in S.logistic_coefficients(spark, small_dir).collect()}
    rows = duck(small_dir, f'SELECT label, size, indices, "values" FROM ({S._BINARY_TRAIN_SQL})')
    d = int(rows["size"].max())
    assert sorted(weights) == list(range(d))
    w = np.array([weights[j] for j in range(d)])
    x = np.zeros((len(rows), d))
    for r, (idx, val) in enumerate(zip(rows["indices"], rows["values"])):
        x[r, list(idx)] = list(val)
    predicted = (x @ w > 0).astype(float)
    majority = max(rows.label.mean(), 1 - rows.label.mean())
    assert (predicted == rows.label.to_numpy()).mean() > majority


def test_exported_lines_read_back_with_the_libsvm_reader(spark, tiny_dir, scratch):
    import os

    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from tidemark.sources import read_table
    from tidemark.sources.files import scan_libsvm
    from tidemark.sources.samples import check_sample_lines, format_sample_line, with_vector_features

    valid = check_sample_lines(read_table(spark, tiny_dir, "svm_lines")).valid.where(F.col("dataset") == "binary")
    width = valid.agg(F.max("size")).first()[0]
    path = os.path.join(scratch, "binary")
    valid.select(format_sample_line(F.col("label"), F.col("indices"), F.col("values")).alias("value")).write.text(path)
    back = scan_libsvm(spark, path, num_features=width).select("label", vector_to_array("features").alias("f"))
    want = with_vector_features(valid).select("label", vector_to_array("features").alias("f"))
    assert sorted((r.label, tuple(r.f)) for r in back.collect()) == sorted((r.label, tuple(r.f)) for r in want.collect())


def test_only_decimal_numbers_count(spark):
    from tidemark.sources.samples import check_sample_lines, format_sample_line

    # Made-up lines; Java would read the odd numbers of the first three.
    lines = ["1 2:5d", "1f 2:5", "1 2:0x1p3", "1 2:5e-1", "0"]
    raw = spark.createDataFrame([(k, "binary", line) for k, line in enumerate(lines)], "sample_id long, dataset string, line string")
    checked = check_sample_lines(raw)
    assert {r.sample_id for r in checked.quarantine.collect()} == {0, 1, 2}
    text = checked.valid.select(format_sample_line(F.col("label"), F.col("indices"), F.col("values")).alias("t"))
    assert {r.t for r in text.collect()} == {"1.0 2:0.5", "0.0"}


def test_wide_samples_stay_sparse(spark):
    from tidemark.sources.samples import check_sample_lines, with_vector_features

    lines = [(k, "binary", f"1 {k + 1}:2.5 100000:1") for k in range(200)]
    rows = with_vector_features(check_sample_lines(spark.createDataFrame(lines, "sample_id long, dataset string, line string")).valid)
    vectors = {r.sample_id: r.features for r in rows.collect()}
    assert vectors[7].size == 100_000 and vectors[7].indices.tolist() == [7, 99_999] and vectors[7].values.tolist() == [2.5, 1.0]


def test_samples_of_one_dataset_stay_spread(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        lines = spark.range(1000).select(F.col("id").alias("sample_id"), F.lit("binary").alias("dataset"), F.lit("1 1:2").alias("line"))
        found = check_sample_lines(lines).valid.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in found) == 1000 and max(r["count"] for r in found) < 300
