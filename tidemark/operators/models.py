"""Estimators with fixed, explicit settings, and table scoring.

``pyspark.ml`` defaults differ from the settings these jobs are defined with
(for example tree depth 5 instead of 10, and an intercept on by default), so
every setting is passed explicitly. Seeds are fixed so a rerun fits the same
model.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

SEED = 11


def nominal(name: str, values: int) -> dict:
    """Column metadata declaring ``name`` categorical with ``values`` levels
    (0..values-1); it survives ``VectorAssembler`` and gives set splits in trees."""
    return {"ml_attr": {"type": "nominal", "name": name, "num_vals": values}}


# Execution settings for tree growing. They change how many nodes are split per
# pass over the data and where node ids are kept, not the fitted trees: node ids
# are cached beside the data (checkpointed every 10 levels to the shared
# folder) instead of shipping the growing trees to every task on each level.
TREE_EXECUTION = {"cacheNodeIds": True, "maxMemoryInMB": 1024, "checkpointInterval": 10}


def _fit_trees(est, train: DataFrame):
    shared_dir(train.sparkSession)
    return est.fit(train)


def tree_classifier(train: DataFrame, max_depth: int = 10, max_bins: int = 32, impurity: str = "gini", memory_mb: int = 1024):
    """Classification tree: Gini, depth 10, 32 bins by default. Each running task holds up to ``memory_mb`` of statistics;
    with less, a large tree takes more passes and comes out the same."""
    est = DecisionTreeClassifier(
        impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=SEED, **TREE_EXECUTION | {"maxMemoryInMB": memory_mb}
    )
    return _fit_trees(est, train)


def tree_categorical(train: DataFrame, max_depth: int = 30, max_bins: int = 300, impurity: str = "entropy", memory_mb: int = 1024):
    """Classification tree over features with nominal metadata: entropy, depth 30, 300 bins."""
    return tree_classifier(train, max_depth=max_depth, max_bins=max_bins, impurity=impurity, memory_mb=memory_mb)


def forest_classifier(
    train: DataFrame, num_trees: int = 20, max_depth: int = 30, max_bins: int = 300, impurity: str = "entropy",
    subset: str = "sqrt",
):
    """Random forest: 20 entropy trees, depth 30, 300 bins, square-root feature subsets."""
    est = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity=impurity,
        featureSubsetStrategy=subset, seed=SEED, **TREE_EXECUTION,
    )
    return _fit_trees(est, train)


def hard_vote(forest, df: DataFrame, num_classes: int, out: str = "prediction") -> DataFrame:
    """Predict by majority vote of the forest's trees (lowest class on ties),
    rather than by averaged class probabilities. Each tree scores the rows in
    the JVM; the vote is a SQL expression over the tree predictions."""
    scored = df
    names = []
    for i, tree in enumerate(forest.trees):
        name = f"_vote{i}"
        tree = tree.copy()
        tree.setPredictionCol(name).setRawPredictionCol("").setProbabilityCol("")
        scored = tree.transform(scored)
        names.append(name)
    votes = F.array(*[F.col(n) for n in names])
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(num_classes - 1)),
        lambda c: F.size(F.filter(votes, lambda p: p == c.cast("double"))),
    )
    winner = (F.array_position(counts, F.array_max(counts)) - 1).cast("double")
    return scored.withColumn(out, winner).drop(*names)


def logistic_classifier(train: DataFrame, max_iter: int = 100, tol: float = 1e-6):
    """Logistic regression without intercept or penalty (L-BFGS)."""
    est = LogisticRegression(fitIntercept=False, regParam=0.0, maxIter=max_iter, tol=tol)
    return est.fit(train)


def svm_classifier(train: DataFrame, max_iter: int = 100, reg: float = 0.01):
    """Linear SVM: hinge loss, L2 penalty 0.01, no intercept, unstandardised."""
    est = LinearSVC(maxIter=max_iter, regParam=reg, fitIntercept=False, standardization=False)
    return est.fit(train)


def naive_bayes(train: DataFrame, smoothing: float = 1.0):
    """Multinomial naive Bayes with add-one smoothing (features must be >= 0)."""
    return NaiveBayes(modelType="multinomial", smoothing=smoothing).fit(train)


def tree_regressor(train: DataFrame, max_depth: int = 10, max_bins: int = 32):
    """Regression tree: variance impurity, depth 10, 32 bins."""
    est = DecisionTreeRegressor(impurity="variance", maxDepth=max_depth, maxBins=max_bins, seed=SEED, **TREE_EXECUTION)
    return _fit_trees(est, train)


def elastic_net(train: DataFrame, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 100, tol: float = 1e-9):
    """Linear regression with an elastic-net penalty on standardised features."""
    est = LinearRegression(regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter, tol=tol, standardization=True)
    return est.fit(train)


def score_rows(model, df: DataFrame, keep: tuple[str, ...] = ("label",)) -> DataFrame:
    """``model.transform`` keeping only ``keep`` and ``prediction``."""
    return model.transform(df).select(*keep, "prediction")


def score_margin(model, df: DataFrame, keep: tuple[str, ...] = ("label",), out: str = "margin") -> DataFrame:
    """Raw margin w·x of a linear classifier instead of a class."""
    return model.transform(df).select(*keep, vector_to_array("rawPrediction")[1].alias(out))


def fit_all(fits, parallelism: int = 4) -> list:
    """Run independent fits (zero-argument callables) from parallel driver
    threads, as ``CrossValidator(parallelism=...)`` does: iterative estimators
    submit many small jobs, and overlapping them keeps the executors busy."""
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target
    from pyspark.sql import SparkSession

    session = SparkSession.getActiveSession()
    wrap = inheritable_thread_target(session) if session is not None else inheritable_thread_target
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(wrap(f)) for f in fits]
        return [f.result() for f in futures]


def compact(df: DataFrame, rows_per_partition: int = 10_000, most_rows: int = 200_000) -> DataFrame:
    """Persist a training set in even partitions, so that iterative fits run few tasks and none of them reads a large share.

    Small sets get a partition per ``rows_per_partition`` rows. Every task of a fit fills statistics of its own and reports to
    the driver in each pass, so larger sets get one partition per core, and more only once these would hold over ``most_rows`` rows."""
    from pyspark import StorageLevel

    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = held.count()  # fills the cache
    want = max(1, min(-(-n // rows_per_partition), df.sparkSession.sparkContext.defaultParallelism), -(-n // most_rows))
    return held.coalesce(want) if want <= held.rdd.getNumPartitions() else held.repartition(want)
