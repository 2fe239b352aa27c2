"""Principal components and singular values."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pca_project(df: DataFrame, k: int = 20, features: str = "features", out: str = "projection") -> tuple[DataFrame, np.ndarray]:
    """Project vectors onto the top ``k`` principal components (eigenvectors of
    the sample covariance, divisor n - 1), without centring.

    Components are signed so that each one's entry of largest magnitude is
    positive, which makes the projections reproducible. Returns the projected
    rows (``out`` as ``array<double>``) and the d x k component matrix."""
    model = PCA(k=k, inputCol=features, outputCol="_pca").fit(df)
    pc = model.pc.toArray()
    signs = [1.0 if col[np.argmax(np.abs(col))] >= 0 else -1.0 for col in pc.T]
    sign_array = F.array(*[F.lit(s) for s in signs])
    projected = model.transform(df).withColumn(
        out, F.transform(vector_to_array("_pca"), lambda v, i: v * sign_array[i])
    ).drop("_pca")
    return projected, pc * np.array(signs)


GRAM_WIDTH = 2048  # up to this many columns, one pass sums up the products of all pairs (32 MB)


def singular_values(df: DataFrame, k: int = 20, column: str = "features") -> list[float]:
    """Top ``k`` singular values of the uncentred matrix whose rows are the ML vectors in
    ``column``, padded with 0 when the rank is below ``k``. Matrices of more than ``GRAM_WIDTH`` columns are multiplied with
    vectors where their rows are, again and again, so no table of column pairs is made."""
    rows = MLUtils.convertVectorColumnsFromML(df.select(column), column).persist()
    matrix = RowMatrix(rows)
    if not rows.take(1):
        found = []
    elif matrix.numCols() <= GRAM_WIDTH:
        squares = np.linalg.eigvalsh(matrix.computeGramianMatrix().toArray())[::-1][:k]
        squares[squares <= squares[0] * matrix.numCols() * np.finfo(float).eps] = 0
        found = np.sqrt(squares).tolist()
    else:
        found = matrix.computeSVD(min(k, matrix.numCols())).s.toArray().tolist()
    rows.unpersist()
    return found + [0.0] * (k - len(found))
