"""Vector columns as matrices of equal width."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int, int]:
    """(id, vector: array of double), with the number of rows and the width.

    Leaves out vectors that are null or hold a null, NaN or infinite component. Shorter vectors
    are filled up with zeros. Of rows that repeat an id, the one with the smallest vector counts.
    """
    finite = F.forall(
        F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = (
        table.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
        .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .groupBy("id").agg(F.min("vector").alias("vector"))
    )
    rows, width = clean.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    return clean.select("id", filled.alias("vector")), rows, width


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The rows of a column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
