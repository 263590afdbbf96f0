"""Helpers for validating embedding columns and converting them to matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.llm.arrays import ArrowColumn


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty with no null, NaN or infinite values. Never returns null."""
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & (F.size(vector) > 0)
    return F.coalesce(is_valid, F.lit(False))


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
