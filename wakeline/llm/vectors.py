"""Column expressions for embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName


def is_finite(vector: ColumnOrName) -> Column:
    """Check that the vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to an integer. Return null if ``is_finite`` is false."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )
