"""Combining one-row aggregates without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*parts: DataFrame) -> DataFrame:
    """The columns of several one-row aggregates as one row.

    The parts are stacked, each filling only its own columns, and a maximum
    per column keeps the one filled value; no join is planned.
    """
    types = {f.name: f.dataType for p in parts for f in p.schema.fields}
    cols = list(types)
    stacked = None
    for p in parts:
        filled = p.select(*[(F.col(c) if c in p.columns else F.lit(None).cast(types[c])).alias(c)
                            for c in cols])
        stacked = filled if stacked is None else stacked.unionByName(filled)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
