"""Reading the raw tables and the derived tables written by the builders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW


def raw_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``source_dir`` (``name.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW[name]).parquet(raw_path(source_dir, name))


def read_table(spark: SparkSession, source: str, name: str | None = None) -> DataFrame:
    """Read a warehouse table: a catalog table name, or a Parquet folder.

    ``source`` is either a folder holding ``name`` or, with ``name`` omitted,
    the table's own path or catalog name.
    """
    if name is None:
        if spark.catalog.tableExists(source):
            return spark.table(source)
        return spark.read.parquet(source)
    return spark.read.parquet(os.path.join(source, name))


def normalize_table(df: DataFrame, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Lower-case the column names and turn a text column numeric when every
    non-null value parses as a number.

    For tables exported without types.  Ids and codes listed in ``keep_text``
    stay text, so leading zeros survive.  One aggregate counts the failed
    casts of all text columns at once; only that one row reaches the driver.
    """
    from pyspark.sql import functions as F

    lowered = df.toDF(*[c.lower() for c in df.columns])
    text_cols = [f.name for f in lowered.schema.fields
                 if f.dataType.typeName() == "string" and f.name not in {k.lower() for k in keep_text}]
    if not text_cols:
        return lowered
    fails = lowered.agg(*[
        F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull()).alias(c)
        for c in text_cols]).first()
    numeric = {c for c in text_cols if fails[c] == 0}
    return lowered.select(*[F.col(c).cast("double").alias(c) if c in numeric else F.col(c)
                            for c in lowered.columns])
