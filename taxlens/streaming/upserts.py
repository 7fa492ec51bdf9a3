"""Streamed declaration lines and payments, upserted into the monthly tables.

Each micro-batch goes through ``foreachBatch``:

1. its invalid rows are written to the quarantine table, in a partition named
   for the batch;
2. its valid rows that no earlier batch delivered (an anti-join on the record
   key against the stored rows of the same periods) are appended to the
   stored clean table, again in a partition named for the batch;
3. the monthly rows that can have changed are rebuilt from the stored clean
   rows and replace their partitions of the output table.

Stored rows and outputs are partitioned by period and a hash bucket of the
company id, so a batch reads and rewrites only the slices it touched.

Every write of batch ``n`` replaces what batch ``n`` wrote before, so the
at-least-once replay of a batch after a stop rewrites the same files, and
the stream's checkpoint resumes from the last committed batch.  Repeated
records arriving later add nothing; rectifications and late originals
rebuild their period; late payments rebuild their period and every later one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..config import DEFAULT, Thresholds
from ..plans.company_month import COLUMNS as CM_COLUMNS
from ..plans.company_month import build_company_month
from ..plans.payments_month import COLUMNS as PM_COLUMNS
from ..plans.payments_month import build_payments_month
from ..sources import ingest
from ..sources.schemas import DECLARATIONS, PAYMENTS


BUCKETS = 8


def company_bucket(buckets: int = BUCKETS) -> F.Column:
    """Hash bucket of the company id.  Stored rows and outputs are partitioned
    by (period, bucket), so a batch rebuilds only the slices it touches."""
    return F.pmod(F.xxhash64("company_id"), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _store_new(batch_clean: DataFrame, key: list[str], store: str, batch_id: int,
               buckets: int) -> list[tuple[int, int]]:
    """Append the batch's unseen records to ``store`` and return the
    (period, bucket) slices the batch touched.

    Copies of a record are whole copies, so they share company and period and
    fall in the same slice: the anti-join reads only the key columns of the
    touched slices written by earlier batches.
    """
    spark = batch_clean.sparkSession
    tagged = batch_clean.withColumn("bucket", company_bucket(buckets))
    slices = sorted((r[0], r[1]) for r in tagged.select("period", "bucket").distinct().collect())
    fresh = tagged
    if slices and _exists(spark, store):
        periods = sorted({p for p, _ in slices})
        bucket_ids = sorted({b for _, b in slices})
        seen = (_stored(tagged, store)
                     .where(F.col("period").isin(periods) & F.col("bucket").isin(bucket_ids)
                            & (F.col("batch_id") < batch_id))
                     .select("period", "bucket", *key))
        fresh = tagged.join(seen, ["period", "bucket", *key], "left_anti")
    out = fresh.withColumn("batch_id", F.lit(batch_id)).repartition("period", "bucket")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("period", "bucket", "batch_id").parquet(store))
    return slices


def _stored(like: DataFrame, store: str) -> DataFrame:
    """The stored rows, typed as ``like``: a store that has seen only invalid rows holds no file to tell."""
    columns = [f for f in like.schema.fields if f.name not in ("bucket", "batch_id")]
    schema = StructType([*columns, StructField("bucket", IntegerType()), StructField("batch_id", LongType())])
    return like.sparkSession.read.schema(schema).parquet(store)


def _slices_frame(spark: SparkSession, slices: list[tuple[int, int]]) -> DataFrame:
    """The touched slices as a small table, broadcast into semi-joins."""
    return F.broadcast(spark.createDataFrame(slices, "period int, bucket int"))


def _quarantine(bad: DataFrame, path: str, batch_id: int) -> None:
    (bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None,
                max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_slices(df: DataFrame, path: str) -> None:
    """Replace the (period, bucket) partitions present in ``df``; rows are first
    gathered by partition so each one is written as one file, not one per task."""
    (df.repartition("period", "bucket").write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("period", "bucket").parquet(path))


def stream_company_month(spark: SparkSession, folder: str, taxpayers: DataFrame, out_root: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         t: Thresholds = DEFAULT, available_now: bool = True,
                         buckets: int = BUCKETS) -> StreamingQuery:
    """Start keeping ``out_root/company_month`` current from declaration files
    arriving in ``folder``; ``taxpayers`` is the current taxpayer table.

    A batch rebuilds the company-months of the (period, bucket) slices it
    touched from all stored lines of those slices, and replaces only those
    partitions of the output.
    """
    lines_store = os.path.join(out_root, "declaration_lines")
    quarantine = os.path.join(out_root, "declaration_quarantine")
    output = os.path.join(out_root, "company_month")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _quarantine(ingest.quarantine_declarations(batch), quarantine, batch_id)
        clean = ingest.ingest_declarations(batch)
        slices = _store_new(clean, ingest.DECLARATION_KEY, lines_store, batch_id, buckets)
        if not slices:
            return
        periods = sorted({p for p, _ in slices})
        bucket_ids = sorted({b for _, b in slices})
        lines = (_stored(clean, lines_store)
                      .where(F.col("period").isin(periods) & F.col("bucket").isin(bucket_ids))
                      .join(_slices_frame(spark, slices), ["period", "bucket"], "left_semi")
                      .drop("batch_id", "bucket"))
        cm = build_company_month(lines, taxpayers, t).withColumn("bucket", company_bucket(buckets))
        _write_slices(cm, output)

    writer = (read_stream(spark, folder, DECLARATIONS, file_glob, max_files_per_trigger)
              .writeStream.foreachBatch(upsert)
              .option("checkpointLocation", os.path.join(out_root, "_checkpoint_company_month")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_payments_month(spark: SparkSession, folder: str, out_root: str,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Start keeping ``out_root/payments_month`` current from payment files
    arriving in ``folder``.

    A late payment changes its own month and the running total of every later
    month of its company, so a batch rebuilds, per touched bucket, all months
    from the earliest one it touched, from the stored payments of that bucket.
    """
    store = os.path.join(out_root, "payments")
    quarantine = os.path.join(out_root, "payment_quarantine")
    output = os.path.join(out_root, "payments_month")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _quarantine(ingest.quarantine_payments(batch), quarantine, batch_id)
        clean = ingest.ingest_payments(batch)
        slices = _store_new(clean, ingest.PAYMENT_KEY, store, batch_id, buckets)
        if not slices:
            return
        first = {}
        for p, b in slices:
            first[b] = min(p, first.get(b, p))
        since = F.broadcast(spark.createDataFrame(sorted(first.items()), "bucket int, since int"))
        paid = (_stored(clean, store).where(F.col("bucket").isin(sorted(first)))
                     .drop("batch_id", "bucket"))
        pm = (build_payments_month(paid).withColumn("bucket", company_bucket(buckets))
              .join(since, "bucket").where(F.col("period") >= F.col("since")).drop("since"))
        _write_slices(pm, output)

    writer = (read_stream(spark, folder, PAYMENTS, file_glob, max_files_per_trigger)
              .writeStream.foreachBatch(upsert)
              .option("checkpointLocation", os.path.join(out_root, "_checkpoint_payments_month")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_company_month(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_root, "company_month")).select(*CM_COLUMNS)


def read_payments_month(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_root, "payments_month")).select(*PM_COLUMNS)


def _final_sql(view: str) -> str:
    from ..plans.tables import BUILDER_SQL
    return BUILDER_SQL[view]


# DuckDB statements of the streamed tables once every file has arrived: the
# batch builders' tables.
STREAM_COMPANY_MONTH_SQL = _final_sql("company_month")
STREAM_PAYMENTS_MONTH_SQL = _final_sql("payments_month")
