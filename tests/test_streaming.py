"""Streamed upserts reach the batch builders' result, across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from taxlens.plans.tables import Tables
from taxlens.streaming import upserts

from .duck import rows_of


def _split_by_time(spark, source_dir, name, ts, folder, parts=4):
    """Copy a raw table into ``parts`` files in arrival order, plus a file that
    repeats some records of the first part (a reload)."""
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    micros = F.unix_micros(F.col(ts)).cast("double")
    bounds = df.select(micros.alias("_t")).approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    files = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (micros > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (micros <= F.lit(edges[i + 1]))
        files.append(df.where(cond))
    files.append(files[0].sample(fraction=0.2, seed=7))
    for i, part in enumerate(files):
        part.coalesce(1).write.parquet(os.path.join(folder, f"tmp_{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"tmp_{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"tmp_{i}", src), os.path.join(folder, f"{name}_{i:02d}.parquet"))
    return len(files)


def _sorted(df):
    return sorted(rows_of(df), key=repr)


def test_company_month_stream_matches_batch_after_restart(spark, sf001, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _split_by_time(spark, sf001, "declarations", "filed_at", inbox)
    tb = Tables(spark, sf001)
    out = os.path.join(scratch, "out")
    # First run stops after two files; the second resumes from the checkpoint.
    q = upserts.stream_company_month(spark, inbox, tb.taxpayers, out, file_glob="declarations_*.parquet",
                                     max_files_per_trigger=1, available_now=False)
    while q.lastProgress is None or q.lastProgress.get("batchId", -1) < 1:
        q.awaitTermination(0.5)
    q.stop()
    q = upserts.stream_company_month(spark, inbox, tb.taxpayers, out, file_glob="declarations_*.parquet",
                                     max_files_per_trigger=1)
    q.awaitTermination()
    assert _sorted(upserts.read_company_month(spark, out)) == _sorted(tb.company_month)
    stored = spark.read.parquet(os.path.join(out, "declaration_lines"))
    assert stored.count() == stored.select("decl_id", "line_no").distinct().count()


def test_payments_stream_matches_batch(spark, sf001, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _split_by_time(spark, sf001, "payments", "paid_at", inbox)
    out = os.path.join(scratch, "out")
    q = upserts.stream_payments_month(spark, inbox, out, file_glob="payments_*.parquet",
                                      max_files_per_trigger=1)
    q.awaitTermination()
    tb = Tables(spark, sf001)
    assert _sorted(upserts.read_payments_month(spark, out)) == _sorted(tb.payments_month)
    quarantined = spark.read.parquet(os.path.join(out, "payment_quarantine"))
    expected = tb.raw_payments.where(~(F.col("period").between(200001, 209912)
                                       & (F.col("period") % 100).between(1, 12))
                                     | F.col("period").isNull()).select("payment_id").distinct()
    assert quarantined.select("payment_id").distinct().count() >= expected.count()
