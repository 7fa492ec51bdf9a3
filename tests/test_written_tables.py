"""Written tables: corrected, empty and split inputs, and job arguments from the command line."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from taxlens import jobs
from taxlens.__main__ import _value
from taxlens.plans.refresh import monthly_refresh
from taxlens.sources.store import Change, TableStore
from taxlens.streaming import upserts

from .duck import rows_of


def test_an_empty_result_replaces_the_old_partition(spark, scratch):
    rows = spark.createDataFrame([(202501, "a"), (202502, "b")], "period int, company_id string")
    for df, periods in ((rows, None), (rows.where("false"), [202502])):
        change = Change(spark, scratch)
        change.write("t", df, "period", periods)
        change.publish()
    assert [tuple(r) for r in TableStore(spark, scratch).read("t").collect()] == [(202501, "a")]


def test_of_two_changes_at_once_only_one_is_published(spark, scratch):
    rows = spark.createDataFrame([(202501, "a")], "period int, company_id string")
    first, second = Change(spark, scratch), Change(spark, scratch)
    first.write("t", rows, "period")
    second.write("t", rows.where("false"), "period")
    first.publish()
    with pytest.raises(RuntimeError, match="another job"):
        second.publish()
    assert TableStore(spark, scratch).read("t").count() == 1


def test_a_rebuilt_table_loses_periods_that_left_the_source(spark, sf0001, scratch):
    assert jobs.build_payments_month(spark, sf0001, f"{scratch}/out").where("period = 202506").count() > 0
    source = _copy(spark, sf0001, os.path.join(scratch, "raw"), payments=lambda df: df.where("period < 202506"))
    assert jobs.build_payments_month(spark, source, f"{scratch}/out").where("period = 202506").count() == 0


def _copy(spark, source_dir, target, **changed):
    """The raw tables as folders of part files, some of them changed."""
    for name in ("sectors", "taxpayers", "declarations", "payments"):
        df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
        changed.get(name, lambda x: x)(df).write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_refresh_of_a_period_without_payments(spark, sf0001, scratch):
    source = _copy(spark, sf0001, os.path.join(scratch, "raw"), payments=lambda df: df.where("period < 202506"))
    out = monthly_refresh(spark, source, os.path.join(scratch, "wh"), 202506)
    assert out.count() > 0


def test_payment_stream_reads_part_files_and_survives_invalid_rows_first(spark, sf0001, scratch):
    source = _copy(spark, sf0001, os.path.join(scratch, "raw"))
    folder = os.path.join(source, "payments.parquet")
    out = os.path.join(scratch, "out")
    inbox = os.path.join(scratch, "in", "payments.parquet")
    invalid = spark.read.parquet(folder).limit(5).withColumn("company_id", F.lit(None).cast("string"))
    invalid.coalesce(1).write.parquet(inbox)
    upserts.stream_payments_month(spark, inbox, out).awaitTermination()
    spark.read.parquet(folder).coalesce(1).write.mode("append").parquet(inbox)
    got = jobs.stream_payments_month(spark, os.path.join(scratch, "in"), out)
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(jobs.build_payments_month(spark, sf0001)), key=repr)


def test_ids_stay_text_on_the_command_line():
    assert _value(jobs.lookup_company, "q", "01234567000195") == "01234567000195"
    assert _value(jobs.top_sectors, "period", "202506") == 202506
