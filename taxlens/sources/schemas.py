"""Declared schemas of the raw inputs; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SECTORS = T.StructType([
    T.StructField("sector", T.StringType()),
    T.StructField("sector_name", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("section", T.StringType()),
])

TAXPAYERS = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("trade_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("registered_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

DECLARATIONS = T.StructType([
    T.StructField("decl_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("company_id", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("filed_at", T.TimestampType()),
    T.StructField("revenue", MONEY),
    T.StructField("gross_receipts", MONEY),
    T.StructField("outbound_value", MONEY),
    T.StructField("inbound_value", MONEY),
    T.StructField("tax_due", MONEY),
    T.StructField("tax_payable", MONEY),
    T.StructField("employees", T.IntegerType()),
    T.StructField("non_filer", T.IntegerType()),
    T.StructField("remarks", T.StringType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("company_id", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("paid_at", T.TimestampType()),
    T.StructField("amount", MONEY),
    T.StructField("revenue_code", T.StringType()),
    T.StructField("channel", T.StringType()),
])

RAW = {
    "sectors": SECTORS,
    "taxpayers": TAXPAYERS,
    "declarations": DECLARATIONS,
    "payments": PAYMENTS,
}
