"""Validation, de-duplication and quarantine of the raw tables.

Raw declaration lines and payments carry punctuated or blank-padded company
ids, impossible periods and reloaded copies.  Ingest keeps one row per key
among the valid rows, with the id reduced to its digits, and sets the
invalid rows aside with the first reason that applies, so every input key
lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import side_by_side
from ..functions.keys import company_key, sector_code, valid_period
from ..functions.text import clean_name

MISSING_ID = "missing_company_id"
BAD_PERIOD = "bad_period"

DECLARATION_KEY = ["decl_id", "line_no"]
PAYMENT_KEY = ["payment_id"]


def _reason() -> F.Column:
    return (F.when(company_key("company_id").isNull(), F.lit(MISSING_ID))
            .when(~valid_period("period"), F.lit(BAD_PERIOD)))


def valid_line() -> F.Column:
    """True for a raw row with a usable company id and a valid period."""
    return _reason().isNull()


LINE_FIGURES = ["decl_id", "line_no", "company_id", "period", "version", "filed_at",
                "revenue", "tax_due", "tax_payable", "non_filer"]


def ingest_declarations(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid declaration lines, one per (decl_id, line_no), ids as digits.

    Rows equal in (decl_id, line_no) are whole copies, so the distinct rows
    are exactly one per key.  ``distinct`` groups on the columns themselves,
    which Spark runs as a hash aggregate with a map-side step (``first`` over
    text columns would force a sort-based one), and it shuffles on the whole
    row, which spreads the many lines of one very large return over all
    tasks.  A distinct cannot drop columns it groups on, so consumers that
    need only some pass ``columns`` (which must hold the key) and shuffle
    only those.
    """
    valid = raw.where(_reason().isNull()).withColumn("company_id", company_key("company_id"))
    return valid.select(*(columns or raw.columns)).distinct()


def quarantine_declarations(raw: DataFrame) -> DataFrame:
    """Invalid declaration lines, one per (decl_id, line_no), with the reason."""
    bad = raw.select(*DECLARATION_KEY, "company_id", "period", _reason().alias("reason"))
    return bad.where(F.col("reason").isNotNull()).dropDuplicates(DECLARATION_KEY)


PAYMENT_FIGURES = ["payment_id", "company_id", "period", "amount", "channel"]


def ingest_payments(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid payments, one per payment_id, ids as digits; reversals kept.

    Rows equal in payment_id are whole copies, so ``distinct`` (a hash
    aggregate on the row) keeps one per payment; ``columns`` (holding the
    key) limits what is shuffled.
    """
    valid = raw.where(_reason().isNull()).withColumn("company_id", company_key("company_id"))
    return valid.select(*(columns or raw.columns)).distinct()


def quarantine_payments(raw: DataFrame) -> DataFrame:
    """Invalid payments, one per payment_id, with the reason."""
    bad = raw.select(*PAYMENT_KEY, "company_id", "period", _reason().alias("reason"))
    return bad.where(F.col("reason").isNotNull()).dropDuplicates(PAYMENT_KEY)


TAXPAYER_COLUMNS = ["company_id", "company_name", "sector", "sector_name", "city",
                    "registered_on", "closed_on", "updated_at"]


def clean_taxpayer_records(records: DataFrame) -> DataFrame:
    """Registry records with normalised id, name and sector code."""
    return (records
            .withColumn("company_id", company_key("company_id"))
            .where(F.col("company_id").isNotNull())
            .withColumn("company_name", clean_name("company_name"))
            .withColumn("sector", sector_code("sector")))


def _latest_record(records: DataFrame) -> DataFrame:
    """Per company, the record with the latest updated_at; ties to the greatest
    name, then the greatest sector.  A fixed-size buffer per company."""
    cols = [c for c in records.columns if c != "company_id"]
    order = F.struct("updated_at", "company_name", "sector")
    best = records.groupBy("company_id").agg(
        F.max_by(F.struct(*cols), order).alias("_r"))
    return best.select("company_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert_taxpayers(records: DataFrame, sectors: DataFrame,
                     current: DataFrame | None = None) -> DataFrame:
    """Current taxpayer table: one row per company, its latest registry record.

    ``current`` is a taxpayer table built earlier; merging new ``records`` into
    it gives the same table as building from all records at once, because the
    winning record is chosen by a total order on (updated_at, name, sector).
    """
    fresh = clean_taxpayer_records(records).select(
        "company_id", "company_name", "sector", "city", "registered_on", "closed_on", "updated_at")
    if current is not None:
        fresh = fresh.unionByName(current.select(*fresh.columns))
    latest = _latest_record(fresh)
    names = F.broadcast(sectors.select("sector", "sector_name"))
    return latest.join(names, "sector", "left").select(*TAXPAYER_COLUMNS)


def quality_report(declarations: DataFrame, payments: DataFrame, taxpayers: DataFrame,
                   sectors: DataFrame) -> DataFrame:
    """Dirty-row counts per (table_name, issue) met by one load.

    Each raw table is de-duplicated once; every count is then a column of one
    partial aggregate over that result, and the one-row aggregates are set
    side by side and turned into one row per issue.  Nothing beyond those
    rows reaches the driver.
    """
    from ..plans.company_month import latest_returns

    cnt = F.count(F.lit(1))
    d = declarations.select(*LINE_FIGURES).distinct().withColumn("reason", _reason())
    valid = F.col("reason").isNull()
    d_stats = d.agg(
        cnt.alias("d_distinct"),
        F.count_if(F.col("reason") == MISSING_ID).alias("d_missing"),
        F.count_if(F.col("reason") == BAD_PERIOD).alias("d_bad"),
        F.count_if(valid).alias("d_valid"),
        F.count_if(valid & F.col("revenue").isNull()).alias("d_null_revenue"))
    clean = d.where(valid).withColumn("company_id", company_key("company_id")).drop("reason")
    d_latest = latest_returns(clean).agg(F.sum("n_lines").alias("d_latest"))

    current = upsert_taxpayers(taxpayers, sectors)
    registered = current.select("company_id", F.lit(True).alias("_registered"))
    p = payments.select("payment_id", "company_id", "period", "amount").distinct().withColumn(
        "reason", _reason())
    p_stats = (p.withColumn("company_id", company_key("company_id"))
                .join(registered, "company_id", "left")
                .agg(cnt.alias("p_distinct"),
                     F.count_if(F.col("reason") == MISSING_ID).alias("p_missing"),
                     F.count_if(F.col("reason") == BAD_PERIOD).alias("p_bad"),
                     F.count_if(valid & (F.col("amount") < 0)).alias("p_reversal"),
                     F.count_if(valid & F.col("_registered").isNull()).alias("p_unregistered")))

    return _issues(declarations, payments, taxpayers, current, d_stats, d_latest, p_stats)


def stored_quality_report(raw: dict[str, DataFrame], stored: dict[str, DataFrame], returns: DataFrame) -> DataFrame:
    """The counts of ``quality_report``, found from what the load has stored.

    ``stored`` are the clean and the rejected rows, one per key, so nothing is
    de-duplicated again.  ``returns`` holds the ``n_lines`` of every latest return.
    """
    def rejected(name: str, p: str) -> DataFrame:
        return stored[name].agg(
            F.count(F.lit(1)).alias(f"{p}_rejected"),
            F.count_if(F.col("reason") == MISSING_ID).alias(f"{p}_missing"),
            F.count_if(F.col("reason") == BAD_PERIOD).alias(f"{p}_bad"))

    cnt = F.count(F.lit(1))
    current = upsert_taxpayers(raw["taxpayers"], raw["sectors"])
    d = side_by_side(rejected("declaration_quarantine", "d"), stored["declaration_lines"].agg(
        cnt.alias("d_valid"), F.count_if(F.col("revenue").isNull()).alias("d_null_revenue")))
    payers = stored["payments"].groupBy("company_id").agg(cnt.alias("n"), F.count_if(F.col("amount") < 0).alias("n_reversal"))
    registered = current.select("company_id", F.lit(True).alias("_registered"))
    p = side_by_side(rejected("payment_quarantine", "p"), payers.join(registered, "company_id", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("p_valid"), F.coalesce(F.sum("n_reversal"), F.lit(0)).alias("p_reversal"),
        F.coalesce(F.sum(F.when(F.col("_registered").isNull(), F.col("n"))), F.lit(0)).alias("p_unregistered")))
    return _issues(raw["declarations"], raw["payments"], raw["taxpayers"], current,
                   d.withColumn("d_distinct", F.col("d_valid") + F.col("d_rejected")),
                   returns.agg(F.sum("n_lines").alias("d_latest")),
                   p.withColumn("p_distinct", F.col("p_valid") + F.col("p_rejected")))


def _issues(declarations: DataFrame, payments: DataFrame, taxpayers: DataFrame, current: DataFrame,
            *stats: DataFrame) -> DataFrame:
    """One row per issue from the one-row aggregates ``stats`` and the sizes of the raw tables."""
    cnt = F.count(F.lit(1))
    one_row = side_by_side(
        declarations.agg(cnt.alias("d_all")), payments.agg(cnt.alias("p_all")), *stats,
        taxpayers.agg(cnt.alias("t_all")), taxpayers.distinct().agg(cnt.alias("t_distinct")),
        current.agg(cnt.alias("t_current")))
    c = F.col
    issues = [
        ("declarations", "repeated_line", c("d_all") - c("d_distinct")),
        ("declarations", "missing_company_id", c("d_missing")),
        ("declarations", "bad_period", c("d_bad")),
        ("declarations", "superseded_line", c("d_valid") - F.coalesce(c("d_latest"), F.lit(0))),
        ("declarations", "null_revenue", c("d_null_revenue")),
        ("payments", "repeated_row", c("p_all") - c("p_distinct")),
        ("payments", "missing_company_id", c("p_missing")),
        ("payments", "bad_period", c("p_bad")),
        ("payments", "reversal", c("p_reversal")),
        ("payments", "unregistered_company", c("p_unregistered")),
        ("taxpayers", "repeated_record", c("t_all") - c("t_distinct")),
        ("taxpayers", "superseded_record", c("t_distinct") - c("t_current")),
    ]
    rows = one_row.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(i).alias("issue"), v.cast("bigint").alias("n_rows"))
        for t, i, v in issues])).alias("r"))
    return rows.select("r.*")


__all__ = ["valid_line", "company_key", "ingest_declarations", "quarantine_declarations", "ingest_payments",
           "quarantine_payments", "upsert_taxpayers", "clean_taxpayer_records",
           "quality_report"]


# DuckDB statements of ingest over the raw views declarations, payments,
# taxpayers and sectors; tests compare them with the Spark jobs.
_DIGITS = "regexp_replace({c}, '[^0-9]', '', 'g')"
_VALID = ("length(" + _DIGITS.format(c="company_id") + ") > 0 AND period BETWEEN 200001 AND 209912 "
          "AND period % 100 BETWEEN 1 AND 12")
_REASON = ("CASE WHEN company_id IS NULL OR length(" + _DIGITS.format(c="company_id")
           + ") = 0 THEN 'missing_company_id' WHEN period IS NULL OR NOT (period BETWEEN 200001 AND 209912 "
           "AND period % 100 BETWEEN 1 AND 12) THEN 'bad_period' END")

CLEAN_LINES_SQL = f"""
SELECT decl_id, line_no, {_DIGITS.format(c="company_id")} AS company_id, period, version, filed_at,
       revenue, gross_receipts, outbound_value, inbound_value, tax_due, tax_payable, employees,
       non_filer, remarks
FROM (SELECT DISTINCT ON (decl_id, line_no) * FROM declarations) d
WHERE {_VALID}
"""

QUARANTINE_LINES_SQL = f"""
SELECT decl_id, line_no, company_id, period, reason FROM (
  SELECT decl_id, line_no, company_id, period, {_REASON} AS reason
  FROM (SELECT DISTINCT ON (decl_id, line_no) * FROM declarations) d
) q WHERE reason IS NOT NULL
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT payment_id, {_DIGITS.format(c="company_id")} AS company_id, period, paid_at, amount,
       revenue_code, channel
FROM (SELECT DISTINCT ON (payment_id) * FROM payments) p
WHERE {_VALID}
"""

CURRENT_TAXPAYERS_SQL = f"""
SELECT r.company_id, r.company_name, r.sector, s.sector_name, r.city, r.registered_on,
       r.closed_on, r.updated_at
FROM (
  SELECT * FROM (
    SELECT {_DIGITS.format(c="company_id")} AS company_id,
           nfc_normalize(trim(regexp_replace(company_name, '\\s+', ' ', 'g'))) AS company_name,
           CASE WHEN length({_DIGITS.format(c="sector")}) = 0 THEN NULL
                WHEN length({_DIGITS.format(c="sector")}) < 7 THEN lpad({_DIGITS.format(c="sector")}, 7, '0')
                ELSE {_DIGITS.format(c="sector")} END AS sector,
           city, registered_on, closed_on, updated_at
    FROM taxpayers
  ) c
  WHERE length(company_id) > 0
  QUALIFY row_number() OVER (PARTITION BY company_id
                             ORDER BY updated_at DESC, company_name DESC, sector DESC NULLS LAST) = 1
) r LEFT JOIN sectors s ON s.sector = r.sector
"""
