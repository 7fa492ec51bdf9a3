"""Loading and refreshing the stored tables.

``load_tables`` builds every derived table for all periods.  ``monthly_refresh``
reloads the raw tables and replaces one period: only its partition of each
derived table changes, to an empty one where nothing is left.  ``absorb_late_data``
brings stored tables up to date with what was received after a cut-off and
rebuilds only the partitions that this affects.

All three write into a ``TableStore``, whose readers see the new tables at once
when everything is written; a run that stops earlier changes nothing, and a
rerun starts afresh.  Every stage reads the previous stage back from storage,
which cuts the lineage: the plans stay short, a lost executor only recomputes
the current stage, and the benchmarks can rank quartiles without holding any
sector in one task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..functions.keys import index_of, shift_period
from ..sources import ingest
from ..sources.raw import raw_path, read_raw
from ..sources.schemas import RAW
from ..sources.store import Change, TableStore, periods_in, source_state
from .alerts import alerts_of, build_company_alerts
from .anomalies import build_sector_anomalies
from .benchmarks import build_sector_benchmark, build_size_benchmark
from .company_month import COLUMNS as CM_COLUMNS
from .company_month import build_company_figures, build_company_month, latest_returns
from .company_vs_sector import COLUMNS as CVS_COLUMNS
from .company_vs_sector import build_company_vs_sector, compare
from .evolution import build_company_evolution, build_sector_evolution
from .payments_month import build_payments_month

FIGURES = ["revenue", "tax_due", "tax_payable", "paid"]


def raw_state(spark: SparkSession, source_dir: str) -> list[list]:
    """The state of the raw tables' files."""
    return source_state(spark, [raw_path(source_dir, name) for name in RAW])


def _ingest(change: Change, source_dir: str, known_at: datetime | None = None,
            since: datetime | None = None) -> dict[str, DataFrame]:
    """Write the clean and the rejected raw rows and the registry; returns the raw tables.

    With ``known_at``, only returns and payments received before it.  With
    ``since``, the clean rows received from then on are added to the stored ones.
    """
    spark = change.spark
    lines, payments, records, sectors = (read_raw(spark, source_dir, n) for n in
                                         ("declarations", "payments", "taxpayers", "sectors"))
    if known_at is not None:
        lines, payments = lines.where(F.col("filed_at") < F.lit(known_at)), payments.where(F.col("paid_at") < F.lit(known_at))
    current = change.read("taxpayers") if "taxpayers" in change else None
    # Copies of a row share its key, so one shuffle by key serves to find them and to write.
    # Lines of a return have much in common and take less room side by side.
    for name, raw, clean, key, received in (
            ("declaration_lines", lines, ingest.ingest_declarations, "decl_id", "filed_at"),
            ("payments", payments, ingest.ingest_payments, "payment_id", "paid_at")):
        if since is not None:
            raw = raw.where(F.col(received) >= F.lit(since))
        rows = clean(raw.repartition(key)).sortWithinPartitions("period", key)
        if since is None:
            change.write(name, rows, "period", in_place=True)
        else:
            change.add(name, rows, "period")
    change.write("declaration_quarantine", ingest.quarantine_declarations(lines))
    change.write("payment_quarantine", ingest.quarantine_payments(payments))
    change.write("taxpayers", ingest.upsert_taxpayers(records, sectors, current))
    return {"declarations": lines, "payments": payments, "taxpayers": records, "sectors": sectors}


def _write_quality_report(change: Change, raw: dict[str, DataFrame], returns: DataFrame) -> None:
    stored = {n: change.read(n) for n in ("declaration_lines", "declaration_quarantine", "payments", "payment_quarantine")}
    change.write("ingest_quality_report", ingest.stored_quality_report(raw, stored, returns))


def monthly_refresh(spark: SparkSession, source_dir: str, root: str,
                    period: int | None = None, t: Thresholds = DEFAULT) -> DataFrame:
    """Refresh the tables stored at ``root`` for ``period`` (default: newest valid
    declaration period); returns the company-vs-sector rows of that period."""
    change, loaded = Change(spark, root), {"source": raw_state(spark, source_dir)}
    raw = _ingest(change, source_dir)
    sectors = raw["sectors"]
    lines, payments, taxpayers = (change.read(n) for n in ("declaration_lines", "payments", "taxpayers"))
    _write_quality_report(change, raw, latest_returns(lines))
    if period is None:
        period = lines.agg(F.max("period")).first()[0]
    of_period = F.col("period") == period

    # Alerts and evolution need the company months of the whole window, as the new input has them.
    in_window = F.col("period").between(shift_period(period, 1 - t.window_months), period)
    cm = change.stage("company_month", build_company_month(lines.where(in_window), taxpayers, t))
    sb = change.stage("sector_benchmark", build_sector_benchmark(cm, sectors, t, ranked_quantiles=True))

    def replace(name: str, df: DataFrame) -> DataFrame:
        return change.write(name, df.where(of_period), "period", only=[period])

    cm_p, sb_p = replace("company_month", cm), replace("sector_benchmark", sb)
    replace("size_benchmark", build_size_benchmark(cm_p, t, ranked_quantiles=True))
    pm_p = replace("payments_month", build_payments_month(payments.where(F.col("period") <= period)))
    cvs_p = replace("company_vs_sector", build_company_vs_sector(cm_p, sb_p, pm_p, t))
    replace("sector_anomalies", build_sector_anomalies(sb_p, t))
    replace("company_alerts", build_company_alerts(cvs_p, cm, t))
    _write_evolution(change, cm, sb, taxpayers, period, t, only=[period])
    return change.publish(loaded).read("company_vs_sector").where(of_period).select(*CVS_COLUMNS)


def _write_evolution(change: Change, cm: DataFrame, sb: DataFrame, taxpayers: DataFrame, as_of: int,
                     t: Thresholds, only: list[int] | None = None) -> None:
    at = F.lit(as_of).alias("as_of")
    change.write("sector_evolution", build_sector_evolution(sb, as_of, t).select("*", at), "as_of", only)
    change.write("company_evolution", build_company_evolution(cm, taxpayers, as_of, t).select("*", at), "as_of", only)


def _write_derived(change: Change, raw: dict[str, DataFrame], t: Thresholds, filed: list[int] | None = None,
                   paid: list[int] | None = None, compared: list[int] | None = None,
                   alerted: list[int] | None = None) -> None:
    """Build the derived tables and the quality report from the stored lines, payments and registry.

    What the tables say of single companies is found in one pass and staged by
    period; company months, comparison and alerts are then cut from those rows
    where they lie.

    The lists limit what is replaced: ``filed`` the periods of company months,
    benchmarks and anomalies, ``paid`` of monthly payments, ``compared`` of the
    comparison and ``alerted`` of alerts.  None stands for all.
    """
    def some(df: DataFrame, periods: list[int] | None) -> DataFrame:
        return df if periods is None else df.where(F.col("period").isin(periods))

    def write(name: str, df: DataFrame, periods: list[int] | None, in_place: bool = False) -> DataFrame:
        if periods is None or periods:
            change.write(name, df, "period", periods, in_place)
        return change.read(name)

    lines, payments, taxpayers = (change.read(n) for n in ("declaration_lines", "payments", "taxpayers"))
    # Running totals need the earlier payments, whichever periods are replaced.
    pm = write("payments_month", some(build_payments_month(payments), paid), paid, in_place=True)
    if alerted == []:
        return _write_quality_report(change, raw, latest_returns(lines))
    first = shift_period(min(alerted), 1 - t.window_months) if alerted else 0
    read = F.col("period") >= first
    figures = change.stage("company_figures", build_company_figures(lines.where(read), taxpayers, pm.where(read), t), "period")
    returns = figures.select("n_lines")
    if alerted:
        returns = returns.union(latest_returns(lines.where(F.col("period") < first)).select("n_lines"))
    _write_quality_report(change, raw, returns)
    cm = write("company_month", some(figures, filed).select(*CM_COLUMNS), filed, in_place=True)
    sb = write("sector_benchmark", build_sector_benchmark(some(cm, filed), raw["sectors"], t, ranked_quantiles=True), filed)
    write("size_benchmark", build_size_benchmark(some(cm, filed), t, ranked_quantiles=True), filed)
    write("sector_anomalies", build_sector_anomalies(some(sb, filed), t), filed)
    write("company_vs_sector", compare(some(figures, compared), sb, t).select(*CVS_COLUMNS), compared, in_place=True)
    write("company_alerts", alerts_of(compare(some(figures, alerted), sb, t), t), alerted, in_place=True)
    latest = cm.agg(F.max("period")).first()[0]
    if latest is not None and (filed is None or any(index_of(p) > index_of(latest) - t.window_months for p in filed)):
        _write_evolution(change, cm, sb, taxpayers, latest, t)


def load_tables(spark: SparkSession, source_dir: str, root: str, known_at: datetime | None = None,
                t: Thresholds = DEFAULT) -> TableStore:
    """Build all derived tables for every period, unless ``root`` already holds them for these source files.

    With ``known_at``, as they were with what had been received before it.
    """
    loaded = {"source": raw_state(spark, source_dir), "all_periods": True, "known_at": known_at and known_at.isoformat()}
    store = TableStore(spark, root)
    if store.loaded == loaded:
        return store
    change = Change(spark, root)
    _write_derived(change, _ingest(change, source_dir, known_at), t)
    return change.publish(loaded)


def default_cutoff(spark: SparkSession, source_dir: str) -> datetime:
    """The start of the second month after the newest valid declaration period."""
    lines = read_raw(spark, source_dir, "declarations").where(ingest.valid_line())
    due = shift_period(lines.agg(F.max("period")).first()[0], 2)
    return datetime(due // 100, due % 100, 1, tzinfo=timezone.utc)


def absorb_late_data(spark: SparkSession, source_dir: str, root: str, cutoff: datetime | None = None,
                     t: Thresholds = DEFAULT) -> DataFrame:
    """Update tables known at ``cutoff`` with the returns and payments received since, and log what changed.

    Returns the log: every company-month that is new or whose figures differ,
    with the old and the new ones.  A late return changes its own month, and
    through the eight-month windows the alerts of the seven months after it; a
    late payment changes its month and the payer's later running totals.  Only
    those partitions are written again.  A rerun on the same source finds the
    stored log and writes nothing.
    """
    cutoff = cutoff or default_cutoff(spark, source_dir)
    done = {"source": raw_state(spark, source_dir), "all_periods": True, "known_at": None, "absorbed_since": cutoff.isoformat()}
    store = TableStore(spark, root)
    if store.loaded == done:
        return store.read("late_changes")
    store, change = load_tables(spark, source_dir, root, cutoff, t), Change(spark, root)

    lines = ingest.ingest_declarations(read_raw(spark, source_dir, "declarations"))
    payments = ingest.ingest_payments(read_raw(spark, source_dir, "payments"))
    late_returns = lines.where(F.col("filed_at") >= F.lit(cutoff)).select("company_id", "period").distinct()
    late_payments = payments.where(F.col("paid_at") >= F.lit(cutoff)).select("company_id", "period").distinct()
    filed, settled = periods_in(late_returns), periods_in(late_payments)
    raw = _ingest(change, source_dir, since=cutoff)
    months = {*change.partitions("declaration_lines")}
    since = late_payments.groupBy("company_id").agg(F.min("period").alias("since"))
    paid = periods_in(change.read("payments").join(since, "company_id").where("period >= since"))
    compared = sorted({*filed, *settled} & months)
    alerted = sorted({*compared, *(shift_period(p, k) for p in filed for k in range(t.window_months))} & months)
    _write_derived(change, raw, t, filed, paid, compared, alerted)

    def figures(tables: TableStore) -> DataFrame:
        return tables.read("company_vs_sector").where(F.col("period").isin(compared)).select("period", "company_id", *FIGURES)

    old = figures(store).select("period", "company_id", F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in FIGURES])
    same = F.lit(True)
    for c in FIGURES:
        same &= F.col(c).eqNullSafe(F.col(f"old_{c}"))
    log = (figures(change).join(old, ["period", "company_id"], "left").where(F.col("known").isNull() | ~same)
           .select("period", "company_id", F.when(F.col("known"), "revised").otherwise("new").alias("change"),
                   *[x for c in FIGURES for x in (f"old_{c}", c)]))
    change.write("late_changes", log)
    return change.publish(done).read("late_changes")


def _refresh_sql() -> str:
    from .tables import with_views
    return with_views("SELECT * FROM company_vs_sector "
                      "WHERE period = (SELECT max(period) FROM company_month)")


# DuckDB statement of the refresh's result with the default period: the
# company-vs-sector rows of the newest period.
MONTHLY_REFRESH_SQL = _refresh_sql()
