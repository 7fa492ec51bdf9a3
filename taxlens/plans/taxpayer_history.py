"""Which name and activity sector each company had from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.ingest import clean_taxpayer_records

COLUMNS = ["company_id", "valid_from", "valid_to", "company_name", "sector", "sector_name"]


def registry_states(records: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One cleaned state (name and sector) per company and time of update.

    Of records with one time, the greatest name and then the greatest sector
    count, as in the current taxpayer table.  ``known`` holds states of earlier
    batches.  Keeping all states, also unchanged ones, lets a record that
    arrives late split an interval at the right place.
    """
    fresh = clean_taxpayer_records(records).select("company_id", "updated_at", "company_name", "sector")
    if known is not None:
        fresh = fresh.unionByName(known)
    return (fresh.groupBy("company_id", "updated_at").agg(F.max(F.struct("company_name", "sector")).alias("s"))
            .select("company_id", "updated_at", "s.*"))


def build_taxpayer_history(states: DataFrame, sectors: DataFrame) -> DataFrame:
    """One row per run of successive states of a company with equal name and sector.

    Intervals follow each other without gap or overlap; the last one is open.
    """
    of_company = Window.partitionBy("company_id")
    state = F.struct("company_name", "sector")
    before = F.lag(state).over(of_company.orderBy("updated_at"))
    changes = states.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
    names = F.broadcast(sectors.select("sector", "sector_name"))
    return (changes.select("company_id", F.col("updated_at").alias("valid_from"), "company_name", "sector",
                           F.lead("updated_at").over(of_company.orderBy("updated_at")).alias("valid_to"))
            .join(names, "sector", "left").select(*COLUMNS))
