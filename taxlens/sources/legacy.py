"""Taking over monthly tables that were stored without types and under other names.

A table's columns are declared as target name, source name and type.  Source
names are matched without regard to case or order, and columns that are not
declared are ignored.  Text stays as it is, so ids and codes keep their leading
zeros; a value that does not fit its declared type stops the import instead of
turning into a null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .store import Change, TableStore

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Column:
    name: str
    source: str
    type: str = "string"
    #: A source without this column gives nulls.
    optional: bool = False


COMPANY_VS_SECTOR = (
    Column("period", "NU_PER_REF", "int"),
    Column("company_id", "NU_CNPJ"),
    Column("company_name", "NM_RAZAO_SOCIAL"),
    Column("sector", "CNAE_CLASSE"),
    Column("sector_name", "DESC_CNAE_CLASSE"),
    Column("size", "PORTE_EMPRESA"),
    Column("revenue", "VL_FATURAMENTO", MONEY),
    Column("tax_due", "ICMS_DEVIDO", MONEY),
    Column("rate", "ALIQ_EFETIVA_EMPRESA", "double"),
    Column("sector_median", "ALIQ_SETOR_MEDIANA", "double"),
    Column("rate_index", "INDICE_VS_MEDIANA_SETOR", "double"),
    Column("status", "STATUS_VS_SETOR"),
    Column("tax_payable", "ICMS_RECOLHER", MONEY, optional=True),
    Column("divergence_flag", "FLAG_DIVERGENCIA_PAGAMENTO", "int", optional=True),
    Column("non_filer", "SN_OMISSO", "int", optional=True),
)


def columns_of(schema: StructType) -> tuple[Column, ...]:
    """Declares an untyped table whose columns are named as in ``schema``."""
    return tuple(Column(f.name, f.name.upper(), f.dataType.simpleString()) for f in schema)


def typed(df: DataFrame, columns: tuple[Column, ...]) -> DataFrame:
    """The declared columns of an untyped table, in their order and with their types.

    Raises ``ValueError`` if a column that is not optional is missing, or if two
    source columns differ in case only.  A number with more decimals than its
    type holds, or one out of range, fails when the rows are read.
    """
    found: dict[str, list[str]] = {}
    for c in df.columns:
        found.setdefault(c.lower(), []).append(c)
    wrong = [c.source for c in columns if len(found.get(c.source.lower(), [])) > 1
             or c.source.lower() not in found and not c.optional]
    if wrong:
        raise ValueError(f"missing or ambiguous columns: {', '.join(wrong)}")
    by_place = df.toDF(*[f"c{i}" for i in range(len(df.columns))])

    def value(c: Column) -> F.Column:
        if c.source.lower() not in found:
            return F.lit(None).cast(c.type)
        text = F.col(f"c{df.columns.index(found[c.source.lower()][0])}").cast("string")
        if c.type == "string":
            return text
        exact = text.try_cast(c.type)
        # Casting rounds decimals away, so the value must also equal its text as a wider number.
        fits = exact.isNotNull() if c.type == "double" else exact.isNotNull() & (exact == text.try_cast("decimal(38,12)"))
        message = F.concat(F.lit(f"{c.source} is no {c.type}: "), text)
        return F.when(text.isNull(), None).when(fits, exact).otherwise(F.raise_error(message).cast(c.type))

    return by_place.select(*[value(c).alias(c.name) for c in columns])


def import_tables(spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, tuple[Column, ...], str | None]]) -> TableStore:
    """Store untyped tables at ``root``, where the analyses read them, all in one step.

    ``tables`` maps a table's name to its rows, its declared columns and the
    column that it is partitioned by.  Other stored tables stay.
    """
    change = Change(spark, root)
    for name, (df, columns, by) in tables.items():
        change.write(name, typed(df, columns), by, in_place=True)
    return change.publish()
