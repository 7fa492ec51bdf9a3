"""Classification of rates, indexes, variations and scores into named bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_band(index: Column | str, t: Thresholds = DEFAULT) -> Column:
    """Position of a company's rate index against its sector median."""
    i = _c(index)
    a, b, c, d = t.status_cuts
    return (F.when(i.isNull(), F.lit(None).cast("string"))
            .when(i < a, "MUITO_ABAIXO")
            .when(i < b, "ABAIXO")
            .when(i <= c, "NORMAL")
            .when(i <= d, "ACIMA")
            .otherwise("MUITO_ACIMA"))


def volatility_class(cv: Column | str, t: Thresholds = DEFAULT,
                     low: float | None = None, high: float | None = None) -> Column:
    """ALTA / MEDIA / BAIXA of an eight-month coefficient of variation."""
    v = _c(cv)
    lo = t.volatility_low if low is None else low
    hi = t.volatility_high if high is None else high
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v > hi, "ALTA")
            .when(v >= lo, "MEDIA")
            .otherwise("BAIXA"))


def dispersion_band(cv: Column | str, t: Thresholds = DEFAULT) -> Column:
    """Display band of a dispersion; a null CV falls in Baixo."""
    v = _c(cv)
    return (F.when(v > t.dispersion_high, "Alto")
            .when(v > t.dispersion_low, "Médio")
            .otherwise("Baixo"))


def alert_severity(score: Column | str, t: Thresholds = DEFAULT) -> Column:
    """CRITICO / ALTO / MEDIO / BAIXO of a 0-100 risk score."""
    s = _c(score)
    crit, high, med = t.severity_cuts
    return (F.when(s > crit, "CRITICO")
            .when(s >= high, "ALTO")
            .when(s >= med, "MEDIO")
            .otherwise("BAIXO"))


def deviation_severity(z: Column | str) -> Column:
    """ALTA / MEDIA / BAIXA of a z-score's magnitude."""
    a = F.abs(_c(z))
    return F.when(a > 2, "ALTA").when(a > 1, "MEDIA").otherwise("BAIXA")


def quality_grade(value: Column | str, good: float, fair: float) -> Column:
    """Bom / Regular / Baixo of a model metric."""
    v = _c(value)
    return F.when(v >= good, "Bom").when(v >= fair, "Regular").otherwise("Baixo")
