"""Thresholds and cut-offs of the analyses, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    # Revenue cut-offs of the size classes MICRO < PEQUENO < MEDIO < GRANDE.
    size_cuts: tuple[float, float, float] = (150000, 350000, 650000)
    # Largest group whose exact quartiles are taken in one pass (Spark's
    # percentile keeps a group's distinct values in one task); larger groups
    # are ranked by value ranges instead.
    quantile_hash_limit: int = 1_000_000
    # Minimum non-null rates per benchmark group.
    min_sector_rates: int = 5
    min_size_rates: int = 3
    # Rate index bands: < 0.5 MUITO_ABAIXO, < 0.8 ABAIXO, <= 1.2 NORMAL,
    # <= 1.5 ACIMA, otherwise MUITO_ACIMA.
    status_cuts: tuple[float, float, float, float] = (0.5, 0.8, 1.2, 1.5)
    # Declared-versus-paid divergence: abs(gap_pct) > pct and tax_payable > floor.
    divergence_pct: float = 30.0
    divergence_floor: float = 1000.0
    # Eight-month volatility classes: cv > high ALTA, cv >= low MEDIA, else BAIXA.
    volatility_low: float = 0.2
    volatility_high: float = 0.5
    # Display band of a dispersion (CV): > high Alto, > low Médio, else Baixo.
    dispersion_low: float = 0.15
    dispersion_high: float = 0.3
    # History window of the evolution tables, in calendar months.
    window_months: int = 8
    # Minimum rates for a variation over the window.
    min_window_rates: int = 3
    # Trend of the median rate over the window, in percent.
    trend_pct: float = 5.0
    # Sector anomalies: z-score limit, dispersion limit.
    anomaly_z: float = 2.0
    anomaly_cv: float = 0.3
    # Alert severities: > critical CRITICO, >= high ALTO, >= medium MEDIO.
    severity_cuts: tuple[float, float, float] = (80.0, 60.0, 40.0)
    # Risk model training preconditions.
    min_training_rows: int = 100
    min_features: int = 3


DEFAULT = Thresholds()

# Category literals, kept as the analysed tables spell them.
SIZES = ("MICRO", "PEQUENO", "MEDIO", "GRANDE")
STATUSES = ("MUITO_ABAIXO", "ABAIXO", "NORMAL", "ACIMA", "MUITO_ACIMA")
ALERT_SEVERITIES = ("CRITICO", "ALTO", "MEDIO", "BAIXO")
VOLATILITIES = ("ALTA", "MEDIA", "BAIXA")
UNKNOWN_PAYER = "Não identificado"

__all__ = ["Thresholds", "DEFAULT", "SIZES", "STATUSES", "ALERT_SEVERITIES",
           "VOLATILITIES", "UNKNOWN_PAYER"]
