"""Report text formats: Brazilian money and percentages, labels, Unicode forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma(c: Column | str, places: int = 2) -> Column:
    """Number with dots between thousands and a comma before the decimals."""
    return F.translate(F.format_number(_c(c), places), ",.", ".,")


def money_text(c: Column | str) -> Column:
    """'R$ 1.234.567,89'; a null amount reads 'R$ 0,00'."""
    return F.concat(F.lit("R$ "), decimal_comma(F.coalesce(_c(c).cast("decimal(38,2)"),
                                                           F.lit(0).cast("decimal(38,2)"))))


def percent_text(fraction: Column | str) -> Column:
    """A fraction as '12,34%', from 1000 on without dots ('1234,50%'); null reads '0,00%'."""
    v = F.coalesce(_c(fraction).cast("double"), F.lit(0.0)) * 100
    return F.concat(F.replace(decimal_comma(v), F.lit("."), F.lit("")), F.lit("%"))


def code_label(code: Column | str, name: Column | str) -> Column:
    """'code - name', or the code alone without a name."""
    return F.when(_c(name).isNull(), _c(code)).otherwise(
        F.concat_ws(" - ", _c(code), _c(name)))


def nfc(c: Column | str) -> Column:
    """Unicode NFC form, so composed and decomposed accents compare equal.

    Spark has no normalisation function, but ships ICU4J for its collations;
    its static ``Normalizer.compose(text, false)`` is NFC and runs in the JVM
    through ``reflect``, with no Python worker.
    """
    x = _c(c)
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"),
                               x, F.lit(False))
    return F.when(x.isNotNull(), composed)


def clean_name(c: Column | str) -> Column:
    """Trimmed name with runs of white space collapsed, in Unicode NFC; case kept."""
    collapsed = F.trim(F.regexp_replace(_c(c), r"\s+", " "))
    return nfc(collapsed)


def format_report(df, spec: dict):
    """Report text of the columns named in ``spec``; other columns pass through.

    Kinds: ``money`` ('R$ 1.234,56', null as 'R$ 0,00'), ``percent`` (a
    fraction as '12,34%'), ``number`` (two decimals with a comma),
    ``millions`` / ``billions`` / ``trillions`` (the value scaled, as
    ``number``), ``period`` (yyyymm as text), and ``("truncate", n)``.
    """
    scale = {"millions": 1e6, "billions": 1e9, "trillions": 1e12}
    out = []
    for name in df.columns:
        kind = spec.get(name)
        c = F.col(name)
        if kind is None:
            out.append(c)
        elif kind == "money":
            out.append(money_text(c).alias(name))
        elif kind == "percent":
            out.append(percent_text(c).alias(name))
        elif kind == "number":
            out.append(decimal_comma(c.cast("double")).alias(name))
        elif kind in scale:
            out.append(decimal_comma(c.cast("double") / scale[kind]).alias(name))
        elif kind == "period":
            out.append(c.cast("string").alias(name))
        elif isinstance(kind, tuple) and kind[0] == "truncate":
            out.append(F.substring(c, 1, kind[1]).alias(name))
        else:
            raise ValueError(f"unknown format {kind!r} for column {name}")
    return df.select(*out)
