"""Scalar column helpers: encodings, names, thresholds and time buckets."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# Product quality letters and their ordinal codes.
TYPE_CODES = {"L": 0, "M": 1, "H": 2}


def encode_type_strict(col: Column) -> Column:
    """L=0, M=1, H=2 by exact match; any other value raises, naming it."""
    expr = None
    for letter, code in TYPE_CODES.items():
        expr = (F.when(col == letter, F.lit(code)) if expr is None
                else expr.when(col == letter, F.lit(code)))
    bad = F.concat(F.lit("unknown product type: "),
                   F.coalesce(F.concat(F.lit("'"), col, F.lit("'")), F.lit("null")))
    return expr.otherwise(F.raise_error(bad)).cast("int")


def encode_type_default(col: Column, default: int = 0) -> Column:
    """L=0, M=1, H=2 by exact match; null or anything else gives ``default``."""
    mapping = F.create_map(*[x for k, v in TYPE_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, col), F.lit(default)).cast("int")


def sanitize_name(name: str) -> str:
    """Drop '[', ']' and '<', then turn spaces into underscores."""
    return re.sub(r"[\[\]<]", "", name).replace(" ", "_")


def above_threshold(prob: Column, threshold: float = 0.5) -> Column:
    """1 when prob is strictly above the threshold; NaN and null give 0."""
    return F.when(~F.isnan(prob) & (prob > F.lit(threshold)), 1).otherwise(0).cast("int")


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(col, places)


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the tumbling UTC period of ``seconds`` holding ts (epoch aligned)."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def is_finite(col: Column) -> Column:
    """Not null, not NaN and not infinite."""
    return F.coalesce(F.abs(col) < F.lit(float("inf")), F.lit(False))
