"""Column expressions used across the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrisk import config


def flag(condition: Column) -> Column:
    """1 when ``condition`` is true, 0 when it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; every other value is kept."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def text_array(values: Sequence[str]) -> Column:
    """A constant array of strings, one expression however many there are."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def decision(p: Column, approve_below: float = config.APPROVE_BELOW,
             review_below: float = config.REVIEW_BELOW) -> Column:
    """Decision band of an unrounded probability; null stays null."""
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < approve_below, F.lit("APPROVE"))
        .when(p < review_below, F.lit("REVIEW"))
        .otherwise(F.lit("REJECT"))
    )


def risk_score(p: Column) -> Column:
    """floor(300 + (1 - p) * 550) as an int; higher is safer."""
    return F.floor(F.lit(float(config.SCORE_MIN)) + (F.lit(1.0) - p) * F.lit(float(config.SCORE_SPAN))).cast("int")


def round4(col: Column) -> Column:
    """Round half to even at 4 places, as Python's ``round`` does."""
    return F.bround(col, 4)


def ks_pvalue(ks: Column, n1: Column, n2: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided KS p-value with Stephens' small-sample correction.

    L = (sqrt(m) + 0.12 + 0.11 / sqrt(m)) * D with m = n1 * n2 / (n1 + n2);
    p = 2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 L^2), clamped to [0, 1], and 1 when L < 0.2.
    """
    m = n1.cast("double") * n2.cast("double") / (n1 + n2).cast("double")
    lam = (F.sqrt(m) + F.lit(0.12) + F.lit(0.11) / F.sqrt(m)) * ks
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k.cast("double") * k.cast("double") * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(ks.isNull(), F.lit(None).cast("double")).when(lam < 0.2, F.lit(1.0)).otherwise(p)


def drift_status(p_value: Column, alpha: float = config.DRIFT_ALPHA) -> Column:
    return F.when(p_value < alpha, F.lit(config.DRIFT_STATUS_DRIFT)).otherwise(F.lit(config.DRIFT_STATUS_OK))
