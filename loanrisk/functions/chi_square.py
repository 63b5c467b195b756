"""P-values of chi-square statistics, which Spark has no built-in function for."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def chi_square_tail(statistic: float, freedom: int) -> float:
    """Probability that a chi-square variable with ``freedom`` degrees exceeds ``statistic``.

    Whole degrees of freedom have a finite sum. Its terms are added as
    logarithms, so thousands of degrees neither overflow nor vanish.
    """
    if freedom <= 0 or statistic <= 0:
        return 1.0
    half, odd = statistic / 2, freedom % 2
    powers = [i + odd / 2 for i in range(freedom // 2)]
    total = math.fsum(math.exp(s * math.log(half) - half - math.lgamma(s + 1)) for s in powers)
    return min(1.0, total + (math.erfc(math.sqrt(half)) if odd else 0.0))


@pandas_udf(DoubleType())
def chi_square_pvalue(statistic: pd.Series, freedom: pd.Series) -> pd.Series:
    """``chi_square_tail`` of each row; null where the statistic is null."""
    tails = [None if pd.isna(x) else chi_square_tail(x, int(n)) for x, n in zip(statistic, freedom)]
    return pd.Series(tails, dtype="float64")
