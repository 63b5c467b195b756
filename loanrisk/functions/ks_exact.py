"""Exact two-sided p-value of the two-sample Kolmogorov-Smirnov statistic.

For samples of sizes ``m`` and ``n`` without ties, under the null
hypothesis every ordering of the pooled sample is equally likely, so the
ordering is a random lattice path from (0, 0) to (m, n). The statistic
is below ``d`` exactly when every point (i, j) on the path has
``|i / m - j / n| < d``. The probability of staying inside that band is
computed by stepping along anti-diagonals, where the walk moves right with
probability ``(m - i) / (m + n - i - j)``; the p-value is one minus it.
Working with probabilities instead of path counts keeps every number in
[0, 1], so large samples do not overflow.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest sample size for which the exact distribution is used; larger
# samples use the asymptotic series.
EXACT_MAX_N = 10000


def inside_probability(m: int, n: int, h: int) -> float:
    """P(max over the path of |i n - j m| < h) for a uniform random path from (0, 0) to (m, n)."""
    if h <= 0:
        return 0.0
    prob = np.zeros(m + 1)
    prob[0] = 1.0
    i = np.arange(m + 1)
    for k in range(1, m + n + 1):
        j_prev = (k - 1) - i
        valid_prev = (j_prev >= 0) & (j_prev <= n)
        remaining = m + n - (k - 1)
        p_right = np.where(valid_prev, (m - i) / remaining, 0.0)
        p_up = np.where(valid_prev, (n - j_prev) / remaining, 0.0)
        nxt = prob * p_up
        nxt[1:] += (prob * p_right)[:-1]
        j = k - i
        inside = (j >= 0) & (j <= n) & (np.abs(i * n - j * m) < h)
        prob = np.where(inside, nxt, 0.0)
    return float(prob[m])


def exact_pvalue(d: float, m: int, n: int) -> float:
    """Exact two-sided p-value P(D >= d) for sample sizes ``m`` and ``n``."""
    if m <= 0 or n <= 0 or d is None or np.isnan(d):
        return float("nan")
    h = int(round(d * m * n))
    return float(min(1.0, max(0.0, 1.0 - inside_probability(m, n, h))))


@F.pandas_udf(T.DoubleType())
def exact_pvalue_udf(d: pd.Series, m: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([exact_pvalue(a, int(b), int(c)) for a, b, c in zip(d, m, n)], dtype=float)


def exact_ks_pvalue(ks: Column, n1: Column, n2: Column) -> Column:
    """Exact p-value column (one small computation per feature row, not per data row)."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return exact_pvalue_udf(ks, n1, n2)
