"""Exact two-sample KS p-values against full enumeration of orderings."""

from __future__ import annotations

import itertools
from fractions import Fraction

import pytest

from loanrisk.functions.ks_exact import exact_pvalue


def _brute(m, n, d):
    total = hits = 0
    for ones in itertools.combinations(range(m + n), m):
        chosen = set(ones)
        i = j = 0
        worst = Fraction(0)
        for k in range(m + n):
            if k in chosen:
                i += 1
            else:
                j += 1
            worst = max(worst, abs(Fraction(i, m) - Fraction(j, n)))
        total += 1
        hits += worst >= d
    return hits / total


@pytest.mark.parametrize("m,n", [(3, 2), (4, 4), (5, 3), (6, 4)])
def test_matches_enumeration(m, n):
    for num in range(1, m * n + 1):
        d = Fraction(num, m * n)
        assert exact_pvalue(float(d), m, n) == pytest.approx(_brute(m, n, d), abs=1e-12)
