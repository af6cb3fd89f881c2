"""Vectorised Python kernels run inside pandas UDFs.

This module imports only the standard library, numpy and pandas, and it is
registered to be pickled by value: the functions travel inside the UDF to the
executors, which therefore need no copy of this package installed.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle


def chi2_upper_tail(x: float, dof: float) -> float:
    """P(X >= x) for X ~ chi-square(dof): the regularised upper gamma Q(dof/2, x/2)."""
    if x is None or dof is None or math.isnan(x) or math.isnan(dof) or dof <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    a, z = dof / 2.0, x / 2.0
    log_prefix = a * math.log(z) - z - math.lgamma(a)
    if z < a + 1.0:
        # Series for the lower regularised gamma P; Q = 1 - P.
        term = total = 1.0 / a
        n = a
        for _ in range(10_000):
            n += 1.0
            term *= z / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_prefix))
    # Continued fraction for Q (modified Lentz).
    tiny = 1e-300
    b = z + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, math.exp(log_prefix) * h)


def chi2_upper_tail_series(chi2: pd.Series, dof: pd.Series) -> pd.Series:
    """Element-wise :func:`chi2_upper_tail` over two aligned series."""
    values = [
        chi2_upper_tail(float(x), float(k)) if pd.notna(x) and pd.notna(k) else None
        for x, k in zip(chi2, dof)
    ]
    return pd.Series(values, dtype="float64")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
