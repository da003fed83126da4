"""Money arithmetic.

Amounts are stored as doubles holding whole cents.  Summing doubles in
whatever order the shuffle delivers them gives totals that differ in the
last bits between runs; summing exact cents as decimals and converting
the total once makes every money report reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def to_cents(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(CENTS)


def cents_sum(c) -> Column:
    """Sum of non-null amounts as exact cents, returned as double (null if none)."""
    return F.sum(to_cents(c)).cast("double")
