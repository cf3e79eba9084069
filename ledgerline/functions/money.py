"""Money is summed exactly, to the cent, and returned as a double."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Each amount is taken to the cent (half-up) before it is added, so a sum
# does not depend on the order or partitioning of its inputs.
CENTS = T.DecimalType(18, 2)
#: Room for the sum of very many of them.
SUMMED_CENTS = T.DecimalType(30, 2)



def parts(amount: Column) -> Column:
    """An amount as ``exact`` cents and a ``large`` double, one of which is 0.

    Amounts from 1e16 on hold no cents as doubles and fit no decimal number, so
    they are kept apart: one of them neither stops a total nor blurs the cents
    of the others.
    """
    exact = amount.try_cast(CENTS)
    return F.struct(
        F.coalesce(exact, F.lit(0).cast(CENTS)).cast(SUMMED_CENTS).alias("exact"),
        F.when(exact.isNull(), amount).otherwise(0.0).alias("large"),
    )


def combine(change: Callable[..., Column], *amounts: Column) -> Column:
    """Apply ``change`` (a sum, a difference) to both :func:`parts` of some amounts."""
    return F.struct(
        change(*(amount["exact"] for amount in amounts)).cast(SUMMED_CENTS).alias("exact"),
        change(*(amount["large"] for amount in amounts)).alias("large"),
    )


def value(amount: Column) -> Column:
    """The double that some :func:`parts` stand for."""
    return amount["exact"].cast(T.DoubleType()) + amount["large"]


def sum_money(amount: Column) -> Column:
    """Exact sum of amounts taken to the cent, as a double.

    Amounts too large for an exact number (from 1e16) hold no cents as doubles;
    they are added as such, so that one of them does not stop a total.
    """
    cents = amount.try_cast(CENTS)
    exact = F.sum(cents).cast(T.DoubleType())
    large = F.sum(F.when(cents.isNull(), amount))
    return F.coalesce(exact + large, exact, large)

