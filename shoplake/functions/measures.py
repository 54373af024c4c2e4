"""Money sums, quartile labels and tier rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is summed as a fixed-point decimal so the total does not depend on row
# order; 18 digits keep the value in Spark's compact (long-backed) decimal form.
MONEY = DecimalType(18, 6)


def money(col: Column) -> Column:
    """A money column as an exact decimal (values with up to 6 decimal places)."""
    return col.cast(MONEY)


def money_sum(col: Column) -> Column:
    """Exact decimal sum of a double money column, returned as double; NULLs skipped."""
    return F.sum(money(col)).cast("double")


def quartile_label(x: Column, c1: Column, c2: Column, c3: Column) -> Column:
    """``Q1`` if x <= c1, ``Q2`` if <= c2, ``Q3`` if <= c3, else ``Q4`` (NULL included)."""
    return (
        F.when(x <= c1, F.lit("Q1"))
        .when(x <= c2, F.lit("Q2"))
        .when(x <= c3, F.lit("Q3"))
        .otherwise(F.lit("Q4"))
    )


# (recency, frequency, value) quartile triples and the tier they earn; every
# other triple is Bronze.
DEFAULT_TIER_RULES: tuple[tuple[tuple[str, str, str], str], ...] = (
    (("Q1", "Q4", "Q4"), "Gold"),
    (("Q2", "Q4", "Q3"), "Gold"),
    (("Q2", "Q3", "Q3"), "Silver"),
    (("Q3", "Q3", "Q2"), "Silver"),
)


def tier(
    recency_q: Column,
    frequency_q: Column,
    value_q: Column,
    rules: Sequence[tuple[tuple[str, str, str], str]] = DEFAULT_TIER_RULES,
    default: str = "Bronze",
) -> Column:
    """Tier from a rule list of quartile triples, as one CASE expression."""
    expr = None
    for (r, f, v), name in rules:
        cond = (recency_q == r) & (frequency_q == f) & (value_q == v)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def repeat_customer_flag(count: Column) -> Column:
    """``count > 1``; NULL gives false."""
    return F.coalesce(count > 1, F.lit(False))
