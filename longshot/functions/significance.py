"""P-value expressions backed by the Commons Math library that ships with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _special_function(class_name: str, method: str, *arguments: Column) -> Column:
    qualified_name = F.lit(f"org.apache.commons.math3.special.{class_name}")
    return F.reflect(
        qualified_name,
        F.lit(method),
        *(argument.cast("double") for argument in arguments),
    ).cast("double")


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or null if the statistic is null."""
    return F.when(
        statistic.isNotNull(),
        _special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2),
    )


def t_test_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic, or null if the statistic is null."""
    p_value = _special_function(
        "Beta",
        "regularizedBeta",
        dof / (dof + statistic * statistic),
        dof / 2,
        F.lit(0.5),
    )
    return F.when(statistic.isNotNull(), p_value)
