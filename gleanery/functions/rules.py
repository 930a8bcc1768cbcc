"""Association rule metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def confidence(support: Column | str, antecedent_support: Column | str) -> Column:
    """Return the fraction of baskets with the antecedent that also contain the consequent."""
    return F.try_divide(support, antecedent_support)


def interest(
    rule_confidence: Column, consequent_support: Column | str, num_baskets: int
) -> Column:
    """Return the confidence minus the consequent's relative support. The result may be negative."""
    return rule_confidence - F.try_divide(consequent_support, F.lit(num_baskets))
