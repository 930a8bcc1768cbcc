"""Column expressions for formatting job output as text lines."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Downstream consumers of the reports parse these line formats.
PAIR_TEMPLATE = "(%s,%s)"
COORDINATE_TEMPLATE = "((%s,%s,%s),%s)"
PREDICTION_TEMPLATE = "Rating for Item:%s by userID : %s is -> %s"
ITEMSET_TOTAL_TEMPLATE = "Total number of frequent k=%s pairs are %s"
RULE_TEMPLATE = "{ Association Rule : %s}->%s with confidence : %s and interest : %s"


def _format_template(template: str, *values: Column | str) -> Column:
    """Fill in ``%s`` placeholders, avoiding the per-row template parsing of ``format_string``."""
    first, *rest = map(F.lit, template.split("%s"))
    return F.concat_ws("", first, *chain.from_iterable(zip(values, rest, strict=True)))


def _escape_line_breaks(text: Column) -> Column:
    """Escape line breaks, which can appear in IDs."""
    return F.replace(
        F.replace(text, F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r")
    )


def format_pair(key: Column | str, value: Column | str) -> Column:
    """Format a pair as ``(key,value)``."""
    return _format_template(PAIR_TEMPLATE, key, value)


def format_coordinate() -> Column:
    """Format a row from ``to_coordinates`` as text."""
    return _format_template(COORDINATE_TEMPLATE, "label", "row_idx", "col_idx", "value")


def format_prediction() -> Column:
    """Format an observed or predicted rating as text."""
    return _escape_line_breaks(
        _format_template(PREDICTION_TEMPLATE, "item_id", "user_id", "rating")
    )


def format_itemset_total() -> Column:
    """Format the count of ``frequent`` itemsets of size ``k`` as text."""
    return _format_template(ITEMSET_TOTAL_TEMPLATE, "k", "frequent")


def format_rule() -> Column:
    """Format an association rule with its confidence and interest as text."""
    antecedent = F.array_join("antecedent", ",")
    return _escape_line_breaks(
        _format_template(
            RULE_TEMPLATE, antecedent, "consequent", "confidence", "interest"
        )
    )


def format_result_json(*extra_cols: Column | str) -> Column:
    """Format a scored post as JSON with ``Tweet``, ``ratings``, ``place`` and ``extra_cols``."""
    fields = F.struct(F.col("tweet").alias("Tweet"), "ratings", "place", *extra_cols)
    return F.to_json(fields, {"timeZone": "UTC"})
