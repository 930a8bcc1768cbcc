"""Reports with a fixed set of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def compute_summary_rows(
    df: DataFrame, summaries: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Compute one row per summary, each a mapping of column names to SQL aggregates over ``df``.

    All summaries are computed in a single pass. Unlike a grouped aggregation, this returns rows
    even when the input is empty.
    """
    structs = [
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in summary.items())})"
        for summary in summaries
    ]
    return df.selectExpr(f"array({', '.join(structs)}) AS report").selectExpr(
        "inline(report)"
    )
