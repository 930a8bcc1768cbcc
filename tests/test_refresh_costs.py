"""Test that refreshing frequent itemsets shuffles and writes only the ID columns."""

from gleanery.jobs.baskets import itemset_table
from gleanery.sources.scratch import store
from gleanery.sources.tables import SCHEMAS
from tests.costs import measured
from tests.support import assert_rows_equal, settings


def test_refresh_does_not_shuffle_or_write_rating_and_timestamp_columns(
    spark, tmp_path
):
    # Use long hashes as synthetic timestamps so they would stand out in the shuffled and written bytes.
    input_df = spark.range(6_000).selectExpr(
        "string(id DIV 60) AS user_id",
        "string(id % 2) AS item_id",
        "3D AS rating",
        "sha2(string(id), 512) AS ts",
    )
    ratings = store(input_df)
    lines = spark.createDataFrame([("a.csv", 1, "0,1,4,5")], SCHEMAS["rating_lines"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        _, refreshed_itemsets = itemset_table(spark, str(tmp_path)).refresh(
            ratings, lines
        )
    assert_rows_equal(refreshed_itemsets, [(("0", "1"), 2, 100)])
    assert metrics.shuffled_bytes + metrics.written_bytes < 6_000 * 128
