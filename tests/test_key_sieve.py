"""Test prefiltering, semi joins and anti joins when the key set is too large to broadcast."""

import pytest

from marginbook.operators.skew import semi_join, anti_join, prefilter_by_keys
from marginbook.runtime.session import HOT_KEY_ROWS, SMALL_INPUT_BYTES, configured
from tests.builders import sorted_rows


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_prefilter_drops_most_unmatched_rows_and_preserves_join_results(
    spark, key_type
):
    key_expr = "CASE WHEN id < 10 THEN NULL WHEN id < 1000 THEN 0 ELSE id END"
    df = spark.range(20_000).selectExpr("id", f"{key_type}({key_expr}) AS key")
    keys_df = df.filter("id % 20 = 0").select("key")
    keys_df = spark.createDataFrame(keys_df.toArrow())
    with configured(spark, {SMALL_INPUT_BYTES: 2000, HOT_KEY_ROWS: 100}):
        assert prefilter_by_keys(df, keys_df, "key").count() < 4000
        assert sorted_rows(semi_join(df, keys_df, "key"), "id") == sorted_rows(
            df.join(keys_df, "key", "semi"), "id"
        )
        assert sorted_rows(anti_join(df, keys_df, "key"), "id") == sorted_rows(
            df.join(keys_df, "key", "anti"), "id"
        )
