"""Outputs that later runs and sessions build on."""

from starmart.plans import analytics
from starmart.session import latest_version, new_version
from starmart.sources.schemas import TABLES
from starmart.streaming.feeds import transaction_trend_stream


def test_the_newest_complete_version_counts(spark):
    assert latest_version(spark, "kept", "/some/tables") is None
    written = []
    for n in range(1, 4):
        written.append(new_version(spark, "kept", "/some/tables"))
        spark.range(n).write.mode("overwrite").parquet(written[-1])
        assert latest_version(spark, "kept", "/some/tables/") == written[-1]
        assert spark.read.parquet(written[-1]).count() == n
    assert written[0] == written[2] != written[1]  # the one before the last is written over
    assert latest_version(spark, "kept", "/other/tables") is None


def test_saved_price_model_is_used_again(spark, odd_dir):
    importance = {r["Feature"]: r["Importance"] for r in analytics.price_model_feature_importance(spark, odd_dir).collect()}
    assert abs(sum(importance.values()) - 1) < 1e-6 and min(importance.values()) >= 0
    path = analytics.saved_price_model(spark, odd_dir)
    scored = analytics.score_price_model(spark, odd_dir)
    assert analytics.saved_price_model(spark, odd_dir) == path and scored.count() > 0


def test_rows_that_differ_by_a_missing_cell_count_apart(spark):
    # Made-up sales of one id: the same number once as the client and once as the commission.
    rows = [(1, 1, "1/5/2024", 7, None, 10.0), (1, 1, "1/5/2024", None, 7, 10.0), (1, 1, "1/5/2024", None, 7, 10.0)]
    trend = transaction_trend_stream(spark.createDataFrame(rows, TABLES["sale"].schema), spark.createDataFrame([], TABLES["rent"].schema))
    assert [r["Transactions"] for r in trend.collect()] == [2]
