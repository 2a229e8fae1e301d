"""Order filters in the scan, repeated reviews, and the calendar against brute force."""

import datetime

from pyspark.sql import functions as F

from marketlens.plans import common, dashboard
from marketlens.plans.flat import flat_table
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.tables import Tables


def test_status_filter_reaches_the_scan(spark, odd):
    plan = common.valid_orders(Tables(spark, odd))._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "IsNotNull(order_status)" in pushed and "Not(In(order_status" in pushed


def test_reviews_that_differ_only_in_their_texts_both_count(spark, scratch):
    # Reviews made up for the test: the same word once as title, once as message.
    day = datetime.datetime(2018, 1, 1)
    rows = [("r1", "o1", 5, "good", None, day, day), ("r1", "o1", 5, None, "good", day, day), ("r1", "o1", 5, None, "good", day, day)]
    spark.createDataFrame(rows, RAW_SCHEMAS["reviews"]).write.parquet(f"{scratch}/two-reviews/reviews.parquet")
    assert common.review_scores(Tables(spark, f"{scratch}/two-reviews")).count() == 2


def test_calendar_covers_every_day(spark, odd):
    flat = flat_table(spark, odd).cache()
    days = {r["calendar_date"]: r for r in dashboard.calendar_dimension(spark, flat).collect()}
    assert len(days) == 366 + 365 + 365
    expected = {}
    for row in flat.where("order_date IS NOT NULL").select("order_date", "order_id", "total_item_value").collect():
        expected.setdefault(row["order_date"].date(), []).append(row)
    for day, r in days.items():
        rows = expected.get(day, [])
        values = [x["total_item_value"] for x in rows if x["total_item_value"] is not None]
        assert (r["items_sold"], r["orders"]) == (len(rows), len({x["order_id"] for x in rows}))
        assert r["revenue"] is None if not values else abs(r["revenue"] - sum(values)) < 1e-6
        assert (r["year"], r["month"], r["quarter"]) == (day.year, day.month, (day.month + 2) // 3)
        assert (r["month_label"], r["weekday"]) == (day.strftime("%b %Y"), day.strftime("%A"))


def test_measures_of_sales_rows_equal_those_of_the_full_table(spark, odd):
    flat = flat_table(spark, odd)
    for measure in (dashboard.executive_kpis, dashboard.delivery_distribution, dashboard.region_state_city_rollup):
        assert measure(spark, odd).exceptAll(measure(spark, flat)).count() == 0
    values = [r[0] for r in flat.where("delivery_days > 0 AND delivery_days < 60").select(F.col("delivery_days").cast("double")).collect()]
    found = dashboard.delivery_distribution(spark, odd).first()
    assert found["count"] == len(values) and abs(found["mean"] - sum(values) / len(values)) < 1e-9
    middle = sorted(values)[(len(values) - 1) // 2 : len(values) // 2 + 1]
    assert found["median"] == sum(middle) / len(middle)
