"""Late-arrival boundaries on made-up rows."""

import datetime as dt

from fixtures import golden_tables
from ledgerline.operators.quality import late_arrival_summary
from ledgerline.sources.schemas import FACT_SALES_MONTHLY
from ledgerline.streaming.sales_stream import late_rows

MONTH = dt.date(2023, 1, 1)
MONTH_END = dt.datetime(2023, 2, 1)


def test_lateness_boundaries_and_whole_days(spark):
    loads = [
        MONTH_END + dt.timedelta(days=45),
        MONTH_END + dt.timedelta(days=45, microseconds=1),
        MONTH_END - dt.timedelta(hours=1),
        MONTH_END + dt.timedelta(days=100, hours=23),
    ]
    # made-up deliveries of one key at four instants
    feed = spark.createDataFrame([(MONTH, "P1", 1, 1, 2023, at) for at in loads], FACT_SALES_MONTHLY)
    flagged = sorted((r.loaded_at, r.lag_days) for r in late_rows(feed, 45).collect())
    assert flagged == [(loads[1], 45), (loads[3], 100)]
    summary = late_arrival_summary(golden_tables(spark).replace(fact_sales_monthly=feed), 45).collect()
    assert [(r.date, r.rows, r.late_rows, r.max_lag_days) for r in summary] == [(MONTH, 4, 2, 100)]
    early = feed.where(feed.loaded_at < MONTH_END)
    assert late_arrival_summary(golden_tables(spark).replace(fact_sales_monthly=early), 45).first().max_lag_days == -1
