"""Reports with parameters of their own, run together and one by one."""

import datetime as dt
import os

from logyard import jobs

PARAMETERS = {"year": 2017, "start": dt.date(2018, 3, 1), "end": dt.date(2018, 4, 30), "length_over": 5,
              "default_type": "traders"}


def test_refresh_passes_every_parameter_on(spark, sf0001, scratch):
    counts = {r.report: r.n_rows for r in jobs.report_refresh_all(spark, sf0001, scratch, **PARAMETERS).collect()}
    alone = {"report_best_diameter": ["year"], "report_weekly_units": ["start", "end"],
             "report_monthly_revenue": ["length_over", "default_type"]}
    for name, taken in alone.items():
        rows = getattr(jobs, name)(spark, sf0001, **{key: PARAMETERS[key] for key in taken}).collect()
        assert spark.read.parquet(os.path.join(scratch, name)).collect() == rows and counts[name] == len(rows)
        assert rows != getattr(jobs, name)(spark, sf0001).collect()


def test_small_jobs_take_their_limits(spark, sf0001):
    assert jobs.filter_year(spark, sf0001, 2017).collect() != jobs.filter_year(spark, sf0001).collect()
    assert jobs.filter_compare(spark, sf0001, 5).count() > jobs.filter_compare(spark, sf0001).count()
    assert jobs.top_goods_by_revenue(spark, sf0001, 3).count() == 3
    first, last = dt.date(2018, 1, 1), dt.date(2018, 1, 31)
    assert jobs.daily_units_calendar(spark, sf0001, first, last).count() == 31
    assert jobs.join_right_calendar(spark, sf0001, first, last).count() == 5
