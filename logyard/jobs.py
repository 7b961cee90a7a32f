"""Job entry points: each takes a session and the folder holding the sales
tables, and returns the job's result as a DataFrame.

These are what a scheduler or notebook calls; the functions they wrap take
``SalesTables`` and parameters, for use inside larger plans.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.plans import best_diameter as bd
from logyard.plans import estimates as est
from logyard.plans import forecast as fc
from logyard.plans import monthly_revenue as mr
from logyard.plans import purchases as pu
from logyard.plans import quality as dq
from logyard.plans import relations as rel
from logyard.plans import refresh as rf
from logyard.plans import revenue as rv
from logyard.plans import segments as seg
from logyard.plans import weekly_units as wu
from logyard.plans.duplicates import duplicate_groups
from logyard.plans.merged_orders import merged_orders
from logyard.session import fresh_folder, report_folder
from logyard.sources.sinks import load_table, save_ordered_report
from logyard.streaming import reports as st
from logyard.sources.tables import SalesTables, load_sales_tables, read_table, table_path


def _t(spark: SparkSession, folder: str):
    return load_sales_tables(spark, folder)


# --- the three reports -------------------------------------------------------

def _label(parameters: dict) -> str:
    return ",".join(f"{name}={value}" for name, value in parameters.items())


def _saved_report(spark: SparkSession, folder: str, name: str, report: DataFrame,
                  **parameters) -> DataFrame:
    """Save ``report`` to the stable folder of its name and parameters (replacing
    the last run with the same ones) and return the rows as read back, in report order."""
    path = report_folder(spark, folder, f"{name}/{quote(_label(parameters), safe='=,')}")
    save_ordered_report(report, path)
    return load_table(spark, path, report.schema)


# Each report reads the tables in ``folder``, or ``tables`` made from them.

def report_best_diameter(spark: SparkSession, folder: str, year: int = 2018, *,
                         tables: SalesTables | None = None) -> DataFrame:
    """Best-selling diameter per log length in a year, saved as a labelled report table."""
    return _saved_report(spark, folder, "report_best_diameter",
                         bd.best_diameter(tables or _t(spark, folder), year), year=year)


def report_weekly_units(spark: SparkSession, folder: str, start: dt.date = wu.SUMMER_START,
                        end: dt.date = wu.SUMMER_END, *, tables: SalesTables | None = None) -> DataFrame:
    """Units per week of a date range (empty weeks 0) with weekly change, saved as a table."""
    return _saved_report(spark, folder, "report_weekly_units",
                         wu.weekly_units(tables or _t(spark, folder), start, end), start=start, end=end)


def report_monthly_revenue(spark: SparkSession, folder: str, length_over=10,
                           default_type: str = mr.DEFAULT_CLIENT_TYPE, *,
                           tables: SalesTables | None = None) -> DataFrame:
    """Revenue by month and client type of ship- or house-grade logs over a length, saved as a table."""
    return _saved_report(spark, folder, "report_monthly_revenue",
                         mr.monthly_revenue(tables or _t(spark, folder), length_over, default_type),
                         length_over=length_over, default_type=default_type)


#: Reports with their parameters, as ``save_report_runs`` saves them by default.
REPORT_RUNS = [
    (report_best_diameter, {"year": 2017}),
    (report_best_diameter, {"year": 2018}),
    (report_weekly_units, {"start": dt.date(2017, 6, 1), "end": dt.date(2017, 8, 31)}),
    (report_weekly_units, {"start": dt.date(2018, 6, 1), "end": dt.date(2018, 8, 31)}),
    (report_monthly_revenue, {"length_over": 10, "default_type": "retail"}),
    (report_monthly_revenue, {"length_over": 5, "default_type": "retail"}),
]


def save_report_runs(spark: SparkSession, folder: str, runs=None) -> DataFrame:
    """Save several reports, each with its parameters in a table of its own, and
    list them with their row counts and the sum of their units or revenue.

    The lines are joined to their orders once for all reports."""
    listed = []
    with merged_orders(_t(spark, folder)) as tables:
        for report, parameters in runs or REPORT_RUNS:
            saved = report(spark, folder, **parameters, tables=tables)
            summed = "revenue" if "revenue" in saved.columns else "n_items"
            listed.append(saved.agg(F.count("*").alias("n_rows"), F.sum(summed).cast("decimal(38,2)").alias("total"))
                          .select(F.lit(report.__name__).alias("report"),
                                  F.lit(_label(parameters)).alias("parameters"), "n_rows", "total"))
    return reduce(DataFrame.unionByName, listed)


# --- report variants and derived reports -------------------------------------

def best_diameter_every_year(spark: SparkSession, folder: str) -> DataFrame:
    """The best-diameter report for every calendar year with sales."""
    return bd.best_diameter_every_year(_t(spark, folder))


def cte_chain(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    """The best-diameter report's intermediate totals, each ranked in its length."""
    return bd.ranked_sizes(_t(spark, folder), year)


def result_row_ordinal(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    """A year's best-diameter report with row numbers from 0 in report order."""
    return bd.best_diameter_with_ordinal(_t(spark, folder), year)


def join_right_calendar(spark: SparkSession, folder: str, start: dt.date = wu.SUMMER_START,
                        end: dt.date = wu.SUMMER_END) -> DataFrame:
    """Unit totals on the summer-2017 week calendar, NULL for weeks without sales."""
    return wu.weekly_totals_on_calendar(_t(spark, folder), start, end)


def weekly_order_count(spark: SparkSession, folder: str, start: dt.date = wu.SUMMER_START,
                       end: dt.date = wu.SUMMER_END) -> DataFrame:
    """Distinct orders per week of summer 2017, empty weeks as 0."""
    return wu.weekly_order_count(_t(spark, folder), start, end)


def weekly_units_by_wood_type(spark: SparkSession, folder: str, start: dt.date = wu.SUMMER_START,
                              end: dt.date = wu.SUMMER_END) -> DataFrame:
    """Units per wood type and week of summer 2017 with each type's weekly change."""
    return wu.weekly_units_by_wood_type(_t(spark, folder), start, end)


def agg_sum_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Units per calendar week over every week with sales."""
    return wu.weekly_units_all_time(_t(spark, folder))


def daily_units_calendar(spark: SparkSession, folder: str, first: dt.date = dt.date(2016, 1, 1),
                         last: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Units on every day of a period, days without sales as 0."""
    return wu.daily_units(_t(spark, folder), first, last)


def derived_table(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue report's per-(line, price) relation before the length filter."""
    return mr.revenue_lines(_t(spark, folder))


def monthly_revenue_by_wood_type(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of long ship- or house-grade logs by wood type."""
    return mr.monthly_revenue_by_wood_type(_t(spark, folder))


def pivot_series(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly revenue report with one column per client type."""
    return mr.revenue_pivot(mr.monthly_revenue(_t(spark, folder)))


def monthly_revenue_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly revenue report next to the same month a year earlier."""
    return mr.revenue_year_over_year(mr.monthly_revenue(_t(spark, folder)))


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date revenue per client type, month by month."""
    return mr.revenue_year_to_date(mr.monthly_revenue(_t(spark, folder)))


def client_type_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each client type's share of its month's revenue."""
    return mr.revenue_share(mr.monthly_revenue(_t(spark, folder)))


# --- pricing and revenue rollups ---------------------------------------------

def join_price_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line paired with each price of its product in the order's year."""
    return rv.priced_lines(_t(spark, folder))


def fn_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of every (line, same-year price) pair."""
    return rv.line_revenues(_t(spark, folder))


def agg_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue per product and calendar year."""
    return rv.revenue_by_good_and_year(_t(spark, folder))


def buyer_yearly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue per registered buyer and calendar year."""
    return rv.revenue_by_buyer_and_year(_t(spark, folder))


def top_goods_by_revenue(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest all-time revenue."""
    return rv.top_goods_by_revenue(_t(spark, folder), n)


# --- purchases ---------------------------------------------------------------

def value_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each order comes to at the prices in force on its day."""
    return pu.order_values(_t(spark, folder))


def score_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers scored from 1 to 5 by how recently, how often and for how much they ordered."""
    return pu.buyer_scores(_t(spark, folder))


def duplicate_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers probably registered more than once, grouped under one id."""
    return duplicate_groups(_t(spark, folder).buyers)


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many buyers of each first month order again in later months."""
    return pu.buyer_retention(_t(spark, folder))


def goods_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought in the same order, how often, and how far above chance."""
    return pu.goods_bought_together(_t(spark, folder))


# --- base relations ----------------------------------------------------------

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines exactly as stored, read with the declared schema."""
    return read_table(spark, folder, "order_contents")


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue columns under the names the reports use."""
    return rel.catalogue_columns(_t(spark, folder))


def filter_year(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    """Orders placed in a year."""
    return rel.orders_in_year(_t(spark, folder), year)


def filter_any_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Wood types fit for ships or houses."""
    return rel.ship_or_house_grade(_t(spark, folder))


def filter_compare(spark: SparkSession, folder: str, length_over=10) -> DataFrame:
    """Products longer than a length in metres."""
    return rel.goods_longer_than(_t(spark, folder), length_over)


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with their order's buyer and time."""
    return rel.lines_with_orders(_t(spark, folder))


def join_dimension_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with product and wood-type attributes."""
    return rel.lines_with_goods_and_types(_t(spark, folder))


def join_existence(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order, product and wood type all exist."""
    return rel.lines_with_known_keys(_t(spark, folder))


def join_left_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its buyer's stored client type."""
    return rel.orders_with_client_type(_t(spark, folder))


def agg_sum_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """All-time units per log length and diameter."""
    return rel.units_by_size(_t(spark, folder))


def agg_sum_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """All-time units per wood type, 0 for types without sales."""
    return rel.units_by_wood_type(_t(spark, folder))


def window_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked within their wood type by all-time units."""
    return rel.goods_ranked_in_type(_t(spark, folder))


def window_lag_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Units per month with the change from the previous month with sales."""
    return rel.monthly_units_with_delta(_t(spark, folder))


def top1_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's largest order by units."""
    return rel.largest_order_per_buyer(_t(spark, folder))


def sort_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue ordered by length, then diameter."""
    return rel.catalogue_by_size(_t(spark, folder))


def sort_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """Units per month and wood type, best-selling type first within a month."""
    return rel.monthly_units_by_wood_type(_t(spark, folder))


def fn_extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year of every order."""
    return rel.order_years(_t(spark, folder))


def fn_trunc_week(spark: SparkSession, folder: str) -> DataFrame:
    """Monday of the week of every order."""
    return rel.order_weeks(_t(spark, folder))


def fn_trunc_month(spark: SparkSession, folder: str) -> DataFrame:
    """First day of the month of every order."""
    return rel.order_month_starts(_t(spark, folder))


def fn_format_month(spark: SparkSession, folder: str) -> DataFrame:
    """'yyyy-MM' label of every order."""
    return rel.order_month_labels(_t(spark, folder))


def fn_cast_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date of every order."""
    return rel.order_dates(_t(spark, folder))


def fn_cast_int(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's length rounded to whole metres."""
    return rel.goods_whole_lengths(_t(spark, folder))


def fn_concat_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's size label, such as '11 m 35 cm'."""
    return rel.goods_size_labels(_t(spark, folder))


def fn_coalesce(spark: SparkSession, folder: str, default_type: str = mr.DEFAULT_CLIENT_TYPE) -> DataFrame:
    """Every order's client type, a default when the buyer or type is missing."""
    return rel.orders_client_type_or_default(_t(spark, folder), default_type)


# --- data quality ------------------------------------------------------------

def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined lines to a fresh folder; return the quarantine."""
    _, quarantine = dq.split_lines(spark, _t(spark, folder), fresh_folder(spark, "line-check"))
    return quarantine


def lines_without_price(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the revenue report drops for want of a price in the order's year."""
    return dq.unpriced_lines(_t(spark, folder))


def duplicate_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Products with more than one price row in a calendar year."""
    return dq.repeated_prices(_t(spark, folder))


def backdated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders timed more than a day before the order entered just before them."""
    return dq.backdated_orders(_t(spark, folder))


def client_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored client-type spelling with its buyer and order counts."""
    return dq.client_type_spellings(_t(spark, folder))


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that have no order line."""
    return dq.orders_without_lines(_t(spark, folder))


# --- saving and refreshing reports -------------------------------------------

def sink_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save the monthly revenue report twice to a fresh folder (the second
    write replacing the first) and return what reads back."""
    report = mr.monthly_revenue(_t(spark, folder))
    path = fresh_folder(spark, "report-sink")
    rf.save_and_read_back(spark, report, path, rf.REPORT_SCHEMAS["report_monthly_revenue"])
    return rf.save_and_read_back(spark, report, path, rf.REPORT_SCHEMAS["report_monthly_revenue"])


def report_refresh_all(spark: SparkSession, folder: str, out_dir: str | None = None, year: int = 2018,
                       start: dt.date = wu.SUMMER_START, end: dt.date = wu.SUMMER_END, length_over=10,
                       default_type: str = mr.DEFAULT_CLIENT_TYPE) -> DataFrame:
    """Produce and save all three reports with their parameters; one row per report with its row count."""
    return rf.refresh_all_reports(spark, _t(spark, folder), out_dir or fresh_folder(spark, "reports"),
                                  year, start, end, length_over, default_type)


def merge_monthly_revenue(spark: SparkSession, folder: str, cutoff: int | None = None,
                          root: str | None = None) -> DataFrame:
    """Save the revenue report over orders up to ``cutoff``, merge in the
    later orders (twice, the repeat adding nothing) and return the table."""
    t = _t(spark, folder)
    if cutoff is None:
        cutoff = t.wood_orders.agg(F.percentile_approx("id", 0.8)).first()[0] or 0
    store = rf.MonthlyRevenueStore(spark, root or fresh_folder(spark, "monthly-revenue"))
    store.initial_load(t, cutoff)
    store.merge_new_orders(t)
    store.merge_new_orders(t)
    return store.read()


# --- streaming ---------------------------------------------------------------

def stream_weekly_units(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines through the weekly units aggregation and return the table."""
    lines = st.line_stream(spark, table_path(folder, "order_contents")[:-1] + "[t]")
    return st.run_weekly_units(spark, lines, _t(spark, folder), fresh_folder(spark, "weekly-stream"))


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines through the monthly revenue aggregation and return the table."""
    lines = st.line_stream(spark, table_path(folder, "order_contents")[:-1] + "[t]")
    return st.run_monthly_revenue(spark, lines, _t(spark, folder),
                               fresh_folder(spark, "revenue-stream"))


# --- estimates, forecasts and segments ---------------------------------------

def approx_distinct_buyers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers ordering in each month."""
    return est.distinct_buyers_per_month(_t(spark, folder))


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line quantity per wood type."""
    return est.quantity_percentiles(_t(spark, folder))


def approx_top_goods(spark: SparkSession, folder: str) -> DataFrame:
    """The products on at least one order line in a hundred, with their line counts."""
    return est.most_frequent_goods(_t(spark, folder))


def forecast_weekly_units(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast units for the 12 weeks after the last week with sales."""
    return fc.forecast_weekly_units(_t(spark, folder))


def infer_missing_client_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted segment of buyers without a client type, and of held-out buyers."""
    return seg.predict_missing_segments(_t(spark, folder))


def monthly_revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue report with client-type spellings folded onto segments."""
    return mr.monthly_revenue_by_segment(_t(spark, folder))


def best_diameter_two_years(spark: SparkSession, folder: str) -> DataFrame:
    """The best-diameter report with units summed over 2017 and 2018."""
    return bd.best_diameter_over_years(_t(spark, folder), 2017, 2018)


def gen_date_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every Monday from the first to the last week with orders, inclusive."""
    return wu.order_week_calendar(_t(spark, folder))


def unpriced_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue the monthly report misses for want of prices, estimated at the
    nearest year's price of each product."""
    return dq.unpriced_revenue_estimate(_t(spark, folder))
