"""Every job and report as a function of (spark, raw_dir), plus a command line.

``raw_dir`` is the folder holding the raw Parquet files (``vendas_bronze``,
``estoques_bronze``, ``redes_sociais_bronze``, ``produtos``, ``estados``).
Jobs that publish tables write under the session's warehouse folder
(``spark.sql.warehouse.dir``) and return what they read back from the catalog.

Command line::

    python -m vitrine.jobs sales_silver --raw-dir /data/raw --JOB_NAME nightly_sales
    spark-submit --py-files vitrine.zip vitrine/jobs.py rating_by_platform --raw-dir s3a://bucket/raw
"""

from __future__ import annotations

import argparse
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import (cross_reports, estimates, inventory_reports, lake_jobs, models, quality_reports, sales_reports,
                           silver, social_reports, star_schema, steps, storage_jobs, version_jobs)
from vitrine.sources import lake, raw
from vitrine.streaming import jobs as streams
from vitrine.streaming import stock


def _sales(spark, d):
    return silver.sales_frame(spark, d)


def _inventory(spark, d):
    return silver.inventory_frame(spark, d)


def _social(spark, d):
    return silver.social_frame(spark, d)


def _products(spark, d):
    return raw.read_raw(spark, d, raw.PRODUCTS)


def _states(spark, d):
    return raw.read_raw(spark, d, raw.STATES)


def _silver_tables(spark, d):
    return {"sales_silver": _sales(spark, d), "inventory_silver": _inventory(spark, d),
            "social_silver": _social(spark, d)}


# ---------------------------------------------------------------- silver jobs and storage

def sales_silver(spark: SparkSession, raw_dir: str, job_name: str = "sales_silver") -> DataFrame:
    """Clean raw sales into the published ``sales_silver`` table."""
    return silver.run_sales_job(spark, raw_dir, job_name=job_name)


def inventory_silver(spark: SparkSession, raw_dir: str, job_name: str = "inventory_silver") -> DataFrame:
    """Clean raw inventory readings into the published ``inventory_silver`` table."""
    return silver.run_inventory_job(spark, raw_dir, job_name=job_name)


def social_silver(spark: SparkSession, raw_dir: str, job_name: str = "social_silver") -> DataFrame:
    """Clean raw social posts into the published ``social_silver`` table."""
    return silver.run_social_job(spark, raw_dir, job_name=job_name)


def ingest_bronze(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the three raw tables unchanged as catalog tables and report columns and rows landed."""
    return storage_jobs.ingest_bronze(spark, raw_dir)


def partitioned_sales_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish sales silver partitioned by sale year and month; rows per partition."""
    return storage_jobs.partitioned_sales_silver(spark, raw_dir)


def social_silver_wider_append(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish early posts, then append later ones carrying a new comment-length column."""
    return storage_jobs.social_silver_wider_append(spark, raw_dir)


def silver_restart_recovery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rerun the three silver jobs around a stopped run; check each table holds every raw row once."""
    return storage_jobs.silver_restart_recovery(spark, raw_dir)


def sales_silver_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge yearly raw sales batches into a silver table by sale id (one batch applied twice)."""
    return storage_jobs.sales_silver_upsert(spark, raw_dir)


def latest_stock_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge yearly inventory batches, newest first, into a current-stock table per product."""
    return storage_jobs.latest_stock_upsert(spark, raw_dir)


def sales_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split cleaned sales into usable and quarantined tables; return quarantined ids and reasons."""
    return storage_jobs.sales_quarantine(spark, raw_dir)


def retail_lake_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land, clean, check and summarise the lake in one run; the published monthly product table."""
    return lake_jobs.retail_lake_refresh(spark, raw_dir)


def published_reports_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the standing reports from the published silver tables; all their numbers as one table."""
    return lake_jobs.published_reports_refresh(spark, raw_dir)


def silver_version_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row changes between two published versions of the sales table."""
    return version_jobs.silver_version_changes(spark, raw_dir)


def sales_star_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published sales table as facts with customer, product and date dimensions, joined back for reading."""
    sales_silver(spark, raw_dir)
    return star_schema.sales_star_schema(spark, _products(spark, raw_dir))


def incremental_quality_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quality metrics of the sales table, kept up to date from each yearly batch alone."""
    return version_jobs.incremental_quality_metrics(spark, raw_dir)


# ---------------------------------------------------------------- flagship and social reports

def rating_by_platform(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flagship: mean social rating per platform, two decimals, lowest first."""
    return social_reports.rating_by_platform(_social(spark, raw_dir))


def social_silver_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten rows of the published social silver table, read back from the catalog."""
    table = social_silver(spark, raw_dir)
    return quality_reports.preview(table, 10)


def social_rating_by_product(spark, raw_dir):
    """Posts, rated posts, mean rating and share of 4-5 ratings per product."""
    return social_reports.social_rating_by_product(_social(spark, raw_dir))


def rating_distribution_by_platform(spark, raw_dir):
    """Posts per rating value on each platform and their share within it."""
    return social_reports.rating_distribution_by_platform(_social(spark, raw_dir))


def reach_weighted_rating(spark, raw_dir):
    """Mean rating per product weighted by author reach, beside the plain mean."""
    return social_reports.reach_weighted_rating(_social(spark, raw_dir))


def top_posts_by_reach(spark, raw_dir):
    """The three posts with the widest author reach on each platform."""
    return social_reports.top_posts_by_reach(_social(spark, raw_dir))


def daily_posts_by_platform(spark, raw_dir):
    """Posts and total author reach per day and platform."""
    return social_reports.daily_posts_by_platform(_social(spark, raw_dir))


def monthly_rating_by_category(spark, raw_dir):
    """Posts and mean rating (two decimals) per category and month."""
    return social_reports.monthly_rating_by_category(_social(spark, raw_dir))


def product_buzz_by_month(spark, raw_dir):
    """Posts, total reach and mean rating per product and month."""
    return social_reports.product_buzz_by_month(_social(spark, raw_dir))


def comment_word_counts(spark, raw_dir):
    """Word frequencies over cleaned comments, ignoring case and Unicode form."""
    return social_reports.comment_word_counts(_social(spark, raw_dir))


def complaint_words(spark, raw_dir):
    """Per product, the words that set low-rated posts apart from high-rated ones."""
    return social_reports.complaint_words(_social(spark, raw_dir))


def rating_marker_audit(spark, raw_dir):
    """Raw comments classified by the shape of their rating marker, with shares."""
    return social_reports.rating_marker_audit(raw.read_raw(spark, raw_dir, raw.SOCIAL_RAW))


def platform_name_variants(spark, raw_dir):
    """Raw platform spellings outside the four expected names, with the likely name."""
    return social_reports.platform_name_variants(raw.read_raw(spark, raw_dir, raw.SOCIAL_RAW))


def rating_anomaly_days(spark, raw_dir):
    """Product-days whose mean rating departs from the product's usual level by over 3 z."""
    return social_reports.rating_anomaly_days(_social(spark, raw_dir))


# ---------------------------------------------------------------- sales reports

def monthly_revenue(spark, raw_dir):
    """Sales, units and revenue per calendar month."""
    return sales_reports.monthly_revenue(_sales(spark, raw_dir))


def revenue_by_state(spark, raw_dir):
    """Sales, distinct customers, revenue and revenue share per recoded state."""
    return sales_reports.revenue_by_state(_sales(spark, raw_dir))


def revenue_by_region(spark, raw_dir):
    """Sales and revenue per macro-region of the recoded state, with a raw-region cross-check."""
    return sales_reports.revenue_by_region(_sales(spark, raw_dir), _states(spark, raw_dir))


def channel_origin_mix(spark, raw_dir):
    """Sales, revenue and share of sales per channel and traffic source."""
    return sales_reports.channel_origin_mix(_sales(spark, raw_dir))


def payment_method_share(spark, raw_dir):
    """Shares of sales and revenue, and mean ticket, per payment method."""
    return sales_reports.payment_method_share(_sales(spark, raw_dir))


def top_products_by_revenue(spark, raw_dir):
    """The ten products with the highest revenue, with catalogue name and units."""
    return sales_reports.top_products_by_revenue(_sales(spark, raw_dir), _products(spark, raw_dir))


def category_revenue_share(spark, raw_dir):
    """Sales, revenue and revenue share per category after filling."""
    return sales_reports.category_revenue_share(_sales(spark, raw_dir))


def customer_summary(spark, raw_dir):
    """Sales, units, revenue, first and last purchase and mean rating per customer."""
    return sales_reports.customer_summary(_sales(spark, raw_dir))


def top_customers(spark, raw_dir):
    """The twenty customers with the highest revenue, with their most frequent name and state."""
    return sales_reports.top_customers(_sales(spark, raw_dir))


def age_band_sales(spark, raw_dir):
    """Sales, revenue and mean rating per ten-year age band."""
    return sales_reports.age_band_sales(_sales(spark, raw_dir))


def rating_by_gender(spark, raw_dir):
    """Rated sales and mean purchase rating per customer gender."""
    return sales_reports.rating_by_gender(_sales(spark, raw_dir))


def hourly_sales_profile(spark, raw_dir):
    """Sales and revenue per hour of the sale time."""
    return sales_reports.hourly_sales_profile(_sales(spark, raw_dir))


def weekday_sales_profile(spark, raw_dir):
    """Sales, revenue and active days per ISO weekday."""
    return sales_reports.weekday_sales_profile(_sales(spark, raw_dir))


def repeat_customer_share(spark, raw_dir):
    """Customers who bought on two or more days, as a count and a share."""
    return sales_reports.repeat_customer_share(_sales(spark, raw_dir))


def customer_cohort_retention(spark, raw_dir):
    """Share of each first-purchase month's customers who buy again in every later month."""
    return sales_reports.customer_cohort_retention(_sales(spark, raw_dir))


def sales_dashboard_cube(spark, raw_dir):
    """Every subtotal of sales by month, category, state and channel, from the freshly published sales table."""
    sales_silver(spark, raw_dir)
    return sales_reports.sales_dashboard_cube(spark.table("sales_silver"))


def customer_master(spark, raw_dir):
    """One clean record per customer, published as a catalog table, from the freshly published sales table."""
    sales_silver(spark, raw_dir)
    return lake.publish(sales_reports.customer_master(spark.table("sales_silver")), "customer_master",
                        lake.default_table_path(spark, "gold", "customer_master"))


def inventory_quality_ruleset(spark, raw_dir):
    """Outcome of the declared quality rules of the inventory silver table."""
    return quality_reports.inventory_quality_ruleset(_inventory(spark, raw_dir), _products(spark, raw_dir))


def sales_quality_ruleset(spark, raw_dir):
    """Outcome of the declared quality rules of the sales silver table."""
    return quality_reports.sales_quality_ruleset(_sales(spark, raw_dir), _products(spark, raw_dir), _states(spark, raw_dir))


def daily_revenue_running_total(spark, raw_dir):
    """Revenue per sale day with its running total."""
    return sales_reports.daily_revenue_running_total(_sales(spark, raw_dir))


def category_month_growth(spark, raw_dir):
    """Month-over-month revenue growth per category."""
    return sales_reports.category_month_growth(_sales(spark, raw_dir))


def price_spread_by_product(spark, raw_dir):
    """Unit price count, range, mean, spread and non-positive prices per product."""
    return sales_reports.price_spread_by_product(_sales(spark, raw_dir))


def customer_attribute_conflicts(spark, raw_dir):
    """Customers whose rows disagree on name, gender, age or state."""
    return sales_reports.customer_attribute_conflicts(_sales(spark, raw_dir))


def unmapped_state_values(spark, raw_dir):
    """Raw state values the recoding cannot map, with the code after normalising text."""
    return sales_reports.unmapped_state_values(raw.read_raw(spark, raw_dir, raw.SALES_RAW), _states(spark, raw_dir))


def unknown_products(spark, raw_dir):
    """Raw product names not in the catalogue, with their ids and a likely catalogue match."""
    return sales_reports.unknown_products(raw.read_raw(spark, raw_dir, raw.SALES_RAW), _products(spark, raw_dir))


def sales_category_on_day(spark, raw_dir):
    """Every sale with the category its product had on the day of the sale."""
    return sales_reports.category_on_day(raw.read_raw(spark, raw_dir, raw.SALES_RAW),
                                         raw.read_raw(spark, raw_dir, raw.CATEGORY_PERIODS))


def duplicate_customers(spark, raw_dir):
    """Customer accounts that probably belong to one person whose name is spelt slightly differently."""
    return sales_reports.duplicate_customers(sales_reports.customer_master(_sales(spark, raw_dir)))


# ---------------------------------------------------------------- inventory reports

def latest_stock_per_product(spark, raw_dir):
    """Each product's most recent reading: date, time and units in stock."""
    return inventory_reports.latest_stock_per_product(_inventory(spark, raw_dir), _products(spark, raw_dir))


def daily_closing_stock(spark, raw_dir):
    """Closing stock, readings, units received and sold per product and day."""
    return inventory_reports.daily_closing_stock(_inventory(spark, raw_dir))


def stockout_days(spark, raw_dir):
    """Days each product closed at or below zero stock, with the first and last such day."""
    return inventory_reports.stockout_days(_inventory(spark, raw_dir))


def inventory_turnover(spark, raw_dir):
    """Units sold, mean stock and turnover per product."""
    return inventory_reports.inventory_turnover(_inventory(spark, raw_dir))


def stock_flow_gaps(spark, raw_dir):
    """Consecutive readings checked against units received and sold, summarised per product."""
    return inventory_reports.stock_flow_gaps(_inventory(spark, raw_dir))


def inventory_bad_dates(spark, raw_dir):
    """Raw inventory date texts the strict rule rejects, grouped by shape."""
    return inventory_reports.inventory_bad_dates(raw.read_raw(spark, raw_dir, raw.INVENTORY_RAW))


def inventory_name_repairs(spark, raw_dir):
    """Inventory product names unknown to the catalogue, with a suggested name."""
    return inventory_reports.inventory_name_repairs(_inventory(spark, raw_dir), _products(spark, raw_dir))


def monthly_units_by_category(spark, raw_dir):
    """Units received and sold and mean stock per category and month."""
    return inventory_reports.monthly_units_by_category(_inventory(spark, raw_dir))


# ---------------------------------------------------------------- cross-table reports

def product_overview(spark, raw_dir):
    """One row per catalogue product: units, revenue, both ratings, posts and latest stock."""
    return cross_reports.product_overview(_sales(spark, raw_dir), _social(spark, raw_dir),
                                          _inventory(spark, raw_dir), _products(spark, raw_dir))


def replenishment_plan(spark, raw_dir):
    """Per catalogue product, how long the stock lasts and how many units to order for 30 days."""
    return cross_reports.replenishment_plan(_sales(spark, raw_dir), _inventory(spark, raw_dir), _products(spark, raw_dir))


def oversold_sales(spark, raw_dir):
    """Sales of more units than the latest earlier stock reading showed."""
    return cross_reports.oversold_sales(_sales(spark, raw_dir), _inventory(spark, raw_dir))


def sold_units_reconciliation(spark, raw_dir):
    """Units sold per product and day from sales beside the inventory readings."""
    return cross_reports.sold_units_reconciliation(_sales(spark, raw_dir), _inventory(spark, raw_dir))


def category_consistency(spark, raw_dir):
    """Rows of the three silver tables whose category contradicts the catalogue."""
    return cross_reports.category_consistency(_sales(spark, raw_dir), _inventory(spark, raw_dir),
                                              _social(spark, raw_dir), _products(spark, raw_dir))


def buzz_sales_correlation(spark, raw_dir):
    """Correlation of monthly posts and monthly units sold per catalogue product."""
    return cross_reports.buzz_sales_correlation(_sales(spark, raw_dir), _social(spark, raw_dir),
                                                _products(spark, raw_dir))


def daily_sales_vs_posts(spark, raw_dir):
    """Sales count and revenue beside posts and their mean rating, per day."""
    return cross_reports.daily_sales_vs_posts(_sales(spark, raw_dir), _social(spark, raw_dir))


def product_pair_affinity(spark, raw_dir):
    """The twenty product pairs bought by the most customers."""
    return cross_reports.product_pair_affinity(_sales(spark, raw_dir))


# ---------------------------------------------------------------- quality and inspection

def social_quality_ruleset(spark, raw_dir):
    """The 24 declared quality rules on the social silver table, one outcome per rule."""
    return quality_reports.social_quality_ruleset(_social(spark, raw_dir))


def social_rule_violations(spark, raw_dir):
    """Which posts break which row-level rules of the social ruleset."""
    return quality_reports.social_rule_violations(_social(spark, raw_dir))


def example_rules_check(spark, raw_dir):
    """Column count above ten and 40-80% completeness on each silver table."""
    return quality_reports.example_rules_check(_silver_tables(spark, raw_dir))


def rule_suggestions(spark, raw_dir):
    """Quality rules with bounds derived from each silver table's own statistics."""
    return quality_reports.rule_suggestions(spark, _silver_tables(spark, raw_dir))


def id_uniqueness_report(spark, raw_dir):
    """Rows, distinct ids, single ids and uniqueness of each silver table's id."""
    return quality_reports.id_uniqueness_report({
        "sales_silver": (_sales(spark, raw_dir), "id_venda"),
        "inventory_silver": (_inventory(spark, raw_dir), "id_estoque"),
        "social_silver": (_social(spark, raw_dir), "id_social")})


def redelivered_rows(spark, raw_dir):
    """Ids arriving on several raw rows, with copies and distinct versions."""
    return quality_reports.redelivered_rows({
        "sales": (raw.read_raw(spark, raw_dir, raw.SALES_RAW), "ID_venda"),
        "inventory": (raw.read_raw(spark, raw_dir, raw.INVENTORY_RAW), "ID_estoque"),
        "social": (raw.read_raw(spark, raw_dir, raw.SOCIAL_RAW), "ID_social")})


def column_profile(spark, raw_dir):
    """Position, type, non-NULL count and row count of every raw and silver column."""
    tables = {"sales_bronze": raw.read_raw(spark, raw_dir, raw.SALES_RAW),
              "inventory_bronze": raw.read_raw(spark, raw_dir, raw.INVENTORY_RAW),
              "social_bronze": raw.read_raw(spark, raw_dir, raw.SOCIAL_RAW),
              **_silver_tables(spark, raw_dir)}
    return quality_reports.column_profile(tables)


def sales_fill_null_check(spark, raw_dir):
    """NULL counts per sales column before and after cleaning."""
    return quality_reports.sales_fill_null_check(raw.read_raw(spark, raw_dir, raw.SALES_RAW), _sales(spark, raw_dir))


def mapping_validation(spark, raw_dir):
    """Status of every source column the silver jobs read, against the raw schemas."""
    return quality_reports.mapping_validation(spark, quality_reports.raw_schemas_of(spark, raw_dir))


def sales_bronze_tail(spark, raw_dir):
    """Raw sales rows with the five greatest sale ids."""
    return quality_reports.bronze_tail(raw.read_raw(spark, raw_dir, raw.SALES_RAW), "ID_venda")


def inventory_bronze_tail(spark, raw_dir):
    """Raw inventory readings with the five greatest reading ids."""
    return quality_reports.bronze_tail(raw.read_raw(spark, raw_dir, raw.INVENTORY_RAW), "ID_estoque")


def social_bronze_tail(spark, raw_dir):
    """Raw social posts with the five greatest post ids, full comments."""
    return quality_reports.bronze_tail(raw.read_raw(spark, raw_dir, raw.SOCIAL_RAW), "ID_social")


def monthly_drift_alerts(spark, raw_dir):
    """Silver columns whose values are spread differently than in the month before."""
    return quality_reports.monthly_drift_alerts(_silver_tables(spark, raw_dir))


def column_dependencies(spark, raw_dir):
    """Silver columns that decide another column, to suggest consistency rules."""
    return quality_reports.column_dependencies(_silver_tables(spark, raw_dir))


# ---------------------------------------------------------------- estimates and models

def approx_customers_by_state(spark, raw_dir):
    """Distinct customers per state estimated with HyperLogLog, beside exact row counts."""
    return estimates.approx_customers_by_state(_sales(spark, raw_dir))


def approx_price_quantiles(spark, raw_dir):
    """Median, 90th and 99th percentile unit price per category from quantile summaries."""
    return estimates.approx_price_quantiles(_sales(spark, raw_dir))


def approx_reach_percentiles(spark, raw_dir):
    """Median and 95th percentile author reach per platform from quantile summaries."""
    return estimates.approx_reach_percentiles(_social(spark, raw_dir))


def sampled_platform_rating(spark, raw_dir):
    """Mean rating per platform from a 10% sample of posts chosen by post id."""
    return estimates.sampled_platform_rating(_social(spark, raw_dir))


def approx_top_products_by_posts(spark, raw_dir):
    """Products on at least 5% of posts with approximate counts, in one sketch pass."""
    return estimates.approx_top_products_by_posts(_social(spark, raw_dir))


def customer_segments(spark, raw_dir):
    """K-means segments of customers by recency, frequency and spend."""
    return models.customer_segments(_sales(spark, raw_dir))


def product_recommendations(spark, raw_dir):
    """Five unbought products per customer from implicit-feedback ALS."""
    return models.product_recommendations(_sales(spark, raw_dir))


def rating_from_comment_model(spark, raw_dir):
    """Ratings predicted from marker-free comment text for held-out and unlabelled posts."""
    predictions, _ = models.rating_predictions_with_accuracy(
        models.rated_comments(raw.read_raw(spark, raw_dir, raw.SOCIAL_RAW)))
    return predictions


def demand_forecast(spark, raw_dir):
    """Units per product for each of the next four weeks from a least-squares trend."""
    return models.demand_forecast(_sales(spark, raw_dir))


# ---------------------------------------------------------------- streams over the raw folder

def _arriving(raw_dir: str, table: str) -> str:
    """Path of a raw table for streaming reads: a folder of part files, or (through the pattern) one file."""
    return f"{raw_dir.rstrip('/')}/{table}.parque[t]"


def social_silver_stream(spark, raw_dir):
    """Clean arriving raw posts into a silver table, resuming after stops."""
    out = streams.social_cleaned(spark, _arriving(raw_dir, raw.SOCIAL_RAW))
    return streams.run_append(out, "social_silver_stream", streams.stream_home(spark, "social_silver", raw_dir, out))


def social_dedup_stream(spark, raw_dir):
    """Clean arriving raw posts keeping each post id once, across restarts."""
    out = streams.dedup_posts(streams.social_cleaned(spark, _arriving(raw_dir, raw.SOCIAL_RAW)))
    return streams.run_append(out, "social_dedup_stream", streams.stream_home(spark, "social_dedup", raw_dir, out))


def platform_rating_stream(spark, raw_dir):
    """Live per-platform posts, rated posts and mean rating from arriving posts."""
    out = streams.platform_rating(streams.social_cleaned(spark, _arriving(raw_dir, raw.SOCIAL_RAW)))
    return streams.run_complete(out, "platform_rating_live", streams.stream_home(spark, "platform_rating", raw_dir, out))


def daily_revenue_stream(spark, raw_dir):
    """Live revenue per sale date from arriving sales, each sale id counted once."""
    out = streams.daily_revenue(streams.sales_cleaned(spark, _arriving(raw_dir, raw.SALES_RAW), _states(spark, raw_dir),
                                                      _products(spark, raw_dir)))
    return streams.run_complete(out, "daily_revenue_live", streams.stream_home(spark, "daily_revenue", raw_dir, out))


def live_stock_stream(spark, raw_dir):
    """Expected stock per product: its latest reading less the sales made since, kept up to date as both arrive."""
    sales = streams.sales_cleaned(spark, _arriving(raw_dir, raw.SALES_RAW), _states(spark, raw_dir), _products(spark, raw_dir))
    inventory = streams.inventory_cleaned(spark, _arriving(raw_dir, raw.INVENTORY_RAW))
    return stock.run_live_stock(sales, inventory, "live_stock", streams.stream_home(spark, "live_stock", raw_dir))


def stockout_alert_stream(spark, raw_dir):
    """One alert per distinct arriving reading at or below zero stock."""
    out = streams.stockout_alerts(streams.inventory_cleaned(spark, _arriving(raw_dir, raw.INVENTORY_RAW)))
    return streams.run_append(out, "stockout_alerts", streams.stream_home(spark, "stockout_alerts", raw_dir, out))


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: fn for name, fn in globals().items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == __name__
    and name not in ("main",)
} | {
    name: fn for name, fn in vars(steps).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == steps.__name__
}


def main(argv: list[str] | None = None) -> None:
    """Command line: run one job or report on a raw folder and print its result."""
    from vitrine import session
    ap = argparse.ArgumentParser(prog="vitrine.jobs", description="Run one vitrine job or report.")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--raw-dir", required=True, help="folder holding the raw Parquet files")
    ap.add_argument("--JOB_NAME", dest="job_name", default=None, help="name shown for the Spark jobs")
    ap.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = ap.parse_args(argv)
    spark = session.build(app_name=args.job_name or args.job)
    fn = JOBS[args.job]
    if args.job in ("sales_silver", "inventory_silver", "social_silver") and args.job_name:
        df = fn(spark, args.raw_dir, job_name=args.job_name)
    else:
        df = fn(spark, args.raw_dir)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
