"""Job entry points over a data folder.

Every function here takes a Spark session and the folder that holds the source tables
(one Parquet table per name, see ``shelfwise.sources.tables``), reads what it needs and
returns a DataFrame. Read-only jobs only plan their work when called; the work itself runs
when the caller acts on the result. Jobs that publish files do their writes when called, under a new folder of
the session's shared folder unless given one, and return a DataFrame over what they
wrote.

Jobs that take a run date default to the newest batch date in the landing listing,
which is the batch a daily run would load.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import counts, demand
from shelfwise.operators import daily as daily_ops
from shelfwise.operators import quality
from shelfwise.operators import reports
from shelfwise.operators import stockouts
from shelfwise.operators import weekly as weekly_ops
from shelfwise.plans import history, warehouse
from shelfwise.sources import catalog, landing
from shelfwise.sources.files import FREE_TEXT_TABLES, count_rows, overwrite_parquet, read_csv_declared, stage_dated_csv
from shelfwise.sources.storage import run_folder
from shelfwise.sources.tables import (
    ALL_TABLES,
    CALENDAR,
    INVENTORY,
    LANDING,
    PRODUCT,
    SALES,
    SHORT_NAMES,
    SNAPSHOTS,
    SOURCE_TABLES,
    STORE,
    read_table,
    read_tables,
)

DEFAULT_DATABASE = "retail_dw"


# --- the daily position and the weekly fact -------------------------------------------

def _position(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ops.daily_position(
        read_table(spark, data_dir, SALES),
        read_table(spark, data_dir, INVENTORY),
        read_table(spark, data_dir, CALENDAR),
    )


def _fact_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_ops.weekly_fact(_position(spark, data_dir), exact_money=True)


def _daily_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ops.daily_sales(read_table(spark, data_dir, SALES))


def weekly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly product-by-store fact of sales, cost, end-of-week stock and stock-outs."""
    return weekly_ops.weekly_fact(_position(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines summed per business date, product and store (money as double)."""
    return daily_ops.money_to_double(_daily_sums(spark, data_dir), ("sales_amt", "sales_cost"))


def daily_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-product-by-store stock position with sales and derived stock columns."""
    return daily_ops.daily_stock_position_output(_position(spark, data_dir))


def fact_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` weekly fact rows in key order."""
    return reports.fact_preview(weekly_fact(spark, data_dir), n)


# --- reports --------------------------------------------------------------------------

def report_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its store's state as a ``US-XX`` code."""
    return reports.report_geography(weekly_fact(spark, data_dir), read_table(spark, data_dir, STORE))


def state_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and stock-out days per state code, the geography dashboard's figure."""
    return reports.state_sales_summary(_fact_exact(spark, data_dir), read_table(spark, data_dir, STORE))


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with profit and its week's mean calendar month, sorted by key."""
    return reports.report_monthly(_fact_exact(spark, data_dir), read_table(spark, data_dir, CALENDAR))


def fact_calendar_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row joined to every calendar day of its week."""
    return reports.fact_calendar_fanout(weekly_fact(spark, data_dir), read_table(spark, data_dir, CALENDAR))


def fact_unknown_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose product or store is missing from its master table."""
    return reports.fact_unknown_dimension_keys(
        weekly_fact(spark, data_dir), read_table(spark, data_dir, PRODUCT), read_table(spark, data_dir, STORE)
    )


def store_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct store state codes as stored, ascending with NULL first."""
    return reports.store_state_codes(read_table(spark, data_dir, STORE))


def saturday_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock counts taken on the last day of the week, with their week."""
    return reports.saturday_stock_rows(read_table(spark, data_dir, INVENTORY), read_table(spark, data_dir, CALENDAR))


def sales_without_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales that no stock count matches and that the weekly fact therefore drops."""
    out = reports.sales_without_inventory(_daily_sums(spark, data_dir), read_table(spark, data_dir, INVENTORY))
    return daily_ops.money_to_double(out, ("sales_amt", "sales_cost"))


def inventory_outside_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-count dates missing from the calendar, with their row counts."""
    return reports.inventory_outside_calendar(
        read_table(spark, data_dir, INVENTORY), read_table(spark, data_dir, CALENDAR)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, money and dates by the number of days a line reached the feed after its sale."""
    return reports.late_arrival_profile(read_table(spark, data_dir, SALES))


# --- data quality ---------------------------------------------------------------------

def sales_inventory_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales matched with stock counts keeping both sides' rows and keys."""
    foj = quality.sales_inventory_full_outer(_daily_sums(spark, data_dir), read_table(spark, data_dir, INVENTORY))
    return daily_ops.money_to_double(foj, ("sales_amt", "sales_cost"))


def join_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts per column of the sales-to-inventory full outer join."""
    foj = sales_inventory_full_outer(spark, data_dir)
    return quality.missing_counts(foj).select("column_name", "n_missing")


def missing_sales_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stock counts with no sales that day."""
    return quality.missing_sales_ratio(_daily_sums(spark, data_dir), read_table(spark, data_dir, INVENTORY))


def missing_eow_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fact weeks without an end-of-week count (sales are not needed for it)."""
    return quality.missing_eow_ratio(read_table(spark, data_dir, INVENTORY), read_table(spark, data_dir, CALENDAR))


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows as a share of all week, product and store combinations."""
    t = read_tables(spark, data_dir, (INVENTORY, CALENDAR, PRODUCT, STORE))
    return quality.grid_density(t[INVENTORY], t[CALENDAR], t[PRODUCT], t[STORE])


def input_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the five source tables."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    return quality.union_all([quality.null_counts(df, name) for name, df in tables.items()])


def daily_null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing shares of the daily position before and after missing sales become 0.

    Both stages come from the same joined rows in one aggregation pass: the unfilled
    columns are kept beside the filled ones under a private prefix.
    """
    t = read_tables(spark, data_dir, (SALES, INVENTORY, CALENDAR))
    joined = daily_ops.join_daily_position(t[INVENTORY], daily_ops.daily_sales(t[SALES]), t[CALENDAR])
    before = daily_ops.project_daily_columns(joined)
    prefix = "__before__"
    both = before.select(*[F.col(c).alias(prefix + c) for c in before.columns], *before.columns)
    after = daily_ops.add_stock_measures(daily_ops.fill_missing_sales(both))
    after = daily_ops.money_to_double(after, ("sales_amt", "sales_cost", "no_stock_impact"))
    counts = quality.missing_counts(after)
    is_before = F.col("column_name").startswith(prefix)
    return counts.select(
        F.when(is_before, F.lit("before_fill")).otherwise(F.lit("after_fill")).alias("stage"),
        F.when(is_before, F.expr(f"substring(column_name, {len(prefix) + 1})"))
        .otherwise(F.col("column_name")).alias("column_name"),
        quality.ratio(F.col("n_missing"), F.col("n_rows")).alias("null_fraction"),
    )


def fact_null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing shares of the fact before and after an undefined average price becomes 0."""
    unfilled = weekly_ops.fact_output(weekly_ops.weekly_measures(_position(spark, data_dir)))
    filled_price = "__filled_avg_sales_price"
    both = unfilled.withColumn(filled_price, F.col("avg_sales_price"))
    both = both.na.fill(0.0, [filled_price])
    counts = quality.missing_counts(both)
    before = counts.filter(F.col("column_name") != filled_price).select(
        F.lit("before_fill").alias("stage"), "column_name", "n_missing", "n_rows")
    after = counts.filter(F.col("column_name") != "avg_sales_price").select(
        F.lit("after_fill").alias("stage"),
        F.when(F.col("column_name") == filled_price, F.lit("avg_sales_price"))
        .otherwise(F.col("column_name")).alias("column_name"),
        "n_missing", "n_rows")
    return before.unionByName(after).select(
        "stage", "column_name", quality.ratio(F.col("n_missing"), F.col("n_rows")).alias("null_fraction"))


def distinct_counts_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per column of the five source tables (NULL counted once)."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    return quality.distinct_counts_of(tables)


def approx_distinct_counts_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values per column, one sketch pass per table."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    return quality.approx_distinct_counts_of(tables)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table, repeated rows included."""
    tables = read_tables(spark, data_dir, ALL_TABLES)
    return quality.union_all([quality.row_count(df, name) for name, df in tables.items()])


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest business date of stock counts and of sales lines."""
    return quality.date_range(read_table(spark, data_dir, INVENTORY), "cal_dt", INVENTORY).unionByName(
        quality.date_range(read_table(spark, data_dir, SALES), "trans_dt", SALES)
    )


def flag_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct out-of-stock flag values, whether each is 0 or 1, and their rows."""
    return quality.flag_domain(read_table(spark, data_dir, INVENTORY), "out_of_stock_flg")


def weekday_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which weekday name each weekday number carries."""
    return quality.weekday_mapping(read_table(spark, data_dir, CALENDAR))


def calendar_week_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar weeks that are not seven days numbered 0 to 6."""
    return quality.calendar_week_check(read_table(spark, data_dir, CALENDAR))


def daily_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, products and stores with more than one daily position row.

    The daily position has exactly one row per stock count (sales sums are unique per
    key and the calendar per date), so its repeated keys are the stock counts'
    repeated keys, and the sales table need not be read.
    """
    return quality.duplicate_keys(read_table(spark, data_dir, INVENTORY), daily_ops.POSITION_KEYS)


def sales_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, products and stores with several receipt lines."""
    return quality.duplicate_keys(read_table(spark, data_dir, SALES), daily_ops.SALES_KEYS)


def dimension_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and store keys listed more than once in their masters."""
    return reports.dimension_duplicate_keys(read_table(spark, data_dir, PRODUCT), read_table(spark, data_dir, STORE))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, position and type of every column of the five source tables."""
    return quality.schema_report(spark, read_tables(spark, data_dir, SOURCE_TABLES))


def join_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each pair of columns the build joins on has the same type."""
    return quality.join_key_types(spark, read_tables(spark, data_dir, SOURCE_TABLES))


# --- the landing area -----------------------------------------------------------------

def default_run_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The newest batch date in the landing listing."""
    return landing.latest_batch_date(read_table(spark, data_dir, LANDING))


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct file names landed under the landing root's data folder."""
    return landing.landed_names(read_table(spark, data_dir, LANDING))


def batch_manifest(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                   landing_root: str = "") -> DataFrame:
    """The run date's landed source files with their table names and URIs."""
    listing = read_table(spark, data_dir, LANDING)
    run_date = run_date or landing.latest_batch_date(listing)
    return landing.batch_manifest(listing, run_date, landing_root)


def batch_missing_files(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The completeness gate: required files of the run date that have not landed."""
    listing = read_table(spark, data_dir, LANDING)
    run_date = run_date or landing.latest_batch_date(listing)
    return landing.batch_missing_files(listing, run_date)


def batch_gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate outcome for every date in the landing area."""
    return landing.batch_gate_history(read_table(spark, data_dir, LANDING))


# --- publishing -----------------------------------------------------------------------

def warehouse_build(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                    out_root: str | None = None, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The daily run: gate the batch, build the fact, publish four tables, register them."""
    listing = read_table(spark, data_dir, LANDING)
    run_date = run_date or landing.latest_batch_date(listing)
    out_root = out_root or run_folder(spark, "warehouse")
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    return warehouse.build_warehouse(spark, listing, tables, run_date, out_root, database)


def dimension_passthrough(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish store, product and calendar unchanged; report rows and columns read back."""
    out_root = out_root or run_folder(spark, "dimensions")
    paths = warehouse.publish_dimensions(read_tables(spark, data_dir, SOURCE_TABLES), out_root)
    return warehouse.published_counts(spark, paths)


def stage_dated_snapshot(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                         landing_dir: str | None = None) -> DataFrame:
    """Land the five source tables as dated, headered CSV files; report rows read back."""
    run_date = run_date or default_run_date(spark, data_dir)
    landing_dir = landing_dir or posixpath.join(run_folder(spark, "landing"), landing.DATA_PREFIX.rstrip("/"))
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    paths = stage_dated_csv(tables, landing_dir, run_date, SHORT_NAMES)
    frames = []
    for name, df in tables.items():
        short = SHORT_NAMES[name]
        back = read_csv_declared(spark, paths[short], df.schema, multi_line=name in FREE_TEXT_TABLES)
        frames.append(count_rows(back, "table_name", short).select(
            "table_name", F.lit(posixpath.basename(paths[short])).alias("file_name"), "n_rows"))
    return quality.union_all(frames)


def parquet_overwrite(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write all stock counts, then replace them with the 2025 counts; read back what remains."""
    path = posixpath.join(out_root or run_folder(spark, "overwrite"), "inventory")
    inventory = read_table(spark, data_dir, INVENTORY)
    overwrite_parquet(inventory, path)
    in_2025 = inventory.filter(F.col("cal_dt").between(dt.date(2025, 1, 1), dt.date(2025, 12, 31)))
    overwrite_parquet(in_2025, path)
    return spark.read.parquet(path)


def catalog_register(spark: SparkSession, data_dir: str, out_root: str | None = None,
                     database: str = DEFAULT_DATABASE) -> DataFrame:
    """Publish the fact and dimensions, register them, and count rows through the catalog."""
    out_root = out_root or run_folder(spark, "catalog")
    warehouse.publish_warehouse(spark, read_tables(spark, data_dir, SOURCE_TABLES), out_root, database)
    frames = [count_rows(catalog.catalog_scan(spark, database, t), "table_name", t) for t in warehouse.WAREHOUSE_TABLES]
    return quality.union_all(frames)


def catalog_scan(spark: SparkSession, data_dir: str, out_root: str | None = None,
                 database: str = DEFAULT_DATABASE) -> DataFrame:
    """Publish and register the fact, then read it back by its qualified name."""
    out_root = out_root or run_folder(spark, "catalog")
    fact_path = overwrite_parquet(weekly_fact(spark, data_dir), posixpath.join(out_root, "fact"))
    catalog.register_tables(spark, database, {"fact": fact_path}, posixpath.join(out_root, f"{database}.db"))
    return catalog.catalog_scan(spark, database, "fact").select(*weekly_ops.FACT_COLUMNS)


def stock_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock counts whose out-of-stock flag disagrees with the on-hand count."""
    return quality.stock_flag_conflicts(read_table(spark, data_dir, INVENTORY))


def inventory_recounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys counted more than once with different on-hand values."""
    return quality.inventory_recounts(read_table(spark, data_dir, INVENTORY))


def collapse_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly report's week month, computed the long way: join every calendar day
    of each fact row's week, then average the months back per fact key."""
    fanned = fact_calendar_fanout(spark, data_dir).withColumnRenamed("mnth_num", "month")
    return reports.collapse_fanout(fanned)


# What each store sold on days when its own count said that the product was out.
SOLD_WHILE_OUT_SQL = """
SELECT store_key,
       count(DISTINCT cal_dt) AS counted_days,
       coalesce(sum(sales_qty) FILTER (WHERE out_of_stock_flg = 1), 0) AS units_sold_while_out
FROM daily_position
GROUP BY store_key
"""


def temp_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily position named as a temporary view and queried with SQL."""
    return catalog.sql_over_views(spark, {"daily_position": _position(spark, data_dir)}, SOLD_WHILE_OUT_SQL)


def fact_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row beside the same product and store in the previous calendar week."""
    fact = weekly_ops.fact_output(_fact_exact(spark, data_dir))
    return reports.fact_week_over_week(fact, read_table(spark, data_dir, CALENDAR))


def store_week_stockout_rank(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten stores with the most out-of-stock days in each week."""
    return reports.store_week_stockout_rank(_fact_exact(spark, data_dir), top)


def sales_line_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines that arrived more than once with every column equal, and their copies."""
    return quality.exact_repeats(read_table(spark, data_dir, SALES))


def state_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, cost and out-of-stock days per state code and calendar month, split by day."""
    return reports.state_month_sales(
        _position(spark, data_dir), read_table(spark, data_dir, CALENDAR), read_table(spark, data_dir, STORE)
    )


def department_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales, profit and stock-outs by department and subcategory, with subtotals."""
    return reports.department_week_summary(_fact_exact(spark, data_dir), read_table(spark, data_dir, PRODUCT))


def promotion_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales per product and store on promoted and other days."""
    joined = daily_ops.join_daily_position(
        read_table(spark, data_dir, INVENTORY), _daily_sums(spark, data_dir), read_table(spark, data_dir, CALENDAR))
    return reports.promotion_week_sales(daily_ops.fill_missing_sales(joined))


def current_stock_cover(spark: SparkSession, data_dir: str, weeks: int = stockouts.RECENT_WEEKS) -> DataFrame:
    """Latest stock per product and store, and the weeks it lasts at the recent rate of sale."""
    return stockouts.current_stock_cover(read_table(spark, data_dir, INVENTORY), read_table(spark, data_dir, SALES), weeks)


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated units and money lost to stock-outs per week, product and store."""
    return stockouts.stockout_lost_sales(
        read_table(spark, data_dir, INVENTORY), _daily_sums(spark, data_dir),
        read_table(spark, data_dir, CALENDAR), read_table(spark, data_dir, PRODUCT))


def stockout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive out-of-stock counts per product and store."""
    return stockouts.stockout_streaks(read_table(spark, data_dir, INVENTORY))


def sales_with_last_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales without a stock count that day, with the latest earlier count and its age."""
    out = counts.sales_with_last_count(_daily_sums(spark, data_dir).drop("sales_cost"), read_table(spark, data_dir, INVENTORY))
    return daily_ops.money_to_double(out, ("sales_amt",))


def unexplained_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock changes between successive counts, and what sales and waste don't explain of them."""
    return counts.unexplained_stock_changes(read_table(spark, data_dir, INVENTORY), read_table(spark, data_dir, SALES))


def product_sales_classes(spark: SparkSession, data_dir: str, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Class A, B or C of each product by its share of sales."""
    return demand.product_sales_classes(read_table(spark, data_dir, SALES), a_share, b_share)


def demand_forecast(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Expected weekly demand per product and store."""
    return demand.demand_forecast(read_table(spark, data_dir, SALES), read_table(spark, data_dir, CALENDAR), alpha)


def sales_quantiles(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Quantiles of line amounts per year, from one stored summary per week."""
    calendar = read_table(spark, data_dir, CALENDAR)
    path = posixpath.join(out_root or run_folder(spark, "quantiles"), "weekly_amounts")
    overwrite_parquet(demand.weekly_amount_summaries(read_table(spark, data_dir, SALES), calendar), path)
    return demand.span_quantiles(spark.read.parquet(path), calendar.select("yr_wk_num", "yr_num"))


def dimension_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Every version of each product: the history of all lists but the last, then the last one too."""
    lists = read_table(spark, data_dir, SNAPSHOTS)
    root = out_root or run_folder(spark, "product-history")
    history.bring_in(spark, lists.where(F.col(history.LIST) < lists.select(F.max(history.LIST)).scalar()), root)
    history.bring_in(spark, lists, root)
    return history.read_history(spark, root)
