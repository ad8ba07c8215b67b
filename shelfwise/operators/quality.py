"""Data-quality profiles of the inputs, the daily position and the fact.

Each profile is a DataFrame, never a printed table or a driver-side loop over rows, so
it runs as one distributed job and can be written or joined like any other result.
Column-wide profiles make one aggregation pass per table (all columns in the same
``agg``) and unpivot the single result row afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import is_missing, ratio
from shelfwise.operators.daily import POSITION_KEYS, SALES_KEYS


def union_all(frames) -> DataFrame:
    """Union by column name of a non-empty sequence of DataFrames."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_row(wide: DataFrame, ids, names, value_name: str) -> DataFrame:
    """Turn one wide row of per-column values into one row per column, in column order."""
    pairs = [F.struct(F.lit(i).alias("ordinal"), F.lit(n).alias("column_name"), F.col(f"`{n}`").alias(value_name))
             for i, n in enumerate(names)]
    return wide.select(*ids, F.inline(F.array(*pairs)))


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values per column in one pass: ``column_name``, ``n_missing``, ``n_rows``.

    "Missing" follows ``is_missing``: NULL, NaN in floating columns, and text that reads
    as NaN. An empty input gives 0 missing and 0 rows per column.
    """
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("__n_rows"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in fields],
    )
    long = _unpivot_row(wide, ["__n_rows"], [f.name for f in fields], "n_missing")
    return long.select("ordinal", "column_name", "n_missing", F.col("__n_rows").alias("n_rows"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing counts of one table, labelled with its name."""
    return missing_counts(df).select(F.lit(table_name).alias("table_name"), "column_name", "n_missing", "n_rows")


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)
_SLOTS = (("l", "long"), ("d", "double"), ("dt", "date"), ("ts", "timestamp"), ("s", "string"))


def _value_slots(field: T.StructField):
    """A cell's value in a typed slot, so that cells of any column share one layout.

    Integers and booleans go to a 64-bit slot; floating values, dates and timestamps
    keep their own slots; anything else is compared as text, which for a decimal is
    its fixed-scale form, one-to-one with its value (and cheaper than decimal
    arithmetic on every cell). Spark's grouping already treats -0.0 as 0.0 and all
    NaNs as one value.
    """
    c, dtype = F.col(f"`{field.name}`"), field.dataType
    if isinstance(dtype, _INTEGRAL):
        slot, value = "l", c.cast("long")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        slot, value = "d", c.cast("double")
    elif isinstance(dtype, T.DateType):
        slot, value = "dt", c
    elif isinstance(dtype, T.TimestampType):
        slot, value = "ts", c
    else:
        slot, value = "s", c.cast("string")
    return [(value if name == slot else F.lit(None).cast(kind)).alias(name) for name, kind in _SLOTS]


def column_values(df: DataFrame, table_name: str) -> DataFrame:
    """Unpivot a table into (table_name, column_name, typed value slots), one row per cell."""
    cells = [F.struct(F.lit(f.name).alias("column_name"), *_value_slots(f)) for f in df.schema.fields]
    return df.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*cells)))


def _every_column(tables: dict[str, DataFrame], counts: DataFrame, value: str) -> DataFrame:
    """One row per table and column in schema order; columns of empty tables get 0."""
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame(
        [(name, c, i) for name, df in tables.items() for i, c in enumerate(df.columns)],
        "table_name string, column_name string, _pos int",
    )
    joined = columns.join(counts, ["table_name", "column_name"], "left")
    return joined.select("table_name", "column_name", F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))


def distinct_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct values per table and column, NULL counted as one value when present.

    All tables are unpivoted into one stream of (table, column, value) cells, so the
    job is one scan per table and two aggregations in all: distinct cells first (partial
    aggregation collapses repeats before the shuffle), then a count per column.
    """
    cells = union_all([column_values(df, name) for name, df in tables.items()])
    distinct = cells.distinct()
    counts = distinct.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return _every_column(tables, counts, "n_distinct")


def approx_distinct_counts_of(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per table and column with HyperLogLog++ sketches.

    Each row is unpivoted into (column, 64-bit hash of the value) pairs and one sketch
    is kept per column, so a single scan per table serves every column; sketches are
    merged map-side and only one sketch per column and task is shuffled. The hash is
    type-aware, so equal values hash alike, and NULLs are skipped. ``rsd`` is the
    relative standard deviation of each estimate.
    """
    def hashed(df: DataFrame, name: str) -> DataFrame:
        pairs = [
            F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias("h"))
            for c in df.columns
        ]
        return df.select(F.lit(name).alias("table_name"), F.inline(F.array(*pairs)))

    cells = union_all([hashed(df, name) for name, df in tables.items()])
    counts = cells.groupBy("table_name", "column_name").agg(
        F.approx_count_distinct("h", rsd).alias("n_distinct_approx")
    )
    return _every_column(tables, counts, "n_distinct_approx")


def duplicate_keys(df: DataFrame, keys, count_name: str = "unique_entries") -> DataFrame:
    """Key values held by more than one row, with their row count (NULL keys group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def row_count(df: DataFrame, table_name: str, condition=None) -> DataFrame:
    """``table_name`` and ``n_rows``, repeated rows included; only rows meeting ``condition`` if given."""
    n = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return df.agg(n.alias("n_rows")).select(F.lit(table_name).alias("table_name"), "n_rows")


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (pushed to the scan when it can be)."""
    return df.filter(F.col(column) == F.lit(value))


def date_range(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Earliest and latest value of a date column in one pass; NULLs ignored."""
    return df.agg(F.min(column).alias("min_dt"), F.max(column).alias("max_dt")).select(
        F.lit(table_name).alias("table_name"), "min_dt", "max_dt"
    )


def flag_domain(df: DataFrame, column: str, allowed=(0, 1)) -> DataFrame:
    """Each distinct flag value (NULL included), whether it is allowed, and its rows."""
    value = F.col(column)
    return df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "value",
        F.when(F.col("value").isNotNull(), F.col("value").isin(*allowed)).alias("is_allowed"),
        "n_rows",
    )


def weekday_mapping(calendar: DataFrame) -> DataFrame:
    """Distinct weekday number and name pairs; a number with two names shows twice."""
    return calendar.select("day_of_wk_num", "day_of_wk_desc").distinct()


def calendar_week_check(calendar: DataFrame) -> DataFrame:
    """Weeks that are not exactly seven days numbered 0 to 6 once each."""
    weeks = calendar.groupBy("yr_wk_num").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_distinct("day_of_wk_num").alias("n_weekdays"),
        F.min("day_of_wk_num").alias("_lo"),
        F.max("day_of_wk_num").alias("_hi"),
        F.count("day_of_wk_num").alias("_known"),
    )
    sound = (
        (F.col("n_days") == 7)
        & (F.col("_known") == 7)
        & (F.col("n_weekdays") == 7)
        & (F.col("_lo") == 0)
        & (F.col("_hi") == 6)
    )
    return weeks.filter(~sound).select("yr_wk_num", "n_days", "n_weekdays")


def schema_rows(tables: dict[str, DataFrame]) -> list[tuple]:
    """(table, column, 1-based position, simple type name) for every column."""
    return [
        (name, f.name, i + 1, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]


SCHEMA_REPORT_SCHEMA = "table_name string, column_name string, ordinal int, data_type string"


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Name and type of every column of the given tables, as Spark reads them."""
    return spark.createDataFrame(schema_rows(tables), SCHEMA_REPORT_SCHEMA)


# Column pairs the weekly build joins on, as table.column.
BUILD_JOIN_KEYS = (
    ("pos_sales.trans_dt", "inventory_snapshot.cal_dt"),
    ("pos_sales.prod_key", "inventory_snapshot.prod_key"),
    ("pos_sales.store_key", "inventory_snapshot.store_key"),
    ("inventory_snapshot.cal_dt", "biz_calendar.cal_dt"),
    ("inventory_snapshot.prod_key", "product_master.prod_key"),
    ("inventory_snapshot.store_key", "store_master.store_key"),
)


def join_key_types(spark: SparkSession, tables: dict[str, DataFrame], pairs=BUILD_JOIN_KEYS) -> DataFrame:
    """Whether each pair of join columns has the same type."""

    def type_of(qualified: str) -> str:
        table, column = qualified.split(".", 1)
        return tables[table].schema[column].dataType.simpleString()

    rows = [(a, b, type_of(a), type_of(b), type_of(a) == type_of(b)) for a, b in pairs]
    return spark.createDataFrame(
        rows, "left_key string, right_key string, left_type string, right_type string, types_match boolean"
    )


INVENTORY_STOCK_COLUMNS = ("inventory_on_hand_qty", "inventory_on_order_qty", "out_of_stock_flg", "waste_qty")

FULL_OUTER_COLUMNS = (
    "trans_dt", "prod_key", "store_key", "cal_dt", "inventory_prod_key", "inventory_store_key",
    "sales_qty", "sales_amt", "sales_cost", *INVENTORY_STOCK_COLUMNS,
)


def sales_inventory_full_outer(sales_by_day: DataFrame, inventory: DataFrame, mark_inventory: bool = False) -> DataFrame:
    """Full outer join of daily sales sums and stock counts keeping both sides' keys.

    Inventory's keys become ``cal_dt``, ``inventory_prod_key`` and
    ``inventory_store_key``. Nothing is filled, so NULLs show the side that lacks a row.
    With ``mark_inventory`` an extra ``_from_inventory`` column is 1 on rows that carry
    a stock count, which lets callers count inventory rows in the same pass.

    Daily sums are unique per key and a count's key repeats only for recounts, so one full
    join serves and no key gathers many rows.
    """
    sums = sales_by_day.select(*SALES_KEYS, "sales_qty", "sales_amt", "sales_cost")
    counts = inventory.select(
        "cal_dt", F.col("prod_key").alias("inventory_prod_key"), F.col("store_key").alias("inventory_store_key"),
        *INVENTORY_STOCK_COLUMNS, *([F.lit(1).alias("_from_inventory")] if mark_inventory else []),
    )
    same_key = (
        (F.col("trans_dt") == F.col("cal_dt")) & (F.col("prod_key") == F.col("inventory_prod_key"))
        & (F.col("store_key") == F.col("inventory_store_key"))
    )
    return sums.join(counts, same_key, "full_outer").select(*FULL_OUTER_COLUMNS, *(["_from_inventory"] if mark_inventory else []))


def missing_sales_ratio(sales_by_day: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows of the full outer join with no sales quantity, divided by stock-count rows.

    One pass over the join: stock-count rows are counted through a marker column, and
    each count appears exactly once in the join since daily sums are unique per key.
    """
    foj = sales_inventory_full_outer(sales_by_day, inventory, mark_inventory=True)
    return foj.agg(
        ratio(F.count_if(F.col("sales_qty").isNull()), F.count("_from_inventory")).alias("ratio")
    )


def fact_grain(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """The fact's keys with the number of end-of-week counts per key.

    The fact has one row per week, product and store of the daily position, and the
    daily position has one row per stock count; neither depends on sales, so the
    sales table need not be read for the fact's row set.
    """
    cal = calendar.select("cal_dt", "day_of_wk_num", "yr_wk_num")
    daily = inventory.select(*POSITION_KEYS).join(cal, "cal_dt", "left")
    return daily.groupBy("yr_wk_num", "prod_key", "store_key").agg(
        F.count_if(F.col("day_of_wk_num") == 6).alias("n_eow_rows")
    )


def missing_eow_ratio(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """1 − end-of-week count rows ÷ fact rows; NULL when the fact is empty."""
    grain = fact_grain(inventory, calendar)
    return grain.agg(
        (F.lit(1.0) - ratio(F.sum("n_eow_rows"), F.count(F.lit(1)))).alias("ratio")
    )


def grid_density(inventory: DataFrame, calendar: DataFrame, product: DataFrame, store: DataFrame) -> DataFrame:
    """Fact rows ÷ (distinct weeks × distinct products × distinct stores).

    The dense grid is never built: its size is the product of three distinct counts.
    NULL counts as a value of each dimension key when present.
    """
    def counted(df: DataFrame, what: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(what).alias("what"), "n")

    counts = union_all([
        counted(fact_grain(inventory, calendar), "fact"),
        counted(calendar.select("yr_wk_num").distinct(), "weeks"),
        counted(product.select("prod_key").distinct(), "products"),
        counted(store.select("store_key").distinct(), "stores"),
    ])

    def n(what: str):
        return F.max(F.when(F.col("what") == what, F.col("n")))

    return counts.agg(ratio(n("fact"), n("weeks") * n("products") * n("stores")).alias("ratio"))


def stock_flag_conflicts(inventory: DataFrame) -> DataFrame:
    """Stock counts whose out-of-stock flag disagrees with the on-hand count.

    ``flagged_out_with_stock``: flag 1 while on-hand is positive;
    ``out_without_flag``: flag 0 while on-hand is 0 or negative. Rows with a NULL flag
    or count cannot disagree and are left out. A row filter, so no shuffle.
    """
    on_hand = F.col("inventory_on_hand_qty")
    flag = F.col("out_of_stock_flg")
    conflict = (
        F.when((flag == 1) & (on_hand > 0), F.lit("flagged_out_with_stock"))
        .when((flag == 0) & (on_hand <= 0), F.lit("out_without_flag"))
    )
    return inventory.select(
        "cal_dt", "prod_key", "store_key", "inventory_on_hand_qty", "out_of_stock_flg", conflict.alias("conflict")
    ).filter(F.col("conflict").isNotNull())


def inventory_recounts(inventory: DataFrame) -> DataFrame:
    """Day, product and store keys counted more than once with different on-hand values.

    Exact repeats of a row are not recounts; a key whose rows disagree on on-hand is.
    """
    keys = ("cal_dt", "prod_key", "store_key")
    per_key = inventory.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("inventory_on_hand_qty").alias("n_on_hand_values"),
        F.min("inventory_on_hand_qty").alias("min_on_hand"),
        F.max("inventory_on_hand_qty").alias("max_on_hand"),
    )
    return per_key.filter(F.col("n_on_hand_values") > 1)


def exact_repeats(df: DataFrame, count_name: str = "n_copies") -> DataFrame:
    """Rows that occur more than once with every column equal, with their copy count.

    Nearly all rows differ, so counting them where they are read would fill each task's memory
    with as many rows as its part of a file has. They are dealt out first and then counted once.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)
