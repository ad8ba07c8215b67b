"""What sells: classes of products, expected demand, and typical amounts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import exact_sum, ratio
from shelfwise.operators.stockouts import PAIR
from shelfwise.sources.storage import shared_root

#: Size of the quantile summaries. Their rank error stays well below one percent.
SUMMARY_SIZE = 1024
PROBABILITIES = (0.05, 0.25, 0.5, 0.75, 0.95)


def product_sales_classes(sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Products ranked by sales, in class A, B or C by the share that better ones hold.

    A product is in class A while those before it hold less than ``a_share`` of all positive
    sales, so the one that crosses the limit still belongs to it; likewise for B. Products that
    sold for nothing or less have no share and are in class C.

    Running totals take no window over all products: these are dealt out in ranges of sales,
    and each range starts from the sum of those before it. Money is compared exactly.
    """
    shared_root(sales.sparkSession)
    totals = sales.where("prod_key is not null").groupBy("prod_key").agg(exact_sum(sales, "sales_amt").alias("amount"))
    best_first = [F.col("amount").desc(), F.col("prod_key")]
    gain = F.greatest("amount", F.lit(0))
    # Checkpointed, because a second run could cut the ranges elsewhere.
    dealt = totals.repartitionByRange(*best_first).withColumn("range", F.spark_partition_id()).checkpoint()
    ranges = dealt.groupBy("range").agg(F.count("*").alias("n"), F.sum(gain).alias("gained"))
    every, earlier = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(  # one row per partition
        "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"),
        F.coalesce(F.sum("gained").over(earlier), F.lit(0)).alias("gained_ahead"), F.sum("gained").over(every).alias("total"),
    )
    within = Window.partitionBy("range").orderBy(*best_first)
    so_far = F.sum(gain).over(within.rowsBetween(Window.unboundedPreceding, 0))
    ranked = dealt.join(F.broadcast(offsets), "range").withColumns({
        "sales_rank": F.col("ahead") + F.row_number().over(within), "reached": F.col("gained_ahead") + so_far,
    })
    better = F.col("reached") - F.col("amount")
    limit = lambda share: F.col("total") * F.lit(Decimal(str(share)))
    return ranked.select(
        "prod_key", F.col("amount").cast("double").alias("sales_amt"), "sales_rank",
        F.when(F.col("amount") > 0, ratio(F.col("reached"), F.col("total"))).alias("cum_share"),
        F.when(F.coalesce(F.col("amount") <= 0, F.lit(True)), "C").when(better < limit(a_share), "A").when(better < limit(b_share), "B").otherwise("C").alias("sales_class"),
    )


def demand_forecast(sales: DataFrame, calendar: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Expected weekly demand per product and store, from its size and its chance.

    Demand is a week's units sold, and none if returns outweigh them. From the first week with
    demand on, ``demand_size`` moves towards the demand of each week that has some, and
    ``demand_chance`` towards 1 in such weeks and towards 0 in others, by ``alpha`` of the
    distance. So what stopped selling fades, and what sells rarely isn't taken for weekly sales.

    Only weeks with demand are gathered for a product and store, at most as many as the
    calendar has; weeks between them only lower the chance by a power.
    """
    weeks = calendar.groupBy("yr_wk_num").agg(F.min("cal_dt").alias("first_dt"))
    weeks = weeks.withColumn("week", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("first_dt")))
    days = calendar.select(F.col("cal_dt").alias("trans_dt"), "yr_wk_num").join(weeks.select("yr_wk_num", "week"), "yr_wk_num")
    by_day = sales.where("prod_key is not null").groupBy("trans_dt", *PAIR).agg(F.sum("sales_qty").alias("sold"))
    demand = by_day.join(days, "trans_dt").groupBy(*PAIR, "week").agg(F.sum("sold").cast("double").alias("demand")).where("demand > 0")
    series = demand.groupBy(*PAIR).agg(F.sort_array(F.collect_list(F.struct("week", "demand"))).alias("series"))

    def faded(chance, weeks_without):
        return chance * F.pow(F.lit(1 - alpha), weeks_without)

    def step(held, now):
        chance = faded(held["chance"], now["week"] - held["week"] - 1)
        return F.struct(
            now["week"].alias("week"), (held["size"] + alpha * (now["demand"] - held["size"])).alias("size"), (chance + alpha * (1 - chance)).alias("chance"))

    first = F.element_at("series", 1)
    start = F.struct(first["week"].alias("week"), first["demand"].alias("size"), F.lit(1.0).alias("chance"))
    last_week = weeks.select(F.max("week")).scalar()
    smoothed = series.withColumn("held", F.reduce(F.slice("series", F.lit(2), F.size("series")), start, step))
    chance = faded(F.col("held.chance"), last_week - F.col("held.week"))
    return smoothed.select(*PAIR, F.col("held.size").alias("demand_size"), chance.alias("demand_chance")).withColumn(
        "forecast_qty", F.col("demand_size") * F.col("demand_chance"))


def weekly_amount_summaries(sales: DataFrame, calendar: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """``yr_wk_num, amounts``: one mergeable quantile summary of each week's line amounts."""
    days = calendar.select(F.col("cal_dt").alias("trans_dt"), "yr_wk_num")
    amount = F.col("sales_amt").cast("double")
    return sales.join(days, "trans_dt").groupBy("yr_wk_num").agg(F.kll_sketch_agg_double(amount, size).alias("amounts"))


def span_quantiles(summaries: DataFrame, spans: DataFrame, probabilities: Sequence[float] = PROBABILITIES) -> DataFrame:
    """Quantiles of the amounts of any spans of weeks, from weekly summaries alone.

    ``spans`` has ``yr_wk_num`` and columns that name the span; a week can be in many. Returns
    these names, ``probability, n_lines`` (exact) and ``amt_quantile``. Spans without lines have
    no rows.
    """
    names = [c for c in spans.columns if c != "yr_wk_num"]
    merged = spans.distinct().join(summaries, "yr_wk_num").groupBy(*names).agg(F.kll_merge_agg_double("amounts").alias("amounts"))
    answers = F.array(*[
        F.struct(F.lit(p).alias("probability"), F.kll_sketch_get_n_double("amounts").alias("n_lines"), F.kll_sketch_get_quantile_double("amounts", F.lit(p)).alias("amt_quantile"))
        for p in map(float, probabilities)
    ])
    return merged.select(*names, F.inline(answers))
