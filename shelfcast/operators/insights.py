"""Dashboard queries over the marts: best sellers, profiles, price spread, revenue.

Top-N uses ``row_number`` filtered to N, which Catalyst turns into a
``WindowGroupLimit``: each task keeps only its local top N per group before the
shuffle, so a group with millions of products never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import scalar_columns

SORT_METRICS = ("demand", "revenue_proxy", "transaction_count")


def _top_n(df: DataFrame, group_cols: list[str], metric: str, top_n: int) -> DataFrame:
    if metric not in SORT_METRICS:
        raise ValueError(f"sort_by must be one of {SORT_METRICS}")
    order = Window.partitionBy(*group_cols).orderBy(F.col(metric).desc(), F.col("product_id").asc())
    ranked = df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_n)
    group_total = F.sum(F.col(metric)).over(Window.partitionBy(*group_cols))
    share = F.when(group_total <= 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col(metric) / group_total)
    return ranked.withColumn("share_pct", share.cast("double")).withColumn("rank", F.col("rank").cast("int"))


def top_products(monthly: DataFrame, top_n: int = 10, sort_by: str = "demand") -> DataFrame:
    """Top N products per (category, year, month), with their share of the top group."""
    ranked = _top_n(monthly, ["category", "year", "month"], sort_by, top_n)
    return ranked.select(
        "category", "year", "month", "rank", "product_id", "demand", "transaction_count", "avg_price",
        "revenue_proxy", "share_pct",
    )


def top_products_yearly(monthly: DataFrame, top_n: int = 10, sort_by: str = "demand") -> DataFrame:
    """Top N products per (category, year) after summing each product over the year."""
    yearly = monthly.groupBy("category", "year", "product_id").agg(
        F.sum("demand").alias("demand"),
        F.sum("transaction_count").alias("transaction_count"),
        F.avg("avg_price").alias("avg_price"),
        F.sum("revenue_proxy").alias("revenue_proxy"),
    )
    ranked = _top_n(yearly, ["category", "year"], sort_by, top_n)
    return ranked.select(
        "category", "year", "rank", "product_id", "demand", "transaction_count", "avg_price", "revenue_proxy",
        "share_pct",
    )


def top_products_summary(top: DataFrame) -> DataFrame:
    """Headline figures of each group of top products: totals, leader and its share."""
    return top.groupBy("category", "year", "month").agg(
        F.sum("demand").alias("top_demand"),
        F.sum("transaction_count").cast("long").alias("top_transactions"),
        F.min_by("product_id", "rank").alias("leader"),
        F.min_by("share_pct", "rank").alias("leader_share_pct"),
    )


def dataset_profile(daily: DataFrame) -> DataFrame:
    """One-row profile of the product-daily mart."""
    return daily.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.avg("demand").alias("mean_demand"),
        F.avg("avg_price").alias("mean_price"),
        F.avg(F.when(F.col("demand") == 0, 1.0).otherwise(0.0)).alias("zero_demand_share"),
        F.count_distinct("product_id").alias("products"),
    )


def _grid_rules(p5: F.Column, p95: F.Column) -> list[F.Column]:
    lo = F.greatest(F.lit(1.0), F.lit(5.0) * F.floor(p5 / 5.0).cast("double"))
    hi = F.lit(10.0) * F.ceil(p95 / 10.0).cast("double")
    return [
        lo.alias("lo"),
        hi.alias("hi"),
        F.when(hi - lo > 200, F.lit(25.0)).otherwise(F.lit(10.0)).alias("step"),
    ]


def suggest_price_grid(category_daily: DataFrame) -> DataFrame:
    """Grid bounds and step from exact 5th and 95th percentiles of daily average prices.

    The mart holds one row per category and day, so the whole table is
    bounded by the calendar and Spark's exact ``percentile`` can hold it.
    """
    q = category_daily.agg(
        F.percentile("avg_price", F.lit(0.05)).alias("p5"),
        F.percentile("avg_price", F.lit(0.95)).alias("p95"),
    )
    return q.select("p5", "p95", *_grid_rules(F.col("p5"), F.col("p95")))


def approx_price_grid(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Grid bounds from sketch percentiles of purchase-level effective prices.

    ``percentile_approx`` merges fixed-size summaries, so it runs in one pass
    with bounded memory whatever the size of the log; rank error is at most
    n / accuracy.
    """
    q = clean.agg(F.percentile_approx("effective_price", [0.05, 0.95], accuracy).alias("q"))
    q = q.select(F.col("q")[0].alias("p5"), F.col("q")[1].alias("p95"))
    return q.select("p5", "p95", *_grid_rules(F.col("p5"), F.col("p95")))


def available_periods(monthly: DataFrame) -> DataFrame:
    """(category, year, month) present in the monthly mart, with distinct product counts."""
    return monthly.groupBy("category", "year", "month").agg(F.count_distinct("product_id").alias("products"))


def price_histogram(values: DataFrame, column: str = "avg_price", bins: int = 30) -> DataFrame:
    """Equal-width histogram with half-open bins; the maximum goes to the last bin.

    Every bin appears, empty ones with count 0. The bin of a value is first
    estimated by division, then moved by one if the estimate disagrees with
    the bin's own bounds, so that membership follows the bounds exactly.
    """
    bounds = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).select(
        "lo", ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("w")
    )

    def lower_of(b: F.Column) -> F.Column:
        return F.col("lo") + (b - 1).cast("double") * F.col("w")

    x = F.col("x")
    guess = F.when(F.col("w") == 0, F.lit(1)).otherwise(F.floor((x - F.col("lo")) / F.col("w")).cast("int") + 1)
    binned = (
        values.select(F.col(column).alias("x"))
        .filter(x.isNotNull())
        .withColumns(scalar_columns(bounds))
        .withColumn("g", F.least(F.greatest(guess, F.lit(1)), F.lit(bins)))
    )
    exact = (
        F.when((F.col("w") > 0) & (F.col("g") > 1) & (x < lower_of(F.col("g"))), F.col("g") - 1)
        .when((F.col("w") > 0) & (F.col("g") < bins) & (x >= lower_of(F.col("g") + 1)), F.col("g") + 1)
        .otherwise(F.col("g"))
    )
    counts = binned.select(exact.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    bin_table = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = bin_table.withColumns(scalar_columns(bounds)).select(
        "bin", lower_of(F.col("bin")).alias("lower"), lower_of(F.col("bin") + 1).alias("upper")
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def monthly_revenue(clean: DataFrame, amount: str = "revenue_proxy") -> DataFrame:
    """Sum of an amount per calendar month, labelled by month end; empty months are 0."""
    per_month = clean.groupBy(F.last_day("date").alias("month_end")).agg(F.sum(amount).alias("revenue"))
    # The span comes from the small monthly table, so the log is scanned once.
    span = per_month.agg(F.min("month_end").alias("first"), F.max("month_end").alias("last"))
    months = span.select(
        F.explode(
            F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start")
    ).select(F.last_day("month_start").alias("month_end"))
    return months.join(per_month, "month_end", "left").select(
        "month_end", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )


def product_trend(daily: DataFrame, product_id: str, category: str) -> DataFrame:
    """Daily series of one (product, category) in date order."""
    return (
        daily.filter((F.col("product_id") == product_id) & (F.col("category") == category))
        .select("date", "demand", "avg_price", "transaction_count", "revenue_proxy")
        .orderBy("date")
    )


def discount_payoff(clean: DataFrame) -> DataFrame:
    """Sale rate and revenue of discounted purchases against full-price ones of the same product and month, per category.

    Months in which a product sold at one kind of price only aren't compared. Each product and
    month weighs as much as it has discounted purchases, on both sides.
    """
    discounted = F.col("discount") > 0
    cells = clean.groupBy("product_id", "category", "year", "month").agg(
        F.count_if(discounted).alias("n"),
        F.count_if(~discounted).alias("full_price_rows"),
        F.sum(F.when(discounted, F.col("purchase_probability"))).alias("sales"),
        F.sum(F.when(discounted, F.col("revenue_proxy"))).alias("revenue"),
        F.avg(F.when(~discounted, F.col("purchase_probability"))).alias("full_price_sale_rate"),
        F.avg(F.when(~discounted, F.col("revenue_proxy"))).alias("full_price_revenue"),
    ).filter("n > 0 AND full_price_rows > 0")
    total = F.sum("n")
    return cells.groupBy("category").agg(
        F.count(F.lit(1)).alias("cells"),
        total.alias("discounted_rows"),
        (F.sum("sales") / total).alias("sale_rate"),
        (F.sum(F.col("full_price_sale_rate") * F.col("n")) / total).alias("full_price_sale_rate"),
        (F.sum("revenue") / total).alias("revenue"),
        (F.sum(F.col("full_price_revenue") * F.col("n")) / total).alias("full_price_revenue"),
    )
