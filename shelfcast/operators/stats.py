"""Fitted statistics: category summaries, vocabulary, price rules and elasticities.

Fitted state stays in DataFrames keyed by category (or product) and is joined
back where it is used; only the category vocabulary is ever collected, because
it fixes the names of the indicator columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import CONFIGURED_CATEGORIES, DEFAULT_CONTEXT, ContextRules
from shelfcast.operators.quantiles import exact_quantiles

STATS_COLUMNS = ["category", "rows", "median_price", "mean_discount_rate", "mean_transaction_count", "mean_demand"]


def category_stats(train: DataFrame) -> DataFrame:
    """Per category and overall (category NULL): rows, median price and plain means.

    Means come from one rollup; medians from ``exact_quantiles`` per category
    and over all rows, so no category is sorted inside a single task.
    """
    means = (
        train.rollup("category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("avg_discount_rate").alias("mean_discount_rate"),
            F.avg("transaction_count").alias("mean_transaction_count"),
            F.avg("demand").alias("mean_demand"),
            F.grouping("category").alias("_overall"),
        )
        .filter((F.col("_overall") == 1) | F.col("category").isNotNull())
    )
    # Each row once under its category and once under the overall group (_all = 1),
    # so one sort yields both kinds of median.
    both = train.filter(F.col("category").isNotNull()).select(F.lit(0).alias("_all"), "category", "price").unionByName(
        train.select(F.lit(1).alias("_all"), F.lit(None).cast("string").alias("category"), "price"))
    medians = exact_quantiles(both, ["_all", "category"], "price", {"median_price": 0.5})
    medians = medians.select(F.col("_all").alias("_ma"), F.col("category").alias("_mc"), "median_price")
    on = (means["_overall"] == medians["_ma"]) & means["category"].eqNullSafe(medians["_mc"])
    return means.join(medians, on, "left").select(*STATS_COLUMNS)


def overall_stats(stats: DataFrame) -> DataFrame:
    """The one overall row of ``category_stats``, with prefixed column names."""
    return stats.filter(F.col("category").isNull()).select(
        *[F.col(c).alias(f"all_{c}") for c in STATS_COLUMNS if c != "category"]
    )


def column_name(category: F.Column) -> F.Column:
    """'category_' + name with spaces as '_' and '&' as 'and'."""
    return F.concat(F.lit("category_"), F.replace(F.replace(category, F.lit(" "), F.lit("_")), F.lit("&"), F.lit("and")))


def category_vocabulary(train: DataFrame, configured: tuple[str, ...] = CONFIGURED_CATEGORIES) -> DataFrame:
    """Categories of the training rows: configured ones first in their order, then the rest by code point."""
    configured_rank = F.array_position(F.array(*[F.lit(c) for c in configured]), F.col("category"))
    ranked = train.select("category").distinct().withColumn(
        "_rank", F.when(configured_rank > 0, configured_rank).otherwise(F.lit(len(configured) + 1))
    )
    order = Window.orderBy("_rank", "category")
    return ranked.select(
        F.row_number().over(order).cast("int").alias("position"),
        "category",
        column_name(F.col("category")).alias("column_name"),
    )


def _guarded_rule(y: str, x: F.Column, n: F.Column, sx: F.Column, rules: ContextRules) -> tuple[F.Column, F.Column]:
    ok = (n >= rules.min_rule_rows) & sx.isNotNull() & (sx > rules.min_std)
    slope = F.when(ok, F.regr_slope(F.col(y), x)).otherwise(F.lit(0.0))
    intercept = F.when(ok, F.regr_intercept(F.col(y), x)).otherwise(F.avg(y))
    return slope, intercept


def fit_price_rules(train: DataFrame, rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Per category, least-squares lines of discount rate and of count on ln(1 + price)."""
    x = F.log1p("price")
    with_x = train.withColumn("_x", x)
    n = F.count("_x")
    sx = F.stddev_samp("_x")
    ds, di = _guarded_rule("avg_discount_rate", F.col("_x"), n, sx, rules)
    ts, ti = _guarded_rule("transaction_count", F.col("_x"), n, sx, rules)
    medians = exact_quantiles(train, ["category"], "price", {"median_price": 0.5}).withColumnRenamed(
        "category", "_mc")
    lines = with_x.groupBy("category").agg(
        F.avg("avg_discount_rate").alias("mean_discount_rate"),
        F.avg("transaction_count").cast("double").alias("mean_transaction_count"),
        ds.cast("double").alias("discount_slope"),
        di.cast("double").alias("discount_intercept"),
        ts.cast("double").alias("txn_slope"),
        ti.cast("double").alias("txn_intercept"),
    )
    return lines.join(medians, lines["category"].eqNullSafe(medians["_mc"]), "left").select(
        "category", "median_price", "mean_discount_rate", "mean_transaction_count",
        "discount_slope", "discount_intercept", "txn_slope", "txn_intercept",
    )


def fit_elasticity(
    rows: DataFrame,
    keys: list[str],
    price: str = "price",
    demand: str = "demand",
    rules: ContextRules = DEFAULT_CONTEXT,
    daily_keys: bool = False,
    flag_fitted: bool = False,
) -> DataFrame:
    """Log-log slope of demand on price per key, clipped, with guarded fallbacks.

    Invalid rows (price <= 0 or demand < 0) are masked rather than filtered,
    so a key whose rows are all invalid still gets its fallback row.

    ``daily_keys`` says that the rows hold at most one row per key and day (a
    product-daily mart): a group is then bounded by the number of days, and
    the median is taken inside the same aggregation. Otherwise (a category of
    a store panel grows with the stores) it comes from ``exact_quantiles``.
    ``flag_fitted`` adds ``fitted``: whether the slope is the key's own fit
    rather than the default.
    """
    valid = (F.col(price) > 0) & (F.col(demand) >= 0)
    x = F.when(valid, F.log1p(price))
    y = F.when(valid, F.log1p(demand))
    masked = rows.select(*keys, x.alias("_x"), y.alias("_y"), F.when(valid, F.col(price)).alias("_p"),
                         F.when(valid, F.col(demand)).alias("_d"))
    n_valid = F.count("_x")
    sx = F.stddev_samp("_x")
    fitted = F.least(F.greatest(F.regr_slope("_y", "_x"), F.lit(rules.elasticity_low)), F.lit(rules.elasticity_high))
    ok = (n_valid >= rules.min_elasticity_rows) & sx.isNotNull() & (sx > rules.min_std)
    flag = [ok.alias("fitted")] if flag_fitted else []
    if daily_keys:
        return masked.groupBy(*keys).agg(
            n_valid.alias("days"),
            F.coalesce(F.median("_p"), F.lit(1.0)).alias("median_price"),
            F.coalesce(F.avg("_d"), F.lit(1.0)).alias("mean_demand"),
            F.when(ok, fitted).otherwise(F.lit(rules.default_elasticity)).cast("double").alias("demand_elasticity"),
            *flag,
        )
    fits = masked.groupBy(*keys).agg(
        n_valid.alias("days"),
        F.coalesce(F.avg("_d"), F.lit(1.0)).alias("mean_demand"),
        F.when(ok, fitted).otherwise(F.lit(rules.default_elasticity)).cast("double").alias("demand_elasticity"),
        *flag,
    )
    medians = exact_quantiles(masked, keys, "_p", {"_median": 0.5}).select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], "_median"
    )
    on = [fits[k].eqNullSafe(medians[f"_m_{k}"]) for k in keys]
    return fits.join(medians, on, "left").select(
        *[fits[k] for k in keys], "days", F.coalesce(F.col("_median"), F.lit(1.0)).alias("median_price"),
        "mean_demand", "demand_elasticity", *(["fitted"] if flag_fitted else []),
    )
