"""The delivered demand panel: conforming, checks, lag features and train/test splits.

A series is one (store_id, category). Lag windows partition by series, so each
task holds whole series of one row per day; no window spans the whole table.
The time split finds its cut day from per-day counts (one small row per day)
and ranks rows only on that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import is_holiday_season, uniform_draw
from shelfcast.operators.cleaning import DataQualityError
from shelfcast.sources.tables import OPTIONAL_HISTORY_COLUMNS, REQUIRED_HISTORY_COLUMNS, missing_columns

SERIES = ["store_id", "category"]
CONFORMED_COLUMNS = [
    "day", "store_id", "category", "price", "avg_price", "avg_discount_rate", "transaction_count", "demand",
    "day_of_week", "month", "is_weekend", "is_holiday_season",
]
# Order of rows within a series: by day and demand, then by the remaining
# values so that positions are deterministic when (day, demand) repeats.
SERIES_ORDER = [
    "day", "demand", "date", "price", "avg_price", "avg_discount_rate", "transaction_count",
    "is_holiday_season", "day_of_week", "month", "is_weekend",
]
LAG_COLUMNS = ["store_id", "category", "position", "day", "demand", "demand_lag1", "demand_roll7_mean"]
SPLIT_ORDER = ["day", "store_id", "category", "demand", "position"]


def conform_demand_history(history: DataFrame) -> DataFrame:
    """Fill the optional panel fields with the defaults training expects.

    ``price`` falls back to ``avg_price``; the holiday flag to the month rule;
    the discount rate to clip(avg_discount / price, 0, 1) (0 without a usable
    discount or price); the count to 1. These columns may be absent altogether, and one
    of the two prices too. The raw ``date`` stays as a tie-break.
    """
    missing = missing_columns(history, REQUIRED_HISTORY_COLUMNS)
    absent = missing_columns(history, list(OPTIONAL_HISTORY_COLUMNS))
    if missing or {"price", "avg_price"} <= set(absent):
        raise DataQualityError(f"demand history lacks required columns: {missing or ['price or avg_price']}")
    history = history.withColumns({name: F.lit(None).cast(OPTIONAL_HISTORY_COLUMNS[name]) for name in absent})
    if "avg_price" in absent:
        history = history.withColumn("avg_price", F.col("price"))
    price = F.coalesce(F.col("price"), F.col("avg_price"))
    derived_rate = (
        F.when(
            F.col("avg_discount").isNotNull() & (price > 0),
            F.least(F.greatest(F.col("avg_discount") / price, F.lit(0.0)), F.lit(1.0)),
        ).otherwise(F.lit(0.0))
    )
    return history.select(
        F.to_date("date").alias("day"),
        "store_id",
        "category",
        price.alias("price"),
        "avg_price",
        F.coalesce(F.col("avg_discount_rate"), derived_rate).alias("avg_discount_rate"),
        F.coalesce(F.col("transaction_count"), F.lit(1).cast("long")).alias("transaction_count"),
        "demand",
        "day_of_week",
        "month",
        "is_weekend",
        F.coalesce(F.col("is_holiday_season"), is_holiday_season("month")).cast("int").alias("is_holiday_season"),
        "date",
    )


HISTORY_RULES = ["duplicate_key", "negative_demand", "non_positive_avg_price", "null_price", "empty_table"]


def validate_demand_history(history: DataFrame, strict: bool = False) -> DataFrame:
    """(rule, violations) for the delivered panel; strict mode raises on any hard rule."""
    keys = history.groupBy(F.to_date("date").alias("day"), "store_id", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("demand") < 0).alias("neg"),
        F.count_if(F.col("avg_price") <= 0).alias("nonpos"),
        F.count_if(F.col("price").isNull()).alias("nullp"),
    )
    totals = keys.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_key"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negative_demand"),
        F.coalesce(F.sum("nonpos"), F.lit(0)).cast("long").alias("non_positive_avg_price"),
        F.coalesce(F.sum("nullp"), F.lit(0)).cast("long").alias("null_price"),
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("long").alias("empty_table"),
    )
    report = totals.unpivot([], HISTORY_RULES, "rule", "violations")
    if strict:
        bad = {r["rule"]: r["violations"] for r in report.collect() if r["rule"] != "null_price" and r["violations"]}
        if bad:
            raise DataQualityError(f"demand history breaks rules: {bad}")
    return report


def _series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy(*SERIES_ORDER)


def demand_lags(conformed: DataFrame, fill: DataFrame | None = None) -> DataFrame:
    """Position, previous demand and mean of up to seven previous rows per series.

    Lags count rows, not days. A series' first row takes the series mean for
    both features: over all its rows by default, or from ``fill`` (columns
    store_id, category, fill_demand), for example training rows only.
    """
    w = _series_window()
    lag_frame = w.rowsBetween(-7, -1)
    positioned = conformed.withColumn("position", F.row_number().over(w).cast("long"))
    if fill is None:
        first_fill: Column = F.avg("demand").over(Window.partitionBy(*SERIES))
        out = positioned.withColumn("_fill", first_fill)
    else:
        out = positioned.join(fill.withColumnRenamed("fill_demand", "_fill"), SERIES, "left")
    first = F.col("position") == 1
    return out.withColumns(
        {
            "demand_lag1": F.when(first, F.col("_fill")).otherwise(F.lag("demand").over(w)),
            "demand_roll7_mean": F.when(first, F.col("_fill")).otherwise(F.avg("demand").over(lag_frame)),
        }
    ).drop("_fill")


def latest_lags(conformed: DataFrame, with_recent: bool = False) -> DataFrame:
    """Per series: last day, last demand, mean of the last seven rows, last price.

    With ``with_recent`` also these rows' demands, oldest first.

    ``row_number`` over a descending order filtered to 7 becomes a
    ``WindowGroupLimit``, so only seven rows per series leave each task.
    """
    desc = Window.partitionBy(*SERIES).orderBy(*[F.col(c).desc() for c in SERIES_ORDER])
    last7 = conformed.withColumn("rn", F.row_number().over(desc)).filter(F.col("rn") <= 7)
    return last7.groupBy(*SERIES).agg(
        F.min_by("day", "rn").alias("last_day"),
        F.min_by("demand", "rn").alias("demand_lag1"),
        F.avg("demand").alias("demand_roll7_mean"),
        F.min_by("price", "rn").alias("last_price"),
        *([F.transform(F.array_sort(F.collect_list(F.struct((-F.col("rn")).alias("back"), "demand"))), lambda row: row["demand"]).alias("recent")]
          if with_recent else []),
    )


def split_point(lagged: DataFrame, test_size: float = 0.2) -> tuple | None:
    """(cut day, test rows on that day) for a test set of the last max(1, floor(n * test_size)) rows.

    Computed from per-day row counts, a table of one row per day; only these
    two scalars reach the driver. None for an empty panel.
    """
    per_day = lagged.groupBy("day").agg(F.count(F.lit(1)).alias("day_rows"))
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = per_day.select(
        "day",
        "day_rows",
        F.coalesce(F.sum("day_rows").over(later), F.lit(0)).alias("rows_after"),
        F.sum("day_rows").over(Window.partitionBy()).alias("n"),
    )
    k = F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(float(test_size)))).cast("long")
    cut = days.filter((F.col("rows_after") < k) & (k <= F.col("rows_after") + F.col("day_rows")))
    row = cut.select("day", (k - F.col("rows_after")).alias("need")).first()
    return None if row is None else (row["day"], row["need"])


def time_split(lagged: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Mark the last max(1, floor(n * test_size)) rows by (day, store, category, demand, position) as test.

    Days after the cut day are test and days before it train; only the rows of
    the cut day itself are ranked, and that filter reaches the scan, so no
    window covers the whole table.
    """
    point = split_point(lagged, test_size)
    if point is None:
        return lagged.withColumn("split", F.lit("train"))
    cut_day, need = point
    day = F.col("day")
    whole = lagged.filter(day != F.lit(cut_day)).withColumn(
        "split", F.when(day > F.lit(cut_day), F.lit("test")).otherwise(F.lit("train"))
    )
    # On the cut day whole stores are counted off from the last one; only the store in which the cut falls is ranked.
    on_day = lagged.filter(day == F.lit(cut_day))
    later = Window.orderBy(F.col("store_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    stores = on_day.groupBy("store_id").agg(F.count(F.lit(1)).alias("store_rows")).withColumn(
        "rows_after", F.coalesce(F.sum("store_rows").over(later), F.lit(0)))
    cut_store, after = stores.filter((F.col("rows_after") < need) & (F.col("rows_after") + F.col("store_rows") >= need)).select(
        "store_id", "rows_after").first()
    from_end = Window.partitionBy("day", "store_id").orderBy(*[F.col(c).desc() for c in SPLIT_ORDER])
    other = on_day.filter(~F.col("store_id").eqNullSafe(F.lit(cut_store))).withColumn(
        "split", F.when(F.col("store_id") > F.lit(cut_store), F.lit("test")).otherwise(F.lit("train")))
    on_cut = on_day.filter(F.col("store_id").eqNullSafe(F.lit(cut_store))).withColumn(
        "split", F.when(F.row_number().over(from_end) <= F.lit(need - after), F.lit("test")).otherwise(F.lit("train")))
    return whole.unionByName(other).unionByName(on_cut)


def random_split(lagged: DataFrame, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    """Seeded split whose membership is a function of (store_id, category, position) and the seed."""
    draw = uniform_draw(seed, "store_id", "category", "position")
    return lagged.withColumn("split", F.when(draw < F.lit(float(test_size)), "test").otherwise("train"))


def split_profile(split: DataFrame) -> DataFrame:
    """Train and test sizes, first and last test day, zero-demand share of the test rows."""
    test = F.col("split") == "test"
    return split.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.min(F.when(test, F.col("day"))).alias("test_start"),
        F.max(F.when(test, F.col("day"))).alias("test_end"),
        F.try_divide(
            F.count_if(test & (F.col("demand") == 0)).cast("double"), F.count_if(test).cast("double")
        ).alias("zero_share_test"),
    )
