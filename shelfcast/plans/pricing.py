"""Pricing jobs: what-if scenarios against the panel, and price-plan ledgers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.sql import with_views
from shelfcast.operators import ledger, panel, pricing, scenario_plans, stats
from shelfcast.plans.ingest import product_daily_mart
from shelfcast.plans.panel import (
    _FITTED, PRODUCT_DAILY_VIEWS, calibrated_sql, conformed, train_rows,
)
from shelfcast.session import materialize, new_run_folder
from shelfcast.sources.storage import write_json, write_table
from shelfcast.sources.tables import read_price_plans, read_scenarios


def _fits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training rows, category elasticities and statistics.

    The fits stay lazy: each pricing query uses them in one plan, where Spark
    reuses their exchanges, so writing them first would only add jobs.
    """
    train = train_rows(spark, data_dir)
    return train, stats.fit_elasticity(train, ["category"]), stats.category_stats(train)


def snap_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.snap_to_grid(read_scenarios(spark, data_dir))


def demand_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context demand at each of the 39 grid prices for every scenario."""
    return pricing.demand_curves(read_scenarios(spark, data_dir), *_fits(spark, data_dir))


def what_if_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.what_if_margin(read_scenarios(spark, data_dir), *_fits(spark, data_dir))


def monotonicity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    train, elasticity, cat_stats = _fits(spark, data_dir)
    return pricing.monotonicity_audit(elasticity, train, cat_stats)


def linear_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.linear_demand(read_scenarios(spark, data_dir))


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and one-day profit of each scenario at its own price and context demand."""
    scenarios = read_scenarios(spark, data_dir)
    priced = pricing.context_demand_at_price(scenarios, *_fits(spark, data_dir))
    return pricing.unit_economics(priced).select("scenario_id", "demand", "sales", "profit")


def best_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.best_price(read_scenarios(spark, data_dir), *_fits(spark, data_dir))


def product_best_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best grid price of every scenario, with the product's own price response where it was fitted."""
    train, elasticity, cat_stats = _fits(spark, data_dir)
    own = stats.fit_elasticity(product_daily_mart(spark, data_dir), ["product_id", "category"],
                               price="avg_price", daily_keys=True, flag_fitted=True)
    return pricing.product_best_price(read_scenarios(spark, data_dir), train, elasticity, cat_stats, own)


def rule_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, cat_stats = _fits(spark, data_dir)
    return pricing.rule_prices(read_scenarios(spark, data_dir), cat_stats)


def random_prices(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return pricing.random_prices(read_scenarios(spark, data_dir), seed)


def scenario_inputs_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.scenario_inputs_from_history(panel.latest_lags(conformed(spark, data_dir)))


def _ledger(spark: SparkSession, data_dir: str, streaks: bool = False) -> DataFrame:
    rows = ledger.plan_rows(read_price_plans(spark, data_dir))
    return ledger.inventory_ledger(ledger.with_streaks(rows) if streaks else rows)


def inventory_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).select(
        "plan", "product_id", "category", "position", "day", "price", "demand", "opening", "sales", "closing", "profit"
    )


def price_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ledger.with_streaks(ledger.plan_rows(read_price_plans(spark, data_dir)))
    return rows.select("plan", "product_id", "position", "day", "price", "run", "penalty", "bonus")


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_totals(_ledger(spark, data_dir, streaks=True)).select(
        "plan", "product_id", "category", "days", "revenue", "profit", "units", "mean_price", "distinct_prices", "score"
    )


def running_plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.running_totals(_ledger(spark, data_dir))


def plan_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.plan_leaderboard(ledger.ledger_totals(_ledger(spark, data_dir), scored=False))


def plan_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.plan_gates(plan_leaderboard(spark, data_dir))


def pivot_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.pivot_results(plan_leaderboard(spark, data_dir))


def plan_ledger_from_scenarios(spark: SparkSession, data_dir: str, horizon: int = 30, seed: int = 42) -> DataFrame:
    """Day-by-day ledgers of rule, random and best-price plans for every pricing scenario, written as a table."""
    plans = scenario_plans.scenario_ledgers(read_scenarios(spark, data_dir), *_fits(spark, data_dir), horizon, seed)
    return materialize(plans, "scenario_ledgers")


def scenario_leaderboard(ledgers: DataFrame) -> DataFrame:
    """Generated plans compared per category; each scenario is a series."""
    series = ledgers.withColumns({"product_id": F.col("scenario_id").cast("string"), "position": F.col("day")})
    return ledger.plan_leaderboard(ledger.ledger_totals(series, scored=False))


RESULT_COLUMNS = ["section", "model", "category", "metric", "value", "passed"]


def plan_results(board: DataFrame, section: str) -> DataFrame:
    """The metrics of a leaderboard as long results rows of one section."""
    gated = board.join(ledger.plan_gates(board).drop("mean_profit"), ["plan", "category"])
    none = F.lit(None).cast("boolean")

    def metric(name: str, value: F.Column, passed: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"), passed.alias("passed"))

    return gated.select(
        F.lit(section).alias("section"),
        F.col("plan").alias("model"),
        "category",
        F.inline(
            F.array(
                metric("mean_profit", F.col("mean_profit"), F.col("beats_baselines")),
                metric("std_profit", F.col("std_profit"), none),
                metric("mean_revenue", F.col("mean_revenue"), none),
                metric("mean_units", F.col("mean_units"), none),
                metric("greedy_ratio", F.col("greedy_ratio"), F.col("near_greedy")),
            )
        ),
    )


def pricing_results(spark: SparkSession, data_dir: str, generated: DataFrame | None = None) -> DataFrame:
    """Long results table: metrics per (plan, category) and the curve audit per category.

    Ledgers of ``generated`` plans have a section of their own, apart from recorded plans of the same name.
    """
    results = plan_results(plan_leaderboard(spark, data_dir), "pricing")
    if generated is not None:
        results = results.unionByName(plan_results(scenario_leaderboard(generated), "generated_pricing"))
    audit = monotonicity_audit(spark, data_dir).select(
        F.lit("curve").alias("section"),
        F.lit("context_demand").alias("model"),
        "category",
        F.lit("violation_rate").alias("metric"),
        F.col("violation_rate").alias("value"),
        "passed",
    )
    return results.unionByName(audit)


def pricing_benchmark(spark: SparkSession, data_dir: str, run_tag: str | None = None, with_generated: bool = False) -> DataFrame:
    """Whole pricing evaluation: writes the results under a run tag, partitioned by section, with JSON metadata.

    ``with_generated`` also compares the plans that ``plan_ledger_from_scenarios`` makes.
    """
    run_tag = run_tag or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    folder = new_run_folder(spark, "pricing_benchmark")
    generated = plan_ledger_from_scenarios(spark, data_dir) if with_generated else None
    results = pricing_results(spark, data_dir, generated).withColumn("run_tag", F.lit(run_tag))
    write_table(results, f"{folder}/results", partition_by=["run_tag", "section"])
    write_json(spark, f"{folder}/run_metadata.json",
               {"run_tag": run_tag, "data_dir": data_dir,
                "sections": ["pricing", *(["generated_pricing"] if with_generated else []), "curve"]})
    back = spark.read.parquet(f"{folder}/results")
    return back.select(*RESULT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_GRID = "SELECT CAST(range AS INTEGER) AS price_idx, 25.0 + CAST(range AS DOUBLE) * 25.0 AS price FROM range(39)"


def _context_view(contexts: str) -> str:
    return f"""
SELECT c.category, c.day_of_week, coalesce(wd.m, cat.m, o.m) AS raw,
       coalesce(e.median_price, ov.median_price) AS el_median, coalesce(e.demand_elasticity, -0.35) AS el_beta
FROM ({contexts}) c
LEFT JOIN (SELECT category, day_of_week, avg(demand) AS m FROM split WHERE split = 'train' GROUP BY 1, 2) wd
  USING (category, day_of_week)
LEFT JOIN (SELECT category, avg(demand) AS m FROM split WHERE split = 'train' GROUP BY 1) cat USING (category)
CROSS JOIN (SELECT avg(demand) AS m FROM split WHERE split = 'train') o
LEFT JOIN elasticity e USING (category)
CROSS JOIN overall ov
"""


_SCENARIO_CONTEXT = _FITTED + [
    ("grid", _GRID),
    ("ctx", _context_view("SELECT DISTINCT category, day_of_week FROM pricing_scenarios")),
    ("own", "SELECT s.*, " + calibrated_sql("ctx.raw", "s.price", "ctx.el_median", "ctx.el_beta") + " AS demand "
            "FROM pricing_scenarios s JOIN ctx USING (category, day_of_week)"),
]

RULE_PRICES_BODY = """
SELECT category, rule, price_idx, 25.0 + CAST(price_idx AS DOUBLE) * 25.0 AS price FROM (
  SELECT c.category, r.rule,
    CAST(CASE r.rule WHEN 'low' THEN 0 WHEN 'mid' THEN 19 WHEN 'high' THEN 38
         ELSE CASE WHEN s.median_price IS NULL THEN 19
                   ELSE least(greatest(ceil((s.median_price - 25.0) / 25.0 - 0.5), 0), 38) END END AS INTEGER)
      AS price_idx
  FROM (SELECT DISTINCT category FROM pricing_scenarios) c
  CROSS JOIN (VALUES ('low'), ('mid'), ('high'), ('median')) r(rule)
  LEFT JOIN (SELECT * FROM stats WHERE category IS NOT NULL) s USING (category)
)
"""

SNAP_TO_GRID_SQL = """
SELECT scenario_id, price, idx AS price_idx, 25.0 + CAST(idx AS DOUBLE) * 25.0 AS grid_price
FROM (SELECT *, CAST(least(greatest(ceil((price - 25.0) / 25.0 - 0.5), 0), 38) AS INTEGER) AS idx
      FROM pricing_scenarios)
"""

DEMAND_CURVES_SQL = with_views(
    _SCENARIO_CONTEXT,
    "SELECT s.scenario_id, g.price_idx, g.price, "
    + calibrated_sql("ctx.raw", "g.price", "ctx.el_median", "ctx.el_beta")
    + " AS demand FROM pricing_scenarios s JOIN ctx USING (category, day_of_week) CROSS JOIN grid g",
)

WHAT_IF_MARGIN_SQL = with_views(
    _SCENARIO_CONTEXT,
    "SELECT scenario_id, category, price, demand, (price - 75.0) * greatest(demand, 0.0) AS margin FROM own",
)


def _sales_sql(demand: str, stock: str) -> str:
    return (f"CASE WHEN {demand} <= 0 THEN CAST(0 AS BIGINT) "
            f"ELSE least(CAST(ceil({demand}) AS BIGINT), greatest(CAST({stock} AS BIGINT), 0)) END")


def _profit_sql(price: str, demand: str, sales: str, stock: str) -> str:
    return (f"{price} * {sales} - 75.0 * {sales} - 0.5 * {stock} - 10.0 * greatest({demand} - {sales}, 0.0)")


UNIT_ECONOMICS_SQL = with_views(
    _SCENARIO_CONTEXT + [("u", f"SELECT *, {_sales_sql('demand', 'inventory')} AS sales FROM own")],
    f"SELECT scenario_id, demand, sales, {_profit_sql('price', 'demand', 'sales', 'inventory')} AS profit FROM u",
)

BEST_PRICE_SQL = with_views(
    _SCENARIO_CONTEXT + [
        ("c", "SELECT s.scenario_id, s.inventory, g.price_idx, g.price, "
              + calibrated_sql("ctx.raw", "g.price", "ctx.el_median", "ctx.el_beta")
              + " AS demand FROM pricing_scenarios s JOIN ctx USING (category, day_of_week) CROSS JOIN grid g"),
        ("cs", f"SELECT *, {_sales_sql('demand', 'inventory')} AS sales FROM c"),
        ("cp", f"SELECT *, {_profit_sql('price', 'demand', 'sales', 'inventory')} AS profit FROM cs"),
    ],
    """
SELECT scenario_id, price_idx, price, demand, sales, profit FROM (
  SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY profit DESC, price_idx) AS rn FROM cp
) WHERE rn = 1
""",
)

# Reference SQL (DuckDB): thirty-day ledgers of the generated plans but for the random one.
PLAN_LEDGER_FROM_SCENARIOS_SQL = with_views(
    _SCENARIO_CONTEXT + [
        ("weekly", _context_view("SELECT category, CAST(range AS INTEGER) AS day_of_week "
                                 "FROM (SELECT DISTINCT category FROM pricing_scenarios) CROSS JOIN range(7)")),
        ("curve", "SELECT w.category, w.day_of_week, g.price_idx, g.price, "
                  + calibrated_sql("w.raw", "g.price", "w.el_median", "w.el_beta") + " AS demand FROM weekly w CROSS JOIN grid g"),
        ("open_rules", f"SELECT category, rule, price_idx FROM ({RULE_PRICES_BODY}) UNION ALL "
                  "SELECT DISTINCT category, 'greedy', CAST(NULL AS INTEGER) FROM pricing_scenarios"),
    ],
    f"""
SELECT * FROM (
  WITH RECURSIVE days AS (
    SELECT r.rule AS plan, s.scenario_id, 0 AS day, s.product_id, s.category, CAST((s.day_of_week + 6) % 7 AS INTEGER) AS day_of_week,
      r.price_idx AS rule_idx, 0 AS price_idx, 0.0::DOUBLE AS price, 0.0::DOUBLE AS demand, 0::BIGINT AS opening, 0::BIGINT AS sales,
      s.inventory AS closing
    FROM pricing_scenarios s JOIN open_rules r USING (category)
    UNION ALL
    SELECT plan, scenario_id, day + 1, product_id, category, day_of_week, rule_idx, price_idx, price, demand, opening, sales,
      CASE WHEN opening - sales <= 20 THEN least(opening - sales + 100, 500) ELSE opening - sales END
    FROM (
      SELECT *, row_number() OVER (PARTITION BY plan, scenario_id
        ORDER BY {_profit_sql('price', 'demand', 'sales', 'opening')} DESC, price_idx) AS choice
      FROM (
        SELECT d.plan, d.scenario_id, d.day, d.product_id, d.category, c.day_of_week, d.rule_idx, c.price_idx, c.price, c.demand,
          d.closing AS opening, {_sales_sql('c.demand', 'd.closing')} AS sales
        FROM days d JOIN curve c ON c.category = d.category AND c.day_of_week = (d.day_of_week + 1) % 7
          AND c.price_idx = coalesce(d.rule_idx, c.price_idx)
        WHERE d.day < 30
      )
    ) WHERE choice = 1
  )
  SELECT plan, scenario_id, day, product_id, category, day_of_week, price_idx, price, demand, opening, sales, closing,
    {_profit_sql('price', 'demand', 'sales', 'closing')} AS profit
  FROM days WHERE day > 0
)
""",
)

# Reference SQL (DuckDB): best grid price per scenario; product elasticity where the product's fit is usable.
PRODUCT_BEST_PRICE_SQL = with_views(
    _SCENARIO_CONTEXT + PRODUCT_DAILY_VIEWS + [
        ("product_fit", """
SELECT product_id, category, coalesce(median(p), 1.0) AS median_price, least(greatest(regr_slope(y, x), -1.5), 0.05) AS beta
FROM (
  SELECT product_id, category,
    CASE WHEN avg_price > 0 AND demand >= 0 THEN ln(1 + avg_price) END AS x,
    CASE WHEN avg_price > 0 AND demand >= 0 THEN ln(1 + demand) END AS y,
    CASE WHEN avg_price > 0 AND demand >= 0 THEN avg_price END AS p
  FROM product_daily
) GROUP BY product_id, category
HAVING count(x) >= 10 AND coalesce(stddev_samp(x) > 1e-6, false)
"""),
        ("c", "SELECT s.scenario_id, s.product_id, s.inventory, g.price_idx, g.price, "
              + calibrated_sql("ctx.raw", "g.price", "CASE WHEN o.beta IS NOT NULL THEN o.median_price ELSE ctx.el_median END",
                               "coalesce(o.beta, ctx.el_beta)")
              + " AS demand, o.beta IS NOT NULL AS own_elasticity "
              "FROM pricing_scenarios s JOIN ctx USING (category, day_of_week) "
              "LEFT JOIN product_fit o ON o.product_id = s.product_id AND o.category = s.category CROSS JOIN grid g"),
        ("cs", f"SELECT *, {_sales_sql('demand', 'inventory')} AS sales FROM c"),
        ("cp", f"SELECT *, {_profit_sql('price', 'demand', 'sales', 'inventory')} AS profit FROM cs"),
    ],
    """
SELECT scenario_id, product_id, price_idx, price, demand, sales, profit, own_elasticity FROM (
  SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY profit DESC, price_idx) AS rn FROM cp
) WHERE rn = 1
""",
)

MONOTONICITY_AUDIT_SQL = with_views(
    _FITTED + [
        ("probe", "SELECT CAST(range AS INTEGER) AS price_idx, CASE WHEN range = 14 THEN 975.0 "
                  "ELSE 25.0 + CAST(range AS DOUBLE) * (950.0 / 14) END AS price FROM range(15)"),
        ("ctx", _context_view("SELECT category, 2 AS day_of_week FROM elasticity")),
        ("curve", "SELECT ctx.category, p.price_idx, "
                  + calibrated_sql("ctx.raw", "p.price", "ctx.el_median", "ctx.el_beta")
                  + " AS demand FROM ctx CROSS JOIN probe p"),
    ],
    """
SELECT category, 15 AS n_prices, CAST(violations AS INTEGER) AS violations, violations / 14.0 AS violation_rate,
       violations / 14.0 <= 0.15 AS passed
FROM (
  SELECT category, count(*) FILTER (WHERE demand - prev > 1e-6) AS violations
  FROM (SELECT *, lag(demand) OVER (PARTITION BY category ORDER BY price_idx) AS prev FROM curve)
  GROUP BY category
)
""",
)

LINEAR_DEMAND_SQL = """
SELECT scenario_id, greatest(2.0 - 0.8 * (price - 25.0) + 10.0 * sin(day_of_week * (2 * pi() / 7)), 0.0) AS demand
FROM pricing_scenarios
"""

RULE_PRICES_SQL = with_views(_FITTED, RULE_PRICES_BODY)

SCENARIO_INPUTS_FROM_HISTORY_SQL = with_views(
    _FITTED[:2],
    """
SELECT store_id, category, day, CAST(isodow(day) - 1 AS INTEGER) AS day_of_week, CAST(month(day) AS INTEGER) AS month,
  CAST(CASE WHEN isodow(day) - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(CASE WHEN month(day) IN (11, 12) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday_season,
  price, demand_lag1, demand_roll7_mean
FROM (
  SELECT store_id, category, CAST(arg_max(day, position) + INTERVAL 1 DAY AS DATE) AS day,
         arg_max(price, position) AS price, arg_max(demand, position) AS demand_lag1,
         avg(demand) FILTER (WHERE position > n - 7) AS demand_roll7_mean
  FROM (SELECT *, count(*) OVER (PARTITION BY store_id, category) AS n FROM lags)
  GROUP BY store_id, category
)
""",
)

_PLAN_ROWS = """
SELECT *, CAST(row_number() OVER (PARTITION BY plan, product_id ORDER BY day, price, demand, category) AS INTEGER)
  AS position
FROM (SELECT plan, product_id, category, day, price, coalesce(demand, 0.0) AS demand
      FROM (SELECT DISTINCT plan, product_id, category, day, price, demand FROM price_plans))
"""

_STREAKS = """
SELECT *, CASE WHEN run > 5 THEN -1.5 * (run - 5) * 0.01 ELSE 0.0 END AS penalty,
  CASE WHEN chg = 1 AND lag(run) OVER w >= 5 THEN 0.04 ELSE 0.0 END AS bonus
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY plan, product_id, grp ORDER BY position) AS INTEGER) AS run FROM (
    SELECT *, sum(chg) OVER (PARTITION BY plan, product_id ORDER BY position ROWS UNBOUNDED PRECEDING) AS grp FROM (
      SELECT *, CASE WHEN lag(price) OVER w IS NULL OR lag(price) OVER w <> price THEN 1 ELSE 0 END AS chg
      FROM plan_rows WINDOW w AS (PARTITION BY plan, product_id ORDER BY position)
    )
  )
) WINDOW w AS (PARTITION BY plan, product_id ORDER BY position)
"""


def _closing_sql(opening: str, demand: str) -> str:
    left = f"({opening} - {_sales_sql(demand, opening)})"
    return f"CASE WHEN {left} <= 20 THEN least({left} + 100, 500) ELSE {left} END"


_LEDGER = f"""
SELECT plan, product_id, position, CAST(100 AS BIGINT) AS opening, {_sales_sql('demand', '100')} AS sales,
       CAST({_closing_sql('100', 'demand')} AS BIGINT) AS closing
FROM plan_rows WHERE position = 1
UNION ALL
SELECT n.plan, n.product_id, n.position, r.closing, {_sales_sql('n.demand', 'r.closing')},
       CAST({_closing_sql('r.closing', 'n.demand')} AS BIGINT)
FROM roll r JOIN plan_rows n ON n.plan = r.plan AND n.product_id = r.product_id AND n.position = r.position + 1
"""

_LEDGER_VIEWS = [
    ("plan_rows", _PLAN_ROWS),
    ("roll", _LEDGER),
    ("led", "SELECT p.*, r.opening, r.sales, r.closing, "
            + _profit_sql("p.price", "p.demand", "r.sales", "r.closing")
            + " AS profit FROM plan_rows p JOIN roll r USING (plan, product_id, position)"),
    ("streaks", _STREAKS),
    ("totals", """
SELECT l.plan, l.product_id, arg_min(l.category, l.position) AS category, count(*) AS days,
  sum(l.price * l.sales) AS revenue, sum(l.profit) AS profit, CAST(sum(l.sales) AS BIGINT) AS units,
  avg(l.price) AS mean_price, count(DISTINCT l.price) AS distinct_prices,
  sum(0.01 * l.profit + s.penalty + s.bonus) AS score
FROM led l JOIN streaks s USING (plan, product_id, position) GROUP BY l.plan, l.product_id
"""),
    ("board", """
SELECT plan, category, count(*) AS series, avg(profit) AS mean_profit, stddev_pop(profit) AS std_profit,
  avg(revenue) AS mean_revenue, avg(units) AS mean_units, avg(mean_price) AS mean_price,
  quantile_cont(profit, 0.25) AS q1, quantile_cont(profit, 0.5) AS median, quantile_cont(profit, 0.75) AS q3
FROM totals GROUP BY plan, category
"""),
    ("ranked", "SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY mean_profit DESC) AS INTEGER) AS rank "
               "FROM board"),
    ("gates", """
SELECT b.plan, b.category, b.mean_profit,
  b.mean_profit > coalesce(m.mid, 0.0) AND b.mean_profit > coalesce(m.rnd, 0.0) AS beats_baselines,
  CASE WHEN m.greedy > 0 THEN b.mean_profit / m.greedy END AS greedy_ratio,
  CASE WHEN m.greedy > 0 THEN b.mean_profit / m.greedy >= 0.95 END AS near_greedy
FROM board b JOIN (
  SELECT category, max(mean_profit) FILTER (WHERE plan = 'mid') AS mid,
         max(mean_profit) FILTER (WHERE plan = 'random') AS rnd,
         max(mean_profit) FILTER (WHERE plan = 'greedy') AS greedy
  FROM board GROUP BY category
) m USING (category)
"""),
]


def _ledger_sql(body: str, upto: int = len(_LEDGER_VIEWS)) -> str:
    return with_views(_LEDGER_VIEWS[:upto], body, recursive=True)


INVENTORY_LEDGER_SQL = _ledger_sql(
    "SELECT plan, product_id, category, position, day, price, demand, opening, sales, closing, profit FROM led", 3
)
PRICE_STREAKS_SQL = with_views(
    [("plan_rows", _PLAN_ROWS), ("streaks", _STREAKS)],
    "SELECT plan, product_id, position, day, price, run, penalty, bonus FROM streaks",
)
LEDGER_TOTALS_SQL = _ledger_sql("SELECT * FROM totals", 5)
RUNNING_PLAN_TOTALS_SQL = _ledger_sql(
    """
SELECT plan, product_id, position, day,
  sum(price * sales) OVER (PARTITION BY plan, product_id ORDER BY position ROWS UNBOUNDED PRECEDING) AS cum_revenue,
  sum(profit) OVER (PARTITION BY plan, product_id ORDER BY position ROWS UNBOUNDED PRECEDING) AS cum_profit
FROM led
""",
    3,
)
PLAN_LEADERBOARD_SQL = _ledger_sql("SELECT * FROM ranked", 7)
PLAN_GATES_SQL = _ledger_sql("SELECT * FROM gates")
PIVOT_RESULTS_SQL = _ledger_sql(
    """
SELECT category,
  max(mean_profit) FILTER (WHERE plan = 'low') AS low, max(mean_profit) FILTER (WHERE plan = 'mid') AS mid,
  max(mean_profit) FILTER (WHERE plan = 'high') AS high, max(mean_profit) FILTER (WHERE plan = 'random') AS random,
  max(mean_profit) FILTER (WHERE plan = 'median') AS median,
  max(mean_profit) FILTER (WHERE plan = 'greedy') AS greedy,
  max(mean_profit) FILTER (WHERE plan = 'agent_v1') AS agent_v1
FROM board GROUP BY category
""",
    6,
)
