"""Stock carried from day to day: what a day sells, and what is left for the next.

Restocking makes a day's opening depend on the whole past of its series, so no
running sum gives it. The folds here step many series together: each step is one
NumPy operation over the current day of every series at hand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.config import Economics, PriceGrid

#: Scenarios whose plans are worked out together.
SCENARIOS_AT_ONCE = 1_000


def sell_day(opening: np.ndarray, demand: np.ndarray, econ: Economics) -> tuple[np.ndarray, np.ndarray]:
    """Units sold and closing stock of one day; stock is filled up where little is left."""
    wanted = np.ceil(np.where(demand > 0, demand, 0.0))
    sales = np.minimum(wanted, np.maximum(opening, 0)).astype(np.int64)
    left = opening - sales
    return sales, np.where(left <= econ.restock_threshold, np.minimum(left + econ.restock_amount, econ.max_stock), left)


def day_profit(price: np.ndarray, demand: np.ndarray, sales: np.ndarray, stock: np.ndarray, econ: Economics) -> np.ndarray:
    """Margin of the units sold, less the cost of the stock held and of unmet demand."""
    return (price * sales - econ.unit_cost * sales - econ.holding_cost * stock
            - econ.stockout_penalty * np.maximum(demand - sales, 0.0))


def roll_series(econ: Economics) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds ``opening, sales, closing, profit`` to rows sorted by series and ``position``.

    A series begins where the position is 1. One that runs on into the next batch takes its stock along.
    """

    def roll(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = econ.opening_stock
        for rows in batches:
            position, demand = rows["position"].to_numpy(), rows["demand"].to_numpy(dtype=float)
            opening, sales, closing = (np.zeros(len(rows), dtype=np.int64) for _ in range(3))
            starts = np.union1d([0], np.flatnonzero(position == 1))[:len(rows)]
            lengths = np.diff(np.append(starts, len(rows)))
            stock = np.where(position[starts] == 1, econ.opening_stock, carried)
            # With the longest series first, those that still have rows are always the leading ones.
            order = np.argsort(-lengths, kind="stable")
            starts, lengths, stock = starts[order], lengths[order], stock[order]
            for day in range(lengths.max(initial=0)):
                open_series = np.searchsorted(-lengths, -day)
                at, stock = starts[:open_series] + day, stock[:open_series]
                opening[at] = stock
                sales[at], stock = sell_day(stock, demand[at], econ)
                closing[at] = stock
            if len(rows):
                carried = closing[-1]
            profit = day_profit(rows["price"].to_numpy(dtype=float), demand, sales, closing, econ)
            yield rows.assign(opening=opening, sales=sales, closing=closing, profit=profit)

    return roll


PLAN_LEDGER_SCHEMA = ("plan string, scenario_id long, day int, product_id string, category string, day_of_week int, price_idx int, "
                      "price double, demand double, opening long, sales long, closing long, profit double")


def roll_scenarios(plans: list[str], horizon: int, grid: PriceGrid, econ: Economics
                   ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ledgers of each scenario on each plan, over ``horizon`` days.

    Rows hold ``week``, the demand at every weekday and grid level in turn, and for each plan a
    column of its name with the level of every day; where that is null, the plan takes the level
    that earns most on the day's opening stock.
    """
    prices = grid.low + np.arange(grid.levels) * grid.step

    def ledger(batch: pa.RecordBatch, plan: str) -> pa.RecordBatch:
        count = batch.num_rows
        each = np.arange(count)
        week = np.asarray(batch.column("week").flatten()).astype(float).reshape(count, 7, grid.levels)
        fixed = batch.column(plan)
        levels = None if fixed.null_count else np.asarray(fixed.flatten()).reshape(count, horizon)
        stock = np.asarray(batch.column("inventory")).astype(np.int64)
        first = np.asarray(batch.column("day_of_week"))
        days = []
        for day in range(horizon):
            weekday = (first + day) % 7
            curve = week[each, weekday]
            if levels is None:
                sales, _ = sell_day(stock[:, None], curve, econ)
                # Of equal profits the first, at the lowest price, is taken.
                level = day_profit(prices, curve, sales, stock[:, None], econ).argmax(axis=1)
            else:
                level = levels[:, day]
            demand, opening = curve[each, level], stock
            sales, stock = sell_day(opening, demand, econ)
            days.append((np.full(count, day + 1), weekday, level, prices[level], demand, opening, sales, stock,
                         day_profit(prices[level], demand, sales, stock, econ)))
        number, weekday, level, price, demand, opening, sales, closing, profit = map(np.concatenate, zip(*days))
        owner = pa.array(np.tile(each, horizon))
        return pa.RecordBatch.from_pydict({
            "plan": pa.array([plan] * len(owner), pa.string()), "scenario_id": batch.column("scenario_id").take(owner),
            "day": pa.array(number, pa.int32()), "product_id": batch.column("product_id").take(owner),
            "category": batch.column("category").take(owner), "day_of_week": pa.array(weekday, pa.int32()),
            "price_idx": pa.array(level, pa.int32()), "price": pa.array(price), "demand": pa.array(demand),
            "opening": pa.array(opening, pa.int64()), "sales": pa.array(sales, pa.int64()),
            "closing": pa.array(closing, pa.int64()), "profit": pa.array(profit)})

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SCENARIOS_AT_ONCE):
                for plan in plans:
                    yield ledger(batch.slice(start, SCENARIOS_AT_ONCE), plan)

    return roll
