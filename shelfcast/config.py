"""Default parameters of the demand and pricing engine.

Every operator takes these as arguments so that a caller can change them; the
values below are the defaults the jobs run with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Categories that come first, in this order, in the category vocabulary.
CONFIGURED_CATEGORIES: tuple[str, ...] = ("Books", "Clothing", "Electronics", "Home & Kitchen")


@dataclass(frozen=True)
class PriceGrid:
    """Uniform grid of candidate prices, both ends included (25, 50, ..., 975)."""

    low: float = 25.0
    high: float = 975.0
    step: float = 25.0

    @property
    def levels(self) -> int:
        return int(round((self.high - self.low) / self.step)) + 1


@dataclass(frozen=True)
class CleaningRules:
    """Bounds applied while cleaning raw purchases."""

    probability_low: float = 0.0
    probability_high: float = 1.0


@dataclass(frozen=True)
class ContextRules:
    """Constants of the scenario-context fill and the elasticity calibration."""

    discount_exponent: float = 0.55
    count_exponent: float = 0.35
    discount_cap: float = 0.45
    count_low: float = 1.0
    count_high: float = 25.0
    default_discount_rate: float = 0.08
    default_transaction_count: float = 2.0
    min_rule_rows: int = 8
    min_elasticity_rows: int = 10
    min_std: float = 1e-6
    elasticity_low: float = -1.5
    elasticity_high: float = 0.05
    default_elasticity: float = -0.35
    calibration_low: float = 0.25
    calibration_high: float = 2.5
    calibration_blend: float = 0.55


@dataclass(frozen=True)
class Economics:
    """Unit economics of one day of selling."""

    unit_cost: float = 75.0
    holding_cost: float = 0.5
    stockout_penalty: float = 10.0
    opening_stock: int = 100
    restock_threshold: int = 20
    restock_amount: int = 100
    max_stock: int = 500
    profit_scale: float = 0.01
    stale_after: int = 5
    stale_penalty: float = 1.5
    change_bonus: float = 4.0


@dataclass(frozen=True)
class LinearDemand:
    """Formula demand used when no model is available."""

    base: float = 2.0
    slope: float = 0.8
    amplitude: float = 10.0
    floor_price: float = 25.0


@dataclass(frozen=True)
class BoostingSettings:
    """Settings of the boosted-tree demand model."""

    max_trees: int = 500
    step_size: float = 0.03
    leaves: int = 31
    min_leaf_rows: int = 10
    feature_share: float = 0.9
    row_share: float = 0.8
    l1: float = 0.1
    l2: float = 0.1
    tweedie_power: float = 1.5
    max_bins: int = 64
    #: Trees without gain on the validation tail before training stops, and the tail's share of the training rows.
    patience: int = 50
    validation_tail: float = 0.1
    seed: int = 42
    #: Training rows from which on they are spread over several tasks.
    task_rows: int = 1_000_000


@dataclass(frozen=True)
class Gates:
    """Pass marks of the forecast, curve and pricing checks."""

    min_r2: float = 0.30
    max_violation_rate: float = 0.15
    rise_tolerance: float = 1e-6
    near_greedy: float = 0.95


DEFAULT_GRID = PriceGrid()
DEFAULT_CONTEXT = ContextRules()
DEFAULT_ECONOMICS = Economics()
DEFAULT_GATES = Gates()


@dataclass(frozen=True)
class Defaults:
    grid: PriceGrid = field(default_factory=PriceGrid)
    context: ContextRules = field(default_factory=ContextRules)
    economics: Economics = field(default_factory=Economics)
    gates: Gates = field(default_factory=Gates)
