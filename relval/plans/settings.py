"""Settings for the screen and graph pipelines. Each field is exposed as a command-line option."""

import math
from dataclasses import dataclass, fields
from numbers import Integral, Real

from relval.operators.lasso import PENALTY
from relval.operators.returns import MIN_HISTORY
from relval.operators.scoring import NUM_BUCKETS
from relval.operators.spreads import WINDOW_ROWS
from relval.operators.universe import DEFAULT_THRESHOLDS, LiquidityThresholds

# Inclusive (min, max) bounds per setting. A standard deviation needs two values; a window can't exceed a year
# plus its lead-in; bucket boundaries are broadcast; and a zero penalty would prune no edges.
LIMITS = {
    "min_marketcap": (0, math.inf),
    "min_price": (0, math.inf),
    "min_volume": (0, math.inf),
    "window": (2, 366 + 31),
    "buckets": (1, 10_000),
    "lookback_years": (0, 100),
    "min_history": (2, 100 * 366),
    "penalty": (1e-6, math.inf),
}


class SettingsError(ValueError):
    """Raised when a setting is unknown or has an invalid value."""


def validate_in_range(
    name: str, value: object, expected_type: type, min_value: float, max_value: float
) -> None:
    is_number = isinstance(
        value, Integral if expected_type is int else Real
    ) and not isinstance(value, bool)
    if not (is_number and math.isfinite(value) and min_value <= value <= max_value):
        type_text = "a whole number" if expected_type is int else "a finite number"
        range_text = (
            f"of at least {min_value}"
            if max_value == math.inf
            else f"from {min_value} to {max_value}"
        )
        raise SettingsError(f"{name} must be {type_text} {range_text}, not {value!r}")


class _ValidatedSettings:
    def __post_init__(self):
        for field in fields(self):
            validate_in_range(
                field.name, getattr(self, field.name), field.type, *LIMITS[field.name]
            )


@dataclass(frozen=True)
class ScreenSettings(_ValidatedSettings):
    """Pair screen settings: liquidity thresholds, z-score window length in rows, and number of score buckets."""

    min_marketcap: float = DEFAULT_THRESHOLDS.marketcap
    min_price: float = DEFAULT_THRESHOLDS.price
    min_volume: float = DEFAULT_THRESHOLDS.volume
    window: int = WINDOW_ROWS
    buckets: int = NUM_BUCKETS

    @property
    def floors(self) -> LiquidityThresholds:
        return LiquidityThresholds(self.min_marketcap, self.min_price, self.min_volume)


@dataclass(frozen=True)
class GraphSettings(_ValidatedSettings):
    """Dependence graph settings.

    Each year's graph uses returns starting on 1 January ``lookback_years`` earlier, for tickers with at least
    ``min_history`` dates. A higher lasso ``penalty`` produces a sparser graph.
    """

    lookback_years: int = 3
    min_history: int = MIN_HISTORY
    penalty: float = PENALTY


DEFAULT_SCREEN_SETTINGS = ScreenSettings()
DEFAULT_GRAPH_SETTINGS = GraphSettings()
