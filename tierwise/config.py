"""Fixed business rules and per-run parameters.

Segment-specific rules (lookback, recency limit, frequency cut) come from the
``segment_config`` table, so they are data, not code. Everything else that the
scoring job treats as a constant lives in :class:`ScoringConfig`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Tier labels in display order, best first.
TIER_ORDER = ("RFM", "RF", "RM", "FM", "R", "F", "M", "otros", "inactivo")

# Ordinal rank of each tier; RF, RM and FM share a rank, as do F and M.
TIER_RANK = {
    "RFM": 7,
    "RF": 6,
    "RM": 6,
    "FM": 6,
    "R": 4,
    "F": 3,
    "M": 3,
    "otros": 2,
    "inactivo": 1,
}

# Output labels kept in the business's language.
UNASSIGNED_MANAGER = "Sin asignar"
TIER_OTHER = "otros"
TIER_INACTIVE = "inactivo"
MOVE_NEW = "nuevo"
MOVE_UP = "↑ subió"
MOVE_DOWN = "↓ bajó"
MOVE_STABLE = "= estable"


@dataclass(frozen=True)
class ScoringConfig:
    """Constants of the scoring job.

    order_companies     companies whose orders and exchange rates count
    contract_companies  companies whose open contracts make a manager active
    confirmed_states    order states that count as a sale
    reporting_currency  ISO code every amount is converted to
    high_value_quantile quantile of a manager's active spend that marks high value
    money_scale         amounts are rounded to 1 / money_scale before summing, so
                        equal spends tie exactly whatever the order of addition
    default_period_days length of the portfolio screen's default period
    empty_lookback_days span assumed when the order fact table is empty
    """

    order_companies: tuple[int, ...] = (1, 5)
    contract_companies: tuple[int, ...] = (1, 5, 7)
    confirmed_states: tuple[str, ...] = ("sale", "done")
    open_contract_state: str = "open"
    reporting_currency: str = "GTQ"
    high_value_quantile: float = 0.6
    money_scale: int = 10_000
    default_period_days: int = 365
    empty_lookback_days: int = 720


@dataclass(frozen=True)
class RunParameters:
    """Parameters of one reporting run and of the portfolio screen.

    ``as_of`` is the run date; nothing in the package reads the clock.
    The defaults describe the reporting run of the current export set.
    """

    as_of: date = date(2026, 12, 1)
    period_from: date = date(2026, 6, 1)
    period_to: date = date(2026, 11, 30)
    manager: str | None = "Tomás Galindo"
    segments: tuple[str, ...] = ()
    tiers: tuple[str, ...] = ()
    config: ScoringConfig = field(default_factory=ScoringConfig)
