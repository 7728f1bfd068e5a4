"""Frozen parameter sets with the defaults the jobs use.

Thresholds, bands and segment bounds live here so that every operator takes
them as arguments instead of hard-coding them.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CleaningRules:
    """Validation and feature rules for clean listings."""

    current_year: int = 2026
    min_year: int = 1960
    vintage_before: int = 1995
    youngtimer_before: int = 2010


@dataclass(frozen=True)
class CoreMarket:
    """The core market: modern bikes of mid displacement in a normal price range."""

    min_cc: float = 250.0
    max_cc: float = 500.0
    min_price: float = 1000.0
    max_price: float = 20000.0


@dataclass(frozen=True)
class Band:
    """A right-closed interval ``(low, high]`` with its label."""

    label: str
    low: float
    high: float


@dataclass(frozen=True)
class Grid:
    """The fixed age-by-mileage grid; bands are listed in grid order."""

    age_bands: tuple[Band, ...] = (
        Band("0-2", -1, 2),
        Band("3-5", 2, 5),
        Band("6-10", 5, 10),
        Band("11-20", 10, 20),
        Band("20+", 20, 100),
    )
    km_bands: tuple[Band, ...] = (
        Band("0-5k", -1, 5000),
        Band("5-10k", 5000, 10000),
        Band("10-15k", 10000, 15000),
        Band("15k+", 15000, 1000000),
    )


@dataclass(frozen=True)
class Thresholds:
    """Coverage, eligibility and backtest parameters."""

    reliable_month_min: int = 10
    strong_cell_min: int = 20
    min_months: int = 20
    min_supervised_rows: int = 12
    min_split_rows: int = 10
    test_size: float = 0.2
    season_length: int = 4
    alpha: float = 0.35
    rolling_window: int = 4
    market_lags: int = 4
    cluster_lags: int = 3


@dataclass(frozen=True)
class Segment:
    """A named, possibly overlapping selection of clean listings."""

    name: str
    definition: str


SEGMENTS: tuple[Segment, ...] = (
    Segment("full_market", "every clean listing"),
    Segment("core_modern_enduro_250_500", "modern bikes, 250-500 cc, price 1,000-20,000"),
    Segment("maxi_enduro_690_701", "690 or 701 cc, price 1,000-25,000, any era"),
    Segment("vintage_epoca", "vintage or youngtimer bikes, price 500-30,000"),
)


@dataclass(frozen=True)
class ForestParams:
    """Bagged regression trees: the forest used for one-step and recursive forecasts."""

    n_trees: int = 300
    max_depth: int = 8
    min_leaf: int = 2
    seed: int = 42


@dataclass(frozen=True)
class MlpParams:
    """Two ReLU layers trained with Adam and early stopping."""

    hidden: tuple[int, ...] = (32, 16)
    max_epochs: int = 2000
    learning_rate: float = 0.001
    validation_fraction: float = 0.1
    patience: int = 10
    tol: float = 1e-4
    seed: int = 42
    l2: float = 1e-4


@dataclass(frozen=True)
class SiteLayout:
    """Where the classified-ads site lives and how collected rows are labelled."""

    site_root: str = "https://www.usedmoto-market.example"
    archive_prefix: str = "https://archive.example/web"
    archive_source: str = "market-archive"
    live_source: str = "market-live"


@dataclass(frozen=True)
class Settings:
    """All parameter sets together."""

    cleaning: CleaningRules = field(default_factory=CleaningRules)
    core: CoreMarket = field(default_factory=CoreMarket)
    grid: Grid = field(default_factory=Grid)
    thresholds: Thresholds = field(default_factory=Thresholds)


DEFAULTS = Settings()
