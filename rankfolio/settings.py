"""Backtest configuration: bands, signals, screens and options. All settings are immutable and validated on creation."""

from dataclasses import dataclass
from datetime import date

from rankfolio.functions.periods import get_frequency


@dataclass(frozen=True)
class Band:
    """A percentile range of a ranking. The bounds may be given in either order."""

    low: float
    high: float

    def __post_init__(self) -> None:
        low, high = sorted((self.low, self.high))
        if low < 0 or high > 100:
            raise ValueError(
                f"band bounds must lie between 0 and 100, not {low} and {high}"
            )
        object.__setattr__(self, "low", low)
        object.__setattr__(self, "high", high)


def _coerce_band(band: Band | tuple[float, float]) -> Band:
    return band if isinstance(band, Band) else Band(*band)


DECILES = tuple(Band(low, low + 10) for low in range(0, 100, 10))
TAIL_BANDS = (
    Band(0, 1),
    Band(0, 5),
    Band(0, 10),
    Band(90, 100),
    Band(95, 100),
    Band(99, 100),
)


@dataclass(frozen=True)
class Ranking:
    """Rules for sorting assets, assigning them to bands and naming those bands."""

    descending: bool
    widen_empty_bands: bool
    name_format: str

    def name(self, band: Band) -> str:
        """Return the strategy name for a band."""
        return self.name_format.format(low=band.low, high=band.high)


LOSERS_FIRST = Ranking(
    descending=False,
    widen_empty_bands=True,
    name_format="Percentile {low:g}% to {high:g}%",
)
WINNERS_FIRST = Ranking(
    descending=True,
    widen_empty_bands=False,
    name_format="Top {high:g}% / Bottom {low:g}%",
)


@dataclass(frozen=True)
class LongShort:
    """A long-short portfolio of two weighted bands. The weights are not normalized."""

    long: Band = Band(90, 100)
    short: Band = Band(0, 10)
    long_weight: float = 1.0
    short_weight: float = -1.0

    def __post_init__(self) -> None:
        object.__setattr__(self, "long", _coerce_band(self.long))
        object.__setattr__(self, "short", _coerce_band(self.short))

    @property
    def name(self) -> str:
        """The strategy name, including the bounds and weight of each leg."""
        return (
            f"L: ({self.long.low:g}, {self.long.high:g})% ({self.long_weight}x) / "
            f"S: ({self.short.low:g}, {self.short.high:g})% ({self.short_weight}x)"
        )

    @property
    def legs(self) -> tuple[tuple[Band, float], ...]:
        """The ``(band, weight)`` pairs of the long and short legs."""
        return (self.long, self.long_weight), (self.short, self.short_weight)


LONG_SHORT_MIXES = (
    LongShort(short_weight=-1.0),
    LongShort(short_weight=-0.2),
    LongShort(short_weight=-0.0),
)


@dataclass(frozen=True)
class TrendSignal:
    """The sum of ``lookback`` log returns ending ``lag`` periods ago, excluding the latest ``skip`` of them."""

    lookback: int = 12
    skip: int = 1
    lag: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.skip < self.lookback:
            raise ValueError(
                f"skip must be at least 0 and below the lookback of {self.lookback}, not {self.skip}"
            )
        if self.lag < 0:
            raise ValueError(f"a lag of {self.lag} would rank on future returns")

    @classmethod
    def trailing(cls, periods: int) -> "TrendSignal":
        """Create a signal that sums the last ``periods`` log returns, including the current period."""
        return cls(lookback=periods, skip=0, lag=0)


LATEST_RETURN = TrendSignal.trailing(1)


@dataclass(frozen=True)
class Screens:
    """Eligibility criteria on a formation date. Age is in months regardless of the rebalancing frequency."""

    min_age_months: int = 60
    min_price: float = 5.0


def _deduplicate_bands(bands: tuple) -> tuple[Band, ...]:
    if not bands:
        raise ValueError("a backtest needs at least one band")
    return tuple(dict.fromkeys(map(_coerce_band, bands)))


@dataclass(frozen=True)
class SecurityBacktestConfig:
    """Configuration for a screened backtest on delisting-adjusted security returns.

    Attributes:
        start: Exclusive start date. Only later days are used, including when computing a security's age.
        frequency: Rebalancing frequency, which is also the unit of ``signal`` and ``price_fill_limit``.
        bands: ``Band`` objects or ``(low, high)`` tuples. Bands may overlap.
        price_fill_limit: Maximum number of periods to forward-fill a price.
        clip_limit: Clip period log returns to ``[-clip_limit, clip_limit]``.
        penalize_missing: Treat a holding's missing return as -100% instead of 0.
        charge_total_losses: Apply a -100% return to holdings delisted as worthless. The log return is undefined on
            such days, so by default the loss is excluded, which biases the returns of the loser bands upward.
        loss_floor: Lower bound at which portfolio returns are clipped.
    """

    start: date = date(1970, 1, 1)
    frequency: str = "monthly"
    bands: tuple[Band, ...] = DECILES
    signal: TrendSignal = TrendSignal()
    screens: Screens = Screens()
    price_fill_limit: int = 2
    clip_limit: float | None = None
    penalize_missing: bool = False
    charge_total_losses: bool = False
    loss_floor: float | None = None
    start_index: float = 100.0

    def __post_init__(self) -> None:
        get_frequency(self.frequency)
        if self.price_fill_limit < 0:
            raise ValueError(
                f"price_fill_limit must not be negative, but is {self.price_fill_limit}"
            )
        if self.clip_limit is not None and self.clip_limit <= 0:
            raise ValueError(f"clip_limit must be positive, but is {self.clip_limit}")
        object.__setattr__(self, "bands", _deduplicate_bands(self.bands))

    def require_monthly(self) -> None:
        """Raise ``ValueError`` unless the frequency is monthly. Used by jobs defined on calendar months."""
        if self.frequency != "monthly":
            raise ValueError(f"this job forms its bands monthly, not {self.frequency}")


@dataclass(frozen=True)
class BarBacktestConfig:
    """Configuration for an unscreened backtest on price bars, which ranks every ticker in every period.

    Attributes:
        start: Only bars strictly after midnight on this date are used, though a return may be computed from an
            earlier bar.
        zero_fill: Fill missing period returns with 0. Otherwise the ticker has no signal and ranks last.
    """

    start: date = date(2020, 1, 1)
    frequency: str = "monthly"
    bands: tuple[Band, ...] = DECILES
    signal: TrendSignal = TrendSignal(lag=0)
    zero_fill: bool = True
    start_index: float = 100.0

    def __post_init__(self) -> None:
        get_frequency(self.frequency)
        object.__setattr__(self, "bands", _deduplicate_bands(self.bands))
