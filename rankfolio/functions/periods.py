"""Calendar periods as consecutive integer indexes, so lookbacks reduce to subtraction and window frames."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)
# 64-bit nanosecond timestamps, used by pandas and many Parquet readers, only cover the years 1677 to 2262.
_MAX_TIMESTAMP_SECONDS = (2**63 - 1) // 1_000_000_000
# The Gregorian calendar repeats every 400 years.
_DAYS_IN_400_YEARS = 146_097


@dataclass(frozen=True)
class Frequency:
    """A period length in whole months or days. Weeks start on Monday.

    Each period is labelled with its last calendar day, even if that is not a trading day.
    """

    name: str
    periods_per_year: int
    months: int = 0
    days: int = 0

    def period_on(self, epoch_day: int) -> int:
        """Return the period index for a count of days since 1970-01-01, even beyond Python's maximum year of 9999."""
        if self.months:
            cycles, day_in_cycle = divmod(epoch_day, _DAYS_IN_400_YEARS)
            equivalent_date = _EPOCH + timedelta(days=day_in_cycle)
            return (
                (equivalent_date.year + 400 * cycles) * 12 + equivalent_date.month - 1
            ) // self.months
        return (epoch_day + _EPOCH.weekday()) // self.days

    def period_of(self, time_col: Column | str) -> Column:
        """Return the period index for a date or timestamp column. This is the column version of ``period_on``."""
        if self.months:
            return F.floor(
                (F.year(time_col) * 12 + F.month(time_col) - 1) / self.months
            ).cast("int")
        return F.floor(
            (F.unix_date(F.to_date(time_col)) + _EPOCH.weekday()) / self.days
        ).cast("int")

    def end_of(self, period: Column) -> Column:
        """Return the last calendar day for a period index."""
        if self.months:
            return F.last_day(
                F.add_months(
                    F.lit(_EPOCH),
                    period * self.months + (self.months - 1 - _EPOCH.year * 12),
                )
            )
        return F.date_from_unix_date(
            period * self.days + (self.days - 1 - _EPOCH.weekday())
        )


@dataclass(frozen=True)
class PerRowFrequency:
    """Period arithmetic for mixed-frequency tables. ``label`` names the column that selects each row's frequency."""

    label: str
    frequencies: Mapping[str, Frequency]

    def period_of(self, time_col: Column | str) -> Column:
        """Return the period index for a date or timestamp column, using each row's frequency."""
        return self._choose(lambda frequency: frequency.period_of(time_col))

    def end_of(self, period: Column) -> Column:
        """Return the last calendar day for a period index, using each row's frequency."""
        return self._choose(lambda frequency: frequency.end_of(period))

    def _choose(self, expr_fn: Callable[[Frequency], Column]) -> Column:
        label = F.col(self.label)
        return F.coalesce(
            *[
                F.when(label == name, expr_fn(frequency))
                for name, frequency in self.frequencies.items()
            ]
        )


DAILY = Frequency("daily", 252, days=1)
WEEKLY = Frequency("weekly", 52, days=7)
MONTHLY = Frequency("monthly", 12, months=1)
QUARTERLY = Frequency("quarterly", 4, months=3)
HALF_YEARLY = Frequency("half_yearly", 2, months=6)
YEARLY = Frequency("yearly", 1, months=12)

FREQUENCIES = {
    frequency.name: frequency
    for frequency in (DAILY, WEEKLY, MONTHLY, QUARTERLY, HALF_YEARLY, YEARLY)
}


def get_frequency(name: str) -> Frequency:
    """Look up a frequency by name, raising ``ValueError`` if it is unknown."""
    if name not in FREQUENCIES:
        raise ValueError(
            f"unsupported frequency {name!r}; choose from {', '.join(FREQUENCIES)}"
        )
    return FREQUENCIES[name]


def start_of_day(day: date) -> Column:
    """Return the start of the day as a ``timestamp_ntz`` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def fits_timestamp(seconds: Column) -> Column:
    """Check that epoch seconds fit in a nanosecond timestamp. This catches milliseconds passed by mistake."""
    return seconds.between(-_MAX_TIMESTAMP_SECONDS, _MAX_TIMESTAMP_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``, regardless of the session time zone. See ``fits_timestamp``."""
    return start_of_day(_EPOCH) + seconds.cast("interval second")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), start_of_day(_EPOCH)
    )
