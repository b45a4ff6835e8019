"""Period calendars for a dataset's date range, and gap filling for time series."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfolio.functions.periods import DAILY, Frequency
from rankfolio.operators.census import TableStats
from rankfolio.operators.reshape import map_lookup, union_with_label
from rankfolio.sources.scratch import materialize


@dataclass(frozen=True)
class RegularCalendar:
    """A single-frequency calendar of periods ``first`` to ``last``, mapped to and from dates arithmetically."""

    spark: SparkSession
    frequency: Frequency
    first: int
    last: int
    runs: tuple[str, ...] = ()

    @property
    def periods_per_year(self) -> int:
        """The annualization factor."""
        return self.frequency.periods_per_year

    @property
    def period_count(self) -> int:
        """The number of periods."""
        return self.last - self.first + 1

    @property
    def periods(self) -> DataFrame:
        """A DataFrame of every ``period`` and its ``period_end``."""
        period_ids = self.spark.range(self.first, self.last + 1, numPartitions=1)
        return self.with_period_end(period_ids.selectExpr("int(id) AS period"))

    def with_period(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add ``period``, the period number derived from a date or timestamp column."""
        return df.withColumn("period", self.frequency.period_of(time_col))

    def with_period_end(self, df: DataFrame) -> DataFrame:
        """Add ``period_end``, the last day of each row's ``period``."""
        return df.withColumn("period_end", self.frequency.end_of(F.col("period")))


@dataclass(frozen=True)
class ListedCalendar:
    """A calendar backed by lookup tables, for trading days or multiple frequencies keyed by the column in ``runs``.

    ``dates`` maps each ``day`` to its period. Both tables have at most 366 rows per year and frequency, regardless of
    the number of assets, so they are broadcast.
    """

    dates: DataFrame
    periods: DataFrame
    first: Column | int
    last: Column | int
    periods_per_year: Column | int
    period_count: int
    runs: tuple[str, ...] = ()

    def with_period(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add ``period``. With multiple frequencies, each row is repeated once per frequency."""
        return (
            df.withColumn("day", F.to_date(time_col))
            .join(F.broadcast(self.dates), "day")
            .drop("day")
        )

    def with_period_end(self, df: DataFrame) -> DataFrame:
        """Add ``period_end``, the last day of each row's ``period``."""
        return df.drop("period_end").join(
            F.broadcast(self.periods), [*self.runs, "period"], "left"
        )


Calendar = RegularCalendar | ListedCalendar


def build_calendar(stats: TableStats, frequency: Frequency) -> Calendar:
    """Build a calendar covering a table's date range. Daily calendars include only dates present in the table."""
    if frequency == DAILY:
        sorted_days = stats.days.agg(F.sort_array(F.collect_list("day")).alias("days"))
        dates = materialize(
            sorted_days.select(F.posexplode("days").alias("period", "day")), "days"
        )
        periods = dates.withColumnRenamed("day", "period_end")
        day_count = dates.count() if stats.day_count is None else stats.day_count
        return ListedCalendar(
            dates, periods, 0, day_count - 1, frequency.periods_per_year, day_count
        )
    if stats.first_day is None:
        return RegularCalendar(stats.days.sparkSession, frequency, 0, -1)
    first = frequency.period_on(stats.first_day)
    last = frequency.period_on(stats.last_day)
    return RegularCalendar(stats.days.sparkSession, frequency, first, last)


def build_combined_calendar(
    stats: TableStats, frequencies: Sequence[Frequency]
) -> ListedCalendar:
    """Build one calendar to process multiple frequencies together, with ``frequency`` as the run column."""
    materialized_stats = replace(stats, days=materialize(stats.days, "days"))
    calendars = {
        frequency.name: build_calendar(materialized_stats, frequency)
        for frequency in frequencies
    }
    days = materialized_stats.days.withColumnRenamed("day", "date")
    dates = union_with_label(
        {
            name: calendar.with_period(days, "date")
            for name, calendar in calendars.items()
        },
        "frequency",
    )
    return ListedCalendar(
        dates.withColumnRenamed("date", "day"),
        union_with_label(
            {name: calendar.periods for name, calendar in calendars.items()},
            "frequency",
        ),
        first=map_lookup(
            "frequency", {name: calendar.first for name, calendar in calendars.items()}
        ),
        last=map_lookup(
            "frequency", {name: calendar.last for name, calendar in calendars.items()}
        ),
        periods_per_year=map_lookup(
            "frequency",
            {name: calendar.periods_per_year for name, calendar in calendars.items()},
        ),
        period_count=sum(calendar.period_count for calendar in calendars.values()),
        runs=("frequency",),
    )


def fill_missing_periods(
    df: DataFrame,
    partition_cols: Sequence[str],
    *,
    carry: Sequence[str] = (),
    first: Column | int | None = None,
    last: Column | int | None = None,
    reach: int | None = None,
) -> DataFrame:
    """Insert a row of null values for each missing ``period`` in a series. Expects one row per series and period.

    Each row is exploded into the periods up to the next row, which avoids a cross join of all series and periods.

    Args:
        partition_cols: Columns that identify a series.
        carry: Columns to forward-fill into the inserted rows.
        first: Start period, evaluated on the first row of the series. Defaults to that row's period.
        last: End period, evaluated on the last row of the series. Defaults to that row's period.
        reach: Maximum number of rows to insert after each input row.
    """
    period = F.col("period")
    window = Window.partitionBy(*partition_cols).orderBy("period")
    start = (
        period
        if first is None
        else F.when(F.lag(period).over(window).isNull(), first).otherwise(period)
    )
    stop = F.coalesce(
        F.lead(period).over(window) - 1, period if last is None else F.lit(last)
    )
    if reach is not None:
        stop = F.least(stop, period + reach)
    ranges = df.withColumns(
        {"_start": F.least(start, period), "_stop": F.greatest(stop, period)}
    )
    exploded = ranges.withColumn("_period", F.explode(F.sequence("_start", "_stop")))
    is_original = F.col("_period") == period
    value_cols = [
        name for name in df.columns if name not in (*partition_cols, *carry, "period")
    ]
    return exploded.select(
        *partition_cols,
        F.col("_period").alias("period"),
        *[F.when(is_original, F.col(name)).alias(name) for name in value_cols],
        *carry,
    )
