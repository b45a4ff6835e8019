"""Portfolio formation for screened backtests: eligibility, ranking and holding-period outcomes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.operators.census import get_max_group_rows
from rankfolio.operators.ordering import get_ranking_partition_count, explode_subsets
from rankfolio.operators.portfolio import (
    shift_to_holding_period,
    rank_assets,
    build_rebalance_schedule,
)
from rankfolio.operators.reshape import map_lookup
from rankfolio.operators.tasks import get_partition_count
from rankfolio.settings import LOSERS_FIRST
from rankfolio.sources.scratch import materialize

OUTCOME_COLUMNS = ("log_return", "is_clipped", "is_total_loss")


def materialize_panel(
    panel: DataFrame, columns: Sequence[str], runs: Sequence[str] = ()
) -> DataFrame:
    """Materialize the given panel ``columns``, along with each row's outcome and its security's ``next_outcome``."""
    window = Window.partitionBy("permno", *runs).orderBy("period")
    next_row = F.lead(F.struct("period", *OUTCOME_COLUMNS)).over(window)
    next_outcome = F.when(next_row["period"] == F.col("period") + 1, next_row).alias(
        "next_outcome"
    )
    projected = panel.select(
        "permno", *runs, "period", *columns, *OUTCOME_COLUMNS, next_outcome
    )
    return materialize(projected, "panel")


@dataclass(frozen=True)
class Sweep:
    """A parameter sweep over panel columns. Each (signal, boolean screen) pair is a ``run``, in signal-major order.

    Partition sizing assumes a grid of thresholds, where the loosest screen selects a superset of every other screen.
    """

    signals: Sequence[str]
    screens: Sequence[str]

    def scored(self, panel: DataFrame) -> DataFrame:
        """Explode each panel row into one row per run it is eligible for, with that run's ``signal``."""
        return self._with_run(explode_subsets(self._by_signal(panel), self.screens))

    def ranked(self, panel: DataFrame, max_assets: int, row_count: int) -> DataFrame:
        """Rank the ``scored`` rows. ``row_count`` is the number of those rows.

        All screens of a signal share one shuffle. The signals also share it if a whole period fits in one task.
        """
        spark = panel.sparkSession
        candidates = panel.filter(
            reduce(or_, map(F.col, self.screens))
            & F.coalesce(*self.signals).isNotNull()
        )
        # The screen columns make rows wider, so a period is limited to 2x the usual rows per task instead of 4x.
        rows_per_period = max_assets * len(self.signals)
        period_fits_task = max_assets <= get_max_group_rows(
            spark
        ) and not get_partition_count(spark, rows_per_period // 2)
        if period_fits_task:
            # Assign periods round-robin, because hash partitioning on so few keys would cause skew.
            num_partitions = get_ranking_partition_count(spark, row_count)
            candidates = (
                candidates.repartitionById(num_partitions, "period")
                if num_partitions
                else candidates.repartition("period")
            )
        exploded = self._by_signal(candidates)
        repartition_row_count = 0 if period_fits_task else row_count
        ranked = rank_assets(
            exploded,
            "permno",
            LOSERS_FIRST,
            ["signal_no"],
            max_assets,
            repartition_row_count,
            self.screens,
        )
        return self._with_run(ranked)

    def _by_signal(self, panel: DataFrame) -> DataFrame:
        exploded = panel.select(
            "*", F.posexplode(F.array(*self.signals)).alias("signal_no", "signal")
        )
        return exploded.filter("signal IS NOT NULL").drop(*self.signals)

    def _with_run(self, df: DataFrame) -> DataFrame:
        run_id = F.col("signal_no") * len(self.screens) + F.col("subset_no")
        return df.withColumn("run", run_id).drop("signal_no", "subset_no")


class Formation:
    """The eligible rows (non-null ``signal``) of a materialized panel. Any period with one is a formation date.

    The constructor collects eligible row counts per run and period, a result bounded by the calendar. The counts
    determine whether a period fits in one task and whether any formation date is skipped.
    """

    def __init__(
        self, panel: DataFrame, runs: Sequence[str] = (), sweep: Sweep | None = None
    ) -> None:
        """If given, ``sweep`` derives ``signal`` and the only run column, ``run``, from a ``panel`` with neither."""
        self.runs = tuple(runs)
        self._stored = panel
        self._sweep = sweep
        panel_run_cols = [run for run in runs if run in panel.columns]
        self._outcomes = panel.select(
            "permno", *panel_run_cols, "period", *OUTCOME_COLUMNS
        )
        scored = sweep.scored(panel) if sweep else panel
        self._qualifiers = scored.filter("signal IS NOT NULL").drop(*OUTCOME_COLUMNS)
        counts = self._qualifiers.groupBy(*runs, "period").count().collect()
        self._sizes = {tuple(key): count for *key, count in counts}

    @classmethod
    def of(
        cls, scored: DataFrame, runs: Sequence[str] = (), keep: Sequence[str] = ()
    ) -> "Formation":
        """Materialize a scored panel and build its ``Formation``, retaining the ``keep`` columns on eligible rows."""
        filtered = scored.filter(
            "signal IS NOT NULL OR log_return IS NOT NULL OR is_total_loss"
        )
        return cls(materialize_panel(filtered, ["signal", *keep], runs), runs)

    @property
    def most_qualifiers(self) -> int:
        """The maximum number of eligible securities on any formation date."""
        return max(self._sizes.values(), default=0)

    @property
    def qualifier_rows(self) -> int:
        """The total number of eligible rows across all formation dates."""
        return sum(self._sizes.values())

    def ranked(self) -> DataFrame:
        """Rank the eligible securities within each formation ``period``."""
        return self._rank(self._qualifiers.drop("next_outcome"))

    def schedule(self) -> DataFrame:
        """Map each formation period (``formed``) to its holding ``period``."""
        return build_rebalance_schedule(self._qualifiers, self.runs)

    def held(self) -> DataFrame:
        """Return the ranked eligible securities shifted to their holding ``period``, with that period's outcomes.

        Usually no formation date is skipped, so the precomputed ``next_outcome`` is used. Otherwise, outcomes are
        looked up with a join.
        """
        segment_ends = [
            (*run, period)
            for *run, period in self._sizes
            if (*run, period + 1) not in self._sizes
        ]
        if len(segment_ends) > len({end[:-1] for end in segment_ends}):
            row_count = max(self.qualifier_rows, self._outcomes.count())
            eligible = self._qualifiers.drop("next_outcome")
            return self._rank(
                shift_to_holding_period(
                    eligible, self._outcomes, "permno", self.runs, row_count
                )
            )
        outcomes = {name: F.col(f"next_outcome.{name}") for name in OUTCOME_COLUMNS}
        holding_cols = {
            "formed": F.col("period"),
            "period": F.col("period") + 1,
            **outcomes,
        }
        if self._sweep and segment_ends:
            panel = self._stored.withColumns(holding_cols).drop("next_outcome")
            ranked = self._sweep.ranked(
                panel, self.most_qualifiers, self.qualifier_rows
            )
            return ranked.filter(
                F.col("period") <= map_lookup("run", dict(segment_ends))
            )
        formation_key = F.struct(*self.runs, "period")
        is_last_period = reduce(
            or_,
            [formation_key == F.struct(*map(F.lit, end)) for end in segment_ends],
            F.lit(False),
        )
        return self._rank(
            self._qualifiers.filter(~is_last_period)
            .withColumns(holding_cols)
            .drop("next_outcome")
        )

    def _rank(self, eligible: DataFrame) -> DataFrame:
        return rank_assets(
            eligible,
            "permno",
            LOSERS_FIRST,
            self.runs,
            self.most_qualifiers,
            self.qualifier_rows,
        )
