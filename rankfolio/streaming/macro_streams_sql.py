"""DuckDB batch query equivalent to the final output of ``macro_streams``."""

from rankfolio.plans.macro_sql import CURRENT_OBSERVATIONS

REFRESHED_SERIES = CURRENT_OBSERVATIONS
