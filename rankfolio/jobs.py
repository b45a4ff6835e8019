"""The jobs that can be run by name. Each takes a session and the folder of the source tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rankfolio.plans import (
    audits,
    band_studies,
    bar_strategies,
    benchmarks,
    estimates,
    ingest,
    long_short,
    macro,
    maintenance,
    models,
    panels,
    prices,
    securities,
    size_studies,
    sweeps,
    trend,
    universes,
)
from rankfolio.streaming import bar_streams, macro_streams, security_streams

JOB_MODULES = (
    ingest,
    macro,
    securities,
    benchmarks,
    maintenance,
    prices,
    audits,
    universes,
    panels,
    trend,
    long_short,
    bar_strategies,
    band_studies,
    size_studies,
    sweeps,
    models,
    estimates,
    bar_streams,
    macro_streams,
    security_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
