"""Equity portfolio research on Spark: load market data, rank assets, backtest bands and measure their performance."""

__version__ = "0.1.0"
