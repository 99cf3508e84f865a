"""Daily equity data on Spark: from exchange feeds to trade signals and return forecasts."""

__version__ = "0.1.0"
