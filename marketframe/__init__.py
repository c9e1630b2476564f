"""Daily stock-bar analytics on Spark DataFrames.

The library turns landed daily bars for any number of tickers into overnight-gap, technical,
calendar and rolling risk features, groups trading days into regimes, fits and explains
per-ticker direction trees, measures the one-night strategy those trees imply, and scores new
bars as they stream in.  Every operator is a ``DataFrame -> DataFrame`` function keyed by
``(ticker, date)``, so a whole market runs as one Spark job.
"""

__version__ = "0.1.0"
