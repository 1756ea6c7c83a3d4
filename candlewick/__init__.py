"""Daily market-data features on Spark.

Turns landed open/high/low/close/volume bars for any number of tickers into a feature table of
technical indicators and trading signals, checks each batch, and appends only new rows, as a
batch job or with Structured Streaming.
"""

__version__ = "0.1.0"
