"""barforge: one-minute market candles to 5-minute and hourly feature bars on Spark.

The package is a set of plain DataFrame -> DataFrame operators (``operators``),
readers and writers for the landed feed and the bar store (``sources``), column
expressions (``functions``), end-to-end batch jobs (``plans``) and the live job
on Structured Streaming (``streaming``).
"""

__all__ = ["schemas"]
