"""riskweave: market-risk analytics as Spark DataFrame jobs.

Price histories are cleaned onto a business-day calendar, turned into horizon
returns, regressed on market factors, and used to revalue portfolios under
simulated factor scenarios.  Value at Risk, conditional Value at Risk,
bootstrap intervals and a Kupiec backtest summarise the result.

Every operator is a plain function from DataFrames to a DataFrame.  Nothing
collects a table to the driver; only scalars and matrices sized by the number
of factors ever leave the executors.
"""

__version__ = "0.1.0"
