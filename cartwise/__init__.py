"""cartwise: customer analytics for retail purchase exports, built on Spark DataFrames.

Operators take DataFrames and return DataFrames. They audit and clean purchase
records, roll them up into per-customer features, score and segment customers by
recency, frequency and monetary value (RFM), and report revenue, repeat purchases,
churn and distribution statistics. Everything is expressed with built-in Spark
functions so that Catalyst plans it and the work stays distributed.
"""

__version__ = "0.1.0"
