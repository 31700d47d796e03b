"""tidewater: retail and supply-chain analytics on Spark DataFrames.

Operators take DataFrames and return lazy DataFrames; jobs take a SparkSession
and the folder that holds the raw extracts, one Parquet file per table.
"""

__version__ = "0.1.0"
