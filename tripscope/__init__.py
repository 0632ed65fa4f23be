"""tripscope: taxi-trip cleaning, profiling, features, models and monitoring on Spark.

Every operator is a plain function over DataFrames and Columns. The caller owns the
SparkSession; operators return DataFrames (lazy wherever possible) and never print.
Column names and thresholds are parameters whose defaults are the documented values.
"""

__version__ = "0.1.0"
