"""vireo: Spark-native data jobs for a recommendation, serving and monitoring stack.

Every job is a function over Spark DataFrames.  Jobs that read the standard
tables take ``(spark, tables_dir)`` and return a lazy DataFrame; reusable
operators take and return DataFrames.
"""

__version__ = "0.1.0"
