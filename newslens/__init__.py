"""newslens: Spark jobs for financial news corpora and their readership logs.

Every operator is a plain function from DataFrames to a DataFrame; whole jobs
live in :mod:`newslens.plans` and take a folder of Parquet tables.
"""

__version__ = "0.1.0"
