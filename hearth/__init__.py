"""hearth: housing-affordability analytics on Spark.

The package cleans ZIP-level income-tax and home-listing files, profiles them,
compares income with listing prices per ZIP and per state, measures how
returns spread over income brackets, and fits a one-feature elastic-net
regression of price on income.  Every job is a function over Spark
DataFrames, so Catalyst plans the scans, shuffles and joins.

Layout:
  functions/  column expressions (line splitting, number parsing, ZIP tests)
  sources/    reading the tables, counted-text files and catalog tables
  operators/  cleaning, per-ZIP measures, brackets, profiling, regression
  plans/      the analyses and batch jobs composed from the operators
  streaming/  Structured Streaming versions of cleaning and running counts
  entrypoints one function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
