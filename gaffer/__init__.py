"""gaffer: merged fantasy draft league standings on Apache Spark.

Landed API documents and stored registry/history tables go in; typed flat
tables, a season clock, gap repair and ranked standings come out, as
DataFrames, CSV or continuously maintained streaming tables.
"""

__version__ = "0.1.0"
