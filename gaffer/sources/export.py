"""CSV export of a standings table with the page's display headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaffer.operators.ordering import number_rows

# Display headers of the exported table, in column order.
HEADERS = [
    "POS.",
    "L.",
    "TEAM NAME",
    "MANAGER",
    "GW",
    "PTS",
    "DIF",
    "MP",
    "GS",
    "A",
    "CS",
    "BEST GW",
    "WORST GW",
    "AVG GW",
]
EXPORT_COLUMNS = [
    "pos",
    "league",
    "team_name",
    "manager",
    "gw",
    "pts",
    "dif",
    "mp",
    "gs",
    "a",
    "cs",
    "best_gw",
    "worst_gw",
    "avg_gw",
]

# Quote only fields holding a comma, quote or line break; double inner
# quotes; keep surrounding spaces; write null and '' as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def export_csv(table: DataFrame, folder: str) -> None:
    """Write ``table`` sorted by pts desc, gw asc, manager_id asc as CSV files in ``folder``.

    The global sort range-partitions the rows, so part files in name order
    hold the rows in order; each file starts with the header line.
    """
    order = [F.desc("pts"), F.asc("gw"), F.asc("manager_id")]
    text = table.orderBy(*order).select(*[F.col(c).cast("string").alias(h) for c, h in zip(EXPORT_COLUMNS, HEADERS)])
    text.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of an export as text fields, with ``line`` = position in file-name then file order."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
    opts = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST", enforceSchema="true")
    rows = spark.read.schema(schema).options(**opts).csv(folder)
    tagged = rows.withColumn("_file", F.col("_metadata.file_path")).withColumn("_seq", F.monotonically_increasing_id())
    numbered = number_rows(tagged, [F.asc("_file"), F.asc("_seq")], "line")
    return numbered.select("line", *EXPORT_COLUMNS)
