"""Delimited and plain-text files: reading with header, comments and malformed lines,
recursive text trees, and delimited output for batch and stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAD_RECORD = "_bad_record"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   columns: Sequence[str] | None = None, sep: str = ",",
                   comment_prefix: str = "##", header: bool = True) -> DataFrame:
    """Rows of delimited files: the header line, lines starting with ``comment_prefix`` and
    malformed lines (wrong field count or a value that does not parse as its type) are
    dropped; ``columns`` picks the columns kept.

    Lines are read as text and parsed with the full schema, so a malformed line is found
    even when its bad field is not among the kept columns.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    lines = lines.where(~F.col("line").startswith(comment_prefix) & (F.trim("line") != ""))
    if header:
        head = sep.join(schema.fieldNames())
        lines = lines.where(F.col("line") != head)
    parse_schema = T.StructType(schema.fields + [T.StructField(BAD_RECORD, T.StringType())])
    parsed = lines.select(F.from_csv(
        "line", parse_schema.simpleString(),
        {"sep": sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD_RECORD,
         "timestampFormat": "yyyy-MM-dd HH:mm:ss"}).alias("r"))
    rows = parsed.where(F.col(f"r.{BAD_RECORD}").isNull()).select("r.*").drop(BAD_RECORD)
    return rows.select(*(columns or schema.fieldNames()))


def read_text_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every text file below ``root``, at any depth, with its file path."""
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
            .select(F.col("value").alias("line"), F.input_file_name().alias("path")))


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Write rows as delimited text files."""
    df.write.mode("overwrite").option("sep", sep).option("header", header).csv(path)


def write_delimited_stream(df: DataFrame, path: str, checkpoint: str, sep: str = ","):
    """Start a query appending a stream's rows to delimited text files."""
    return (df.writeStream.format("csv").option("sep", sep).option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def lines_to_table(lines: DataFrame, schema: T.StructType, column: str = "line",
                   sep: str = ",") -> DataFrame:
    """Split delimited text lines into the named, typed columns of ``schema``; a field that
    does not parse as its type is null."""
    parts = F.split(F.col(column), sep, -1)
    return lines.select(*[F.get(parts, i).try_cast(f.dataType).alias(f.name)
                          for i, f in enumerate(schema.fields)])

