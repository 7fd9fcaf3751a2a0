"""Wide-column cells: full loads, scans and change capture into ``(row_key, family,
qualifier, value)`` tables.

A wide-column table is stored as one row per cell. Full loads unpivot typed rows into text
cells, scans pivot one family back into typed rows, and change capture applies captured
INSERTs of the shop databases to the cell tables named by the replication flows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.operators.dims import bounded_broadcast

FLOW_RUNNING = 2
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def cell_text(col: Column, dtype: T.DataType) -> Column:
    """Text of a value as stored in a cell: integers plainly, decimals with their scale,
    timestamps as ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC), strings unchanged."""
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, TIME_TEXT)
    return col.cast("string")


def load_cells(df: DataFrame, key: str, family: str) -> DataFrame:
    """Full load: one cell per non-null column other than ``key``; the row key is the key's
    text."""
    fields = [f for f in df.schema.fields if f.name != key]
    text = df.select(F.col(key).cast("string").alias("row_key"),
                     *[cell_text(F.col(f.name), f.dataType).alias(f.name) for f in fields])
    cells = text.unpivot(["row_key"], [f.name for f in fields], "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value")


def scan_cells(cells: DataFrame, family: str, schema: T.StructType, key: str,
               key_range: tuple[str, str] | None = None) -> DataFrame:
    """Rebuild typed rows of one family: one row per row key, each qualifier's text cast back
    to the schema's type, a missing cell as null. ``key_range`` limits the scan to
    ``start <= row_key < stop``."""
    rows = cells.where(F.col("family") == family)
    if key_range is not None:
        rows = rows.where((F.col("row_key") >= key_range[0]) & (F.col("row_key") < key_range[1]))
    names = [f.name for f in schema.fields if f.name != key]
    wide = rows.groupBy("row_key").pivot("qualifier", names).agg(F.first("value"))
    out = []
    for f in schema.fields:
        src = F.col("row_key") if f.name == key else F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            out.append(F.to_timestamp(src, TIME_TEXT).alias(f.name))
        else:
            out.append(src.cast(f.dataType).alias(f.name))
    return wide.select(*out)


def latest_flows(flows: DataFrame) -> DataFrame:
    """One replication flow per exact (database, table_name): the greatest flow_id."""
    row = F.struct(*[F.col(c) for c in flows.columns if c not in ("database", "table_name")])
    return (flows.groupBy("database", "table_name").agg(F.max_by(row, F.col("flow_id")).alias("f"))
            .select("database", "table_name", "f.*"))


def cdc_route(changes: DataFrame, flows: DataFrame) -> DataFrame:
    """Attach its flow to each captured change and keep changes whose flow is running. A
    table without a flow gets a running default flow whose other fields are null."""
    dim = bounded_broadcast(latest_flows(flows))
    routed = changes.join(dim, ["database", "table_name"], "left")
    status = F.coalesce(F.col("status"), F.lit(FLOW_RUNNING))
    return routed.where(status == FLOW_RUNNING)


def _key_text(data_row: Column, key_columns: Column) -> Column:
    names = F.split(F.trim(key_columns), ",")
    values = F.transform(names, lambda n: F.coalesce(F.try_element_at(data_row, n), F.lit("")))
    return F.array_join(values, "|")


def cdc_apply(routed: DataFrame) -> DataFrame:
    """Apply routed INSERT changes (any case; DDL and other types skipped, as are changes
    without a configured flow) as cells. Row key: the first 8 hex digits of the MD5 of the
    key text, ``_``, the key text, where the key text joins the flow's key columns' values
    by ``|`` (null or missing as empty). Every non-null entry is a cell, its qualifier
    upper-cased when the flow says so. The last write by (change_id, position) wins."""
    cells = cell_writes(routed)
    return last_write(cells)


def last_write(cells: DataFrame) -> DataFrame:
    """One value per cell: the write with the greatest (change_id, position)."""
    return (cells.groupBy("target", "row_key", "family", "qualifier")
            .agg(F.max_by("value", F.struct("change_id", "pos")).alias("value")))


def cell_writes(routed: DataFrame) -> DataFrame:
    """Every cell write of routed INSERT changes, with its (change_id, pos) version."""
    inserts = routed.where((F.upper("change_type") == "INSERT") & ~F.col("is_ddl")
                           & F.col("flow_id").isNotNull())
    rows = inserts.select("change_id", "target", "family", "uppercase", "key_columns",
                          F.posexplode("data").alias("pos", "row"))
    key_text = _key_text(F.col("row"), F.col("key_columns"))
    rows = rows.withColumn("row_key", F.concat(F.substring(F.md5(key_text), 1, 8), F.lit("_"),
                                               key_text))
    cells = rows.select("change_id", "pos", "target", "family", "uppercase", "row_key",
                        F.explode("row").alias("qualifier", "value"))
    return cells.where(F.col("value").isNotNull()).withColumn(
        "qualifier", F.when(F.col("uppercase"), F.upper("qualifier")).otherwise(F.col("qualifier"))
    ).drop("uppercase")


def write_cells(cells: DataFrame, path: str) -> None:
    """Store cells partitioned by target table; a replay of the same changes rewrites the
    same cells, so writing is idempotent."""
    (cells.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("target").parquet(path))
