"""Landing tables: Parquet snapshots, load stamps and catalog registration."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checkpoint import checkpoint_dir


def load_instant() -> dt.datetime:
    """One UTC instant, taken once per load and stamped on every row of it."""
    return dt.datetime.now(dt.timezone.utc)


def stamp(df: DataFrame, column: str = "inserted_at", at: dt.datetime | None = None) -> DataFrame:
    """Append a load time column holding one instant for the whole load."""
    at = at or load_instant()
    return df.withColumn(column, F.lit(at).cast("timestamp"))


def new_version(path: str) -> str:
    """A fresh, time-ordered version folder under ``path``."""
    stamp_text = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/v-{stamp_text}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new snapshot version under ``path`` and return its
    folder. Earlier versions are left in place; registering the new folder
    under the table name is what replaces the snapshot for readers."""
    version = new_version(path)
    df.write.mode("errorifexists").parquet(version)
    return version


def append_snapshot(df: DataFrame, path: str) -> str:
    """Add ``df``'s rows to the Parquet table at ``path``; duplicates stay."""
    df.write.mode("append").parquet(path)
    return path


def qualified(table: str, database: str | None) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _existing(spark: SparkSession, table: str, database: str | None):
    name = f"{database}.{table}" if database else table
    return spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None


def release_name(spark: SparkSession, table: str, database: str | None = None) -> None:
    """Drop the catalog entry of an external table so the name can point at
    new data; the data stays where it is. Managed tables are refused, since
    dropping them would delete their files."""
    found = _existing(spark, table, database)
    if found is None:
        return
    if (found.tableType or "").upper() != "EXTERNAL":
        raise RuntimeError(f"{qualified(table, database)} is a {found.tableType} table; refusing to replace it")
    spark.sql(f"DROP TABLE {qualified(table, database)}")


def register_external(spark: SparkSession, table: str, path: str, database: str | None = None) -> None:
    """Make the Parquet data at ``path`` queryable as ``table`` without copying
    it. An external table with the same columns is pointed at the new data in
    one catalog update, so readers always find it; one with other columns is
    registered anew."""
    name = qualified(table, database)
    found = _existing(spark, table, database)
    if found is not None and (found.tableType or "").upper() == "EXTERNAL" \
            and spark.table(name).dtypes == spark.read.parquet(path).dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
        return
    release_name(spark, table, database)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")


def table_detail(spark: SparkSession, table: str, detail: str, database: str | None = None) -> str | None:
    """A detail of a registered table, such as ``Location`` or ``Num Buckets``,
    as its description names it; NULL when there is no such table or detail."""
    if _existing(spark, table, database) is None:
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(table, database)}").where(F.col("col_name") == detail).collect()
    return rows[0].data_type if rows else None


def current_location(spark: SparkSession, table: str, database: str | None = None) -> str | None:
    """The storage folder a registered table points at, if it is registered."""
    return table_detail(spark, table, "Location", database)


def sql_text(text: str) -> str:
    """``text`` as a literal in SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_view(spark: SparkSession, view: str, query: str, description: str, column_docs: dict[str, str],
                 database: str | None = None) -> None:
    """Store ``query`` as a permanent view, in place of one of this name, with
    descriptions of the view and of its columns, which ``column_docs`` names in
    the query's order."""
    columns = ", ".join(f"`{name}` COMMENT {sql_text(text)}" for name, text in column_docs.items())
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(view, database)} ({columns}) COMMENT {sql_text(description)} AS {query}")


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output, inside the shared checkpoint folder
    the cluster names in ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None,
                database: str | None = None) -> DataFrame:
    """Publish a model as a temporary view, a stored table (replacing the
    last one) or leave it inline (lazy, recomputed by each reader)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if not path:
            raise ValueError("a stored table needs a storage folder")
        version = write_snapshot(df, path)
        register_external(df.sparkSession, name, version, database)
        return df.sparkSession.table(qualified(name, database))
    if kind == "inline":
        return df
    raise ValueError(f"unknown materialization {kind}")
