"""Changes between two snapshots of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshots import qualified, register_external, write_snapshot

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def snapshot_changes(previous: DataFrame, current: DataFrame, key: str,
                     ignore: tuple[str, ...] = ("inserted_at",)) -> DataFrame:
    """Keys added, removed or changed between two snapshots, with the names
    of the changed columns (NULLs compare equal). One full outer join on the
    key; unchanged keys are left out."""
    cols = [c for c in previous.columns if c != key and c not in ignore]
    a = previous.select(key, F.struct(*cols).alias("a"))
    b = current.select(key, F.struct(*cols).alias("b"))
    joined = a.join(b, key, "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in cols]))
    return (joined.select(
        key,
        F.when(F.col("a").isNull(), F.lit(ADDED)).when(F.col("b").isNull(), F.lit(REMOVED))
        .when(F.size(diffs) > 0, F.lit(CHANGED)).alias("change"),
        F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), diffs)
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
        .where(F.col("change").isNotNull()))


#: What makes a version of a catalog set.
VERSION_COLUMNS = ["name", "year", "theme_id", "num_parts", "img_url"]
HISTORY_SCHEMA = ("set_num string, name string, year bigint, theme_id bigint, num_parts bigint, img_url string, "
                  "valid_from timestamp, valid_to timestamp")


def with_export(history: DataFrame, export: DataFrame) -> DataFrame:
    """``history`` after one more catalog export.

    A history has one row per version of a set, with the load time of the first
    export that holds it and of the next one that does not; the latter is NULL
    while the version is current. An export's load time is its earliest
    ``inserted_at``. Exports without rows change nothing, and neither does one
    that was applied last.
    """
    loaded = export.agg(F.min("inserted_at")).first()[0]
    if loaded is None:
        return history
    current = history.where("valid_to is null").select("set_num", F.struct(*VERSION_COLUMNS).alias("old"), "valid_from")
    new = export.select("set_num", F.struct(*VERSION_COLUMNS).alias("new"))
    same = F.col("old").isNotNull() & F.col("old").eqNullSafe(F.col("new"))
    now = F.lit(loaded).cast("timestamp")
    still = F.struct(F.col("old").alias("version"), "valid_from", F.when(~same, now).alias("valid_to"))
    begun = F.struct(F.col("new").alias("version"), now.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    versions = F.filter(F.array(F.when(F.col("old").isNotNull(), still), F.when(F.col("new").isNotNull() & ~same, begun)), F.isnotnull)
    open_ = (current.join(new, "set_num", "full").select("set_num", F.explode(versions).alias("v"))
             .select("set_num", "v.version.*", "v.valid_from", "v.valid_to"))
    return history.where("valid_to is not null").unionByName(open_)


def apply_export(spark: SparkSession, export: DataFrame, folder: str, database: str, table: str = "catalog_set_versions") -> DataFrame:
    """Apply a weekly catalog export to the stored history of all sets, which
    starts with the first one, and return it. Readers find the history before
    or after the export, never a part of it."""
    stored = spark.catalog.tableExists(f"{database}.{table}")
    history = spark.table(qualified(table, database)) if stored else spark.createDataFrame([], HISTORY_SCHEMA)
    register_external(spark, table, write_snapshot(with_export(history, export), folder), database)
    return spark.table(qualified(table, database))
