"""Ingestion in committed batches that can stop and resume.

Keys are assigned to a fixed number of batches by a hash of the key. Each
attempt at a batch writes its rows to a folder of its own,
``<table>/batch=<n>/attempt=<id>``, and only then writes a commit record with
the batch's keys to ``<lake>/_commits/<table>/batch=<n>/attempt=<id>``. A
batch counts as landed when a commit record is complete (it has the
``_SUCCESS`` marker Spark writes last); readers see only the rows of the
committed attempt. A restart skips committed batches and runs the others
again in new folders, so each key lands exactly once whatever moment the
job stopped, and nothing written earlier is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshots import new_version
from .ingest import (DEFAULT_OFFER_YEARS, OFFER_COLUMNS, REVIEW_TABLE_COLUMNS, best_review_responses, review_rows,
                     select_offers, wanted_keys, wanted_offer_sets)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_of(key_col: str, batches: int):
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(batches)).cast("int")


class BatchLog:
    """Commit records of one table's batches under a lake folder."""

    def __init__(self, spark: SparkSession, lake: str, table: str):
        self.spark = spark
        self.data = f"{lake.rstrip('/')}/{table}"
        self.commits = f"{lake.rstrip('/')}/_commits/{table}"

    def fix_batches(self, batches: int) -> None:
        """Record into how many batches the keys are dealt when the first run
        starts, and refuse another number later: keys would change batches, and
        rows would be missed or landed twice."""
        pattern, fs = _fs(self.spark, f"{self.commits}/dealt/batches=*/_SUCCESS")
        dealt = {int(st.getPath().getParent().getName().split("=", 1)[1]) for st in fs.globStatus(pattern) or []}
        if dealt - {batches}:
            raise ValueError(f"{self.data} was begun with {min(dealt)} batches; restart it with the same number")
        if not dealt:
            self.spark.range(0).write.parquet(f"{self.commits}/dealt/batches={batches}")

    def committed_attempt(self, batch: int | str) -> str | None:
        """The attempt id of the batch's complete commit record, if any."""
        pattern, fs = _fs(self.spark, f"{self.commits}/batch={batch}/attempt=*/_SUCCESS")
        found = fs.globStatus(pattern)
        if not found:
            return None
        return sorted(st.getPath().getParent().getName().split("=", 1)[1] for st in found)[0]

    def is_committed(self, batch: int | str) -> bool:
        return self.committed_attempt(batch) is not None

    def committed_batches(self) -> list[str]:
        """The names of all committed batches, in order."""
        pattern, fs = _fs(self.spark, f"{self.commits}/batch=*/attempt=*/_SUCCESS")
        return sorted({st.getPath().getParent().getParent().getName().split("=", 1)[1] for st in fs.globStatus(pattern) or []})

    def batch_path(self, batch: int | str) -> str:
        """The folder with a committed batch's rows."""
        return f"{self.data}/batch={batch}/attempt={self.committed_attempt(batch)}"

    def batch_keys(self, batch: int | str) -> DataFrame:
        """The keys that a committed batch was recorded with."""
        return self.spark.read.parquet(f"{self.commits}/batch={batch}/attempt={self.committed_attempt(batch)}")

    def land(self, batch: int | str, rows: DataFrame) -> str:
        """Write a batch's rows to a new attempt folder; returns the attempt id."""
        attempt = uuid.uuid4().hex[:12]
        rows.write.mode("errorifexists").parquet(f"{self.data}/batch={batch}/attempt={attempt}")
        return attempt

    def commit(self, batch: int | str, attempt: str, keys: DataFrame) -> None:
        keys.write.mode("errorifexists").parquet(f"{self.commits}/batch={batch}/attempt={attempt}")

    def read(self, batches: int, columns: list[str]) -> DataFrame | None:
        paths = []
        for b in range(batches):
            attempt = self.committed_attempt(b)
            if attempt is not None:
                paths.append(f"{self.data}/batch={b}/attempt={attempt}")
        if not paths:
            return None
        return self.spark.read.option("basePath", self.data).parquet(*paths).select(*columns)


def _stage_by_batch(spark: SparkSession, log: BatchLog, responses: DataFrame, keys: DataFrame,
                    batches: int) -> str:
    """Write the responses of the wanted keys once, partitioned by batch, so
    each batch afterwards reads only its own partition."""
    location = new_version(f"{log.data}__staging")
    (responses.join(keys, "key")
     .write.mode("errorifexists").partitionBy("batch").parquet(location))
    return location


def _batch_rows(spark: SparkSession, staged: str, batch: int) -> DataFrame:
    return spark.read.parquet(staged).where(F.col("batch") == batch).drop("batch")


def resumable_review_ingest(spark: SparkSession, catalog_sets: DataFrame, responses: DataFrame, lake: str,
                            years: list[int] | None = None, batches: int = 8,
                            max_batches: int | None = None, table: str = "reviews") -> DataFrame | None:
    """Land review entries batch by batch; stop after ``max_batches`` newly
    landed batches (all when None). Returns the committed rows so far."""
    log = BatchLog(spark, lake, table)
    log.fix_batches(batches)
    keys = wanted_keys(catalog_sets, years).withColumn("batch", batch_of("key", batches))
    todo = [b for b in range(batches) if not log.is_committed(b)]
    if max_batches is not None:
        todo = todo[:max_batches]
    if todo:
        staged = _stage_by_batch(spark, log, responses, keys, batches)
        for b in todo:
            batch_keys = keys.where(F.col("batch") == b).select(F.col("key").alias("set_num"))
            rows = review_rows(best_review_responses(_batch_rows(spark, staged, b)))
            log.commit(b, log.land(b, rows), batch_keys)
    return log.read(batches, REVIEW_TABLE_COLUMNS)


def resumable_offer_ingest(spark: SparkSession, catalog_sets: DataFrame, responses: DataFrame, lake: str,
                           years: list[int] | None = DEFAULT_OFFER_YEARS, batches: int = 8,
                           max_batches: int | None = None, table: str = "offers") -> DataFrame | None:
    """Land complete offers batch by batch in append mode. Batches are formed
    by base set number, so all variants of a set share a batch; sets already
    in the committed table are skipped, so a rerun adds nothing."""
    log = BatchLog(spark, lake, table)
    log.fix_batches(batches)
    wanted = wanted_offer_sets(catalog_sets, years).withColumn("batch", batch_of("key", batches))
    todo = [b for b in range(batches) if not log.is_committed(b)]
    if max_batches is not None:
        todo = todo[:max_batches]
    if todo:
        keys = wanted.select("key", "batch").distinct()
        staged = _stage_by_batch(spark, log, responses, keys, batches)
        for b in todo:
            batch_sets = wanted.where(F.col("batch") == b).select(F.col("original_set_num").alias("set_num"))
            landed = log.read(batches, ["original_set_num"])
            if landed is not None:
                batch_sets = batch_sets.join(landed.select(F.col("original_set_num").alias("set_num")),
                                             "set_num", "left_anti")
            offers, _ = select_offers(catalog_sets.join(batch_sets, "set_num", "left_semi"),
                                      _batch_rows(spark, staged, b), years)
            log.commit(b, log.land(b, offers), batch_sets)
    return log.read(batches, OFFER_COLUMNS)
