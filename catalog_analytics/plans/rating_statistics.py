"""Rating statistics per set, kept up to date batch by batch.

The published mart computes them from all reviews. Here each batch of reviews is
reduced once to one row per set, with counts, sums and a quantile sketch, and
these rows are stored. Current statistics are the stored rows of a set put
together, so no review is read twice. Sketches merge without losing accuracy,
however many batches there are.

After every ``fold_after`` batches their rows are folded into one per set, which
bounds what a reader has to merge. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import round_half_away
from .resumable import BatchLog

#: Size of the quantile sketches: exact for sets with fewer ratings, and within
#: a few thousandths of all ranks beyond, inside the mart's allowance of 1%.
SKETCH_SIZE = 1500


def _of_batch(staged_reviews: DataFrame) -> DataFrame:
    rating = F.col("rating_converted")
    return staged_reviews.groupBy("set_num").agg(
        F.count("*").alias("reviews"), F.count(rating).alias("ratings"), F.sum(rating).alias("total"), F.min(rating).alias("lowest"),
        F.max(rating).alias("highest"), F.kll_sketch_agg_double(rating, SKETCH_SIZE).alias("sketch"), F.lit(1).alias("batches"))


def _merged(stored: DataFrame) -> DataFrame:
    return stored.groupBy("set_num").agg(
        F.sum("reviews").alias("reviews"), F.sum("ratings").alias("ratings"), F.sum("total").alias("total"), F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"), F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("batches").cast("int").alias("batches"))


class RatingStatistics:
    """The statistics stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, fold_after: int = 12):
        self.spark = spark
        self.fold_after = fold_after
        self._added = BatchLog(spark, folder, "added")
        self._folded = BatchLog(spark, folder, "folded")

    def _open(self) -> tuple[str | None, list[str]]:
        """The last fold, and the batches added since."""
        folds = self._folded.committed_batches()
        covered = {row.batch for row in self._folded.batch_keys(folds[-1]).collect()} if folds else set()
        return (folds[-1] if folds else None), [batch for batch in self._added.committed_batches() if batch not in covered]

    def _stored(self, fold: str | None, batches: list[str]) -> DataFrame:
        paths = [self._added.batch_path(batch) for batch in batches] + ([self._folded.batch_path(fold)] if fold else [])
        return self.spark.read.parquet(*paths)

    def add(self, batch: str, staged_reviews: DataFrame) -> bool:
        """Add the reviews of ``batch``, which names them for good: a batch that
        was added before changes nothing. A stop leaves the batch out or in."""
        if self._added.is_committed(batch):
            return False
        self._added.commit(batch, self._added.land(batch, _of_batch(staged_reviews)), self.spark.range(0))
        fold, since = self._open()
        if len(since) >= self.fold_after:
            covered = self.spark.createDataFrame([(b,) for b in self._added.committed_batches()], "batch string")
            name = f"{covered.count():09d}"
            self._folded.commit(name, self._folded.land(name, _merged(self._stored(fold, since))), covered)
        return True

    def read(self) -> DataFrame:
        """One row per set: ``set_num``, ``review_count``, ``avg_rating``,
        ``min_rating``, ``max_rating`` and ``median_rating`` as in the mart, and
        ``batches``, the number of batches with reviews of the set."""
        sets = _merged(self._stored(*self._open()))
        median = F.when(F.col("ratings") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
        return sets.select("set_num", F.col("reviews").alias("review_count"),
                           round_half_away(F.col("total") / F.when(F.col("ratings") > 0, F.col("ratings")), 2).alias("avg_rating"),
                           F.col("lowest").alias("min_rating"), F.col("highest").alias("max_rating"),
                           median.alias("median_rating"), "batches")
