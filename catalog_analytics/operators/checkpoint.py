"""Lineage cutting for iterative jobs.

Iterative algorithms (graph walks, label propagation) re-reference their own
previous state, so the logical plan would double every round. Each round's
state is written with a reliable ``checkpoint()`` to the shared folder the
cluster names in ``spark.checkpoint.dir``; a lost executor then recomputes at
most one round.
"""

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder. It is taken from the running
    context or the ``spark.checkpoint.dir`` setting; if neither is set, this
    raises, because a machine-local fallback would not survive a lost executor."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return a
    DataFrame that reads it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
