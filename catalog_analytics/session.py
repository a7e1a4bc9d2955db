"""Session settings the jobs rely on."""

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: dates cut from instants, hours of fetch
    time and timestamp text are all defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_session(app: str = "catalog-analytics", cores: str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session for trying the jobs on one machine, with adaptive
    execution on (runtime join strategy, partition coalescing, skew splits)."""
    spark = (SparkSession.builder.master(f"local[{cores}]").appName(app)
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.ui.enabled", "false")
             .config("spark.driver.memory", driver_memory)
             .getOrCreate())
    return spark
