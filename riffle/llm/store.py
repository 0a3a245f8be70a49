"""Keep a computed table for several later reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riffle.session import fresh_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written as Parquet under the session's shared checkpoint folder and read back.

    Later steps then read the small result instead of scanning the texts again,
    and a lost executor costs none of it. Nor is the shuffled data needed any more,
    which Spark would otherwise keep until the driver collects its garbage. The tables
    of a run stay on the shared disk together, so they are compressed by zstd, which
    takes much less room for texts than Parquet's default.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, purpose)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.parquet(path)
