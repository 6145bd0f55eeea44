"""Care for the disks of a long job."""

from __future__ import annotations

import gc

from pyspark.sql import SparkSession


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are written.

    It deletes them once the driver's garbage collector finds their frames unused,
    which by itself may happen long after the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
