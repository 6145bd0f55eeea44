"""Stored summaries and versioned tables."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pagelens.sources.tables import as_timestamp


def test_times_do_not_depend_on_the_session_zone(spark):
    def seconds():
        times = spark.sql("SELECT explode(array(timestamp_ntz'2024-03-10 02:30:00', timestamp_ntz'2024-11-03 01:30:00.25', null)) AS t")
        return [r[0] for r in times.select(F.unix_micros(as_timestamp("t"))).collect()]

    assert seconds() == [1710037800000000, 1730597400250000, None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert seconds() == [1710037800000000, 1730597400250000, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
