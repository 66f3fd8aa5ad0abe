"""Tests that compare query results with equivalent SQL run in DuckDB."""

import pytest
from lodemill.streaming import queries as streaming
from lodemill.streaming import sql as streaming_sql
from lodemill.traffic import queries as traffic
from lodemill.traffic import sql as traffic_sql
from tests.support import assert_matches_sql, settings


def test_drift_is_unchanged_when_a_field_spans_many_partitions(spark, odd_dir):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 60,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert_matches_sql(
            traffic.connection_drift_report(spark, odd_dir),
            odd_dir,
            traffic_sql.FEATURE_DRIFT,
        )


def test_hourly_windows_are_independent_of_session_time_zone(spark, odd_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert_matches_sql(
            streaming.stream_hourly_labels(spark, odd_dir),
            odd_dir,
            streaming_sql.HOURLY_LABELS,
        )
