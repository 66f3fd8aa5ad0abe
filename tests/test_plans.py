"""Tests for lookup joins, row numbering and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lodemill.errors import ModelTooLargeError, NoTrainingRowsError
from lodemill.plans.concurrency import run_concurrently
from lodemill.plans.layout import ensure_parallelism
from lodemill.plans.local import MODEL_ROWS_SETTING, collect_bounded, create_local_df
from lodemill.plans.lookup import BROADCAST_SETTING, Lookup
from lodemill.plans.numbering import number_rows, assign_stable_ids, top_per_group
from lodemill.plans.storage import (
    CHECKPOINT_SETTING,
    RollingCheckpoint,
    cached_for_fit,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from tests.support import (
    physical_plan,
    collect_sorted_rows,
    list_scratch_tables,
    settings,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where 90% of the rows share one key and a few have a null key."""
    return spark.range(0, 2000, 1, 4).selectExpr(
        "CASE WHEN id % 10 > 0 THEN 7L WHEN id % 100 > 0 THEN id END AS key"
    )


@pytest.fixture(scope="module")
def names(spark):
    return Lookup.build(
        spark.range(1000).selectExpr("id AS key", "repeat('x', 100) AS name"), "key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, names, how):
    with settings(spark, {BROADCAST_SETTING: 0}):
        assert collect_sorted_rows(names.join(skewed, how)) == collect_sorted_rows(
            skewed.join(names.table, "key", how)
        )


def test_salted_lookup_distributes_hot_key_across_partitions(spark, skewed, names):
    with settings(
        spark,
        {
            BROADCAST_SETTING: 0,
            "spark.sql.shuffle.partitions": 64,
            **NO_COALESCE_SETTINGS,
        },
    ):
        partition_sizes = names.join(skewed).groupBy(F.spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < 1000


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, names):
    assert 100_000 < names.size_bytes < 200_000
    assert "BroadcastHashJoin" in physical_plan(names.join(skewed))
    with settings(spark, {BROADCAST_SETTING: 100_000}):
        assert "Broadcast" not in physical_plan(names.join(skewed))


def test_salted_lookup_handles_empty_fact_table(spark, skewed, names):
    with settings(spark, {BROADCAST_SETTING: 0}):
        assert names.join(skewed.filter("key < 0"), "left").count() == 0


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(500).selectExpr(
        "id % 3 = 0 AS side", "id * 37 % 11 AS weight", "id"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        global_df = number_rows(df, [F.desc("weight"), "id"], "place")
        per_side_df = number_rows(
            df, [F.desc("weight"), "id"], "place", within=["side"]
        )
    assert collect_sorted_rows(global_df) == collect_sorted_rows(
        df.selectExpr("*", "row_number() OVER (ORDER BY weight DESC, id)")
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY side ORDER BY weight DESC, id)"
    )
    assert collect_sorted_rows(per_side_df) == collect_sorted_rows(expected_df)


def test_group_limit_is_applied_before_the_shuffle(skewed):
    assert "Partial" in physical_plan(top_per_group(skewed, ["key"], ["key"], 2))


def test_stable_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(-3000, 3000)
    ids = collect_sorted_rows(assign_stable_ids(keys_df, ["id"], "doc_id"))
    assert ids == collect_sorted_rows(
        assign_stable_ids(keys_df.repartition(7), ["id"], "doc_id")
    )
    assert len({doc_id for _, doc_id in ids if doc_id >= 0}) == 6000


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    assert (
        ensure_parallelism(spark.range(0, 10, 1, 1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in physical_plan(
        ensure_parallelism(spark.range(0, 100, 1, 50))
    )


def test_collect_bounded_raises_above_row_limit(spark):
    with settings(spark, {MODEL_ROWS_SETTING: 3}):
        assert len(collect_bounded(spark.range(3), "labels")) == 3
        with pytest.raises(ModelTooLargeError, match=MODEL_ROWS_SETTING):
            collect_bounded(spark.range(4), "labels")


def test_cached_for_fit_unpersists_on_empty_input(spark):
    empty_df = create_local_df(spark, [], "x int")
    with pytest.raises(NoTrainingRowsError), cached_for_fit(empty_df, "points"):
        pass
    assert not empty_df.is_cached


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scratch_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert (
            scratch_file.is_relative_to(urlparse(get_shared_dir(spark)).path)
            and scratch_file.exists()
        )
    assert not scratch_file.exists()
    assert unscoped_df.count() == 3


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    with scratch_scope(spark):
        checkpoint, state_df = RollingCheckpoint(spark), spark.range(1)
        for _ in range(3):
            state_df = checkpoint.store(state_df.selectExpr("id + 1 AS id"))
        assert (
            collect_sorted_rows(state_df) == [(3,)]
            and len(list_scratch_tables(spark)) == 1
        )


def test_cluster_requires_configured_shared_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
