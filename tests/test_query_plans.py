"""Tests for query plan properties that matter on a cluster but are not visible in results."""

import re
from itertools import takewhile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stowline.analytics import costs, disks
from stowline.analytics.views import DERIVED_VIEWS
from stowline.jobs import questions, reports
from stowline.operators.frames import lookup_join, top_n_per_group
from stowline.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_scope,
    get_scratch_dir,
)
from stowline.sources.parquet import read_inventory


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_lookup_join_on_aggregate_uses_skew_join_for_hot_key(spark, plan_of):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }.items():
        session.conf.set(name, value)
    df = session.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(
        df, df.groupBy("key").agg(F.min("id").alias("first")), "key"
    )
    id_ranges_df = joined_df.groupBy("key").agg(F.max(F.col("id") - F.col("first")))
    assert id_ranges_df.toArrow().num_rows == 30_001
    assert "skew=true" in plan_of(id_ranges_df)


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    assert "Partial" in plan_of(top_n_per_group(df, ["key"], ["id"], 5))


@pytest.mark.parametrize("view", DERIVED_VIEWS.values())
def test_views_avoid_cartesian_and_nested_loop_joins(spark, sample_dir, plan_of, view):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(view(read_inventory(spark, sample_dir)))
    )


def test_lookup_pushes_down_kind_filter_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(questions.get_rams(spark, sample_dir))
    assert "EqualTo(kind,get_ram)" in plan
    assert "struct<seq:bigint,kind:string,ram_id:bigint>" in plan


def test_approx_fitting_counts_does_not_shuffle_disks(spark, sample_dir, plan_of):
    assert "hashpartitioning" not in plan_of(
        reports.approx_fitting_counts(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.approx_size_quantiles,
        reports.approx_distinct_files,
        reports.approx_busiest_disks,
    ],
)
def test_sketches_are_built_without_coalescing_the_scan(
    spark, sample_dir, plan_of, job
):
    assert "Coalesce" not in plan_of(job(spark, sample_dir))


@pytest.mark.parametrize(
    "question",
    [
        disks.average_file_size,
        disks.total_ram,
        disks.company_exclusive,
        costs.cost_by_type,
    ],
)
def test_query_keys_are_semi_joined_before_aggregation(spark, sample_dir, question):
    result_df = question(
        read_inventory(spark, sample_dir), spark.range(3).selectExpr("string(id)")
    )
    nodes = result_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    agg_index = next(
        i for i, node in enumerate(nodes) if re.search(r"Aggregate.*\w\(", node)
    )
    depths = [re.search(r"\w", node).start() for node in nodes]
    descendants = takewhile(
        lambda i: depths[i] > depths[agg_index], range(agg_index + 1, len(nodes))
    )
    assert any("Join LeftSemi" in nodes[i] for i in descendants)


def test_intermediate_results_use_scratch_dir_and_are_deleted_on_scope_exit(spark):
    assert get_scratch_dir(spark) == spark.conf.get(
        CHECKPOINT_DIR_KEY, get_scratch_dir(spark)
    )
    with scratch_scope(spark):
        path = materialize(spark.range(3)).inputFiles()[0]
        assert get_scratch_dir(spark).removeprefix("file:") in path
        assert spark.read.parquet(path).columns == ["id"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
