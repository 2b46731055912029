"""Cluster scalability requirements: skewed keys are split, large tables are not broadcast, checkpoints are shared."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc

from newsloom import runtime
from newsloom.operators import knowledge
from newsloom.operators.graph_rank import rank_entities
from newsloom.operators.interactions import build_click_segments
from newsloom.operators.least_squares import build_normal_equations, init_random_factors
from newsloom.operators.ordering import with_row_number
from newsloom.operators.ratings import build_id_maps, with_indexes
from newsloom.operators.requests import latest_histories
from newsloom.plans import steps
from newsloom.sources.dataset import Dataset
from tests.comparing import assert_same_rows, run_in_duckdb


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def capture_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return capture_plan


def test_row_numbers_are_contiguous_across_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "9")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_number(spark.range(1000), [desc("id")], "number", start=1)
    assert numbered_df.rdd.getNumPartitions() == 9
    assert sorted(numbered_df.collect()) == [
        (value, 1000 - value) for value in range(1000)
    ]


def test_latest_histories_aggregates_before_shuffle_and_prunes_columns(
    spark, sample_dir, final_plan
):
    plan = final_plan(latest_histories(Dataset(spark, sample_dir).table("behaviors")))
    assert plan.index("Exchange") < plan.index("partial_max_by")
    assert re.search(
        r"FileScan parquet \[impression_id#\w+,user_id#\w+,history#\w+\]", plan
    )


@pytest.fixture
def small_skew(set_conf, without_broadcasts):
    """Lower the AQE thresholds so that a partition of a few kilobytes can count as skewed."""
    set_conf("spark.sql.shuffle.partitions", "16")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


def test_training_uses_skew_joins_for_hot_user(spark, small_skew, final_plan):
    skewed_df = spark.range(0, 9000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 'U1', md5(string(id))) AS user_id",
        "md5(string(id)) AS news_id",
        "1 AS n",
        "id % 2 AS clicks",
    )
    users, articles = build_id_maps(skewed_df)
    indexed_df = with_indexes(skewed_df, users, articles)
    assert re.search(r"skew=true\) \[user_id", final_plan(indexed_df))
    materialized_df = runtime.materialize(indexed_df.repartition(4))
    equations = build_normal_equations(
        materialized_df, articles, users, init_random_factors(users, 2, seed=0), rank=2
    )
    assert re.search(r"skew=true\) \[user_idx", final_plan(equations))


def test_click_segment_size_is_bounded_with_dense_impression_ids(spark):
    log_df = spark.range(2**20 - 4, 2**20 + 4).selectExpr(
        "id AS impression_id",
        "'U1' AS user_id",
        "concat('a', id, '-1 x-0 b', id, '-1') AS impressions",
    )
    clicks = [f"{prefix}{i}" for i in range(2**20 - 4, 2**20 + 4) for prefix in "ab"]
    assert sorted(build_click_segments(log_df, size=5).collect()) == [
        ("U1", n, clicks[5 * n : 5 * n + 5]) for n in range(4)
    ]


def test_entity_vectors_use_skew_join_for_hot_entity(
    spark, sample_dir, set_conf, small_skew, final_plan
):
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    entity_sets = spark.range(0, 9000, numPartitions=4).selectExpr(
        "md5(string(id)) AS news_id",
        "array(concat('E', if(id % 3 = 0, 1, id))) AS entities",
    )
    embeddings = steps.entity_embeddings(Dataset(spark, sample_dir))
    vectors = knowledge.build_entity_vectors(
        entity_sets, embeddings.vectors, embeddings.dim
    )
    assert "skew=true" in final_plan(vectors.select("known_count"))


def test_sharding_hot_entities_preserves_graph_rank(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    ranked_df = rank_entities(
        knowledge.extract_entity_sets(dataset.articles()),
        steps.load_interactions(dataset),
        edges_per_shard=3,
    )
    assert_same_rows(
        ranked_df.toArrow(), run_in_duckdb("entity_graph_rank", awkward_dir)
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_collect_settings_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="at most 5 words"):
        runtime.collect_settings(spark.range(6), "words", 5)
