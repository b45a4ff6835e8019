"""Tests for splitting skewed joins (90% of rows on one key) across tasks, and for connected components."""

import random

import pytest

from rankfolio.operators.components import connected_components, large_star, small_star
from rankfolio.operators.lineage import ticker_families, ticker_links
from rankfolio.operators.skew import skew_join
from rankfolio.sources.symbols import with_exchange_count
from tests.support import assert_rows, create_df

SKEWED_KEY_EXPR = "if(id % 10 > 0, 0, id)"


@pytest.fixture(scope="module")
def ids(spark):
    """Return an ID DataFrame in a session with auto-broadcast disabled and AQE skew thresholds scaled to the data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(1, 30_001, numPartitions=8)


def has_skew_join_split(df) -> bool:
    """Execute the query and return whether AQE split a skewed join partition."""
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_join_to_aggregate_is_split_only_with_skew_join(ids):
    skewed_df = ids.selectExpr("id", f"{SKEWED_KEY_EXPR} AS key")
    counts_df = skewed_df.groupBy("key").count()
    assert not has_skew_join_split(skewed_df.join(counts_df, "key"))
    assert has_skew_join_split(skew_join(skewed_df, counts_df, ["key"]))
    partition_ids = (
        skew_join(skewed_df, counts_df, ["key"])
        .selectExpr("id", "spark_partition_id() AS task")
        .toPandas()["task"]
    )
    assert partition_ids.value_counts().max() < len(partition_ids) / 4


@pytest.mark.parametrize(
    ("operator", "columns"),
    [
        (large_star, ("id + 1 AS high", f"{SKEWED_KEY_EXPR} AS low")),
        (small_star, (f"{SKEWED_KEY_EXPR} AS high", "-id AS low")),
        (ticker_links, ("id AS permno", f"string({SKEWED_KEY_EXPR}) AS ticker")),
        (ticker_families, ("id AS permno", f"string({SKEWED_KEY_EXPR}) AS ticker")),
        (
            with_exchange_count,
            (
                "id AS entry_no",
                "string(id % 3) AS list_name",
                f"string({SKEWED_KEY_EXPR}) AS symbol",
            ),
        ),
    ],
)
def test_hot_key_is_split_across_tasks(ids, operator, columns):
    assert has_skew_join_split(operator(ids.selectExpr(*columns)))


def test_skew_join_is_null_safe(spark):
    df = create_df(spark, [(None,), (1,)], "key int")
    lookup_df = create_df(spark, [(None, "none")], "key int, name string")
    assert_rows(skew_join(df, lookup_df, ["key"], "left"), [(None, "none"), (1, None)])


def test_connected_components_ignores_self_loops_nulls_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 1), (3, 3), (4, None)]
    roots_df = connected_components(
        create_df(spark, edges, "source bigint, target bigint")
    )
    assert_rows(roots_df, [(2, 1), *((node, 100) for node in range(101, 140))])
