"""Tests for stored tables, scratch directories and reports."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rankfolio.sources import partitioning, store
from rankfolio.sources.scratch import materialize, new_scratch_path
from rankfolio.sources.warehouse import Warehouse, format_percentage, format_ratio
from tests.support import assert_rows, create_df, stopping_at

SCHEMA = "name string, day int, amount double"


@pytest.fixture(params=["whole", "partitioned"])
def table(request, spark, tmp_path):
    partition_spec = (
        partitioning.partition_by_fixed_buckets("name", 16)
        if request.param == "partitioned"
        else None
    )
    return Warehouse(spark, str(tmp_path)).table(
        "amounts", SCHEMA, ["name"], partition_spec
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, list(values), SCHEMA).coalesce(1)


def test_append_creates_empty_table_with_schema_and_resolves_columns_by_name(
    table, rows
):
    table.append(rows())
    assert Path(table.path).is_dir() and table.read().dtypes == rows().dtypes
    table.append(rows(("a", 1, 1.0)).select("amount", "name", "day"))
    table.append(rows())
    assert_rows(table.read(), [("a", 1, 1.0)])


def test_upsert_replaces_all_rows_for_matching_keys_only(table, rows):
    table.replace(rows(("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0)))
    table.upsert(rows(("a", 3, None), ("c", 1, 4.0)))
    table.upsert(rows())
    table.append(rows(("a", 4, 5.0)))
    assert_rows(
        table.read(), [("a", 3, None), ("a", 4, 5.0), ("b", 1, 3.0), ("c", 1, 4.0)]
    )


def test_revise_rewrites_or_empties_target_partitions(table, rows):
    table.revise(
        table.partitions_of(rows(("a", 1, 1.0))),
        lambda df: df.union(rows(("a", 1, 1.0))),
    )
    table.append(rows(("b", 1, 3.0)))
    target_partitions = table.partitions_of(rows(("a", 0, None)))
    table.revise(
        target_partitions,
        lambda df: df.withColumn("day", F.expr("day + int(name = 'a')")),
    )
    table.revise([], lambda df: rows())
    assert_rows(table.read(), [("a", 2, 1.0), ("b", 1, 3.0)])
    table.revise(target_partitions, lambda df: df.filter("name != 'a'"))
    reopened_table = store.StoredTable(
        table.spark, table.path, SCHEMA, table.key, table.partitioning
    )
    assert_rows(reopened_table.read(), [("b", 1, 3.0)])


def test_revise_outside_target_partitions_fails_and_leaves_table_unchanged(
    spark, tmp_path, rows
):
    def open_table() -> store.StoredTable:
        return Warehouse(spark, str(tmp_path)).table(
            "days", SCHEMA, ["name", "day"], partitioning.by_period("day")
        )

    open_table().append(rows(("a", 1, 1.0), ("b", 2, 2.0)))
    with pytest.raises(Exception, match="outside the partitions under revision"):
        open_table().revise([1], lambda df: df.withColumn("day", F.col("day") + 1))
    assert_rows(open_table().read(), [("a", 1, 1.0), ("b", 2, 2.0)])


def test_insert_missing_skips_existing_keys(table, rows):
    table.insert_missing(rows(("a", 1, None)))
    table.insert_missing(rows(("a", 2, 2.0), ("b", 1, 3.0)))
    assert_rows(table.read(), [("a", 1, None), ("b", 1, 3.0)])


def test_replace_where_keeps_rows_when_predicate_is_null(table, rows):
    table.replace(rows(("a", 1, 1.0), ("a", 2, 2.0), ("a", None, 3.0)))
    table.replace_where(F.col("day") >= 2, rows(("a", 5, 5.0)))
    assert_rows(table.read(), [("a", 1, 1.0), ("a", None, 3.0), ("a", 5, 5.0)])


def test_inherited_rows_are_visible_until_replaced(spark, table, rows):
    inherited_df = rows(("a", 1, 1.0), ("b", 1, 1.0)).drop("amount")
    table = store.StoredTable(
        spark, table.path, SCHEMA, table.key, table.partitioning, inherited_df
    )
    table.upsert(rows(("b", 2, 2.0)))
    assert_rows(table.read(), [("a", 1, None), ("b", 2, 2.0)])
    table.compact()
    assert_rows(table.read(), [("a", 1, None), ("b", 2, 2.0)])


def test_uncommitted_writes_are_not_visible(table, rows):
    table.replace(rows(("a", 1, 1.0)))
    with pytest.raises(PySparkException):
        table.replace(
            rows(("b", 0, 1.0)).withColumn(
                "amount", F.raise_error("executor lost").cast("double")
            )
        )
    no_marker_writer = rows(("c", 1, 1.0)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.path}/_version=9/_change=replace")
    assert_rows(table.read(), [("a", 1, 1.0)])
    no_marker_writer.parquet(f"{table.path}/_version=2/_change=append")
    table.append(rows(("d", 1, 1.0)))
    assert_rows(table.read(), [("a", 1, 1.0), ("d", 1, 1.0)])


def test_read_snapshot_is_isolated_from_later_writes(table, rows):
    table.replace(rows(("a", 1, 1.0)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", F.col("amount") + 1))
    assert_rows(snapshot_df, [("a", 1, 1.0)])
    assert_rows(table.read(), [("a", 1, 2.0)])


def get_scanned_partitions(df) -> set[tuple[str, str]]:
    """Return the (version, partition) directory names of a DataFrame's input files."""
    return {(Path(file).parts[-4], Path(file).parts[-2]) for file in df.inputFiles()}


def test_large_batch_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    def open_table():
        return Warehouse(spark, str(tmp_path)).table(
            "t",
            initial_df.schema,
            ["id", "day"],
            partitioning.partition_by_month("day"),
        )

    initial_df = spark.range(9_000).selectExpr(
        "id", "make_date(2020, id % 3 + 1, 5) AS day", "0 AS amount"
    )
    batch_df = initial_df.filter("month(day) = 2 AND id < 6000").withColumn(
        "amount", F.lit(1)
    )
    open_table().upsert(initial_df)
    assert get_scanned_partitions(open_table().matching(batch_df)) == {
        ("_version=1", "_day_month=202002")
    }
    assert open_table().matching(batch_df).count() == 2_000

    open_table().upsert(batch_df)
    versions = {"202001": 1, "202002": 2, "202003": 1}
    assert get_scanned_partitions(open_table().read()) == {
        (f"_version={n}", f"_day_month={month}") for month, n in versions.items()
    }
    assert_rows(open_table().read().groupBy("amount").count(), [(0, 7_000), (1, 2_000)])
    assert "Join" not in open_table().read()._jdf.queryExecution().toString()


def test_compacts_only_fragmented_partitions_without_deleting_files(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS_PER_PARTITION", 2)
    partition_spec = partitioning.Partitioning("_day", "day")
    table = store.StoredTable(
        spark,
        str(tmp_path),
        SCHEMA,
        partitioning=partition_spec,
        inherited=rows(("old", 2, 0.0)),
    )
    for day in (1, 2, 2, 2):
        table.append(rows(("new", day, 1.0)))
    assert get_scanned_partitions(table.read()) == {
        ("_version=1", "_day=1"),
        ("_version=5", "_day=2"),
    }
    assert_rows(
        table.read(), [("old", 2, 0.0), ("new", 1, 1.0), *[("new", 2, 1.0)] * 3]
    )
    superseded_paths = [
        Path(path.removeprefix("file:")) for path in table.superseded_paths()
    ]
    assert len(superseded_paths) == 3 and all(
        path.is_dir() for path in superseded_paths
    )


def test_version_listing_is_cached_until_another_writer_commits(spark, table, rows):
    table.append(rows(("a", 1, 1.0)))
    with patch.object(table, "_versions", side_effect=AssertionError):
        table.upsert(rows(("a", 2, 2.0)))
        assert_rows(table.read(), [("a", 2, 2.0)])
    store.StoredTable(spark, table.path, SCHEMA, table.key, table.partitioning).upsert(
        rows(("a", 3, 3.0))
    )
    assert_rows(table.read(), [("a", 3, 3.0)])


def make_range_df(spark, start: int, end: int, amount: float = 0.0):
    return spark.range(start, end, 1, 1).selectExpr(
        "md5(string(id)) AS name", "1 AS day", f"{amount}D AS amount"
    )


def open_bucketed_table(
    spark, table_dir, inherited_df=None, **settings
) -> store.StoredTable:
    """Open a hash-bucketed table in a new session with the given ``spark.rankfolio.*`` settings."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.rankfolio.{name}", str(value))
    return store.StoredTable(
        session,
        str(table_dir),
        SCHEMA,
        ["name"],
        partitioning.partition_by_hash(session, "name"),
        inherited_df,
    )


def test_bucket_count_is_read_from_table_and_changed_by_compaction(spark, tmp_path):
    open_bucketed_table(spark, tmp_path, keyBuckets=3).append(
        make_range_df(spark, 0, 100)
    )
    reopened_table = open_bucketed_table(spark, tmp_path, keyBuckets=5)
    reopened_table.upsert(make_range_df(spark, 90, 110, 1.0))
    assert reopened_table.layout().buckets == 3

    open_bucketed_table(spark, tmp_path).compact(buckets=8)
    reopened_table.upsert(make_range_df(spark, 0, 1, 2.0))
    assert reopened_table.layout().buckets == 8
    assert [
        version for version, _ in sorted(get_scanned_partitions(reopened_table.read()))
    ] == ["_version=3"] * 7 + ["_version=4"]
    table_without_spec = store.StoredTable(spark, str(tmp_path), SCHEMA)
    assert_rows(
        table_without_spec.read().groupBy("amount").count(),
        [(0.0, 89), (1.0, 20), (2.0, 1)],
    )
    with pytest.raises(ValueError, match="buckets"):
        reopened_table.compact(buckets=0)


def test_bucket_count_grows_with_table_size_but_not_for_a_skewed_key(spark, tmp_path):
    table = open_bucketed_table(
        spark, tmp_path, make_range_df(spark, -10, 0), bucketBytes=100_000
    )
    bucket_counts = []
    for start in range(0, 24_000, 4_000):
        table.insert_missing(make_range_df(spark, start - 10, start + 4_000))
        bucket_counts.append(table.layout().buckets)
    assert (
        bucket_counts == sorted(bucket_counts)
        and bucket_counts[0] == 1
        and bucket_counts[-1] >= 5
        and len(set(bucket_counts)) <= 3
    )

    table.append(
        spark.range(30_000).selectExpr(
            "'large' AS name", "int(id) AS day", "rand(1) AS amount"
        )
    )
    assert table.layout().buckets == bucket_counts[-1]
    assert_rows(
        table.read().agg(F.count("*"), F.count_distinct("name")), [(54_010, 24_011)]
    )


def test_auto_rebucketing_copies_inherited_rows_only_if_some_were_replaced(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS_PER_PARTITION", 1)
    table = open_bucketed_table(
        spark, tmp_path, make_range_df(spark, -10, 0), bucketBytes=50_000
    )
    for start, end in [(0, 1), (1, 2), (2, 4_000)]:
        table.append(make_range_df(spark, start, end))
    table_with_more_inherited_rows = open_bucketed_table(
        spark, tmp_path, make_range_df(spark, -15, 0)
    )
    assert (
        table.layout().buckets > 1
        and table_with_more_inherited_rows.read().count() == 4_015
    )

    table.upsert(make_range_df(spark, -1, 0, 1.0))
    table.append(make_range_df(spark, 4_000, 20_000))
    assert table.layout().buckets > 8
    assert_rows(table.read().groupBy("amount").count(), [(0.0, 20_009), (1.0, 1)])


def test_interrupted_rebucketing_leaves_table_unchanged(spark, tmp_path):
    table = open_bucketed_table(spark, tmp_path / "amounts", keyBuckets=2)
    table.append(make_range_df(spark, 0, 20))
    with stopping_at(tmp_path, "amounts"):
        table.compact(buckets=5)
    assert (
        table.layout().buckets == 2
        and table.matching(make_range_df(spark, 15, 30)).count() == 5
    )


def test_unpartitioned_table_accepts_inserts_and_is_bucketed_on_compaction(
    spark, tmp_path
):
    store.StoredTable(spark, str(tmp_path), SCHEMA).append(make_range_df(spark, 0, 20))
    table = open_bucketed_table(spark, tmp_path, keyBuckets=2)
    assert table.insert_missing(make_range_df(spark, 15, 30)).count() == 10
    table.compact()
    assert table.partitions() == [0, 1] and table.read().count() == 30


def test_narrower_key_type_maps_to_same_bucket(spark, tmp_path):
    table = store.StoredTable(
        spark,
        str(tmp_path),
        "id bigint",
        ["id"],
        partitioning.partition_by_fixed_buckets("id", 8),
    )
    table.append(spark.range(40))
    assert_rows(table.missing(create_df(spark, [(7,), (40,)], "id int")), [(40,)])


def test_scoped_replace_where_can_empty_a_partition_and_preserves_others(
    spark, tmp_path, rows
):
    def open_table():
        partition_spec = partitioning.Partitioning("_day", "day")
        return store.StoredTable(
            spark,
            str(tmp_path),
            SCHEMA,
            partitioning=partition_spec,
            inherited=rows(("old", 2, 9.0)),
        )

    open_table().append(rows(("a", 1, 1.0), ("a", 2, 2.0), ("b", 3, 0.0)))
    with pytest.raises(PySparkException):
        open_table().replace_where(
            F.raise_error("executor lost").cast("boolean"),
            rows(),
            within=rows(("", 2, 0.0)),
        )
    assert open_table().read().count() == 4
    open_table().replace_where(
        F.col("amount") > 0,
        rows(("c", 3, 3.0)),
        within=rows(("", 2, 0.0)).select("day"),
    )
    assert_rows(open_table().read(), [("a", 1, 1.0), ("b", 3, 0.0), ("c", 3, 3.0)])
    assert ("_version=1", "_day=1") in get_scanned_partitions(open_table().read())


def test_change_log_returns_latest_row_per_key_and_compacts_superseded_rows(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS_PER_PARTITION", 10)
    change_log = Warehouse(spark, str(tmp_path)).change_log("amounts", SCHEMA, "name")
    expected = {}
    for step, names in enumerate(
        ["abc", "a", "", "bd", "a", "a", "c", "a", "ad", "a", "a", "e"]
    ):
        expected |= {name: (name, step, None) for name in names}
        change_log.upsert(rows(*map(expected.get, names)))
        if step >= 10:
            assert_rows(change_log.read(), expected.values())
            assert_rows(
                change_log.matching(rows(("a", 0, 0.0), ("z", 0, 0.0))), [expected["a"]]
            )
    assert spark.read.parquet(*change_log.read().inputFiles()).count() == len(expected)


def test_change_log_upserts_into_existing_unpartitioned_table(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.save("amounts", rows(("a", 1, 1.0), ("b", 1, 1.0)))
    change_log = warehouse.change_log("amounts", SCHEMA, "name")
    change_log.upsert(rows(("a", 2, 2.0)))
    assert_rows(change_log.read(), [("a", 2, 2.0), ("b", 1, 1.0)])


def test_upsert_rejects_mismatched_date_partitioning(spark, tmp_path):
    dates_df = spark.range(1).selectExpr("current_date() AS day")
    store.StoredTable(
        spark,
        str(tmp_path),
        dates_df.schema,
        ["day"],
        partitioning.partition_by_month("day"),
    ).append(dates_df)
    with pytest.raises(ValueError, match="not partitioned by _day_year"):
        store.StoredTable(
            spark,
            str(tmp_path),
            dates_df.schema,
            ["day"],
            partitioning.partition_by_calendar_year("day"),
        ).upsert(dates_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir.removeprefix("file:") in path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="application_1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "panel")


def test_write_report_produces_aligned_text_table(spark, tmp_path):
    schema = "strategy string, gain double, ratio double"
    summary_df = create_df(spark, [("b", None, 2.0), ("a", -0.12345, 0.5)], schema)
    metrics = {"annual gain": format_percentage("gain"), "ratio": format_ratio("ratio")}
    report_dir = Warehouse(spark, str(tmp_path)).write_report(
        "gains", summary_df, ["strategy"], metrics
    )
    (report_path,) = Path(report_dir).glob("*.txt")
    lines = report_path.read_text().splitlines()
    assert [line.split() for line in lines[1:]] == [
        ["a", "-12.35%", "0.50"],
        ["b", "n/a", "2.00"],
    ]
    assert lines[0].endswith("annual gain  ratio") and len(set(map(len, lines))) == 1
