"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from contextlib import redirect_stdout
from io import StringIO
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certfleet.operators.ordering import forward_fill
from certfleet.operators.skew import ROWS_PER_SLICE_SETTING, skew_join, skew_join_each
from certfleet.plans import assessment, certificates, health, reporting, storage
from certfleet.sources.pruning import build_range_filter
from certfleet.sources.tables import ParquetTable
from certfleet.sources.upsert_table import UpsertTable


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Create a cluster-like session with many shuffle partitions and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE_SETTING, "500")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def create_skewed_df(spark) -> DataFrame:
    return spark.range(60_000).withColumn("key", F.col("id") * (F.col("id") % 2))


def get_largest_task_share(df: DataFrame, column: str) -> float:
    partition_counts = df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    sizes = [size for _, size in partition_counts]
    return max(sizes) / sum(sizes)


def test_assessment_reduces_before_single_shuffle_and_uses_no_python_udfs(
    spark, data_dir
):
    operators = get_plan_operators(assessment.assess_certificates(spark, data_dir))
    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"
    assert not [op for op in operators if re.search("Python|Pandas|Arrow", op)]


@pytest.mark.parametrize(
    "job",
    [
        health.lapse_incidents,
        health.endpoint_availability,
        health.flapping_endpoints,
        certificates.renewal_events,
    ],
)
def test_endpoint_windows_share_one_shuffle(spark, data_dir, job):
    operators = get_plan_operators(job(spark, data_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)


def test_threshold_sweep_prunes_unused_certificate_columns(spark, data_dir):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", get_query_plan(health.threshold_sweep(spark, data_dir))
    )
    assert "not_after" in read_schema
    assert not re.search("issuer|subject|alt_names|serial_number", read_schema)


@pytest.mark.parametrize(
    ("job", "column"),
    [(reporting.expiring_report, "run_id"), (reporting.report_rows, "run_date")],
)
def test_latest_run_filter_is_pushed_down(spark, data_dir, job, column):
    assert re.search(
        rf"PushedFilters: .*EqualTo\({column},", get_query_plan(job(spark, data_dir))
    )


def test_upsert_table_is_filtered_before_merge(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(10))
    filtered_df = table.read(matching=spark.range(5)).where("id > 1")

    operators = get_plan_operators(filtered_df)
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")
    assert "GreaterThan(id,1)" in get_query_plan(filtered_df)


def test_range_filter_covers_keys_and_is_pushed_down(spark, tmp_path):
    spark.range(100_000).write.parquet(str(tmp_path / "table"))
    keys = spark.range(99_000, 99_100).union(spark.range(7, 8))

    filtered_df = spark.read.parquet(str(tmp_path / "table")).where(
        build_range_filter(keys)
    )

    assert filtered_df.count() == 101
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,99000\)", get_query_plan(filtered_df)
    )


def test_error_classification_parses_dates_once(spark, data_dir):
    plan = get_query_plan(assessment.classify_errors(spark, data_dir))
    assert [
        node.split()[1] for node in plan.split("\n\n") if "find_in_set" in node
    ] == ["Filter"]


def test_compaction_shuffles_full_log_once(spark, data_dir):
    with mock.patch.object(ParquetTable, "replace_partitions") as mock_write:
        storage.compact_attempt_log(spark, data_dir)
    assert get_plan_operators(mock_write.call_args.args[0]).count("Exchange") == 1


def test_skew_join_distributes_hot_key_across_partitions(wide_spark):
    skewed_df = create_skewed_df(wide_spark)
    lookup_df = wide_spark.range(60_000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert (
        get_largest_task_share(skewed_df.join(lookup_df, "key", "left"), "value") > 0.5
    )
    assert (
        get_largest_task_share(skew_join(skewed_df, lookup_df, ["key"]), "value") < 0.12
    )


@pytest.mark.parametrize("ends", [("id", "key"), ("key", "id")])
def test_skew_join_each_salts_only_the_skewed_join_key(wide_spark, ends):
    lookup_df = wide_spark.range(60_000).withColumn("value", -F.col("id"))
    joined_df = skew_join_each(
        create_skewed_df(wide_spark),
        {join_key: lookup_df.toDF(join_key, f"{join_key}_value") for join_key in ends},
    )
    assert joined_df.where("id_value = -id AND key_value = -key").count() == 60_000
    assert re.findall(
        r"Left keys \[2\]: \[(\w+)#\w+, _salt", get_query_plan(joined_df)
    ) == ["key"]
    assert get_largest_task_share(joined_df, "key_value") < 0.12


def test_inventory_scans_once_and_reduces_before_every_shuffle(spark, data_dir):
    operators = get_plan_operators(certificates.certificate_inventory(spark, data_dir))
    pre_shuffle_operators = [
        prev_op for prev_op, op in pairwise(operators) if op == "Exchange"
    ]
    assert all(re.search("Aggregate|GroupLimit", op) for op in pre_shuffle_operators)
    assert operators.count("Scan") == 1


def test_forward_fill_distributes_skewed_group_across_partitions(wide_spark):
    skewed_df = create_skewed_df(wide_spark).withColumn("value", F.col("id"))
    assert (
        get_largest_task_share(
            forward_fill(skewed_df, ["key"], ["id"], "value"), "value"
        )
        < 0.12
    )
