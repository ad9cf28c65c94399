"""Test query plan properties that affect scalability on a cluster."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    input_file_name,
    spark_partition_id,
)

from musterbook.model import FACTORY, FACT_TABLE, MEASURES, STAGING_TABLE
from musterbook.operators import frames
from musterbook.operators.aliases import DEFAULT_ALIASES
from musterbook.operators.conform import conform_rows
from musterbook.operators.dimensions import join_dimensions
from musterbook.operators.reports import summarize_reports
from musterbook.operators.similarity import find_similar_sets
from musterbook.plans.export import export_labor_metrics
from musterbook.plans.ingest import ingest_reports
from musterbook.plans.staged_import import process_import
from musterbook.plans.star_load import LARGE_DIMENSION_ROWS
from musterbook.queries import cleanup, cleanup_sql, loads, loads_sql
from musterbook.queries.catalog import QUERIES
from musterbook.queries.workspace import read_facts_after_load, facts_by_file
from musterbook.runtime import get_shared_dir, materialize_as_parquet
from musterbook.sources.dataset import Dataset
from tests.support import (
    assert_same_but_for_new_ids,
    assert_same_rows,
    collect_denormalized_facts,
    frame,
    make_report_row,
    reports,
    run_sql,
    staged,
)

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@contextmanager
def settings(spark, changed: dict[str, str]):
    original_config = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_config.items():
            spark.conf.set(name, value)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_join_per_key_splits_skewed_partition(spark, plan_of):
    df = spark.range(90_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "xxhash64(id) AS value"
    )
    with settings(spark, NO_BROADCAST_CONFIG | SKEW_JOIN_CONFIG):
        joined_df = frames.join_per_key(df, df.groupBy("key").count(), ["key"])
        totals_df = joined_df.agg(F.sum("count"), F.max("value"))
        assert totals_df.collect()[0][0] == 30_000**2 + 60_000
        assert "skew=true" in plan_of(totals_df)


def test_salted_join_distributes_skewed_key_without_aqe(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "id", "if(id % 3 = 0, NULL, string(id)) AS key"
    )
    with settings(spark, NO_BROADCAST_CONFIG | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = frames.join_salted(
            df,
            materialize_as_parquet(df.groupBy("key").count()),
            ["key"],
            "count",
            ["id"],
        )
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count_if(col("count") == 10_000))
            .collect()
        )
    assert (
        sum(row[1] for row in partition_counts),
        sum(row[2] for row in partition_counts),
    ) == (30_000, 10_000)
    assert max(row[2] for row in partition_counts) < 5_000


def skewed_facts(spark):
    """Return 1.2 million fact rows, half with factory_id -7 and half with a null factory_id."""
    key_exprs = [
        "1L AS time_id",
        "id % 1000 AS location_id",
        "if(id % 2 = 0, -7L, NULL) AS factory_id",
        "1L AS product_id",
    ]
    return spark.range(1_200_000).selectExpr(
        "id AS fact_id", *key_exprs, *(f"1 AS {measure}" for measure in MEASURES)
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [("inner", {"Hub": 600_000}), ("left", {"Hub": 600_000, None: 600_000})],
)
def test_dimension_join_distributes_skewed_key_across_partitions(spark, how, expected):
    factories_df = frame(
        spark, FACTORY.table, [(-7, "Hub"), (None, "No id"), (8, "Unused")]
    )
    with settings(
        spark,
        NO_BROADCAST_CONFIG
        | SKEW_JOIN_CONFIG
        | {"spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = join_dimensions(skewed_facts(spark), {FACTORY: factories_df}, how)
        partition_counts = (
            joined_df.groupBy(spark_partition_id(), "factory_name").count().collect()
        )
    assert {
        name: sum(row[2] for row in partition_counts if row[1] == name)
        for _, name, _ in partition_counts
    } == expected
    assert max(row[2] for row in partition_counts) < 400_000


def test_export_sizes_partitions_by_row_count_when_dimensions_exceed_broadcast_limit(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    dimensions = Dataset(spark, odd_dir).members() | {
        FACTORY: frame(spark, FACTORY.table, [(-7, "Hub")])
    }
    coalesce_by_size_config = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"
    }
    with settings(spark, coalesce_by_size_config):
        dimensions[FACTORY] = dimensions[FACTORY].hint("merge")
        export_df = export_labor_metrics(skewed_facts(spark), dimensions, tmp_path)
    counts_per_file = (
        export_df.groupBy(input_file_name())
        .agg(count("*"), count("factory_name"))
        .collect()
    )
    assert (
        sum(row[1] for row in counts_per_file),
        sum(row[2] for row in counts_per_file),
    ) == (1_200_000, 600_000)
    assert max(row[1] for row in counts_per_file) < 600_000


@pytest.mark.parametrize(
    "view", [lambda warehouse: read_facts_after_load(warehouse, 0), facts_by_file]
)
def test_load_result_join_sizes_partitions_by_row_count(
    spark, odd_dir, monkeypatch, view
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    dimensions = Dataset(spark, odd_dir).members() | {
        FACTORY: frame(spark, FACTORY.table, [(-7, "Hub")]).hint("merge")
    }
    fact_table_stub = SimpleNamespace(
        read=lambda lineage=False: skewed_facts(spark).withColumn(
            "source_id", col("fact_id")
        )
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        result_df = view(
            SimpleNamespace(facts=fact_table_stub, members=lambda: dimensions)
        )
        partition_counts = (
            result_df.groupBy(spark_partition_id())
            .agg(count("*"), count("factory_name"))
            .collect()
        )
    assert (
        sum(row[1] for row in partition_counts),
        sum(row[2] for row in partition_counts),
    ) == (1_200_000, 600_000)
    assert max(row[1] for row in partition_counts) < 600_000


def test_similarity_join_uses_single_key_and_matches_only_within_scope(spark, plan_of):
    rows = [
        (id_, scope, 0.5, ["mill", "road"])
        for id_, scope in enumerate([1, 1, 2, 2, None, None])
    ]
    sets_df = spark.createDataFrame(
        rows, "id BIGINT, scope BIGINT, threshold DOUBLE, words ARRAY<STRING>"
    )
    with settings(spark, NO_BROADCAST_CONFIG):
        pairs_df = find_similar_sets(sets_df)
        assert re.findall(r"Left keys \[(\d+)\]", plan_of(pairs_df)) == ["1"]
        assert_same_rows(pairs_df, [(0, 1), (2, 3)])


def test_reports_are_summarized_without_sorting(spark, odd_dir, plan_of):
    plan = plan_of(
        summarize_reports(Dataset(spark, odd_dir).read("report_rows"), DEFAULT_ALIASES)
    )
    assert "HashAggregate" in plan and not re.search("Sort|ObjectHash", plan)


def test_small_report_writes_only_its_own_facts(spark, warehouse, sample_dir):
    warehouse.adopt(Dataset(spark, sample_dir))
    initial_count = warehouse.facts.read().count()
    ingest_reports(warehouse, reports(spark, {1: [make_report_row("A", 1)]}))
    ingest_reports(warehouse, reports(spark, {2: [make_report_row("A", 2)]}))
    assert (warehouse.facts.data_folders(), warehouse.facts.changes.max_rows()) == (
        [],
        2,
    )
    assert warehouse.facts.read().count() == initial_count + 1
    assert ("A", 2) in collect_denormalized_facts(
        warehouse, "factory_name", "total_workers"
    )


def test_broadcast_requires_bounded_size_within_limit(spark):
    assert frames.fits_broadcast(spark.range(1), 1_000_000)
    assert not frames.fits_broadcast(spark.range(1), 100_000_000)
    assert not frames.fits_broadcast(spark.range(1).selectExpr("string(id)"), 1)


def test_loads_and_merges_match_reference_sql_without_broadcast(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, NO_BROADCAST_CONFIG):
        merged_df = cleanup.canonicalize_warehouse(spark, odd_dir)
        loaded_df = loads.ingest_reports(spark, odd_dir)
    assert_same_rows(merged_df, run_sql(odd_dir, cleanup_sql.CANONICALIZE_WAREHOUSE)[1])
    assert_same_but_for_new_ids(
        loaded_df.collect(),
        run_sql(odd_dir, loads_sql.INGEST_REPORTS_WITHOUT_NEW_IDS)[1],
    )


def test_small_batch_resolves_surrogate_keys_in_large_dimension(spark, warehouse):
    factories_df = spark.range(LARGE_DIMENSION_ROWS).selectExpr(
        "id AS factory_id", "concat('F', id) AS factory_name"
    )
    warehouse.dimensions[FACTORY].append(
        frame(spark, FACTORY.table, []).unionByName(
            factories_df, allowMissingColumns=True
        )
    )
    warehouse.staging.append(
        frame(spark, STAGING_TABLE, [staged(1, "f7"), staged(2, "new")])
    )
    process_import(warehouse, "2025-12-01")
    ids_by_name = dict(
        collect_denormalized_facts(warehouse, "factory_name", "factory_id").elements()
    )
    assert ids_by_name["F7"] == 7 and ids_by_name["NEW"] >= LARGE_DIMENSION_ROWS
    assert warehouse.dimensions[FACTORY].read().count() == LARGE_DIMENSION_ROWS + 1


def test_conform_rows_avoids_shuffles_and_python_udfs(spark, odd_dir, plan_of):
    plan = plan_of(conform_rows(Dataset(spark, odd_dir).read("report_rows")))
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize("name", ["preview_rows", "top_factories_by_country"])
def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, odd_dir))
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["supplier_concentration"](spark, odd_dir))
    assert (
        "struct<time_id:bigint,location_id:bigint,factory_id:bigint,total_workers:int>"
        in plan
    )
    assert "struct<location_id:bigint,country:string>" in plan
    assert "GreaterThan(total_workers,0)" in plan


def test_load_rewrites_only_its_date_partition(spark, warehouse):
    warehouse.facts.overwrite(
        frame(spark, FACT_TABLE, [(1, 1, 1, 1, 1), (2, None, 1, 1, 1)])
    )
    original_folders = warehouse.facts.data_folders()
    warehouse.staging.append(frame(spark, STAGING_TABLE, [staged(1)]))
    process_import(warehouse, "2025-12-01")
    assert warehouse.facts.data_folders()[:-1] == original_folders


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
