import pytest
from pyspark.errors import ArithmeticException

from musterbook.model import FACT_TABLE, ID, INT, SCHEMAS, build_schema
from musterbook.plans.export import COLUMNS, export_labor_metrics
from musterbook.plans.setup import create_star_schema
from musterbook.sources.dataset import Dataset
from musterbook.sources.folder import Folder
from musterbook.sources.table import KeyedTable, PatchedTable, Table
from tests.support import to_multiset, contents, stopping_before_commit_to

SCHEMA = build_schema(key=ID, value=INT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


def test_table_starts_empty_and_reads_are_snapshot_isolated(spark, tmp_path, rows):
    table = Table(spark, tmp_path / "with space", SCHEMA)
    assert (
        not table.exists() and table.read().schema == SCHEMA and table.read().isEmpty()
    )
    assert (
        table.append(rows((1, 1))),
        table.append(rows()),
        table.append(rows((2, 2))),
    ) == (1, 0, 1)
    snapshot_df = table.read()
    table.overwrite(
        snapshot_df.selectExpr("value * 10 AS value", "key", "'extra' AS ignored")
    )
    assert to_multiset(Table(spark, table.path, SCHEMA).read()) == to_multiset(
        [(1, 10), (2, 20)]
    )
    assert to_multiset(snapshot_df) == to_multiset([(1, 1), (2, 2)])
    assert len(table.unused_folders()) == 3 and not set(table.unused_folders()) & set(
        table.data_folders()
    )


def test_interrupted_or_invalid_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, tmp_path / "t", SCHEMA)
    table.append(rows((1, 1)))
    with stopping_before_commit_to("t"):
        table.overwrite(rows((2, 2)))
    with pytest.raises(ValueError, match="value"):
        table.append(rows((3, 3)).drop("value"))
    with pytest.raises(ArithmeticException):
        table.append(spark.sql("SELECT 4L AS key, 2147483648L AS value"))
    assert to_multiset(table.read()) == to_multiset([(1, 1)])


def test_replayed_batch_is_appended_once(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA)
    for batch in [("a", 0), ("a", 0), ("a", 1), ("b", 0), ("a", 1)]:
        table.append(rows((1, batch[1])), batch)
    assert to_multiset(table.read()) == to_multiset([(1, 0), (1, 1), (1, 0)])


def test_id_high_water_mark_persists_until_table_is_dropped(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA, ids=["key"])
    table.append(rows((7, 1), (None, 1)))
    table.overwrite(rows((3, 1)))
    table.truncate()
    assert table.exists() and table.read().isEmpty() and table.highest("key") == 7
    table.drop()
    assert not table.exists() and table.highest("key") == 0


def test_partition_overwrite_supersedes_external_data_without_modifying_source_files(
    spark, tmp_path, rows
):
    rows((1, 1), (2, 2), (-3, 3), (None, 4)).write.parquet(str(tmp_path / "old"))
    source_files = sorted((tmp_path / "old").iterdir())
    table = Table(spark, tmp_path / "new", SCHEMA, ids=["key"], partition_by="key")
    table.adopt(str(tmp_path / "old"))
    assert table.highest("key") == 2
    table.overwrite_partitions(rows((2, 20), (-3, 30)))
    assert to_multiset(table.read()) == to_multiset(
        [(1, 1), (2, 20), (-3, 30), (None, 4)]
    )
    table.overwrite_partitions(rows((2, 21), (2, 22), (None, 40), (2**40, 5)))
    expected = to_multiset([(1, 1), (2, 21), (2, 22), (-3, 30), (None, 40), (2**40, 5)])
    assert to_multiset(table.read()) == expected
    assert to_multiset(table.read(partitions=[1, -3, 9])) == to_multiset(
        [(1, 1), (-3, 30)]
    )
    assert table.read(partitions=[]).isEmpty()
    table.compact()
    assert to_multiset(table.read()) == expected and not any(
        "/old/" in file for file in table.read().inputFiles()
    )
    assert sorted((tmp_path / "old").iterdir()) == source_files


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], max_folders=2)
    expected = {}
    for updates in [{1: 9, None: 9}, {1: None, 2: 2}, {None: 3}, {2: 1}]:
        table.upsert(rows(*updates.items()))
        expected |= updates
        assert to_multiset(table.read()) == to_multiset(expected.items())
        assert len(table.data_folders()) <= 2


def test_auto_compaction_limits_folder_count_and_skips_large_folders(spark, tmp_path):
    table = Table(spark, tmp_path, build_schema(id=ID), max_folders=4)
    table.append(spark.range(100, 1000, numPartitions=1))
    [large_folder] = table.data_folders()
    for batch_id in range(20):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), ("stream", batch_id)
        )
        assert len(table.data_folders()) <= 4 and large_folder in table.data_folders()
    assert sorted(row.id for row in table.read().collect()) == [
        *range(20),
        *range(100, 1000),
    ]


def test_patches_are_merged_on_read_and_compacted_later(spark, tmp_path, rows):
    table = PatchedTable(
        spark, tmp_path / "t", SCHEMA, ids=["key"], partition_by="value"
    )
    table.overwrite(rows((1, 1), (2, 2)))
    original_folders = table.data_folders()
    table.patch(rows((2, 2), (3, 2)))
    table.patch(rows((3, 2), (9, 5)))
    expected = to_multiset([(1, 1), (2, 2), (3, 2), (9, 5)])
    assert (to_multiset(table.read()), table.highest("key"), table.data_folders()) == (
        expected,
        9,
        original_folders,
    )
    assert to_multiset(table.read(partitions=[5])) == to_multiset([(9, 5)])
    with stopping_before_commit_to("t_changes"):
        table.fold()
    assert to_multiset(table.read()) == expected
    table.fold()
    assert (
        to_multiset(table.read()),
        table.highest("key"),
        table.changes.max_rows(),
    ) == (expected, 9, 0)
    assert set(original_folders) & set(table.data_folders()) == {original_folders[0]}


def test_table_with_non_nullable_columns_can_be_compacted(spark, tmp_path):
    counts_df = spark.range(3).groupBy("id").count()
    table = KeyedTable(spark, tmp_path, counts_df.schema, ["id"], max_folders=1)
    table.upsert(counts_df)
    table.upsert(counts_df)
    assert len(table.data_folders()) == 1 and to_multiset(table.read()) == to_multiset(
        counts_df
    )


def test_second_writer_cannot_overwrite_committed_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "other")
    assert folder.read_text("1.json") == "é"


def test_setup_keeps_existing_tables_unless_reset(spark, tmp_path, odd_dir):
    dataset = Dataset(spark, odd_dir)
    with stopping_before_commit_to(FACT_TABLE):
        create_star_schema(spark, tmp_path, rows_from=dataset)
    warehouse = create_star_schema(spark, tmp_path, rows_from=dataset)
    for name, table in create_star_schema(spark, tmp_path).tables.items():
        assert table.read().schema == SCHEMAS[name]
        assert to_multiset(table.read()) == to_multiset(dataset.read(name))
    create_star_schema(spark, tmp_path, reset=True)
    assert all(table.exists() for table in warehouse.tables.values())
    assert not any(contents(warehouse).values())


def test_export_overwrites_previous_output(spark, tmp_path, odd_dir):
    dataset = Dataset(spark, odd_dir)
    export_labor_metrics(dataset.facts(), dataset.members(), tmp_path)
    filtered_facts_df = dataset.facts().filter("total_workers = 100")
    export_labor_metrics(filtered_facts_df, dataset.members(), tmp_path)
    export_df = spark.read.parquet(str(tmp_path))
    assert export_df.columns == list(COLUMNS) and to_multiset(
        export_df.select("fact_id")
    ) == to_multiset(filtered_facts_df.select("fact_id"))
