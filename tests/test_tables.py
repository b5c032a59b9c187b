from contextvars import Context
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskmill.runtime import materialize, scratch_folder, scratch_scope
from deskmill.sources.keyed_table import KeyedTable
from deskmill.sources.table import WriteStep, VersionedTable
from tests.builders import make_df, collect_sorted_rows

EDGE_CASE_TENANT_IDS = [
    "",
    " ",
    "00417",
    "zéquo.ops",
    "a/b",
    "50%25",
    "x=y",
    "[*]{a,b}?",
    "null",
    "1.0",
]


def make_numbers_df(spark, **values_by_tenant):
    rows = [{"tenant_id": tenant, "n": n} for tenant, n in values_by_tenant.items()]
    return make_df(spark, "tenant_id string, n int", rows)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), ["tenant_id"])


def test_edge_case_partition_values_round_trip_and_can_be_overwritten(spark, table):
    table.replace(
        make_numbers_df(spark, kept=0, **dict.fromkeys(EDGE_CASE_TENANT_IDS, 1))
    )
    table.write(
        make_numbers_df(spark, **dict.fromkeys(EDGE_CASE_TENANT_IDS, 2)),
        replacing=EDGE_CASE_TENANT_IDS,
    )
    assert collect_sorted_rows(table.read()) == sorted(
        [("kept", 0), *[(tenant_id, 2) for tenant_id in EDGE_CASE_TENANT_IDS]]
    )


def test_partition_overwrite_replaces_or_clears_only_target_partitions(spark, table):
    initial_version = table.replace(make_numbers_df(spark, a=1, b=2, c=3))
    untouched_folders = [folder for folder in table.folders if folder.endswith("=c")]
    table.write(make_numbers_df(spark, a=4), replacing=["a", "b"])
    assert collect_sorted_rows(table.read()) == [("a", 4), ("c", 3)]
    assert set(untouched_folders) < set(table.folders)
    assert collect_sorted_rows(table.read(initial_version)) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_numbers_df(spark, a=1, b=2))
    failing_expr = F.when(F.col("n") == 2, F.raise_error("made to fail")).otherwise(0)
    with pytest.raises(Exception, match="made to fail"):
        table.replace(table.read().withColumn("n", failing_expr))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_append_is_idempotent_per_write_step(spark, table):
    version = table.append(make_numbers_df(spark, a=1), WriteStep("job", 0))
    table.append(make_numbers_df(spark, a=2), WriteStep("other job", 0))
    assert table.append(make_numbers_df(spark, a=9), WriteStep("job", 0)) == version
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(table.written(version)) == [("a", 1)]


def test_concurrent_writers_cannot_commit_same_version(spark, table):
    table.replace(make_numbers_df(spark, a=1))
    with pytest.raises(FileExistsError):
        table.write(make_numbers_df(spark, a=2), replacing=["a"], base=0)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_added_columns_read_as_null_in_existing_rows(spark, table):
    version = table.replace(make_numbers_df(spark, a=1))
    table.add_columns({"why": "double"})
    assert collect_sorted_rows(table.written(version)) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 1, None)]


def test_append_rejects_column_type_change(spark, table):
    table.replace(make_numbers_df(spark, a=1))
    with pytest.raises(ValueError, match="stores n:int"):
        table.append(make_numbers_df(spark, b=2).withColumn("n", F.lit("text")))


def test_upsert_results_are_consistent_across_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        VersionedTable(spark, str(tmp_path), key=["tenant_id"]), fold_after=2
    )
    expected = {}
    for updates in ({"a": 1, "b": 1}, {"a": 2}, {"c": 3}, {"a": 0}):
        keyed_table.upsert(make_numbers_df(spark, **updates))
        expected |= updates
        assert dict(collect_sorted_rows(keyed_table.read())) == expected
        assert len(keyed_table.table.folders) <= 2


def test_compaction_skips_large_old_writes_and_preserves_write_steps(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(10, 50_000))
    (large_folder,) = table.folders
    for n in range(3):
        table.append(spark.range(n, n + 1), WriteStep("stream", n))
    table.fold(lambda df: df, after=3)
    assert len(table.folders) == 2 and table.folders[0] == large_folder
    assert table.read().distinct().count() == table.read().count() == 49_993
    assert collect_sorted_rows(
        table.written(table.version_of(WriteStep("stream", 2)))
    ) == [(2,)]


def test_scratch_files_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(1, numPartitions=1)).inputFiles()[0].split(":")[1]
        )
        assert pq.read_table(scratch_file).num_rows == 1
    assert not scratch_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Context().run(scratch_folder, cluster_session, "rows")
