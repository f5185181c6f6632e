"""Tests for atomic table store commits, input validation and scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockflow.operators.ranking import make_max_per_key_reducer
from stockflow.plans.tables.compaction import compact_files
from stockflow.sources.schemas import (
    GOODS,
    LONG,
    STOCK_PROBES,
    TIME,
    Table,
    by_month,
    schema,
)
from stockflow.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    materialize_and_release,
)
from stockflow.sources.store import TableStore, append, replace, replace_partitions
from stockflow.sources.tables import SchemaError, get_batch_name, read_table
from tests.support.failures import get_file_mtimes, stopped_at_commit
from tests.support.tables import parse_ts, collect_sorted, write_tables

MONTHLY_TABLE = Table("monthly", schema(id=LONG, ts=TIME), by_month("ts"))
UNPARTITIONED_TABLE = Table("flat", MONTHLY_TABLE.schema)


@pytest.fixture
def rows(spark):
    def create_df(**days_by_id):
        values = [
            (int(name[1:]), day and parse_ts(day)) for name, day in days_by_id.items()
        ]
        return spark.createDataFrame(values, MONTHLY_TABLE.schema)

    return create_df


def ids(df):
    return [value for (value,) in collect_sorted(df, "id")]


def test_write_modes(spark, output, rows):
    store = TableStore(spark, output)
    assert ids(store.read(MONTHLY_TABLE)) == []
    store.commit(
        "create",
        append(MONTHLY_TABLE, rows(n1="01-31", n2="02-01", n3="03-01", n4=None)),
    )
    january_mtimes = get_file_mtimes(f"{output}/monthly/month=2024-01-01")

    store.commit(
        "swap",
        replace_partitions(MONTHLY_TABLE, rows(n5="02-29"), emptied=["2024-03-01"]),
    )
    assert ids(store.read(MONTHLY_TABLE)) == [1, 4, 5]
    assert ids(store.read(MONTHLY_TABLE, ["2024-02-01"])) == [5]
    assert get_file_mtimes(f"{output}/monthly/month=2024-01-01") == january_mtimes
    assert len(store.retired_folders(MONTHLY_TABLE)) == 2

    store.commit(
        "from itself", replace(MONTHLY_TABLE, store.read(MONTHLY_TABLE).where("id = 5"))
    )
    reopened_store = TableStore(spark, output)
    assert ids(reopened_store.read(MONTHLY_TABLE)) == [5]
    assert ids(reopened_store.written_by(MONTHLY_TABLE, "create")) == [1, 2, 3, 4]


def test_appended_changes_are_merged_on_read_and_on_compaction(spark, output, rows):
    table = Table(
        "changing",
        UNPARTITIONED_TABLE.schema,
        fold=make_max_per_key_reducer("id", "ts"),
    )
    store = TableStore(spark, output)
    for day in (1, 2, 3):
        store.commit(str(day), append(table, rows(n1="01-01", n2=f"01-0{day}")))
    latest_rows = [(1, parse_ts("01-01")), (2, parse_ts("01-03"))]
    assert (
        collect_sorted(store.read(table)) == latest_rows
        and store.scan(table).count() == 6
    )
    compact_files(store, table)
    assert collect_sorted(store.scan(table)) == latest_rows
    assert store.batches_until_rewrite(table) == 0


def test_month_filter_prunes_partitions(spark, output, rows, capsys):
    store = TableStore(spark, output)
    store.commit("create", append(MONTHLY_TABLE, rows(n1="01-31", n2="02-01", n3=None)))
    february_df = store.scan(MONTHLY_TABLE).where("month = '2024-02-01'")
    february_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*month#\d+ = 2024-02-01", capsys.readouterr().out
    )
    assert ids(february_df) == [2]


def test_remove_retired_only_deletes_folders_from_current_run(spark, output, rows):
    TableStore(spark, output).commit(
        "earlier run", append(MONTHLY_TABLE, rows(n1="01-01"))
    )
    store = TableStore(spark, output)
    store.commit("first", replace(MONTHLY_TABLE, rows(n2="01-02", n3="02-01")))
    store.commit("second", replace_partitions(MONTHLY_TABLE, rows(n4="01-03")))
    store.remove_retired(MONTHLY_TABLE)
    assert ids(spark.read.parquet(f"{output}/monthly")) == [1, 3, 4]
    assert ids(store.read(MONTHLY_TABLE)) == [3, 4]


def test_reopened_store_lists_batches_in_commit_order(spark, output):
    store = TableStore(spark, output)
    batch_names = [str(number) for number in range(100)]
    for name in batch_names:
        store.commit(name)
    assert TableStore(spark, output).batches() == batch_names


def test_commit_is_atomic_and_idempotent(spark, output, rows):
    writes = [
        append(MONTHLY_TABLE, rows(n1="01-01")),
        append(UNPARTITIONED_TABLE, rows(n2="01-01")),
    ]
    with stopped_at_commit(1):
        TableStore(spark, output).commit("both", *writes)
    store = TableStore(spark, output)
    assert not store.has_batch("both")
    assert ids(store.read(MONTHLY_TABLE)) == ids(store.read(UNPARTITIONED_TABLE)) == []

    store.commit("both", *writes)
    store.commit("both", *writes)
    assert (ids(store.read(MONTHLY_TABLE)), ids(store.read(UNPARTITIONED_TABLE))) == (
        [1],
        [2],
    )


def test_failed_write_rolls_back_entire_batch(spark, output, rows):
    failing_df = rows(n1="01-01").selectExpr(
        "CAST(raise_error('broken') AS BIGINT) AS id", "ts"
    )
    with pytest.raises(Exception, match="broken"):
        TableStore(spark, output).commit(
            "x",
            append(UNPARTITIONED_TABLE, rows(n2=None)),
            append(MONTHLY_TABLE, failing_df),
        )
    assert ids(TableStore(spark, output).read(UNPARTITIONED_TABLE)) == []


def test_rejects_concurrent_writer(spark, output, rows):
    first_writer = TableStore(spark, output)
    second_writer = TableStore(spark, output)
    first_writer.commit("a", append(UNPARTITIONED_TABLE, rows(n1=None)))
    with pytest.raises(FileExistsError):
        second_writer.commit("b", append(UNPARTITIONED_TABLE, rows(n2=None)))
    assert ids(TableStore(spark, output).read(UNPARTITIONED_TABLE)) == [1]


def test_read_table_conforms_input_to_declared_schema(spark, tmp_path):
    columns = {
        "note": ["x"],
        "ts": [parse_ts("01-01")],
        "goods_id": pa.array([2], pa.int32()),
    }
    pq.write_table(
        pa.table(columns | {"probe_id": [1]}), tmp_path / "stock_probes.parquet"
    )
    probes_df = read_table(spark, str(tmp_path), STOCK_PROBES)
    assert probes_df.schema == STOCK_PROBES.schema
    assert collect_sorted(probes_df) == [(1, 2, parse_ts("01-01"))]


@pytest.mark.parametrize("probe_id", [{}, {"probe_id": ["one"]}])
def test_read_table_raises_on_missing_or_mistyped_column(spark, tmp_path, probe_id):
    columns = {"ts": [parse_ts("01-01")], "goods_id": [2]} | probe_id
    pq.write_table(pa.table(columns), tmp_path / "stock_probes.parquet")
    with pytest.raises(SchemaError, match="probe_id"):
        read_table(spark, str(tmp_path), STOCK_PROBES)


def test_read_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="goods"):
        read_table(spark, str(tmp_path), GOODS)


def test_batch_name_is_derived_from_input_files(spark, warehouse):
    input_dir = warehouse(stock_probes=[(1, 1, "01-01")])
    batch_name = get_batch_name(spark, "job", input_dir, STOCK_PROBES)
    assert get_batch_name(spark, "job", f"{input_dir}/", STOCK_PROBES) == batch_name
    write_tables(input_dir, stock_probes=[(2, 1, "01-01")])
    assert get_batch_name(spark, "job", input_dir, STOCK_PROBES) != batch_name


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert materialize(outer_df).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


def test_materialize_and_release_keeps_only_last_iteration(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    df = spark.range(3)
    for _ in range(3):
        df = materialize_and_release(df, df.selectExpr("id + 1 AS id"))
    assert (
        ids(df) == [3, 4, 5] and len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
