"""Test the storage guarantees of tables, the warehouse and the shared directory."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from saldo import Warehouse, session
from saldo.ingest.loader import load_file
from saldo.schema import BALANCES, POSTINGS, SNAPSHOTS, TURNOVER
from saldo.streaming import batches, detail
from tests import small_bank
from tests.helpers import assert_same_rows, make_df, jan, posting, write_table


def inject_failure(df):
    return df.filter("assert_true(account_rk <> 3, 'broken') IS NULL")


def test_failed_write_leaves_mart_unchanged(warehouse):
    mart = warehouse.mart(TURNOVER)
    turnover_df = make_df(warehouse.spark, TURNOVER, small_bank.EXPECTED_TURNOVER)
    assert mart.replace(turnover_df)["rows"] == len(small_bank.EXPECTED_TURNOVER)
    with pytest.raises(Exception, match="broken"):
        mart.replace(inject_failure(mart.read([jan(3)])), [jan(3)])
    assert_same_rows(mart.read(), small_bank.EXPECTED_TURNOVER)


def test_table_version_is_visible_only_after_commit(warehouse):
    small_bank.write_tables(warehouse.root)
    table = warehouse.table(SNAPSHOTS)
    original_df = table.read()
    with pytest.raises(Exception, match="broken"):
        table.replace(inject_failure(original_df))
    staged_version = table.stage(original_df.filter("account_rk = 1"))
    assert table.read().count() == 6
    staged_version.commit()
    assert (table.read().count(), original_df.count()) == (1, 6)


@pytest.mark.parametrize(
    ("name", "spec"),
    [("DS.FT_BALANCE_F", SNAPSHOTS), ("dm_account_turnover_f", TURNOVER)],
)
def test_truncated_table_preserves_schema(warehouse, name, spec):
    small_bank.write_tables(warehouse.root)
    warehouse.mart(TURNOVER).replace(
        make_df(warehouse.spark, TURNOVER, small_bank.EXPECTED_TURNOVER)
    )
    warehouse.clear(name)
    truncated_df = Warehouse(warehouse.spark, warehouse.root).read(spec)
    assert (truncated_df.count(), truncated_df.dtypes) == (
        0,
        list(spec.columns.items()),
    )


def test_scratch_warehouse_does_not_modify_base_warehouse(warehouse):
    small_bank.write_tables(warehouse.root)
    paths_before = sorted(Path(warehouse.root).rglob("*"))
    scratch = Warehouse.scratch(warehouse.spark, warehouse.root)
    scratch.clear(SNAPSHOTS.name)
    assert scratch.root.startswith(session.shared_folder(warehouse.spark))
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before


def test_streamed_postings_are_appended_to_table_and_removed_on_truncate_or_reload(
    warehouse, tmp_path
):
    small_bank.write_tables(warehouse.root)
    write_table(
        tmp_path, POSTINGS, [new_posting := posting(9, 1, 3, 5), posting(9, 1, 6, 5)]
    )
    stream_df = batches.read_stream(
        warehouse.spark, POSTINGS, f"{tmp_path}/{POSTINGS.name}.parquet"
    )
    detail.ingest_postings(warehouse, stream_df).awaitTermination()
    postings_df = Warehouse.scratch(warehouse.spark, warehouse.root).postings
    assert_same_rows(postings_df, [*small_bank.TABLES[POSTINGS], new_posting])
    assert any("oper_date=2018-01-09" in path for path in postings_df.inputFiles())

    warehouse.clear(POSTINGS.name)
    assert warehouse.postings.count() == 0
    warehouse.table(POSTINGS).append(
        make_df(warehouse.spark, POSTINGS, [new_posting]), "later"
    )
    (tmp_path / "extract.csv").write_text("oper_date\n5.1.2018\n")
    load_file(warehouse, str(tmp_path / "extract.csv"), POSTINGS)
    assert_same_rows(warehouse.postings.select("oper_date"), [(jan(5),)])


def test_append_is_idempotent_across_compaction(warehouse, monkeypatch):
    monkeypatch.setattr("saldo.sources.tables.COMPACT_AFTER", 2)
    small_bank.write_tables(warehouse.root)
    table = warehouse.table(POSTINGS)
    postings_by_batch = {
        batch_id: posting(3, 1, 3, n) for n, batch_id in enumerate("abc")
    }
    for batch_id in "abbc":
        table.append(
            make_df(warehouse.spark, POSTINGS, [postings_by_batch[batch_id]]), batch_id
        )
    assert_same_rows(
        table.read(), [*small_bank.TABLES[POSTINGS], *postings_by_batch.values()]
    )
    assert sum("-appended-" in path for path in table.read().inputFiles()) == 1
    assert_same_rows(table.appended(), postings_by_batch.values())


def test_upserts_are_merged_on_read_until_partition_is_compacted_or_overwritten(
    warehouse, monkeypatch
):
    def upsert_and_read(*rows, delete_condition="false"):
        balances = [(jan(day), key, Decimal(value), None) for day, key, value in rows]
        mart.upsert(
            make_df(warehouse.spark, BALANCES, balances).selectExpr(
                "*", f"{delete_condition} AS removed"
            )
        )
        return mart.read().selectExpr("day(on_date)", "account_rk", "balance_out")

    monkeypatch.setattr("saldo.sources.tables.COMPACT_AFTER", 3)
    mart = warehouse.mart(BALANCES)
    for _ in range(2):
        assert_same_rows(
            upsert_and_read((1, 1, 10), (1, 2, 20), (2, 1, 30)),
            [(1, 1, 10), (1, 2, 20), (2, 1, 30)],
        )
    assert_same_rows(
        upsert_and_read((1, 1, 11), (1, 2, 20), delete_condition="account_rk = 2"),
        [(1, 1, 11), (2, 1, 30)],
    )
    assert_same_rows(upsert_and_read((1, 3, 5)), [(1, 1, 11), (1, 3, 5), (2, 1, 30)])
    assert warehouse.spark.read.parquet(mart.partitions()["2018-01-01"]).count() == 2
    mart.replace(make_df(warehouse.spark, BALANCES, []), [jan(2)])
    assert mart.filled([jan(1), jan(2)]) == {jan(1)}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        session.shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(make_cluster_session({}))
