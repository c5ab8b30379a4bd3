from datetime import date, datetime
from functools import partial

import pytest

from grainhouse import TableStore
from grainhouse.errors import DataQualityError
from grainhouse.incremental import inventory, items, orders
from grainhouse.incremental.inventory import InventoryLoader
from grainhouse.incremental.merge import merge
from grainhouse.models.lineage import INVENTORY_FACT, ORDER_FACT
from grainhouse.models.loads import LOAD_LOG, STORED_FACT
from grainhouse.models.tables import fct_inventory_transaction_cost
from grainhouse.operators.sizing import fits_broadcast
from grainhouse.plans.build import warehouse_build
from grainhouse.sources.literals import literal_frame
from tests.builders import make_extract, make_warehouse
from tests.comparing import assert_same_rows, collect_rows, collect_values


def make_warehouse_with_extracts(spark, *days: int):
    return make_warehouse(
        spark, inventory_cost_txn=[{"extract_date": date(2024, 7, day)} for day in days]
    )


def load_new_extracts(warehouse, store, through=date.max):
    return InventoryLoader(warehouse, store).load(through)


def test_empty_load_does_not_shift_later_load_numbers(spark):
    cut_offs = [date(2024, 7, 1), date(2024, 7, 5)]
    fact = inventory.inventory_incremental_load(
        spark, make_warehouse_with_extracts(spark, 2, 9), cut_offs=cut_offs
    )
    assert collect_values(fact, "load_no") == [2, 3]


def test_load_ingests_only_new_extracts_including_late_arrivals(spark, store):
    assert (
        load_new_extracts(
            make_warehouse_with_extracts(spark, 2, 2, 9),
            store,
            through=date(2024, 7, 5),
        )
        == 1
    )
    (first_load_folder,) = store.folders(STORED_FACT)
    assert (
        load_new_extracts(make_warehouse_with_extracts(spark, 1, 2, 2, 9), store) == 2
    )
    assert (
        load_new_extracts(make_warehouse_with_extracts(spark, 1, 2, 2, 9), store)
        is None
    )
    assert first_load_folder in store.folders(STORED_FACT)
    assert collect_values(store.read(STORED_FACT), "load_no") == [1, 1, 2, 2]
    assert [
        (load_no, extract_date.day, row_count)
        for load_no, extract_date, row_count in collect_rows(store.read(LOAD_LOG))
    ] == [
        (1, 2, 2),
        (2, 1, 1),
        (2, 9, 1),
    ]


@pytest.mark.parametrize("table", [LOAD_LOG, STORED_FACT])
def test_retry_after_failed_publish_does_not_duplicate_rows(
    spark, store, monkeypatch, table
):
    def publish_or_fail(self, draft, **options):
        if draft.table == table:
            raise ConnectionError
        original_publish(self, draft, **options)

    original_publish = TableStore.publish
    load_new_extracts(make_warehouse_with_extracts(spark, 1), store)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableStore, "publish", publish_or_fail)
        load_new_extracts(make_warehouse_with_extracts(spark, 1, 2), store)
    load_new_extracts(make_warehouse_with_extracts(spark, 1, 2, 3), store)
    assert collect_values(store.read(STORED_FACT), "load_no") == [1, 2, 2]


def test_load_raises_when_loaded_extract_has_changed(spark, store):
    load_new_extracts(make_warehouse_with_extracts(spark, 1), store)
    with pytest.raises(DataQualityError, match="2024-07-01"):
        load_new_extracts(make_warehouse_with_extracts(spark, 1, 1), store)


def test_reconciliation_allows_archived_extracts_but_raises_on_missing_rows(
    spark, store
):
    load_new_extracts(make_warehouse_with_extracts(spark, 1, 2), store)
    loader = InventoryLoader(make_warehouse_with_extracts(spark, 2), store)
    loader.reconcile()
    store.put_part(STORED_FACT, "load-1", store.read(STORED_FACT).limit(1))
    with pytest.raises(DataQualityError, match="has 1 rows but its extracts have 2"):
        loader.reconcile()


def test_merge_upserts_small_batch_into_table_too_large_to_broadcast(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = TableStore(session, str(tmp_path))
    target_df = store.replace(
        "marts/t",
        session.range(20_000).selectExpr("nullif(id, 0) AS key", "5 AS version"),
    )
    updates_df = literal_frame(
        session, [(None, 6), (1, 4), (2, 7), (2, 8), (-1, 1)], "key bigint, version int"
    )
    assert fits_broadcast(updates_df) and not fits_broadcast(target_df)

    merge(store, "marts/t", updates_df, ["key"], ["version"])
    assert store.read("marts/t").count() == 20_001
    assert collect_rows(store.read("marts/t").filter("version <> 5")) == [
        (None, 6),
        (-1, 1),
        (2, 8),
    ]


@pytest.mark.parametrize(
    "build",
    [
        partial(warehouse_build, check=False),
        fct_inventory_transaction_cost,
        inventory.late_item_repair,
    ],
)
def test_incremental_load_preserves_rows_from_full_build(spark, store, build):
    build(spark, make_warehouse_with_extracts(spark, 1, 2, 3), store.root)
    initial_folders = store.folders(STORED_FACT)
    for days in ([4], [3, 4]):
        fact = inventory.inventory_incremental_load(
            spark, make_warehouse_with_extracts(spark, *days), store.root, cut_offs=[]
        )
        assert collect_values(fact, "load_no") == [0, 0, 0, 1]
    assert set(initial_folders) < set(store.folders(STORED_FACT))


def test_incremental_load_resumes_after_full_rebuild(spark, store):
    load_new_extracts(make_warehouse_with_extracts(spark, 1), store)
    fct_inventory_transaction_cost(
        spark, make_warehouse_with_extracts(spark, 1, 2), store.root
    )
    load_new_extracts(make_warehouse_with_extracts(spark, 1, 2, 3), store)
    assert collect_values(store.read(STORED_FACT), "load_no") == [None, None, 1]


def test_load_log_mismatch_raises_and_leaves_fact_table_unchanged(spark, store):
    store.replace(
        STORED_FACT, make_warehouse_with_extracts(spark, 1, 2)[INVENTORY_FACT]
    )
    with pytest.raises(DataQualityError, match="has 2 rows but .* accounts for 0"):
        load_new_extracts(make_warehouse_with_extracts(spark, 3), store)
    assert store.read(STORED_FACT).count() == 2


def test_old_extracts_are_recounted_only_in_audit_mode(spark, store):
    loaded_days = [1, 2, *range(4, 14)]
    load_new_extracts(make_warehouse_with_extracts(spark, *loaded_days), store)
    source_with_late_and_changed_extracts = make_warehouse_with_extracts(
        spark, *loaded_days, 3, 1
    )
    assert load_new_extracts(source_with_late_and_changed_extracts, store) == 2
    assert store.read(STORED_FACT).count() == 13
    with pytest.raises(DataQualityError, match="2024-07-01"):
        InventoryLoader(source_with_late_and_changed_extracts, store, audit=True).load()


def test_late_item_repair_after_build_does_not_rewrite_resolved_rows(spark, store):
    rows = [{}, {"item_code": "LATE"}]
    changes = [{"item_code": "LATE"}]
    source = make_warehouse(
        spark, inventory_cost_txn=rows, item_master=[{}], item_master_changes=changes
    )
    warehouse_build(spark, source, store.root, models=[INVENTORY_FACT], check=False)
    initial_folders = store.folders(STORED_FACT)
    inventory.late_item_repair(spark, source, store.root)
    assert collect_values(store.read(STORED_FACT), "is_item_unresolved") == [0, 0]
    (unchanged_folder,) = set(initial_folders) & set(store.folders(STORED_FACT))
    assert collect_values(spark.read.parquet(unchanged_folder), "source_item_code") == [
        "BOLT"
    ]


def test_late_item_repair_matches_full_rebuild_and_is_idempotent(spark, store):
    rows = [{"item_code": code} for code in ("BOLT", "LATE ", "LATE", "NEVER", None)]
    source = make_warehouse(
        spark,
        inventory_cost_txn=rows,
        item_master=[{}],
        item_master_changes=[{"item_code": "LATE"}],
    )
    report = collect_rows(inventory.late_item_repair(spark, source, store.root))
    rebuilt = make_warehouse(
        spark, inventory_cost_txn=rows, item_master=[{}, {"item_code": "LATE"}]
    )
    assert collect_rows(store.read(STORED_FACT)) == collect_rows(
        rebuilt[INVENTORY_FACT]
    )
    assert collect_values(
        store.read(items.ITEM_DIMENSION), "item_key"
    ) == collect_values(rebuilt["dim_item"], "item_key")

    folders = store.folders(STORED_FACT), store.folders(items.ITEM_DIMENSION)
    assert collect_rows(inventory.late_item_repair(spark, source, store.root)) == report
    assert (store.folders(STORED_FACT), store.folders(items.ITEM_DIMENSION)) == folders


def test_late_item_repair_preserves_incremental_load_numbers(spark, store):
    def make_source(*days: int):
        rows = [
            {"item_code": code, "extract_date": date(2024, 7, day)}
            for day in days
            for code in ("BOLT", "LATE")
        ]
        changes = [{"item_code": "LATE"}]
        return make_warehouse(
            spark,
            inventory_cost_txn=rows,
            item_master=[{}],
            item_master_changes=changes,
        )

    load_new_extracts(make_source(1), store)
    inventory.late_item_repair(spark, make_source(1), store.root)
    assert load_new_extracts(make_source(1, 2), store) == 2
    assert collect_rows(store.read(STORED_FACT), "load_no", "is_item_unresolved") == [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 1),
    ]


def test_order_merge_moves_redated_orders_without_rewriting_other_partitions(
    spark, store
):
    def merge_orders(*rows):
        orders.merge_work_orders(
            store, make_warehouse(spark, work_orders=list(rows))[ORDER_FACT]
        )

    old_order = {"order_no": "OLD", "order_timestamp": datetime(2024, 1, 5)}
    open_order = {
        "order_timestamp": datetime(2024, 5, 31),
        "completion_timestamp": None,
    }
    merge_orders(old_order, open_order, {"order_no": "  "})
    (january_partition,) = [
        folder
        for folder in store.folders(orders.CURRENT_ORDERS)
        if folder.endswith("202401")
    ]
    merge_orders({})
    merge_orders(open_order)
    assert collect_rows(store.read(orders.CURRENT_ORDERS), "order_no", "is_open") == [
        ("OLD", 0),
        ("WO1", 0),
    ]
    assert sorted(store.parts(orders.CURRENT_ORDERS)) == ["202401", "202406"]
    assert january_partition in store.folders(orders.CURRENT_ORDERS)
    assert collect_values(store.read(orders.QUARANTINE), "order_no") == [None]


@pytest.mark.parametrize("split_at", [[], [date(2024, 8, 1), date(2024, 7, 1)]])
def test_order_upsert_is_independent_of_batch_boundaries(spark, split_at):
    completion_times = [
        None,
        datetime(2024, 6, 30, 23, 59),
        datetime(2024, 7, 1),
        datetime(2024, 8, 1),
    ]
    rows = [
        {"order_no": f"WO{n}", "completion_timestamp": ts}
        for n in range(4)
        for ts in completion_times[: n + 1]
    ]
    current_df = orders.work_order_upsert(
        spark, make_warehouse(spark, work_orders=rows), split_at=split_at
    )
    assert collect_rows(current_df, "order_no", "completed_at") == [
        (f"WO{n}", ts) for n, ts in enumerate(completion_times)
    ]


def test_item_upsert_preserves_keys_and_unknown_member_and_ignores_stale_changes(
    spark, store
):
    latest_change = {
        "change_id": 2,
        "changed_at": datetime(2024, 12, 1),
        "standard_cost": None,
    }
    changes = [
        latest_change,
        {"change_id": 3, "item_code": " "},
        {"change_id": 4, "item_code": "UNKNOWN"},
    ]
    warehouse = make_warehouse(spark, item_master=[{}], item_master_changes=changes)
    current_df = items.dim_item_upsert(spark, warehouse, store.root)
    items.merge_item_changes(
        store, make_extract(spark, "item_master_changes", [{}, latest_change])
    )

    stored_df = store.read(items.ITEM_DIMENSION)
    assert_same_rows(stored_df.filter("item_key >= 0"), current_df)
    assert collect_rows(stored_df, "item_code", "standard_cost") == [
        ("BOLT", None),
        ("UNKNOWN", 0.0),
        ("UNKNOWN", 11.0),
    ]
    assert set(collect_values(warehouse["dim_item"], "item_key")) < set(
        collect_values(stored_df, "item_key")
    )
    assert collect_values(store.read(items.QUARANTINE_TABLE), "change_id") == [3]


def test_late_arriving_change_updates_adjacent_scd2_versions(spark, store):
    def make_cost_states(*changes, master=None):
        rows = [
            {"change_id": m, "changed_at": datetime(2024, m, 1), "standard_cost": cost}
            for m, cost in changes
        ]
        return items.build_cost_states(
            make_extract(spark, "item_master_changes", rows), master
        )

    def read_history():
        rows = collect_rows(
            store.read(items.COST_HISTORY),
            "item_code",
            "valid_from",
            "valid_to",
            "standard_cost",
        )
        return [
            (item, start and start.month, end and end.month, cost)
            for item, start, end, cost in rows
        ]

    master = make_extract(spark, "item_master", [{}, {"item_code": "NUT"}])
    items.merge_cost_states(
        store, make_cost_states((2, 12.0), (8, 12.0), master=master)
    )
    assert read_history() == [
        ("BOLT", None, 2, 10.0),
        ("BOLT", 2, None, 12.0),
        ("NUT", None, None, 10.0),
    ]
    for _ in range(2):
        items.merge_cost_states(store, make_cost_states((5, 15.0)))
        assert read_history() == [
            ("BOLT", None, 2, 10.0),
            ("BOLT", 2, 5, 12.0),
            ("BOLT", 5, 8, 15.0),
            ("BOLT", 8, None, 12.0),
            ("NUT", None, None, 10.0),
        ]


def test_second_batch_upserts_master_items_without_overwriting_applied_changes(
    spark, store
):
    def upsert_batch(master, changes):
        source = make_warehouse(spark, item_master=master, item_master_changes=changes)
        return collect_rows(
            items.dim_item_upsert(spark, source, store.root, split_at=[]),
            "item_code",
            "standard_cost",
        )

    null_key_change = {"change_id": 7, "item_code": None}
    assert upsert_batch(
        [{}, {"item_code": "NUT"}], [{}, null_key_change, null_key_change]
    ) == [("BOLT", 11.0), ("NUT", 10.0)]
    updated_master = [
        {"standard_cost": 99.0},
        {"item_code": "NUT", "standard_cost": 1.0},
        {"item_code": "PIN"},
    ]
    for _ in range(2):
        assert upsert_batch(updated_master, [{"change_id": 8, "item_code": " "}]) == [
            ("BOLT", 11.0),
            ("NUT", 1.0),
            ("PIN", 10.0),
        ]
        assert collect_values(store.read(items.QUARANTINE_TABLE), "change_id") == [
            7,
            7,
            8,
        ]


def test_quarantined_orders_persist_across_batches_without_duplicates(spark, store):
    null_key_orders = [
        {"order_no": None, "customer_code": code} for code in ("C1", "C2")
    ]
    for batch in (null_key_orders[:1], [{}], null_key_orders[1:], null_key_orders):
        orders.work_order_upsert(
            spark, make_warehouse(spark, work_orders=batch), store.root, split_at=[]
        )
        assert "C1" in collect_values(store.read(orders.QUARANTINE), "customer_code")
    assert collect_values(store.read(orders.QUARANTINE), "customer_code") == [
        "C1",
        "C2",
    ]


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (items.dim_item_upsert, [items.ITEM_DIMENSION]),
        (items.dim_item_cost_history, [items.COST_HISTORY, items.COST_STATES]),
    ],
)
def test_single_item_change_rewrites_one_bucket_and_rerun_is_noop(
    spark, store, job, tables
):
    def run_and_count_new_folders(*changes) -> list[int]:
        master = [{"item_code": f"ITEM{number}"} for number in range(200)]
        job(
            spark,
            make_warehouse(
                spark, item_master=master, item_master_changes=list(changes)
            ),
            store.root,
            split_at=[],
        )
        counts = [len(set(store.folders(table)) - seen_folders) for table in tables]
        seen_folders.update(*map(store.folders, tables))
        return counts

    seen_folders = set()
    assert run_and_count_new_folders() == [16] * len(tables)
    assert run_and_count_new_folders({"item_code": "ITEM7"}) == [1] * len(tables)
    assert run_and_count_new_folders({"item_code": "ITEM7"}) == [0] * len(tables)
    assert collect_values(
        store.read(tables[0]).filter("standard_cost = 11"), "item_code"
    ) == ["ITEM7"]
