"""Edge-case extracts that still conform to their schemas. The malformed codes are synthetic test data.

Most tables are skewed towards one hot key and contain many exact duplicates. Master tables repeat codes with
different padding, real codes collide with the unknown member's code, and any optional column can be null.
"""

import random
from datetime import date, datetime, timedelta

_START = datetime(2024, 8, 20)
_ITEMS = ["HOT"] * 8 + [
    "FLAT",
    "A",
    "B",
    "C",
    "a",
    "A\t",
    "Ä",
    "UNKNOWN",
    "LATE",
    "NOWHERE",
    "",
]
_WAREHOUSES = ["MAIN", "MAIN", "WIP", "VAN", "UNKNOWN", ""]
_COMPONENTS = ["010", "010", "10", "020", "099"]
_COMPANIES = [1, 1, 1, 2, 2, 3, 9]
_EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23),
    datetime(1970, 1, 1),
    datetime(1970, 1, 2, 22, 59, 59),
    datetime(2024, 8, 31, 22, 30),
    datetime(2024, 10, 27, 0, 30),
    datetime(2024, 10, 27, 1, 30),
    datetime(2024, 12, 31, 23, 0, 0, 1),
]


def generate_edge_case_extracts(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def pick_padded(codes: list[str]) -> str:
        return pick(["", "", " "]) + pick(codes) + pick(["", "  ", "  "])

    def pick_timestamp() -> datetime:
        return (
            pick(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.04
            else _START + timedelta(hours=rng.randrange(150 * 24))
        )

    def make_code(prefix: str) -> str:
        return pick_padded([f"{prefix}{pick([0, rng.randrange(40)])}"])

    def add_nulls_and_duplicates(
        rows: list[dict],
        first_row_copies: int = 0,
        non_null_columns: tuple[str, ...] = (),
    ) -> list[dict]:
        rows_with_nulls = [
            {
                k: v if k in non_null_columns or rng.random() > 0.03 else None
                for k, v in row.items()
            }
            for row in rows
        ]
        result = (
            rows_with_nulls
            + rng.choices(rows_with_nulls, k=len(rows_with_nulls) // 20)
            + [rows[0]] * first_row_copies
        )
        rng.shuffle(result)
        return result

    def make_transaction() -> dict:
        item_code = (
            pick_padded(_ITEMS) if rng.random() < 0.9 else f"RARE{rng.randrange(25)}"
        )
        cost = (
            5.0
            if "FLAT" in item_code
            else round(rng.lognormvariate(3, 0.1) * rng.paretovariate(6), pick([1, 4]))
        )
        cost *= pick([1] * 60 + [0, 2, 7, -1])
        quantity = pick(
            [1.0, 2.0, 2.0, 0.5, 0.0, -3.0, 1.005, 12.0] * 12 + [1e6, 1000000.5, 7.5e8]
        )
        timestamp = pick_timestamp()
        return {
            "company_code": pick(_COMPANIES),
            "item_code": item_code,
            "warehouse_code": pick_padded(_WAREHOUSES),
            "cost_component_code": pick_padded(_COMPONENTS),
            "txn_timestamp": timestamp,
            "line_seq": pick([1, 1, 1, 2]),
            "quantity": quantity,
            "unit_cost": cost,
            "total_amount": round(min(quantity, 20) * cost, 2),
            "is_wip": pick([0, 0, 1]),
            "is_deleted": pick([0] * 15 + [1]),
            "extract_date": max(timestamp, _START).date()
            + timedelta(days=pick([0, 1, 1, 1, 40])),
        }

    def make_item(code: str) -> dict:
        return {
            "item_code": code,
            "description": pick_padded(['Part, "big" | small', "", "Other"]),
            "item_family": pick_padded(["F1", "F2", "UNKNOWN", ""]),
            "standard_cost": pick([0.0, 20.0, 20.0, 21.5, None]),
        }

    def make_item_change(change_id: int) -> dict:
        item = make_item(
            pick_padded([code for code in _ITEMS if code not in ("NOWHERE", "C")])
        )
        return item | {
            "change_id": change_id,
            "changed_at": _START + timedelta(hours=6 * rng.randrange(600)),
        }

    def make_modern_booking() -> dict:
        module = pick([1, 2, 3, 3, 3, 4, 0, 9])
        unit = pick_padded(["HR", "HR", "SEC", "sec", "MIN", ""])
        hours = pick([0.25, 1.5, 3.0, 7.75, 24.0, 30.0, 0.0, -1.0])
        return {
            "company_code": pick(_COMPANIES),
            "employee_code": make_code("E"),
            "booking_timestamp": pick_timestamp(),
            "service_module_key": module,
            "order_no": make_code("PO" if module == 3 else "WO"),
            "operation_seq": pick([10, 10, 20, 30]),
            "work_centre_code": pick_padded(["CELL1", "CELL2", "CELL3", ""]),
            "work_hours": (
                hours * 3600 + pick([0, 7]) if "SEC" in unit.upper() else hours
            ),
            "hours_unit": unit,
            "hourly_rate": pick([40.02, 55.5, 61.1]),
            "is_deleted": pick([0] * 9 + [1]),
        }

    def make_legacy_booking() -> dict:
        return {
            "co": pick(_COMPANIES),
            "emp_id": make_code("E"),
            "work_date": pick_timestamp().date(),
            "job_ref": make_code("WO"),
            "hours_worked": pick([0.5, 8.0, 40.0, 0.0, -2.0]),
            "rate": pick([33.33, 45.01]),
            "job_type": pick_padded(["SERVICE", "workshop", "LEAVE", "TRAINING", ""]),
        }

    def make_work_order() -> dict:
        ordered_at = pick_timestamp()
        return {
            "company_code": pick(_COMPANIES),
            "order_no": make_code("WO"),
            "order_timestamp": ordered_at,
            "completion_timestamp": pick(
                [
                    datetime(1970, 1, 1),
                    max(ordered_at, _START) + timedelta(hours=rng.randrange(-60, 700)),
                ]
            ),
            "order_status": pick([5, 10, 20, 30]),
            "service_module_key": pick([1, 2, 3, 7]),
            "customer_code": make_code("K"),
            "estimated_value": pick([0.0, 0.1, 0.2, 1234.565, 99999.99]),
            "is_deleted": pick([0] * 9 + [1]),
        }

    def make_operation() -> dict:
        return {
            "company_code": pick(_COMPANIES),
            "production_order": make_code("PO"),
            "operation_seq": pick([10, 10, 20]),
            "work_centre_code": pick_padded(["CELL1", "CELL2"]),
            "operation_status": pick([3, 7, 7, 8, 8, 9]),
            "planned_hours": pick([0.0, -1.0, 3.0, 8.0, 12.5, 16.0]),
            "planned_amount": pick([0.0, 100.0, 333.335]),
            "order_timestamp": pick_timestamp(),
        }

    def make_label(row: dict, defect_type: str) -> dict:
        values = {
            name: row[name]
            for name in (
                "company_code",
                "warehouse_code",
                "cost_component_code",
                "line_seq",
            )
        }
        cost = row["unit_cost"] and row["unit_cost"] + pick([0, 1e-6])
        code = row["item_code"] and row["item_code"] + " "
        return values | {
            "item_code": code,
            "quantity": row["quantity"],
            "unit_cost": cost,
            "defect_type": defect_type,
        }

    duplicate_overrides = {
        "company_code": 1,
        "item_code": "HOT",
        "txn_timestamp": datetime(2024, 11, 5, 8),
        "is_deleted": 0,
    }
    transactions = add_nulls_and_duplicates(
        [make_transaction() | duplicate_overrides]
        + [make_transaction() for _ in range(1500)],
        200,
        ("extract_date",),
    )
    transactions.append(
        {
            "txn_timestamp": datetime(2031, 1, 1),
            "is_deleted": 1,
            "extract_date": date(2024, 9, 1),
        }
    )
    labels = [
        make_label(row, "CORRUPT_QUANTITY")
        for row in transactions
        if (row.get("quantity") or 0) > 1e6
    ]
    labels += [
        make_label(row, "CONTEXTUAL_PRICE")
        for row in transactions
        if (row.get("unit_cost") or 0) > 90
    ]
    labels += [
        make_label(row, pick(["EPOCH_DATE", "CONTEXTUAL_PRICE"]))
        for row in transactions[:12]
    ]
    master_codes = [
        "HOT",
        "HOT  ",
        " HOT",
        "FLAT ",
        "A",
        "A ",
        "B",
        "C",
        "Ä",
        "UNKNOWN",
        "  ",
        "",
        "RARE1",
    ]
    changes = [make_item_change(change_id) for change_id in range(900)]
    return {
        "company_master": [
            {"company_code": 1, "company_name": " Øst Works "},
            {
                "company_code": 2,
                "company_name": "  ",
                "stores_utc": 0,
                "is_manufacturing": None,
            },
            {"company_code": 3, "company_name": None, "is_manufacturing": 0},
            {"company_code": 4, "stores_utc": 0},
        ],
        "item_master": [make_item(code) for code in master_codes],
        "item_master_changes": changes
        + changes[:20]
        + [make_item_change(900) | {"item_code": None}],
        "warehouse_master": add_nulls_and_duplicates(
            [
                {
                    "company_code": pick([1, 2, 9]),
                    "warehouse_code": pick_padded(_WAREHOUSES),
                }
                for _ in range(14)
            ]
        ),
        "cost_component_master": [
            {"cost_component_code": code} for code in ("010", "010  ", "020", " ", None)
        ],
        "work_centre_master": add_nulls_and_duplicates(
            [
                {
                    "company_code": pick([1, 2]),
                    "work_centre_code": pick_padded(["CELL1", "CELL2"]),
                }
                | {
                    "capacity_hours_per_week": pick([0.0, 40.0, None]),
                    "labour_rate": pick([50.0, 60.0, None]),
                }
                for _ in range(7)
            ]
        ),
        "inventory_cost_txn": transactions,
        "time_entries_modern": add_nulls_and_duplicates(
            [make_modern_booking() for _ in range(700)], 200
        ),
        "time_entries_legacy": add_nulls_and_duplicates(
            [make_legacy_booking() for _ in range(300)], 80
        ),
        "work_orders": add_nulls_and_duplicates(
            [make_work_order() for _ in range(300)], 120
        ),
        "production_operations": add_nulls_and_duplicates(
            [make_operation() for _ in range(300)], 120
        ),
        "defect_labels": labels
        + [{"item_code": "NOWHERE AT ALL", "defect_type": "SOURCE_DUPLICATE"}],
    }
