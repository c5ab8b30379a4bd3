"""Declared schemas for all extracts. Nothing downstream relies on schema inference."""

INVENTORY = "inventory_cost_txn"
LABELS = "defect_labels"
ITEM_CHANGES = "item_master_changes"

SCHEMAS = {
    "company_master": """
        company_code bigint, company_name string, short_code string, source_system string,
        stores_utc int, local_timezone string, is_manufacturing int""",
    "item_master": """
        item_code string, description string, item_family string, unit_of_measure string,
        standard_cost double""",
    "warehouse_master": "company_code bigint, warehouse_code string, description string, is_wip int",
    "cost_component_master": "cost_component_code string, description string",
    "work_centre_master": """
        company_code bigint, work_centre_code string, description string,
        capacity_hours_per_week double, labour_rate double""",
    INVENTORY: """
        company_code bigint, item_code string, warehouse_code string, cost_component_code string,
        txn_timestamp timestamp_ntz, line_seq int, quantity double, unit_cost double,
        total_amount double, is_wip int, is_deleted int, extract_date date""",
    "time_entries_modern": """
        company_code bigint, employee_code string, booking_timestamp timestamp_ntz,
        service_module_key int, order_no string, operation_seq int, work_centre_code string,
        work_hours double, hours_unit string, hourly_rate double, is_deleted int""",
    "time_entries_legacy": """
        co bigint, emp_id string, work_date date, job_ref string, hours_worked double,
        rate double, job_type string""",
    "work_orders": """
        company_code bigint, order_no string, order_timestamp timestamp_ntz,
        completion_timestamp timestamp_ntz, order_status int, service_module_key int,
        customer_code string, estimated_value double, is_deleted int""",
    "production_operations": """
        company_code bigint, production_order string, operation_seq int, work_centre_code string,
        operation_status int, planned_hours double, planned_rate double, planned_amount double,
        order_timestamp timestamp_ntz""",
    ITEM_CHANGES: """
        change_id bigint, item_code string, description string, item_family string,
        unit_of_measure string, standard_cost double, changed_at timestamp_ntz""",
    LABELS: """
        company_code bigint, item_code string, warehouse_code string, cost_component_code string,
        line_seq int, quantity double, unit_cost double, defect_type string""",
}

INVENTORY_CODES = ("item_code", "warehouse_code", "cost_component_code")

# The extracts that the star schema is built from.
SOURCE_TABLES = tuple(name for name in SCHEMAS if name not in (ITEM_CHANGES, LABELS))


def landing_layer(extract_name: str) -> str:
    """Return an extract's target layer. Labels are kept out of the raw layer that models are built from."""
    return "ml" if extract_name == LABELS else "raw"
