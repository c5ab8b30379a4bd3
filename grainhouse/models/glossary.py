"""Table and column descriptions. Column descriptions are shared across models unless overridden."""

from grainhouse.models.lineage import (
    INVENTORY_FACT,
    LABOUR_FACT,
    ORDER_FACT,
    VARIANCE_FACT,
)
from grainhouse.sources.schemas import LABELS

TABLE_DESCRIPTIONS = {
    "stg_companies": "One company of the master, with its text trimmed.",
    "stg_items": "One catalogue item of the master, with its text trimmed.",
    "stg_warehouses": "One warehouse of a company, with its text trimmed.",
    "stg_cost_components": "One kind of cost of the master, with its text trimmed.",
    "stg_work_centres": "One work centre of a manufacturing company, with its weekly capacity and rate.",
    "stg_inventory_cost_txn": "One cost component of a stock movement, with clean codes and in reporting time.",
    "stg_time_entries_modern": "One booking of the newer time system, in hours and reporting time.",
    "stg_time_entries_legacy": "One booking of the older time systems, in the shape of the newer one.",
    "stg_work_orders": "One customer order as it was sent, in reporting time and with its lead time.",
    "stg_production_operations": "One released or complete production step that has planned hours.",
    "int_time_entries_unioned": "One booking of any time system, in the common shape and with its cost.",
    "dim_company": "One company that facts can point at, or the unknown member.",
    "dim_service_module": "One kind of activity that time is booked on, or the unknown member.",
    "dim_item": "One catalogue item under its surrogate key, or the unknown member.",
    "dim_warehouse": "One warehouse under a surrogate key of company and code, or the unknown member.",
    "dim_cost_component": "One kind of cost under its surrogate key, or the unknown member.",
    "dim_date": "One day of the calendar, with its fiscal period.",
    INVENTORY_FACT: "One cost component of a stock movement, with dimension keys and reliability flags.",
    LABOUR_FACT: "One labour booking, always in hours, with dimension keys and what its source recorded.",
    ORDER_FACT: "One work order, open or closed, with dimension keys and its lead time if that is possible.",
    VARIANCE_FACT: "One planned production step, set against the hours and cost booked on it.",
    LABELS: "One entry of the hand-kept log of faulty inventory rows, which no model may read.",
}

_COLUMN_DESCRIPTIONS = {
    # Companies
    "company_key": "Number of the company, as the source systems give it.",
    "company_name": "Name of the company.",
    "company_short_code": "Abbreviation of the company's name.",
    "source_system": "Time system that the booking came from: MODERN_ERP or LEGACY.",
    "stores_utc": "1 if the company's system stores UTC, so that its times are converted.",
    "local_timezone": "Zone the company is based in. Descriptive; never used to convert.",
    "is_manufacturing": "1 if the company manufactures.",
    # Items, warehouses, cost components and work centres
    "item_key": "Surrogate key of the item; negative for the unknown member.",
    "item_code": "Group-wide code of the item, without padding.",
    "item_description": "Catalogue text of the item.",
    "item_family": "Product family of the item.",
    "unit_of_measure": "Unit that the item's quantities are counted in.",
    "standard_cost": "Expected cost of one unit.",
    "warehouse_key": "Surrogate key of a company's warehouse; negative for the unknown member.",
    "warehouse_code": "Code of the warehouse, unique only within its company.",
    "warehouse_description": "Name of the warehouse.",
    "is_wip": "1 for work in progress.",
    "cost_component_key": "Surrogate key of the kind of cost; negative for the unknown member.",
    "cost_component_code": "Code of the kind of cost. Leading zeros count.",
    "cost_component_name": "Name of the kind of cost.",
    "work_centre_code": "Code of the work centre within its company; manufacturing only.",
    "work_centre_description": "Name of the work centre.",
    "capacity_hours_per_week": "Hours that the work centre can work in a week.",
    "labour_rate": "Standard cost of an hour at the work centre.",
    # Service modules
    "service_module_key": "Kind of activity. Compare hours and lead times only within one.",
    "service_module_code": "Name of the kind of activity.",
    "description": "What the kind of activity covers.",
    # Calendar
    "date_key": "The day as YYYYMMDD.",
    "calendar_date": "The day.",
    "calendar_year": "Calendar year of the day.",
    "calendar_quarter": "Calendar quarter, 1 to 4.",
    "calendar_month": "Calendar month, 1 to 12.",
    "day_of_month": "Day within the month, from 1.",
    "fiscal_year": "Year from July to June, named for the year it ends in.",
    "fiscal_period": "Month of the fiscal year; 1 is July.",
    "is_working_day": "1 from Monday to Friday. Holidays are not known.",
    # Inventory
    "txn_timestamp": "When the stock moved, in reporting time; null if undated. Part of the grain.",
    "txn_date_key": "Day of the movement as YYYYMMDD; null if undated.",
    "line_seq": "Line of the source document. It does not number a day's rows.",
    "source_item_code": "Item code on the transaction, even if no master has it.",
    "source_warehouse_code": "Warehouse code on the transaction, even if no master has it.",
    "source_cost_component_code": "Cost component code on the transaction, even if no master has it.",
    "quantity": "Units moved, negative for returns. See is_quantity_reliable.",
    "unit_cost": "Cost of one unit for this cost component.",
    "total_amount": "Amount as the source recorded it.",
    "transaction_amount": "Amount as the source recorded it. This is the one to sum.",
    "amount_if_recomputed": "Quantity times unit cost. For comparison only: corrupt quantities inflate it.",
    "is_quantity_reliable": "0 if the quantity is too large to be true.",
    "is_deleted": "1 if deleted in the source. Reports take the rows where it is 0.",
    "is_item_unresolved": "1 if the item master lacks the code.",
    "is_warehouse_unresolved": "1 if the warehouse master lacks the code for this company.",
    "extract_date": "Day of the nightly extract that brought the row.",
    # Labour
    "labour_hours_key": "Hash of company, employee, time, order and module. Repeats can share it.",
    "employee_code": "Code of the employee within the company.",
    "booked_at": "When the time was booked, in reporting time; midnight for legacy systems.",
    "booked_date_key": "Day of the booking as YYYYMMDD; null if undated.",
    "order_no": "Number of the work order, or of the production order for manufacturing bookings.",
    "operation_seq": "Step within the production order.",
    "work_hours": "Time booked, always in hours.",
    "work_hours_as_sourced": "Time booked in the source's own unit. Never sum it.",
    "source_hours_unit": "Unit the source booked in, or the assumption made if it names none.",
    "was_unit_converted": "1 if the booking came in seconds.",
    "hourly_rate": "Cost of one hour.",
    "labour_cost": "Hours times rate, to the cent.",
    "is_productive": "0 for leave, else 1.",
    "has_time_of_day": "0 if the source records only the date, which rules out shift analysis.",
    # Work orders
    "work_order_key": "Surrogate key of company and order number.",
    "customer_code": "Group-wide code of the customer.",
    "order_status": "Status in the source: 5 and 10 are open; 20, 25 and 30 are done.",
    "ordered_at": "When the order was raised, in reporting time; null if undated.",
    "ordered_date_key": "Day the order was raised as YYYYMMDD; null if undated.",
    "completed_at": "When the order was completed, in reporting time; null while it is open.",
    "completed_date_key": "Day of completion as YYYYMMDD; null while the order is open.",
    "estimated_value": "Expected value of the order.",
    "lead_time_days": "Calendar days from order to completion, even if negative.",
    "lead_time_days_clean": "Lead time where it is possible, else null. This is the one to average.",
    "is_closed": "1 if both the order and the completion time are known.",
    "is_lead_time_plausible": "1 if the lead time is known and not negative.",
    "is_open": "1 if the order has no completion time.",
    # Production
    "labour_variance_key": "Surrogate key of company, production order and step.",
    "production_order": "Number of the production order within the company.",
    "operation_status": "7 if released, 8 if complete.",
    "planned_hours": "Hours planned for the step.",
    "planned_rate": "Planned cost of one hour.",
    "planned_amount": "Planned cost as the source has it, which may include set-up charges.",
    "actual_hours": "Hours booked on the step; 0 if none.",
    "actual_amount": "Labour cost booked on the step; 0 if none.",
    "booking_count": "Number of live bookings on the step.",
    "has_actual_booking": "1 if anything was booked on the step.",
    "hours_variance": "Actual minus planned hours.",
    "amount_variance": "Actual minus planned cost.",
    "hours_variance_pct": "Hours variance in percent of the plan; null, not -100, if unbooked.",
    "amount_variance_pct": "Cost variance in percent of the plan; null if unbooked or unplanned.",
    "is_variance_reliable": "1 if the step has both a plan and bookings.",
}

_SOURCE_SYSTEM_DESCRIPTION = "Business system that the company runs."
_OVERRIDES = {
    ("stg_companies", "source_system"): _SOURCE_SYSTEM_DESCRIPTION,
    ("dim_company", "source_system"): _SOURCE_SYSTEM_DESCRIPTION,
    (
        "stg_production_operations",
        "ordered_at",
    ): "When the order was raised, as stored; null if undated.",
    (INVENTORY_FACT, "load_no"): "Incremental load that brought the row.",
    (LABELS, "company_code"): _COLUMN_DESCRIPTIONS["company_key"],
    (LABELS, "defect_type"): "Kind of fault that the row was confirmed to have.",
    (
        "dim_item",
        "last_change_id",
    ): "Saved version that the attributes come from; null for the master's.",
    ("dim_item", "last_changed_at"): "When that version was saved.",
}


def describe_column(model: str, column: str) -> str:
    """Return a column's description, preferring a model-specific override."""
    description = _OVERRIDES.get((model, column)) or _COLUMN_DESCRIPTIONS.get(column)
    if description is None:
        raise KeyError(f"{model}.{column} has no description; add one to {__name__}.")
    return description
