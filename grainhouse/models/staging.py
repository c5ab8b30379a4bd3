"""Staging models, one per extract. All source-specific cleaning happens in this layer.

Staging trims padding, normalises time zones and units, and replaces sentinel dates with null. Suspect
rows are flagged rather than dropped; only the ``ROW_FILTERS`` predicates remove rows.

Each model's columns are defined once as SQL expressions, shared by the DataFrames and the catalog views.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainhouse.functions.dates import null_if_epoch_sql, reporting_time_sql
from grainhouse.functions.keys import trimmed_sql
from grainhouse.functions.numbers import flag_sql, rounded_sql
from grainhouse.models import codes
from grainhouse.operators.grouping import min_row_per_key
from grainhouse.operators.joins import lookup_join, union_all
from grainhouse.settings import Settings

SECONDS_PER_HOUR = 3600

# Predicates that raw rows must satisfy to be staged. Extracts not listed here are unfiltered.
ROW_FILTERS = {
    "time_entries_modern": "work_hours > 0",
    "time_entries_legacy": "hours_worked > 0",
    "production_operations": f"operation_status IN {codes.STATUSES_IN_SCOPE} AND planned_hours > 0",
}


def _trimmed_columns(*columns: str, **aliases: str) -> list[str]:
    """Return SQL expressions that trim string columns. Rename a column with ``new_name="source_name"``."""
    sources = {**{name: name for name in columns}, **aliases}
    return [f"{trimmed_sql(source)} AS {name}" for name, source in sources.items()]


_COMPANY_COLUMNS = (
    "company_code AS company_key",
    *_trimmed_columns(
        "company_name", company_short_code="short_code", source_system="source_system"
    ),
    "stores_utc",
    *_trimmed_columns("local_timezone"),
    "is_manufacturing",
)
_ITEM_COLUMNS = (
    *_trimmed_columns("item_code", item_description="description"),
    *_trimmed_columns("item_family", "unit_of_measure"),
    "standard_cost",
)
_WAREHOUSE_COLUMNS = (
    "company_code AS company_key",
    *_trimmed_columns("warehouse_code", warehouse_description="description"),
    "is_wip",
)
_COST_COMPONENT_COLUMNS = _trimmed_columns(
    "cost_component_code", cost_component_name="description"
)
_WORK_CENTRE_COLUMNS = (
    "company_code AS company_key",
    *_trimmed_columns("work_centre_code", work_centre_description="description"),
    "capacity_hours_per_week",
    "labour_rate",
)
_LEAD_TIME = "datediff(date(completed_at), date(ordered_at))"
_LEAD_TIME_COLUMNS = (
    f"{flag_sql('ordered_at IS NOT NULL AND completed_at IS NOT NULL')} AS is_closed",
    f"bigint({_LEAD_TIME}) AS lead_time_days",
    f"{flag_sql(f'{_LEAD_TIME} >= 0')} AS is_lead_time_plausible",
)


def with_company_utc_flag(raw: DataFrame, staged_companies: DataFrame) -> DataFrame:
    """Rename ``company_code`` to ``company_key`` and look up ``stores_utc`` (null for unmatched companies)."""
    utc_flags = staged_companies.select("company_key", "stores_utc")
    return lookup_join(
        raw.withColumnRenamed("company_code", "company_key"), utc_flags, ["company_key"]
    )


def companies(raw: DataFrame) -> DataFrame:
    """Stage the company master, including each company's source system."""
    return raw.selectExpr(*_COMPANY_COLUMNS)


def items(raw: DataFrame, *carried: str) -> DataFrame:
    """Stage item master rows or change records, passing ``carried`` columns through unchanged."""
    return raw.selectExpr(*_ITEM_COLUMNS, *carried)


def deduplicate_items(raw: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate items by trimmed item code, keeping the row with the smallest untrimmed code."""
    staged = items(raw.withColumn("stored_code", F.col("item_code")), "stored_code")
    items_with_code = staged.filter("item_code IS NOT NULL").select(
        "item_code", "stored_code", *attributes
    )
    return min_row_per_key(items_with_code, ["item_code"], ["stored_code"]).drop(
        "stored_code"
    )


def warehouses(raw: DataFrame) -> DataFrame:
    """Stage the warehouse master. Warehouse codes are unique only within a company."""
    return raw.selectExpr(*_WAREHOUSE_COLUMNS)


def cost_components(raw: DataFrame) -> DataFrame:
    """Stage the cost component master, which lists the cost types of stock movements."""
    return raw.selectExpr(*_COST_COMPONENT_COLUMNS)


def work_centres(raw: DataFrame) -> DataFrame:
    """Stage the work centre master for the manufacturing companies."""
    return raw.selectExpr(*_WORK_CENTRE_COLUMNS)


def inventory_transactions(
    raw: DataFrame, staged_companies: DataFrame, settings: Settings, *carried: str
) -> DataFrame:
    """Stage all inventory cost rows in the reporting time zone and flag implausible quantities.

    Any ``carried`` columns are passed through unchanged.
    """
    return with_company_utc_flag(raw, staged_companies).selectExpr(
        *_inventory_columns(settings), *carried
    )


def _inventory_columns(settings: Settings) -> list[str]:
    return [
        "company_key",
        *_trimmed_columns("item_code", "warehouse_code", "cost_component_code"),
        f"{reporting_time_sql('txn_timestamp', 'stores_utc', settings)} AS txn_timestamp",
        "line_seq",
        "quantity",
        "unit_cost",
        "total_amount",
        "is_wip",
        "is_deleted",
        f"if(quantity > {settings.max_quantity}, 0, 1) AS is_quantity_reliable",
        "extract_date",
    ]


def modern_time_entries(
    raw: DataFrame, staged_companies: DataFrame, settings: Settings
) -> DataFrame:
    """Stage modern ERP time entries, converting seconds to hours and preserving the source value."""
    filtered = raw.filter(ROW_FILTERS["time_entries_modern"])
    return with_company_utc_flag(filtered, staged_companies).selectExpr(
        *_modern_entry_columns(settings)
    )


def _modern_entry_columns(settings: Settings) -> list[str]:
    unit = f"upper({trimmed_sql('hours_unit')})"
    return [
        "company_key",
        *_trimmed_columns("employee_code"),
        f"{reporting_time_sql('booking_timestamp', 'stores_utc', settings)} AS booked_at",
        "service_module_key",
        *_trimmed_columns("order_no"),
        "operation_seq",
        *_trimmed_columns("work_centre_code"),
        f"CASE WHEN {unit} = 'SEC' THEN work_hours / {SECONDS_PER_HOUR} ELSE work_hours END AS work_hours",
        f"{unit} AS source_hours_unit",
        "work_hours AS work_hours_as_sourced",
        "hourly_rate",
        "is_deleted",
        f"'{codes.MODERN_SYSTEM}' AS source_system",
    ]


def legacy_time_entries(raw: DataFrame, settings: Settings) -> DataFrame:
    """Stage legacy time entries, conforming them to the modern schema.

    Missing columns are null. Legacy systems store local dates, record hours and export only non-deleted rows.
    """
    return raw.filter(ROW_FILTERS["time_entries_legacy"]).selectExpr(
        *_legacy_entry_columns(settings)
    )


def _legacy_entry_columns(settings: Settings) -> list[str]:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {key}" for name, key in codes.LEGACY_JOB_TYPES.items()
    )
    module_key_sql = (
        f"CASE upper(trim(job_type)) {when_clauses} ELSE {settings.unknown_key} END"
    )
    return [
        "co AS company_key",
        *_trimmed_columns(employee_code="emp_id"),
        "CAST(work_date AS TIMESTAMP_NTZ) AS booked_at",
        f"{module_key_sql} AS service_module_key",
        *_trimmed_columns(order_no="job_ref"),
        "CAST(NULL AS INT) AS operation_seq",
        "CAST(NULL AS STRING) AS work_centre_code",
        "hours_worked AS work_hours",
        f"'{codes.ASSUMED_HOURS_UNIT}' AS source_hours_unit",
        "hours_worked AS work_hours_as_sourced",
        "rate AS hourly_rate",
        "0 AS is_deleted",
        f"'{codes.LEGACY_SYSTEM}' AS source_system",
    ]


def unified_time_entries(modern: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union the time entries from all source systems and add labour cost.

    Onboarding a new system requires a staging model and an entry here, but no changes to the facts.
    Identical rows are separate bookings, so they are not deduplicated.
    """
    return union_all(
        [
            with_labour_cost(modern, has_time_of_day=True),
            with_labour_cost(legacy, has_time_of_day=False),
        ]
    )


def with_labour_cost(staged: DataFrame, *, has_time_of_day: bool) -> DataFrame:
    """Add ``has_time_of_day`` and ``labour_cost`` to one input of :func:`unified_time_entries`."""
    return staged.selectExpr("*", *_cost_columns(has_time_of_day))


def _cost_columns(has_time_of_day: bool) -> list[str]:
    cost = rounded_sql("work_hours * hourly_rate", 2)
    return [f"{int(has_time_of_day)} AS has_time_of_day", f"{cost} AS labour_cost"]


def work_orders(
    raw: DataFrame, staged_companies: DataFrame, settings: Settings
) -> DataFrame:
    """Stage work orders, adding the lead time in calendar days and a plausibility flag."""
    orders = with_company_utc_flag(raw, staged_companies).selectExpr(
        *_order_columns(settings)
    )
    return orders.selectExpr("*", *_LEAD_TIME_COLUMNS)


def _order_columns(settings: Settings) -> list[str]:
    return [
        "company_key",
        *_trimmed_columns("order_no"),
        f"{reporting_time_sql('order_timestamp', 'stores_utc', settings)} AS ordered_at",
        f"{reporting_time_sql('completion_timestamp', 'stores_utc', settings)} AS completed_at",
        "order_status",
        "service_module_key",
        *_trimmed_columns("customer_code"),
        "estimated_value",
        "is_deleted",
    ]


def production_operations(raw: DataFrame, settings: Settings) -> DataFrame:
    """Stage released and completed operations that have planned hours, without time zone conversion."""
    return raw.filter(ROW_FILTERS["production_operations"]).selectExpr(
        *_operation_columns(settings)
    )


def _operation_columns(settings: Settings) -> list[str]:
    return [
        "company_code AS company_key",
        *_trimmed_columns("production_order"),
        "operation_seq",
        *_trimmed_columns("work_centre_code"),
        "operation_status",
        "planned_hours",
        "planned_rate",
        "planned_amount",
        f"{null_if_epoch_sql('order_timestamp', settings)} AS ordered_at",
    ]


def view_queries(
    raw: Mapping[str, str], settings: Settings, *, few_companies: bool
) -> dict[str, str]:
    """Return a Spark SQL query for each staging and intermediate model, runnable without this package.

    Args:
        raw: Mapping from raw table name to a query that selects its declared columns.
        few_companies: Whether the company master is small enough to broadcast.
    """

    def build_select(columns: Sequence[str], subquery: str) -> str:
        return f"SELECT {', '.join(columns)} FROM ({subquery})"

    def join_utc_flag(subquery: str) -> str:
        return f"""
            SELECT {"/*+ BROADCAST(clocks) */" if few_companies else ""}
                   landed.*, landed.company_code AS company_key, clocks.stores_utc
            FROM ({subquery}) AS landed
            LEFT JOIN ({staged_companies}) AS clocks ON landed.company_code = clocks.company_key"""

    filtered = {
        name: f"SELECT * FROM ({raw[name]}) WHERE {condition}"
        for name, condition in ROW_FILTERS.items()
    }
    staged_companies = build_select(_COMPANY_COLUMNS, raw["company_master"])
    modern = build_select(
        _modern_entry_columns(settings), join_utc_flag(filtered["time_entries_modern"])
    )
    legacy = build_select(
        _legacy_entry_columns(settings), filtered["time_entries_legacy"]
    )
    orders = build_select(_order_columns(settings), join_utc_flag(raw["work_orders"]))
    with_cost = [
        build_select(["*", *_cost_columns(True)], modern),
        build_select(["*", *_cost_columns(False)], legacy),
    ]
    return {
        "stg_companies": staged_companies,
        "stg_items": build_select(_ITEM_COLUMNS, raw["item_master"]),
        "stg_warehouses": build_select(_WAREHOUSE_COLUMNS, raw["warehouse_master"]),
        "stg_cost_components": build_select(
            _COST_COMPONENT_COLUMNS, raw["cost_component_master"]
        ),
        "stg_work_centres": build_select(
            _WORK_CENTRE_COLUMNS, raw["work_centre_master"]
        ),
        "stg_inventory_cost_txn": build_select(
            _inventory_columns(settings), join_utc_flag(raw["inventory_cost_txn"])
        ),
        "stg_time_entries_modern": modern,
        "stg_time_entries_legacy": legacy,
        "stg_work_orders": build_select(["*", *_LEAD_TIME_COLUMNS], orders),
        "stg_production_operations": build_select(
            _operation_columns(settings), filtered["production_operations"]
        ),
        "int_time_entries_unioned": " UNION ALL ".join(with_cost),
    }
