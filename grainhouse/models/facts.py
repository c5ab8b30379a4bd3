"""The four fact tables.

Each fact has exactly one row per row of its staging model. Lookup joins never drop or duplicate
rows, suspect rows are flagged, and measures that cannot be calculated are null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainhouse.functions import date_key, flag, resolve_key, rounded, surrogate_key
from grainhouse.models.codes import GENERAL_LEAVE, MANUFACTURING, SERVICE_MODULES
from grainhouse.operators.joins import lookup_join
from grainhouse.settings import Settings

INVENTORY_GRAIN = (
    "company_key",
    "item_key",
    "warehouse_key",
    "cost_component_key",
    "txn_timestamp",
    "line_seq",
)
OPERATION_GRAIN = ("company_key", "production_order", "operation_seq")
ACTUALS = ("actual_hours", "actual_amount", "booking_count")

_PLAN_COLUMNS = (
    "labour_variance_key",
    "company_key",
    "ordered_date_key",
    "production_order",
    "operation_seq",
    "work_centre_code",
    "operation_status",
    "planned_hours",
    "planned_amount",
)


def with_dimension_key(
    df: DataFrame, dim_df: DataFrame, key_col: str, natural_key: list[str]
) -> DataFrame:
    """Look up a dimension's surrogate key by natural key. It is null where no known member matches."""
    lookup_df = (
        dim_df.filter(f"{key_col} >= 0")
        .groupBy(*natural_key)
        .agg(F.min(key_col).alias(key_col))
    )
    return lookup_join(df, lookup_df, natural_key)


def _module_key(settings: Settings) -> Column:
    is_known = f"service_module_key IN {tuple(SERVICE_MODULES)}"
    return F.expr(
        f"if({is_known}, service_module_key, {settings.unknown_key}) AS service_module_key"
    )


def recomputed_amount() -> Column:
    """Return quantity times unit cost, rounded to two decimal places."""
    return rounded("quantity * unit_cost", 2)


def inventory_cost(
    transactions: DataFrame,
    dim_item: DataFrame,
    dim_warehouse: DataFrame,
    dim_cost_component: DataFrame,
    settings: Settings,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row per cost component of a stock movement, passing through any ``carried`` staging columns.

    The grain includes the full timestamp because otherwise identical receipts can occur on the same
    day. The amount is taken from the source: quantity times unit cost would propagate corrupt
    quantities, so it is included only for comparison.
    """
    df = with_dimension_key(
        transactions, dim_cost_component, "cost_component_key", ["cost_component_code"]
    )
    df = with_dimension_key(
        df, dim_warehouse, "warehouse_key", ["company_key", "warehouse_code"]
    )
    df = with_dimension_key(df, dim_item, "item_key", ["item_code"])
    return df.select(
        "company_key",
        resolve_key("item_key", settings).alias("item_key"),
        resolve_key("warehouse_key", settings).alias("warehouse_key"),
        resolve_key("cost_component_key", settings).alias("cost_component_key"),
        "txn_timestamp",
        "line_seq",
        date_key("txn_timestamp", settings).alias("txn_date_key"),
        F.expr("item_code AS source_item_code"),
        F.expr("warehouse_code AS source_warehouse_code"),
        F.expr("cost_component_code AS source_cost_component_code"),
        "quantity",
        "unit_cost",
        F.expr("total_amount AS transaction_amount"),
        recomputed_amount().alias("amount_if_recomputed"),
        "is_quantity_reliable",
        "is_wip",
        "is_deleted",
        flag("item_key IS NULL").alias("is_item_unresolved"),
        flag("warehouse_key IS NULL").alias("is_warehouse_unresolved"),
        *carried,
    )


def labour_hours(entries: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per time booking across all source systems, with durations in hours.

    The surrogate key is duplicated when an employee books the same order twice with the same
    timestamp, which for date-only source systems means on the same day.
    """
    key = surrogate_key(
        "company_key", "employee_code", "booked_at", "order_no", "service_module_key"
    )
    return entries.select(
        key.alias("labour_hours_key"),
        "company_key",
        _module_key(settings),
        date_key("booked_at", settings).alias("booked_date_key"),
        "employee_code",
        "order_no",
        "operation_seq",
        "work_centre_code",
        "booked_at",
        "work_hours",
        "hourly_rate",
        "labour_cost",
        F.expr(f"if(service_module_key = {GENERAL_LEAVE}, 0, 1) AS is_productive"),
        "source_system",
        "source_hours_unit",
        "work_hours_as_sourced",
        flag("source_hours_unit = 'SEC'").alias("was_unit_converted"),
        "has_time_of_day",
        "is_deleted",
    )


def work_order_lead_time(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per work order. Averages should use ``lead_time_days_clean``.

    Open orders are kept for backlog reporting, and orders with a negative lead time for auditing.
    """
    return orders.select(
        surrogate_key("company_key", "order_no").alias("work_order_key"),
        "company_key",
        _module_key(settings),
        date_key("ordered_at", settings).alias("ordered_date_key"),
        date_key("completed_at", settings).alias("completed_date_key"),
        "order_no",
        "customer_code",
        "order_status",
        "ordered_at",
        "completed_at",
        "estimated_value",
        "lead_time_days",
        F.expr(
            "if(is_lead_time_plausible = 1, lead_time_days, NULL) AS lead_time_days_clean"
        ),
        "is_closed",
        "is_lead_time_plausible",
        "is_deleted",
        flag("completed_at IS NULL").alias("is_open"),
    )


def labour_variance(
    operations: DataFrame, bookings: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per planned operation, comparing the plan with actual bookings from the labour fact."""
    planned_df = planned_operations(operations, settings)
    return with_variances(
        lookup_join(planned_df, aggregate_operation_actuals(bookings), OPERATION_GRAIN)
    )


def planned_operations(operations: DataFrame, settings: Settings) -> DataFrame:
    """Return the keys and plan columns of the labour variance fact."""
    keys = {
        "labour_variance_key": surrogate_key(*OPERATION_GRAIN),
        "ordered_date_key": date_key("ordered_at", settings),
    }
    return operations.withColumns(keys).select(*_PLAN_COLUMNS)


def aggregate_operation_actuals(bookings: DataFrame) -> DataFrame:
    """Aggregate non-deleted manufacturing bookings per operation.

    Aggregating per order instead would attribute the order's full total to each of its operations.
    """
    return (
        bookings.filter(f"service_module_key = {MANUFACTURING} AND is_deleted = 0")
        .withColumnRenamed("order_no", "production_order")
        .groupBy(*OPERATION_GRAIN)
        .agg(
            F.expr("sum(work_hours) AS actual_hours"),
            F.expr("sum(labour_cost) AS actual_amount"),
            F.expr("count(*) AS booking_count"),
        )
    )


def build_unbooked_variances(planned_df: DataFrame) -> DataFrame:
    """Build variance rows for planned operations that have no bookings yet."""
    return with_variances(
        planned_df.selectExpr(
            "*", "0D AS actual_hours", "0D AS actual_amount", "0L AS booking_count"
        )
    )


def with_variances(operations: DataFrame, *carried: str) -> DataFrame:
    """Compute variances from the plan columns and ``ACTUALS``, which are null or 0 for unbooked operations.

    Variance percentages are null for operations without bookings. These have not been worked on,
    and reporting them as 100% under plan would bias every average downwards.
    """

    def variance_pct(actual_col: str, planned_col: str) -> Column:
        return rounded(
            f"if(booking_count > 0, try_divide({actual_col} - {planned_col}, {planned_col}) * 100, NULL)",
            4,
        )

    filled_df = operations.selectExpr(
        *_PLAN_COLUMNS,
        *[f"coalesce({name}, 0) AS {name}" for name in ACTUALS],
        *carried,
    )
    return filled_df.withColumns(
        {
            "has_actual_booking": flag("booking_count > 0"),
            "hours_variance": rounded("actual_hours - planned_hours", 4),
            "amount_variance": rounded("actual_amount - planned_amount", 2),
            "hours_variance_pct": variance_pct("actual_hours", "planned_hours"),
            "amount_variance_pct": variance_pct("actual_amount", "planned_amount"),
            "is_variance_reliable": flag("booking_count > 0 AND planned_hours > 0"),
        }
    )
