"""Audits that reconcile rows and codes between the extracts and the fact tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import map_concurrently
from grainhouse.errors import report_quality_issue
from grainhouse.functions import trimmed
from grainhouse.models import codes
from grainhouse.models.building import ensure_built
from grainhouse.models.lineage import (
    FACTS,
    INVENTORY_FACT,
    LABOUR_FACT,
    ORDER_FACT,
    VARIANCE_FACT,
)
from grainhouse.models.staging import ROW_FILTERS
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.joins import union_all
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.store import TableStore


@dataclass(frozen=True)
class _ReconciliationSpec:
    """An extract's target fact table and the measure used as the control total on each side."""

    company: str
    measure: str
    fact: str
    fact_measure: str
    fact_rows: str = "true"


_RECONCILIATION_SPECS = {
    "inventory_cost_txn": _ReconciliationSpec(
        "company_code", "total_amount", INVENTORY_FACT, "transaction_amount"
    ),
    "time_entries_modern": _ReconciliationSpec(
        "company_code",
        "work_hours",
        LABOUR_FACT,
        "work_hours_as_sourced",
        f"source_system = '{codes.MODERN_SYSTEM}'",
    ),
    "time_entries_legacy": _ReconciliationSpec(
        "co",
        "hours_worked",
        LABOUR_FACT,
        "work_hours_as_sourced",
        f"source_system = '{codes.LEGACY_SYSTEM}'",
    ),
    "work_orders": _ReconciliationSpec(
        "company_code", "estimated_value", ORDER_FACT, "estimated_value"
    ),
    "production_operations": _ReconciliationSpec(
        "company_code", "planned_amount", VARIANCE_FACT, "planned_amount"
    ),
}

# The company, order and hours columns of each extract that staging filters.
_REJECT_COLUMNS = {
    "time_entries_modern": ("company_code", "order_no", "work_hours"),
    "time_entries_legacy": ("co", "job_ref", "hours_worked"),
    "production_operations": ("company_code", "production_order", "planned_hours"),
}

_CODE_COLUMNS = {
    "inventory_cost_txn": ["item_code", "warehouse_code", "cost_component_code"],
    "time_entries_modern": ["employee_code", "order_no", "work_centre_code"],
    "time_entries_legacy": ["emp_id", "job_ref"],
    "work_orders": ["order_no", "customer_code"],
    "production_operations": ["production_order", "work_centre_code"],
}


def layer_reconciliation(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Reconcile row counts and control totals across the raw, staging and fact layers.

    Writes one row per extract and company to ``quality/layer_reconciliation``. Staging may drop
    rows, but a fact's row count must match its staging model. A mismatch emits a
    ``DataQualityWarning``, or raises a ``DataQualityError`` if ``strict`` is set.
    """
    warehouse = ensure_built(Warehouse.for_audit(spark, source), FACTS)

    def tag_layer(
        df: DataFrame, table: str, layer: str, company_col: str, measure: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table}' AS source_table",
            f"{company_col} AS company_key",
            f"'{layer}' AS layer",
            f"{measure} AS measure",
        )

    layer_dfs = []
    for table, spec in _RECONCILIATION_SPECS.items():
        fact_df = warehouse[spec.fact].filter(spec.fact_rows)
        layer_dfs += [
            tag_layer(warehouse[table], table, "raw", spec.company, spec.measure),
            tag_layer(warehouse[f"stg_{table}"], table, "staging", "company_key", "0D"),
            tag_layer(fact_df, table, "fact", "company_key", spec.fact_measure),
        ]
    report_df = (
        union_all(layer_dfs)
        .groupBy("source_table", "company_key")
        .agg(
            F.expr("count_if(layer = 'raw') AS source_rows"),
            F.expr("count_if(layer = 'staging') AS staged_rows"),
            F.expr("count_if(layer = 'fact') AS fact_rows"),
            F.expr(
                "count_if(layer = 'raw') - count_if(layer = 'staging') AS dropped_rows"
            ),
            F.expr("sum(measure) FILTER (WHERE layer = 'raw') AS source_total"),
            F.expr("sum(measure) FILTER (WHERE layer = 'fact') AS fact_total"),
        )
    )
    stored_df = TableStore(spark, output_dir).replace(
        "quality/layer_reconciliation", report_df
    )
    mismatches = (
        stored_df.filter("fact_rows <> staged_rows")
        .select("source_table")
        .distinct()
        .collect()
    )
    if mismatches:
        table_names = ", ".join(sorted(row.source_table for row in mismatches))
        report_quality_issue(
            f"The facts do not have the rows that staging has for {table_names}.",
            strict,
        )
    return stored_df


def staging_rejects(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the time entries and operations that staging drops, each with a rejection reason.

    Writes the full rows to ``quarantine/<extract>`` and returns a combined overview of them.
    """
    warehouse = Warehouse.for_audit(spark, source)
    store = TableStore(spark, output_dir)

    def quarantine(table: str) -> DataFrame:
        company_col, order_col, hours_col = _REJECT_COLUMNS[table]
        reason = f"if({hours_col} IS NULL, 'NULL_HOURS', 'NON_POSITIVE_HOURS')"
        if table == "production_operations":
            reason = f"if(operation_status IN {codes.STATUSES_IN_SCOPE}, {reason}, 'STATUS_OUT_OF_SCOPE')"
        rejected_df = warehouse[table].filter(f"({ROW_FILTERS[table]}) IS NOT TRUE")
        return store.replace(
            f"quarantine/{table}", rejected_df.selectExpr("*", f"{reason} AS reason")
        ).select(
            F.lit(table).alias("source_table"),
            F.expr(f"{company_col} AS company_key"),
            trimmed(order_col).alias("order_no"),
            F.expr(f"{hours_col} AS hours"),
            "reason",
        )

    return union_all(map_concurrently(spark, quarantine, ROW_FILTERS))


def unresolved_master_codes(spark: SparkSession, source: Source) -> DataFrame:
    """List codes on non-deleted inventory rows that are missing from the master data, with their amounts.

    Rows are aggregated by code before the anti join, so each code is looked up once rather than per row.
    """
    warehouse = Warehouse.for_audit(spark, source)
    # Code kind -> (master table, code expression, whether the code is scoped to a company).
    lookups = {
        "ITEM": ("stg_items", "item_code", False),
        "WAREHOUSE": ("stg_warehouses", "warehouse_code", True),
        "COST_COMPONENT": ("stg_cost_components", "cost_component_code", False),
        "COMPANY": ("stg_companies", "''", True),
    }
    key_exprs = {
        kind: f"'{kind}' AS kind, {'company_key' if per_company else '0L'} AS owner, {code} AS code"
        for kind, (_, code, per_company) in lookups.items()
    }
    master_codes_df = union_all(
        warehouse[master].selectExpr(f"inline(array(struct({key_exprs[kind]})))")
        for kind, (master, _, _) in lookups.items()
    )
    key_structs = ", ".join(f"struct({key_expr})" for key_expr in key_exprs.values())
    used_codes_df = (
        warehouse.live("stg_inventory_cost_txn")
        .selectExpr(
            "company_key",
            "total_amount",
            "extract_date",
            f"inline(array({key_structs}))",
        )
        .groupBy("kind", "company_key", "owner", "code")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(total_amount) AS amount"),
            F.expr("min(extract_date) AS first_extract_date"),
            F.expr("max(extract_date) AS last_extract_date"),
        )
    )
    metric_cols = ("row_count", "amount", "first_extract_date", "last_extract_date")
    unresolved_df = used_codes_df.join(
        master_codes_df, ["kind", "owner", "code"], "left_anti"
    )
    return unresolved_df.selectExpr(
        "kind", "company_key", "nullif(code, '') AS code", *metric_cols
    )


def padded_code_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the code columns of the large extracts for nulls, blanks and padding.

    ``split_values`` counts codes with several padding variants, which an untrimmed join would treat
    as different keys.
    """
    warehouse = Warehouse.for_audit(spark, source)
    group_cols = ["table_name", "column_name"]
    value_counts_df = (
        union_all(
            warehouse[table].unpivot(
                F.lit(table).alias("table_name"), columns, "column_name", "stored"
            )
            for table, columns in _CODE_COLUMNS.items()
        )
        .groupBy(*group_cols, "stored")
        .count()
    )
    code_stats_df = value_counts_df.groupBy(
        *group_cols, F.expr("trim(stored) AS code")
    ).agg(
        F.expr("sum(count) AS rows"),
        F.expr("sum(if(stored <> trim(stored), count, 0)) AS padded"),
        F.expr("count(*) AS forms"),
    )
    placeholder_df = literal_frame(
        spark,
        [
            (table, c, None, 0, 0, 0)
            for table, columns in _CODE_COLUMNS.items()
            for c in columns
        ],
        code_stats_df.schema,
    )
    return (
        code_stats_df.unionByName(placeholder_df)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(if(code IS NULL, rows, 0)) AS null_rows"),
            F.expr("sum(if(code = '', rows, 0)) AS blank_rows"),
            F.expr("sum(if(code <> '', padded, 0)) AS padded_rows"),
            F.expr("sum(if(code <> '', forms, 0)) AS distinct_raw"),
            F.expr("count_if(code <> '') AS distinct_trimmed"),
            F.expr("count_if(code <> '' AND forms > 1) AS split_values"),
        )
    )
