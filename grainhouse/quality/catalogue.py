"""Catalogue of the warehouse's 70 data quality checks.

Structural checks validate keys, relationships and codes. They can't detect a missed unit conversion
or a time zone conversion applied twice, so six plausibility checks validate the values themselves.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainhouse.models import codes
from grainhouse.models.facts import INVENTORY_GRAIN, OPERATION_GRAIN
from grainhouse.models.lineage import (
    INVENTORY_FACT,
    LABOUR_FACT,
    ORDER_FACT,
    VARIANCE_FACT,
)
from grainhouse.models.warehouse import Warehouse
from grainhouse.quality import probes
from grainhouse.quality.checks import Check, Tolerance
from grainhouse.quality.plausibility import HOURS_PER_DAY, future_dated_by_company
from grainhouse.settings import DEFAULT_AS_OF

# One source is known to send a few duplicate rows. Exceeding this baseline means something has changed.
KNOWN_DUPLICATE_KEYS = 9

_FLAG_VALUES = (0, 1)
_DIMENSION_BY_KEY = {
    "company_key": "dim_company",
    "service_module_key": "dim_service_module",
    "item_key": "dim_item",
    "warehouse_key": "dim_warehouse",
    "cost_component_key": "dim_cost_component",
}


def not_null(model: str, column: str) -> Check:
    """Check that the column contains no nulls."""
    return Check(
        model, column, "not_null", (probes.FailingRows(model, f"{column} IS NULL"),)
    )


def unique(model: str, column: str) -> Check:
    """Check that the column contains no duplicate values."""
    return Check(model, column, "unique", (probes.Unique(model, column),))


def accepted_values(model: str, column: str, values: tuple) -> Check:
    """Check that every value in the column is one of ``values``."""
    return Check(
        model,
        column,
        "accepted_values",
        (probes.AcceptedValues(model, column, values),),
    )


def accepted_range(model: str, column: str, *, above: float) -> Check:
    """Check that every value in the column is greater than ``above``."""
    return Check(
        model,
        column,
        "accepted_range",
        (probes.FailingRows(model, f"{column} <= {above}"),),
    )


def relationships(model: str, column: str, parent: str, parent_column: str) -> Check:
    """Check referential integrity: every value in the column must exist in the parent table."""
    probe = probes.Relationship(model, column, parent, parent_column)
    return Check(model, column, "relationships", (probe,))


def unique_grain(
    model: str, columns: tuple[str, ...], tolerance: Tolerance = Tolerance()
) -> Check:
    """Check that the columns form a unique composite key."""
    probe = probes.UniqueCombination(model, columns)
    return Check(model, "grain", "unique_combination", (probe,), tolerance)


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [not_null(model, column), unique(model, column)]


def _hashed_key_checks(model: str, column: str, *source_cols: str) -> list[Check]:
    """Check a hashed key, testing uniqueness on its source columns since hashes collide over billions of rows."""
    return [
        not_null(model, column),
        Check(model, column, "unique", (probes.UniqueCombination(model, source_cols),)),
    ]


def _foreign_key_checks(model: str, *columns: str) -> list[Check]:
    not_null_checks = [not_null(model, column) for column in columns]
    return not_null_checks + [
        relationships(model, column, _DIMENSION_BY_KEY[column], column)
        for column in columns
    ]


def _enum_checks(model: str, column: str, values: tuple) -> list[Check]:
    return [not_null(model, column), accepted_values(model, column, values)]


def _source_checks() -> list[Check]:
    return [
        *_primary_key_checks("company_master", "company_code"),
        *_enum_checks("company_master", "stores_utc", _FLAG_VALUES),
        *_primary_key_checks("item_master", "item_code"),
        accepted_values("time_entries_modern", "hours_unit", ("HR", "SEC")),
    ]


def _dimension_checks() -> list[Check]:
    module_codes = (
        *[code for code, _ in codes.SERVICE_MODULES.values()],
        codes.UNKNOWN_CODE,
    )
    return [
        *[
            check
            for key, model in _DIMENSION_BY_KEY.items()
            if key != "item_key"
            for check in _primary_key_checks(model, key)
        ],
        *_hashed_key_checks("dim_item", "item_key", "item_key", "item_code"),
        *_primary_key_checks("dim_item", "item_code"),
        *_primary_key_checks("dim_date", "date_key"),
        *_primary_key_checks("dim_date", "calendar_date"),
        *_enum_checks("dim_company", "stores_utc", _FLAG_VALUES),
        *_enum_checks("dim_service_module", "service_module_code", module_codes),
    ]


def _inventory_checks() -> list[Check]:
    return [
        unique_grain(
            INVENTORY_FACT, INVENTORY_GRAIN, Tolerance(error_above=KNOWN_DUPLICATE_KEYS)
        ),
        *_foreign_key_checks(
            INVENTORY_FACT,
            "company_key",
            "item_key",
            "warehouse_key",
            "cost_component_key",
        ),
        relationships(INVENTORY_FACT, "txn_date_key", "dim_date", "date_key"),
        not_null(INVENTORY_FACT, "transaction_amount"),
        accepted_values(INVENTORY_FACT, "is_quantity_reliable", _FLAG_VALUES),
    ]


def _labour_checks() -> list[Check]:
    return [
        not_null(LABOUR_FACT, "labour_hours_key"),
        *_foreign_key_checks(LABOUR_FACT, "company_key", "service_module_key"),
        relationships(LABOUR_FACT, "booked_date_key", "dim_date", "date_key"),
        not_null(LABOUR_FACT, "work_hours"),
        accepted_values(
            LABOUR_FACT, "source_system", (codes.MODERN_SYSTEM, codes.LEGACY_SYSTEM)
        ),
        accepted_values(LABOUR_FACT, "has_time_of_day", _FLAG_VALUES),
        unique_grain(VARIANCE_FACT, OPERATION_GRAIN),
        *_hashed_key_checks(VARIANCE_FACT, "labour_variance_key", *OPERATION_GRAIN),
        *_foreign_key_checks(VARIANCE_FACT, "company_key"),
        not_null(VARIANCE_FACT, "planned_hours"),
        accepted_range(VARIANCE_FACT, "planned_hours", above=0),
        accepted_values(VARIANCE_FACT, "has_actual_booking", _FLAG_VALUES),
        accepted_values(VARIANCE_FACT, "is_variance_reliable", _FLAG_VALUES),
    ]


def _work_order_checks() -> list[Check]:
    return [
        *_hashed_key_checks(ORDER_FACT, "work_order_key", "company_key", "order_no"),
        *_foreign_key_checks(ORDER_FACT, "company_key", "service_module_key"),
        accepted_values(ORDER_FACT, "is_lead_time_plausible", _FLAG_VALUES),
    ]


def _find_row_count_mismatch(warehouse: Warehouse) -> DataFrame:
    """Return one row if the inventory fact and its source have different row counts."""
    source_df = warehouse["inventory_cost_txn"].selectExpr("true AS in_source")
    fact_df = warehouse[INVENTORY_FACT].selectExpr("false AS in_source")
    return (
        source_df.unionByName(fact_df)
        .agg(
            F.expr("count_if(in_source) AS source_rows"),
            F.expr("count_if(NOT in_source) AS fact_rows"),
        )
        .filter("source_rows <> fact_rows")
    )


def _plausibility_checks(as_of: datetime) -> list[Check]:
    def make_query_check(name: str, query_fn) -> Check:
        return Check(INVENTORY_FACT, None, name, (probes.FailingQuery(query_fn),))

    def make_row_check(model: str, name: str, failure_condition: str) -> Check:
        return Check(model, None, name, (probes.FailingRows(model, failure_condition),))

    date_keys = (
        (INVENTORY_FACT, "txn_date_key"),
        (LABOUR_FACT, "booked_date_key"),
        (ORDER_FACT, "ordered_date_key"),
        (ORDER_FACT, "completed_date_key"),
    )
    epoch_key_probes = tuple(
        probes.FailingRows(model, f"{key} = 19700101") for model, key in date_keys
    )
    exceeds_max_hours = f"work_hours > {HOURS_PER_DAY}"
    unconverted = f"{exceeds_max_hours} OR work_hours >= work_hours_as_sourced OR was_unit_converted <> 1"
    return [
        make_query_check("inventory_reconciles", _find_row_count_mismatch),
        Check(INVENTORY_FACT, None, "no_epoch_date_keys", epoch_key_probes),
        make_query_check(
            "no_future_transactions", partial(future_dated_by_company, as_of=as_of)
        ),
        make_row_check(LABOUR_FACT, "no_implausible_hours", exceeds_max_hours),
        make_row_check(
            LABOUR_FACT,
            "seconds_converted",
            f"source_hours_unit = 'SEC' AND ({unconverted})",
        ),
        make_row_check(
            VARIANCE_FACT,
            "pct_null_when_unbooked",
            "has_actual_booking = 0 AND hours_variance_pct IS NOT NULL",
        ),
    ]


def standard_checks(
    suite: str | None = None, as_of: datetime = DEFAULT_AS_OF
) -> list[Check]:
    """Return all standard checks, or only those in ``suite``."""
    suites = {
        "source_checks": _source_checks(),
        "dimension_checks": _dimension_checks(),
        "inventory_fact_checks": _inventory_checks(),
        "labour_fact_checks": _labour_checks(),
        "work_order_fact_checks": _work_order_checks(),
        "plausibility_checks": _plausibility_checks(as_of),
    }
    selected_suites = suites if suite is None else {suite: suites[suite]}
    return [
        replace(check, suite=name)
        for name, checks in selected_suites.items()
        for check in checks
    ]
