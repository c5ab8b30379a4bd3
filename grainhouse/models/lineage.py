"""Model registry and lineage: each model's layer, inputs and build function."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from grainhouse.models import dimensions, facts, staging

INVENTORY_FACT = "fct_inventory_transaction_cost"
LABOUR_FACT = "fct_labour_hours"
ORDER_FACT = "fct_work_order_lead_time"
VARIANCE_FACT = "fct_labour_hours_variance"


@dataclass(frozen=True)
class Model:
    """A model built by ``build(*inputs)``, with ``spark`` and ``settings`` passed if ``build`` declares them.

    ``points_at`` lists dimensions that the model references by foreign key but does not read.
    """

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    points_at: tuple[str, ...] = ()


def _staging_model(build: Callable[..., DataFrame], *inputs: str) -> Model:
    return Model("staging", build, inputs)


def _mart_model(
    build: Callable[..., DataFrame], *inputs: str, points_at: tuple[str, ...] = ()
) -> Model:
    return Model("marts", build, inputs, points_at)


# Listed in topological order: each model must follow its inputs.
MODELS = {
    "stg_companies": _staging_model(staging.companies, "company_master"),
    "stg_items": _staging_model(staging.items, "item_master"),
    "stg_warehouses": _staging_model(staging.warehouses, "warehouse_master"),
    "stg_cost_components": _staging_model(
        staging.cost_components, "cost_component_master"
    ),
    "stg_work_centres": _staging_model(staging.work_centres, "work_centre_master"),
    "stg_inventory_cost_txn": _staging_model(
        staging.inventory_transactions, "inventory_cost_txn", "stg_companies"
    ),
    "stg_time_entries_modern": _staging_model(
        staging.modern_time_entries, "time_entries_modern", "stg_companies"
    ),
    "stg_time_entries_legacy": _staging_model(
        staging.legacy_time_entries, "time_entries_legacy"
    ),
    "stg_work_orders": _staging_model(
        staging.work_orders, "work_orders", "stg_companies"
    ),
    "stg_production_operations": _staging_model(
        staging.production_operations, "production_operations"
    ),
    "int_time_entries_unioned": Model(
        "intermediate",
        staging.unified_time_entries,
        ("stg_time_entries_modern", "stg_time_entries_legacy"),
    ),
    "dim_company": _mart_model(dimensions.company, "stg_companies"),
    "dim_service_module": _mart_model(dimensions.service_module),
    "dim_item": _mart_model(dimensions.item, "stg_items"),
    "dim_warehouse": _mart_model(dimensions.warehouse, "stg_warehouses"),
    "dim_cost_component": _mart_model(dimensions.cost_component, "stg_cost_components"),
    "dim_date": _mart_model(dimensions.calendar),
    INVENTORY_FACT: _mart_model(
        facts.inventory_cost,
        "stg_inventory_cost_txn",
        "dim_item",
        "dim_warehouse",
        "dim_cost_component",
    ),
    LABOUR_FACT: _mart_model(
        facts.labour_hours,
        "int_time_entries_unioned",
        points_at=("dim_service_module",),
    ),
    ORDER_FACT: _mart_model(
        facts.work_order_lead_time, "stg_work_orders", points_at=("dim_service_module",)
    ),
    VARIANCE_FACT: _mart_model(
        facts.labour_variance, "stg_production_operations", LABOUR_FACT
    ),
}

MARTS = tuple(name for name, model in MODELS.items() if model.layer == "marts")
FACTS = (INVENTORY_FACT, LABOUR_FACT, ORDER_FACT, VARIANCE_FACT)
DIMENSIONS = tuple(name for name in MARTS if name not in FACTS)


def stored_inputs(name: str) -> list[str]:
    """Return the raw tables and marts that a model depends on, resolving views recursively."""
    model = MODELS[name]
    dependencies = []
    for parent in (*model.inputs, *model.points_at):
        is_view = parent in MODELS and parent not in MARTS
        dependencies += stored_inputs(parent) if is_view else [parent]
    return list(dict.fromkeys(dependencies))


def raw_sources(name: str) -> set[str]:
    """Return the raw tables that a model depends on, directly or transitively."""
    return {
        table
        for model in with_upstream([name])
        for table in MODELS[model].inputs
        if table not in MODELS
    }


def with_upstream(names: Iterable[str]) -> list[str]:
    """Return the named models and all their upstream models in topological order."""
    selected = set(names)
    if unknown := selected - MODELS.keys():
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    for name, model in reversed(MODELS.items()):
        if name in selected:
            selected.update(model.inputs, model.points_at)
    return [name for name in MODELS if name in selected]
