"""Probe types used to define data quality checks.

A probe declares a failure condition. Probes of the same type are batched so that a table is
scanned once per type rather than once per check. Every probe produces findings with the same
schema: ``check_id``, a ``failures`` count, and the failing row or value as JSON ``evidence``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from grainhouse.models.warehouse import Warehouse
from grainhouse.operators.joins import union_all


@dataclass(frozen=True)
class FailingRows:
    """Count one failure per row that matches a SQL condition."""

    model: str
    condition: str


@dataclass(frozen=True)
class AcceptedValues:
    """Count one failure per distinct non-null value that is not in ``values``."""

    model: str
    column: str
    values: tuple


@dataclass(frozen=True)
class Unique:
    """Count one failure per duplicated non-null value."""

    model: str
    column: str


@dataclass(frozen=True)
class UniqueCombination:
    """Count one failure per duplicated composite key. Nulls compare as equal."""

    model: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Relationship:
    """Count one failure per row whose non-null foreign key is missing from the parent table."""

    model: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class FailingQuery:
    """Count one failure per row returned by a custom query against the warehouse."""

    query: Callable[[Warehouse], DataFrame]


Probe = (
    FailingRows
    | AcceptedValues
    | Unique
    | UniqueCombination
    | Relationship
    | FailingQuery
)


def find_failures(
    warehouse: Warehouse, probes: Iterable[tuple[int, Probe]]
) -> DataFrame:
    """Evaluate ``(check_id, probe)`` pairs and return the union of their findings."""
    probes_by_type = defaultdict(list)
    for check_id, probe in probes:
        probes_by_type[type(probe)].append((check_id, probe))
    return union_all(
        df
        for probe_type, batch in probes_by_type.items()
        for df in _PROBE_HANDLERS[probe_type](warehouse, batch)
    )


def _find_failing_rows(
    warehouse: Warehouse, probes: list[tuple[int, FailingRows]]
) -> Iterator[DataFrame]:
    for model in dict.fromkeys(probe.model for _, probe in probes):
        conditions = [
            (check_id, probe.condition)
            for check_id, probe in probes
            if probe.model == model
        ]
        failed_ids_sql = ", ".join(
            f"if({condition}, {check_id}, NULL)" for check_id, condition in conditions
        )
        yield (
            warehouse[model]
            .filter(" OR ".join(f"({condition})" for _, condition in conditions))
            .selectExpr(
                f"array({failed_ids_sql}) AS failed", "to_json(struct(*)) AS evidence"
            )
            .selectExpr("explode(failed) AS check_id", "1L AS failures", "evidence")
            .filter("check_id IS NOT NULL")
        )


def _find_invalid_values(
    warehouse: Warehouse, probes: list[tuple[int, AcceptedValues]]
) -> Iterator[DataFrame]:
    def build_invalid_expr(probe: AcceptedValues) -> str:
        return f"if({probe.column} IN ({', '.join(map(repr, probe.values))}), NULL, {probe.column})"

    values_df = _stack_values(
        warehouse,
        [(i, probe.model, build_invalid_expr(probe)) for i, probe in probes],
        "string",
    )
    yield _value_findings(_value_counts(values_df), failures="1L")


def _find_duplicate_values(
    warehouse: Warehouse, probes: list[tuple[int, Unique]]
) -> Iterator[DataFrame]:
    for value_type, batch in _group_by_value_type(warehouse, probes).items():
        values_df = _stack_values(
            warehouse,
            [(i, probe.model, probe.column) for i, probe in batch],
            value_type,
        )
        yield _value_findings(
            _value_counts(values_df).filter("row_count > 1"), failures="1L"
        )


def _find_orphans(
    warehouse: Warehouse, probes: list[tuple[int, Relationship]]
) -> Iterator[DataFrame]:
    """Find orphaned foreign keys, aggregating by value before the anti join to avoid skew."""
    for value_type, batch in _group_by_value_type(warehouse, probes).items():
        child_keys_df = _stack_values(
            warehouse, [(i, p.model, p.column) for i, p in batch], value_type
        )
        parent_keys_df = _stack_values(
            warehouse, [(i, p.parent, p.parent_column) for i, p in batch], value_type
        )
        orphans_df = _value_counts(child_keys_df).join(
            parent_keys_df, ["check_id", "value"], "left_anti"
        )
        yield _value_findings(orphans_df, failures="row_count")


def _find_duplicate_combinations(
    warehouse: Warehouse, probes: list[tuple[int, UniqueCombination]]
) -> Iterator[DataFrame]:
    for check_id, probe in probes:
        yield _row_findings(
            check_id, repeated_keys(warehouse[probe.model], probe.columns)
        )


def _find_query_failures(
    warehouse: Warehouse, probes: list[tuple[int, FailingQuery]]
) -> Iterator[DataFrame]:
    for check_id, probe in probes:
        yield _row_findings(check_id, probe.query(warehouse))


_PROBE_HANDLERS = {
    FailingRows: _find_failing_rows,
    AcceptedValues: _find_invalid_values,
    Unique: _find_duplicate_values,
    UniqueCombination: _find_duplicate_combinations,
    Relationship: _find_orphans,
    FailingQuery: _find_query_failures,
}


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicated key combination with its ``row_count``."""
    return (
        df.groupBy(*keys).agg(F.expr("count(*) AS row_count")).filter("row_count > 1")
    )


def _group_by_value_type(warehouse: Warehouse, probes: list) -> dict[str, list]:
    """Group probes by cast type: bigint for integral columns (cheap to hash), otherwise string."""
    groups = defaultdict(list)
    for check_id, probe in probes:
        is_integral = isinstance(
            warehouse[probe.model].schema[probe.column].dataType, IntegralType
        )
        groups["bigint" if is_integral else "string"].append((check_id, probe))
    return groups


def _stack_values(
    warehouse: Warehouse, value_specs: list[tuple[int, str, str]], value_type: str
) -> DataFrame:
    """Unpivot the non-null values of ``(check_id, model, expression)`` specs, scanning each model once."""
    structs_by_model = defaultdict(list)
    for check_id, model, expression in value_specs:
        structs_by_model[model].append(
            f"struct({check_id} AS check_id, {value_type}({expression}) AS value)"
        )
    return union_all(
        warehouse[model].selectExpr(f"inline(array({', '.join(structs)}))")
        for model, structs in structs_by_model.items()
    ).filter("value IS NOT NULL")


def _value_counts(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy("check_id", "value").agg(F.expr("count(*) AS row_count"))


def _value_findings(counts_df: DataFrame, failures: str) -> DataFrame:
    evidence_expr = "to_json(struct(value, row_count)) AS evidence"
    return counts_df.selectExpr("check_id", f"{failures} AS failures", evidence_expr)


def _row_findings(check_id: int, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"{check_id} AS check_id", "1L AS failures", "to_json(struct(*)) AS evidence"
    )
