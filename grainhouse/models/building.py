"""Build and publish marts in dependency order."""

from collections.abc import Iterable
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame

from grainhouse import concurrency
from grainhouse.models.lineage import DIMENSIONS, INVENTORY_FACT, MARTS, MODELS
from grainhouse.models.loads import (
    LOAD_LOG,
    partition_by_resolution,
    initial_load_log_entries,
)
from grainhouse.models.warehouse import Warehouse
from grainhouse.sources.schemas import INVENTORY
from grainhouse.sources.store import Snapshot, TableStore


class MartBuild:
    """Writes marts concurrently as draft snapshots, which are not visible to readers until published.

    ``warehouse`` reads the drafts from storage and blocks only on the requested mart, so small
    marts can be validated while large ones are still being written.

    Args:
        logged: Whether to record the inventory fact's extracts in the load log, enabling incremental loads.
    """

    def __init__(
        self,
        source: Warehouse,
        store: TableStore,
        mart_names: Iterable[str],
        *,
        logged: bool = True,
    ) -> None:
        requested = set(mart_names)
        marts = [name for name in MARTS if name in requested]
        self.warehouse = source.with_tables(
            {name: partial(self._read, name) for name in marts}
        )
        self._store = store
        self._drafts: dict[str, Future[Snapshot]] = {}
        for name in marts:
            self._drafts[name] = concurrency.start(
                source.spark, partial(self._write, name)
            )
        self._logs: dict[str, Future[Snapshot]] = {}
        if logged and INVENTORY_FACT in marts:
            write_log = partial(
                store.draft, LOAD_LOG, initial_load_log_entries(source[INVENTORY])
            )
            self._logs[INVENTORY_FACT] = concurrency.start(source.spark, write_log)

    def publish(self, marts: Iterable[str] | None = None) -> None:
        """Publish the given marts, or all by default. Nothing is published unless every write succeeded."""
        concurrency.gather_results([*self._drafts.values(), *self._logs.values()])
        self.warehouse.save_settings(self._store)
        for name in self._drafts if marts is None else marts:
            self._store.publish(self._drafts[name].result())
            if name in self._logs:
                self._store.publish(self._logs[name].result())

    def _read(self, name: str) -> DataFrame:
        return self._store.read(self._drafts[name].result())

    def _write(self, name: str) -> Snapshot:
        # Surrogate keys are derived from natural keys, so facts recompute them instead of waiting for dimension writes.
        dimensions = {
            parent: self.warehouse.derive(parent)
            for parent in MODELS[name].inputs
            if parent in DIMENSIONS
        }
        df = self.warehouse.with_tables(dimensions).derive(name)
        return self._store.draft(
            f"marts/{name}",
            partition_by_resolution(df) if name == INVENTORY_FACT else df,
        )


def ensure_built(warehouse: Warehouse, marts: Iterable[str]) -> Warehouse:
    """Return a warehouse with the given marts materialised, building any missing ones in scratch storage."""
    missing = [name for name in marts if not warehouse.is_built(name)]
    return (
        MartBuild(
            warehouse, TableStore(warehouse.spark), missing, logged=False
        ).warehouse
        if missing
        else warehouse
    )
