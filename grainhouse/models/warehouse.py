"""Look up raw tables and models by name, regardless of where they are stored."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import astuple
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainhouse.errors import PublishBlockedError, MissingInputError
from grainhouse.models import dimensions, staging
from grainhouse.models.facts import recomputed_amount
from grainhouse.models.lineage import INVENTORY_FACT, MARTS, MODELS
from grainhouse.operators.grouping import max_row_per_key, row_counts
from grainhouse.settings import Settings
from grainhouse.sources import extracts
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.schemas import INVENTORY_CODES, LABELS, SCHEMAS, landing_layer
from grainhouse.sources.store import TableStore

PUBLISH_DECISIONS = "quality/publish_decisions"

_SETTINGS_TABLE = "meta/settings"
_SETTINGS_SCHEMA = """
    reporting_zone string, epoch_cutoff date, unknown_key int, calendar_start date,
    calendar_end date, max_quantity bigint"""

# Maps each table name to a DataFrame, or to a factory that is called on first access.
Tables = Mapping[str, DataFrame | Callable[[], DataFrame]]


class Warehouse:
    """Table lookup for jobs: ``warehouse["dim_item"]``, ``warehouse["work_orders"]``.

    The folder may contain extracts or the output of a previous build. Materialised marts are read
    from it; all other models are lazy plans over their inputs. ``tables`` supplies or overrides
    tables by name, so the same jobs can run on DataFrames from a catalog or a test.

    If the publish gate blocked a mart and no previous version exists, accessing it raises
    ``PublishBlockedError``. Open the warehouse with :meth:`for_audit` to derive the mart instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike | None = None,
        settings: Settings | None = None,
        tables: Tables | None = None,
        gated: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = None if folder is None else str(folder)
        self._store = None if folder is None else TableStore(spark, self.folder)
        self.settings = settings or self._saved_settings()
        self._given = dict(tables or {})
        self._gated = gated
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, source: "Source", settings: Settings | None = None
    ) -> "Warehouse":
        """Resolve a job's ``source`` to a warehouse, optionally overriding its settings."""
        if not isinstance(source, Warehouse):
            return cls(spark, source, settings)
        return (
            source
            if settings is None
            else cls(spark, source.folder, settings, source._given, source._gated)
        )

    @classmethod
    def for_audit(cls, spark: SparkSession, source: "Source") -> "Warehouse":
        """Like :meth:`open`, but bypass the publish gate so that audit jobs can derive blocked marts."""
        warehouse = cls.open(spark, source)
        return cls(
            spark, warehouse.folder, warehouse.settings, warehouse._given, gated=False
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name == LABELS:
            raise KeyError(
                "Models must not read the defect labels; evaluations use labels()."
            )
        if name not in self._frames:
            self._frames[name] = self._load(name)
        return self._frames[name]

    def with_tables(self, tables: Tables) -> "Warehouse":
        """Return a copy of this warehouse with the given table overrides."""
        return Warehouse(
            self.spark,
            self.folder,
            self.settings,
            {**self._given, **tables},
            self._gated,
        )

    def derive(self, name: str) -> DataFrame:
        """Build a model's lazy plan from its inputs, even if a materialised version exists."""
        model = MODELS[name]
        build_params = inspect.signature(model.build).parameters
        context = {"spark": self.spark, "settings": self.settings}
        build_kwargs = {
            key: value for key, value in context.items() if key in build_params
        }
        return model.build(*[self[parent] for parent in model.inputs], **build_kwargs)

    def is_built(self, mart: str) -> bool:
        """Return whether a mart is materialised or supplied as an override."""
        return mart in self._given or (
            self._store is not None and self._store.exists(f"marts/{mart}")
        )

    def is_complete(self) -> bool:
        """Return whether all marts are built. Raise if one is missing because the publish gate blocked it."""
        for mart in MARTS:
            self.require_released(mart)
        return all(map(self.is_built, MARTS))

    def require_released(self, mart: str, *, from_raw: bool = False) -> None:
        """Raise ``PublishBlockedError`` with the gate's reason if a mart is blocked and has no previous version.

        Args:
            from_raw: Raise even if a previous version exists, because the caller reads the mart's raw inputs.
        """
        if (
            self._gated
            and mart in self._held_back
            and (from_raw or not self.is_built(mart))
        ):
            raise PublishBlockedError(
                f"The publish gate has held back {mart}. {self._held_back[mart]}"
            )

    def raw_locations(self, raw_table: str) -> list[str]:
        """Return a raw table's input paths, or an empty list if it is overridden or missing."""
        if path := self.extract_path(raw_table):
            return [path]
        is_landed = (
            raw_table not in self._given
            and self._store is not None
            and self._store.exists(f"raw/{raw_table}")
        )
        return self._store.folders(f"raw/{raw_table}") if is_landed else []

    def extract_path(self, raw_table: str) -> str | None:
        """Return the path of a raw table's extract, or None if the table is not read from an extract."""
        if (
            raw_table in self._given
            or not self.folder
            or not extracts.has_extract(self.spark, self.folder, raw_table)
        ):
            return None
        return extracts.extract_path(self.folder, raw_table)

    def validate(self, raw_table: str) -> None:
        """Validate that a raw table exists and has its declared columns and types."""
        path = self.extract_path(raw_table)
        raw = self.spark.read.parquet(path) if path else self[raw_table]
        extracts.validate_schema(raw_table, raw.schema)

    def landed_labels(self) -> DataFrame | None:
        """Return the confirmed defect labels, or None if the table is missing."""
        return self._load(LABELS) if LABELS in self._given else self._raw(LABELS)

    def labels(self) -> DataFrame:
        """Return the confirmed defect labels, or an empty DataFrame if the table is missing."""
        df = self.landed_labels()
        return literal_frame(self.spark, [], SCHEMAS[LABELS]) if df is None else df

    def companies(self) -> DataFrame:
        """Return the company dimension without its unknown member."""
        return dimensions.exclude_unknown_company(self["dim_company"], self.settings)

    def items(self, attribute: str) -> DataFrame:
        """Return one attribute of the item dimension, deduplicated by ``item_code``.

        When codes differ only in padding, keep the member with the smallest untrimmed code. Only the
        item master has untrimmed codes; if it is unavailable, use the maximum attribute value.
        """
        self.require_released("dim_item")
        if not self.is_built("dim_item"):
            return staging.deduplicate_items(self["item_master"], attribute)
        members = (
            self["dim_item"]
            .filter("item_key >= 0 AND item_code IS NOT NULL")
            .select("item_code", attribute)
        )
        if "item_master" not in self._given and not self.raw_locations("item_master"):
            return max_row_per_key(members, ["item_code"], [])
        preferred = staging.deduplicate_items(
            self["item_master"], attribute
        ).withColumnRenamed(attribute, "preferred")
        is_preferred = F.equal_null("preferred", attribute)
        flagged = members.join(preferred, "item_code", "left").withColumn(
            "preferred", is_preferred
        )
        return max_row_per_key(flagged, ["item_code"], ["preferred"]).drop("preferred")

    def inventory(self, *extra_columns: str) -> DataFrame:
        """Return the inventory fact's business columns and any ``extra_columns``, without surrogate keys.

        If the fact isn't built, read from staging to avoid the dimension lookups.
        """
        self.require_released(INVENTORY_FACT)
        if self.is_built(INVENTORY_FACT):
            df = self[INVENTORY_FACT].withColumnsRenamed(
                {f"source_{code}": code for code in INVENTORY_CODES}
            )
        else:
            amounts = {
                "transaction_amount": F.col("total_amount"),
                "amount_if_recomputed": recomputed_amount(),
            }
            df = self["stg_inventory_cost_txn"].withColumns(amounts)
        measures = ("quantity", "unit_cost", "transaction_amount")
        return df.select(
            "company_key",
            *INVENTORY_CODES,
            "txn_timestamp",
            "line_seq",
            *measures,
            "is_wip",
            "is_deleted",
            *extra_columns,
        )

    def live_inventory(self) -> DataFrame:
        """Return :meth:`inventory` without soft-deleted rows."""
        return self.inventory().filter("is_deleted = 0").drop("is_deleted")

    def live(self, name: str) -> DataFrame:
        """Return a table without soft-deleted rows. Rows with a null ``is_deleted`` are also excluded."""
        return self[name].filter("is_deleted = 0")

    def row_counts(self, names: Sequence[str]) -> dict[str, int]:
        """Return the row count of each named table."""
        return row_counts({name: self[name] for name in names})

    def create_views(self) -> None:
        """Register each model as a temporary view of the same name, skipping blocked models."""
        for name in MODELS:
            with suppress(PublishBlockedError):
                self[name].createOrReplaceTempView(name)

    def save_settings(self, store: TableStore) -> None:
        """Persist the settings alongside the marts, so that later jobs use the same configuration."""
        if Warehouse(self.spark, store.root).settings != self.settings:
            df = literal_frame(self.spark, [astuple(self.settings)], _SETTINGS_SCHEMA)
            store.replace(_SETTINGS_TABLE, df)

    @cached_property
    def _held_back(self) -> dict[str, str]:
        """Map each blocked mart to the publish gate's reason, excluding marts written since the decision."""
        if self._store is None or not self._store.exists(PUBLISH_DECISIONS):
            return {}
        blocked = (
            self._store.read(PUBLISH_DECISIONS)
            .select("model", "version_before", "reason")
            .dropna()
            .collect()
        )
        return {
            mart: reason
            for mart, version, reason in blocked
            if self._store.version(f"marts/{mart}") == version
        }

    def _saved_settings(self) -> Settings:
        if self._store is None or not self._store.exists(_SETTINGS_TABLE):
            return Settings()
        return Settings(**self._store.read(_SETTINGS_TABLE).first().asDict())

    def _load(self, name: str) -> DataFrame:
        if name in self._given:
            override = self._given[name]
            return override if isinstance(override, DataFrame) else override()
        if name in MARTS and self.is_built(name):
            return self._store.read(f"marts/{name}")
        if name in MODELS:
            self.require_released(name)
            return self.derive(name)
        if name not in SCHEMAS:
            raise KeyError(f"{name} is neither an extract nor a model")
        raw = self._raw(name)
        if raw is None:
            raise MissingInputError(
                f"{name} has been neither delivered nor landed in {self.folder}."
            )
        return raw

    def _raw(self, name: str) -> DataFrame | None:
        if self._store is None:
            return None
        if extracts.has_extract(self.spark, self.folder, name):
            return extracts.read_extract(self.spark, self.folder, name)
        landing_table = f"{landing_layer(name)}/{name}"
        if not self._store.exists(landing_table):
            return None
        df = self._store.read(landing_table)
        declared_columns = StructType.fromDDL(SCHEMAS[name]).names
        return df.select(
            *[column for column in declared_columns if column in df.columns]
        )


# A job's input: a folder of extracts, the folder of a built warehouse, or a Warehouse instance.
Source = str | PathLike | Warehouse
