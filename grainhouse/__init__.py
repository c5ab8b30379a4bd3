"""Grainhouse: build, validate and monitor a star schema from multiple source systems on Spark."""

from grainhouse.models.warehouse import Warehouse
from grainhouse.session import build_session
from grainhouse.settings import Settings
from grainhouse.sources.store import TableStore

__all__ = ["Settings", "TableStore", "Warehouse", "build_session"]
