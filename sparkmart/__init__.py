"""Warehouse jobs for PySpark: staging, star schemas, incremental loads, history and data tests."""

from sparkmart.session import get_session
from sparkmart.sinks.spec import Partitioning, TableSpec
from sparkmart.sinks.warehouse import Warehouse

__all__ = ["Partitioning", "TableSpec", "Warehouse", "get_session"]
