"""A PySpark ice-hockey warehouse that turns raw JSON feeds into typed tables and game analytics."""

from rinkhouse.session import build_session
from rinkhouse.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
