"""Treasury reconciliation, attribution and inventory risk on Apache Spark."""

from bursar.books import Books
from bursar.config import Desk
from bursar.session import build_session
from bursar.sources.tables import Source, Tables

__all__ = ["Books", "Desk", "Source", "Tables", "build_session"]
