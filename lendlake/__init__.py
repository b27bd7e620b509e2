"""Spark jobs for data loading, lending rules and analytics for a chain of lending libraries."""

from lendlake.session import build_session
from lendlake.sources.database import Database, open_database
from lendlake.sources.keyed import KeyedTable
from lendlake.sources.output import OutputTable

__all__ = ["Database", "KeyedTable", "OutputTable", "build_session", "open_database"]
