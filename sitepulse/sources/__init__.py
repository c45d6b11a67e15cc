"""Source readers and the reporting-database connector."""

from sitepulse.sources.tables import Sources, in_window

__all__ = ["Sources", "in_window"]
