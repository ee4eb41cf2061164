"""Sources and sinks: raw season lines, play files, CSV panels and versioned tables."""

from panelwright.sources.tables import read_table, season_tables

__all__ = ["read_table", "season_tables"]
