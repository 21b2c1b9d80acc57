"""Sinks: versioned snapshot store with keyed replace, CSV export, staged JDBC replace."""
