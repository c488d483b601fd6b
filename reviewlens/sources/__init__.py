"""Sources and sinks: stored tables, delivered review files, CSV and JSON Lines."""
