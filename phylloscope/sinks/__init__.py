"""Sinks: the partitioned lineage store, CSV and JSON exports, reports and file routing."""
