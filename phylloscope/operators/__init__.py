"""DataFrame operators: validation, classification, lineage records, analytics and review."""
