"""Sources: lineage tables, raw inputs and the inbox listing."""
