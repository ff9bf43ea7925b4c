"""Table-level operators: catalog life cycle, many-table writes, as-of join, JSON export."""
