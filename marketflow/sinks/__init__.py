"""Writers for landing tables, published marts and counters."""
