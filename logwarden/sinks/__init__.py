"""Output sinks: day-partitioned tables, keyed tables and the key-value store."""
