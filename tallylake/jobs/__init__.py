"""Jobs that write to the lakehouse: setup, loading, full and incremental refresh."""
