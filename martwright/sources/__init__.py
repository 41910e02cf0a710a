"""Data sources and sinks: delimited files, Parquet folders, warehouse tables and text logs."""
