"""Sources and sinks: parquet inputs, the captures table, CSV journals and daily snapshots."""
