"""Sources and sinks: Parquet tables, headed and headerless CSV, text series."""
