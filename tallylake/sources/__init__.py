"""Data sources and sinks: landing files, Parquet tables, ledgers, the catalog and exports."""
