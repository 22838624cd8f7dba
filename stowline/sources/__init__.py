"""Inventory sources and sinks: Parquet, stores, databases and text dumps."""
