"""Storage layer: market data source tables, the feature store and its audit log."""
