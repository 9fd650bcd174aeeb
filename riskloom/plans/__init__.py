"""Query plans over the transaction tables: reports, metrics, features, models."""
