"""The warehouse's Spark SQL tables: features, month and file ledgers, and quarantine tables."""
