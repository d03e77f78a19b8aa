"""Data quality checks for bars, and reconciliation across source, lake, ledgers and warehouse."""
