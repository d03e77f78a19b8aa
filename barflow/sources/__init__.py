"""Readers and writers: vendor snapshots, the lake of raw CSV files, exports and JDBC tables."""
