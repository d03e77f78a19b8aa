"""DuckDB reference SQL for the output of the warehouse queries."""

from barflow.sql import (
    FIRST_RUN_TIMESTAMP,
    ORDER_BY_LATEST,
    STORED_FEATURES,
    file_checksums_sql,
    feature_table_sql,
)

DATABASE_APPEND_FEATURES = feature_table_sql("stored_bars")

WRITE_FEATURE_TABLE = f"""
SELECT year, month, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
    min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (trend_label = 'Uptrend') AS uptrend_rows,
    avg(ma20) FILTER (isfinite(ma20)) AS mean_ma20
FROM {STORED_FEATURES} GROUP BY ALL
"""

FEATURES_BY_DATE_RANGE = f"""
{feature_table_sql("stored_bars")}
WHERE date >= TIMESTAMPTZ '2023-03-15 00:00:00+00' AND date < TIMESTAMPTZ '2023-06-15 00:00:00+00'
"""

FEATURES_BY_MONTH_AND_LABEL = f"""
{feature_table_sql("stored_bars")} WHERE year = 2023 AND month = 10 AND trend_label = 'Downtrend'
"""

PENDING_FILES = f"""
SELECT file_name, lake.checksum, ledger.checksum AS recorded_checksum,
    if(ledger.checksum IS NULL, 'new', 'changed') AS status
FROM {file_checksums_sql("lake_files")} AS lake LEFT JOIN file_ledger AS ledger USING (file_name)
WHERE lake.checksum IS DISTINCT FROM ledger.checksum
"""

UPSERT_FILE_LEDGER = f"""
WITH pending AS ({PENDING_FILES})
SELECT file_name, checksum, {FIRST_RUN_TIMESTAMP} AS processed_date FROM pending
UNION ALL SELECT * FROM file_ledger ANTI JOIN pending USING (file_name)
"""

DATABASE_LOOKBACK_READ = f"""
SELECT ticker, date, close, (row_number() OVER (PARTITION BY ticker {ORDER_BY_LATEST}))::INT AS recency
FROM stored_bars SEMI JOIN incoming_bars USING (ticker)
QUALIFY recency <= 20
"""
