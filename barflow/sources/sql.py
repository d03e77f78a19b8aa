"""DuckDB reference SQL for the snapshot, lake and export queries."""

from barflow.sql import (
    AFTER_HIGH_WATER_MARK,
    BAR_COLUMNS,
    HISTORY,
    NUMBER_PATTERN,
    PERIOD_KEY,
    REFRESH,
    STORED_COLUMNS,
    YEAR_AND_MONTH,
    file_checksums_sql,
    parse_timestamp_sql,
    csv_lines_sql,
    raw_bars_sql,
    file_statuses_sql,
)

LAND_SOURCE_SNAPSHOT = """
SELECT * REPLACE (nullif(date, '') AS date, nullif(ticker, '') AS ticker, nullif(name, '') AS name)
FROM source_history
"""

PUBLISH_MISSING_CHUNKS = f"""
SELECT *, {PERIOD_KEY} || '.csv' AS chunk_name FROM (
    SELECT * FROM {HISTORY}
    UNION ALL SELECT * FROM {REFRESH} ANTI JOIN {HISTORY} USING (year, month))
"""

EXPORT_TICKER_CHUNKS = f"""
SELECT ticker || '_' || {PERIOD_KEY} || '.csv' AS chunk_name, ticker, {PERIOD_KEY} AS period,
    count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT * FROM {HISTORY} WHERE ticker IS NOT NULL AND {AFTER_HIGH_WATER_MARK}
    QUALIFY rank() OVER (ORDER BY year, month) = 1)
GROUP BY ALL
"""

EXPORT_SORTED_SERIES = f"""
SELECT row_number() OVER (ORDER BY ticker, date, source_file) AS position, {STORED_COLUMNS}
FROM stored_bars
"""

LAKE_MANIFEST = f"""
SELECT *, count(*) OVER (PARTITION BY checksum) AS copies FROM {file_checksums_sql("lake_files")}
"""

READ_RAW_FILES = f"""
SELECT {BAR_COLUMNS}, {YEAR_AND_MONTH}, source_file FROM {raw_bars_sql("lake_files")}
"""

QUARANTINE_BAD_FILES = (
    f"SELECT file_name, status, line_count FROM {file_statuses_sql('lake_files')}"
)

INFER_RAW_SCHEMAS = rf"""
SELECT file_name, position::INT AS position, coalesce(header[position], '') AS column_name,
    CASE WHEN count(value) = 0 THEN 'string'
         WHEN count(value) = count(TRY_CAST(value AS BIGINT))
          AND bool_and(regexp_full_match(value, ' *[+-]?\d+ *')) THEN 'bigint'
         WHEN bool_and(regexp_full_match(value, {NUMBER_PATTERN})) THEN 'double'
         WHEN count(value) = count({parse_timestamp_sql("value")}) THEN 'timestamp'
         ELSE 'string' END AS inferred_type,
    count(*) - 1 - count(value) AS null_count
FROM (
    SELECT *, if(is_data, fields[position], NULL) AS value FROM (
        SELECT *, generate_subscripts(header, 1) AS position FROM (
            SELECT *, line > min(line) OVER (PARTITION BY file_name) AS is_data
            FROM {csv_lines_sql("lake_files")})))
GROUP BY ALL
"""
