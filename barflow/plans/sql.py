"""DuckDB reference SQL for the expected results of the batch job queries."""

from barflow.sql import (
    AFTER_HIGH_WATER_MARK,
    DEDUPLICATED_BATCH,
    FEATURE_COLUMNS,
    FIRST_RUN_TIMESTAMP,
    HISTORY,
    KEY,
    MERGED_BARS,
    PERIOD_KEY,
    REFRESH,
    SECOND_RUN_TIMESTAMP,
    STORED_COLUMNS,
    STORED_FEATURES,
    feature_table_sql,
    features_sql,
    raw_bars_sql,
    file_statuses_sql,
    deduplicate_sql,
)

_MONTHLY_FILES = deduplicate_sql(
    f"(SELECT *, {PERIOD_KEY} || '.csv' AS source_file FROM {HISTORY})"
)
_LAKE_BARS = deduplicate_sql(raw_bars_sql("lake_files"))
_IS_FIRST_MONTH = "rank() OVER (ORDER BY year, month) = 1"

DAILY_RUN = f"""
WITH due AS (SELECT * FROM {_MONTHLY_FILES} WHERE {AFTER_HIGH_WATER_MARK} QUALIFY {_IS_FIRST_MONTH}),
bars AS (
    SELECT {STORED_COLUMNS} FROM due
    UNION ALL SELECT {STORED_COLUMNS} FROM stored_bars ANTI JOIN due USING (source_file))
{feature_table_sql("bars")} SEMI JOIN due USING (source_file)
"""

FULL_BACKFILL = feature_table_sql(_MONTHLY_FILES)

INGEST_NEXT_MONTH = (
    f"SELECT * FROM {HISTORY} WHERE {AFTER_HIGH_WATER_MARK} QUALIFY {_IS_FIRST_MONTH}"
)

# Checksums of newly published months use Spark-specific hashes, which DuckDB cannot reproduce.
BACKLOG_WITHOUT_NEW_CHECKSUMS = f"""
SELECT *, false AS published, NULL::BIGINT AS row_count FROM month_ledger
UNION ALL
SELECT year, month, NULL, {FIRST_RUN_TIMESTAMP}, true, count(*) FROM {HISTORY} WHERE {AFTER_HIGH_WATER_MARK}
GROUP BY year, month
"""

INGEST_REVISED_MONTHS = f"""
WITH history AS {HISTORY}, refresh AS {REFRESH},
differing AS (
    SELECT DISTINCT year, month FROM (
        (FROM history EXCEPT ALL FROM refresh) UNION ALL (FROM refresh EXCEPT ALL FROM history))),
lake AS (
    SELECT *, 'kept' AS action FROM history ANTI JOIN refresh USING (year, month)
    UNION ALL
    SELECT *, CASE WHEN [year, month] NOT IN (SELECT [year, month] FROM history) THEN 'new'
                   WHEN [year, month] IN (SELECT [year, month] FROM differing) THEN 'changed'
                   ELSE 'unchanged' END
    FROM refresh)
SELECT year, month, action, count(*) AS row_count, sum(close) FILTER (isfinite(close)) AS close_sum,
    if(action IN ('new', 'changed'), {SECOND_RUN_TIMESTAMP}, {FIRST_RUN_TIMESTAMP}) AS processed_date
FROM lake GROUP BY year, month, action
"""

RESUME_INTERRUPTED_INGEST = f"""
SELECT year, month, {PERIOD_KEY} || '.csv' AS chunk_name, count(*) AS row_count,
    if(row_number() OVER (ORDER BY year, month) <= 2, {FIRST_RUN_TIMESTAMP}, {SECOND_RUN_TIMESTAMP}) AS processed_date
FROM {HISTORY} GROUP BY year, month
"""

TRANSFORM_FIRST_LOAD = feature_table_sql(_LAKE_BARS)

_PENDING_FILES_CTE = f"""
WITH loaded AS (
    SELECT file_name, checksum FROM {file_statuses_sql("lake_files")}
    ANTI JOIN file_ledger USING (file_name, checksum) WHERE status = 'ok'),
bars AS (
    SELECT {STORED_COLUMNS} FROM stored_bars ANTI JOIN loaded ON source_file = file_name
    UNION ALL SELECT {STORED_COLUMNS} FROM {_LAKE_BARS} SEMI JOIN loaded ON source_file = file_name)
"""

TRANSFORM_PENDING_FILES = f"{_PENDING_FILES_CTE} {feature_table_sql('bars')}"

RESUME_INTERRUPTED_TRANSFORM = f"""
{_PENDING_FILES_CTE}
SELECT *, (SELECT count(*) FROM bars WHERE source_file = file_name) AS row_count FROM (
    SELECT file_name, checksum, {FIRST_RUN_TIMESTAMP} AS processed_date FROM loaded
    UNION ALL SELECT * FROM file_ledger ANTI JOIN loaded USING (file_name))
"""

LOAD_LAKE_INTO_DATABASE = f"""
WITH offered AS (SELECT {STORED_COLUMNS} FROM {_LAKE_BARS}),
loaded AS (
    SELECT file_name, checksum FROM {file_statuses_sql("lake_files")}
    ANTI JOIN file_ledger USING (file_name, checksum)
    ANTI JOIN (FROM offered SEMI JOIN stored_bars USING ({KEY})) ON source_file = file_name
    WHERE status = 'ok'),
appended AS (FROM offered SEMI JOIN loaded ON source_file = file_name),
ledger AS (FROM loaded UNION ALL BY NAME FROM file_ledger ANTI JOIN loaded USING (file_name))
SELECT {FEATURE_COLUMNS}, checksum FROM (
    {feature_table_sql("stored_bars")}
    UNION ALL {feature_table_sql("(FROM stored_bars UNION ALL BY NAME FROM appended)")}
    SEMI JOIN appended USING ({KEY}))
LEFT JOIN ledger ON source_file = file_name
"""

RELOAD_CHANGED_FILES = f"""
WITH replaced AS (SELECT file_name FROM {file_statuses_sql("lake_updates")} WHERE status = 'ok'),
bars AS (
    SELECT * FROM {_LAKE_BARS} ANTI JOIN replaced ON source_file = file_name
    UNION ALL SELECT * FROM {deduplicate_sql(raw_bars_sql("lake_updates"))})
{feature_table_sql("bars")}
"""

_APPEND_CTE = f"""
WITH files AS (
    SELECT source_file, count(*) AS input_rows,
        CASE WHEN bool_or(date IS NULL OR ticker IS NULL) THEN 'null_key'
             WHEN bool_or(is_stored) THEN 'already_stored' ELSE 'appended' END AS status
    FROM incoming_bars LEFT JOIN (SELECT {KEY}, true AS is_stored FROM stored_bars) USING ({KEY})
    GROUP BY source_file),
bars AS (
    SELECT {STORED_COLUMNS} FROM stored_bars
    UNION ALL SELECT {STORED_COLUMNS} FROM {DEDUPLICATED_BATCH} JOIN files USING (source_file)
    WHERE status = 'appended')
"""

APPEND_INCOMING_FILES = f"""
{_APPEND_CTE}
SELECT source_file, status, input_rows,
    (SELECT count(*) FROM bars WHERE bars.source_file = files.source_file) AS table_rows
FROM files
"""


def _stale_column_sql(name: str) -> str:
    return f"""if(if(isfinite(was.{name}) AND isfinite(due.{name}),
        abs(was.{name} - due.{name}) > 1e-9 * (1 + abs(due.{name})),
        was.{name} IS DISTINCT FROM due.{name}), '{name}', NULL)"""


STALE_FEATURE_AUDIT = f"""
{_APPEND_CTE}
SELECT {KEY}, concat_ws(',', {_stale_column_sql("prev_close")}, {_stale_column_sql("daily_return")},
    if(was.trend_label <> due.trend_label, 'trend_label', NULL),
    {_stale_column_sql("ma10")}, {_stale_column_sql("ma20")}, {_stale_column_sql("volatility_10d")}) AS stale_columns
FROM {STORED_FEATURES} AS was JOIN {features_sql("bars")} AS due USING ({KEY})
WHERE stale_columns <> ''
"""

MERGE_INCOMING_BARS = feature_table_sql(MERGED_BARS)

PIECEWISE_LOAD = feature_table_sql("stored_bars")

ROLL_BACK_UNRECORDED_FILES = feature_table_sql(
    "stored_bars SEMI JOIN file_ledger ON source_file = file_name"
)
