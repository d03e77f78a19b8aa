"""Shared SQL fragments for each package's ``sql`` module.

Those modules define the expected output of the named queries as DuckDB SQL over the input tables,
ignoring scalability. Tests compare each query with its reference SQL; Spark never runs this SQL.
"""

from collections.abc import Sequence

from barflow.schemas import BAR_SCHEMA, FEATURE_SCHEMA, STORED_BAR_SCHEMA

BAR_COLUMNS = ", ".join(BAR_SCHEMA.names)
STORED_COLUMNS = ", ".join(STORED_BAR_SCHEMA.names)
FEATURE_COLUMNS = ", ".join(FEATURE_SCHEMA.names)

KEY = "date, ticker, source_file"
SERIES_WINDOW = "WINDOW series AS (PARTITION BY ticker ORDER BY date, source_file)"
ORDER_BY_LATEST = "ORDER BY date DESC, source_file DESC"
UTC_DAY = "CAST(timezone('UTC', date) AS DATE)"
YEAR_AND_MONTH = f"year({UTC_DAY})::INT AS year, month({UTC_DAY})::INT AS month"
PERIOD_KEY = "printf('%04d-%02d', year, month)"
FIRST_RUN_TIMESTAMP = "TIMESTAMPTZ '2024-05-01 00:00:00+00'"
SECOND_RUN_TIMESTAMP = "TIMESTAMPTZ '2024-05-02 00:00:00+00'"
AFTER_HIGH_WATER_MARK = (
    "year * 100 + month > ALL (SELECT year * 100 + month FROM month_ledger)"
)

CANDLE_AGGREGATES = """
    first(open ORDER BY date, source_file) FILTER (isfinite(open)) AS open,
    max(high) FILTER (isfinite(high)) AS high,
    min(low) FILTER (isfinite(low)) AS low,
    last(close ORDER BY date, source_file) FILTER (isfinite(close)) AS close,
    sum(volume)::BIGINT AS volume,
    count(*) AS bar_count"""

NUMBER_PATTERN = r"' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *'"


def features_sql(
    bars: str,
    averages: Sequence[int] = (10, 20),
    volatility: int = 10,
    threshold: float = 0.1,
) -> str:
    """Build a subquery that adds trend features, year and month to ``bars``."""
    moving_averages = (
        f"avg(close) OVER (series ROWS {size - 1} PRECEDING) AS ma{size}"
        for size in averages
    )
    volatility_window = f"OVER (series ROWS {volatility - 1} PRECEDING)"
    return f"""(
        SELECT *, {", ".join(moving_averages)}, {YEAR_AND_MONTH},
            CASE WHEN daily_return > {threshold} THEN 'Uptrend'
                 WHEN daily_return < -{threshold} THEN 'Downtrend'
                 ELSE 'Neutral' END AS trend_label,
            CASE WHEN count(daily_return) {volatility_window} < 2 THEN NULL
                 WHEN bool_or(NOT isfinite(daily_return)) {volatility_window} THEN 'NaN'::DOUBLE
                 ELSE stddev_samp(if(isfinite(daily_return), daily_return, NULL)) {volatility_window}
            END AS volatility_{volatility}d
        FROM (
            SELECT *, (close - prev_close) / nullif(prev_close, 0) * 100 AS daily_return
            FROM (SELECT *, lag(close) OVER series AS prev_close FROM {bars} {SERIES_WINDOW}))
        {SERIES_WINDOW})"""


def feature_table_sql(bars: str) -> str:
    """Build the query for a feature table containing exactly ``bars``."""
    return f"SELECT {FEATURE_COLUMNS} FROM {features_sql(f'(SELECT {STORED_COLUMNS} FROM {bars})')}"


def deduplicate_sql(bars: str, *order_by: str) -> str:
    """Build a subquery keeping the top row per complete key, by descending ``order_by``, then values."""
    sort_columns = (*order_by, "open", "high", "low", "close", "volume", "name")
    order_clause = ", ".join(f"{name} DESC NULLS LAST" for name in sort_columns)
    return f"""(
        SELECT * FROM {bars} WHERE date IS NOT NULL AND ticker IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_clause}) = 1)"""


def parse_timestamp_sql(expr: str) -> str:
    """Build an expression that parses an ISO date string to a timestamp, or NULL if invalid."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    trimmed = f"trim({expr}, ' ')"
    return rf"""TRY_CAST(CASE
        WHEN starts_with({trimmed}, '0000') THEN NULL
        WHEN regexp_full_match({trimmed}, '{date_pattern}') THEN {trimmed} || ' 00:00:00Z'
        WHEN regexp_full_match({trimmed}, '{date_pattern}{time_pattern}') THEN {trimmed} || 'Z'
        WHEN regexp_full_match({trimmed}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)') THEN {trimmed}
        END AS TIMESTAMPTZ)"""


def parse_source_rows_sql(source_table: str) -> str:
    """Build a subquery of source rows with a valid date, adding year and month."""
    return f"""(
        SELECT *, {YEAR_AND_MONTH} FROM (
            SELECT * REPLACE (
                {parse_timestamp_sql("date")} AS date,
                nullif(ticker, '') AS ticker, nullif(name, '') AS name)
            FROM {source_table})
        WHERE date IS NOT NULL)"""


def file_checksums_sql(files: str) -> str:
    """Build a subquery of the size and checksum of each CSV file in the ``files`` table."""
    return f"""(
        SELECT file_name, strlen(content) AS size_bytes, md5(content) AS checksum
        FROM {files} WHERE ends_with(file_name, '.csv'))"""


def csv_lines_sql(files: str) -> str:
    """Build a subquery of non-empty CSV lines with ``line`` number, ``fields`` and ``header``."""
    field_pattern = """'("(?:[^"]|"")*"|[^,]*),'"""
    unquoted = """if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)"""
    return rf"""(
        SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY line) AS header FROM (
            SELECT file_name, line, [
                nullif({unquoted}, '') FOR field IN regexp_extract_all(text || ',', {field_pattern}, 1)
            ] AS fields
            FROM (
                SELECT file_name, unnest(texts) AS text, generate_subscripts(texts, 1) AS line
                FROM (
                    SELECT file_name,
                        regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n')
                            AS texts
                    FROM {files} WHERE ends_with(file_name, '.csv')))
            WHERE text <> ''))"""


def _validated_lines_sql(files: str) -> str:
    def field_sql(name: str) -> str:
        return f"fields[list_position(names, '{name}')]"

    price_columns = ("open", "high", "low", "close")
    invalid_prices = (
        f"NOT regexp_full_match({field_sql(name)}, {NUMBER_PATTERN})"
        for name in price_columns
    )
    volume = f"TRY_CAST({field_sql('volume')} AS DECIMAL(38, 19))"
    return f"""(
        SELECT *, min(fault) OVER (PARTITION BY source_file) AS file_fault FROM (
            SELECT file_name AS source_file, is_data, {parse_timestamp_sql(field_sql("date"))} AS date,
                {", ".join(f"TRY_CAST({field_sql(name)} AS DOUBLE) AS {name}" for name in price_columns)},
                if(regexp_full_match({field_sql("volume")}, {NUMBER_PATTERN}) AND {volume} % 1 = 0,
                   TRY_CAST({volume} AS BIGINT), NULL) AS volume,
                if(list_contains(names, 'ticker'), {field_sql("ticker")},
                   nullif(regexp_extract(file_name, '(?:^|/)([^/_]*)_[^/]*$', 1), '')) AS ticker,
                {field_sql("name")} AS name,
                CASE WHEN NOT list_contains(names, 'date') OR list_unique(names) < len(names)
                       OR NOT list_has_all({[*BAR_SCHEMA.names, "year", "month"]}, names) THEN 1
                     WHEN ticker IS NULL THEN 2
                     WHEN NOT is_data THEN 5
                     WHEN date IS NULL THEN 3
                     WHEN {" OR ".join(invalid_prices)}
                       OR ({field_sql("volume")} IS NOT NULL AND volume IS NULL) THEN 4
                     ELSE 5 END AS fault
            FROM (
                SELECT *, [lower(title) FOR title IN header] AS names,
                    line > min(line) OVER (PARTITION BY file_name) AS is_data
                FROM {csv_lines_sql(files)})))"""


def file_statuses_sql(files: str) -> str:
    """Build a subquery of each CSV file's ``checksum``, ``status`` and ``line_count``."""
    return f"""(
        SELECT file_name, checksum,
            ['bad_header', 'no_ticker', 'bad_date', 'bad_number', 'ok'][coalesce(min(fault), 1)]
                AS status,
            count(*) FILTER (is_data) AS line_count
        FROM {file_checksums_sql(files)} LEFT JOIN {_validated_lines_sql(files)} ON file_name = source_file
        GROUP BY ALL)"""


def raw_bars_sql(files: str) -> str:
    """Build a subquery of typed data rows from the valid CSV files."""
    lines = _validated_lines_sql(files)
    return f"(SELECT {STORED_COLUMNS} FROM {lines} WHERE is_data AND file_fault = 5)"


STORED_FEATURES = features_sql("stored_bars")
HISTORY = parse_source_rows_sql("source_history")
REFRESH = parse_source_rows_sql("source_refresh")
DEDUPLICATED_BATCH = deduplicate_sql("incoming_bars", "arrived_at")

MERGED_BARS = f"""(
    SELECT {STORED_COLUMNS}, false AS is_new FROM stored_bars ANTI JOIN {DEDUPLICATED_BATCH} USING ({KEY})
    UNION ALL SELECT {STORED_COLUMNS}, true FROM {DEDUPLICATED_BATCH})"""

DAY_RETURNS = f"""(
    SELECT ticker, day, close, (close - earlier) / earlier * 100 AS day_return FROM (
        SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY day) AS earlier FROM (
            SELECT ticker, {UTC_DAY} AS day, last(close ORDER BY date, source_file) AS close
            FROM stored_bars WHERE isfinite(close) AND close > 0 GROUP BY ALL))
    WHERE earlier IS NOT NULL)"""
