"""Helpers for building small test tables and files. All tickers and prices are synthetic."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.operators.skew import BROADCAST_BYTES_CONF_KEY, TASK_ROWS_CONF_KEY
from barflow.schemas import STORED_BAR_SCHEMA
from barflow.sources.lake import Lake

# Simulate large data: a few dozen rows count as a hot key, and no table is broadcast.
LARGE_SCALE_SETTINGS = {
    TASK_ROWS_CONF_KEY: "25",
    BROADCAST_BYTES_CONF_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Output directory left by a finished task when the application is killed before the job commits.
KILLED_TASK_FOLDER = "_temporary/0/task_202001010000_0001_m_000000"


def utc(*fields: int) -> datetime:
    """Build a UTC datetime."""
    return datetime(*fields, tzinfo=UTC)


def make_daily_bars(
    closes: Iterable[float | None],
    ticker: str = "A",
    start: datetime = utc(2020, 1, 1),
    step_days: int = 1,
    **overrides,
) -> list[dict]:
    """Build one bar per close price. ``source_file`` defaults to one file per ticker and month."""
    bars = []
    for index, close in enumerate(closes):
        date = start + timedelta(days=index * step_days)
        source_file = f"{ticker}_{date:%Y-%m}.csv"
        bars.append(
            {"date": date, "ticker": ticker, "close": close, "source_file": source_file}
        )
    return [bar | overrides for bar in bars]


def make_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = STORED_BAR_SCHEMA
) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def collect_records(df: DataFrame, *sort_by: str) -> list[dict]:
    """Collect all rows as dictionaries sorted by ``sort_by``, with timestamps in UTC."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_by]
    )


def collect_by_ticker(bars: DataFrame) -> dict[str, list[dict]]:
    """Collect rows grouped by ticker and sorted by date and source file."""
    bars_by_ticker = defaultdict(list)
    for bar in collect_records(bars, "date", "source_file"):
        bars_by_ticker[bar["ticker"]].append(bar)
    return bars_by_ticker


def upload_files(lake: Lake, files: Mapping[str, str]) -> None:
    """Write files directly into the lake to simulate a vendor upload."""
    for name, content in files.items():
        path = Path(lake.root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())


def to_csv(bars: Iterable[dict]) -> str:
    """Format the date, close and ticker of each bar as raw CSV text."""
    lines = (f"{bar['date']},{bar['close']},{bar['ticker']}\n" for bar in bars)
    return "Date,Close,ticker\n" + "".join(lines)


def local_path(location: str | Path) -> Path:
    """Convert a location to a local path, stripping any ``file:`` scheme."""
    return Path(str(location).removeprefix("file:"))


def get_file_mtimes(location: str | Path) -> dict[str, int]:
    """Map every file under a directory to its modification time, to check that nothing changed."""
    root = local_path(location)
    files = (path for path in root.rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
