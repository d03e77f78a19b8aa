"""Small input tables that cover as many edge cases as possible.

All tickers, names, prices and corrupted files are synthetic test data.
"""

import math
from datetime import UTC, datetime, timedelta, timezone
from hashlib import md5
from itertools import groupby
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barflow.schemas import BAR_SCHEMA, PRICE_COLUMNS
from barflow.sources.dataset import TABLE_SCHEMAS

START = datetime(2023, 6, 1, tzinfo=UTC)
STORED_UNTIL = datetime(2023, 11, 1, tzinfo=UTC)
END = datetime(2024, 1, 15, tzinfo=UTC)

TICKERS = (
    "ACME",
    "acme",
    " ACME",
    "007",
    "^I X+",
    "O'Å%2F",
    "",
    "HOT",
    "FLAT",
    "RARE",
    "ONCE",
)
COMPANY_NAMES = (
    None,
    "",
    "  ",
    'Acme, "B" Inc.',
    " padded ",
    "back\\slash\\",
    "二\n行",
    "a\r\nb",
    "#c\rd",
)
EDGE_CASE_PRICES = (None, None, 0.0, -3.0, math.nan, math.inf, -math.inf, 1e7)
BAD_DATES = (
    None,
    "",
    "  ",
    "n/a",
    "Date",
    "2023-02-30",
    "2023-6-5",
    "0000-01-01",
    "06/05/2023",
    " 12/31/2023 ",
    "6/5/2023",
    "02/30/2023",
    "2023-06-05 24:00:00",
    "2023-06-05 10:00",
    "2023-06-05Z",
    "2023-06-05 10:00:00 UTC",
    "2023-06-05\n",
)

EDGE_CASE_FILES = {
    "empty.csv": "",
    "blank.csv": "\ufeff\r\n\n",
    "page.csv": "<html>Too many requests</html>\n",
    "notes.txt": "Date,Close,ticker\n2023-07-03,1,TXT\n",
    "UPPER_1.CSV": "Date,Close\n2023-07-03,1\n",
    "HEAD_only.csv": "Date,Close",
    "headonly.csv": "Date,Close\n",
    "_hidden.csv": "Date,Close,ticker\n2023-07-03,1,ACME\n",
    "_nameless.csv": "Date,Close\n2023-07-03,1\n",
    "_desk/.dot.csv": "Date,Close,ticker\n2023-07-04,2,ACME\n",
    "a/b/c/d/^G SPC+%41_1.csv": '\ufeff\r\nCLOSE,"date"\r\n\r\n 1e2 ,2023-07-03\r\n.5,2023-07-05',
    "a/X_1.csv": 'Date,Close,Volume,name\n2023-07-03,NaN,100.0,"a,""b"""\n2023-07-05,"",1e2,x,y\n',
    "b/X_1.csv": 'Date,Close,Volume,name\n2023-07-03,NaN,100.0,"a,""b"""\n2023-07-05,"",1e2,x,y\n',
    "Å [1]:{2}#?_1.csv": "Date,Close\n2023-07-03,1\n",
    "SHORT_1.csv": "Date,Open,Close\n2023-07-03\n2023-07-03,-Infinity\n2023-07-03,+4.,5\n",
    "TWICE_1.csv": "Date,Close,close\n2023-07-03,1,1\n",
    "EXTRA_1.csv": "Date,Adj Close\n2023-07-03,1\n",
    "PAD_1.csv": "Date, Close,\n2023-07-03,1,\n",
    "NODATE_1.csv": "Close\n1\n",
    "gap.csv": "Date,Close,ticker\n2023-07-03,1,A\njunk,x,\n",
    "DAY_1.csv": "Date,Close\n2023-07-03,x\n2023-02-30,1\n",
    "SPACES_1.csv": "Date,Close\n2023-07-03,1\n \n",
    "HEX_1.csv": "Date,Close\n2023-07-03,1d\n",
    "HALF_1.csv": "Date,Volume\n2023-07-03,100.5\n",
    "HUGE_1.csv": "Date,Volume\n2023-07-03,9223372036854775808\n",
    "ALONE_1.csv": "Date,Close,ticker\n2022-01-31,5,ACME\n",
}

EDGE_CASE_UPDATES = {
    "ALONE_1.csv": "Date,Close,ticker\n",
    "DAY_1.csv": "Date,Close\n2023-07-03,1\n",
    "a/X_1.csv": "<html>Gone</html>",
    "b/X_1.csv": EDGE_CASE_FILES["b/X_1.csv"],
    "empty.csv": "Date,Close,ticker\n2023-07-03,1,FILLED\n",
    "_hidden.csv": "Date,Close,ticker\n2023-07-03,9,ACME\n",
    "_later.csv": "Date,Close,ticker\n2023-05-03,3,ACME\n",
    "RARE_early.csv": "Date,Close\n2021-12-31 23:00:00-05:00,50\n",
}


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``output_dir``. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write a full set of edge-case input tables to ``output_dir``."""
    rng = Random(seed)
    bars = [bar for ticker in TICKERS for bar in _generate_bars(rng, ticker)]
    old_bars = [bar for bar in bars if bar["date"] < STORED_UNTIL]
    new_bars = [bar for bar in bars if bar["date"] >= STORED_UNTIL]
    resent = [
        {**_restate_bar(rng, bar), "source_file": f"resent/{bar['source_file']}"}
        for bar in rng.sample(old_bars, 40)
    ]
    files = {**_to_csv_files(old_bars), **EDGE_CASE_FILES}
    restated = [_restate_bar(rng, bar) for bar in old_bars if bar["date"].month == 8]
    return write_tables(
        output_dir,
        stored_bars=[bar for bar in old_bars if rng.random() < 0.95] + resent,
        incoming_bars=_generate_incoming_bars(rng, new_bars + rng.sample(old_bars, 25)),
        source_history=_generate_source_rows(rng, bars),
        source_refresh=_generate_source_rows(rng, _generate_refreshed_bars(rng, bars)),
        lake_files=_build_lake_rows(files),
        lake_updates=_build_lake_rows(
            {
                **_to_csv_files(new_bars),
                **_to_csv_files(restated[::2]),
                **EDGE_CASE_UPDATES,
            }
        ),
        file_ledger=_generate_file_ledger(rng, files),
        month_ledger=[
            {
                "year": 2023,
                "month": month,
                "checksum": checksum,
                "processed_date": processed_at,
            }
            for month, checksum, processed_at in (
                (6, None, END),
                (8, "abc", START),
                (9, "", START),
            )
        ],
    )


def _generate_timestamps(rng: Random, ticker: str) -> list[datetime]:
    span = END - START
    if ticker == "HOT":
        return sorted({START + span * rng.random() for _ in range(600)})
    days = [
        START + timedelta(days=day, hours=5 * (len(ticker) % 2))
        for day in range(span.days)
    ]
    weekdays = [day for day in days if day.weekday() < 5]
    with_gap = weekdays[:20] + weekdays[55:]
    return {"RARE": weekdays[::17], "ONCE": weekdays[:1], "007": with_gap}.get(
        ticker, weekdays
    )


def _generate_bars(rng: Random, ticker: str) -> list[dict]:
    price, bars = 100.0, []
    for index, date in enumerate(_generate_timestamps(rng, ticker)):
        price *= 1 if ticker == "FLAT" else math.exp(rng.gauss(0, 0.02))
        bar = {name: round(price + rng.uniform(-1, 1), 2) for name in PRICE_COLUMNS}
        bar["close"] = None if ticker == "acme" and 30 < index < 56 else round(price, 2)
        if rng.random() < 0.1:
            bar[rng.choice(PRICE_COLUMNS)] = rng.choice(EDGE_CASE_PRICES)
        shares_names = ticker in ("ACME", "HOT")
        bars.append(
            bar
            | {
                "date": date,
                "volume": rng.choice((None, 0, -1, 2**33, 100, 12_345)),
                "ticker": ticker,
                "name": rng.choice(
                    COMPANY_NAMES
                    if shares_names
                    else (*COMPANY_NAMES[:3], f"{ticker} Ltd")
                ),
                "source_file": f"feed {TICKERS.index(ticker) % 6}/{date:%Y-%m}.csv",
            }
        )
    return bars


def _restate_bar(rng: Random, bar: dict) -> dict:
    return {
        **bar,
        "close": rng.choice((bar["close"], bar["close"], None, 99.5, 101.25)),
    }


def _generate_incoming_bars(rng: Random, bars: list[dict]) -> list[dict]:
    resent = [_restate_bar(rng, bar) for bar in rng.choices(bars, k=150)]
    null_key_bars = [{**bars[0], name: None} for name in ("date", "date", "ticker")]
    return [
        {**bar, "arrived_at": END + timedelta(hours=rng.randrange(3))}
        for bar in [*bars, *resent, *null_key_bars, {**bars[1], "ticker": "UNKNOWN"}]
    ]


def _generate_refreshed_bars(rng: Random, bars: list[dict]) -> list[dict]:
    after_june = [bar for bar in bars if bar["date"].month != 6]
    refreshed = [
        _restate_bar(rng, bar) if bar["date"].month == 8 else bar for bar in after_june
    ]
    duplicates = [bar for bar in refreshed if bar["date"].month == 9][:1]
    return [
        *refreshed,
        *duplicates,
        *duplicates,
        {**bars[0], "date": END + timedelta(days=60)},
    ]


def _format_date_randomly(rng: Random, date: datetime) -> str:
    tz = timezone(timedelta(minutes=rng.choice((-300, 0, 330))))
    naive_iso = date.replace(tzinfo=None).isoformat(rng.choice(" T"))
    return rng.choice(
        (date.astimezone(tz).isoformat(), f" {naive_iso} ", f"{naive_iso}Z")
    )


def _generate_source_rows(rng: Random, bars: list[dict]) -> list[dict]:
    conflicting = [{**bar, "open": 1.0} for bar in bars if bar["date"].month == 10][:9]
    rows = [
        {**bar, "date": _format_date_randomly(rng, bar["date"])}
        for bar in bars + conflicting
    ]
    bad_date_rows = [{**conflicting[0], "date": date} for date in BAD_DATES]
    null_ticker = {
        **conflicting[0],
        "date": "2023-10-09T23:59:59.1234567891-00:30",
        "ticker": None,
    }
    return rng.sample(rows, len(rows)) + [
        *bad_date_rows,
        null_ticker,
        null_ticker,
        {},
        {},
    ]


def _to_csv_files(bars: list[dict]) -> dict[str, str]:
    columns = [name for name in BAR_SCHEMA.names if name != "name"]

    def to_csv_line(bar: dict) -> str:
        text = ",".join("" if bar[name] is None else str(bar[name]) for name in columns)
        return text.replace("nan", "NaN").replace("inf", "Infinity")

    def get_source_file(bar: dict) -> str:
        return bar["source_file"]

    bars_with_ticker = sorted(
        (bar for bar in bars if bar["ticker"]), key=get_source_file
    )
    return {
        name: "\n".join([",".join(columns), *map(to_csv_line, rows)])
        for name, rows in groupby(bars_with_ticker, get_source_file)
    }


def _build_lake_rows(files: dict[str, str]) -> list[dict]:
    return [
        {"file_name": name, "modified_at": END, "content": files[name]}
        for name in files
    ]


def _generate_file_ledger(rng: Random, files: dict[str, str]) -> list[dict]:
    versions = {name: rng.choice((text, text, "older")) for name, text in files.items()}
    return [
        {
            "file_name": name,
            "checksum": md5(text.encode()).hexdigest(),
            "processed_date": END,
        }
        for name, text in {**versions, "expired.csv": ""}.items()
        if name not in EDGE_CASE_FILES and rng.random() < 0.8
    ]
