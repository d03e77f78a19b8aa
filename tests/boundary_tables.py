"""Synthetic input tables with ties and values exactly on thresholds."""

from datetime import timedelta
from pathlib import Path

from tests.awkward_tables import write_tables
from tests.builders import make_daily_bars, utc

_ONE_MICROSECOND = timedelta(microseconds=1)


def write_boundary_tables(output_dir: Path) -> str:
    """Write stored and incoming bars with one boundary case or tie per ticker."""
    stored = [
        # Twelve tickers tie for the top ten, and also tie on volatility rank.
        *(
            bar
            for n in range(12)
            for bar in make_daily_bars([100.0, 125.0, 100.0], f"TIE{n}")
        ),
        *make_daily_bars([1000.0, 999.0, 1000.0, 1001.0], "TENTH"),
        *make_daily_bars([8.0, 8.0, 4.0, 8.0, 4.0, 16.0, 8.0], "EQUAL FALLS"),
        *make_daily_bars([1.0, 2.0], "GAP", step_days=4),
        *make_daily_bars([3.0], "GAP", utc(2020, 1, 9) + _ONE_MICROSECOND),
        # The moving averages touch and diverge again before the actual crossover.
        *make_daily_bars([10.0] * 19 + [12.0] * 21 + [14.0] * 2 + [2.0] * 25, "TOUCH"),
        *(
            bar
            for days in (20, 21, 22)
            for bar in make_daily_bars(
                [50.0 + day * day % 7 for day in range(days)], f"DAYS{days}"
            )
        ),
        *make_daily_bars(
            [5.0], "THOUSANDTH", utc(2020, 4, 1) - _ONE_MICROSECOND, volume=10
        ),
        *make_daily_bars([5.0], "TINY", utc(2020, 3, 31), volume=4),
        *make_daily_bars([5.0, None], "REST", utc(2020, 3, 31), volume=9986),
    ]
    touch_bars = [bar for bar in stored if bar["ticker"] == "TOUCH"]
    incoming = [
        {
            **touch_bars[0],
            "close": 11.0,
            "arrived_at": touch_bars[0]["date"] + timedelta(days=1),
        },
        {
            **touch_bars[40],
            "arrived_at": touch_bars[40]["date"] + timedelta(days=7) + _ONE_MICROSECOND,
        },
        {
            **touch_bars[40],
            "close": None,
            "arrived_at": touch_bars[40]["date"] + timedelta(days=7) + _ONE_MICROSECOND,
        },
        *make_daily_bars(
            [2.0],
            " tenth",
            open=1.0,
            low=1.0,
            high=2.0,
            volume=0,
            arrived_at=utc(2020, 2, 1),
        ),
        # More deliveries than a single merge step handles, arriving out of date order.
        *(
            {**bar, "arrived_at": utc(2021, 1, 1) + timedelta(hours=day * 37 % 151)}
            for day, bar in enumerate(
                make_daily_bars(map(float, range(1, 151)), "BUSY")
            )
        ),
    ]
    return write_tables(output_dir, stored_bars=stored, incoming_bars=incoming)
