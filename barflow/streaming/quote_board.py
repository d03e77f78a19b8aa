"""An incrementally updated table of each ticker's latest close and features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from barflow.features.history import get_latest_rows, with_tail_features
from barflow.operators.columns import conform_to_schema
from barflow.operators.keys import deduplicate
from barflow.operators.ranking import get_top_n_per_group
from barflow.schemas import (
    FEATURE_SCHEMA,
    INCOMING_BAR_SCHEMA,
    INT,
    PRICE_COLUMNS,
    SERIES_ORDER,
    build_schema,
)
from barflow.session import checkpointed
from barflow.streaming.runs import for_each_batch
from barflow.warehouse.catalog import Warehouse

QUOTE_COLUMNS = (
    "date",
    "source_file",
    "close",
    "prev_close",
    "daily_return",
    "trend_label",
    "ma10",
    "ma20",
    "volatility_10d",
)

# Volume and name are omitted because they only break ties between versions with the same close.
_TAIL_BAR_SCHEMA = StructType(
    [
        INCOMING_BAR_SCHEMA[name]
        for name in (*SERIES_ORDER, "arrived_at", *PRICE_COLUMNS)
    ]
)
_QUOTE_SCHEMA = StructType(
    [FEATURE_SCHEMA[name] for name in ("ticker", *QUOTE_COLUMNS)]
)
_LATEST_QUOTES_SCHEMA = build_schema(
    _QUOTE_SCHEMA, tail=ArrayType(_TAIL_BAR_SCHEMA), revision=INT, shard=INT
)


class LatestQuotesTable:
    """The ``latest_quotes`` table: a versioned row per ticker that holds its last 20 bars.

    Bars are upserted but never deleted, so older bars are never needed again. Updates are
    idempotent, never scan the full history, and append rows only for the tickers in the batch.
    The table is compacted once superseded revisions outnumber the tickers, which keeps amortized
    write amplification low. ``num_shards`` must not change after the table is created.
    """

    def __init__(self, warehouse: Warehouse, num_shards: int = 8):
        self._shards = num_shards
        self.table = warehouse.table(
            "latest_quotes", _LATEST_QUOTES_SCHEMA, ["shard"], ["ticker"]
        )

    def read(self) -> DataFrame:
        """Return each ticker's latest bar with its features."""
        return self.current().select(_QUOTE_SCHEMA.names)

    def current(self, tickers: DataFrame | None = None) -> DataFrame:
        """Return the latest revision per ticker, optionally filtered to ``tickers``."""
        df = self.table.read()
        if tickers is not None:
            df = df.join(tickers, "ticker", "left_semi")
        return get_top_n_per_group(df, ["ticker"], [desc("revision")], 1, "place").drop(
            "place"
        )

    def start_from(self, history: DataFrame) -> None:
        """Bootstrap the table from stored history.

        Stored rows have no arrival time, so any streamed row with the same key takes precedence.
        """
        self.update(
            get_latest_rows(conform_to_schema(history, INCOMING_BAR_SCHEMA)).drop(
                "recency"
            )
        )

    def follow(self, stream: DataFrame, checkpoint_dir: str) -> None:
        """Apply all available micro-batches of ``stream`` since the last checkpoint, then stop."""
        for_each_batch(stream, checkpoint_dir, self.update)

    def update(self, batch: DataFrame) -> None:
        """Upsert the row of each ticker in ``batch``. Rows without a date or ticker are ignored."""
        deduplicated = deduplicate(batch.select("ticker", *_TAIL_BAR_SCHEMA.names))
        incoming = checkpointed(get_latest_rows(deduplicated).drop("recency"))
        self.table.finish_rewrite()
        agg_exprs = count_distinct("ticker"), count("*"), zeroifnull(F.max("revision"))
        ticker_count, row_count, max_revision = (
            self.table.read().agg(*agg_exprs).first()
        )
        if row_count > 2 * ticker_count:
            self.table.rewrite(self.current())
        existing = self.current(incoming)
        candidates = existing.select("ticker", inline("tail")).unionByName(incoming)
        tail_features = with_tail_features(
            get_latest_rows(deduplicate(candidates.repartition("ticker")))
        )
        quotes = tail_features.groupBy("ticker").agg(
            min_by(struct(*QUOTE_COLUMNS), "recency").alias("quote"),
            sort_array(collect_list(struct(*_TAIL_BAR_SCHEMA.names))).alias("tail"),
        )
        shard = pmod(xxhash64("ticker"), lit(self._shards)).alias("shard")
        updates = quotes.select("ticker", "quote.*", "tail", shard)
        self.table.append(updates.withColumn("revision", lit(max_revision + 1)))
