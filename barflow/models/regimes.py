"""Calm and turbulent regime detection with a two-state hidden Markov model (Hamilton, 1989).

Returns are normalized by each ticker's typical absolute return, so one model covers all tickers.
Emissions follow Student's t, whose heavy tails make the model robust to bad ticks. Series are split
into blocks of bounded length, each summarized by a 2x2 transfer matrix. A block depends on the
others only through the prefix and suffix products of those matrices, so inference is exact at any
block size. Each Baum-Welch iteration processes all blocks in parallel and aggregates nine
statistics, which are used to re-estimate the model.
"""

from collections.abc import Iterable, Iterator
from itertools import product
from math import ceil, lgamma, log, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    floor,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from barflow.features.trend import add_returns
from barflow.functions.numbers import finite_or_null
from barflow.operators import folds
from barflow.operators.scans import with_exclusive_scan
from barflow.operators.series import Series
from barflow.operators.skew import lookup_join
from barflow.schemas import BAR_KEY, DOUBLE, SERIES_ORDER, build_schema
from barflow.session import checkpointed

CALM, TURBULENT = "calm", "turbulent"
BLOCK_ROWS = 512
DEGREES_OF_FREEDOM = 8

# Squared scales of the normalized returns. The lower bound prevents long runs of zero returns from
# collapsing a regime's variance to zero.
_PRIOR_SPREADS, _MIN_SPREAD = (2.0, 12.0), 0.05
_IDENTITY_MATRIX = [1.0, 0.0, 0.0, 1.0]

# Bounds memory use: inference needs about 200 bytes per bar, including padding.
_MAX_BARS_PER_BATCH = 250_000

_STATISTICS = (
    "log_likelihood",
    *(f"{src}_to_{dst}" for src in (CALM, TURBULENT) for dst in (CALM, TURBULENT)),
    *(
        f"{regime}_{stat}"
        for stat in ("bars", "squares")
        for regime in (CALM, TURBULENT)
    ),
)


class ReturnBlocks(NamedTuple):
    """Blocks of consecutive bars packed into arrays, and the maximum block count per ticker."""

    rows: DataFrame
    longest: int


class RegimeModel(NamedTuple):
    """HMM transition probabilities and each regime's squared scale, with calm at index 0.

    Methods take normalized ``returns`` with shape (time steps, blocks). NaN marks a missing return,
    or padding where ``mask`` is false. Only a ticker's last block is padded.
    """

    transitions: np.ndarray
    spreads: np.ndarray

    def transfers(self, returns: np.ndarray) -> np.ndarray:
        """Compute each block's transfer matrix: scaled P(returns, last state | preceding state)."""
        matrices = np.tile(np.eye(2), (returns.shape[1], 1, 1))
        for likelihood in self._evidence(returns)[0]:
            matrices = matrices @ self.transitions * likelihood[:, None]
            matrices /= matrices.sum(axis=(1, 2), keepdims=True)
        return matrices

    def infer(
        self,
        returns: np.ndarray,
        mask: np.ndarray,
        prefix: np.ndarray,
        suffix: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return per-bar state posteriors and the ``_STATISTICS`` values.

        ``prefix`` and ``suffix`` are the products of the transfer matrices before and after each
        block. The state before a ticker's first bar is drawn from the stationary distribution.
        """
        emissions, log_factor, squares = self._evidence(returns)
        alpha = np.empty((len(returns) + 1, *emissions.shape[1:]))
        scales = np.empty_like(emissions)
        initial_alpha = self.transitions[[1, 0], [0, 1]] @ prefix
        alpha[0] = initial_alpha / initial_alpha.sum(axis=1, keepdims=True)
        for step, likelihood in enumerate(emissions):
            joint = alpha[step] @ self.transitions * likelihood
            scales[step] = joint.sum(axis=1, keepdims=True)
            alpha[step + 1] = joint / scales[step]

        emissions /= scales
        beta = np.empty_like(emissions)
        final_beta = suffix.sum(axis=2)
        beta[-1] = final_beta / (alpha[-1] * final_beta).sum(axis=1, keepdims=True)
        for step in range(len(returns) - 1, 0, -1):
            beta[step - 1] = (emissions[step] * beta[step]) @ self.transitions.T

        posteriors = alpha[1:] * beta
        weighted_beta = emissions * beta * mask[..., None]
        # Exclude the transition into a ticker's first bar, identified by a diagonal prefix product.
        weighted_beta[0] *= prefix[:, 0, 1:] > 0
        transition_counts = self.transitions * (
            alpha[:-1].reshape(-1, 2).T @ weighted_beta.reshape(-1, 2)
        )
        totals = [
            (posteriors * x).sum(axis=(0, 1))
            for x in (~np.isnan(returns)[..., None], squares)
        ]
        log_likelihood = np.log(scales[..., 0]).sum() + log_factor
        return posteriors, np.concatenate(
            [[log_likelihood], transition_counts.ravel(), *totals]
        )

    @classmethod
    def estimate(cls, statistics: np.ndarray) -> "RegimeModel":
        """Estimate the model from the aggregated statistics with light smoothing (M-step)."""
        transition_counts = statistics[1:5].reshape(2, 2) + 1
        bar_counts, sum_squares = statistics[5:].reshape(2, 2)
        squared_scales = np.maximum(
            (sum_squares + _PRIOR_SPREADS) / (bar_counts + 1), _MIN_SPREAD
        )
        order = np.argsort(squared_scales)
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        return cls(transitions[np.ix_(order, order)], squared_scales[order])

    def _evidence(self, returns: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        """Return scaled emission densities, the total log scaling, and weighted squared returns."""
        dof = DEGREES_OF_FREEDOM
        is_observed = ~np.isnan(returns)[..., None]
        with np.errstate(divide="ignore"):
            log_squares = 2 * np.log(np.abs(np.nan_to_num(returns)))[..., None]
        log_term = np.logaddexp(0, log_squares - np.log(dof * self.spreads))
        log_norm = lgamma((dof + 1) / 2) - lgamma(dof / 2) - log(dof * pi) / 2
        log_density = is_observed * (
            log_norm - (np.log(self.spreads) + (dof + 1) * log_term) / 2
        )
        max_log_density = log_density.max(axis=2, keepdims=True)
        weighted_squares = -(dof + 1) * self.spreads * np.expm1(-log_term)
        return (
            np.exp(log_density - max_log_density),
            max_log_density.sum(),
            weighted_squares,
        )


INITIAL_MODEL = RegimeModel(
    np.array([[0.97, 0.03], [0.08, 0.92]]), np.array(_PRIOR_SPREADS)
)


def label_regimes(
    bars: DataFrame, model: RegimeModel | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute each bar's return, ``regime`` and posterior probability ``p_turbulent``.

    If no ``model`` is given, one is fitted to the bars. Labels use both past and future bars, so
    they are retrospective and must not be treated as forecasts.
    """
    blocks = build_return_blocks(bars, block_rows)
    model = model or fit_regimes(blocks)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            returns, mask = _pad_return_blocks(
                batch["daily_return"], batch["typical_move"]
            )
            posteriors, _ = model.infer(
                returns, mask, *_extract_transfer_products(batch)
            )
            p_turbulent = posteriors[..., 1].T[mask.T].clip(0, 1)
            offsets = np.concatenate([[0], mask.sum(axis=0).cumsum()])
            yield batch.append_column(
                "p_turbulent", pa.ListArray.from_arrays(offsets, p_turbulent)
            )

    blocks_df = _with_transfer_products(blocks, model)
    schema = build_schema(blocks_df.schema, p_turbulent=ArrayType(DOUBLE))
    scored_df = blocks_df.mapInArrow(score_batches, schema)
    exploded_bars = inline(arrays_zip(*SERIES_ORDER, "daily_return", "p_turbulent"))
    regime = when(col("p_turbulent") > 0.5, TURBULENT).otherwise(CALM).alias("regime")
    return scored_df.select("ticker", exploded_bars).select(
        *BAR_KEY, "daily_return", regime, "p_turbulent"
    )


def build_return_blocks(bars: DataFrame, block_rows: int = BLOCK_ROWS) -> ReturnBlocks:
    """Pack each ticker's bars into blocks of up to ``block_rows`` bars.

    Each block includes its ticker's ``typical_move`` and ``last`` block index.
    """
    series = Series(bars, before=1)
    numbered_df = series.running(
        add_returns(series.rows, series.window), place=folds.total(lit(1))
    )
    array_columns = (*SERIES_ORDER, "daily_return")
    sorted_bars = sort_array(collect_list(struct(*array_columns)))
    log_abs_return = F.log(F.abs(finite_or_null("daily_return")))
    blocks_df = checkpointed(
        numbered_df.groupBy(
            "ticker", floor((col("place") - 1) / block_rows).alias("block")
        ).agg(
            *(sorted_bars[name].alias(name) for name in array_columns),
            F.sum(log_abs_return).alias("log_sum"),
            count(log_abs_return).alias("moves"),
        )
    )
    # Use the geometric mean of the non-zero absolute returns, which is robust to a few bad ticks.
    scale = coalesce(exp(try_divide(F.sum("log_sum"), F.sum("moves"))), lit(1.0))
    ticker_stats = checkpointed(
        blocks_df.groupBy("ticker").agg(
            scale.alias("typical_move"), F.max("block").alias("last")
        )
    )
    joined_df = lookup_join(blocks_df, ticker_stats, ["ticker"]).drop(
        "log_sum", "moves"
    )
    return ReturnBlocks(checkpointed(joined_df), ceil(series.longest / block_rows))


def fit_regimes(
    blocks: ReturnBlocks, max_iterations: int = 30, tolerance: float = 1e-4
) -> RegimeModel:
    """Run Baum-Welch until the log likelihood per bar improves by less than ``tolerance``.

    The first stage treats each block as an independent series to avoid shuffles. It only provides
    a warm start; the final model comes from iterating over the full series.
    """
    model = INITIAL_MODEL
    independent_blocks = ReturnBlocks(blocks.rows.withColumn("last", lit(0)), 1)
    for train_blocks in (
        (independent_blocks, blocks) if blocks.longest > 1 else (blocks,)
    ):
        prev_log_likelihood = -np.inf
        for _ in range(max_iterations):
            statistics = _compute_expected_statistics(train_blocks, model)
            model = RegimeModel.estimate(statistics)
            mean_log_likelihood = statistics[0] / max(statistics[5:7].sum(), 1)
            if mean_log_likelihood - prev_log_likelihood < tolerance:
                break
            prev_log_likelihood = mean_log_likelihood
    return model


def _compute_expected_statistics(
    blocks: ReturnBlocks, model: RegimeModel
) -> np.ndarray:
    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            returns_and_mask = _pad_return_blocks(
                batch["daily_return"], batch["typical_move"]
            )
            statistics = model.infer(
                *returns_and_mask, *_extract_transfer_products(batch)
            )[1]
            yield pa.record_batch(list(statistics[:, None]), names=_STATISTICS)

    blocks_df = _with_transfer_products(blocks, model).select(
        "daily_return", "typical_move", "earlier", "later"
    )
    partial_sums = blocks_df.mapInArrow(
        compute_batch_statistics, build_schema(**dict.fromkeys(_STATISTICS, DOUBLE))
    )
    return np.array(
        partial_sums.agg(*(zeroifnull(F.sum(name)) for name in _STATISTICS)).first()
    )


def _with_transfer_products(blocks: ReturnBlocks, model: RegimeModel) -> DataFrame:
    """Add the prefix (``earlier``) and transposed suffix (``later``) transfer matrix products."""
    identity_columns = dict.fromkeys(("earlier", "later"), lit(_IDENTITY_MATRIX))
    single_block_df = blocks.rows.filter(col("last") == 0).withColumns(identity_columns)
    if blocks.longest <= 1:
        return single_block_df

    def compute_transfers(returns: pa.Array, scales: pa.Array) -> pa.Array:
        batch = pa.record_batch({"daily_return": returns, "typical_move": scales})
        padded_returns = (
            _pad_return_blocks(*chunk.columns)[0] for chunk in _split_batches([batch])
        )
        entries = np.concatenate(
            [model.transfers(chunk) for chunk in padded_returns]
        ).ravel()
        return pa.ListArray.from_arrays(np.arange(0, len(entries) + 1, 4), entries)

    multi_block_df = blocks.rows.filter(col("last") > 0)
    block = col("block")
    last_block = col("last")
    matrix = arrow_udf(compute_transfers, ArrayType(DOUBLE))(
        "daily_return", "typical_move"
    )
    matrix_and_transpose = array(
        matrix, array(*(matrix[index] for index in (0, 2, 1, 3)))
    )
    is_forward = col("direction") == 0
    scan_df = multi_block_df.select(
        "ticker",
        block,
        last_block,
        posexplode(matrix_and_transpose).alias("direction", "value"),
    )
    scan_df = scan_df.withColumn(
        "place", when(is_forward, block).otherwise(last_block - block)
    )
    products = (
        with_exclusive_scan(
            scan_df, ["ticker", "direction"], _matrix_product, blocks.longest
        )
        .groupBy("ticker", "block")
        .agg(
            F.max(when(is_forward, col("earlier"))).alias("earlier"),
            F.max(when(~is_forward, col("earlier"))).alias("later"),
        )
    )
    return single_block_df.unionByName(
        multi_block_df.join(products, ["ticker", "block"])
    )


def _matrix_product(matrices: Column) -> Column:
    """Return the product of an array of row-major 2x2 matrices, up to a scale factor."""

    def multiply(a: Column, b: Column) -> Column:
        entries = [
            a[i] * b[j] + a[i + 1] * b[j + 2] for i, j in product((0, 2), (0, 1))
        ]
        total = (a[0] + a[2]) * (b[0] + b[1]) + (a[1] + a[3]) * (b[2] + b[3])
        return array(*(entry / total for entry in entries))

    return aggregate(matrices, lit(_IDENTITY_MATRIX), multiply)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the bars in each. Spark's batch size only counts rows (blocks)."""
    for batch in batches:
        max_length = int(
            batch["daily_return"].value_lengths().to_numpy().max(initial=1)
        )
        blocks_per_batch = max(_MAX_BARS_PER_BATCH // max_length, 1)
        for start in range(0, len(batch), blocks_per_batch):
            yield batch.slice(start, blocks_per_batch)


def _extract_transfer_products(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    prefix, suffix = (batch[name].flatten().to_numpy() for name in ("earlier", "later"))
    return prefix.reshape(-1, 2, 2), suffix.reshape(-1, 2, 2).mT


def _pad_return_blocks(
    returns: pa.Array, scales: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Build the normalized, NaN-padded return matrix and mask that :class:`RegimeModel` expects."""
    lengths = returns.value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded_returns = np.full(mask.shape, np.nan)
    padded_returns[mask] = returns.flatten().to_numpy(zero_copy_only=False)
    padded_returns /= scales.to_numpy()[:, None]
    return np.ascontiguousarray(padded_returns.T), mask.T
