"""Walk-forward grid search over window sizes, models and hyperparameters for trend prediction."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, log, row_number

from barflow.functions.dates import Month, month_number, collect_months, with_period
from barflow.models.next_trend import (
    WindowSizes,
    label_probabilities,
    logistic_learner,
    aggregate_examples_by_state,
    build_trend_examples,
)
from barflow.operators.columns import create_empty_df, union_by_name
from barflow.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    PERIOD_COLUMNS,
    TEXT,
    build_schema,
)

_PARALLEL_FITS = 8

_ESTIMATOR_FACTORIES = {
    "logistic": logistic_learner,
    "tree": lambda depth: DecisionTreeClassifier(
        maxDepth=int(depth), impurity="entropy", weightCol="weight", seed=0
    ),
    "naive_bayes": lambda smoothing: NaiveBayes(
        smoothing=smoothing, weightCol="weight"
    ),
}

_CANDIDATE_SCHEMA = build_schema(
    short_rows=INT, long_rows=INT, model=TEXT, setting=DOUBLE
)
LEADERBOARD_SCHEMA = build_schema(
    _CANDIDATE_SCHEMA,
    folds=LONG,
    examples=LONG,
    log_loss=DOUBLE,
    accuracy=DOUBLE,
    place=INT,
    chosen=BOOLEAN,
)


class ModelConfig(NamedTuple):
    """A model type and its hyperparameter: L2 penalty, tree depth or naive Bayes smoothing."""

    model: str
    setting: float

    def learner(self) -> Estimator:
        """Create an unfitted estimator."""
        return _ESTIMATOR_FACTORIES[self.model](self.setting)


WINDOW_GRID = (WindowSizes(5, 10), WindowSizes(10, 20), WindowSizes(20, 60))
MODEL_GRID = (
    ModelConfig("logistic", 1e-3),
    ModelConfig("logistic", 1e-1),
    ModelConfig("tree", 5),
    ModelConfig("naive_bayes", 1.0),
)


def tune_hyperparameters(
    bars: DataFrame,
    window_grid: Sequence[WindowSizes] = WINDOW_GRID,
    model_grid: Sequence[ModelConfig] = MODEL_GRID,
    folds: int = 3,
) -> DataFrame:
    """Rank all grid combinations by validation log loss and flag the best as ``chosen``.

    Each of the last ``folds`` months is scored by models trained on all prior months. The bars are
    read once and aggregated into counts per month and state, which every fit reuses. The result
    follows :data:`LEADERBOARD_SCHEMA`.
    """
    examples = with_period(build_trend_examples(bars, window_grid), "outcome_date")
    counts = aggregate_examples_by_state(examples, "variant", *PERIOD_COLUMNS)

    def fit_and_score(variant: int, config: ModelConfig, month: Month) -> DataFrame:
        variant_df = counts.filter(col("variant") == variant)
        model = config.learner().fit(variant_df.filter(month_number() < month.number))
        params = (*window_grid[variant], config.model, float(config.setting))
        param_columns = [
            lit(value).alias(name)
            for name, value in zip(_CANDIDATE_SCHEMA.names, params)
        ]
        scored_df = model.transform(variant_df.filter(month_number() == month.number))
        return scored_df.select(
            *param_columns,
            *PERIOD_COLUMNS,
            "weight",
            "label",
            "prediction",
            "probability"
        )

    trials = list(
        product(
            range(len(window_grid)), model_grid, collect_months(counts)[1:][-folds:]
        )
    )
    if not trials:
        return create_empty_df(bars.sparkSession, LEADERBOARD_SCHEMA)
    # Worker threads inherit the caller's job group, so cancelling it also cancels the fits.
    with_job_group = inheritable_thread_target(bars.sparkSession)
    with ThreadPoolExecutor(_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(with_job_group(fit_and_score), *trial) for trial in trials
        ]
    return _build_leaderboard(union_by_name(*(future.result() for future in futures)))


def _build_leaderboard(scored_df: DataFrame) -> DataFrame:
    weight = col("weight")
    loss = -log(label_probabilities()[col("label").cast("int")])
    is_correct = (col("prediction") == col("label")).cast("int")
    # An unpartitioned window is safe here: there is only one row per grid combination.
    rank = row_number().over(
        Window.orderBy(F.round("log_loss", 9), *_CANDIDATE_SCHEMA.names)
    )
    return (
        scored_df.groupBy(_CANDIDATE_SCHEMA.names)
        .agg(
            count_distinct(*PERIOD_COLUMNS).alias("folds"),
            F.sum(weight).cast("long").alias("examples"),
            (F.sum(weight * loss) / F.sum(weight)).alias("log_loss"),
            (F.sum(weight * is_correct) / F.sum(weight)).alias("accuracy"),
        )
        .withColumns({"place": rank, "chosen": rank == 1})
    )
