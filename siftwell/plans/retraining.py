"""Walk-forward retraining: for each period, train a model on all earlier periods and evaluate it on that period."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from siftwell.functions.columns import nested_literal, quoted
from siftwell.models.dataset import MAX_CLASSES, prepare_training_data
from siftwell.models.examples import Examples
from siftwell.models.least_squares import (
    FoldSums,
    LeastSquares,
    LinearPredictor,
    weighted_sum,
)
from siftwell.models.target import REGRESSION
from siftwell.models.trained import TrainedModel
from siftwell.operators.metrics import regression_metrics
from siftwell.operators.missing import drop_missing
from siftwell.operators.splitting import Strata
from siftwell.sources.experiments import ExperimentLog, Run
from siftwell.sources.tables import create_small_dataframe

_METRICS = ("mse", "rmse", "mae", "r2")
_METRICS_SCHEMA = (
    "n_train bigint, n_test bigint, mse double, rmse double, mae double, r2 double"
)


def retrain_by_period(
    df: DataFrame, target: str, period_column: str, folder: str, experiment_name: str
) -> DataFrame:
    """Fit and evaluate a least-squares model for each period after the first, using all other columns as features.

    Returns ``n_train``, ``n_test`` and the error metrics per period. Each model is saved to ``models`` and logged to
    ``experiments`` under ``folder``; reruns do not create duplicate log entries. Fitting all the models takes one pass
    and evaluating them takes another, regardless of the number of periods.
    """
    data = prepare_training_data(
        drop_missing(df, [period_column]),
        target,
        [period_column],
        test_share=0,
        problem=REGRESSION,
    )
    periods = Strata.count(data.rows, period_column, MAX_CLASSES)
    if periods is None:
        raise ValueError(
            f"{period_column!r} has over {MAX_CLASSES} periods; use a coarser one"
        )
    examples = replace(
        data.train,
        rows=data.rows.withColumn("_fold", periods.index),
        n_folds=len(periods.labels),
    )
    fold_sums = FoldSums.measure(examples)
    predictors = {
        index: fold_sums.fit(range(index)) for index in range(1, examples.n_folds)
    }

    runs, results = [], []
    for metrics_row in _evaluate_by_period(examples, predictors, period_column):
        index, metrics = metrics_row["_fold"], {
            name: metrics_row[name] for name in _METRICS
        }
        label = periods.labels[index]
        n_train = sum(periods.sizes[:index])
        model_path = f"{folder}/models/{period_column}={label}"
        TrainedModel.of(LeastSquares(), examples, predictors[index]).save(model_path)
        parameters = {
            "model": LeastSquares.name,
            period_column: label,
            "n_train": n_train,
        }
        runs.append(Run(experiment_name, parameters, metrics, model_path, key=label))
        results.append(
            (metrics_row[period_column], n_train, metrics_row.n, *metrics.values())
        )
    ExperimentLog(df.sparkSession, f"{folder}/experiments").record(runs)
    return create_small_dataframe(
        df.sparkSession,
        results,
        f"{quoted(period_column)} {dict(df.dtypes)[period_column]}, {_METRICS_SCHEMA}",
    )


def _evaluate_by_period(
    examples: Examples, predictors: dict[int, LinearPredictor], period_column: str
) -> list[Row]:
    """Compute metrics for each period after the first, scoring each row with its period's model coefficients."""
    coefficients = [
        None,
        *(
            [*predictor.weights, predictor.intercept]
            for predictor in predictors.values()
        ),
    ]
    predictions = (
        examples.rows.filter(F.col("_fold") > 0)
        .withColumn(
            "_weights",
            nested_literal(coefficients, "array<array<double>>")[F.col("_fold")],
        )
        .withColumns(
            {
                "actual": F.col("_label"),
                "predicted": weighted_sum(F.col("_weights"), examples.encoder),
            }
        )
    )
    return sorted(regression_metrics(predictions, ["_fold", period_column]).collect())
