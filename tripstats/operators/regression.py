"""Linear and logistic regression with an intercept, fitted from aggregates.

MLlib fits one model per call and silently returns an arbitrary solution when there is no unique one. These operators
fit the linear models for all groups in one scan, and return nulls for a model that is not identifiable.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    get,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    when,
    zeroifnull,
)

from tripstats.functions import ColumnOrName, as_column
from tripstats.functions.numpy_calls import call_per_group
from tripstats.numerics.linear import (
    least_squares,
    symmetric_from_upper_triangle,
    invert_if_nonsingular,
)
from tripstats.storage.workspace import materialize

INTERCEPT = "intercept"
# A step indicates separation if no row's margin decreases by more than this fraction of the largest margin increase.
SEPARATION_TOLERANCE = 1e-9
# Convergence is quadratic, so after a step this small the coefficient error is roughly the square of the step.
STEP_TOLERANCE = 1e-6


def linear_model(
    df: DataFrame,
    response: ColumnOrName,
    terms: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit an ordinary least squares model per group, excluding rows with missing values.

    Returns ``n``, the arrays ``terms``, ``coefficients`` and ``std_errors`` (intercept first), ``r_squared`` and
    ``rmse``. The last four are null if the fit isn't unique. ``r_squared`` is also null if the response is constant,
    and ``std_errors`` is null if there are no residual degrees of freedom.
    """
    variables = _as_doubles([*terms.values(), as_column(response)])
    variable_pairs = combinations_with_replacement(variables, 2)
    stats_df = (
        df.withColumns(variables)
        .dropna(subset=list(variables))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            array(*(avg(name) for name in variables)).alias("_means"),
            array(*(covar_pop(a, b) for a, b in variable_pairs)).alias("_covariances"),
        )
    )
    result_schema = "coefficients array<double>, std_errors array<double>, r_squared double, rmse double"
    fitted_df = stats_df.withColumn(
        "_fit",
        call_per_group(least_squares, result_schema, "n", "_means", "_covariances"),
    )
    return fitted_df.select(*by, "n", lit([INTERCEPT, *terms]).alias("terms"), "_fit.*")


def logistic_model(
    df: DataFrame,
    outcome: Column,
    terms: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Fit a logistic regression on complete rows, returning ``term``, ``coefficient``, ``n`` and mean ``log_loss``.

    Rows with identical terms are pre-aggregated once, so each Newton step of the maximum-likelihood fit is one
    single-row aggregation. ``weight`` names an optional frequency weight column. ``coefficient`` and ``log_loss`` are
    null if there is no unique finite fit, that is, if the terms are collinear or separate the outcomes.
    """
    variables = _as_doubles(list(terms.values()))
    complete_df = (
        df.filter(outcome.isNotNull())
        .withColumns(variables)
        .dropna(subset=list(variables))
    )
    row_weight = col(weight) if weight else lit(1)
    class_counts = (
        F.sum(when(in_class, row_weight).otherwise(0))
        for in_class in (outcome, ~outcome)
    )
    counts_df = materialize(
        complete_df.groupBy(*variables).agg(*class_counts).toDF(*variables, "yes", "no")
    )
    coefficients, totals = _maximise_likelihood(
        counts_df, [lit(1.0), *map(col, variables)]
    )
    term_names = [INTERCEPT, *terms]
    log_loss = None if coefficients is None else totals.loss / totals.n
    return (
        df.sparkSession.range(1)
        .select(posexplode(lit(term_names)).alias("index", "term"))
        .select(
            "term",
            get(lit(coefficients).cast("array<double>"), "index").alias("coefficient"),
            lit(totals.n).cast("long").alias("n"),
            lit(log_loss).cast("double").alias("log_loss"),
        )
    )


def _as_doubles(expressions: Sequence[Column]) -> dict[str, Column]:
    return {
        f"_v{index}": expression.cast("double")
        for index, expression in enumerate(expressions)
    }


def _maximise_likelihood(
    counts_df: DataFrame, design: Sequence[Column]
) -> tuple[list[float] | None, Row]:
    """Run Newton's method with step halving until it converges or detects that no unique finite fit exists.

    A step that moves no row's logit away from its outcome proves separation: the loss decreases indefinitely along it.
    """
    logit = col("logit")
    n_pos = col("yes")
    n_neg = col("no")
    p_pos = 1 / (1 + exp(-logit))
    p_neg = 1 / (1 + exp(logit))
    loss = (n_pos + n_neg) * log1p(exp(-F.abs(logit))) + F.abs(logit) * when(
        logit > 0, n_neg
    ).otherwise(n_pos)
    residual = n_pos * p_neg - n_neg * p_pos
    curvature = (n_pos + n_neg) * p_pos * p_neg
    margin_changes = when(n_pos > 0, col("change")), when(n_neg > 0, -col("change"))
    aggregates = [
        zeroifnull(F.sum(n_pos + n_neg)).alias("n"),
        F.sum(loss).alias("loss"),
        array(*(F.sum(residual * a) for a in design)).alias("gradient"),
        array(
            *(
                F.sum(curvature * a * b)
                for a, b in combinations_with_replacement(design, 2)
            )
        ).alias("hessian"),
        F.min(least(*margin_changes)).alias("least_gain"),
        F.max(greatest(*margin_changes)).alias("most_gain"),
    ]

    def evaluate_step(coefficients: np.ndarray, step: np.ndarray) -> Row:
        logits, logit_changes = (
            sum(map(mul, design, vector.tolist()))
            for vector in (coefficients + step, step)
        )
        return (
            counts_df.withColumns({"logit": logits, "change": logit_changes})
            .agg(*aggregates)
            .first()
        )

    coefficients = np.zeros(len(design))
    totals = evaluate_step(coefficients, coefficients)
    min_loss = np.inf
    min_decrement = np.inf
    # The Hessian is singular if the terms are collinear, or once probabilities saturate for all rows off a hyperplane.
    while (
        inverse := invert_if_nonsingular(
            symmetric_from_upper_triangle(totals.hessian, len(design))
        )
    ) is not None:
        step = inverse @ totals.gradient
        if (np.abs(step) <= STEP_TOLERANCE * (1 + np.abs(coefficients))).all():
            return (coefficients + step).tolist(), totals
        newton_decrement = step @ totals.gradient
        if totals.loss >= min_loss and newton_decrement >= min_decrement:
            raise ArithmeticError(
                "rounding error stops the logistic fit from converging; centre and scale its terms"
            )
        min_loss = min(min_loss, totals.loss)
        min_decrement = min(min_decrement, newton_decrement)
        while (trial := evaluate_step(coefficients, step)).loss > totals.loss * (
            1 + 1e-9
        ):
            step /= 2
        if trial.least_gain >= -SEPARATION_TOLERANCE * trial.most_gain:
            break
        coefficients, totals = coefficients + step, trial
    return None, totals
