"""Logistic regression: unpenalised fits, batched regularised fits and incremental updates.

All minimise the log loss plus an optional quadratic penalty for deviating from a prior. With
three features, Newton's method converges in a few passes over the data. Each pass is a single
aggregation that covers all models and returns a few numbers for each.
"""

import dataclasses
import itertools
import math
import sys
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    map_from_entries,
    stddev_samp,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from tillwatch import schemas
from tillwatch.errors import FailedFitError
from tillwatch.functions.fraud import log_loss, sigmoid
from tillwatch.functions.text import typed_literal
from tillwatch.models.scoring import LogisticModel
from tillwatch.schemas import FEATURES

# For an externally trained model, the effect of this much of each feature starts with a prior
# standard deviation of one unit of log-odds.
TYPICAL_SPREADS = {
    "total_spend": 10_000.0,
    "transaction_count": 5.0,
    "avg_amount": 2_000.0,
}

_VECTOR = ArrayType(schemas.DOUBLE)
_TRIAL_SCHEMA = schemas.schema(
    problem=schemas.INT, centres=_VECTOR, scales=_VECTOR, coefficients=_VECTOR
)

MAX_PASSES = 100

# The solver stops when the next step's predicted improvement is below this fraction of the cost.
_TOLERANCE = 1e-10

# Minimum, 1st percentile, lower quartile, median, upper quartile, 99th percentile and maximum.
QUANTILES = (0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0)

# Unpenalised fits clip each row to at most this many scaled units from the median.
_CLIP_BOUND = 1e4

# Separable classes have no finite optimum. Stop once at most this fraction of the minority class,
# and so 1% of all rows, can be misclassified. Each misclassified row costs at least ln 2.
_MISCLASSIFIED_FRACTION = 0.02

# Unpenalised fits warm-start from about this many rows, if the sample has enough of each class.
WARM_START_SAMPLE_SIZE = 10_000
_MIN_SAMPLES_PER_CLASS = 100


@dataclass(frozen=True)
class Belief:
    """A Gaussian distribution over the coefficients of the scaled features `(x - centre) * scale`.

    The intercept comes first. `precision` is the Hessian of the cost at the coefficients, which
    summarises the evidence from the `examples` seen so far (a Laplace approximation).
    """

    centres: list[float]
    scales: list[float]
    coefficients: list[float]
    precision: list[list[float]]
    examples: int = 0

    @classmethod
    def loosely_in(cls, model: LogisticModel) -> "Belief":
        """Build a weak prior centred on a model whose training data is unknown."""
        spreads = [TYPICAL_SPREADS[feature] for feature in FEATURES]
        scaled_weights = [
            model.weights.get(name, 0.0) * TYPICAL_SPREADS[name] for name in FEATURES
        ]
        return cls(
            centres=[0.0] * len(FEATURES),
            scales=[1 / spread for spread in spreads],
            coefficients=[model.intercept, *scaled_weights],
            precision=np.eye(1 + len(FEATURES)).tolist(),
        )

    def model(self, version: int | None = None) -> LogisticModel:
        """Return the equivalent `LogisticModel` over the unscaled features."""
        weights = np.multiply(self.coefficients[1:], self.scales)
        intercept = float(self.coefficients[0] - weights @ self.centres)
        return LogisticModel(intercept, dict(zip(FEATURES, weights.tolist())), version)


def update(belief: Belief, examples: DataFrame, half_life: int) -> Belief:
    """Return the posterior given new examples. Prior evidence halves every `half_life` examples."""
    if not (count := examples.count()):
        return belief
    decay = 0.5 ** (count / half_life)
    decayed_precision = decay * np.array(belief.precision) + (1 - decay) * np.eye(
        len(belief.coefficients)
    )
    prior = dataclasses.replace(
        belief, precision=decayed_precision.tolist(), examples=belief.examples + count
    )
    return _optimize(examples.withColumn("part", lit(0)), "part", [[0]], {0: prior})[0]


def fit_unpenalised(
    examples: DataFrame,
    count: int,
    fraud_count: int,
    quantiles: Sequence[Sequence[float]],
) -> Belief:
    """Minimise the unpenalised log loss, given the class counts and each feature's `QUANTILES`.

    An extreme outlier, like a card number entered as an amount, would dominate every step, so its
    whole row is scaled down. That keeps it on the same side of any decision boundary.
    """
    num_coefficients = 1 + len(FEATURES)
    prior = Belief(
        centres=[values[len(values) // 2] for values in quantiles],
        scales=[_robust_scale(values) for values in quantiles],
        coefficients=[math.log(fraud_count / (count - fraud_count))]
        + [0.0] * len(FEATURES),
        precision=np.zeros((num_coefficients, num_coefficients)).tolist(),
        examples=count,
    )
    target_cost = (
        _MISCLASSIFIED_FRACTION * min(fraud_count, count - fraud_count) * math.log(2)
    )
    train_df = examples.withColumn("part", lit(0))
    return _optimize(
        train_df,
        "part",
        [[0]],
        {0: _fit_warm_start(prior, examples, target_cost)},
        _CLIP_BOUND,
        target_cost,
    )[0]


def fit_many(
    examples: DataFrame,
    split_col: str,
    problems: Mapping[Hashable, tuple[Collection, float]],
) -> dict[Hashable, Belief]:
    """Fit one L2-regularised model per problem, skipping those whose training rows lack a class.

    A problem gives the `split_col` values that select its training rows, and a penalty strength.
    Its model minimises mean log loss plus `strength / 2` times the sum of squared scaled weights:
    each feature's weight times its sample standard deviation. A constant feature gets weight 0.
    """
    problem_keys = list(problems)
    train_splits = [splits for splits, _ in problems.values()]
    stddev_exprs = (when(F.min(x) < F.max(x), stddev_samp(x)) for x in FEATURES)
    expanded_df = _expand_by_problem(
        examples, split_col, train_splits, dict.fromkeys(range(len(problem_keys)))
    )
    stats_df = expanded_df.groupBy("problem").agg(
        F.count("*"), F.sum("label"), array(*map(avg, FEATURES)), array(*stddev_exprs)
    )
    priors = {}
    for problem_id, count, fraud_count, means, stddevs in stats_df.collect():
        if 0 < fraud_count < count:
            _, strength = problems[problem_keys[problem_id]]
            priors[problem_id] = Belief(
                centres=means,
                scales=[1 / stddev if stddev else 0.0 for stddev in stddevs],
                coefficients=[math.log(fraud_count / (count - fraud_count))]
                + [0.0] * len(FEATURES),
                precision=np.diag([0.0] + [count * strength] * len(FEATURES)).tolist(),
                examples=count,
            )
    posteriors = _optimize(examples, split_col, train_splits, priors)
    return {
        problem_keys[problem_id]: posterior
        for problem_id, posterior in posteriors.items()
    }


def _fit_warm_start(prior: Belief, examples: DataFrame, target_cost: float) -> Belief:
    """Fit initial coefficients to a sample on the driver, which saves most full passes."""
    fraction = min(1.0, WARM_START_SAMPLE_SIZE / prior.examples)
    sample = examples.select("label", *FEATURES).sample(fraction, seed=0).collect()
    data = np.array(sample, float).reshape(-1, 1 + len(FEATURES))
    labels = data[:, 0]
    if min(labels.sum(), (1 - labels).sum()) < _MIN_SAMPLES_PER_CLASS:
        return prior
    with np.errstate(over="ignore"):
        scaled = ((data[:, 1:] - prior.centres) * prior.scales).clip(-1e300, 1e300)
    inputs = np.c_[np.ones(len(labels)), scaled]
    inputs *= _CLIP_BOUND / np.abs(inputs).max(
        axis=1, initial=_CLIP_BOUND, keepdims=True
    )
    solver = _NewtonSolver(prior, 1.5 * fraction * target_cost)
    for _ in range(MAX_PASSES):
        log_odds = inputs @ solver.trial().coefficients
        p = np.exp(-np.logaddexp(0, -log_odds))
        loss = np.logaddexp(0, log_odds * (1 - 2 * labels)).sum()
        solver.advance(loss, (p - labels) @ inputs, inputs.T * (p * (1 - p)) @ inputs)
        if solver.is_done:
            break
    return dataclasses.replace(prior, coefficients=solver.best.coefficients)


def _robust_scale(quantiles: Sequence[float]) -> float:
    """Return the inverse distance from the median to the nearest quantile that differs from it."""
    median = quantiles[len(quantiles) // 2]
    distances = [abs(value - median) for value in quantiles if value != median]
    return 1 / max(min(distances, default=math.inf), sys.float_info.min)


class _NewtonSolver:
    """Newton's method for one problem. A step that does not lower the cost is halved."""

    def __init__(self, prior: Belief, target_cost: float):
        self.prior = self.best = prior
        self.cost, self.enough = math.inf, target_cost
        self.step = np.zeros(len(prior.coefficients))
        self.is_done = False

    def trial(self) -> Belief:
        coefficients = (self.best.coefficients + self.step).tolist()
        return dataclasses.replace(self.best, coefficients=coefficients)

    def advance(
        self, loss: float, gradient: Sequence[float], hessian: np.ndarray
    ) -> None:
        trial = self.trial()
        delta = np.subtract(trial.coefficients, self.prior.coefficients)
        penalty_gradient = self.prior.precision @ delta
        cost = loss + delta @ penalty_gradient / 2
        cost_hessian = np.add(hessian, self.prior.precision)
        if cost < self.cost and np.isfinite(cost_hessian).all():
            self.best, self.cost = (
                dataclasses.replace(trial, precision=cost_hessian.tolist()),
                cost,
            )
            cost_gradient = gradient + penalty_gradient
            undershot = cost_gradient @ self.step < 0
            self.step = -np.linalg.lstsq(cost_hessian, cost_gradient, rcond=None)[0]
            # With separable classes, every step undershoots and the predicted gain stays large.
            if self.enough and undershot and -cost_gradient @ self.step > cost / 10:
                self.step = 2 * self.step
        elif self.cost < math.inf:
            self.step = self.step / 2
        else:
            raise FailedFitError("The features are too large to compute a fit with.")
        if self.cost <= self.enough:
            self.step = np.zeros_like(self.step)
        self.is_done = (
            self.step @ self.best.precision @ self.step <= _TOLERANCE * self.cost
        )


def _optimize(
    examples: DataFrame,
    split_col: str,
    train_splits: Sequence[Collection],
    priors: Mapping[int, Belief],
    clip_bound: float | None = None,
    target_cost: float = 0.0,
) -> dict[int, Belief]:
    """Run Newton's method until each problem converges or reaches `target_cost`."""
    solvers = {
        problem_id: _NewtonSolver(prior, target_cost)
        for problem_id, prior in priors.items()
    }
    for iteration in itertools.count():
        trials = {
            problem_id: solver.trial()
            for problem_id, solver in solvers.items()
            if not solver.is_done
        }
        if not trials:
            return {
                problem_id: solver.trial() for problem_id, solver in solvers.items()
            }
        if iteration == MAX_PASSES:
            raise FailedFitError(
                f"A logistic fit had not converged after {MAX_PASSES} passes."
            )
        for problem_id, *aggregates in _compute_loss_and_derivatives(
            _expand_by_problem(examples, split_col, train_splits, trials), clip_bound
        ):
            solvers[problem_id].advance(*aggregates)


def _expand_by_problem(
    examples: DataFrame,
    split_col: str,
    train_splits: Sequence[Collection],
    trials: Mapping[int, Belief | None],
) -> DataFrame:
    """Explode each example into one row per `problem` that uses it, with its trial parameters."""
    trials_by_split = defaultdict(list)
    for problem_id, trial in trials.items():
        fields = {name: getattr(trial, name, None) for name in _TRIAL_SCHEMA.names}
        for split in train_splits[problem_id]:
            trials_by_split[split].append(fields | {"problem": problem_id})
    entries = [
        {"part": split, "trials": split_trials}
        for split, split_trials in trials_by_split.items()
    ]
    entry_schema = schemas.schema(
        part=examples.schema[split_col].dataType, trials=ArrayType(_TRIAL_SCHEMA)
    )
    trial_lookup = map_from_entries(typed_literal(entries, ArrayType(entry_schema)))
    return examples.select(
        "label", *FEATURES, inline(try_element_at(trial_lookup, split_col))
    )


def _compute_loss_and_derivatives(
    trials_df: DataFrame, clip_bound: float | None
) -> Iterator[tuple]:
    """Yield each problem's id with the total log loss, gradient and Hessian at its trial point."""
    # SQL strings build the plan in a few JVM calls instead of several hundred.
    scaled = [
        f"({name} - centres[{i}]) * scales[{i}]" for i, name in enumerate(FEATURES)
    ]
    inputs, damping = ["1", *FEATURES], "1"
    if clip_bound:
        scaled = [f"greatest(-1e300D, least({expr}, 1e300D))" for expr in scaled]
        damping = f"{clip_bound}D / greatest({clip_bound}D, {', '.join(f'abs({x})' for x in FEATURES)})"
        inputs = [f"({x} * damping)" for x in inputs]
    scaled = [f"{expr} AS {name}" for expr, name in zip(scaled, FEATURES)]
    log_odds = " + ".join(f"{x} * coefficients[{i}]" for i, x in enumerate(inputs))

    def build_sums_sql(factor: str, terms: Sequence[str]) -> str:
        return "array(" + ", ".join(f"sum({factor} * {term})" for term in terms) + ")"

    upper_indices = np.triu_indices(len(inputs))
    products = [
        f"{inputs[row]} * {inputs[column]}" for row, column in zip(*upper_indices)
    ]
    z = col("z")
    gradient_sql = build_sums_sql("(p - label)", inputs)
    hessian_sql = build_sums_sql("p * (1 - p)", products)
    totals = (
        trials_df.selectExpr("problem", "label", "coefficients", *scaled)
        .selectExpr("*", f"{damping} AS damping")
        .selectExpr("*", f"{log_odds} AS z")
        .withColumn("p", sigmoid(z))
        .groupBy("problem")
        .agg(
            F.sum(log_loss(z, col("label"))), F.expr(gradient_sql), F.expr(hessian_sql)
        )
    )
    for problem_id, loss, gradient, upper_triangle in totals.collect():
        hessian = np.zeros((len(inputs), len(inputs)))
        hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
        yield problem_id, loss, gradient, hessian
