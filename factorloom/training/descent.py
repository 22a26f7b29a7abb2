"""Full-batch gradient descent on the regularized squared error.

The objective is the sum of ``(dot(u, v) - rating)**2`` over the training rows, plus each side's
penalty times its squared vector norms. Iteration t first evaluates the model and then updates user
and item vectors simultaneously by ``gain / t**power`` times the gradient. Its metrics therefore
describe the model after t - 1 steps.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from factorloom.functions.vectors import concat_vectors
from factorloom.model import DEFAULT_RANK, DEFAULT_SEED, USER, Model, Penalty
from factorloom.operators.gradients import cap_gain
from factorloom.operators.ratings import Split, in_folds
from factorloom.training.matrix import (
    SINGLE_FOLD_SPLIT,
    RatingMatrix,
    SweepMetrics,
    assign_single_fold,
)
from factorloom.training.rules import (
    PaddedBatch,
    Metrics,
    NoOpRule,
    Sweep,
    compute_weighted_sum,
)
from factorloom.training.stripes import StripedMatrix

log = logging.getLogger(__name__)

SCALING_MODES = ("none", "busiest", "own")
# A step's effect is only measured one iteration later, so a rollback can go back two checkpoints.
MAX_RETAINED_CHECKPOINTS = 3


@dataclass(frozen=True)
class Options:
    """Hyperparameters and settings for one training run.

    Gradients are sums, so the user or item with the most ratings limits the learning rate
    (``gain``). ``scaling`` controls how this is handled: 'busiest' caps the gain at a value that is
    stable for that id, 'own' divides each vector's step by its own rating count, and 'none' uses
    the gain as given.

    Training stops once the objective changes by ``epsilon`` or less. ``seed`` seeds the
    standard-normal initialization, and the model is checkpointed to shared storage every
    ``save_every`` iterations.
    """

    rank: int = DEFAULT_RANK
    gain: float = 0.001
    power: float = 0.2
    penalty: Penalty = Penalty()
    scaling: str = "none"
    max_iter: int = 20
    epsilon: float = 1e-99
    seed: int = DEFAULT_SEED
    save_every: int = 10

    def __post_init__(self) -> None:
        for name in ("rank", "max_iter", "save_every"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )
        if self.scaling not in SCALING_MODES:
            raise ValueError(
                f"scaling must be one of {SCALING_MODES}, not {self.scaling!r}"
            )


class Trial(NamedTuple):
    """The configuration of one model to train. ``name`` prefixes its log messages."""

    split: Split
    options: Options
    name: str = "model"


class IterationMetrics(NamedTuple):
    """Metrics for one iteration, measured before its gradient step.

    ``test_rmse`` divides by all test rows, so rows with an untrained user or item lower it;
    ``rmse_scored`` excludes those rows.
    """

    iteration: int
    elapsed_s: float
    step_size: float
    squared_error: float
    objective: float
    n_scored: int
    test_error: float
    test_rmse: float | None
    rmse_scored: float | None


ITERATION_SCHEMA = (
    "iteration int, elapsed_s double, step_size double, squared_error double, objective double, "
    "n_scored long, test_error double, test_rmse double, rmse_scored double"
)


class StopDecision(NamedTuple):
    """The reason training stopped and the number of steps applied to the final model."""

    reason: str
    steps: int


@dataclass
class TrialRun:
    """The state and metric history of a trial. ``sizes`` is its ``estimate_split_sizes`` row."""

    trial: Trial
    sizes: Row
    n_test: int
    history: list[IterationMetrics] = field(default_factory=list)
    stop: StopDecision | None = None

    def __str__(self) -> str:
        return (
            f"{self.trial.name}: {self.sizes.n_train} training rows, {self.n_test} test rows, "
            f"{self.sizes.n_users} users, {self.sizes.n_items} items"
        )

    @property
    def has_empty_set(self) -> bool:
        return not self.sizes.n_train or (
            bool(self.trial.split.test) and not self.n_test
        )

    def step_size(self, iteration: int) -> float:
        options = self.trial.options
        max_rating_count = self.sizes.busiest if options.scaling == "busiest" else 0
        return cap_gain(options.gain, max_rating_count) / iteration**options.power

    def record(self, metrics: Metrics, elapsed_s: float) -> None:
        iteration = len(self.history) + 1
        test_error = metrics["test_error"]
        n_scored = round(metrics["n_scored"])
        entry = IterationMetrics(
            iteration=iteration,
            elapsed_s=elapsed_s,
            step_size=self.step_size(iteration),
            squared_error=metrics["squared_error"],
            objective=metrics["squared_error"] + metrics["penalty"],
            n_scored=n_scored,
            test_error=test_error,
            test_rmse=math.sqrt(test_error / self.n_test) if self.n_test else None,
            rmse_scored=math.sqrt(test_error / n_scored) if n_scored else None,
        )
        self.history.append(entry)
        log.info("%s: %s", self.trial.name, entry)

    def check(self, stop_rule: StopRule) -> None:
        self.stop = stop_rule(self) or on_max_iter(self)


# A stop rule is evaluated after each iteration and returns None to continue training.
StopRule = Callable[[TrialRun], StopDecision | None]


def on_convergence(run: TrialRun, epsilon: float | None = None) -> StopDecision | None:
    """Stop when the objective converges or is NaN. The last iteration's step is still applied."""
    *previous, latest = run.history
    change = abs(latest.objective - previous[-1].objective) if previous else math.inf
    if math.isnan(latest.objective) or math.isnan(change):
        return StopDecision("diverged", latest.iteration)
    converged = change <= (run.trial.options.epsilon if epsilon is None else epsilon)
    return StopDecision("converged", latest.iteration) if converged else None


def on_overflow(run: TrialRun) -> StopDecision | None:
    """Like ``on_convergence``, but also stop as soon as the objective is infinite."""
    latest = run.history[-1]
    return (
        StopDecision("diverged", latest.iteration)
        if math.isinf(latest.objective)
        else on_convergence(run)
    )


def stop_on_rising_objective(run: TrialRun) -> StopDecision | None:
    """Stop at the first step that fails to lower the objective, and roll that step back."""
    *previous, latest = run.history
    if previous and not latest.objective < previous[-1].objective:
        return StopDecision("unstable", latest.iteration - 2)
    return None


def on_test_error(run: TrialRun) -> StopDecision | None:
    """Apply early stopping, keeping only the steps confirmed to lower the held-out error."""
    *previous, latest = run.history
    if previous and not latest.test_error < previous[-1].test_error:
        return StopDecision("test_error", latest.iteration - 2)
    return StopDecision("max_iter", latest.iteration - 1) if on_max_iter(run) else None


def on_max_iter(run: TrialRun) -> StopDecision | None:
    """Stop only after ``max_iter`` iterations."""
    max_iter = run.trial.options.max_iter
    return StopDecision("max_iter", max_iter) if len(run.history) >= max_iter else None


class FitResult(NamedTuple):
    model: Model
    run: TrialRun


@dataclass(frozen=True)
class GradientStep:
    """Sweep rule for one iteration: compute the errors, then apply a gradient step."""

    split: Split
    width: int
    step_size: float
    penalty: Penalty
    per_rating: bool

    def gather(self, batch: PaddedBatch) -> np.ndarray:
        residuals = batch.deltas()
        train_residuals = residuals * batch.train
        sums = [
            2 * compute_weighted_sum(batch.partners, train_residuals),
            batch.train.sum(1),
        ]
        if batch.side == USER.name:
            sums += [
                np.vecdot(train_residuals, residuals),
                np.vecdot(batch.test * residuals, residuals),
            ]
            sums += [batch.test.sum(1)]
        return np.column_stack(sums)

    def condense(self, sums: np.ndarray) -> tuple[np.ndarray, Metrics]:
        update_sums = sums[:, : self.width + 1]
        error_totals = sums[:, self.width + 1 :].sum(0)
        return update_sums, dict(
            zip(("squared_error", "test_error", "n_scored"), error_totals)
        )

    def update(
        self, side: str, vectors: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, Metrics]:
        (sums, metrics), reg_param = self.condense(sums), self.penalty.of(side)
        gradient = sums[:, : self.width]
        n_ratings = sums[:, self.width, None]
        metrics |= self.at_rest(side, vectors)
        step_size = self.step_size / n_ratings if self.per_rating else self.step_size
        return vectors - step_size * (gradient + 2 * reg_param * vectors), metrics

    def at_rest(self, side: str, vectors: np.ndarray) -> Metrics:
        reg_param = self.penalty.of(side)
        return {"penalty": reg_param * np.square(vectors).sum()} if reg_param else {}


def train(
    ratings: DataFrame,
    options: Options = Options(),
    start: Model | None = None,
    split: Split | None = None,
    stop_rule: StopRule = on_convergence,
    history: Sequence[IterationMetrics] = (),
    on_save: Callable[[FitResult], None] | None = None,
    allow_empty: bool = False,
) -> FitResult:
    """Train one model on valid ratings, using all of them or the folds selected by ``split``.

    Vectors are initialized randomly unless ``start`` is given for a warm start, in which case
    ratings that ``start`` cannot score are ignored. To resume an earlier run, pass its model and
    its ``history``. ``on_save`` is called with the current result every ``options.save_every``
    iterations and at the end. An empty training or test set raises ``ValueError`` unless
    ``allow_empty`` is set.
    """
    if split is None:
        ratings = assign_single_fold(ratings)
        split = SINGLE_FOLD_SPLIT
    with _prepare_runs(ratings, [Trial(split, options)], start, allow_empty) as (
        matrix,
        (run,),
    ):

        def emit_result(vectors: DataFrame) -> FitResult:
            result = FitResult(Model.from_stacked(vectors, options.rank), run)
            if on_save:
                on_save(result)
            return result

        if history:
            run.history.extend(history)
            run.check(stop_rule)
        initial_df, vector_cols = matrix.starts([(options.rank, options.seed)], start)
        runner = _DescentRunner(matrix, [run], initial_df, vector_cols, stop_rule)
        while not run.stop:
            vectors = runner.advance(keep_last=True)
            if on_save and not run.stop:
                emit_result(matrix.trained(vectors, split))
        return emit_result(matrix.result(runner.vectors_after(run.stop.steps), split))


def run_trials(
    ratings: DataFrame,
    trials: Sequence[Trial],
    start: Model | None = None,
    stop_rule: StopRule = on_convergence,
    allow_empty: bool = False,
) -> list[TrialRun]:
    """Train multiple models in shared passes over the ratings, keeping only their histories."""
    with _prepare_runs(ratings, trials, start, allow_empty) as (matrix, runs):
        initial_df, vector_cols = matrix.starts(
            [(t.options.rank, t.options.seed) for t in trials], start
        )

        def train_group(matrix: RatingMatrix, indices: list[int]) -> None:
            group_runs = [runs[k] for k in indices]
            runner = _DescentRunner(
                matrix,
                group_runs,
                initial_df,
                [vector_cols[k] for k in indices],
                stop_rule,
            )
            while not all(run.stop for run in group_runs):
                runner.advance(keep_last=False)

        splits = [t.split for t in trials]
        ranks = [t.options.rank for t in trials]
        matrix.train_groups(splits, ranks, train_group)
        return runs


@contextmanager
def _prepare_runs(
    ratings: DataFrame, trials: Sequence[Trial], start: Model | None, allow_empty: bool
) -> Iterator[tuple[RatingMatrix, list[TrialRun]]]:
    splits = [t.split for t in trials]
    ranks = [t.options.rank for t in trials]
    if start and set(ranks) != {start.rank}:
        raise ValueError(
            f"the starting model has rank {start.rank}, but the options say {ranks}"
        )
    with StripedMatrix(
        ratings, splits, ranks, sides_per_sweep=2, known_to=start
    ) as matrix:
        n_test = {split: matrix.sizes[split].n_test for split in splits}
        test_folds = sorted({fold for split in splits for fold in split.test})
        if start and test_folds:
            fold_counts = dict(
                ratings.filter(in_folds(test_folds)).groupBy("fold").count().collect()
            )
            n_test = {
                split: sum(fold_counts.get(fold, 0) for fold in split.test)
                for split in splits
            }
        runs = [
            TrialRun(trial, matrix.sizes[trial.split], n_test[trial.split])
            for trial in trials
        ]
        for run in runs:
            log.info("%s", run)
            if run.has_empty_set and not allow_empty:
                raise ValueError(f"empty training or test set for {run}")
        yield matrix, runs


class _DescentRunner:
    """Train several runs in shared sweeps, initialized from the ``vector_cols`` of ``first``.

    The iterations of a checkpoint interval run as one Spark job, and the stop rule is evaluated on
    their metrics afterwards. If it stops a run mid-interval, the model is recomputed from the
    previous checkpoint. Expensive sweeps are also checkpointed within an interval, in which case
    the stop rule is evaluated at each checkpoint.
    """

    def __init__(
        self,
        matrix: RatingMatrix,
        runs: Sequence[TrialRun],
        first: DataFrame,
        vector_cols: Sequence[str],
        stop_rule: StopRule,
    ):
        self._matrix = matrix
        self._runs = runs
        self._stop_rule = stop_rule
        self._began = time.monotonic()
        self._saved = {
            len(runs[0].history): first.withColumn(
                "factors", concat_vectors(vector_cols)
            )
        }
        self._on_the_way: dict[int, DataFrame] = {}

    def advance(self, keep_last: bool) -> DataFrame:
        """Run the next checkpoint interval. The final one is saved only if ``keep_last`` is set.

        When no model is returned, no step is rolled back, so only the latest checkpoint is kept.
        """
        n_retained = MAX_RETAINED_CHECKPOINTS if keep_last else 1
        active_options = [run.trial.options for run in self._runs if not run.stop]
        completed = max(self._saved)
        max_iter = max(options.max_iter for options in active_options)
        end_step = min(
            completed + min(options.save_every for options in active_options), max_iter
        )
        sweeps = self._sweeps(completed, end_step)
        needs_checkpoint = keep_last or end_step < max_iter
        if not needs_checkpoint:
            # The final update is discarded, and the user side alone gives the pre-step metrics.
            sweeps[-1] = sweeps[-1]._replace(sides=[USER])
        start_step = completed
        elapsed_s = time.monotonic() - self._began
        for n_sweeps, vectors in self._matrix.stages(
            self._saved[start_step], sweeps, n_retained
        ):
            steps = start_step + n_sweeps
            recent_stages = list(self._on_the_way.items())
            if steps == end_step and needs_checkpoint:
                # A stop rule may roll back as far as the previous interval.
                evicted = (
                    self._saved.pop(min(self._saved))
                    if len(self._saved) >= n_retained
                    else None
                )
                vectors = self._saved[end_step] = self._matrix.save(
                    vectors, replacing=evicted
                )
            self._on_the_way = dict([*recent_stages, (steps, vectors)][-n_retained:])
            completed, elapsed_s = steps, self._record(
                vectors, completed, steps, elapsed_s
            )
            if all(run.stop for run in self._runs):
                break
        return vectors

    def _record(
        self, vectors: DataFrame, completed: int, end_step: int, elapsed_s: float
    ) -> float:
        """Record the iterations after ``completed`` and return the elapsed time at the last one."""
        metrics = SweepMetrics(vectors)
        end_elapsed_s = time.monotonic() - self._began
        for iteration in range(completed + 1, end_step + 1):
            # Executor clocks may be skewed from the driver's, so use only timestamp differences.
            before_end_s = max(
                metrics.finished_at[end_step] - metrics.finished_at[iteration], 0.0
            )
            elapsed_s = max(elapsed_s, end_elapsed_s - before_end_s)
            for index, run in enumerate(self._runs):
                if not run.stop:
                    run.record(metrics.of(iteration, index), elapsed_s)
                    run.check(self._stop_rule)
        return elapsed_s

    def vectors_after(self, steps: int) -> DataFrame:
        if steps in (available := self._on_the_way | self._saved):
            return available[steps]
        checkpoint_step = max(step for step in self._saved if step < steps)
        return self._matrix.sweep(
            self._saved[checkpoint_step], self._sweeps(checkpoint_step, steps)
        )

    def _sweeps(self, completed: int, end_step: int) -> list[Sweep]:
        return [
            Sweep([self._step(run, iteration) for run in self._runs], label=iteration)
            for iteration in range(completed + 1, end_step + 1)
        ]

    @staticmethod
    def _step(run: TrialRun, iteration: int) -> GradientStep | NoOpRule:
        split, options, _ = run.trial
        if run.stop and iteration > run.stop.steps:
            return NoOpRule(options.rank)
        per_rating = options.scaling == "own"
        return GradientStep(
            split, options.rank, run.step_size(iteration), options.penalty, per_rating
        )
