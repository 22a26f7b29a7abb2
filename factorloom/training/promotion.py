"""Retrain the live model and promote the candidate only if it has a lower held-out error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt

from factorloom.model import DEFAULT_SEED, ENTITY_KEYS, Model, Penalty, explode_by_side
from factorloom.operators.gradients import shift_to_mean_sql, initial_vector
from factorloom.operators.ratings import Split, assign_folds, in_folds
from factorloom.operators.scoring import predict
from factorloom.sources.storage import ScratchSpace, create_small_df
from factorloom.sources.versions import VersionedStore
from factorloom.training import alternating
from factorloom.training.alternating import Passes
from factorloom.training.matrix import SINGLE_FOLD_SPLIT, assign_single_fold


class ModelRegistry:
    """A directory of versioned models. The latest complete version is live; older ones are kept."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedStore(spark, path)

    def publish(self, model: Model, benchmark: Model | None = None, **facts) -> int:
        """Publish a new version. ``benchmark`` is the model as evaluated, before the full refit."""
        tables = {"users": model.users, "items": model.items}
        if benchmark:
            tables["benchmark"] = benchmark.stacked()
        return self.versions.append(
            tables, rank=model.rank, refitted=bool(benchmark), **facts
        )

    def live(self) -> Model:
        version = self.versions.latest()
        if version is None:
            raise FileNotFoundError(
                f"no model has been published in {self.versions.path}"
            )
        users, items = (
            self.versions.read(name, version) for name in ("users", "items")
        )
        return Model(users, items, self.versions.facts(version)["rank"])

    def benchmark(self) -> Model:
        """Return the baseline for candidates. The live model may have been fitted on the test set."""
        live = self.live()
        version = self.versions.latest()
        if not self.versions.facts(version).get("refitted"):
            return live
        return Model.from_stacked(self.versions.read("benchmark", version), live.rank)


def retrain_and_promote(
    ratings: DataFrame,
    registry: ModelRegistry,
    penalty: Penalty = Penalty(2.0, 2.0),
    passes: Passes | int = Passes(at_least=3),
    hold_out_one_in: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Retrain, and if the held-out error is lower, refit on all ratings and publish the result.

    New ids are added to the model, and ids without ratings keep their vectors. Both models are
    evaluated on the same held-out pairs and fall back to the mean training rating where a vector is
    missing, so neither benefits from leaving rows unscored. Keep ``seed`` fixed across runs so that
    those pairs never leak into either model's training data. Returns one row per model.
    """
    previous = registry.benchmark()
    split = Split.holding_out(0, hold_out_one_in)
    rule = alternating.LeastSquares(SINGLE_FOLD_SPLIT, previous.rank, penalty, seed)
    with ScratchSpace(ratings.sparkSession) as scratch:
        ratings = scratch.save(assign_folds(ratings, hold_out_one_in, seed))
        train = ratings.filter(in_folds(split.train))
        test = ratings.filter(in_folds(split.test))
        n_train, mean = train.agg(count("*"), avg("rating")).first()
        if not n_train:
            raise ValueError("there are no ratings to retrain on")

        def fill_missing_vectors(
            vectors: DataFrame, fallback_vectors: DataFrame
        ) -> Model:
            missing = fallback_vectors.join(vectors, ENTITY_KEYS, "left_anti")
            return Model.from_stacked(
                scratch.save(vectors.unionByName(missing)), rule.rank
            )

        def fit_with_warm_start(model: Model, train_df: DataFrame) -> Model:
            random_df = (
                explode_by_side(train_df)
                .distinct()
                .withColumn("draw", initial_vector(model.rank, seed))
            )
            random_df = random_df.selectExpr(
                *ENTITY_KEYS, f"{shift_to_mean_sql('draw', model.rank, mean)} factors"
            )
            start = fill_missing_vectors(model.stacked(), random_df)
            trained = alternating.fit(
                assign_single_fold(train_df), [rule], passes, start
            ).vectors
            return fill_missing_vectors(trained, model.stacked())

        candidate = fit_with_warm_start(previous, train)
        before, after = (
            _compute_held_out_error(test, model, mean)
            for model in (previous, candidate)
        )
        promoted = after.n_test > 0 and after.rmse < before.rmse
        versions = [registry.versions.latest(), None]
        if promoted:
            final = fit_with_warm_start(
                fill_missing_vectors(candidate.stacked(), registry.live().stacked()),
                ratings,
            )
            metrics = {"rmse": after.rmse, "replaced_rmse": before.rmse}
            versions[1] = registry.publish(final, benchmark=candidate, **metrics)
    rows = [
        ("previous", n_train, *before, versions[0], not promoted),
        ("retrained", n_train, *after, versions[1], promoted),
    ]
    count_fields = "n_train long, n_test long, n_scored long"
    schema = f"model string, {count_fields}, rmse double, version int, live boolean"
    return create_small_df(ratings.sparkSession, rows, schema)


def _compute_held_out_error(test: DataFrame, model: Model, fallback: float):
    residual = coalesce("prediction", lit(fallback)) - col("rating")
    metrics = predict(test, model, "left").agg(
        count("*").alias("n_test"),
        count("prediction").alias("n_scored"),
        sqrt(avg(residual * residual)).alias("rmse"),
    )
    return metrics.first()
