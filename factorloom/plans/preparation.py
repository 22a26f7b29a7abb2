"""Jobs that split, profile and validate the ratings before training."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import estimates, graph, ratings, validation
from factorloom.operators.ratings import Split, in_folds
from factorloom.plans.settings import FOLDS, N_FOLDS, resolve_output_dir
from factorloom.sources.tables import TableCatalog


def split_fold(
    spark: SparkSession, data_dir: str, fold: int = 0, n_folds: int = N_FOLDS
) -> DataFrame:
    """Label one fold as the test set and the others as the training set."""
    ratings_df = TableCatalog(spark, data_dir).usable_ratings().drop("rated_at")
    return ratings.label_split(ratings_df, Split.holding_out(fold, n_folds))


def split_latest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's most recent rating for a temporal train/test split."""
    return ratings.hold_out_latest(
        TableCatalog(spark, data_dir).usable_ratings().drop("fold")
    )


def entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users and items that have ratings, with their rating counts and a dense index."""
    return ratings.index_entities(TableCatalog(spark, data_dir).usable_ratings())


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, users and items of every cross-validation split."""
    splits = ratings.cross_validation_splits(N_FOLDS)
    sizes_df = ratings.split_sizes(
        TableCatalog(spark, data_dir).usable_ratings(), splits
    )
    return sizes_df.selectExpr(
        "split AS fold", "n_train", "n_test", "n_users", "n_items"
    )


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users, items and pairs of every training set, to size a run."""
    return estimates.estimate_split_sizes(
        TableCatalog(spark, data_dir).usable_ratings(), N_FOLDS
    )


def approx_busiest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (IDs with at least 0.5% of ratings), which limit the learning rate."""
    return estimates.find_heavy_hitters(
        TableCatalog(spark, data_dir).usable_ratings(), min_share=0.005
    )


def validate_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count invalid and duplicate ratings per fold, and write the invalid rows to ``unusable``."""
    ratings_df = TableCatalog(spark, data_dir).read("ratings")
    output_dir = resolve_output_dir(spark, out_dir, "validate-ratings")
    validation.get_unusable_ratings(ratings_df).write.parquet(f"{output_dir}/unusable")
    return validation.build_rating_report(ratings_df)


def validate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored model's missing, invalid and unused vectors."""
    catalog = TableCatalog(spark, data_dir)
    return validation.build_vector_report(catalog.usable_ratings(), catalog.raw_model())


def fold_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cold-start and leaked test rows, which make cross-validation scores optimistic."""
    return validation.compute_fold_overlap(
        TableCatalog(spark, data_dir).usable_ratings().filter(in_folds(FOLDS))
    )


def rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ratings to the 10-core, where each user and item has at least ten neighbors.

    Ten neighbors are enough to determine a factor vector.
    """
    ratings_df = (
        TableCatalog(spark, data_dir)
        .usable_ratings()
        .select("user_id", "item_id", "rating")
    )
    return graph.find_k_core(ratings_df, min_partners=10)


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; predictions across them are not meaningful."""
    return graph.connected_components(TableCatalog(spark, data_dir).usable_ratings())
