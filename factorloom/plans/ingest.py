"""Jobs that import, export and update ratings and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from factorloom.model import DEFAULT_RANK, Model
from factorloom.operators import feeds
from factorloom.operators.ratings import assign_folds
from factorloom.plans.settings import N_FOLDS, resolve_output_dir
from factorloom.sources import rating_text
from factorloom.sources.model_store import load_model, save_model
from factorloom.sources.printed_model import parse_printed_model
from factorloom.sources.storage import materialize
from factorloom.sources.tables import TableCatalog
from factorloom.sources.versions import VersionedStore


def read_ratings(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse rating lines and tag malformed ones with their error, or fail on them if ``strict``."""
    parsed_df = rating_text.parse_lines(
        TableCatalog(spark, data_dir).read("rating_lines")
    )
    if strict:
        rating_text.require_well_formed(parsed_df)
    return parsed_df.drop("folder", "line")


def read_folds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the fold directories into the typed table ``ratings``.

    Malformed lines are written to ``rejected``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "read-folds")
    rating_text.unpack_folds(
        TableCatalog(spark, data_dir).read("rating_lines"),
        f"{output_dir}/text",
        N_FOLDS,
    )
    validation_options = {"rejects_path": f"{output_dir}/rejected", "strict": strict}
    ratings_df = rating_text.read_folds(
        spark, f"{output_dir}/text", N_FOLDS, **validation_options
    )
    ratings_df.write.partitionBy("fold").parquet(f"{output_dir}/ratings")
    return (
        spark.read.schema(ratings_df.schema)
        .parquet(f"{output_dir}/ratings")
        .select(*ratings_df.columns)
    )


def write_folds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign ratings to random folds, write them as text under ``folds``, and read them back."""
    folds_dir = f"{resolve_output_dir(spark, out_dir, 'write-folds')}/folds"
    folds_df = assign_folds(TableCatalog(spark, data_dir).usable_ratings(), N_FOLDS)
    rating_text.write_folds(folds_df, folds_dir, N_FOLDS)
    return rating_text.read_folds(spark, folds_dir, N_FOLDS).select(
        *rating_text.RATING_COLUMNS, "fold"
    )


def save_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "text",
) -> DataFrame:
    """Export the stored model to ``model_U`` and ``model_V``, and read it back."""
    prefix = f"{resolve_output_dir(spark, out_dir, 'save-factors')}/model"
    save_model(TableCatalog(spark, data_dir).raw_model(), prefix, file_format)
    return load_model(spark, prefix, file_format=file_format).stacked()


def import_saved_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert a model's text dump to ``model_U`` and ``model_V``.

    Malformed records are written to ``rejected``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "import-factors")
    records_df = materialize(
        parse_printed_model(TableCatalog(spark, data_dir).read("model_lines"))
    )
    valid_df = records_df.filter(isnotnull("factors"))
    save_model(Model.from_stacked(valid_df, DEFAULT_RANK), f"{output_dir}/model")
    records_df.filter(isnull("factors")).drop("factors").write.parquet(
        f"{output_dir}/rejected"
    )
    return records_df


def merge_rating_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the rating history and publish the result as a new version.

    A later run with the same ``out_dir`` starts from the latest published version.
    """
    catalog = TableCatalog(spark, data_dir)
    store = VersionedStore(spark, resolve_output_dir(spark, out_dir, "merged-ratings"))
    latest_version = store.latest()
    base_df = (
        catalog.read("ratings")
        if latest_version is None
        else store.read("ratings", latest_version)
    )
    new_version = store.append(
        {"ratings": feeds.merge_feed(base_df, catalog.read("rating_feed"))}
    )
    return store.read("ratings", new_version)


def upsert_user_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest valid vector and publish the result as a new version.

    Invalid updates are written to ``rejected``. A later run with the same ``out_dir`` starts from
    the latest published version.
    """
    catalog = TableCatalog(spark, data_dir)
    store = VersionedStore(spark, resolve_output_dir(spark, out_dir, "user-factors"))
    latest_version = store.latest()
    updates_df = catalog.read("user_factor_updates")
    base_df = (
        catalog.read("user_factors")
        if latest_version is None
        else store.read("users", latest_version)
    )
    outputs = {
        "users": feeds.upsert_user_vectors(base_df, updates_df, DEFAULT_RANK),
        "rejected": feeds.get_invalid_updates(updates_df, DEFAULT_RANK),
    }
    return store.read("users", store.append(outputs))
