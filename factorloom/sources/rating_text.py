"""Ratings as headerless ``user,item,rating`` text, in one folder or in one folder per fold."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)

from factorloom.functions.numbers import parse_double, parse_long
from factorloom.functions.vectors import is_finite
from factorloom.sources import storage

RATING_COLUMNS = ["user_id", "item_id", "rating"]
# Columns that identify a malformed line in error reports.
RAW_LINE_COLUMNS = ["file", "line"]


class MalformedLineError(ValueError):
    """Raised when a line of rating text cannot be parsed in strict mode."""


def get_fold_dir(folder: str, fold: int) -> str:
    return f"{folder}/fold{fold}"


def parse_lines(lines: DataFrame, finite_only: bool = False) -> DataFrame:
    """Parse the ``line`` column, adding ``user_id``, ``item_id``, ``rating`` and ``problem``.

    Whitespace around a field and fields after the third are ignored; quoting is not supported.
    A malformed line gets null fields, with its first validation error in ``problem``. NaN and
    infinite ratings are invalid only if ``finite_only`` is set.
    """
    fields = col("_fields")
    typed_df = lines.withColumn(
        "_fields", split("line", ",", len(RATING_COLUMNS) + 1)
    ).withColumns(
        {
            "user_id": parse_long(get(fields, 0)),
            "item_id": parse_long(get(fields, 1)),
            "rating": parse_double(get(fields, 2)),
        }
    )
    error_code = (
        when(get(fields, 2).isNull(), "too_few_fields")
        .when(isnull("user_id"), "bad_user")
        .when(isnull("item_id"), "bad_item")
        .when(isnull("rating"), "bad_rating")
    )
    if finite_only:
        error_code = error_code.when(~is_finite("rating"), "non_finite_rating")
    validated_columns = [
        when(isnull("problem"), col(name)).alias(name) for name in RATING_COLUMNS
    ]
    return typed_df.withColumn("problem", error_code).select(
        *lines.columns, *validated_columns, "problem"
    )


def clear_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Set ``file`` and ``line`` to null on valid rows to reduce the cost of materializing them."""
    is_malformed = isnotnull("problem")
    masked_columns = {
        name: when(is_malformed, col(name))
        for name in RAW_LINE_COLUMNS
        if name in parsed.columns
    }
    return parsed.withColumns(masked_columns)


def require_well_formed(parsed: DataFrame) -> None:
    """Raise ``MalformedLineError`` with the details of a malformed line, if any exists."""
    malformed_row = parsed.filter(isnotnull("problem")).drop(*RATING_COLUMNS).first()
    if malformed_row:
        details = ", ".join(
            f"{name}={value!r}" for name, value in malformed_row.asDict().items()
        )
        raise MalformedLineError(f"malformed rating line: {details}")


def parse_and_validate_lines(
    lines: DataFrame,
    rejects_path: str | None = None,
    strict: bool = False,
    finite_only: bool = False,
) -> DataFrame:
    """Parse the lines once and return the valid ones as typed rows.

    Malformed lines are never dropped silently: they are written to ``rejects_path`` with their
    error code. If no path is given or ``strict`` is set, the first one fails the job.
    """
    is_malformed = isnotnull("problem")
    parsed = storage.materialize(clear_valid_raw_text(parse_lines(lines, finite_only)))
    if strict or rejects_path is None:
        require_well_formed(parsed)
    else:
        parsed.filter(is_malformed).drop(*RATING_COLUMNS).write.parquet(rejects_path)
    return parsed.filter(~is_malformed).drop("problem", *RAW_LINE_COLUMNS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob pattern as ``(file, line)`` rows."""
    text_df = spark.read.text(path, lineSep="\n")
    return text_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )


def read_fold_lines(spark: SparkSession, folder: str, n_folds: int) -> DataFrame:
    """Read ``(fold, file, line)`` rows from ``fold0`` to ``fold<n_folds - 1>``; all must exist."""
    if n_folds < 1:
        raise ValueError(f"n_folds must be at least 1, not {n_folds}")
    fold_dfs = (
        read_lines(spark, get_fold_dir(folder, fold)).select(
            lit(fold).alias("fold"), "*"
        )
        for fold in range(n_folds)
    )
    return reduce(DataFrame.unionByName, fold_dfs)


def read_ratings(spark: SparkSession, path: str, **validation_options) -> DataFrame:
    """Read ``(user_id, item_id, rating)`` text; see ``parse_and_validate_lines`` for options."""
    return parse_and_validate_lines(read_lines(spark, path), **validation_options)


def read_folds(
    spark: SparkSession, folder: str, n_folds: int, **validation_options
) -> DataFrame:
    """Read per-fold directories like ``read_ratings``, adding a ``fold`` column."""
    return parse_and_validate_lines(
        read_fold_lines(spark, folder, n_folds), **validation_options
    )


def write_fold_lines(lines: DataFrame, folder: str, n_folds: int) -> None:
    """Write ``(fold, line)`` rows as text in a single pass, one directory per non-empty fold.

    ``folder`` must not exist yet, and only becomes visible once all folds are written.
    """
    spark = lines.sparkSession
    with storage.staged(spark, folder) as staging_dir:
        lines.select("fold", "line").write.partitionBy("fold").text(staging_dir)
        staged_entries = storage.list_dir(spark, staging_dir)
        for fold in range(n_folds):
            if f"fold={fold}" in staged_entries:
                storage.rename(
                    spark, f"{staging_dir}/fold={fold}", get_fold_dir(staging_dir, fold)
                )


def write_folds(ratings: DataFrame, folder: str, n_folds: int) -> None:
    """Write ratings losslessly, partitioned by ``fold``, in the layout ``read_folds`` expects."""
    write_fold_lines(
        ratings.withColumn("line", concat_ws(",", *RATING_COLUMNS)), folder, n_folds
    )
    for fold in range(n_folds):
        storage.make_dir(ratings.sparkSession, get_fold_dir(folder, fold))


def unpack_folds(archive: DataFrame, folder: str, n_folds: int) -> None:
    """Extract the fold directories from a ``(folder, line)`` table, ignoring other folders."""
    fold_names = [f"fold{fold}" for fold in range(n_folds)]
    fold = array_position(lit(fold_names), col("folder")) - 1
    lines = archive.filter(col("folder").isin(fold_names)).withColumn("fold", fold)
    write_fold_lines(lines, folder, n_folds)
