"""Schemas and readers for the Parquet tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from factorloom.model import Model
from factorloom.operators.ratings import filter_valid_ratings

SCHEMAS = {
    "ratings": "user_id long, item_id long, rating double, fold int, rated_at timestamp_ntz",
    "rating_lines": "line_id long, folder string, line string",
    "rating_feed": (
        "event_id long, user_id long, item_id long, rating double, "
        "rated_at timestamp_ntz, logged_at timestamp_ntz"
    ),
    "score_requests": "request_id long, user_id long, item_id long, requested_at timestamp_ntz",
    "user_factors": "user_id long, u array<double>",
    "item_factors": "item_id long, v array<double>",
    "user_factor_updates": "update_id long, user_id long, u array<double>, saved_at timestamp_ntz",
    "model_lines": "folder string, file_no long, line_no long, line string",
}

# Approximate input size per micro-batch when processing a backlog.
BYTES_PER_BATCH = 16 * 2**30


@dataclass(frozen=True)
class TableCatalog:
    """A catalog of tables, each stored under ``folder`` as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The braces make the path a glob, the only way a streaming source accepts a single file.
        glob_pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(
            glob_pattern
        )

    def usable_ratings(self) -> DataFrame:
        """Return the ratings with non-null user and item ids and a finite value."""
        return filter_valid_ratings(self.read("ratings"))

    def raw_model(self) -> Model:
        """Load the stored model unfiltered, including invalid vectors."""
        return Model(self.read("user_factors"), self.read("item_factors"))

    def model(self) -> Model:
        """Load the stored model, dropping invalid vectors."""
        return self.raw_model().sound()
