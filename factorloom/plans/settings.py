"""Settings shared across jobs."""

from pyspark.sql import SparkSession

from factorloom.model import Penalty
from factorloom.operators.ratings import Split
from factorloom.sources.storage import make_temp_path

N_FOLDS = 5
FOLDS = tuple(range(N_FOLDS))
# Jobs that need a single test set hold out the first fold.
HOLD_OUT = Split.holding_out(0, N_FOLDS)
# L2 regularization weights used to evaluate and continue training the stored model.
PENALTY = Penalty(user=0.5, item=0.25)


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if set, or else a new temp path in shared storage named after the job."""
    return out_dir or make_temp_path(spark, job_name)
