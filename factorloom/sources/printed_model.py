"""Recovering vectors from models saved as printed tuples: ``(12, array([ 0.5 , -1.25]))``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    every,
    forall,
    isnotnull,
    lit,
    max_by,
    min_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from factorloom.functions.numbers import parse_double, parse_long
from factorloom.functions.vectors import is_finite
from factorloom.model import ENTITY_KEYS, ITEM, USER, Model
from factorloom.operators.ordered import with_running_aggregates
from factorloom.sources.model_store import SUFFIXES
from factorloom.sources.storage import materialize

RECORD_KEY = ["side", "file_no", "first_line"]
# The id and the component list of a printed record whose white space has been removed.
RECORD_ID_PATTERN = r"\A\(([^,]*),"
RECORD_COMPONENTS_PATTERN = r"\A\([^,]*,array\(\[([^\]]*)\]\)\)\z"


def parse_printed_model(lines: DataFrame, name: str = "model") -> DataFrame:
    """One ``(side, file_no, line_no, entity_id, factors)`` row per printed record.

    ``lines`` holds ``(folder, file_no, line_no, line)``; only the folders ``<name>_U`` and
    ``<name>_V`` are read. A record starts at a line that begins with ``(`` and wraps over the lines
    after it. ``factors`` is null for a record that is cut short, abridged or not finite.
    """
    side = when(col("folder") == name + SUFFIXES[USER], USER.name).otherwise(ITEM.name)
    folders = [name + suffix for suffix in SUFFIXES.values()]
    lines = lines.filter(col("folder").isin(folders)).select(
        side.alias("side"),
        "file_no",
        "line_no",
        regexp_replace("line", r"(?U)\s+", "").alias("text"),
        when(col("line").startswith("("), col("line_no")).alias("opens"),
    )
    lines = with_running_aggregates(
        lines, ["side", "file_no"], ["line_no"], first_line=(F.max, "opens")
    )
    pieces = sort_array(collect_list(struct("line_no", "text")))
    records = (
        _filter_candidate_lines(lines.filter("first_line IS NOT NULL AND text != ''"))
        .groupBy(*RECORD_KEY)
        .agg(
            array_join(pieces["text"], "").alias("text"), every("whole").alias("whole")
        )
    )
    components = split(regexp_extract("text", RECORD_COMPONENTS_PATTERN, 1), ",")
    parsed = records.select(
        "side",
        "file_no",
        col("first_line").alias("line_no"),
        parse_long(regexp_extract("text", RECORD_ID_PATTERN, 1)).alias("entity_id"),
        when(col("whole"), transform(components, parse_double)).alias("factors"),
    )
    sound = isnotnull("entity_id") & forall("factors", is_finite)
    return parsed.withColumn("factors", when(sound, col("factors")))


def build_latest_model(records: DataFrame, rank: int) -> Model:
    """The model made of each id's last record with ``rank`` sound components."""
    last = max_by("factors", struct("file_no", "line_no")).alias("factors")
    vectors = records.filter(size("factors") == rank).groupBy(*ENTITY_KEYS).agg(last)
    return Model.from_stacked(vectors, rank)


def _filter_candidate_lines(lines: DataFrame) -> DataFrame:
    """The ``whole`` of each record that may be sound, and of the others the lines with the id.

    A broken record can run on to the end of its file, which must not end up in one task.
    """
    text, line_no = col("text"), col("line_no")
    brackets = (F.sum(regexp_count(text, lit(rf"\{mark}"))) for mark in "([])")
    may_be_sound = (
        (concat_ws(",", *brackets) == "2,1,1,2")
        & max_by(text.endswith(")"), line_no)
        & ~bool_or(text.rlike(r"[^-+.,0-9eE()\[\]ary]|\.\."))
    )
    past_digits = when(~text.rlike(r"\A\(?[-+0-9]*\z"), line_no)
    id_end = when(min_by(text.contains(","), past_digits), F.min(past_digits))
    last = when(may_be_sound, F.max(line_no)).otherwise(
        coalesce(id_end, F.min(line_no))
    )
    # The struct keeps the gathering from reusing the join's partitions, so that they can be split.
    lines = materialize(lines.withColumn("record", struct(*RECORD_KEY)))
    limits = lines.groupBy("record").agg(
        last.alias("last_line"), may_be_sound.alias("whole")
    )
    return lines.join(materialize(limits), "record").filter("line_no <= last_line")
