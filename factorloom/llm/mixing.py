"""Mixing sources to target weights by systematic sampling, with built-in functions only.

A document's expected number of copies is its source's target over its source's size. These are
summed along each source, one random offset is added, and a document is emitted once for every whole
number that the sum crosses at it. So each document gets its expectation rounded down or up, and the
roundings cancel instead of adding up as independent draws would.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from factorloom.llm.columns import WORD_PATTERN, wrap_in_struct, row_hash, sanitize_text
from factorloom.llm.workspace import Workspace
from factorloom.operators.ordered import with_running_aggregates

# Copies are summed in whole parts of this many to a copy, so the order of addition cannot matter.
_WEIGHT_SCALE = 10**12


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold.

    ``weights`` is a cycle dealt to the sources in code point order, the null source last, or a
    table of ``source`` and ``weight``, in which an unlisted source weighs 0. The sources share
    ``volume`` times the corpus's words by weight. No target exceeds ``max_repeats`` times its
    source's size; the excess goes to the other sources by weight, as far as they have room.
    """

    weights: Sequence[float] | DataFrame
    volume: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not isinstance(self.weights, DataFrame)
            and min(self.weights, default=-1) < 0
        ):
            raise ValueError("a cycle of weights needs at least one, and none below 0")
        if self.volume < 0 or self.max_repeats < 1:
            raise ValueError("volume must be at least 0 and max_repeats at least 1")


def compute_copy_counts(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per row: ``doc_id, size, source_size, target, taken, copies, source``, sizes in words.

    A source's taken words miss its target by less than its largest document. The draw depends only
    on the rows and the seed. A null text has size 0, a null source is a source of its own, and a
    source without words gets no copies. Documents of equal size are ordered by a seeded hash. Rows
    equal in id (null or not), source and text all count towards the sizes and share one draw, like
    one document of their joint size. An empty table gives no rows. Other columns are ignored.
    """
    return _sample_documents(docs, recipe).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        explode(array_repeat("source", col("n_rows").cast("int"))).alias("source"),
    )


def mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each row, with all its columns, as often as ``draw_copies`` says."""
    ids = col("doc_id"), col("source").cast("string").alias("source")
    drawn = _sample_documents(docs, recipe).filter("copies > 0")
    drawn = drawn.select(
        struct(*ids, "row_hash").alias("key"), col("copies").cast("int")
    )
    rows = wrap_in_struct(docs, key=struct(*ids, row_hash().alias("row_hash")))
    return rows.join(drawn, "key").select(inline(array_repeat("row", col("copies"))))


def _sample_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    sizes = docs.select(
        "doc_id",
        col("source").cast("string"),
        row_hash().alias("row_hash"),
        regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    with Workspace(docs.sparkSession) as workspace:
        sizes = workspace.save(
            sizes.groupBy(*sizes.columns).agg(count("*").alias("n_rows"))
        )
        words = col("size") * col("n_rows")
        sources = workspace.save(
            sizes.groupBy("source").agg(F.sum(words).alias("source_size"))
        )
        targets = workspace.save(
            _compute_targets(
                _assign_weights(sources, recipe, workspace), recipe, workspace
            )
        )

        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        expected = _join_on_source(sizes, targets).withColumn(
            "expected", (rate * _WEIGHT_SCALE).cast("decimal(20, 0)")
        )
        # In order of size, a rounding is made up for by documents of about the same size.
        order = [words, xxhash64(lit(recipe.seed), "row_hash"), "doc_id"]
        summed = with_running_aggregates(
            workspace.save(expected), ["source"], order, so_far=(F.sum, "expected")
        )
    offset = pmod(xxhash64(lit(recipe.seed), "source"), lit(_WEIGHT_SCALE))
    crossed = expr(
        f"reach div {_WEIGHT_SCALE} - (reach - expected) div {_WEIGHT_SCALE}"
    )
    return summed.withColumn("reach", col("so_far") + offset).withColumn(
        "copies", crossed
    )


def _assign_weights(
    sources: DataFrame, recipe: MixConfig, workspace: Workspace
) -> DataFrame:
    if isinstance(recipe.weights, DataFrame):
        listed = recipe.weights.groupBy("source").agg(F.max("weight").alias("weight"))
        weight = greatest(col("weight").cast("double"), lit(0.0))
        return _join_on_source(sources, listed).withColumn("weight", weight)
    numbered = _with_running_aggregates(
        sources, [asc_nulls_last("source")], workspace, number=(F.sum, lit(1))
    )
    cycle = lit([float(weight) for weight in recipe.weights])
    turn = ((col("number") - 1) % len(recipe.weights)).cast("int")
    return numbered.select(*sources.columns, cycle[turn].alias("weight"))


def _compute_targets(
    sources: DataFrame, recipe: MixConfig, workspace: Workspace
) -> DataFrame:
    """Fill the sources to a common level of words per weight, each at most to its ceiling.

    Sources fill up in order of ceiling per weight. Supposing that exactly those before a source are
    full gives a level that is never too high, and is right for the first source that is not full.
    """
    sources = sources.withColumn("ceiling", col("source_size") * recipe.max_repeats)
    ceiling = col("ceiling")
    weight = col("weight")
    wanted = F.sum("source_size") * recipe.volume
    spare = sources.agg(F.sum(when(weight > 0, ceiling)) - wanted).scalar()
    rest = _with_running_aggregates(
        sources.filter(weight > 0),
        [desc(ceiling / weight), "source"],
        workspace,
        ceilings=(F.sum, ceiling),
        weights=(F.sum, weight),
    )
    level = rest.select(((col("ceilings") - spare) / col("weights")).alias("level"))
    share = weight * coalesce(level.agg(F.max("level")).scalar(), lit(0.0))
    return sources.select(
        "source", "source_size", least(share, ceiling).alias("target")
    )


def _with_running_aggregates(
    rows: DataFrame, order: list, workspace: Workspace, **aggregates
) -> DataFrame:
    """Running aggregates over a whole table, which may list millions of sources."""
    keyed = rows.withColumn("whole", lit(0))
    return with_running_aggregates(
        keyed, ["whole"], order, workspace, **aggregates
    ).drop("whole")


def _join_on_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
    facts = facts.withColumnRenamed("source", "listed")
    return rows.join(facts, col("source").eqNullSafe(col("listed")), "left").drop(
        "listed"
    )
