"""Mix sources to target weights using Pareto order sampling (Rosén, "On sampling with probability proportional to
size", 1997).

Each source is repeated in full as many times as fit within its target word count. The remaining words are filled by
sampling without replacement. Each document gets an inclusion probability and is ranked by its random odds divided by
its inclusion odds. The sample is the prefix of that ranking whose word count is closest to the remainder.

``plan_mix`` computes a few parameters per source, and ``with_copy_counts`` applies them row by row. This avoids
sorting the texts or moving a whole source into a single task.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate, with_preceding_aggregates
from shelfmark.llm.batches import WORD_PATTERN
from shelfmark.workspace import stage


class MixPlan(NamedTuple):
    """``sources`` has one row per source: source_size, target, whole_copies, inclusion scale and rank cutoff."""

    sources: DataFrame
    length_power: float


def with_size_and_draw(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add or overwrite ``size`` (word count of the full text, 0 if null) and ``draw`` (uniform between 0 and 1).

    The draw hashes the seed, doc_id and text, so it is stable across reruns and task retries, and equal for duplicates.
    """
    high_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    return docs.drop("size", "draw").withColumns(
        {"size": word_count, "draw": (high_bits + 0.5) / 2.0**52}
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_copies: int = 3,
    length_power: float = 0.5,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count, using the ``source``, ``size`` and ``draw`` columns.

    ``weights`` maps sources to weights (default 0), or is a sequence cycled over the sources in code point order, nulls
    last. Targets are capped at ``max_copies`` times the source size, and the excess is redistributed by weight.
    Inclusion probabilities are proportional to ``size ** length_power``, capped at 1; a power of 0 makes them uniform.
    Each source's output word count is within half a document of its target, counting duplicate rows as one document.
    """
    size_histogram = stage(
        docs.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources = _with_weights(
        size_histogram.groupBy("source").agg(F.sum("words").alias("source_size")),
        weights,
    )
    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = _with_targets(stage(sources), budget, max_copies).withColumn(
        "whole_copies", whole_copies
    )
    sources = stage(
        sources.withColumn(
            "missing", F.col("target") - F.col("whole_copies") * F.col("source_size")
        )
    )
    remainders = sources.where("missing > 0").select("source", "missing")

    # Scale the probabilities so the sample's expected word count equals the remainder, with none exceeding 1.
    demands = join_aggregate(
        size_histogram.where("size > 0"), remainders, ["source"], "inner"
    ).withColumns(
        {
            "limit": F.col("words"),
            "weight": F.col("words") * F.pow("size", length_power),
            "budget": F.col("missing"),
        }
    )
    scales = stage(
        join_aggregate(
            remainders,
            _compute_water_fill_levels(demands, ["source"]).withColumnRenamed(
                "level", "scale"
            ),
            ["source"],
        )
    )

    rank = _sampling_rank(
        F.col("draw"),
        _inclusion_probability(F.col("size"), F.col("scale"), length_power),
    )
    ranks = join_aggregate(
        docs.select("source", "size", "draw").where("size > 0"),
        scales,
        ["source"],
        "inner",
    )
    ranks = ranks.groupBy("source", "missing", rank.alias("rank")).agg(
        F.sum("size").alias("words")
    )
    ranks = with_preceding_aggregates(
        ranks, ["source"], ["rank"], F.sum, before=F.col("words")
    )
    sampled = ranks.where(
        F.coalesce("before", F.lit(0)) + F.col("words") / 2 <= F.col("missing")
    )
    cutoffs = sampled.groupBy("source").agg(F.max("rank").alias("cutoff"))
    source_plans = join_aggregate(
        join_aggregate(sources, scales.drop("missing"), ["source"]), cutoffs, ["source"]
    )
    columns = ["source", "source_size", "target", "whole_copies", "scale", "cutoff"]
    return MixPlan(stage(source_plans.select(*columns)), length_power)


def with_copy_counts(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Add source_size, target, inclusion (probability of an extra copy), copies and taken (words across all copies).

    Null is treated as a separate source, and sources missing from the plan get no copies. Documents with no words get
    only the whole copies. Returns one row per input row, overwriting existing columns with these names.
    """
    rows = docs.drop("source_size", "target", "inclusion", "copies", "taken")
    sources = plan.sources
    inclusion = F.coalesce(
        _inclusion_probability(rows["size"], sources["scale"], plan.length_power),
        F.lit(0.0),
    )
    is_sampled = F.coalesce(
        _sampling_rank(rows["draw"], inclusion) <= sources["cutoff"], F.lit(False)
    )
    copies = F.coalesce(sources["whole_copies"], F.lit(0)) + is_sampled.cast("int")
    return rows.join(
        sources, rows["source"].eqNullSafe(sources["source"]), "left"
    ).select(
        rows["*"],
        sources["source_size"],
        sources["target"],
        inclusion.alias("inclusion"),
        copies.alias("copies"),
        (copies * rows["size"]).alias("taken"),
    )


def mix_documents(docs: DataFrame, plan: MixPlan, seed: int = 0) -> DataFrame:
    """Repeat each row by its planned copy count, keeping all columns. ``seed`` must match the one used for the plan."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    copies = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return (
        with_copy_counts(with_size_and_draw(rows, seed), plan)
        .select("row", F.explode(copies))
        .select("row.*")
    )


def _inclusion_probability(size: Column, scale: Column, length_power: float) -> Column:
    return F.when(
        (size > 0) & scale.isNotNull(),
        F.least(scale * F.pow(size, length_power), F.lit(1.0)),
    )


def _sampling_rank(draw: Column, inclusion: Column) -> Column:
    """Return the Pareto rank, random odds divided by inclusion odds: 0 if ``inclusion`` is 1, null if it is 0."""
    return F.try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none that is negative.")
    if isinstance(weights, Mapping):
        weight_lookup = sources.sparkSession.createDataFrame(
            zip(weights, values), "source string, weight double"
        )
        return join_aggregate(sources, weight_lookup, ["source"]).fillna(
            {"weight": 0.0}
        )
    ranked = with_preceding_aggregates(
        sources, [], [F.asc_nulls_last("source")], F.sum, position=F.lit(1)
    )
    return ranked.withColumn(
        "weight", F.lit(values)[F.coalesce("position", F.lit(0)) % len(values)]
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    limit = F.col("source_size") * max_copies
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    demands = sources.where("weight > 0").withColumns(
        {"limit": limit, "budget": F.lit(float(word_budget))}
    )
    level = _compute_water_fill_levels(demands, []).first().level or 0.0
    return sources.withColumn(
        "target", F.least(limit.cast("double"), F.col("weight") * level)
    )


def _compute_water_fill_levels(demands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the ``level`` per key at which the allocations min(limit, level * weight) sum to the budget or all saturate.

    Demands are ordered by saturation level. Each yields a candidate level by assuming that only the preceding demands
    are saturated. Every candidate is a lower bound and one is exact, so the result is their maximum.
    """
    saturation_level = (F.col("limit") / F.col("weight")).alias("fills_at")
    breakpoints = demands.groupBy(*keys, "budget", saturation_level).agg(
        *(F.sum(name).alias(name) for name in ("limit", "weight"))
    )
    breakpoints = with_preceding_aggregates(
        breakpoints,
        keys,
        ["fills_at"],
        F.sum,
        full=F.col("limit"),
        full_weight=F.col("weight"),
    )
    breakpoints = breakpoints.fillna(0, ["full", "full_weight"])
    totals = breakpoints.groupBy(*keys, "budget").agg(
        F.max(F.col("full_weight") + F.col("weight")).alias("all_weight")
    )
    level = F.try_divide(
        F.col("budget") - F.col("full"), F.col("all_weight") - F.col("full_weight")
    )
    return (
        join_aggregate(breakpoints, totals, [*keys, "budget"])
        .groupBy(*keys)
        .agg(F.max(level).alias("level"))
    )
