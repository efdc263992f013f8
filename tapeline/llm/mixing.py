"""Curriculum data mixing with source weights that vary over the course of training.

A source's schedule lists its weights at equally spaced knots from the start of training (position 0) to the
end (position 1), with linear interpolation in between. The area under the schedule determines the source's share
of the budget, and the cumulative area determines how fast that share is consumed. Each source's documents are
concatenated in a seeded random order that repeats every epoch. Each copy of a document is assigned the position
at which the source's cumulative demand reaches that copy's midpoint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.columns import (
    count_at_most,
    let,
    alias_to_placeholders,
    restore_column_names,
)
from tapeline.llm.groups import (
    skew_aware_left_join,
    hash_bucket,
    with_bucketed_prefix_sum,
)
from tapeline.operators.joins import lookup_join
from tapeline.sources.workspace import materialize


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Materialize the `documents` count and total `source_size` per `source`. Null is treated as its own source."""
    doc_sizes = docs.select("source", _non_negative_size(size).alias("size"))
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    return materialize(totals, "source_sizes")


def source_targets(
    sizes: DataFrame, schedules: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add each source's `schedule` and `target` size in the mix to the `source_sizes` output, and materialize it.

    `schedules` has one row per `source`, with a `schedule` of one or more non-negative weights. The budget is
    `budget_ratio` times the corpus size and is allocated in proportion to the area under each schedule. Targets are
    capped at `max_epochs` times the source size, and the excess is redistributed to the other sources. A source
    without a schedule gets a target of zero. If every source reaches its cap, the mix stays under budget.
    """
    if budget_ratio < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_ratio must not be negative, and max_epochs must be positive."
        )
    weights = F.coalesce(F.col("schedule").cast("array<double>"), F.array(F.lit(0.0)))
    is_valid = (F.size(weights) > 0) & F.forall(
        weights, lambda weight: weight.between(0, 1e300)
    )
    validated = F.when(is_valid, weights).otherwise(
        F.raise_error(F.lit("A schedule needs finite weights, none negative."))
    )
    schedule = F.when(F.size(validated) == 1, F.concat(validated, validated)).otherwise(
        validated
    )
    sources = lookup_join(
        sizes, schedules.select("source", "schedule"), ["source"]
    ).withColumn("schedule", schedule)
    sources = materialize(sources, "source_schedules")

    weight = F.element_at(_cumulative_areas(F.col("schedule")), -1)
    cap = F.col("source_size") * float(max_epochs)
    level = _solve_water_filling_level(sources, weight, cap, budget_ratio)
    return materialize(
        sources.withColumn("target", F.least(weight * level, cap)), "source_targets"
    )


def mix_by_curriculum(
    docs: DataFrame, targets: DataFrame, size: Column, seed: int = 0
) -> DataFrame:
    """Return the training order: one row per document copy, with `epoch` and `position`, range-sorted by position.

    `targets` is the output of `source_targets`. Documents are never split, so a source can miss its target by up to
    half a document. Documents with a null or non-positive `size` are dropped. Duplicate rows are treated as separate
    documents. The result is deterministic for the same documents and seed, regardless of input partitioning.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    df = alias_to_placeholders(
        docs,
        source=F.col("source"),
        size=_non_negative_size(size),
        doc_id=F.col("doc_id"),
        draw=doc_hash,
    )
    # Wrap the source in a struct to make the key null-safe.
    df = df.withColumn("stream", F.struct("source"))
    bucket = hash_bucket(docs.sparkSession, F.col("draw"))
    df = with_bucketed_prefix_sum(
        df, ["stream"], bucket, ["draw", "doc_id", "size"], F.col("size"), "before"
    )
    targets_with_areas = targets.withColumn(
        "areas", _cumulative_areas(F.col("schedule"))
    )
    df = skew_aware_left_join(
        df, targets_with_areas, ["source"], "documents", F.col("draw")
    )

    midpoint = F.col("before") + F.col("size") / 2
    n_copies = F.when(
        F.col("size") > 0, F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    ).cast("int")
    sampled = df.withColumn(
        "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
    )
    target_fraction = (midpoint + F.col("epoch") * F.col("source_size")) / F.col(
        "target"
    )
    positioned = sampled.withColumn(
        "position",
        _schedule_inverse_cdf(target_fraction, F.col("schedule"), F.col("areas")),
    )
    return restore_column_names(
        positioned.orderBy("position", "draw", "doc_id", "epoch"),
        docs,
        "epoch",
        "position",
    )


def _non_negative_size(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(0))


def _solve_water_filling_level(
    sources: DataFrame, weight: Column, cap: Column, budget_ratio: float
) -> float:
    """Find the size per unit weight at which the targets sum to the budget, or at which every source is capped."""
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        sums = [
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ]
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped), *sums
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return level
        level = (budget_ratio * total_size - (capped_size or 0.0)) / uncapped_weight
        prev_n_capped = n_capped


def _cumulative_areas(schedule: Column) -> Column:
    """Compute the cumulative area under a schedule at each knot, using the trapezoidal rule."""
    n_segments = F.size(schedule) - 1

    def append_area(acc: Column, knot: Column) -> Column:
        return F.array_append(
            acc,
            F.element_at(acc, -1)
            + (schedule[knot - 1] + schedule[knot]) / (2 * n_segments),
        )

    return F.aggregate(
        F.sequence(F.lit(1), n_segments), F.array(F.lit(0.0)), append_area
    )


def _schedule_inverse_cdf(fraction: Column, schedule: Column, areas: Column) -> Column:
    """Find the position where the cumulative area reaches `fraction` of the total, solving a quadratic in one segment."""
    n_segments = F.size(schedule) - 1
    target_area = fraction * F.element_at(areas, -1)

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = (target_area - areas[segment]) * n_segments
        start_weight = schedule[segment]
        root = F.sqrt(
            F.greatest(
                start_weight * start_weight
                + 2 * (schedule[segment + 1] - start_weight) * remaining_area,
                F.lit(0.0),
            )
        )
        # This form of the quadratic formula also works when the weight is constant across the segment.
        return (
            segment
            + F.coalesce(
                F.try_divide(2 * remaining_area, start_weight + root), F.lit(0.0)
            )
        ) / n_segments

    return let(
        F.least(count_at_most(areas, target_area), n_segments) - 1, solve_in_segment
    )
