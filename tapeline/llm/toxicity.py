"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts, with no negative examples required.

Spark samples both datasets and selects the terms (`cues`) that are significantly more frequent among the positives.
Their weights are fitted in NumPy with positive-unlabelled (PU) learning, and scoring runs on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.evaluation import with_pushdown_barrier
from tapeline.llm.columns import (
    text_or_empty,
    alias_to_placeholders,
    restore_column_names,
)
from tapeline.llm.cues import TermCounts, count_terms, document_frequencies
from tapeline.llm.groups import broadcast_if_small
from tapeline.llm.pu_learning import Examples, fit_weights, sigmoid
from tapeline.llm.tasks import (
    map_batches,
    lengths_to_offsets,
    prepare_workers,
    text_slices,
)
from tapeline.sources.workspace import materialize

DEFAULT_THRESHOLD = 0.3

# Feature selection thresholds: a term's G-test statistic (p of about 0.001) and its estimated precision.
_MIN_EVIDENCE = 10.0
_MIN_PRECISION = 0.7

_TYPICAL_WORD_COUNT = 300
_MIN_PRIOR = 1e-6


@dataclass(frozen=True)
class TrainingBounds:
    """Upper limits on the distinct positive texts, distinct unlabelled texts and terms used in training."""

    positives: int = 10_000
    unlabelled: int = 40_000
    cues: int = 2_048


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model. `weights` holds one weight per term in `cues`, then the length weight, then the intercept."""

    cues: tuple[str, ...]
    weights: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full text is toxic. Null and empty texts use only the intercept."""
        terms = pa.array(self.cues, pa.string())
        weights = np.array(self.weights)

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            logits = [
                _build_examples(count_terms(texts[row_slice], terms)).logits(weights)
                for row_slice in text_slices(texts)
            ]
            return pa.array(sigmoid(np.concatenate([[], *logits])))

        prepare_workers(docs.sparkSession)
        texts = alias_to_placeholders(
            docs, content=with_pushdown_barrier(text_or_empty())
        )
        # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
        return restore_column_names(
            texts.withColumn(
                "score", predict_probability.asNondeterministic()("content")
            ),
            docs,
            "score",
        )

    def keep_clean(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        return restore_column_names(
            self.score(alias_to_placeholders(docs, text=F.col("text"))).filter(
                F.col("score") < threshold
            ),
            docs,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet folder."""
        row = (list(self.cues), list(self.weights))
        spark.createDataFrame(
            [row], "cues array<string>, weights array<double>"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        return cls(*map(tuple, spark.read.parquet(path).first()))


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    bounds: TrainingBounds = TrainingBounds(),
) -> ToxicityModel:
    """Fit a model on the `text` column of both DataFrames. `prior` is the fraction of unlabelled texts that are toxic.

    Each sample takes the distinct texts with the smallest hashes, so duplicates count once and training is
    deterministic. If either DataFrame is empty, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1.")
    prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
    samples = _sample_distinct_texts(
        positives, bounds.positives
    ), _sample_distinct_texts(unlabelled, bounds.unlabelled)
    sample_sizes = [sample.count() for sample in samples]
    if not all(sample_sizes):
        return ToxicityModel((), (0.0, float(np.log(prior / (1 - prior)))))
    terms = _select_predictive_terms(*samples, *sample_sizes, prior, bounds.cues)
    weights = fit_weights(
        *(_build_examples(_collect_term_counts(sample, terms)) for sample in samples),
        len(terms),
        prior,
    )
    return ToxicityModel(terms, tuple(weights.tolist()))


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, bounds: TrainingBounds = TrainingBounds()
) -> ToxicityModel:
    """Fit a model on a corpus where `labels` provides `toxic` (0 or 1) for a random sample of `doc_id`s.

    Documents labelled 1 are the positives, and the whole corpus is the unlabelled set. Labels of 0 are used only to
    estimate the prior. Null labels are ignored, and the prior is 0 if there are no labels.
    """
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    positive_ids = materialize(
        labels.filter(F.col("toxic") == 1).select("doc_id"), "confirmed_ids"
    )
    texts = docs.select("doc_id", "text")
    positives = materialize(
        texts.join(broadcast_if_small(positive_ids), "doc_id", "left_semi"),
        "confirmed_texts",
    )
    return fit_toxicity(positives, texts, prior, bounds)


def _sample_distinct_texts(docs: DataFrame, max_texts: int) -> DataFrame:
    """Materialize a sample of at most `max_texts` distinct full texts. Only hashes are shuffled to select them."""
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    sampled_hashes = texts.select("draw").distinct().orderBy("draw").limit(max_texts)
    return materialize(
        texts.join(F.broadcast(sampled_hashes), "draw", "left_semi").dropDuplicates(
            ["draw"]
        ),
        "sample",
    )


def _select_predictive_terms(
    positives: DataFrame,
    unlabelled: DataFrame,
    n_positive: int,
    n_unlabelled: int,
    prior: float,
    max_terms: int,
) -> tuple[str, ...]:
    """Return the top terms by G-test statistic among those that meet the precision and significance thresholds."""

    def compute_partial_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield pa.record_batch(
                    list(document_frequencies(batch["text"][row_slice])),
                    ["cue", "texts"],
                )

    def aggregate_frequencies(sample: DataFrame, output_column: str) -> DataFrame:
        partial_counts = map_batches(
            sample.select("text"), compute_partial_frequencies, "cue string, texts long"
        )
        return partial_counts.groupBy("cue").agg(F.sum("texts").alias(output_column))

    positive_freq = F.col("known")
    unlabelled_freq = F.coalesce("unknown", F.lit(0))
    pooled_rate = (positive_freq + unlabelled_freq) / (n_positive + n_unlabelled)
    g_statistic = 2 * sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / (pooled_rate * sample_size))
        for observed, sample_size in (
            (positive_freq, n_positive),
            (unlabelled_freq, n_unlabelled),
        )
    )
    meets_min_precision = (
        prior * positive_freq / n_positive
        >= _MIN_PRECISION * unlabelled_freq / n_unlabelled
    )
    top_terms = (
        aggregate_frequencies(positives, "known")
        .filter(positive_freq > 1)
        .join(aggregate_frequencies(unlabelled, "unknown"), "cue", "left")
        .filter(meets_min_precision & (g_statistic >= _MIN_EVIDENCE))
        .orderBy(g_statistic.desc(), "cue")
        .limit(max_terms)
    )
    return tuple(row["cue"] for row in top_terms.collect())


def _collect_term_counts(sample: DataFrame, terms: tuple[str, ...]) -> TermCounts:
    """Collect a sample's term counts to the driver, in an order that is independent of partitioning."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
        ):
            term_counts = count_terms(chunk["text"], pa.array(terms, pa.string()))
            offsets = lengths_to_offsets(
                np.bincount(term_counts.texts, minlength=len(chunk))
            )
            list_columns = [
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in (term_counts.cues, term_counts.counts)
            ]
            yield pa.record_batch(
                [chunk["draw"], *list_columns, term_counts.sizes],
                ["draw", "cues", "counts", "size"],
            )

    table = map_batches(
        sample,
        count_partition_terms,
        "draw long, cues array<int>, counts array<int>, size long",
    ).toArrow()
    table = table.sort_by("draw")
    coo_arrays = (
        pc.list_parent_indices(table["cues"]),
        pc.list_flatten(table["cues"]),
        pc.list_flatten(table["counts"]),
    )
    return TermCounts(*(column.to_numpy() for column in (*coo_arrays, table["size"])))


def _build_examples(term_counts: TermCounts) -> Examples:
    """Build features from log-scaled term frequencies, log-scaled text length and an intercept.

    The length feature lets the model discount terms that appear in long texts by chance.
    """
    dense_features = np.column_stack(
        [
            np.log1p(term_counts.sizes / _TYPICAL_WORD_COUNT),
            np.ones(len(term_counts.sizes)),
        ]
    )
    return Examples(
        term_counts.texts,
        term_counts.cues,
        np.log2(1 + term_counts.counts),
        dense_features,
    )
