"""Run the corpus operators with production settings on a folder containing `documents` and `labels`.

Each report takes `(spark, folder)`. Constants ending in `_SQL` hold the equivalent DuckDB query for a report.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.columns import text_or_empty, word_count
from tapeline.llm.exact_dedup import mark_exact_duplicates, normalize_whitespace
from tapeline.llm.groups import skew_aware_left_join, with_prefix_sum
from tapeline.llm.line_dedup import (
    DEFAULT_MAX_RATIO,
    DEFAULT_MIN_PAGES,
    drop_boilerplate,
)
from tapeline.llm.mixing import mix_by_curriculum, source_sizes, source_targets
from tapeline.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tapeline.llm.sharding import SlotMap, record_size_bytes
from tapeline.llm.simhash import fingerprint_hex, near_duplicate_groups
from tapeline.llm.token_counts import TokenCountCache
from tapeline.llm.token_files import read_token_files, write_token_files
from tapeline.llm.tokenizing import Vocabulary
from tapeline.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, fit_from_labels
from tapeline.sources.workspace import materialize, work_folder

# Schedules are assigned to sources round-robin. Their mean weights are 5, 2 and 1: high-weight sources dominate
# early in training, and low-weight sources ramp up towards the end.
SCHEDULES = ((7.0, 5.0, 3.0), (1.5, 2.5, 1.5), (0.5, 0.75, 2.0))
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

SHARDS = 16

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

TRAINING_TOKENIZER = "word_bpe_49k.json"
STREAM_END_ID = 2
PACKING_END_ID = 0
SEQUENCE_LENGTH = 2048

EXACT_DUPLICATES_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM spaced
WINDOW same AS (PARTITION BY content)
"""

BOILERPLATE_REMOVED_SQL = rf"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
bare AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines),
sites AS (SELECT source, count(*) AS pages FROM documents GROUP BY source),
boilerplate AS (
    SELECT sites.source, bare
    FROM bare JOIN sites ON bare.source IS NOT DISTINCT FROM sites.source
    WHERE bare <> ''
    GROUP BY sites.source, bare, pages
    HAVING count(DISTINCT doc_id) >= {DEFAULT_MIN_PAGES} AND count(DISTINCT doc_id) / pages > {DEFAULT_MAX_RATIO}
),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS text, count(*) AS n_kept
    FROM bare ANTI JOIN boilerplate b ON bare.source IS NOT DISTINCT FROM b.source AND bare.bare = b.bare
    GROUP BY doc_id
)
SELECT doc_id, source, CASE WHEN lines IS NOT NULL THEN coalesce(text, '') END AS text,
       coalesce(len(lines), 0) AS n_lines, coalesce(len(lines), 0) - coalesce(n_kept, 0) AS dropped_lines
FROM split LEFT JOIN kept USING (doc_id)
"""


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder/documents.parquet`."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def scheduled_targets(docs: DataFrame, size: Column) -> DataFrame:
    """Compute `source_targets`, assigning `SCHEDULES` round-robin to sources sorted by code point, nulls last."""
    sizes = source_sizes(docs, size)
    source_names = sizes.select("source", F.isnull("source").alias("unnamed"))
    ranked_sources = with_prefix_sum(
        source_names, ["unnamed", "source"], F.lit(1), "turn"
    )
    schedule = F.lit([list(weights) for weights in SCHEDULES])[
        (F.col("turn") % len(SCHEDULES)).cast("int")
    ]
    return source_targets(
        sizes, ranked_sources.withColumn("schedule", schedule), BUDGET_RATIO, MAX_EPOCHS
    )


def is_held_out() -> Column:
    """Return true for the 25% of document ids held out from training to evaluate the toxicity model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """A model fitted on `docs` and `folder/labels.parquet`, without the held-out texts or their labels."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return fit_from_labels(docs.filter(~is_held_out()), labels.filter(~is_held_out()))


def packing_plan(docs: DataFrame, order: Column | None = None) -> DataFrame:
    """Return each document chunk's placement in the training sequences, with a checksum of its token ids.

    If `order` is given, sequence ids follow that document order.
    """
    return _pack_documents(docs, order, F.crc32("ids").alias("ids_crc32"))


def training_sequences(docs: DataFrame, order: Column | None = None) -> DataFrame:
    """Build the sequences described by `packing_plan`, including their token ids."""
    return assemble_sequences(_pack_documents(docs, order, F.col("ids")))


def _pack_documents(
    docs: DataFrame, order: Column | None, payload: Column
) -> DataFrame:
    """Chunk and pack documents, selecting `payload` in place of the token ids to avoid shuffling unneeded data."""
    passthrough = {} if order is None else {"order": order}
    chunks = chunk_documents(
        docs,
        Vocabulary.load(TRAINING_TOKENIZER),
        PACKING_END_ID,
        SEQUENCE_LENGTH,
        **passthrough,
    )
    chunks = chunks.select("doc_id", "piece", "start", "length", payload, *passthrough)
    return pack_chunks(
        chunks, SEQUENCE_LENGTH, order=F.col("order") if passthrough else None
    ).drop("order")


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the curriculum mix and the position where it first appears."""
    docs = load_documents(spark, folder).select(
        "doc_id", "source", word_count(text_or_empty()).alias("size")
    )
    docs = materialize(
        docs.withColumn("row", F.monotonically_increasing_id()), "document_sizes"
    )
    targets = scheduled_targets(docs, F.col("size"))
    mix = materialize(mix_by_curriculum(docs, targets, F.col("size")), "mix")
    usage = mix.groupBy("row").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    return skew_aware_left_join(
        docs.join(usage, "row", "left"),
        targets,
        ["source"],
        "documents",
        F.xxhash64("row"),
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "first_position",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, report which copy is kept by exact deduplication on whitespace-normalized text."""
    normalized = load_documents(spark, folder).select(
        "doc_id", normalize_whitespace().alias("text")
    )
    marked = mark_exact_duplicates(
        normalized.withColumn("text_sha256", F.sha2("text", 256)), F.col("text")
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and an index within it (`slot`), keeping shards roughly equal in bytes."""
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    records = load_documents(spark, folder).select(
        "doc_id", record_size_bytes().alias("size"), checksum
    )
    records = materialize(records, "record_sizes")
    slot_map = SlotMap(spark, work_folder(spark, "shards"))
    sharded = slot_map.number(
        records, slot_map.rebalance(records, SHARDS, F.col("size"))
    )
    return sharded.select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove site-level boilerplate lines from each document, treating its source as the site."""
    return drop_boilerplate(
        load_documents(spark, folder).select("doc_id", "source", "text"),
        F.col("source"),
    )


def token_counts(
    spark: SparkSession, folder: str, cache_folder: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document. Without a `cache_folder`, the run starts with an empty cache."""
    vocabulary = Vocabulary.load(COUNTING_TOKENIZER)
    cache = TokenCountCache(
        spark, cache_folder or work_folder(spark, "token_cache"), vocabulary
    )
    # Compute byte lengths first so the text column need not be carried through the join with the token counts.
    docs = load_documents(spark, folder).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    counts = cache.count(docs)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files, read it back, and report each document with a checksum of its token ids."""
    output_folder = work_folder(spark, "token_files")
    write_token_files(
        load_documents(spark, folder),
        Vocabulary.load(TRAINING_TOKENIZER),
        STREAM_END_ID,
        output_folder,
    )
    return (
        read_token_files(spark, output_folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label, and whether it was held out from training."""
    docs = load_documents(spark, folder)
    scored = toxicity_model(docs, folder).score(docs)
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(load_documents(spark, folder))
    return groups.withColumn("fingerprint", fingerprint_hex("fingerprint"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(load_documents(spark, folder))
