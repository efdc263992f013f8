"""Test the reports and the corpus pipeline on generated tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tapeline.llm import queries
from tapeline.sources.workspace import materialize
from tests.llm.corpus import assert_columns_preserved, reference_token_ids, split_words
from tests.llm.test_simhash import flood_fill_labels, reference_simhash
from tests.support import assert_same_rows, data_folder
from tests.test_executor_loss import simulate_executor_loss


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pandas()


def collect_report_by_id(report, spark, folder):
    """Build a report, simulate losing all executor state, then collect it to pandas sorted by doc_id."""
    report_df = report(spark, folder)
    simulate_executor_loss(spark)
    return report_df.toPandas().sort_values("doc_id", kind="stable", ignore_index=True)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.boilerplate_removed, queries.BOILERPLATE_REMOVED_SQL),
    ],
    ids=["exact_copies", "boilerplate_removed"],
)
def test_report_matches_reference_sql(spark, report, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{data_folder('sf0.01')}/documents.parquet"
        ).create_view("documents")
        assert_same_rows(
            report(spark, data_folder("sf0.01")),
            connection.sql(statement).to_arrow_table(),
        )


def test_curriculum_mix(spark, folder, docs):
    mix = collect_report_by_id(queries.curriculum_mix, spark, folder).assign(
        source=docs.source
    )
    assert mix["size"].tolist() == [len(split_words(text)) for text in docs.text]
    assert (mix.taken <= 2 * mix["size"]).all()
    source_stats = (
        mix.groupby("source")
        .agg({"size": ["sum", "max"], "target": "first", "taken": "sum"})
        .to_numpy()
    )
    sizes, max_doc_sizes, targets, sampled_sizes = source_stats.T
    weights = np.resize([5, 2, 1], len(sizes))
    low = 0
    high = 2 * sizes.max()
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if np.minimum(mid * weights, 2 * sizes).sum() < 1.5 * sizes.sum()
            else (low, mid)
        )
    assert targets == pytest.approx(np.minimum(low * weights, 2 * sizes))
    assert (abs(sampled_sizes - targets) <= max_doc_sizes / 2).all()


def test_balanced_shards(spark, folder, docs):
    assignments = collect_report_by_id(queries.balanced_shards, spark, folder)
    assert assignments.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in docs.text
    ]
    sizes = assignments.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(16))
    assert sizes.sum() == sum(len(text.encode()) + 1 for text in docs.text)
    assert sizes.max() < 1.02 * sizes.min()


def test_token_counts(spark, folder, docs):
    counts = collect_report_by_id(queries.token_counts, spark, folder)
    assert counts.n_tokens.tolist() == [
        len(reference_token_ids(queries.COUNTING_TOKENIZER, text)) for text in docs.text
    ]
    assert counts.over_limit.tolist() == (counts.n_tokens > 1024).tolist()


def test_stored_tokens(spark, folder, docs):
    stored_docs = collect_report_by_id(queries.stored_tokens, spark, folder)
    ids = [
        [*reference_token_ids(queries.TRAINING_TOKENIZER, text), 2]
        for text in docs.text
    ]
    assert stored_docs.ids_crc32.tolist() == list(map(checksum, ids))
    assert (stored_docs.start + stored_docs.n_tokens).tolist() == np.cumsum(
        list(map(len, ids))
    ).tolist()


def test_simhash_components(spark, folder, docs):
    components = collect_report_by_id(queries.simhash_components, spark, folder)
    fingerprints = [reference_simhash(text) for text in docs.text]
    assert components.fingerprint.tolist() == [
        f"{fingerprint % 2**64:016x}" for fingerprint in fingerprints
    ]
    assert (
        components.component_id.tolist()
        == docs.doc_id[flood_fill_labels(np.array(fingerprints), 2)].tolist()
    )


def test_packed_pieces(spark, folder, docs):
    chunks = collect_report_by_id(queries.packed_pieces, spark, folder).sort_values(
        ["sequence_id", "offset"]
    )
    ids = {
        doc_id: [*reference_token_ids(queries.TRAINING_TOKENIZER, text), 0]
        for doc_id, text in zip(docs.doc_id, docs.text)
    }
    assert chunks.length.sum() == sum(map(len, ids.values()))
    assert chunks.ids_crc32.tolist() == [
        checksum(ids[chunk.doc_id][chunk.start : chunk.start + 2048])
        for chunk in chunks.itertuples()
    ]
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (end_offsets - chunks.length).tolist() == chunks.offset.tolist()
    assert end_offsets.max() <= 2048
    assert chunks.sequence_id.nunique() <= chunks.length.sum() // 2048 + 2


def test_toxicity_on_held_out_labels(spark):
    labels = pq.read_table(f"{data_folder('sf0.1')}/labels.parquet").to_pandas()
    scores = collect_report_by_id(queries.toxicity_scores, spark, data_folder("sf0.1"))
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels)
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.95


def test_held_out_labels_do_not_leak_into_model(spark, folder, tmp_path):
    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    labels["toxic"] ^= np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.doc_id], int
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = queries.load_documents(spark, folder)
    assert queries.toxicity_model(docs, str(tmp_path)) == queries.toxicity_model(
        docs, folder
    )


def stage_results(spark, docs, folder) -> list[list]:
    results = [docs.collect()]
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder), name)
        results.append(docs.collect())
    return results


def test_each_pipeline_stage_transforms_its_input(spark):
    folder = data_folder("sf0.01")
    raw, filtered, stripped, deduplicated, mixed, chunks = stage_results(
        spark, queries.load_documents(spark, folder), folder
    )
    assert set(filtered) < set(raw)
    assert len(filtered) > 0.85 * len(raw)
    assert {row.doc_id for row in stripped} == {row.doc_id for row in filtered}
    assert sum(row.n_chars for row in filtered) > sum(row.n_chars for row in stripped)
    assert all(row.n_chars == len(row.text) for row in stripped)
    assert set(deduplicated) < set(stripped)
    assert len(deduplicated) == len(
        set(
            flood_fill_labels(
                np.array([reference_simhash(row.text) for row in stripped]), 2
            )
        )
    )
    assert set(mixed) <= set(deduplicated)
    words_before, words_mixed = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_mixed == pytest.approx(1.5 * words_before, rel=0.02)
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_sequences_match_packing_plan(spark, folder):
    sequences = {
        row.sequence_id: row.ids
        for row in corpus_pipeline.run_to_sequences(spark, folder).collect()
    }
    chunks = corpus_pipeline.run(spark, folder).collect()
    assert (
        sum(map(len, sequences.values()))
        == 4 * sum(chunk.length for chunk in chunks)
        > 0
    )
    for chunk in chunks:
        ids = sequences[chunk.sequence_id][
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
        assert zlib.crc32(ids) == chunk.ids_crc32


def test_packing_approximately_preserves_curriculum_order(spark, tmp_path):
    folder = data_folder("sf0.1")
    mixed_path = str(tmp_path / "mixed")
    corpus_pipeline.mix_sources(
        spark, queries.load_documents(spark, folder), folder
    ).write.parquet(mixed_path)
    curriculum_positions = (
        pq.read_table(mixed_path, columns=["doc_id"])["doc_id"]
        .to_numpy()
        .argsort(kind="stable")
    )
    chunks = (
        corpus_pipeline.pack_sequences(spark, spark.read.parquet(mixed_path), folder)
        .where("piece = 0")
        .toPandas()
    )
    correlation = np.corrcoef(
        curriculum_positions, chunks.sort_values(["doc_id", "sequence_id"]).sequence_id
    )[0, 1]
    assert correlation > 0.8


def test_pipeline_handles_edge_case_rows_and_extra_columns(spark, odd_docs, folder):
    *_, mixed, chunks = stage_results(spark, odd_docs, folder)
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert_columns_preserved(mixed)


def test_pipeline_handles_empty_input(spark, no_docs, folder, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pq.read_table(f"{folder}/labels.parquet"), tmp_path / "labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
