"""Test scaled MinHash sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tapeline.llm import fingerprints as fp
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs,
    generate_text,
    make_shingles,
)


@pytest.mark.parametrize("scale", [1, 4])
def test_sketch_equals_shingle_hashes_below_threshold(odd_docs, scale):
    hex_col = fp.to_hex(F.col("sketch"))
    rows = (
        fp.with_sketch(odd_docs, scale)
        .select("*", hex_col.alias("hex"), fp.from_hex(hex_col).alias("parsed"))
        .collect()
    )
    for row in rows:
        hashes = {
            xxh64_intdigest(shingle.encode(), 42)
            for shingle in make_shingles(row.text, 5)
        }
        unsigned = [value % 2**64 for value in row.sketch]
        assert sorted(unsigned) == sorted(
            value for value in hashes if value < 2**64 // scale
        )
        assert row.hex == "".join(f"{value:016x}" for value in unsigned)
        assert row.parsed == row.sketch
    assert_columns_preserved(rows, "sketch")


def test_estimates_containment_for_very_different_document_sizes(spark):
    excerpt = generate_text(1, 400)
    book = (
        f"{generate_text(2, 20_000)} {generate_text(1, 400)} {generate_text(3, 20_000)}"
    )
    excerpt_sketch, half_overlap_sketch, book_sketch = (
        fp.sketch(F.lit(text))
        for text in (excerpt, f"{excerpt} {generate_text(4, 400)}", book)
    )
    empty_sketch = fp.sketch(F.lit(None).cast("string"))
    estimates_df = spark.range(1).select(
        *[
            fp.containment(sketch, book_sketch)
            for sketch in (excerpt_sketch, half_overlap_sketch, empty_sketch)
        ],
        *[
            fp.jaccard_similarity(excerpt_sketch, sketch)
            for sketch in (
                book_sketch,
                half_overlap_sketch,
                excerpt_sketch,
                empty_sketch,
            )
        ],
        fp.jaccard_similarity(empty_sketch, empty_sketch),
    )
    assert tuple(estimates_df.toDF(*"abcdefgh").first()) == pytest.approx(
        (1, 0.5, 0, 0.01, 0.5, 1, 0, 1), rel=0.2
    )


def test_merged_and_downsampled_sketches_match_direct_computation(spark):
    words = generate_text(5, 600).split()
    texts = [" ".join(words[:304]), " ".join(words[300:])]
    first_sketch, second_sketch, full_sketch = (
        fp.sketch(F.lit(text)) for text in (*texts, " ".join(words))
    )
    columns = [
        full_sketch,
        fp.merge_sketches(first_sketch, second_sketch),
        fp.downsample_sketch(full_sketch, 16),
        fp.sketch(F.lit(" ".join(words)), 16),
    ]
    expected_merged, merged, downsampled, expected_downsampled = (
        spark.range(1).select(*columns).toDF(*"abcd").first()
    )
    assert merged == expected_merged
    assert downsampled == expected_downsampled != []
    grouped_df = fp.merge_sketches_by_group(
        fp.with_sketch(make_docs(spark, list(enumerate(texts)))), F.col("source")
    )
    assert sorted(row.hash for row in grouped_df.collect()) == expected_merged


def test_empty_input(no_docs):
    assert fp.with_sketch(no_docs).collect() == []
