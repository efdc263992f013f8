"""Test boilerplate removal against a pure-Python line frequency reference."""

from collections import Counter

from pyspark.sql import functions as F

from tapeline.llm.line_dedup import drop_boilerplate, url_host
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

WHITESPACE = " \t\x0b\x0c\r"


def reference_line_dedup(rows, max_ratio: float, min_pages: int) -> list[tuple]:
    pages_per_host = Counter(host for _, _, host in rows)
    page_lines = [
        (host, {line.strip(WHITESPACE) for line in (text or "").split("\n")} - {""})
        for _, text, host in rows
    ]
    pages_per_line = Counter(
        (host, line) for host, distinct_lines in page_lines for line in distinct_lines
    )
    boilerplate = {
        key
        for key, count in pages_per_line.items()
        if count >= min_pages and count / pages_per_host[key[0]] > max_ratio
    }
    expected = []
    for doc_id, text, host in rows:
        all_lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in all_lines
            if (host, line.strip(WHITESPACE)) not in boilerplate
        ]
        expected.append(
            (
                doc_id,
                None if text is None else "\n".join(content_lines),
                len(all_lines),
                len(all_lines) - len(content_lines),
            )
        )
    return expected


def test_edge_case_pages_match_reference(spark, either_plan):
    many_lines = "\n".join(f"line {i}" for i in range(20_000))
    rows = make_edge_case_rows() + [
        (1_000 + page, f"{many_lines}\nown {page}", "b") for page in range(4)
    ]
    rows += [
        (2_000 + page, f"menu {page % 7}\r\n\nbody {page}\n menu {page % 3}", "hot")
        for page in range(30)
    ]
    cleaned_rows = drop_boilerplate(
        with_conflicting_columns(make_docs(spark, rows)), F.col("source"), 0.1, 2
    ).collect()
    actual = [
        (row.doc_id, row.text, row.n_lines, row.dropped_lines) for row in cleaned_rows
    ]
    assert_same_rows(actual, reference_line_dedup(rows, 0.1, 2))
    assert_columns_preserved(cleaned_rows)


def test_boilerplate_thresholds_apply_per_host(spark):
    sites = {"above": (4, 6), "exactly": (3, 6), "large": (5, 40), "tiny": (2, 2)}
    rows = [
        (
            page,
            f"page {page}" + "\nfooter\nfooter" * (page < n_footer_pages),
            f"https://{site.upper()}.example/{page}",
        )
        for site, (n_footer_pages, n_pages) in sites.items()
        for page in range(n_pages)
    ]
    cleaned_df = drop_boilerplate(
        make_docs(spark, rows), url_host("source"), max_ratio=0.5, min_pages=3
    )
    changed_df = cleaned_df.filter("dropped_lines > 0").select(
        url_host("source"), "text"
    )
    assert_same_rows(
        changed_df, [("above.example", f"page {page}") for page in range(4)]
    )


def test_empty_input(no_docs):
    assert drop_boilerplate(no_docs, F.col("source")).collect() == []
