"""Tests for article extraction on synthetic sites, and for suffix array construction."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from logwarden import scratch
from logwarden.llm.html_blocks import parse_blocks
from logwarden.llm.html_text import (
    BoilerplateConfig,
    extract_articles,
    build_suffix_array,
)
from logwarden.llm.texts import Texts
from logwarden.workers import ship_library
from tests.llm.corpora import in_order, generate_prose
from tests.support import create_session, measure_shuffle_bytes


def run_extraction(spark, rows, config=BoilerplateConfig()):
    pages = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).repartition(3)
    conflicting_df = pages.selectExpr(
        "*", "0 AS host", "0 AS text", "0 AS blocks", "0 AS size"
    )
    return in_order(
        (row.page_id, row.text)
        for row in extract_articles(conflicting_df, config).collect()
    )


def article(n):
    return [
        generate_prose(10 * n, 5),
        generate_prose(10 * n + 1, 60),
        generate_prose(10 * n + 2, 3),
        generate_prose(10 * n + 3, 40),
    ]


def make_non_semantic_page(n, extra=""):
    """Build a page with no semantic markup and more boilerplate than article text."""
    title, first, second, third = article(n)
    return (
        f"<div>{generate_prose(-1, 12)}</div><div><h1>{title}</h1><p>{first}</p><p>Advertisement</p>"
        f"<p>{second}</p><p>{generate_prose(-2, 9)} {n} {generate_prose(-3, 9)}</p>"
        f"<p>{third} {generate_prose(-4, 11)}</p>{extra}</div><div>{generate_prose(-5, 200)}</div>"
    )


def make_semantic_page(n):
    """Build a page with semantic markup that shares no text with other pages."""
    title, first, second, third = article(n)
    noise = [
        generate_prose(1000 * n + i + 500, 130 if i == 6 else 12) for i in range(8)
    ]
    return (
        f"<html><head><title>{noise[0]}</title></head><body class='has-sidebar'>"
        f"<header><h1>{noise[1]}</h1></header><div id='cookieNotice'>{noise[2]}</div>"
        f"<div class='page sidebar-left'><main><article><header><h1>{title}</h1></header>"
        f"<p>{first}<div class='ad-slot'>{noise[3]}</div><ul><li>{second}</ul><p>{third}"
        f"<form><label>{noise[4]}</label><p>{noise[5]}</form></article>"
        f"<section id='comments'><article><p>{noise[6]}</article></section></main>"
        f"<div>{noise[7]}</div></div><footer>{noise[0]}"
    )


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_suffix_array_is_sorted_and_marks_prefix_boundaries(depth):
    tokens = np.random.default_rng(depth).integers(0, 2, 700)
    suffixes, is_new_prefix = build_suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in suffixes]
    assert prefixes == sorted(prefixes) and sorted(suffixes) == list(range(700))
    assert list(is_new_prefix) == [
        True,
        *(a != b for a, b in zip(prefixes, prefixes[1:])),
    ]


@pytest.mark.parametrize("longest", [0, 3, 70])
def test_word_hashes_match_xxhash_for_any_length(longest):
    words = [
        f"{generate_prose(size, 70)}é".replace(" ", "")[-size:]
        for size in range(1, longest)
    ]
    words += [word[:-1] for word in words[1:]]
    texts = Texts.of(pa.array([" ".join(words), None, *words]))
    expected = [xxh64_intdigest(word.encode()) for word in words]
    assert texts.word_hashes(texts.words()).tolist() == 2 * expected


@pytest.mark.parametrize(
    "html, texts",
    [
        ("a &amp;amp; b&nbsp;&#x41;&copy\n c < d", ["a &amp; b A© c < d"]),
        (
            "<p>un<b>bro</b>ken<br>line<p><i>open</div>end",
            ["unbroken line", "open", "end"],
        ),
        ("<script>'</p>'</SCRIPT >x<!-- <p>y --><style>z</style>", ["x"]),
        (
            "<p title='a>b' hidden>x</p><p style='display: none'>y</p><p>z<img alt='<p>'>",
            ["z"],
        ),
        (
            "<p>be<svg><path d=''/><text>no</text></svg>fore <button>no</button>it",
            ["before it"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<p>cut <a href='x", ["cut"]),
        ("<p>kept<select><option>never closed", ["kept"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(10),
)
def test_parse_blocks_handles_malformed_html(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_extracts_articles_from_semantic_and_non_semantic_pages(spark):
    rows = [
        (n, f"https://Plain.example:8080/{n}", make_non_semantic_page(n))
        for n in range(6)
    ]
    rows += [
        (n, f"http://marked.example/{n}", make_semantic_page(n)) for n in range(6, 9)
    ]
    rows += [
        (9, None, make_semantic_page(9)),
        (10, "http://alone.example", make_semantic_page(10)),
    ]
    assert run_extraction(spark, rows) == in_order(
        (n, " ".join(article(n))) for n in range(11)
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 9000])
def test_frequency_threshold_applies_per_host_regardless_of_sharding(
    spark, shard_bytes
):
    def make_extras(n):
        return [
            generate_prose(-100 - page_count, 12)
            for page_count in (15, 16, 17)
            if 7 * n % 40 < page_count
        ]

    rows = [
        (
            n,
            "//big.example/",
            make_non_semantic_page(n, "<p>".join(["", *make_extras(n)])),
        )
        for n in range(40)
    ]
    page_counts = Counter(extra for n in range(40) for extra in make_extras(n))
    expected = [
        (
            n,
            " ".join(
                article(n)
                + [extra for extra in make_extras(n) if page_counts[extra] < 16]
            ),
        )
        for n in range(40)
    ]
    config = BoilerplateConfig(percent=40, shard_bytes=shard_bytes)
    assert run_extraction(spark, rows, config) == in_order(expected)


def test_preserves_articles_on_duplicate_and_near_duplicate_pages(spark):
    rows = [
        (n, "http://copies.example", make_non_semantic_page(min(n, 3)))
        for n in range(20)
    ]
    near_duplicates = [f"{generate_prose(5, 200)} {n}" for n in range(8)]
    rows += [
        (20 + n, "http://near.example", f"<article>{text}")
        for n, text in enumerate(near_duplicates)
    ]
    expected = [" ".join(article(min(n, 3))) for n in range(20)] + near_duplicates
    assert run_extraction(spark, rows) == in_order(enumerate(expected))


def test_removes_rotating_notices_but_keeps_shared_paragraphs(spark):
    def make_page(n):
        title, first, second, third = article(n)
        shared = [generate_prose(-20, 15)] * (n % 5 == 0)
        html = (
            f"<div><h1>{title}</h1><p>{first}<div class=x>{generate_prose(-30 - n % 6, 14)}</div>"
            f"<p>{'<p>'.join([second, third, *shared])}</div><div class=y>{generate_prose(-40 - n % 5, 500)}"
        )
        return html, " ".join([title, first, second, third, *shared])

    rows = [(n, "//rotating.example", make_page(n)[0]) for n in range(30)]
    assert run_extraction(spark, rows) == in_order(
        (n, make_page(n)[1]) for n in range(30)
    )


def make_page_with_inset(n, inset):
    title, first, second, third = article(n)
    return f"<div><h1>{title}</h1><p>{first}<div class=x>{inset}</div><p>{second}<p>{third}</div>"


@pytest.mark.parametrize(
    "notices, options",
    [
        (60, {}),
        (500, {"shard_bytes": 1 << 30}),
        (500, {"shard_bytes": 9000, "broadcast_blocks": 0}),
    ],
)
def test_removes_rare_notices_from_large_host(spark, notices, options):
    rows = [
        (
            n,
            "//big.example",
            make_page_with_inset(n, generate_prose(-30 - n % notices, 14)),
        )
        for n in range(1000)
    ]
    expected = in_order((n, " ".join(article(n))) for n in range(1000))
    assert run_extraction(spark, rows, BoilerplateConfig(**options)) == expected


def test_batching_reduces_peak_shuffle_size_without_changing_output(spark):
    def make_page(n):
        url = "//big.example" if n < 900 else f"//small{n // 10}.example"
        return url, make_non_semantic_page(
            n, f"<div class=x>{generate_prose(-30 - n // 2, 14)}</div>"
        )

    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [(n, *make_page(n % 1000)) for n in range(1050)] + [
        (1050, None, make_semantic_page(50))
    ]
    expected = in_order((n, " ".join(article(n % 1000))) for n in range(1051))
    pages = session.createDataFrame(rows, "page_id bigint, url string, html string")

    def measure_peak_shuffle(batch_bytes):
        config = BoilerplateConfig(
            shard_bytes=60_000, broadcast_blocks=0, turn_bytes=batch_bytes
        )
        actual = []
        sizes = measure_shuffle_bytes(
            session, lambda: actual.extend(extract_articles(pages, config).collect())
        )
        assert in_order((row.page_id, row.text) for row in actual) == expected
        return max(sizes)

    assert 2 * measure_peak_shuffle(1) < measure_peak_shuffle(1 << 30)


def test_intermediate_token_tables_are_deleted(spark, tmp_path, monkeypatch):
    ship_library(spark)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    rows = [(n, "//plain.example", make_non_semantic_page(n)) for n in range(6)]
    assert run_extraction(spark, rows) == in_order(
        (n, " ".join(article(n))) for n in range(6)
    )
    stored_columns = {
        name
        for file in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert "blocks" in stored_columns and "tokens" not in stored_columns


def test_keeps_article_shared_by_two_pages_and_removes_notices(spark):
    rows = [
        (
            n,
            "//big.example",
            make_page_with_inset(n // 2, generate_prose(-30 - n % 25, 14)),
        )
        for n in range(200)
    ]
    assert run_extraction(spark, rows) == in_order(
        (n, " ".join(article(n // 2))) for n in range(200)
    )


def test_keeps_table_whose_cells_repeat_in_other_tables(spark):
    rows, expected = [], []
    for n in range(100):
        cells = [str((n + 1) * column % 101) for column in range(1, 6)]
        rows.append(
            (
                n,
                "//big.example",
                make_page_with_inset(n, f"<table><td>{'<td>'.join(cells)}</table>"),
            )
        )
        expected.append((n, " ".join(article(n)[:2] + cells + article(n)[2:])))
    assert run_extraction(spark, rows) == in_order(expected)


def test_handles_unlabelled_columns_comments_and_wrappers(spark):
    title, first, second, third = article(1)
    body = f"<h1>{title}</h1><p>{first}<p>{second}<p>{third}"
    noise = generate_prose(-6, 150)
    menu = "<a href=/>Home</a> <a href=/a>About us</a>"
    pages = [
        f"<table><tr><td class=a>{menu}<td class=b>{body}<td class=c>{generate_prose(-7, 30)}</table>",
        f"<div class=a>{body}</div><div class=b><p>{noise}<p>{noise}</div>",
        f"<form><nav>{menu}</nav><div>{body.replace('h1', 'h2')}</div></form>",
    ]
    rows = [(n, None, html) for n, html in enumerate(pages)]
    rows += [
        (n, "//two.example", f"<div class=a>{body}</div>{generate_prose(-n, 9)}")
        for n in (3, 4)
    ]
    assert run_extraction(spark, rows) == [(n, " ".join(article(1))) for n in range(5)]


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(6, 100_000)
    cases = [(1, None, ""), (2, "", ""), (3, "<nav>menu", ""), (None, "bare", "bare")]
    cases += [(5, "<p>twice", "twice")] * 2 + [(6, f"<p>{long_text}", long_text)]
    rows = [(page_id, "http://odd.example/", html) for page_id, html, _ in cases]
    assert run_extraction(spark, rows) == in_order(
        (page_id, text) for page_id, _, text in cases
    )
    assert run_extraction(spark, []) == []
