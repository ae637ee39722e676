"""Tests for HTML main text extraction. All pages, hosts and reader comments are synthetic."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sparkmart.llm.arrays import sizes_to_offsets
from sparkmart.llm.html_blocks import parse_page
from sparkmart.llm.html_extraction import (
    BoilerplateConfig,
    extract_main_text,
    extract_host_texts,
    count_sharing_pages,
)
from tests.llm.corpus import generate_text
from tests.support import (
    SIXTEEN_PARTITIONS_CONF,
    configured,
    sort_rows,
    collect_sorted_rows,
    get_shuffled_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
QUOTE = "A sentence that several of the articles quote in full."


def extract_texts(*html_pages):
    return extract_host_texts(
        [parse_page(markup) for markup in html_pages], BoilerplateConfig()
    )


def make_article(n):
    return [
        generate_text(n, 5),
        generate_text(n + 1000, 40),
        *[QUOTE] * (n % 3 == 0),
        generate_text(n + 2000, 30),
    ]


def unmarked_page(n):
    """Build a page with no tags or classes marking boilerplate. Some have a long reader comment."""
    headline, *paragraphs = make_article(n)
    return (
        f"<div><a href='/'>Home</a> <a href='/{n}'>Topic {n}</a></div>"
        "<div>We use biscuits to improve your stay on this site.</div>"
        f"<div><div>{generate_text(n % 2, 12, 'bb')}</div>"
        f"<div><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}"
        "<p>Follow us everywhere for many more stories like this.</div>"
        f"<div><div>{generate_text(n, 9 if n % 4 else 300, 'cc')}</div></div></div>"
        "<div>All rights reserved</div>"
    )


@pytest.mark.parametrize("run", [1, 4, 6])
def test_ngram_page_counts_match_brute_force(run):
    rng = random.Random(run)
    pages = ["".join(rng.choices("01", k=rng.randrange(30))) for _ in range(12)]
    content_ids = [n // 2 * 2 for n in range(12)]

    def max_document_frequency(page, position):
        ngrams = [
            page[n : n + run]
            for n in range(len(page) - run + 1)
            if n <= position < n + run
        ]
        return max(
            (
                len({i for i, p in zip(content_ids, pages) if ngram in p})
                for ngram in ngrams
            ),
            default=0,
        )

    tokens = np.array(list("".join(pages)), int)
    offsets = sizes_to_offsets(list(map(len, pages)))
    actual = count_sharing_pages(tokens, offsets, np.array(content_ids), run)
    assert actual.tolist() == [
        max_document_frequency(page, n) for page in pages for n in range(len(page))
    ]


def test_detects_boilerplate_by_repetition_without_markup_hints():
    assert extract_texts(*map(unmarked_page, range(12))) == [
        "\n".join(make_article(n)) for n in range(12)
    ]
    assert "Follow us" in extract_texts(unmarked_page(1))[0]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        ("<p>a &amp;lt; b&#33; &eacute;\n\t<b>bo</b>ld", "a &lt; b! é bold"),
        ("a&nbsp; b<br>next<P>last", "a b\nnext\nlast"),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><style>p{}</style><p>a",
            "a",
        ),
        ('<p title="a > b">a<span hidden>b</span><p style="display: none">c', "a"),
        (
            "<nav>m</nav><article></article><div class=ad>buy</div><footer>f</footer>",
            "",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header>body",
            "T\nbody",
        ),
        (
            "<article><p>a<aside>s</aside><p>b<form>f</form><ol id=userComments><li>c",
            "a\nb",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>body</div><nav>m</nav></form>",
            "T\nbody",
        ),
        ("<main><article><h1>T</h1><p>a</article><article><p>a longer reply", "T\na"),
        (
            "<article><p>a<p><a href=x>link</a><ul><li>b</ul><table><td>c<td>d",
            "a\nlink\nb\nc\nd",
        ),
        (
            "<div class=with-ads><article><h1>T</h1>a</article></div><footer>long text",
            "T\na",
        ),
        (
            "<div class=post-header><h1>T</h1></div><div>a</div><div>long b</div>",
            "T\na\nlong b",
        ),
        ("<p>a</div></b><p>cut off <a href='", "a\ncut off"),
    ],
)
def test_single_page_extraction_uses_markup_hints(markup, text):
    assert extract_texts(markup) == [text]


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_preserves_article_text_of_duplicates_and_near_duplicates(wrapper):
    articles = [[*make_article(1), f"Edition {n // 2}"] for n in range(16)]
    pages = [
        f"<nav>m</nav><{wrapper}><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}"
        for headline, *paragraphs in articles
    ]
    assert extract_texts(*pages) == ["\n".join(article) for article in articles]
    assert extract_texts(*pages[:4]) == ["\n".join(article) for article in articles[:4]]


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "<!--", "<p a='", "<script>", "</b>", "<svg "]
)
def test_malformed_html_is_parsed_in_linear_time(unit):
    start_time = time.process_time()
    extract_texts(unit * 50_000)
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize("group_bytes", [30_000, 1 << 22])
def test_processes_hosts_independently_and_splits_large_hosts(frame, group_bytes):
    shared_text = "Follow us everywhere for many more stories like this."
    cases = [
        (n, f"x://A.example/{n}", unmarked_page(n), "\n".join(make_article(n)))
        for n in range(120)
    ]
    cases += [(200, "http://b.example/", f"<p>{shared_text}", shared_text)] * 2
    cases += [
        (None, None, None, ""),
        (201, "", f"<p>{generate_text(0, 99_000)}", generate_text(0, 99_000)),
    ]
    pages_df = frame(PAGES_SCHEMA, *(case[:3] for case in cases))
    pages_df = pages_df.withColumns(dict.fromkeys(["text", "host"], F.lit("clash")))
    actual = collect_sorted_rows(extract_main_text(pages_df, group_bytes=group_bytes))
    assert actual == sort_rows((page_id, url, text) for page_id, url, _, text in cases)


def test_empty_input_returns_no_rows(frame):
    assert extract_main_text(frame(PAGES_SCHEMA)).count() == 0


@pytest.mark.parametrize(
    "sizes", [{}, {"group_pages": 3}, {"group_bytes": 50_000}], ids=str
)
def test_extracted_text_is_independent_of_host_partitioning(frame, sizes):
    """Duplicates outnumber the 40 articles. One line is in 32 articles (80%), another in 31."""
    boilerplate_line = generate_text(1, 30, "bb")
    retained_line = generate_text(2, 30, "cc")

    def make_case(page_id, n):
        lines = [boilerplate_line] * (n < 32) + [retained_line] * (n > 8)
        extra_markup = "".join(f"<p>{line}" for line in lines)
        markup = unmarked_page(n).replace("<p>Follow", f"{extra_markup}<p>Follow")
        expected_text = "\n".join(make_article(n) + [retained_line] * (n > 8))
        return (
            page_id,
            f"x://a.example/{page_id}",
            f"<nav>{page_id}</nav>{markup}",
            expected_text,
        )

    cases = [
        make_case(page_id, n) for page_id, n in enumerate([*range(40), *[1] * 100])
    ]
    result_df = extract_main_text(
        frame(PAGES_SCHEMA, *(case[:3] for case in cases)), **sizes
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (case[0], case[3]) for case in cases
    ]


def test_preserves_empty_and_short_pages_when_host_is_split(frame):
    pages_df = frame(
        PAGES_SCHEMA,
        (None, None, None),
        (1, "", ""),
        (2, "", "a"),
        *[(3, None, "<p>b")] * 2,
    )
    actual = collect_sorted_rows(
        extract_main_text(pages_df, group_pages=1), "page_id", "text"
    )
    assert actual == sort_rows([(None, ""), (1, ""), (2, "a"), (3, "b"), (3, "b")])


@pytest.mark.parametrize("group_pages", [30, 1000])
def test_removes_boilerplate_per_language_or_path_but_keeps_quotes_and_near_duplicates(
    frame, group_pages
):
    notices = [generate_text(n, 25, "bb") for n in range(3)]
    sections = [("en", "", [])] * 300 + [("de", "", notices[:1])] * 30
    sections += [("en/a/b", "", notices[1:2])] * 6 + [("en", "fr", notices[2:])] * 12
    cases = [(*section, make_article(n)) for n, section in enumerate(sections)]
    cases += [("en", "", [], [*make_article(400), notices[0]])]
    cases += [
        ("en/versions", "", [], [*make_article(401), f"Edition {n}"]) for n in range(6)
    ]
    rows = []
    for n, (url_path, language, notice, (headline, *paragraphs)) in enumerate(cases):
        body = f"<article><h1>{headline}</h1><p>{'<p>'.join(paragraphs + notice)}"
        rows.append(
            (n, f"x://a.example/{url_path}/{n}", f"<html lang='{language}'>{body}")
        )
    result_df = extract_main_text(frame(PAGES_SCHEMA, *rows), group_pages=group_pages)
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate("\n".join(case[3]) for case in cases)
    )


@pytest.mark.parametrize("group_pages", [1, 10])
def test_parsed_pages_are_not_shuffled_when_host_is_split(
    spark, frame, monkeypatch, group_pages
):
    def parquet_spy(writer, *args, original_parquet=DataFrameWriter.parquet):
        shuffled_columns.update(get_shuffled_columns(writer._df))
        original_parquet(writer, *args)

    pages_df = frame(
        PAGES_SCHEMA, *((n, f"x://a.example/{n}", unmarked_page(n)) for n in range(24))
    )
    shuffled_columns, tables_before = set(), collect_sorted_rows(
        spark.sql("SHOW TABLES")
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with configured(spark, SIXTEEN_PARTITIONS_CONF):
        result_df = extract_main_text(pages_df, group_pages=group_pages)
        shuffled_columns |= get_shuffled_columns(result_df)
    assert {"run", "verdicts"} <= shuffled_columns and "pages" not in shuffled_columns
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, "\n".join(make_article(n))) for n in range(24)
    ]
    assert collect_sorted_rows(spark.sql("SHOW TABLES")) == tables_before
