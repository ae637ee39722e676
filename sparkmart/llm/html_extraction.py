"""Extract the main text of web pages by removing boilerplate shared across each host.

The tags and words of a host's pages are concatenated, and a suffix array counts the distinct pages
that contain each long token sequence. Sequences shared by many pages are removed as the site
template; unique ones are kept and used to locate the article. Content marked up as a menu, advert
or comment is also removed, since it is often unique and a host may have only one page.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.batches import get_column_ddl
from sparkmart.llm.html_articles import (
    ClassifiedPage,
    extract_articles,
    detect_markup_boilerplate,
)
from sparkmart.llm.html_blocks import Page, parse_page
from sparkmart.llm.html_groups import extract_groups
from sparkmart.llm.html_runs import (
    PageNgrams,
    BoilerplateConfig,
    identity_of,
    count_sharing_pages,
    get_section_keys,
    variant_of,
)
from sparkmart.llm.urls import host_of, extract_path
from sparkmart.llm.words import sanitize_text
from sparkmart.operators.frames import broadcast_if_small


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateConfig = BoilerplateConfig(),
    group_pages: int = 400,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, one block per line.

    Null or empty HTML yields empty text. Pages with identical text are counted once, so duplicates
    keep their article. Pages without a host are grouped together. Other columns are ignored.

    Hosts that exceed ``group_pages`` or ``group_bytes`` are hash-partitioned into groups of about
    that size. Counts and votes are aggregated per host, so neither limit affects the result.
    """

    def extract_host(host_pages: pa.Table) -> pa.Table:
        parsed = [parse_page(markup) for markup in host_pages["html"].to_pylist()]
        texts = extract_host_texts(parsed, rule, host_pages["path"].to_pylist())
        return host_pages.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    df = pages.select("page_id", F.col("url").cast("string"), sanitize_text("html"))
    url = F.make_valid_utf8("url")
    df = df.withColumns({"host": host_of(url), "path": extract_path(url)})
    n_bytes = F.sum(F.octet_length("html"))
    n_groups = F.ceil(F.greatest(F.count("*") / group_pages, n_bytes / group_bytes))
    large_hosts = (
        df.groupBy("host").agg(n_groups.alias("n_groups")).where("n_groups > 1")
    )
    large_hosts = broadcast_if_small(large_hosts)
    schema = f"{get_column_ddl(pages, 'page_id')}, url string, text string"
    texts = (
        df.join(large_hosts, "host", "left_anti")
        .groupBy("host")
        .applyInArrow(extract_host, schema)
    )
    total_groups = large_hosts.agg(F.sum("n_groups")).first()[0]
    if not total_groups:
        return texts
    salted_key = F.concat_ws(
        "/", "host", F.pmod(F.xxhash64("page_id", "url"), F.col("n_groups"))
    )
    salted_pages = (
        df.join(large_hosts, "host").withColumn("group", salted_key).drop("n_groups")
    )
    return texts.unionByName(extract_groups(salted_pages, total_groups, rule, schema))


def extract_host_texts(
    pages: Sequence[Page], rule: BoilerplateConfig, paths: Sequence[str] = ()
) -> list[str]:
    """Extract the main text from each page of a single host, using URL paths if provided."""
    markup_masks = [detect_markup_boilerplate(page) for page in pages]
    content_hashes = list(map(identity_of, pages, markup_masks))
    variants = list(map(variant_of, pages))
    pages_by_section = defaultdict(list)
    for i, page in enumerate(pages):
        for section in get_section_keys("", paths[i] if paths else "", page.language):
            pages_by_section[section].append(i)

    ngrams = PageNgrams([page.parts() for page in pages], rule)
    page_masks = [[is_boilerplate] for is_boilerplate in markup_masks]
    for section_idx, page_indices in enumerate(
        map(np.array, pages_by_section.values())
    ):
        distinct_pages = {
            content_hashes[i]: i
            for i in sorted(page_indices, key=lambda i: -variants[i])
        }
        is_host = section_idx == 0
        if not is_host and len(distinct_pages) < rule.template_pages:
            continue
        page_labels = np.where(
            np.isin(page_indices, list(distinct_pages.values())),
            np.arange(len(page_indices)),
            -1,
        )
        support = count_sharing_pages(
            *ngrams.of_pages(page_indices), page_labels, rule.run_tokens
        )
        for min_support in rule.thresholds(len(distinct_pages), is_host):
            for i, block_mask in zip(
                page_indices,
                ngrams.covered_blocks(page_indices, support >= min_support),
            ):
                page_masks[i].append(block_mask)
    return extract_articles(
        [ClassifiedPage(page, *masks) for page, masks in zip(pages, page_masks)],
        content_hashes,
    )
