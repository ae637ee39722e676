"""Extract articles from hosts too large for a single task, using host-wide n-gram counts.

Each group of pages is parsed once, and pages are deduplicated across groups. Per-group suffix
arrays generate every candidate n-gram that could reach a threshold, and the candidates are then
counted over all pages. The totals are joined back to the groups, as are the winners of the host's
layout votes.

Parsed pages are bucketed by group and never shuffled again. Only counts and votes are shuffled.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.batches import (
    ColumnBatch,
    ddl_to_arrow_schema,
    to_list_array,
    map_cogroups,
)
from sparkmart.llm.html_articles import ClassifiedPage, detect_markup_boilerplate
from sparkmart.llm.html_blocks import Page, parse_page
from sparkmart.llm.html_runs import (
    PageNgrams,
    BoilerplateConfig,
    identity_of,
    hash_lines,
    get_section_keys,
    variant_of,
)
from sparkmart.llm.joins import skew_join_aggregate
from sparkmart.llm.scratch import ScratchSpace

_GROUPS_PER_BUCKET = 16


def extract_groups(
    df: DataFrame, n_groups: int, config: BoilerplateConfig, ddl: str
) -> DataFrame:
    """Extract ``page_id``, ``url`` and ``text`` from pages whose ``host`` is split by ``group``."""
    scratch = ScratchSpace(df.sparkSession)
    n_buckets = _choose_bucket_count(df.sparkSession, n_groups)
    # Raw HTML is the largest shuffle, so process it in two halves to limit peak disk usage.
    halves = [
        df.where(F.pmod(F.xxhash64("group"), F.lit(2)) == half) for half in range(2)
    ]
    parsed = [_parse_groups(half.repartition(n_buckets, "group")) for half in halves]
    groups = scratch.store_bucketed(parsed, "group", n_buckets)
    sections = scratch.store(_build_sections(groups, config))
    pages = groups.select("group", "host", "pages")
    counted_sections = sections.where(F.size("counted") > 0)
    candidates = scratch.store(_find_candidate_ngrams(pages, counted_sections, config))
    counts = scratch.store(
        _count_frequent_ngrams(
            pages, counted_sections.join(candidates, "section"), config
        )
    )
    classified = scratch.store(
        _classify_blocks(pages, sections.join(counts, "section", "left"), config)
    )
    scratch.drop(sections, candidates, counts)
    return _texts(groups.drop("memberships"), classified, ddl)


def _choose_bucket_count(spark: SparkSession, n_groups: int) -> int:
    """Return a bucket count large enough to keep the tasks of each pass small.

    With fewer buckets than shuffle partitions, Spark would reshuffle the pages in a join.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_buckets = max(n_partitions, math.ceil(n_groups / _GROUPS_PER_BUCKET))
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _parse_groups(df: DataFrame) -> DataFrame:
    """Return one row per group with its parsed ``pages`` and their section memberships."""
    ddl = (
        f"group string, host string, ids array<{df.schema['page_id'].dataType.simpleString()}>,"
        " urls array<string>, pages binary, memberships array<struct<section bigint,"
        " is_host boolean, identity bigint, variant bigint, place bigint>>"
    )
    schema = ddl_to_arrow_schema(ddl)

    def parse_group(group: pa.Table) -> pa.Table:
        pages, memberships = [], []
        for page_index, row in enumerate(
            group.drop_columns(["page_id", "url"]).to_pylist()
        ):
            page = parse_page(row["html"])
            is_boilerplate = detect_markup_boilerplate(page).tolist()
            pages.append((page.flattened(), is_boilerplate))
            dedup_fields = (
                identity_of(page, is_boilerplate),
                variant_of(page),
                page_index,
            )
            sections = get_section_keys(row["host"], row["path"], page.language)
            memberships += [
                (section, i == 0, *dedup_fields) for i, section in enumerate(sections)
            ]
        ids, urls = (
            to_list_array(group[name].combine_chunks()) for name in ("page_id", "url")
        )
        columns = (
            group["group"][:1],
            group["host"][:1],
            ids,
            urls,
            [_serialize(pages)],
            [memberships],
        )
        return pa.table(dict(zip(schema.names, columns)), schema)

    return df.groupBy("group").applyInArrow(parse_group, ddl)


def _build_sections(groups: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Return one row per section and group, with the section's total distinct page count.

    ``members`` lists the group's pages in the section; ``counted``, those left after deduplication.
    """
    memberships = groups.select("group", F.inline("memberships"))
    canonical = F.min(F.struct("variant", "group", "place")).alias("first")
    deduplicated = (
        memberships.groupBy("section", "identity")
        .agg(canonical)
        .select("section", "first.*")
    )
    page_indices = F.collect_list("place")
    counted = deduplicated.groupBy("section", "group").agg(
        page_indices.alias("counted")
    )
    members = memberships.groupBy("section", "group").agg(
        page_indices.alias("members"), F.max("is_host").alias("is_host")
    )
    sizes = counted.groupBy("section").agg(F.sum(F.size("counted")).alias("n_pages"))
    sections = skew_join_aggregate(
        members.join(counted, ["section", "group"], "left"), sizes, "section"
    )
    return sections.where(
        F.col("is_host") | (F.col("n_pages") >= config.template_pages)
    )


def _find_candidate_ngrams(
    pages: DataFrame, sections: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return ``runs`` per section: a superset of the n-grams that reach its lowest threshold.

    Each group emits the amount by which an n-gram's count exceeds a local cutoff. The cutoffs sum
    to less than half the threshold, so an n-gram that reaches it has a total excess of over half.
    """

    def find_local_candidates(
        page_ngrams: PageNgrams, section: dict[str, Any], threshold: int
    ) -> tuple:
        counted = section["counted"].to_numpy()
        n_pages = section["n_pages"]
        local_cutoff = (threshold * len(counted) - 1) // (2 * n_pages)
        n_other_pages = n_pages - len(counted)
        ngrams, counts = page_ngrams.frequent(
            counted, max(local_cutoff + 1, threshold - n_other_pages)
        )
        return ngrams, counts - local_cutoff

    totals = _sum_by_section(pages, sections, config, find_local_candidates).where(
        "2 * count > needed"
    )
    return totals.groupBy("section").agg(F.collect_list("run").alias("runs"))


def _count_frequent_ngrams(
    pages: DataFrame, sections: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return each section's ``frequent`` n-grams with their distinct page counts."""

    def count_candidates(
        page_ngrams: PageNgrams, section: dict[str, Any], threshold: int
    ) -> tuple:
        counts = page_ngrams.count(section["counted"].to_numpy(), section["runs"])
        return section["runs"].to_numpy()[counts > 0], counts[counts > 0]

    totals = _sum_by_section(pages, sections, config, count_candidates).where(
        "count >= needed"
    )
    return totals.groupBy("section").agg(
        F.collect_list(F.struct("run", "count")).alias("frequent")
    )


def _sum_by_section(
    pages: DataFrame,
    sections: DataFrame,
    config: BoilerplateConfig,
    count_fn: Callable[..., tuple],
) -> DataFrame:
    """Apply ``count_fn`` to each group and sum the resulting n-gram counts by section."""

    def count_group(group: pa.Table, group_sections: pa.Table) -> ColumnBatch:
        results = [np.empty((4, 0), np.int64)]
        page_ngrams = PageNgrams(
            [parts for (parts, *_), _ in _deserialize(group["pages"])], config
        )
        for section in _rows(group_sections):
            threshold = max(
                min(config.thresholds(section["n_pages"], section["is_host"])), 1
            )
            ngrams, counts = count_fn(page_ngrams, section, threshold)
            results.append(
                np.stack(
                    np.broadcast_arrays(section["section"], threshold, ngrams, counts)
                )
            )
        return dict(zip(("section", "needed", "run", "count"), np.hstack(results)))

    ddl = "section bigint, needed bigint, run bigint, count bigint"
    partial_counts = map_cogroups(pages, sections, "group", count_group, ddl)
    return partial_counts.groupBy("section", "needed", "run").agg(
        F.sum("count").alias("count")
    )


def _classify_blocks(
    pages: DataFrame, sections: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return each group's per-page block masks (``verdicts``) and layout ``votes``."""

    def classify_group(group: pa.Table, group_sections: pa.Table) -> ColumnBatch:
        parsed_pages = _deserialize_pages(group)
        page_ngrams = PageNgrams([page.parts() for page, _ in parsed_pages], config)
        block_masks = [[] for _ in parsed_pages]
        for section in _rows(group_sections.sort_by([("is_host", "descending")])):
            page_indices, (ngrams, counts) = (
                section["members"].to_numpy(),
                section["frequent"].flatten(),
            )
            support = page_ngrams.support(page_indices, ngrams, counts.to_numpy())
            for threshold in config.thresholds(section["n_pages"], section["is_host"]):
                for i, mask in zip(
                    page_indices,
                    page_ngrams.covered_blocks(page_indices, support >= threshold),
                ):
                    block_masks[i].append(mask.tolist())
        votes = [
            (_layout_key(group, page), page.vote, identity_of(*parsed_page))
            for parsed_page, page in zip(
                parsed_pages, _iter_classified_pages(parsed_pages, block_masks)
            )
            if page.vote is not None
        ]
        return {
            "group": group["group"],
            "verdicts": [_serialize(block_masks)],
            "votes": [votes],
        }

    sections = sections.withColumn("frequent", F.coalesce("frequent", F.array()))
    votes_ddl = "votes array<struct<layout bigint, depth bigint, identity bigint>>"
    ddl = f"group string, verdicts binary, {votes_ddl}"
    return map_cogroups(pages, sections, "group", classify_group, ddl)


def _texts(groups: DataFrame, classified: DataFrame, ddl: str) -> DataFrame:
    def extract_group(group: pa.Table, classification: pa.Table) -> ColumnBatch:
        depth_by_layout = dict(classification["winners"][0].as_py() or [])
        pages = _iter_classified_pages(
            _deserialize_pages(group), _deserialize(classification["verdicts"])
        )
        texts = [
            page.article(depth_by_layout.get(_layout_key(group, page)))
            for page in pages
        ]
        return {
            "page_id": group["ids"][0].values,
            "url": group["urls"][0].values,
            "text": texts,
        }

    votes = classified.select("group", F.inline("votes"))
    vote_counts = votes.groupBy("layout", "depth").agg(
        F.count_distinct("identity").alias("count")
    )
    winners = vote_counts.groupBy("layout").agg(
        F.max(F.struct("count", "depth")).alias("winner")
    )
    group_layouts = skew_join_aggregate(
        votes.select("group", "layout").distinct(), winners, "layout"
    )
    depth_map = F.map_from_entries(F.collect_list(F.struct("layout", "winner.depth")))
    group_winners = group_layouts.groupBy("group").agg(depth_map.alias("winners"))
    classifications = classified.drop("votes").join(group_winners, "group", "left")
    return map_cogroups(groups, classifications, "group", extract_group, ddl)


def _deserialize_pages(group: pa.Table) -> list[tuple[Page, list[bool]]]:
    return [
        (Page.restored(*page), is_boilerplate)
        for page, is_boilerplate in _deserialize(group["pages"])
    ]


def _iter_classified_pages(
    parsed_pages: list[tuple], block_masks: list[list]
) -> Iterator[ClassifiedPage]:
    for (page, is_boilerplate), page_masks in zip(parsed_pages, block_masks):
        yield ClassifiedPage(page, *np.array([is_boilerplate, *page_masks], bool))


def _layout_key(group: pa.Table, page: ClassifiedPage) -> int:
    return hash_lines([group["host"][0].as_py(), repr(page.layout)])


def _rows(table: pa.Table) -> Iterator[dict[str, Any]]:
    """Yield rows as dicts, with list values as Arrow arrays and other values as Python objects."""
    for cells in zip(*table.columns):
        values = (
            cell.values if pa.types.is_list(cell.type) else cell.as_py()
            for cell in cells
        )
        yield dict(zip(table.column_names, values))


def _serialize(value: list) -> bytes:
    return zstandard.compress(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))


def _deserialize(column: pa.ChunkedArray) -> list:
    return pickle.loads(zstandard.decompress(column[0].as_py()))
