"""Allow or block URLs using rules, falling back to boosted trees on lexical features.

Feature extraction, training and scoring all use Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.boosted_trees import (
    BoostedTrees,
    BoostingParams,
    train_boosted_trees,
)
from sparkmart.llm.scratch import ScratchSpace
from sparkmart.llm.urls import host_of, extract_path, extract_query
from sparkmart.operators.frames import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

# Pseudocount used to smooth each suffix's block rate toward the overall rate.
_PRIOR_URL_COUNT = 20


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.com/de/``."""
        return self.host + self.path


@dataclass(frozen=True)
class SuffixStatistics:
    """Counts of labelled and blocked URLs, overall and per value of each suffix type."""

    n_urls: int
    n_blocked: int
    counts: Mapping[str, DataFrame]

    def joined(self, rows: DataFrame, url: Column) -> DataFrame:
        """Left join the counts for each URL's suffixes. Counts are null for unseen suffixes."""
        for kind, suffix in _extract_suffixes(url).items():
            rows = rows.withColumn(kind, suffix).join(self.counts[kind], kind, "left")
        return rows

    def features(self) -> dict[str, Column]:
        """Return suffix frequency and smoothed block rate features for the output of ``joined``."""
        prior = (self.n_blocked + 1) / (self.n_urls + 2)
        features = {}
        for kind in self.counts:
            total, blocked = (
                F.coalesce(F.col(f"{kind}_counts")[i], F.lit(0)) for i in range(2)
            )
            features[f"{kind}_share"] = total / max(self.n_urls, 1)
            features[f"{kind}_blocked"] = (blocked + _PRIOR_URL_COUNT * prior) / (
                total + _PRIOR_URL_COUNT
            )
        return features


@dataclass(frozen=True)
class UrlModel:
    """Trained URL classifier returned by ``train_url_model``."""

    suffixes: SuffixStatistics
    trees: BoostedTrees


def lexical_features(url: Column) -> dict[str, Column]:
    """Return numeric lexical features of a URL. All are 0 for a null or empty URL."""
    url = F.coalesce(url, F.lit(""))
    host = host_of(url)
    path = extract_path(url)
    query = extract_query(url)
    size = F.greatest(F.length(url), F.lit(1))

    def add_entropy_term(entropy: Column, character: Column) -> Column:
        probability = (F.length(url) - F.length(F.replace(url, character))) / size
        return entropy - F.coalesce(probability * F.log2(probability), F.lit(0.0))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "path_depth": F.regexp_count(path, F.lit(r"[^/]+")),
        "digit_ratio": F.regexp_count(url, F.lit(r"[0-9]")) / size,
        "entropy": F.aggregate(
            F.array_distinct(F.split(url, "")), F.lit(0.0), add_entropy_term
        ),
        "parameters": F.regexp_count(query, F.lit(r"[^&;]+")),
        "query_length": F.length(query),
    }


def train_url_model(
    labelled: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train on the ``url`` of all rows whose ``verdict`` is allow or block, including duplicates.

    Suffix counts cover all of these rows and every suffix, and are stored in tables under
    ``spark.checkpoint.dir``. With no labelled rows, the model allows every URL.
    """
    is_blocked = F.col("verdict") == BLOCK
    rows = labelled.where(F.col("verdict").isin(ALLOW, BLOCK)).select("url", "verdict")
    aggs = F.count("*"), F.count_if(is_blocked)
    scratch = ScratchSpace(labelled.sparkSession)
    counts = {}
    for kind, suffix in _extract_suffixes(F.col("url")).items():
        suffix_counts = rows.groupBy(suffix.alias(kind)).agg(
            F.array(*aggs).alias(f"{kind}_counts")
        )
        counts[kind] = broadcast_if_small(scratch.store(suffix_counts))
    suffix_stats = SuffixStatistics(*rows.agg(*aggs).first(), counts)
    features = _build_features(F.col("url"), suffix_stats)
    examples = suffix_stats.joined(rows, F.col("url")).withColumns(features)
    trees = train_boosted_trees(examples, list(features), is_blocked, params)
    return UrlModel(suffix_stats, trees)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` based on each row's ``url``.

    The matching rule with the longest name takes precedence, with ties broken by list order.
    ``rule`` and ``verdict`` are null if no rule matches. A null URL has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    parsed = pages.withColumns(
        {"host": host_of(F.col("url")), "path": extract_path(F.col("url"))}
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add the model's ``block_probability`` to every row, then run ``apply_rules``.

    If no rule matches, the verdict is block when the probability exceeds 0.5, and allow otherwise.
    """
    wrapped = pages.drop("block_probability").select(F.struct("*").alias("row"))
    with_counts = model.suffixes.joined(wrapped, F.col("row.url"))
    with_features = with_counts.withColumns(
        _build_features(F.col("row.url"), model.suffixes)
    )
    scored = with_features.select(
        "row.*", model.trees.probability().alias("block_probability")
    )
    prediction = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return apply_rules(scored, rules).withColumn(
        "verdict", F.coalesce("verdict", prediction)
    )


def _build_features(url: Column, suffix_stats: SuffixStatistics) -> dict[str, Column]:
    return lexical_features(url) | suffix_stats.features()


def _extract_suffixes(url: Column) -> dict[str, Column]:
    """Extract the top-level domain and file extension. Each is an empty string if absent."""
    return {
        "domain": F.regexp_extract(host_of(url), r"\.([^.:]{1,63})(:[0-9]*)?\z", 1),
        "extension": F.lower(
            F.regexp_extract(extract_path(url), r"\.([A-Za-z0-9]{1,8})\z", 1)
        ),
    }
