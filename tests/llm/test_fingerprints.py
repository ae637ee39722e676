import pytest
import xxhash
from pyspark.sql import functions as F

from sparkmart.llm import fingerprints
from sparkmart.llm.fingerprints import sketch
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text, shingles
from tests.support import get_final_plan


def bottom_k_hashes(*texts, k=128):
    digests = {
        xxhash.xxh64_digest(s.encode(), 42) for text in texts for s in shingles(text, 5)
    }
    return sorted(int.from_bytes(digest, signed=True) for digest in digests)[:k]


def estimate_metrics(frame, *pairs):
    pairs_df = frame("a string, b string", *pairs)
    a, b = F.col("a"), F.col("b")
    return pairs_df.select(sketch(a).alias("a"), sketch(b).alias("b")).select(
        fingerprints.estimate_jaccard(a, b),
        fingerprints.estimate_containment(a, b),
        fingerprints.estimate_distinct_shingles(a),
    )


def compute_exact_metrics(a, b):
    set_a = set(shingles(a, 5))
    set_b = set(shingles(b, 5))
    return (
        len(set_a & set_b) / len(set_a | set_b),
        len(set_a & set_b) / len(set_a),
        len(set_a),
    )


def test_sketch_contains_bottom_k_hashes_of_full_text(frame):
    docs_df = frame(
        DOCS_SCHEMA, (1, generate_text(1, 50_000)), (2, "la " * 999), *EDGE_CASE_ROWS
    )
    sketch_col = sketch(F.col("text"))
    sketches_df = docs_df.repartition(2).select(
        "text", sketch_col, fingerprints.sketch_to_hex(sketch_col)
    )
    for text, hashes, hex_string in sketches_df.collect():
        assert hashes == bottom_k_hashes(text)
        assert hex_string == "".join(f"{value % 2**64:016x}" for value in hashes)
    assert not any(
        keyword in get_final_plan(sketches_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_estimates_are_exact_for_short_texts(frame):
    prefix = generate_text(1, 40)
    full_text = generate_text(1, 60)
    pairs = [(prefix, full_text), (full_text, prefix), ("a b", "c"), ("A b", "a B")]
    assert [tuple(row) for row in estimate_metrics(frame, *pairs).collect()] == [
        compute_exact_metrics(*p) for p in pairs
    ]
    empty_text_metrics = estimate_metrics(
        frame, (None, " "), ("", "word"), ("word", None)
    ).collect()
    assert [tuple(row) for row in empty_text_metrics] == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_are_within_tolerance_for_long_texts(frame):
    pairs = [
        (
            generate_text(n, 4000),
            f"{generate_text(n, 500 * n)} {generate_text(n + 9, 2000)}",
        )
        for n in range(1, 9)
    ]
    for pair, estimates in zip(
        pairs, estimate_metrics(frame, *pairs).collect(), strict=True
    ):
        assert estimates[:2] == pytest.approx(
            compute_exact_metrics(*pair)[:2], abs=0.15
        )
        assert estimates[2] == pytest.approx(compute_exact_metrics(*pair)[2], rel=0.3)


def test_merged_sketches_equal_sketch_of_shingle_union(frame):
    texts = [generate_text(n, 100) for n in range(30)]
    rows = [*((1, text) for text in texts * 2), (None, "a b c"), (3, None)]
    sketches_df = frame("hash int, text string", *rows).withColumn(
        "sketch", sketch(F.col("text"))
    )
    merged = dict(fingerprints.merge_sketches(sketches_df, ["hash"]).collect())
    assert merged == {1: bottom_k_hashes(*texts), None: bottom_k_hashes("a b c"), 3: []}
    merged_col = fingerprints.merge(sketch(F.lit(texts[0])), sketch(F.lit(texts[1])))
    assert sketches_df.select(merged_col).first()[0] == bottom_k_hashes(*texts[:2])
    assert fingerprints.merge_sketches(sketches_df.limit(0), ["hash"]).count() == 0
