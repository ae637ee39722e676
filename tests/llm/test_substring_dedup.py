import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.llm.batches import pack, unpack
from sparkmart.llm.difference_cover import rank_suffixes
from sparkmart.llm.sample_sort import SampleSort, StringBlocks
from sparkmart.llm.scratch import ScratchSpace
from sparkmart.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    duplicate_byte_masks,
    generate_text,
)


def assert_equals_brute_force(result_df, rows, min_length):
    actual = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    contents = [(row.text or "").encode() for row in actual]
    for row, content, duplicate_mask in zip(
        actual, contents, duplicate_byte_masks(contents, min_length), strict=True
    ):
        spans = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask.tobytes())
        ]
        parts = [
            content[slice(*m.span())]
            for m in re.finditer(b"\0+", duplicate_mask.tobytes())
        ]
        assert [tuple(span) for span in row.removed] == spans, row.doc_id
        assert row.kept == b"".join(parts)
        assert row.kept_text == "".join(part.decode(errors="ignore") for part in parts)


@pytest.mark.parametrize(("depth", "max_buckets"), [(9, 1000), (28, 1000), (10, 3)])
def test_suffix_ranks_match_prefix_order_across_blocks(
    spark, frame, depth, max_buckets
):
    rng = random.Random(depth)
    pattern = rng.choices([1, 2, 300], k=50)
    blocks = [
        rng.choices([1, 2], k=200 + n) + pattern + [0] + pattern[n:] for n in range(3)
    ]
    blocks += [[1] * 90, [2, 1], [0]]
    block_rows = [(n, pack(np.array(block))) for n, block in enumerate(blocks)]
    strings = StringBlocks(
        frame("block bigint, symbols binary", *block_rows), largest=300
    )
    ranked = rank_suffixes(
        strings, depth, SampleSort(ScratchSpace(spark), 1000, 64, max_buckets)
    )

    prefixes = [
        [tuple(block[n : n + depth]) for n in range(len(block))] for block in blocks
    ]
    valid_prefixes = sorted(
        {p for row in prefixes for p in row if len(p) == depth and 0 not in p}
    )
    ranks = {prefix: rank for rank, prefix in enumerate(valid_prefixes, 1)}
    actual = [
        unpack(symbols).tolist() for _, symbols in sorted(ranked.blocks.collect())
    ]
    assert actual == [[ranks.get(prefix, 0) for prefix in row] for row in prefixes]


def test_removes_only_repeats_of_at_least_200_bytes(frame):
    passage = generate_text(0, 200)
    long_text = generate_text(1, 15_000, "cc")
    texts = [
        *(f"{n}{passage[:200]}{n}" for n in "12"),
        *(f"{n}{passage[300:499]}{n}" for n in "34"),
        *(
            generate_text(n, 30) + passage[600:] + generate_text(-n - 50, 9, "bb")
            for n in range(2, 22)
        ),
        *(letter + generate_text(30, 60) + letter for letter in "éèũ"),
        *[generate_text(31, 60), "short copy", generate_text(32, 60)[:200]] * 2,
        generate_text(33, 50) + "|" + generate_text(33, 50),
        generate_text(34, 60)[:150],
        generate_text(34, 60)[150:],
        generate_text(34, 60),
        "x" * 200,
        "y" * 201,
        "spam " * 3000,
        long_text,
        long_text[20_000:50_000],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, passage[650:900])]
    docs_df = frame(DOCS_SCHEMA, *rows).withColumns(
        dict.fromkeys(["kept", "digest", "row"], F.lit(1))
    )
    result_df = remove_repeated_substrings(docs_df, block_bytes=8192)
    assert result_df.columns == [
        "doc_id",
        "text",
        "digest",
        "row",
        "removed",
        "kept",
        "kept_text",
    ]
    assert_equals_brute_force(result_df, rows, 200)


@pytest.mark.parametrize("size", [1, 13])
def test_matches_brute_force_on_random_texts_with_many_repeats(frame, size):
    rng = random.Random(size)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(150)))) for n in range(40)
    ] + EDGE_CASE_ROWS
    result_df = remove_repeated_substrings(
        frame(DOCS_SCHEMA, *rows), size, block_bytes=1024
    )
    assert_equals_brute_force(result_df, rows, size)


def test_empty_input_returns_no_rows(frame):
    assert remove_repeated_substrings(frame(DOCS_SCHEMA), 20).count() == 0
