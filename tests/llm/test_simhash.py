import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.components import connected_components
from sparkmart.llm.golay import remainder, with_golay_keys
from sparkmart.llm.scratch import ScratchSpace
from sparkmart.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text, simhash
from tests.support import sort_rows, collect_sorted_rows


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def group_by_distance(values, max_distance):
    groups = {value: {value} for value in values}
    for a, b in combinations(groups, 2):
        if hamming_distance(a, b) <= max_distance and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def test_golay_code_is_perfect():
    bits = [1 << n for n in range(23)]
    error_patterns = [
        sum(flipped_bits)
        for weight in range(4)
        for flipped_bits in combinations(bits, weight)
    ]
    assert sorted(map(remainder, error_patterns)) == list(range(2048))


def test_words_within_two_bits_share_a_golay_key(frame):
    rng = random.Random(1)
    words = [rng.getrandbits(23) for _ in range(300)]
    pairs = [
        (word, word ^ 1 << rng.randrange(23) ^ 1 << rng.randrange(23)) for word in words
    ]
    words_df = frame(
        "word bigint, key bigint", *{(word, word) for pair in pairs for word in pair}
    )
    keys = dict(
        with_golay_keys(words_df, "key")
        .groupBy("word")
        .agg(F.collect_list("key"))
        .collect()
    )
    assert set(map(len, keys.values())) == {1, 6}
    assert all(set(keys[a]) & set(keys[b]) for a, b in pairs)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 10**6), (2, 4), (1, 1), (3, 8), (4, 64)]
)
def test_edges_connect_exactly_the_fingerprints_within_max_distance(
    spark, frame, max_distance, max_bucket
):
    rng, values = random.Random(max_bucket), {0, -1}
    for size in (2, 2, 3, 5, 20, 20, 20, 150):
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            flip_mask = sum(
                1 << n for n in rng.sample(range(64), rng.randint(1, max_distance + 1))
            )
            cluster.append(rng.choice(cluster) ^ flip_mask)
        values.update(map(signed, cluster))
    fingerprints_df = frame("fingerprint bigint", *zip(values))
    scratch = ScratchSpace(spark)
    edges_df = scratch.store(
        find_fingerprint_edges(fingerprints_df, max_distance, scratch, max_bucket)
    )
    assert all(
        0 < hamming_distance(*edge) <= max_distance for edge in edges_df.collect()
    )
    roots = {
        value: min(group)
        for value, group in group_by_distance(values, max_distance).items()
    }
    expected = sorted((value, root) for value, root in roots.items() if value != root)
    assert collect_sorted_rows(connected_components(edges_df, scratch)) == expected


def test_long_chain_forms_one_connected_component(spark, frame):
    chain = random.Random(2).sample(range(300), 300)
    edges_df = frame(
        "a int, b int", *zip(chain, chain[1:]), (500, 500), (401, 400), (400, 401)
    )
    roots = collect_sorted_rows(connected_components(edges_df, ScratchSpace(spark)))
    assert roots == [*((n, 0) for n in range(1, 300)), (401, 400)]


def test_grouping_and_deduplication_match_brute_force(frame):
    texts = [
        f"{generate_text(n % 3, 600)} {generate_text(n + 10, n // 3)}"
        for n in range(30)
    ]
    texts += [
        texts[0].upper().replace(" ", "\t\n"),
        generate_text(9, 20_000),
        *["copy of a text"] * 15,
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, "copy of a text"),
        (-6, "same id, other text"),
    ]
    fingerprints = {text: signed(simhash(text)) for _, text in rows}
    groups = group_by_distance(fingerprints.values(), 2)
    expected = []
    retained_rows = set()
    for doc_id, text in rows:
        members = [
            row for row in rows if fingerprints[row[1]] in groups[fingerprints[text]]
        ]
        representative = min(members, key=lambda row: (row[0] is None, row[0]))
        expected.append((doc_id, fingerprints[text], representative[0]))
        retained_rows.add(representative)
    assert max(map(len, groups.values())) > 1

    docs_df = frame(DOCS_SCHEMA, *rows).withColumns(
        dict.fromkeys(["fingerprint", "identity"], F.lit("x"))
    )
    assert collect_sorted_rows(find_near_duplicate_groups(docs_df)) == sort_rows(
        expected
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == sort_rows(
        (*row, "x", "x") for row in retained_rows
    )


def test_empty_input_has_no_groups(frame):
    assert find_near_duplicate_groups(frame(DOCS_SCHEMA)).count() == 0
