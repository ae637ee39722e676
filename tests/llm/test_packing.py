import bisect
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmart.llm.packing import build_sequences, pack_best_fit
from sparkmart.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from sparkmart.llm.token_pieces import tokenize_into_pieces
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import (
    SIXTEEN_PARTITIONS_CONF,
    configured,
    sort_rows,
    collect_sorted_rows,
)

PIECES_SCHEMA = "doc_id bigint, length int"


def validate_and_count_sequences(packed_df, rows, capacity):
    """Assert that every row is packed once with no gaps or overflow; return the sequence count."""
    placements = collect_sorted_rows(
        packed_df, "sequence_id", "offset", "doc_id", "length"
    )
    sequence_lengths = defaultdict(int)
    assert Counter(row[2:] for row in placements) == Counter(rows)
    for sequence_id, offset, _, length in placements:
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizer_output(frame, name):
    rng = random.Random(0)
    fragments = [
        *"aB.,!?:;'sİΣß1é \n\t\x0b\x01\x1c\x85\u00a0\u0301\u2003日<|>",
        "<|endoftext|>",
        "'ll",
    ]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    rows = [
        *enumerate(
            [generate_text(1, 20_000, "cc"), "a " * 63, "a " * 64, *random_texts]
        ),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        parts = np.split(ids, range(64, len(ids), 64))
        expected += [
            (doc_id, n, 64 * n, len(p), p.tobytes()) for n, p in enumerate(parts)
        ]
    docs_df = frame(DOCS_SCHEMA, *rows).withColumn("length", F.lit("clash"))
    with configured(
        docs_df.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert collect_sorted_rows(
            tokenize_into_pieces(docs_df, resolve_tokenizer_path(name), 64, 1)
        ) == sort_rows(expected)


def test_packing_is_close_to_sequential_best_fit_and_independent_of_partitioning(
    spark, frame
):
    lengths = (
        np.random.default_rng(0)
        .lognormal(4.5, 0.9, 3000)
        .clip(1, 512)
        .astype(int)
        .tolist()
    )
    rows = list(enumerate(lengths))
    packed_df = pack_best_fit(frame(PIECES_SCHEMA, *rows), 512)
    assert (
        validate_and_count_sequences(packed_df, rows, 512)
        <= best_fit_decreasing(lengths, 512) + 1
    )
    with configured(spark, SIXTEEN_PARTITIONS_CONF):
        assert collect_sorted_rows(
            pack_best_fit(frame(PIECES_SCHEMA, *reversed(rows)), 512)
        ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [
        ([], 0),
        ([1] * 5000, 50),
        ([100] * 3 + [51] * 10 + [49] * 10, 13),
        ([34] * 40 + [2] * 320, 20),
        ([70, 60, 40, 30], 2),
    ],
)
def test_packs_optimally_with_ties_duplicates_and_column_name_conflicts(
    frame, lengths, fewest
):
    rows = [(None, length) for length in lengths]
    conflicting_columns = dict.fromkeys(["offset", "size", "piece"], F.lit("x"))
    pieces_df = frame(PIECES_SCHEMA, *rows).withColumns(conflicting_columns)
    assert (
        validate_and_count_sequences(pack_best_fit(pieces_df, 100), rows, 100) == fewest
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_piece_length_raises(frame, length):
    with pytest.raises(Exception, match="length must be from 1 to 100"):
        pack_best_fit(frame(PIECES_SCHEMA, (1, length)), 100)


def test_sequences_contain_member_token_ids_at_their_offsets(frame):
    docs_df = frame(
        DOCS_SCHEMA, *[(n, generate_text(n, 5 * n)) for n in range(12)], *EDGE_CASE_ROWS
    )
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 64, 1
    )
    unpacked = []
    for _, ids, members in build_sequences(pieces_df, 64).collect():
        assert len(ids) <= 4 * 64
        parts = np.split(
            np.frombuffer(ids, "<u4"), [member.offset for member in members[1:]]
        )
        unpacked += [
            (m.doc_id, m.piece, part.tobytes()) for m, part in zip(members, parts)
        ]
    assert sort_rows(unpacked) == collect_sorted_rows(
        pieces_df, "doc_id", "piece", "ids"
    )
