import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmart.llm.arrays import sizes_to_offsets, dense_ranks, sum_segments
from sparkmart.llm.batches import from_binary_array, pack, pack_by_address, unpack
from sparkmart.llm.scratch import ScratchSpace
from sparkmart.llm.words import split_words
from tests.support import list_files

FAST_SETTINGS = settings(deadline=None, database=None, max_examples=60)
UINT64_VALUES = st.sampled_from([0, 1, 255, 256, 2**40, 2**64 - 1]) | st.integers(
    0, 2**64 - 1
)


@FAST_SETTINGS
@given(st.lists(UINT64_VALUES))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


@FAST_SETTINGS
@given(st.lists(st.tuples(UINT64_VALUES, UINT64_VALUES, UINT64_VALUES)))
def test_dense_ranks_use_lexicographic_order(rows):
    sorted_rows = sorted(set(rows))
    ranks = dense_ranks(*np.array(rows, np.uint64).reshape(-1, 3).T)
    assert ranks.tolist() == [sorted_rows.index(row) for row in rows]


@FAST_SETTINGS
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\u00a0"), min_size=2))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    codes_by_text = np.split(words.codes, words.bounds[1:-1])
    actual = [words.vocabulary.take(codes).to_pylist() for codes in codes_by_text]
    assert actual == [
        [w.decode() for w in (text or "").encode().split()] for text in texts[1:]
    ]


def test_empty_segments_sum_to_zero():
    assert sum_segments(
        np.array([1, 2, 4]), sizes_to_offsets([0, 2, 0, 1, 0])
    ).tolist() == [0, 3, 0, 4, 0]


def test_pack_by_address_groups_values_per_address():
    packed = pack_by_address(np.array([0, 0, 7]), values=np.array([5, 6, 9], np.uint16))
    values, offsets = from_binary_array(pa.chunked_array([packed["values"]]), np.uint16)
    assert [a.tolist() for a in (packed["address"], values, offsets)] == [
        [0, 7],
        [5, 6, 9],
        [0, 2, 3],
    ]


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_dropped_table(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    scratch = ScratchSpace(spark)
    retained_df = scratch.store(spark.range(3))
    files_before = list_files(checkpoint_dir)
    temp_df = scratch.store(retained_df)
    assert list_files(checkpoint_dir) > files_before
    scratch.drop(temp_df)
    assert list_files(checkpoint_dir) == files_before
    assert retained_df.count() == 3
