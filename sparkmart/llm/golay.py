"""Fuzzy hashing with the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword, indexed by its upper 12
bits. A word's keys are the indices that it and its 23 single-bit neighbours decode to, giving one
or six distinct keys. Two words within Hamming distance 2 share a neighbour, and therefore a key.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.frames import literal_frame

WORD_BITS, CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def with_golay_keys(df: DataFrame, word_col: str) -> DataFrame:
    """Expand each row into one row per Golay key, replacing ``word_col`` with the key."""
    lookup = literal_frame(
        df.sparkSession, _build_correction_table(), "syndrome int, correction bigint"
    )
    decoded = df.join(F.broadcast(lookup), _syndrome(df[word_col]) == lookup.syndrome)
    key = F.shiftright(df[word_col], CHECK_BITS).bitwiseXOR(lookup.correction)
    return decoded.select(
        *[
            key.alias(word_col) if column == word_col else df[column]
            for column in df.columns
        ]
    )


def remainder(word: int) -> int:
    """Return the syndrome of a word: its remainder modulo the generator polynomial."""
    for shift in reversed(range(WORD_BITS - CHECK_BITS)):
        if word >> shift + CHECK_BITS & 1:
            word ^= _GENERATOR_POLYNOMIAL << shift
    return word


def _syndrome(word: Column) -> Column:
    """Compute ``remainder`` as a column expression. It is linear, so each bit is a parity check."""
    syndrome = F.lit(0)
    for check_bit in range(CHECK_BITS):
        mask = sum(
            1 << bit for bit in range(WORD_BITS) if remainder(1 << bit) >> check_bit & 1
        )
        syndrome += F.shiftleft(
            F.bit_count(word.bitwiseAND(mask)).bitwiseAND(1), check_bit
        )
    return syndrome


def _build_correction_table() -> list[tuple[int, int]]:
    """Map each of the 2,048 syndromes to the XOR masks that turn a word's upper bits into keys."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = [
        sum(error_bits)
        for weight in range(4)
        for error_bits in combinations(bits, weight)
    ]
    error_by_syndrome = {remainder(pattern): pattern for pattern in error_patterns}
    flip_syndromes = [(flip, remainder(flip)) for flip in [0, *bits]]
    return sorted(
        {
            (
                syndrome,
                (flip ^ error_by_syndrome[syndrome ^ flip_syndrome]) >> CHECK_BITS,
            )
            for syndrome in error_by_syndrome
            for flip, flip_syndrome in flip_syndromes
        }
    )
