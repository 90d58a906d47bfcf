"""Column expressions for edit-distance joins. All lengths and distances are in code points."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bit_count,
    bitwise_not,
    call_function,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    shiftright,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cardsieve.functions.once import let

MAX_EDITS = 30


def bounded_distance(left: Column, right: Column, limit: int) -> Column:
    """Compute the Levenshtein distance, capped at `limit + 1`.

    From Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances"
    (2003). Only the band of `2 * limit + 1` diagonals around the main one can hold a result within
    the limit. Two bit vectors track which cells have a vertical delta of +1 (`vp`) or -1 (`vn`),
    and a few bitwise operations advance both by a whole column. `hp` and `hn` are the corresponding
    horizontal deltas.
    """
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(f"The limit must lie between 0 and {MAX_EDITS}.")
    mask = (1 << 2 * limit + 1) - 1
    length_diff = F.length(left) - F.length(right)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        fields = {"rises": vp.bitwiseAND(mask), "falls": vn, "distance": distance}
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def build_match_masks(left_chars: Column) -> Column:
        def build_match_mask(char: Column, index: Column) -> Column:
            bits = (
                when(
                    get(left_chars, index + (bit - limit)) == char, 1 << bit
                ).otherwise(0)
                for bit in range(2 * limit + 1)
            )
            return reduce(operator.add, bits)

        return transform(_split_characters(right), build_match_mask)

    def advance(acc: Column, match_mask: Column) -> Column:
        vp, vn = acc["rises"], acc["falls"]
        carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)

        def next_state(diagonal_zero: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(diagonal_zero.bitwiseOR(vp)))
            hn = diagonal_zero.bitwiseAND(vp)
            shifted = shiftright(diagonal_zero, 1)
            return make_state(
                hn.bitwiseOR(bitwise_not(shifted.bitwiseOR(hp))),
                shifted.bitwiseAND(hp),
                acc["distance"] + 1 - getbit(diagonal_zero, acc["last"]),
            ).withField("last", acc["last"])

        return let(
            carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(mask), next_state
        )

    # `last` is the diagonal that ends in the bottom-right cell of the distance matrix.
    initial = make_state(
        lit(mask << limit & mask), lit(0), greatest(length_diff, lit(0))
    )
    match_masks = let(_split_characters(left), build_match_masks)
    distance = aggregate(
        match_masks, initial.withField("last", length_diff + limit), advance
    )["distance"]
    distance_cap = lit(limit + 1)
    return when(F.abs(length_diff) > limit, distance_cap).when(
        length_diff.isNotNull(), least(distance.cast("int"), distance_cap)
    )


def bigram_parities(text: Column) -> Column:
    """Hash character bigrams into 64 buckets and return a bitmask of those with an odd count."""

    def hash_to_bit(first: Column, second: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("bigint"), F.hash(first, second))

    def hash_bigrams(chars: Column) -> Column:
        return zip_with(chars, F.slice(chars, 2, array_size(chars)), hash_to_bit)

    zero = lit(0).cast("bigint")
    return aggregate(
        let(_split_characters(text), hash_bigrams),
        zero,
        lambda acc, bit: acc.bitwiseXOR(bit),
    )


def may_be_within(parities: Column, other_parities: Column, limit: int) -> Column:
    """Return false only if the distance exceeds `limit`. One edit changes at most four bigrams."""
    return bit_count(parities.bitwiseXOR(other_parities)) <= 4 * limit


class Segment(NamedTuple):
    """A substring (`start`, `size`). Its join `key` hashes it with a length and segment number."""

    key: Column
    start: Column
    size: Column


class SegmentPlacement(NamedTuple):
    """A candidate position for segment `number` of a string `surplus` characters shorter."""

    surplus: int | Column
    number: int | Column
    shift: int | Column

    def segment(self, text: Column, length: Column, limit: int) -> Segment:
        other_length = (length - self.surplus).cast("bigint")
        start, end = (
            floor(other_length * (self.number + n) / (limit + 1)) for n in (0, 1)
        )
        start, size = (start + self.shift + 1).cast("int"), (end - start).cast("int")
        key = xxhash64(other_length, lit(self.number), substring(text, start, size))
        return Segment(key, start, size)


def own_placements(limit: int) -> list[SegmentPlacement]:
    """Return the placements that split a string evenly into `limit + 1` segments.

    Any `limit` edits leave at least one segment unchanged.

    From Li, Deng, Wang and Feng, "Pass-Join: A partition-based method for similarity joins" (2011).
    """
    return [SegmentPlacement(0, number, 0) for number in range(limit + 1)]


def probe_placements(limit: int, shorter_only: bool = False) -> list[SegmentPlacement]:
    """Return `own_placements`, followed by all others where a string within `limit` edits may match.

    At least one unchanged segment has no more edits than segments on each side of it, so only a
    few positions need to be probed for each length.
    """
    return own_placements(limit) + [
        SegmentPlacement(length_diff, number, shift)
        for length_diff in range(0 if shorter_only else -limit, limit + 1)
        for number in range(limit + 1)
        for shift in range(-number, number + 1)
        if abs(shift - length_diff) <= limit - number and (length_diff, shift) != (0, 0)
    ]


def _split_characters(text: Column) -> Column:
    return when(text != "", split(text, "")).otherwise(array().cast("array<string>"))
