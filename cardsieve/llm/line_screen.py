"""Prefilter for long lines that drops those with no near duplicate, without shuffling a key per word.

A line with edit limit k is split into more than k equal-length segments. A matching line contains
all but at most k of them, at a similar offset from its midpoint. A line with fewer segments found
in other lines therefore has no match, and both lines of every matching pair pass the filter.

Texts are partitioned into *cells* by length band and position zone. Each cell's task builds a Bloom
filter of its segments and probes it once per text position. The few substrings that pass are
sorted, which puts each segment next to the lines that may contain it.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    decode,
    encode,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from cardsieve.functions.once import evaluate_once
from cardsieve.llm.key_filters import (
    WHOLE_STAGE_CODEGEN_CONF,
    build_bloom_filters,
    might_contain_key,
)
from cardsieve.llm.long_lines import RelativeEditLimit
from cardsieve.operators.skew import broadcast_if_small
from cardsieve.runtime import materialize, create_small_df, tuned

# These constants affect performance only, never the result.
_BAND_RATIO = 1.25
_MAX_ZONES = 4
_CELL_SEGMENTS = 1_500_000
_WORD_SEGMENTS = 3
# Filters are sized for at most this many segments. Beyond that, more false positives get sorted.
_SHARE_SEGMENTS = 6_000_000

_LEADING_BYTES = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"


class _Cell(NamedTuple):
    """A zone of `width` positions from `start`, with the band's lines centred on its `longest`."""

    shortest: int
    longest: int
    size: int
    start: int
    width: int
    n_words: int


def find_candidate_lines(
    lines: DataFrame, lengths: DataFrame, limit: RelativeEditLimit
) -> DataFrame:
    """Return the `place` of every `line` within the edit limit of another, plus some false positives.

    Both inputs contain each line's `place` and `length`. `lines` is read once, and `lengths` twice.
    """
    spark = lines.sparkSession
    can_match = col("length") >= limit.shortest
    lines, lengths = (
        df.filter(can_match).withColumn("id", xxhash64("place"))
        for df in (lines, lengths)
    )
    cells = _plan_cells(lengths, limit)
    if not cells:
        return lengths.select("place")
    matched_segments = _find_matching_segments(
        _hash_substrings(_partition_by_cell(lines, cells, limit), limit), limit
    )
    min_matches = expr("length div size") - limit.utmost(col("length"))
    with tuned(spark, WHOLE_STAGE_CODEGEN_CONF):
        candidate_ids = materialize(
            matched_segments.groupBy("id", "length", "size")
            .agg(count("*").alias("n_found"))
            .filter(col("n_found") >= min_matches)
            .select("id")
        )
    return lengths.join(broadcast_if_small(candidate_ids), "id", "left_semi").select(
        "place"
    )


def _plan_cells(lengths: DataFrame, limit: RelativeEditLimit) -> list[_Cell]:
    """Split each length band into zones and size their Bloom filters."""
    bands = (
        lengths.groupBy(floor(log(_BAND_RATIO, "length")))
        .agg(F.min("length"), F.max("length"), F.sum("length"))
        .collect()
    )
    cells, chars_per_edit = [], limit.chars_per_edit
    for _, shortest, longest, n_chars in sorted(bands):
        # The shortest line in the band must fit at least `n_edits + 1` segments.
        n_edits = shortest // (chars_per_edit - 1)
        size = min(
            (chars_per_edit - 1) * n_edits // (n_edits + 1), 4 * chars_per_edit // 5
        )
        n_zones = min(math.ceil(n_chars / size / _CELL_SEGMENTS), _MAX_ZONES)
        n_words = math.ceil(
            min(n_chars / size / n_zones, _SHARE_SEGMENTS) / _WORD_SEGMENTS
        )
        n_positions = longest - size + 1
        width = math.ceil(n_positions / n_zones)
        starts = range(0, n_positions, width)
        cells += [
            _Cell(shortest, longest, size, start, width, n_words) for start in starts
        ]
    return sorted(cells, key=lambda cell: -cell.n_words)


def _zone_bounds(margin: Column | int = 0) -> tuple[Column, Column]:
    """Return the first and last zero-based start positions of the cell's keys within a line."""
    first = col("start") - shiftright(col("longest") - col("length"), 1)
    last = first + col("width") - 1
    return greatest(first - margin, lit(0)), least(last + margin, expr("length - size"))


def _expanded_zone_bounds(limit: RelativeEditLimit) -> tuple[Column, Column]:
    """Return `_zone_bounds` widened to cover segment shifts of half a position per edit."""
    return _zone_bounds(shiftright(limit.utmost(col("length")) + 1, 1))


def _last_bytes(text: Column, length: Column) -> Column:
    """Keep the last UTF-8 byte of each character, so substrings can be located without a scan."""
    utf8 = text.cast("binary")
    last_bytes = regexp_replace(decode(utf8, "ISO-8859-1"), _LEADING_BYTES, "")
    return when(octet_length(text) == length, utf8).otherwise(
        encode(last_bytes, "ISO-8859-1")
    )


def _partition_by_cell(
    lines: DataFrame, cells: list[_Cell], limit: RelativeEditLimit
) -> DataFrame:
    """Slice each band's lines and their possible matches by zone, with one partition per cell."""
    length, (first, last) = col("length"), _expanded_zone_bounds(limit)
    schema = ", ".join(f"{name} int" for name in ("band", "cell", *_Cell._fields))
    # Include an extra band on each side so that rounding cannot drop a match.
    band_margin = 1 + math.ceil(-math.log(1 - 1 / limit.chars_per_edit, _BAND_RATIO))
    cell_rows = [
        (int(math.log(cell.longest, _BAND_RATIO)) + band_offset, cell_id, *cell)
        for cell_id, cell in enumerate(cells)
        for band_offset in range(-band_margin, band_margin + 1)
    ]
    band_matches = col("band") == floor(log(_BAND_RATIO, length))
    length_in_range = (length - limit.of(length) <= col("longest")) & (
        length + limit.utmost(length) >= col("shortest")
    )
    piece = substring("characters", first + 1, last - first + col("size"))
    field_literals = (", ".join(map(str, values)) for values in zip(*cells))
    fields = {
        name: expr(f"array({literals})[cell]")
        for name, literals in zip(_Cell._fields, field_literals)
    }
    row = struct(
        "id",
        "length",
        "piece",
        *(column.alias(name) for name, column in fields.items()),
    )
    return (
        lines.withColumn("characters", evaluate_once(_last_bytes(col("line"), length)))
        .join(
            broadcast(create_small_df(lines.sparkSession, cell_rows, schema)),
            band_matches & length_in_range,
        )
        .filter(first <= last)
        .select("cell", "id", "length", piece.alias("piece"))
        .repartitionById(len(cells), "cell")
        # The generator blocks predicate pushdown, so all downstream readers reuse one shuffle.
        .select("cell", evaluate_once(row).alias("row"))
        .select("cell", "row.*")
    )


def _hash_substrings(pieces: DataFrame, limit: RelativeEditLimit) -> DataFrame:
    """Return the `key` and `position` of each segment and of other substrings that may match one."""
    size, (first, last), (low, high) = (
        col("size"),
        _expanded_zone_bounds(limit),
        _zone_bounds(),
    )
    low = low + pmod(-low, size)
    in_band = expr("length BETWEEN shortest AND longest")

    # The offsets must depend on `piece`, otherwise Spark copies it once per offset.
    def explode_keys(
        df: DataFrame, start: Column, end: Column, step: Column
    ) -> DataFrame:
        start_offset = start - first + 1
        end_offset = octet_length("piece") - size - (last - end) + 1
        offsets = sequence(start_offset, greatest(start_offset, end_offset), step)
        digest = xxhash64(substring("piece", col("offset"), size))
        exploded = df.withColumn("offset", explode(offsets))
        return exploded.withColumn("key", evaluate_once(digest))

    filters = build_bloom_filters(
        explode_keys(pieces.filter(in_band & (low <= high)), low, high, size), "cell"
    )
    position = col("position")
    is_segment = in_band & position.between(low, high) & (position % size == 0)
    return (
        explode_keys(
            pieces.join(filters.hint("shuffle_hash"), "cell"), first, last, lit(1)
        )
        .filter(might_contain_key())
        .withColumn("position", first + col("offset") - 1)
        .select(
            "cell",
            "key",
            "id",
            "length",
            "position",
            when(is_segment, size).alias("size"),
        )
    )


def _find_matching_segments(
    substrings: DataFrame, limit: RelativeEditLimit
) -> DataFrame:
    """Return the segments (substrings with a non-null `size`) that may occur in another line.

    Equal substrings are ordered by their offset from the line's midpoint. A segment is compared
    with its neighbour on each side, and also counts as matched if the next row beyond is close
    enough. This limits each segment to four comparisons, however frequent its text is.
    """
    length = col("length")
    midpoint_offset = col("side")
    key_window = Window.partitionBy("key", "cell").orderBy("side")

    def is_close(column: Column, row_offset: int) -> Column:
        return F.abs(
            lead(column, row_offset).over(key_window) - column
        ) <= limit.utmost(length)

    matches_previous, matches_next = (
        (is_close(midpoint_offset, direction) & is_close(length, direction))
        | is_close(midpoint_offset, 2 * direction)
        for direction in (-1, 1)
    )
    return (
        substrings.withColumn("side", 2 * col("position") - length)
        .withColumn("is_found", matches_previous | matches_next)
        .filter("is_found AND size IS NOT NULL")
    )
