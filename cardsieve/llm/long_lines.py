"""Exact edit-distance self-join for long lines, with a threshold proportional to line length.

Each line is split into more disjoint segments than the number of allowed edits, k, so a matching
line contains all but at most k of them unchanged. Segments start at spaces, so probing takes one
lookup per word. A line with too few spaces for this is *dense*: it is split into fixed-width
segments and probes at every position. It therefore finds both dense and space-aligned lines,
regardless of which line of the pair comes first.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_size,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    instr,
    lit,
    log,
    log2,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cardsieve.functions.once import evaluate_once, let
from cardsieve.llm.key_filters import (
    WHOLE_STAGE_CODEGEN_CONF,
    build_bloom_filters,
    might_contain_key,
)
from cardsieve.runtime import (
    materialize,
    release_unused_resources,
    materialize_and_clean_up,
    get_shuffle_partitions,
    tuned,
)

# Tuning parameters: these affect performance only, never the result.
_BAND_RATIO = 1.25
_COMMON_LINES = 64
_SHARE_LINES = 512
_WITNESSES = 3
_ROUND_GROWTH = 16
_PARITY_WORDS = 8
_WORD_ENTRIES = 8
_MAX_FILTER_WORDS = 1 << 21
_WHOLE_CHARS = 400
_PART_CHARS = 40
_ANCHOR_CHARS = 12
_CORE_SHARE = 0.25
_KNOWN_CROWDS = 16
_FIRST_TURNS = 2
_BATCH_PAIRS = 16

_PAIR = ["place", "other", "oddity"]


@dataclass(frozen=True)
class RelativeEditLimit:
    """Edit-distance threshold of one edit per `chars_per_edit` characters of the longer line.

    Applies only when that allows at least `least` edits.
    """

    chars_per_edit: int
    least: int

    @property
    def shortest(self) -> int:
        """Minimum length at which a line can have a match."""
        return self.least * (self.chars_per_edit - 1)

    @property
    def segment_size(self) -> int:
        """Segment length that gives every line enough segments and lets most align them to spaces."""
        return min(self.shortest // (self.least + 1), 2 * self.chars_per_edit // 3)

    def of(self, length: Column) -> Column:
        """Return the threshold between a line and any line of equal or shorter length."""
        return floor(length / self.chars_per_edit).cast("int")

    def utmost(self, length: Column) -> Column:
        """Return the threshold between a line and its longest possible match."""
        return floor(length / (self.chars_per_edit - 1)).cast("int")


def near_copies(lines: DataFrame, limit: RelativeEditLimit) -> DataFrame:
    """Return the `place` of each distinct `line` within the edit limit of one with a lower `place`.

    `lines` must be materialized and include a `length` column.
    """
    texts = lines.select("place", "line")
    spark, lines = lines.sparkSession, _with_segments(lines, limit)
    entries = materialize_and_clean_up(
        spark, lambda: _build_index_entries(lines, limit)
    )
    release_unused_resources(spark)
    n_words = lit(min(1 + entries.count() // _WORD_ENTRIES, _MAX_FILTER_WORDS))
    bloom_filters = broadcast(
        build_bloom_filters(entries.withColumn("n_words", n_words))
    )
    probes = lines.select(
        "place", "length", "is_dense", explode(_probe_substrings(limit)).alias("text")
    )
    probes = probes.withColumn("key", _segment_key(_length_band(col("length")))).drop(
        "text"
    )
    filtered_probes = probes.withColumn("n_words", n_words).join(
        bloom_filters, might_contain_key(), "left_semi"
    )
    with tuned(spark, WHOLE_STAGE_CODEGEN_CONF):
        probes = materialize(filtered_probes.drop("n_words").distinct())

    pairs = materialize(
        _meetings(probes, entries.filter("NOT is_crowded"), ["key"], limit)
        .groupBy(*_PAIR, "n_needed")
        .count()
        .filter("count >= n_needed")
        .select(_PAIR)
    )
    release_unused_resources(spark)
    matched = materialize(_verified(pairs, texts, limit))
    return _add_hot_bucket_matches(
        matched, pairs, probes, entries.filter("is_crowded"), texts, limit
    )


def _extract_matches(pattern: str, text: Column) -> Column:
    return regexp_extract_all(text, lit(f"(?s){pattern}"), 1)


def _line_with_leading_space() -> Column:
    return concat(lit(" "), "line")


def _length_band(length: Column) -> Column:
    return floor(log(_BAND_RATIO, length))


def _segment_key(band: Column) -> Column:
    return xxhash64(band, "text")


def _with_segments(lines: DataFrame, limit: RelativeEditLimit) -> DataFrame:
    """Add `is_dense`, `segments` (without the leading space) and the length `bands` of possible matches."""
    length, size = col("length"), limit.segment_size
    space_aligned = _extract_matches(f" (.{{{size - 1}}})", _line_with_leading_space())
    fixed_width = _extract_matches(f"(.{{{size}}})", col("line"))
    bands = sequence(
        _length_band(length - limit.of(length)),
        _length_band(length + limit.utmost(length)),
    )
    return (
        lines.filter(length >= limit.shortest)
        .withColumn("at_spaces", evaluate_once(space_aligned))
        .withColumn("is_dense", array_size("at_spaces") <= limit.utmost(length))
        .withColumn(
            "segments", when(col("is_dense"), fixed_width).otherwise(col("at_spaces"))
        )
        .withColumn("bands", bands)
    )


def _probe_substrings(limit: RelativeEditLimit) -> Column:
    """Return every substring of a line that could be a segment of a match it must probe for."""
    size = limit.segment_size
    space_aligned = _extract_matches(
        f" (?=(.{{{size - 1}}}))", _line_with_leading_space()
    )
    ngrams = _extract_matches(f"(?=(.{{{size}}})).", col("line"))
    return concat(space_aligned, when(col("is_dense"), ngrams).otherwise(array()))


def _build_index_entries(lines: DataFrame, limit: RelativeEditLimit) -> DataFrame:
    """Index each line (as `other`) by its rarest keys; a match must share at least `n_needed` of them.

    Lines that share too few segments to have a match are omitted. `is_crowded` flags lines that
    must be indexed by high-frequency segments. `n` is the key frequency, and `oddity` estimates
    the number of segments unique to the line.
    """
    length, band = col("length"), col("band")
    banded = lines.select(
        "*",
        (array_size("segments") - limit.utmost(length)).alias("n_intact"),
        explode("bands").alias("band"),
    )
    # In a line's own band, its probe substrings already include its segments.
    substrings = when(band == _length_band(length), _probe_substrings(limit)).otherwise(
        col("segments")
    )
    shared_keys = materialize(
        banded.select(band, explode(substrings).alias("text"))
        .groupBy(_segment_key(band).alias("key"))
        .agg(count("*").alias("n"))
        .filter("n > 1")
    )
    line_cols = ["place", "length", "is_dense", "band", "n_intact"]
    n_rare = col("n_intact") - col("n_common")
    n_needed = greatest(F.least(n_rare, lit(_WITNESSES)), lit(1))
    prefix_length = array_size("keys") - col("n_intact") + n_needed
    n_unshared = col("n_intact") + limit.utmost(length) - array_size("keys")
    uniqueness = aggregate(
        "keys.n", n_unshared.cast("double"), lambda acc, n: acc + 1 / n
    )
    return (
        banded.select(*line_cols, posexplode("segments").alias("number", "text"))
        .select(*line_cols, "number", _segment_key(band).alias("key"))
        .join(shared_keys, "key")
        .groupBy(*line_cols)
        .agg(sort_array(collect_set(struct("n", "key", "number"))).alias("keys"))
        .filter(array_size("keys") >= col("n_intact"))
        .withColumn(
            "n_common", array_size(F.filter("keys.n", lambda n: n > _COMMON_LINES))
        )
        .withColumn("oddity", evaluate_once(rint(uniqueness).cast("int")))
        .select(
            col("place").alias("other"),
            band,
            length.alias("other_length"),
            col("is_dense").alias("other_is_dense"),
            (n_rare < 1).alias("is_crowded"),
            n_needed.alias("n_needed"),
            "oddity",
            inline(F.slice("keys", 1, prefix_length)),
        )
        .drop("number")
    )


def _meetings(
    probes: DataFrame, entries: DataFrame, on: list[str], limit: RelativeEditLimit
) -> DataFrame:
    """Join probes to index entries of compatible length to generate candidate pairs.

    A pair is kept if the entry is earlier, or if probing in the other direction could miss it.
    """
    lengths = col("length"), col("other_length")
    return (
        probes.join(entries, on)
        .filter(F.abs(operator.sub(*lengths)) <= limit.of(greatest(*lengths)))
        .filter("other < place OR (is_dense AND NOT other_is_dense)")
    )


def _bucket_hot_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `bucket` assignments of hot-key lines and a routing table from `key` to `buckets`.

    Lines with the same minimum hot key form a cluster (`crowd`), whose `core` is the set of keys
    that many of them share. All core keys route to one bucket, to avoid generating the same pair
    once per key.
    """
    line_cols = ["other", "other_length", "other_is_dense", "oddity"]
    cluster_id = xxhash64(F.min(when(col("n") > _COMMON_LINES, col("key")))).alias(
        "crowd"
    )
    keys = collect_set("key").alias("keys")
    lines = materialize(entries.groupBy(*line_cols, "band").agg(cluster_id, keys))
    core_keys = materialize(
        lines.join(lines.groupBy("crowd").agg(count("*").alias("n_lines")), "crowd")
        .select("crowd", "n_lines", explode("keys").alias("key"))
        .groupBy("crowd", "n_lines", "key")
        .count()
        .filter(col("count") >= _CORE_SHARE * greatest("n_lines", lit(_COMMON_LINES)))
        .groupBy("crowd")
        .agg(collect_list("key").alias("core"))
    )
    lines = lines.join(core_keys, "crowd", "left")
    non_core_keys = array_except("keys", coalesce("core", array()))
    buckets = when(col("core").isNull(), non_core_keys).otherwise(
        array_append(non_core_keys, col("crowd"))
    )
    routes = (
        lines.select(explode(non_core_keys).alias("key"))
        .withColumn("bucket", col("key"))
        .union(core_keys.select(explode("core"), "crowd"))
        .groupBy("key")
        .agg(collect_set("bucket").alias("buckets"))
    )
    return lines.select(*line_cols, "crowd", explode(buckets).alias("bucket")), routes


def _with_comparison_order(members: DataFrame) -> DataFrame:
    """Add `turn`, each member's position in the comparison order, less than its bucket's `n`.

    Cluster buckets start first. Within a bucket, lines are ordered by ascending `oddity`.
    """
    bucket_window = Window.partitionBy("bucket")
    n_ties = col("n_alike")
    offset = when(col("bucket") == col("crowd"), 0).otherwise(_FIRST_TURNS)
    ranks = (
        members.groupBy("bucket", "oddity")
        .agg(count("*").alias("n_alike"))
        .withColumn("n", F.sum(n_ties).over(bucket_window))
        .withColumn(
            "turn", F.sum(n_ties).over(bucket_window.orderBy("oddity")) - n_ties
        )
    )
    return (
        members.join(ranks, ["bucket", "oddity"])
        .withColumn("n", offset + col("n"))
        .withColumn("turn", offset + col("turn") + pmod(xxhash64("other"), n_ties))
        .withColumn("share", floor(col("turn") / _SHARE_LINES))
        .drop("n_alike")
    )


def _route_probes(probes: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per probe line with its `buckets` and `crowds`.

    `crowds` is a capped list of the clusters that the line probes in full.
    """
    cluster_ids = collect_set(when(col("bucket") != col("key"), col("bucket")))
    return (
        probes.join(routes, "key")
        .withColumn("bucket", explode("buckets"))
        .groupBy("place", "length", "is_dense")
        .agg(
            collect_set("bucket").alias("buckets"),
            F.slice(cluster_ids, 1, _KNOWN_CROWDS).alias("crowds"),
        )
    )


def _add_hot_bucket_matches(
    matched: DataFrame,
    checked_pairs: DataFrame,
    probes: DataFrame,
    entries: DataFrame,
    texts: DataFrame,
    limit: RelativeEditLimit,
) -> DataFrame:
    """Extend `matched` with the near duplicates found through hot-key index entries.

    Each probe scans a bucket in rounds of increasing size until it finds a match or exhausts the
    bucket. This resolves a group of near duplicates without generating all of its pairs.
    `checked_pairs` prevents any pair from being verified twice.
    """
    if entries.isEmpty():
        return matched
    members, routes = _bucket_hot_entries(entries)
    probes = materialize(_route_probes(probes, routes))
    release_unused_resources(texts.sparkSession)
    line_ids = probes.select("place").union(members.select("other"))
    texts = materialize(texts.join(line_ids, "place", "left_semi"))
    signatures = materialize(_compute_bigram_parities(texts))
    entries = materialize(
        _with_comparison_order(members).join(
            signatures.toDF("other", "other_parities"), "other"
        )
    )
    bucket_sizes = entries.select("bucket", "n").distinct()
    probes = probes.join(signatures, "place").withColumn("bucket", explode("buckets"))
    probes = materialize(probes.drop("buckets").join(bucket_sizes, "bucket"))
    parity_words = (
        (col("parities")[n], col("other_parities")[n]) for n in range(_PARITY_WORDS)
    )
    hamming_distance = reduce(
        operator.add, (bit_count(a.bitwiseXOR(b)) for a, b in parity_words)
    )
    may_match = hamming_distance <= 4 * limit.of(greatest("length", "other_length"))
    may_match &= expr("bucket = crowd OR NOT array_contains(crowds, crowd)")

    start = 0
    end = _FIRST_TURNS
    max_bucket_size = entries.agg(F.max("n")).first()[0]
    while start < max_bucket_size:
        release_unused_resources(texts.sparkSession)
        last_shard = floor((F.least("n", lit(end)) - 1) / _SHARE_LINES)
        shards = sequence(lit(start // _SHARE_LINES), last_shard)
        round_entries = entries.filter(col("turn").between(start, end - 1)).drop("n")
        round_probes = probes.filter(col("n") > start).withColumn(
            "share", explode(shards)
        )
        join_keys = ["bucket", "share"]
        later_probes = _meetings(
            round_probes.join(matched, "place", "left_anti"),
            round_entries,
            join_keys,
            limit,
        )
        unmatched_entries = round_entries.filter("NOT other_is_dense").join(
            matched.toDF("other"), "other", "anti"
        )
        later_entries = _meetings(
            round_probes.filter("is_dense"), unmatched_entries, join_keys, limit
        )
        pairs = materialize(
            later_probes.filter(may_match & (col("other") < col("place")))
            .unionByName(
                later_entries.filter(may_match & (col("other") > col("place")))
            )
            .select(_PAIR)
            .distinct()
            .join(checked_pairs, ["place", "other"], "left_anti")
        )
        if not pairs.isEmpty():
            matched = matched.union(materialize(_verified(pairs, texts, limit)))
            checked_pairs = checked_pairs.union(pairs)
        start, end = end, end * _ROUND_GROWTH
    return matched


def _compute_bigram_parities(lines: DataFrame) -> DataFrame:
    """Compute a bitmap per `place` marking the character-bigram hash buckets with an odd count."""
    parity_words = (
        expr(f"bit_xor(if(shiftright(bit, 6) = {word_index}, shiftleft(1L, bit), 0L))")
        for word_index in range(_PARITY_WORDS)
    )
    return (
        lines.select(
            "place", explode(_extract_matches("(?=(..)).", col("line"))).alias("pair")
        )
        .withColumn("bit", pmod(F.hash("pair"), 64 * _PARITY_WORDS))
        .groupBy("place")
        .agg(array(*parity_words).alias("parities"))
    )


def _edit_distance_upper_bound(
    text: Column, other: Column, max_edits: Column
) -> Column:
    """Sum the edit distances between corresponding short chunks of two texts.

    The result is either an upper bound on the edit distance or greater than `max_edits`. Any split
    points give a valid bound. Splitting at substrings common to both texts gives a tight one, at
    far lower cost than comparing the full texts.
    """

    def find_anchor(start: Column) -> Column:
        search_start = greatest(start - max_edits, lit(1))
        search_window = substring(other, search_start, 2 * max_edits + _ANCHOR_CHARS)
        match_pos = instr(search_window, substring(text, start, _ANCHOR_CHARS))
        return struct(
            start.alias("start"), search_start.alias("low"), match_pos.alias("found")
        )

    def split_into_chunks(full_text: Column, starts: Column) -> Column:
        def split_at(ends: Column) -> Column:
            def extract_chunk(end: Column, index: Column) -> Column:
                start = coalesce(get(ends, index - 1), lit(1))
                return substring(full_text, start, end - start)

            return transform(ends, extract_chunk)

        return let(sort_array(concat(starts, array(F.length(full_text) + 1))), split_at)

    def capped_distance(a: Column, b: Column) -> Column:
        # levenshtein returns -1 above the threshold, which pmod maps to `max_edits + 1`.
        bounded = pmod(call_function("levenshtein", a, b, max_edits), max_edits + 2)
        return when(a == b, 0).otherwise(bounded)

    def sum_distances(anchors: Column) -> Column:
        other_starts = transform(
            anchors, lambda anchor: anchor["low"] + anchor["found"] - 1
        )
        distances = zip_with(
            split_into_chunks(text, anchors["start"]),
            split_into_chunks(other, other_starts),
            capped_distance,
        )
        return aggregate(distances, expr("0L"), lambda acc, x: acc + x)

    starts = sequence(lit(1), F.length(text), lit(_PART_CHARS))
    return let(
        F.filter(transform(starts, find_anchor), lambda anchor: anchor["found"] > 0),
        sum_distances,
    )


def _strip_common_affix(pair: Column, is_start: bool) -> Column:
    """Strip the common prefix (if `is_start`) or suffix of two texts, preserving their edit distance."""

    def take_affix(text: Column, n: Column) -> Column:
        return substring(text, 1 if is_start else -n, n)

    def drop_affix(text: Column, n: Column) -> Column:
        return substring(
            text, n + 1 if is_start else 1, greatest(F.length(text) - n, lit(0))
        )

    def extend_affix(n: Column, exponent: Column) -> Column:
        n_extended = n + call_function("shiftleft", lit(1), exponent)
        return when(
            take_affix(pair[0], n_extended) == take_affix(pair[1], n_extended),
            n_extended,
        ).otherwise(n)

    max_exponent = log2(octet_length(pair[0]) + 1).cast("int")
    n_common = aggregate(sequence(max_exponent, lit(0)), lit(0), extend_affix)
    return let(n_common, lambda n: transform(pair, lambda text: drop_affix(text, n)))


def _is_within_edit_distance(text: Column, other: Column, max_edits: Column) -> Column:
    """Return whether the edit distance between two texts is at most `max_edits`."""

    def check_distance(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        accepted_by_bound = (F.length(a) > _WHOLE_CHARS) & (
            _edit_distance_upper_bound(a, b, max_edits) <= max_edits
        )
        return accepted_by_bound | (call_function("levenshtein", a, b, max_edits) >= 0)

    without_prefix = let(
        array(text, other), lambda pair: _strip_common_affix(pair, is_start=True)
    )
    return let(
        let(without_prefix, lambda pair: _strip_common_affix(pair, is_start=False)),
        check_distance,
    )


def _verified(
    pairs: DataFrame, lines: DataFrame, limit: RelativeEditLimit
) -> DataFrame:
    """Return the later `place` of each candidate pair that is within its edit limit.

    Each line's candidates are verified in batches, in ascending `oddity` order. A batch
    short-circuits on its first match.
    """
    texts = lines.select("place", "line")
    line = col("line")
    rank = row_number().over(Window.partitionBy("place").orderBy("oddity", "other"))

    def is_match(candidate: Column) -> Column:
        other = candidate["other_line"]
        max_length = greatest(F.length(line), F.length(other))
        return let(
            limit.of(max_length),
            lambda max_edits: _is_within_edit_distance(line, other, max_edits),
        )

    # Pairs are small but expensive to verify, so data size must not determine the partition count.
    n_partitions = get_shuffle_partitions(pairs.sparkSession)
    return (
        pairs.select(greatest("place", "other"), F.least("place", "other"), "oddity")
        .toDF(*_PAIR)
        .repartition(n_partitions, "place")
        .withColumn("rank", rank)
        .join(texts.toDF("other", "other_line"), "other")
        .repartition(n_partitions, "place")
        .groupBy("place", ceil(col("rank") / _BATCH_PAIRS))
        .agg(sort_array(collect_list(struct("rank", "other_line"))).alias("candidates"))
        .join(texts, "place")
        .filter(exists("candidates", is_match))
        .select("place")
        .distinct()
    )
