"""Corpus-wide removal of exact and near-duplicate lines.

Uses only Spark's built-in functions:

1. One scan computes a 128-bit hash and a few segment keys per line. Equal hashes are duplicates.
2. Counting the keys of the remaining lines finds candidates that share a segment with another line.
3. Only the candidates are read again, joined on their segments, and verified by edit distance.
4. When very many lines share a segment, as in templated text, that segment is removed and the join
   is repeated on the remainders. This avoids generating all pairs in a hot bucket.

Steps 2 to 4 apply to short lines, which share a fixed edit limit. For longer lines, `line_screen`
filters out most non-matches, and `long_lines` joins the remaining candidates.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bool_and,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    overlay,
    pmod,
    posexplode,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsieve.functions.once import evaluate_once, let
from cardsieve.llm import edit_distance, line_screen, long_lines
from cardsieve.llm.documents import select_id_and_text
from cardsieve.llm.edit_distance import SegmentPlacement
from cardsieve.operators.skew import broadcast_if_small, join_lookup
from cardsieve.runtime import (
    materialize,
    release_unused_resources,
    materialize_and_clean_up,
)

# `version` is a hash of the full text. It distinguishes rows that share a `doc_id`.
_DOCUMENT = ["doc_id", "version"]
_PLACE = [*_DOCUMENT, "line_number"]
_DIGEST = ["digest_high", "digest_low"]
_ROLE = ["place", "is_probe"]

# Approximate comparisons per line in a bucket. Affects performance only, never the result.
_SHARE_LINES = 512


@dataclass(frozen=True)
class LineRule:
    """Lines match if they are equal, or both have at least `min_chars` and are within the edit limit.

    The limit is one edit per `chars_per_edit` characters of the longer line, or `max_edits`,
    whichever is greater. By default, lines that are 95% identical match regardless of length.
    """

    max_edits: int = 2
    min_chars: int = 20
    chars_per_edit: int = 20

    def __post_init__(self):
        if not 0 <= 2 * self.max_edits < self.min_chars:
            raise ValueError("min_chars must be more than twice max_edits.")
        if self.chars_per_edit < 3:
            raise ValueError("chars_per_edit must be at least 3.")

    @property
    def long_chars(self) -> int:
        """The minimum line length at which the edit limit exceeds `max_edits`."""
        return (self.max_edits + 1) * self.chars_per_edit


def remove_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove lines from `text` that match an earlier line, ordered by `doc_id` and line number.

    A line is removed even if its earlier match is also removed. Lines are split on line feeds and
    compared without normalization; blank lines are always kept. Adds the original line count as
    `n_lines` and the removed counts as `n_copies` and `n_near_copies`, replacing any existing
    columns with those names. All rows and other columns are preserved.

    Null texts stay null, and both null and empty texts have zero lines. Rows with a null `doc_id`
    are excluded from matching. Identical rows count as one and get the same result; different texts
    with the same `doc_id` are ordered by their hashes.
    """
    duplicates = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_duplicates_by_document(docs, rule)
    )
    text = docs["text"].cast("string")
    removed_indices = duplicates["line_numbers"]

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    counts = {
        "n_lines": when(text != "", n_newlines + 1),
        "n_copies": duplicates["n_copies"],
        "n_near_copies": array_size(removed_indices) - duplicates["n_copies"],
    }
    columns = {
        name: docs[_quote_identifier(name)]
        for name in docs.columns
        if name.lower() not in counts
    }
    columns["text"] = when(removed_indices.isNull(), text).otherwise(
        let(split(text, "\n"), rebuild_text)
    )
    columns |= {name: coalesce(n, lit(0)).cast("bigint") for name, n in counts.items()}
    join_condition = (docs["doc_id"] == duplicates["doc_id"]) & (
        xxhash64(text) == duplicates["version"]
    )
    joined = docs.join(broadcast_if_small(duplicates), join_condition, "left")
    return joined.select(*(value.alias(name) for name, value in columns.items()))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _find_duplicates_by_document(docs: DataFrame, rule: LineRule) -> DataFrame:
    texts = select_id_and_text(docs).dropna().withColumn("version", xxhash64("text"))
    lines = materialize(_hash_lines(texts, rule))
    first_occurrences = materialize(
        lines.groupBy(*_DIGEST)
        .agg(F.min(struct(*_PLACE)).alias("first"), count("*").alias("n"))
        .filter("n > 1")
        .select(*_DIGEST, xxhash64("first").alias("first"))
    )
    is_duplicate = coalesce(col("first") != xxhash64(struct(*_PLACE)), lit(False))
    lines_with_first = join_lookup(
        lines, first_occurrences, _DIGEST, spread_by="doc_id"
    )
    candidates = _read_lines(
        texts, _find_lines_sharing_segment(lines_with_first.filter(~is_duplicate), rule)
    )
    parities = edit_distance.bigram_parities(col("line"))
    candidates = materialize(candidates.withColumn("parities", parities))
    exact_duplicates = _by_document(lines_with_first.filter(is_duplicate))
    lengths = lines_with_first.filter(~is_duplicate).select(
        struct(*_PLACE).alias("place"), "length"
    )
    release_unused_resources(docs.sparkSession)
    long_duplicates = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_long_near_duplicates(texts, exact_duplicates, lengths, rule),
    )
    near_duplicates = _find_near_duplicates(candidates, rule).union(long_duplicates)
    return (
        exact_duplicates.select(
            *_DOCUMENT, explode("line_numbers").alias("line_number")
        )
        .withColumn("is_copy", lit(True))
        .union(near_duplicates.select("place.*", lit(False)))
        .groupBy(*_DOCUMENT)
        .agg(
            collect_set("line_number").alias("line_numbers"),
            array_size(collect_set(expr("if(is_copy, line_number, null)"))).alias(
                "n_copies"
            ),
        )
    )


def _find_long_near_duplicates(
    texts: DataFrame, exact_duplicates: DataFrame, lengths: DataFrame, rule: LineRule
) -> DataFrame:
    """Return the `place` of each near duplicate whose edit limit exceeds `max_edits`.

    Lines in `exact_duplicates` are excluded.
    """

    def drop_exact_duplicates(lines: Column) -> Column:
        line_numbers = sequence(lit(0), array_size(lines) - 1)
        return _get_numbered_lines(
            lines, array_except(line_numbers, coalesce("line_numbers", array()))
        )

    meets_min_length = col("length") >= rule.min_chars
    lines = (
        texts.join(broadcast_if_small(exact_duplicates), _DOCUMENT, "left")
        .select(*_DOCUMENT, inline(let(split("text", "\n"), drop_exact_duplicates)))
        .withColumn("length", evaluate_once(F.length("line")))
        .filter(meets_min_length & ~_is_blank("line"))
        .select(struct(*_PLACE).alias("place"), "line", "length")
    )
    limit = long_lines.RelativeEditLimit(rule.chars_per_edit, least=rule.max_edits + 1)
    places = line_screen.find_candidate_lines(
        lines, lengths.filter(meets_min_length), limit
    )
    release_unused_resources(texts.sparkSession)
    candidates = _read_lines(texts, _by_document(places.select("place.*")))
    return long_lines.near_copies(materialize(candidates), limit)


def _is_blank(column_name: str) -> Column:
    return btrim(column_name, lit(" \t\r")) == ""


def _hash_lines(texts: DataFrame, rule: LineRule) -> DataFrame:
    """Hash each non-blank line, and add the index and probe segment `keys` for short lines."""
    segment_args = (col("line"), col("length"), rule.max_edits)
    placements = edit_distance.probe_placements(rule.max_edits, shorter_only=True)
    keys = array(*(placement.segment(*segment_args).key for placement in placements))
    is_short = col("length").between(rule.min_chars, rule.long_chars - 1)
    return (
        texts.select(
            *_DOCUMENT, posexplode(split("text", "\n")).alias("line_number", "line")
        )
        .filter(~_is_blank("line"))
        .withColumn("length", evaluate_once(F.length("line")))
        .select(
            *_PLACE,
            "length",
            *(xxhash64(lit(name), "line").alias(name) for name in _DIGEST),
            when(is_short, keys).alias("keys"),
        )
    )


def _find_lines_sharing_segment(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Return, per document, the numbers of the lines on either side of a segment match."""
    line_keys = lines.select(*_PLACE, posexplode("keys").alias("key_number", "key"))
    shared_keys = materialize(
        line_keys.groupBy("key")
        .agg(
            count("*").alias("n"),
            F.max(col("key_number") <= rule.max_edits).alias("own"),
        )
        .filter("n > 1 AND own")
        .drop("n")
    )
    return _by_document(
        join_lookup(line_keys, shared_keys, ["key"], spread_by="doc_id").filter("own")
    )


def _by_document(places: DataFrame) -> DataFrame:
    line_numbers = collect_set("line_number").alias("line_numbers")
    return materialize(places.groupBy(*_DOCUMENT).agg(line_numbers))


def _get_numbered_lines(lines: Column, line_numbers: Column) -> Column:
    return transform(
        line_numbers,
        lambda n: struct(n.alias("line_number"), get(lines, n).alias("line")),
    )


def _read_lines(texts: DataFrame, line_numbers_by_doc: DataFrame) -> DataFrame:
    numbered_lines = let(
        split("text", "\n"),
        lambda lines: _get_numbered_lines(lines, col("line_numbers")),
    )
    return (
        texts.join(broadcast_if_small(line_numbers_by_doc), _DOCUMENT)
        .select(*_DOCUMENT, inline(numbered_lines))
        .distinct()
        .select(
            struct(*_PLACE).alias("place"), "line", F.length("line").alias("length")
        )
    )


def _find_near_duplicates(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Given distinct lines, return the `place` of each within the edit limit of an earlier line.

    Every line is both an index entry and a probe. In a hot bucket, a probe is compared only with
    entries that have the same salt, and one match resolves it. Unmatched probes are retried with
    the bucket's segment removed: lines that match on a segment still match once both drop it.
    """
    remainders = lines.withColumnRenamed("line", "rest").select(
        "*", lit(0).alias("bucket"), explode(lit([False, True])).alias("is_probe")
    )
    matches = []
    while True:
        release_unused_resources(lines.sparkSession)
        segments = _explode_segment_keys(remainders, rule)
        skewed_buckets = materialize(_find_skewed_buckets(segments))
        segments = join_lookup(segments, skewed_buckets, ["key"], spread_by="place")
        matches.append(
            materialize(_verified(_find_candidate_pairs(segments, rule), lines, rule))
        )
        if skewed_buckets.filter("is_crowded").isEmpty():
            return reduce(DataFrame.union, matches)
        unmatched = remainders.join(
            matches[-1].withColumn("is_probe", lit(True)), _ROLE, "left_anti"
        )
        remainders = materialize(
            _remove_segments(unmatched, segments.filter("is_crowded"))
        )


def _explode_segment_keys(remainders: DataFrame, rule: LineRule) -> DataFrame:
    """Explode each index entry and probe into one row per segment join `key`."""

    def to_struct_array(placements: list[SegmentPlacement]) -> Column:
        rows = (
            [lit(n).alias(name) for name, n in placement._asdict().items()]
            for placement in placements
        )
        return array(*(struct(*row) for row in rows))

    limit, length = rule.max_edits, col("length")
    placements = when(
        col("is_probe"), to_struct_array(edit_distance.probe_placements(limit))
    )
    placements = placements.otherwise(
        to_struct_array(edit_distance.own_placements(limit))
    )
    segment = SegmentPlacement(*map(col, SegmentPlacement._fields)).segment(
        col("rest"), length, limit
    )
    return remainders.select("*", inline(placements)).select(
        *_ROLE,
        "bucket",
        "parities",
        xxhash64("bucket", segment.key).alias("key"),
        segment.start.alias("start"),
        segment.size.alias("size"),
        (length - segment.size > limit).alias("is_divisible"),
    )


def _find_skewed_buckets(segments: DataFrame) -> DataFrame:
    """Return the skewed keys with their salt count (`n_shares`) and join strategy.

    A bucket is hot (`is_crowded`) if it has both many probes and many entries, and the entries stay
    long enough to be segmented again. Other buckets are joined in full by replicating the smaller
    side across all salts; `copies_probes` is true when that is the probe side.
    """
    n_probes = count_if("is_probe")
    n_entries = count_if(~col("is_probe"))
    is_divisible = bool_and(col("is_probe") | col("is_divisible"))
    is_hot = (least(n_probes, n_entries) > _SHARE_LINES) & is_divisible
    return (
        segments.groupBy("key")
        .agg(
            ceil(greatest(n_probes, n_entries) / _SHARE_LINES).alias("n_shares"),
            is_hot.alias("is_crowded"),
            when(~is_hot, n_probes <= n_entries).alias("copies_probes"),
        )
        .filter("n_shares > 1")
    )


def _find_candidate_pairs(segments: DataFrame, rule: LineRule) -> DataFrame:
    """Pair lines with earlier lines that share a salted key and pass the bigram parity filter."""
    n_salts = coalesce("n_shares", lit(1))
    salts = when(col("is_probe") == col("copies_probes"), sequence(lit(0), n_salts - 1))
    salts = salts.otherwise(array(pmod(xxhash64("place", "key"), n_salts)))
    salted = segments.withColumn("share", explode(salts))
    probes, entries = (
        salted.filter(predicate).select("key", "share", "place", "parities")
        for predicate in ("is_probe", "NOT is_probe")
    )
    parities = col("parities"), col("earlier_parities")
    return (
        probes.join(
            entries.toDF("key", "share", "earlier", "earlier_parities"),
            ["key", "share"],
        )
        .filter(edit_distance.may_be_within(*parities, rule.max_edits))
        .filter(col("earlier") < col("place"))
        .select("place", "earlier")
        .distinct()
    )


def _remove_segments(remainders: DataFrame, segments: DataFrame) -> DataFrame:
    """For each segment, return its text with that segment removed, bucketed by the segment key."""
    remainder = overlay("rest", lit(""), "start", "size")
    return (
        remainders.join(segments.drop("parities"), [*_ROLE, "bucket"])
        .select(*_ROLE, "parities", col("key").alias("bucket"), remainder.alias("rest"))
        .distinct()
        .withColumn("length", F.length("rest"))
    )


def _verified(pairs: DataFrame, lines: DataFrame, rule: LineRule) -> DataFrame:
    texts = lines.select("place", "line")
    distance = edit_distance.bounded_distance(
        col("line"), col("earlier_line"), rule.max_edits
    )
    return (
        pairs.join(texts.toDF("earlier", "earlier_line"), "earlier")
        .join(texts, "place")
        .filter(distance <= rule.max_edits)
        .select("place")
        .distinct()
    )
