"""Predefined queries over a directory of tables, each applying one operator to a whole table.

* `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`.
* `labels`: `doc_id` and the 0/1 columns `quality` and `toxic`, for a subset of documents.
* `benchmark`: `item_id` and `text` of test items that must be excluded from training.
* `pages`: `page_id`, `url`, `html`.

Where an operator's output is large, its query reports a checksum so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    sha2,
    sort_array,
    transform,
)

from cardsieve.llm.decontamination import measure_contamination
from cardsieve.llm.language_id import LanguageModel
from cardsieve.llm.line_dedup import remove_repeated_lines
from cardsieve.llm.near_duplicates import find_duplicate_groups
from cardsieve.llm.packing import pack_sequences, explode_pieces
from cardsieve.llm.pii import find_personal_data, fit_tagger
from cardsieve.llm.pii_examples import build_weakly_labelled_examples
from cardsieve.llm.pii_patterns import KINDS
from cardsieve.llm.token_files import read_tokens, write_tokens
from cardsieve.llm.toxicity import ToxicityModel
from cardsieve.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    looks_like_spam,
)
from cardsieve.runtime import new_scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the location of each document piece."""
    return explode_pieces(
        pack_sequences(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: pattern match counts by kind, plus all pattern and tagger spans."""
    docs_df = read_table(spark, data_dir, "documents")
    pii_df = find_personal_data(
        docs_df, fit_tagger(build_weakly_labelled_examples(docs_df))
    )

    def serialize_spans(spans_col: str) -> Column:
        span_strings = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def count_pattern_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span["kind"] == kind)
        return array_size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: ~span["learned"])
    ).select(
        "doc_id",
        *map(count_pattern_spans, KINDS),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines within an edit distance of two, or 5%, of an earlier line."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to host reputation."""
    is_spam = looks_like_spam(col("url"), col("html"))
    return classify_urls(read_table(spark, data_dir, "pages"), is_spam, URL_RULES)


URL_RULES_SQL = f"""
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(rule_host, rule_path) AS (
    VALUES {", ".join(f"('{rule.host}', '{rule.path}')" for rule in URL_RULES)}
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parsed LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are `held_out` from training for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = LanguageModel.fit(docs_df.filter(~is_held_out)).predict(docs_df)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a classifier chain on the `labels` table, with `low_quality` feeding into `toxic`."""
    labels_df = read_table(spark, data_dir, "labels")
    categories_df = labels_df.select(
        "doc_id", (1 - col("quality")).alias("low_quality"), "toxic"
    )
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), categories_df)


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = fit_toxicity(spark, data_dir).score(docs_df, harmful=["toxic"])
    return scored_df.select("doc_id", "is_toxic", "p_toxic", "p_low_quality")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def store_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files and read them back to report each document's location."""
    tokens_dir = out_dir or new_scratch_path(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), tokens_dir)
    return (
        read_tokens(spark, tokens_dir).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram."""
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return measure_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


FIND_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'item' AS kind, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT 'document', doc_id, text FROM documents
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS n, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1),
        lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM split WHERE kind = 'item' AND len(words) > 0
), stretches AS (
    SELECT id AS doc_id, n, unnest(range(1, len(words) - n + 2)) AS first_word, unnest(
        list_transform(range(1, len(words) - n + 2),
                       lambda i: array_to_string(words[i:i + n - 1], ' '))) AS phrase
    FROM split, (SELECT DISTINCT n FROM windows) WHERE kind = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + n)) AS word
          FROM stretches JOIN windows USING (n, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON doc_id = id WHERE kind = 'document'
"""
