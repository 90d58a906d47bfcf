"""Multi-label toxicity scoring with a classifier chain.

Training collects the terms of a bounded sample of labelled documents to the driver. Scoring is a
single pass over the full texts, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, length, lit, xxhash64

from cardsieve.llm import chain
from cardsieve.llm.arrays import (
    lengths_to_offsets,
    pack_column,
    slice_text_batches,
    unpack_column,
)
from cardsieve.llm.documents import select_id_and_text, hash_fraction, sample_by_hash
from cardsieve.llm.tasks import map_texts, prepare_tasks
from cardsieve.runtime import materialize, scratch_scope

MAX_TRAINING_DOCS = 20_000
MAX_TRAINING_TERMS = 12_000_000
THRESHOLD = 0.5

_SLICE_BYTES = 1 << 18
_EXAMPLE_SCHEMA = (
    "doc_id bigint, lot bigint, terms binary, counts binary, styles binary"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one logistic model per category, in category order."""

    categories: list[str]
    links: list[chain.LogisticModel]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: chain.ChainTrainingConfig = chain.ChainTrainingConfig(),
        max_docs: int = MAX_TRAINING_DOCS,
        max_terms: int = MAX_TRAINING_TERMS,
    ) -> Self:
        """Train on `labels`, which has a `doc_id` and one 0/1 column per category, in chain order.

        Documents are sampled by id hash, up to `max_docs` whole documents and `max_terms` total
        terms. A null label excludes its row from that category only, and duplicate labels for an id
        resolve to the maximum. Texts with no words are skipped. A category with no positive
        examples is never predicted.
        """
        categories = [name for name in labels.columns if name != "doc_id"]
        with scratch_scope(docs.sparkSession):
            examples_df = _build_examples(
                select_id_and_text(docs), labels, categories, max_docs
            )
            features, targets, fold_keys = _collect_examples(
                _limit_examples(examples_df, max_docs, max_terms)
            )
        targets = targets.reshape(-1, len(categories))
        return cls(categories, chain.fit_chain(features, targets, fold_keys, config))

    def score(
        self,
        docs: DataFrame,
        harmful: Sequence[str] | None = None,
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Return `doc_id`, a `p_NAME` probability per category, and `is_toxic` for each row.

        A row is toxic if any `harmful` category (default: all) exceeds the threshold. Null texts
        and texts with no words score 0 in every category. Rows are scored independently, including
        duplicates and rows with a null id. Other columns are ignored.
        """
        prediction = self._verdict(docs, harmful, threshold)
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def drop_toxic(
        self,
        docs: DataFrame,
        harmful: Sequence[str] | None = None,
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Filter out the rows that `score` flags as toxic, preserving all columns."""
        return docs.filter(~self._verdict(docs, harmful, threshold)["is_toxic"])

    def _verdict(
        self, docs: DataFrame, harmful: Sequence[str] | None, threshold: float
    ) -> Column:
        score_columns = [f"p_{name}" for name in self.categories]
        harmful_indices = [
            self.categories.index(name) for name in harmful or self.categories
        ]
        prepare_tasks(docs.sparkSession)

        @arrow_udf(
            ", ".join(
                [*(f"`{name}` double" for name in score_columns), "is_toxic boolean"]
            )
        )
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            scores = np.concatenate(
                [self._probabilities(batch["text"]) for batch in batches]
            )
            is_toxic = (scores[:, harmful_indices] > threshold).any(axis=1)
            return pa.StructArray.from_arrays(
                [*scores.T, is_toxic], [*score_columns, "is_toxic"]
            )

        return predict_toxicity(docs["text"].cast("string"))

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        features = chain.TextFeatures.of(texts)
        has_words = np.diff(features.offsets) > 0
        return (
            chain.predict_chain_probabilities(self.links, features) * has_words[:, None]
        )


def _build_examples(
    docs: DataFrame, labels: DataFrame, categories: list[str], max_docs: int
) -> DataFrame:
    """Materialize the features and `labels` for a sample of at most `max_docs` document ids."""
    max_labels = array(*(F.max(labels[name].cast("double")) for name in categories))
    sampled_labels = materialize(
        sample_by_hash(labels.join(docs, "doc_id", "left_semi"), "doc_id", 2 * max_docs)
        .groupBy("doc_id")
        .agg(max_labels.alias("labels"))
        .orderBy(hash_fraction("doc_id"))
        .limit(max_docs)
    )
    sampled_docs = docs.join(broadcast(sampled_labels), "doc_id", "left_semi")
    # Use the text hash as the fold key so that duplicate texts cannot leak across folds.
    sampled_docs = sampled_docs.withColumn("lot", xxhash64("text"))
    features_df = map_texts(
        sampled_docs, _featurize_batch, _EXAMPLE_SCHEMA, _SLICE_BYTES
    ).filter("length(terms) > 0")
    return materialize(features_df.join(broadcast(sampled_labels), "doc_id"))


def _featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    features = chain.TextFeatures.of(batch["text"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lot": batch["lot"],
            "terms": pack_column(features.terms, features.offsets),
            "counts": pack_column(features.counts, features.offsets),
            "styles": pack_column(
                features.dense.ravel(), np.arange(len(batch) + 1) * chain.N_STYLES
            ),
        }
    )


def _collect_examples(
    examples_df: DataFrame,
) -> tuple[chain.TextFeatures, np.ndarray, np.ndarray]:
    """Collect a bounded sample's features, labels and fold keys to the driver, sorted by `doc_id`.

    The terms dominate training memory, so they are reordered with a single copy.
    """
    table = examples_df.toArrow()
    fold_keys = table["lot"].to_numpy()
    order = np.lexsort([fold_keys, table["doc_id"].to_numpy()])

    def unpack_sorted(column_name: str, dtype) -> tuple[np.ndarray, np.ndarray]:
        chunks = (unpack_column(chunk, dtype) for chunk in table[column_name].chunks)
        rows = [
            data[start:end]
            for data, offsets in chunks
            for start, end in pairwise(offsets)
        ]
        rows = [rows[index] for index in order]
        return np.concatenate([np.empty(0, dtype), *rows]), lengths_to_offsets(
            list(map(len, rows))
        )

    terms, offsets = unpack_sorted("terms", chain.TERM)
    counts, _ = unpack_sorted("counts", np.uint8)
    style_features, _ = unpack_sorted("styles", float)
    features = chain.TextFeatures(
        terms, counts, offsets, style_features.reshape(-1, chain.N_STYLES)
    )
    return (
        features,
        np.array(table["labels"].to_pylist(), float)[order],
        fold_keys[order],
    )


def _limit_examples(examples_df: DataFrame, max_docs: int, max_terms: int) -> DataFrame:
    """Deduplicate examples and take them in hash order, up to `max_docs` and `max_terms`."""
    sample_hash = xxhash64("doc_id", "lot")
    sizes_df = (
        examples_df.select(sample_hash.alias("draw"), length("counts"))
        .distinct()
        .orderBy("draw")
    )
    candidates = np.array(sizes_df.take(max_docs), np.int64).reshape(-1, 2)
    selected_hashes = candidates[np.cumsum(candidates[:, 1]) <= max_terms, 0].tolist()
    is_selected = sample_hash <= selected_hashes[-1] if selected_hashes else lit(False)
    return examples_df.filter(is_selected).dropDuplicates(["doc_id", "lot"])
