"""Toxicity classification with a chain of linear classifiers (Read et al., 2011).

Each category has a logistic regression model over all terms in a text and the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so later models do not rely on them more
than is justified for unseen texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from perdure.llm.batches import (
    EncodedWords,
    buffers_to_binary_array,
    map_column,
    build_list_array,
    strings_to_buffers,
    spread,
    flatten_list_array,
)
from perdure.llm.documents import ROW_KEY, row_key, text_or_empty
from perdure.llm.logistic import (
    NUM_FEATURES,
    FeatureMatrix,
    log_count_ratios,
    fit_logistic,
    sigmoid,
)
from perdure.sources.storage import materialize, shuffle_cleanup_scope

_TYPICAL_TERM_COUNT = 300
# Prior standard deviations for the weights of the intercept, the text length, and each preceding category.
_CONSTANT_SCALE = 3.0
_LENGTH_SCALE = 1.0
_EARLIER_SCALE = 1.0
# Term features are hashed down to this many dimensions when clustering toxic texts.
_CLUSTER_WIDTH = 256


@dataclass(frozen=True)
class ToxicityChain:
    """Per-category weights for the hashed terms, the intercept, the text length, and each preceding category."""

    weights: dict[str, np.ndarray]

    def probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        features = extract_features(texts)
        predictions = {}
        for category, weights in self.weights.items():
            predictions[category] = sigmoid(
                _append_chain_features(features, list(predictions.values())).margins(
                    weights
                )
            )
        return predictions


def fit_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    *,
    kinds: int = 0,
    max_training_rows: int = 40_000,
    folds: int = 4,
) -> ToxicityChain:
    """Fit a classifier chain on a hash sample of at most `max_training_rows` labelled documents, using all terms.

    `categories` are 0/1 columns of `labels` in chain order, with the overall label last. For labels without
    fine-grained categories, `kinds` prepends that many derived subtypes, named `kind_1` and so on. They come from
    clustering the toxic texts on terms associated with toxicity, mean-centered per `lang` so that clusters do not
    just reflect language. A category's full model and its `folds` cross-validation models are fitted in parallel, one
    per Spark task, and each fold's model derives its term statistics only from the other folds.

    A null label excludes the row from that category's model. Conflicting labels resolve to positive. Labels without
    an id or a matching document are ignored, and identical texts are deduplicated to prevent leakage across folds. A
    category without positive examples is never predicted.
    """
    labelled = labels.filter("doc_id IS NOT NULL").dropna(
        how="all", subset=list(categories)
    )
    labelled = labelled.groupBy("doc_id").agg(
        *(F.max(col(name).cast("int")).alias(name) for name in categories)
    )
    with shuffle_cleanup_scope(documents.sparkSession):
        examples = materialize(
            _build_training_examples(
                documents, _sample_by_hash(labelled, max_training_rows), categories
            )
        )
        flat_labels = pc.list_flatten(
            examples.select("text_hash", "labels")
            .toArrow()
            .sort_by("text_hash")["labels"]
        )
        targets = dict(
            zip(
                categories,
                flat_labels.fill_null(-1).to_numpy().reshape(-1, len(categories)).T,
            )
        )
        targets = (
            _derive_subtype_labels(examples, targets[categories[-1]], kinds) | targets
        )
        weights, chain_probs = {}, []
        for name, target in targets.items():
            weights[name], out_of_fold_probs = _fit_category_classifier(
                examples, chain_probs, target, 0 if name == categories[-1] else folds
            )
            chain_probs.append(out_of_fold_probs)
    return ToxicityChain(weights)


def score_toxicity(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `toxic`, `score` (the last category's probability), `p_<category>` and `row_key` for each row.

    Texts are scored without truncation or a shuffle. A score equal to the threshold is not toxic, and neither is a
    text without terms, such as a null or empty one. Duplicate rows get identical results, null ids pass through, and
    empty input produces empty output.
    """
    *subcategories, overall_category = chain.weights
    output_columns = {
        overall_category: "score",
        **{name: f"p_{name}" for name in subcategories},
    }
    # The model takes four bytes per feature and category, regardless of the training set size.
    broadcast_chain = documents.sparkSession.sparkContext.broadcast(chain)

    def score_batch(batch: pa.RecordBatch) -> dict:
        has_terms = pc.match_substring_regex(batch["text"], r"[\pL\pN]").to_numpy(
            zero_copy_only=False
        )
        return {
            output_columns[name]: p * has_terms
            for name, p in broadcast_chain.value.probabilities(batch["text"]).items()
        }

    texts = documents.select("doc_id", row_key(), text_or_empty())
    scored = map_column(
        texts,
        "text",
        ", ".join(f"`{name}` double" for name in output_columns.values()),
        score_batch,
    )
    return scored.select(
        "doc_id",
        (col("score") > threshold).alias("toxic"),
        *output_columns.values(),
        ROW_KEY,
    )


def extract_features(texts: pa.Array) -> FeatureMatrix:
    """Extract hashed terms (lowercased alphanumeric tokens), an intercept and a length feature from each text."""
    words = EncodedWords.split(texts)
    word_parts = EncodedWords.split(
        pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", " ")
    )
    terms = EncodedWords(
        word_parts.distinct,
        *flatten_list_array(
            words.concatenate(build_list_array(word_parts.codes, word_parts.offsets))
        ),
    )
    doc_term_keys, counts = np.unique(
        terms.owners << 32 | terms.codes, return_counts=True
    )
    columns = (terms.hashes % NUM_FEATURES).astype(np.int32)[doc_term_keys & 0xFFFFFFFF]
    # The raw term count is informative in long texts, and the length-normalized frequency in short ones.
    values = np.log1p(counts) + np.log1p(
        counts * _TYPICAL_TERM_COUNT / terms.counts[doc_term_keys >> 32]
    )
    dense = np.column_stack(
        [np.ones(len(texts)), np.log1p(terms.counts / _TYPICAL_TERM_COUNT) - np.log(2)]
    )
    return FeatureMatrix(
        columns,
        values.astype(np.float32),
        np.searchsorted(doc_term_keys >> 32, np.arange(len(texts) + 1)),
        dense,
    )


def _append_chain_features(
    features: FeatureMatrix, probabilities: list[np.ndarray]
) -> FeatureMatrix:
    return replace(features, dense=np.column_stack([features.dense, *probabilities]))


def _sample_by_hash(labelled: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` rows with the smallest hashes, pre-filtering so that only about twice as many are sorted."""
    normalized_hash = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)
    sample_fraction = (2 * limit + 100) / max(labelled.count(), 1)
    return (
        labelled.filter(normalized_hash < sample_fraction)
        .orderBy(normalized_hash, "doc_id")
        .limit(limit)
    )


def _build_training_examples(
    documents: DataFrame, sample: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Return `text_hash`, `labels`, `language` and the serialized `FeatureMatrix` for each distinct sampled text."""

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        features = extract_features(batch["text"])
        return {
            "columns": buffers_to_binary_array(
                features.columns.view(np.uint8),
                features.offsets * features.columns.itemsize,
            ),
            "values": buffers_to_binary_array(
                features.values.view(np.uint8),
                features.offsets * features.values.itemsize,
            ),
            "dense": build_list_array(
                features.dense.ravel(),
                np.arange(len(batch) + 1) * features.dense.shape[1],
            ),
        }

    # Safe to broadcast: the sample has at most `max_training_rows` rows.
    sample = broadcast(sample.select("doc_id", array(*categories).alias("labels")))
    texts = documents.select("doc_id", "lang", text_or_empty()).withColumn(
        "text_hash", xxhash64("text")
    )
    merged_labels = array(
        *(F.max(get("labels", index)) for index in range(len(categories)))
    ).alias("labels")
    language = F.min(xxhash64("lang")).alias("language")
    distinct_texts = (
        texts.join(sample, "doc_id")
        .groupBy("text_hash", "text")
        .agg(merged_labels, language)
    )
    return map_column(
        distinct_texts,
        "text",
        "columns binary, values binary, dense array<double>",
        featurize_batch,
    )


def _unpack_features(examples: pa.Table) -> FeatureMatrix:
    (columns, offsets), (values, _) = (
        strings_to_buffers(examples[name].combine_chunks())
        for name in ("columns", "values")
    )
    columns = columns.view(np.int32)
    dense = pc.list_flatten(examples["dense"]).to_numpy()
    return FeatureMatrix(
        columns,
        values.view(np.float32),
        offsets // columns.itemsize,
        dense.reshape(len(examples), -1),
    )


def _ranks(examples: pa.Table) -> np.ndarray:
    """Return each example's rank by `text_hash`, which is its index into the driver's label and probability arrays."""
    return np.argsort(np.argsort(examples["text_hash"].to_numpy()))


def _fit_category_classifier(
    examples: DataFrame, chain_probs: list[np.ndarray], labels: np.ndarray, folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one category's classifier and return its weights and each example's out-of-fold probability."""
    prior_scales = np.array(
        [_CONSTANT_SCALE, _LENGTH_SCALE, *[_EARLIER_SCALE] * len(chain_probs)]
    )
    out_of_fold_probs = np.zeros(len(labels))
    if not np.any(labels == 1):
        always_negative_weights = np.zeros(NUM_FEATURES + len(prior_scales), np.float32)
        always_negative_weights[NUM_FEATURES] = -np.inf
        return always_negative_weights, out_of_fold_probs

    def fit_fold(table: pa.Table) -> pa.Table:
        ranks = _ranks(table)
        fold = table["fold"][0].as_py()
        features = _append_chain_features(
            _unpack_features(table),
            [probabilities[ranks] for probabilities in chain_probs],
        )
        is_held_out = table["text_hash"].to_numpy() % max(folds, 1) == fold
        weights = fit_logistic(
            features, np.where(is_held_out, -1, labels[ranks]), prior_scales
        )
        predictions = {
            "ranks": [ranks[is_held_out]],
            "probabilities": [sigmoid(features.margins(weights))[is_held_out]],
        }
        return pa.table(
            {
                "fold": [fold],
                "weights": [weights.tobytes() if fold < 0 else b""],
                **predictions,
            }
        )

    replicated = examples.withColumn("fold", explode(sequence(lit(-1), lit(folds - 1))))
    by_fold = replicated.repartitionById(folds + 1, "fold").groupBy("fold")
    fitted = by_fold.applyInArrow(
        fit_fold,
        "fold long, weights binary, ranks array<long>, probabilities array<double>",
    )
    fitted = fitted.toArrow().sort_by("fold")
    out_of_fold_probs[pc.list_flatten(fitted["ranks"]).to_numpy()] = pc.list_flatten(
        fitted["probabilities"]
    ).to_numpy()
    return np.frombuffer(fitted["weights"][0].as_py(), np.float32), out_of_fold_probs


def _derive_subtype_labels(
    examples: DataFrame, toxic_labels: np.ndarray, kinds: int
) -> dict[str, np.ndarray]:
    """Cluster the toxic examples and return labels per subtype: 1 in its cluster, -1 if unlabelled, otherwise 0."""

    def assign_clusters(sample: pa.Table) -> pa.Table:
        ranks = _ranks(sample)
        features = _unpack_features(sample)
        toxic_rows = np.argsort(ranks)[toxic_labels == 1]
        row_lengths = np.diff(features.offsets)[toxic_rows]
        nonzero_indices = spread(features.offsets[toxic_rows], row_lengths)
        points = np.zeros((len(toxic_rows), _CLUSTER_WIDTH))
        columns = features.columns[nonzero_indices]
        weights = np.maximum(log_count_ratios(features, toxic_labels[ranks]), 0) ** 2
        scatter_indices = (
            np.repeat(np.arange(len(toxic_rows)), row_lengths),
            columns % _CLUSTER_WIDTH,
        )
        np.add.at(
            points, scatter_indices, weights[columns] * features.values[nonzero_indices]
        )
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)
        languages = sample["language"].to_numpy()[toxic_rows]
        for language in np.unique(languages):
            points[languages == language] -= points[languages == language].mean(axis=0)
        return pa.table({"kind": [_spherical_kmeans(points, kinds)]})

    cluster_ids = np.full(len(toxic_labels), -1)
    if kinds and np.any(toxic_labels == 1):
        cluster_ids[toxic_labels == 1] = (
            examples.groupBy(lit(True))
            .applyInArrow(assign_clusters, "kind array<long>")
            .collect()[0]
            .kind
        )
    return {
        f"kind_{kind + 1}": np.where(toxic_labels < 0, -1, cluster_ids == kind)
        for kind in range(kinds)
    }


def _spherical_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run spherical k-means, reassigning points to the centroid with the highest cosine similarity until convergence."""
    assignments = np.arange(len(points)) % num_clusters
    row_indices = np.arange(len(points))
    while True:
        cluster_sums = (assignments == np.arange(num_clusters)[:, None]) @ points
        similarities = (
            points
            @ cluster_sums.T
            / np.maximum(np.linalg.norm(cluster_sums, axis=1), 1e-12)
        )
        should_reassign = (
            similarities.max(axis=1) > similarities[row_indices, assignments] + 1e-9
        )
        if not should_reassign.any():
            return assignments
        assignments = np.where(
            should_reassign, similarities.argmax(axis=1), assignments
        )
