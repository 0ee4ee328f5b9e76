"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). Unlabelled
text is toxic with a known probability, the class prior. There are no labelled negatives, so the
negative risk is estimated as the loss on unlabelled text minus the prior times the loss on toxic
text. An estimate below zero indicates overfitting, and training takes a gradient ascent step on it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, lit, log, xxhash64

from tallymill.llm import arrays
from tallymill.llm.corpus import select_document_texts, deduplicate_by_id, readable
from tallymill.llm.words import split_normalised_words, hash_spans
from tallymill.sources.scratch import Workspace
from tallymill.sources.sizing import broadcast_if_few_rows

THRESHOLD = 0.5

# Longer words also emit a prefix of this many bytes as a stem, shared by their inflected forms.
_STEM_BYTES = 6
# Length normalization: term counts are divided by sqrt(1 + word count / _TYPICAL_WORD_COUNT).
_TYPICAL_WORD_COUNT = 100
# Minimum likelihood-ratio statistic for a term overrepresented in toxic texts to become a feature.
_MIN_EVIDENCE = 6.0
# L1 penalty per unit of weight, as a fraction of the loss on one toxic example.
_REGULARIZATION = 0.05
_NUM_ITERATIONS = 300
_LEARNING_RATE = 0.3

_EXAMPLE_FIELDS = dict(
    doc_id="long", toxic="boolean", columns="array<long>", values="array<double>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over terms (words and stems). ``features`` holds the term hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the text in ``text_col`` is toxic."""

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            scores = [np.zeros(0)]
            for block in arrays.iter_text_blocks(
                [pa.record_batch({"text": texts})], arrays.SMALL_BLOCK_BYTES
            ):
                matrix = _build_feature_matrix(block["text"], self.features)
                scores.append(_sigmoid(matrix.times(self.weights) + self.bias))
            return pa.array(np.concatenate(scores))

        return probability(readable(text_col))


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 10_000,
    max_unlabelled: int = 40_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Train a model with ``toxic_ids`` as positives and all documents as unlabelled examples.

    ``prior`` is the fraction of toxic documents in the corpus. The model is fitted on deterministic
    samples of at most ``max_toxic`` and ``max_unlabelled`` documents, using the ``max_features``
    terms most significantly overrepresented in the toxic sample. Only those terms' counts are
    collected to the driver. With no toxic examples or no discriminative terms, every text scores
    the prior. Null, duplicate and unknown ids in ``toxic_ids`` are ignored.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    texts = select_document_texts(docs)
    ids = texts.select("doc_id")
    sampled_ids = _sample(ids.join(toxic_ids, "doc_id", "semi"), max_toxic, True).union(
        _sample(ids, max_unlabelled, False)
    )
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        sample = workspace.store(
            texts.join(broadcast_if_few_rows(workspace.store(sampled_ids)), "doc_id")
        )
        features = _select_discriminative_terms(sample, max_features)

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in arrays.iter_text_blocks(batches, arrays.SMALL_BLOCK_BYTES):
                matrix = _build_feature_matrix(block["text"], features)
                row_offsets = np.searchsorted(matrix.rows, np.arange(len(block) + 1))
                list_cols = [
                    arrays.list_array(pa.array(x), row_offsets) for x in matrix[1:3]
                ]
                yield pa.record_batch(
                    [block["doc_id"], block["toxic"], *list_cols], list(_EXAMPLE_FIELDS)
                )

        schema = ", ".join(map(" ".join, _EXAMPLE_FIELDS.items()))
        examples = sample.mapInArrow(featurize, schema).toArrow()
    examples = examples.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    rows, _ = arrays.explode_indices(columns.value_lengths().to_numpy())
    entries = (list_col.flatten().to_numpy() for list_col in (columns, values))
    matrix = SparseMatrix(rows, *entries, len(examples))
    is_toxic = examples["toxic"].to_numpy()
    return ToxicityModel(
        features, *fit_non_negative_pu(matrix, is_toxic, prior, len(features))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with a ``score`` from 0 to 1 that depends only on its full text.

    Null and empty texts get the minimum score, and identical texts get identical scores. Rows with
    null ids are dropped, ids are deduplicated (see ``deduplicate_by_id``) and other columns are
    ignored. Empty input produces empty output.
    """
    return select_document_texts(docs).select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate by id and keep documents scoring below ``threshold``, with all their columns."""
    return deduplicate_by_id(docs).where(model.score() < threshold)


def _sample(ids: DataFrame, size: int, is_toxic: bool) -> DataFrame:
    labelled = ids.withColumn("toxic", lit(is_toxic))
    return labelled.orderBy(xxhash64("doc_id", "toxic"), "doc_id").limit(size)


def _select_discriminative_terms(sample: DataFrame, limit: int) -> np.ndarray:
    """Return sorted hashes of the terms most overrepresented in toxic versus unlabelled texts."""
    distinct_texts = sample.select("toxic", "text").distinct()
    num_toxic, num_unlabelled = distinct_texts.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    if not num_toxic:
        return np.zeros(0, np.uint64)
    doc_frequencies = (
        distinct_texts.mapInArrow(
            _count_document_frequencies, "term long, seen long, background long"
        )
        .groupBy("term")
        .agg(F.sum("seen").alias("seen"), F.sum("background").alias("background"))
    )
    observed = col("seen")
    expected = (col("background") + 1) * (num_toxic / (num_unlabelled + 1))
    lr_statistic = 2 * (observed * log(observed / expected) - observed + expected)
    significant = doc_frequencies.where(
        (observed > expected) & (lr_statistic >= _MIN_EVIDENCE)
    )
    terms = (
        significant.orderBy(lr_statistic.desc(), "term").limit(limit).toArrow()["term"]
    )
    return np.sort(terms.to_numpy().view(np.uint64))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each row."""
    words = split_normalised_words(texts)
    rows, _ = arrays.explode_indices(words.counts)
    long_words = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stems = ~hash_spans(
        words.data, words.starts[long_words], np.full(len(long_words), _STEM_BYTES)
    )
    return (
        np.append(rows, rows[long_words]),
        np.append(words.hashes, stems),
        words.counts,
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in toxic and in unlabelled texts, per block."""
    for block in arrays.iter_text_blocks(batches, 8 * arrays.SMALL_BLOCK_BYTES):
        rows, terms, _ = _terms(block["text"])
        hashes, codes = np.unique(terms, return_inverse=True)
        pairs = np.sort(rows << 32 | codes)
        pairs = pairs[arrays.run_start_mask(pairs)]
        codes = pairs & 0xFFFFFFFF
        is_toxic = np.asarray(block["toxic"])[pairs >> 32]
        yield pa.record_batch(
            {
                "term": hashes.view(np.int64),
                "seen": np.bincount(codes[is_toxic], minlength=len(hashes)),
                "background": np.bincount(codes[~is_toxic], minlength=len(hashes)),
            }
        )


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``count`` rows and entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    rows, terms, word_counts = _terms(texts)
    matched_indices, columns = arrays.lookup_hashes(terms, features)
    pairs, term_counts = np.unique(
        rows[matched_indices] << 32 | columns, return_counts=True
    )
    values = term_counts / np.sqrt(1 + word_counts[pairs >> 32] / _TYPICAL_WORD_COUNT)
    return SparseMatrix(pairs >> 32, pairs & 0xFFFFFFFF, values, len(texts))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_non_negative_pu(
    matrix: SparseMatrix, is_toxic: np.ndarray, prior: float, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam, minimizing the non-negative PU risk with sigmoid loss.

    Rows not marked toxic are unlabelled. Weights are L1-regularized and constrained to be
    non-negative, so padding a text with harmless words cannot cancel out a toxic term.
    """
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    parameters = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    if not num_features or is_toxic.all() or not is_toxic.any():
        return parameters[:-1], float(parameters[-1])
    pos_weights = is_toxic * prior / is_toxic.sum()
    neg_weights = ~is_toxic / (~is_toxic).sum() - pos_weights
    penalty = _REGULARIZATION * prior / is_toxic.sum()
    moment1 = np.zeros(num_features + 1)
    moment2 = np.zeros(num_features + 1)
    for step in range(1, _NUM_ITERATIONS + 1):
        scores = _sigmoid(matrix.times(parameters) + parameters[-1])
        is_overfit = neg_weights @ scores < 0
        logit_grad = (
            (-neg_weights if is_overfit else neg_weights - pos_weights)
            * scores
            * (1 - scores)
        )
        weight_grad = np.bincount(
            matrix.columns, logit_grad[matrix.rows] * matrix.values, num_features
        )
        gradient = np.append(weight_grad + penalty, logit_grad.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12)
        )
        parameters -= _LEARNING_RATE * (1 - step / (_NUM_ITERATIONS + 1)) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
