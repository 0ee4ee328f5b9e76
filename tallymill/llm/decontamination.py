"""Detect benchmark items in training documents using BM25 retrieval and overlap verification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    octet_length,
    pmod,
    split,
    xxhash64,
)

from tallymill.llm.arrays import (
    SMALL_BLOCK_BYTES,
    sizes_to_offsets,
    explode_indices,
    lookup_hashes,
    iter_text_blocks,
)
from tallymill.llm.bm25 import BlockMaxIndex, bm25_weights
from tallymill.llm.corpus import select_document_texts, deduplicate_by_id, readable
from tallymill.llm.words import Words, split_normalised_words, rabin_karp
from tallymill.operators.joins import union_all
from tallymill.sources.scratch import materialize
from tallymill.sources.sizing import broadcast_if_few_rows

# Benchmarks with more text than this are sharded across indexes, each about 100 MB in memory.
INDEX_BYTES = 8 << 20

_LEAK_FIELDS = {
    "doc_id": "long",
    "item_id": "long",
    "score": "double",
    "overlap_words": "long",
    "question_overlap": "double",
    "answer_overlap": "double",
}
_ITEM_PARTS = ("question", "answer")
_ANSWER_START_PATTERN = r"(?i)(?<=\?)\s+(?:answer:|a:)?|\s(?:answer|a):"


@dataclass(frozen=True)
class LeakRules:
    """Leak detection settings. Word matching ignores case and punctuation.

    A question or answer word *overlaps* a document if it is part of an n-gram of ``run_words``
    words that also occurs in the document; a shorter question or answer must match in full. An
    item has leaked if the overlap covers ``min_words`` words, or the fraction ``min_share`` of its
    question or of an answer with at least ``run_words`` words. A shorter answer, such as "yes", is
    not sufficient evidence on its own.

    Index terms are n-grams of ``term_words`` words, so shorter questions cannot be retrieved.
    Each query is a passage of ``passage_words`` words, and passages overlap by ``run_words``.
    """

    run_words: int = 8
    min_words: int = 13
    min_share: float = 0.5
    term_words: int = 3
    passage_words: int = 128

    def __post_init__(self):
        if not 1 <= self.term_words <= self.run_words <= self.passage_words // 2:
            raise ValueError("a run must hold a term, and a passage two runs")


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer`` after a "?" or at "Answer:".

    If neither delimiter is present, the whole text is the question.
    """
    parts = split("text", _ANSWER_START_PATTERN, 2)
    return benchmark.select(
        "item_id", parts[0].alias("question"), get(parts, 1).alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and leaked item (``item_id``, ``question``, ``answer``).

    The output has ``doc_id``, ``item_id``, the best passage's BM25 ``score``, ``overlap_words``,
    and the ratios ``question_overlap`` and ``answer_overlap`` (null if that part has no words).

    Every document passage is queried against an index of the questions and answers. Each entry's
    threshold is the minimum score of its ``run_words``-word n-grams, so retrieval misses nothing
    that the full-document overlap check would accept. Documents are never shuffled.

    Null or empty texts, questions and answers never match, long ones are not truncated, and all
    copies of a text or item are reported. Rows with null IDs are dropped, and repeated documents
    (see ``deduplicate_by_id``) and items are deduplicated. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    texts = select_document_texts(docs)
    items = (
        items.select(col("item_id").cast("long"), *map(readable, _ITEM_PARTS))
        .dropna()
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat(*_ITEM_PARTS)) + 8)).first()[0] or 1
    )
    num_shards = -(-total_bytes // INDEX_BYTES)
    shard_id = pmod(xxhash64(*items.columns), lit(num_shards))
    schema = ", ".join(map(" ".join, _LEAK_FIELDS.items()))
    finders = (
        _LeakFinder(items.where(shard_id == shard).toArrow(), rules)
        for shard in range(num_shards)
    )
    return union_all(texts.mapInArrow(finder.leaks, schema) for finder in finders)


def drop_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the deduplicated documents not flagged by ``find_leaks``, keeping all columns."""
    contaminated_ids = materialize(
        find_leaks(docs, items, rules).select("doc_id"), "leaks"
    )
    return deduplicate_by_id(docs).join(
        broadcast_if_few_rows(contaminated_ids), "doc_id", "anti"
    )


class _LeakFinder:
    """Index over a shard of items: entry ``i`` is a question and ``i + len(items)`` its answer."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self._rules = rules
        self._item_ids = items["item_id"].to_numpy()
        words = split_normalised_words(
            pa.concat_arrays([items[name].combine_chunks() for name in _ITEM_PARTS])
        )
        self._hashes = words.hashes
        self._bounds = words.bounds
        entries, starts = words.windows(rules.term_words)
        is_indexable = (entries < len(items)) | (
            words.counts[entries] >= rules.run_words
        )
        entries = entries[is_indexable]
        starts = starts[is_indexable]
        terms = rabin_karp(words.hashes, starts, rules.term_words)
        weights = bm25_weights(entries, terms)
        terms_per_run = rules.run_words - rules.term_words + 1
        self._thresholds = _min_window_scores(entries, terms, weights, terms_per_run)
        self._index = BlockMaxIndex(entries, terms, weights / self._thresholds[entries])

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_types = {"long": pa.int64(), "double": pa.float64()}
        schema = pa.schema(
            {name: arrow_types[dtype] for name, dtype in _LEAK_FIELDS.items()}
        )
        for docs in iter_text_blocks(batches, 2 * SMALL_BLOCK_BYTES):
            words = split_normalised_words(docs["text"])
            leak_rows = []
            for (row, item_index), score in self._retrieve(words).items():
                document = words.hashes[words.bounds[row] : words.bounds[row + 1]]
                overlap = self._verify(document, item_index)
                if overlap:
                    doc_id = docs["doc_id"][row].as_py()
                    leak_rows.append(
                        (doc_id, self._item_ids[item_index], score, *overlap)
                    )
            if leak_rows:
                yield pa.record_batch(list(zip(*leak_rows, strict=True)), schema=schema)

    def _retrieve(self, words: Words) -> dict[tuple[int, int], float]:
        """Return the best passage score for each candidate (document row, item index) pair."""
        width = self._rules.term_words
        stride = self._rules.passage_words - self._rules.run_words
        rows, starts = words.windows(width)
        matched, list_ids = self._index.lookup(rabin_karp(words.hashes, starts, width))
        rows, starts = rows[matched], starts[matched]
        # A passage's ID is its first word's offset. Its leading terms overlap the previous passage.
        passage_index, position = np.divmod(starts - words.bounds[rows], stride)
        in_overlap = (passage_index > 0) & (position + width <= self._rules.run_words)
        passage_ids = np.append(
            starts - position, (starts - position - stride)[in_overlap]
        )
        passage_ids, entries, scores = self._index.search(
            passage_ids, np.append(list_ids, list_ids[in_overlap])
        )
        rows = np.searchsorted(words.bounds, passage_ids, "right") - 1
        hits = zip(
            scores * self._thresholds[entries],
            rows.tolist(),
            entries.tolist(),
            strict=True,
        )
        return {
            (row, entry % len(self._item_ids)): score
            for score, row, entry in sorted(hits)
        }

    def _verify(self, document: np.ndarray, item_index: int) -> tuple | None:
        """Return the overlap word count and question and answer ratios, or None if not a leak."""
        entries = (item_index, item_index + len(self._item_ids))
        question, answer = (
            self._hashes[self._bounds[i] : self._bounds[i + 1]] for i in entries
        )
        rules = self._rules
        question_hits, answer_hits = (
            _count_overlap_words(document, part, rules.run_words)
            for part in (question, answer)
        )
        if (
            question_hits + answer_hits >= rules.min_words
            or (
                len(question) >= rules.term_words
                and question_hits >= rules.min_share * len(question)
            )
            or (
                len(answer) >= rules.run_words
                and answer_hits >= rules.min_share * len(answer)
            )
        ):
            return (
                question_hits + answer_hits,
                question_hits / len(question) if len(question) else None,
                answer_hits / len(answer) if len(answer) else None,
            )
        return None


def _min_window_scores(
    entries: np.ndarray, terms: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    """Return each entry's minimum score over ``width``-term windows, summing distinct terms."""
    sizes = np.bincount(entries)
    window_entries, positions = explode_indices(
        np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    )
    offsets = sizes_to_offsets(sizes)
    starts = offsets[window_entries] + positions
    last_indices = offsets[window_entries + 1] - 1
    indices_by_step = [np.minimum(starts + step, last_indices) for step in range(width)]
    scores = np.zeros(len(window_entries))
    for step, indices in enumerate(indices_by_step):
        is_new = np.ones(len(window_entries), bool)
        for prev_indices in indices_by_step[:step]:
            is_new &= terms[prev_indices] != terms[indices]
        scores += weights[indices] * is_new
    min_scores = np.full(len(sizes), np.inf)
    np.minimum.at(min_scores, window_entries, scores)
    return min_scores


def _count_overlap_words(document: np.ndarray, part: np.ndarray, run_words: int) -> int:
    """Count the words of a question or answer covered by n-grams shared with the document."""
    width = min(run_words, len(part))
    if not width:
        return 0
    part_ngrams, doc_ngrams = (
        rabin_karp(x, np.arange(len(x) - width + 1), width) for x in (part, document)
    )
    match_starts, _ = lookup_hashes(part_ngrams, np.sort(doc_ngrams))
    return len(np.unique(match_starts[:, None] + np.arange(width)))
