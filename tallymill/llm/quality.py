"""Quality filtering by weak supervision: a label model combines the votes of heuristic rules.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm"
(1979). No labelled data is needed: rule accuracy is inferred from agreement between rules. A
document can fail one rule and still pass on the other votes. All per-document processing runs in
Spark SQL.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import log, tanh

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallymill.llm.corpus import WHITESPACE_CHARS, select_document_texts
from tallymill.sources.scratch import materialize

BAD, ABSTAIN, GOOD = _VOTES = -1, 0, 1

_SYMBOLS = "[#*$%&|<>]"
_MAX_EM_ITERATIONS = 200
_TOLERANCE = 1e-9
# Pseudocounts for each rule's correct, abstaining and incorrect votes, in both document classes.
_INITIAL_VOTE_PROBABILITIES = {1: 0.6, 0: 0.3, -1: 0.1}


def default_rules() -> dict[str, Column]:
    """Return voting rules over ``quality_signals``. Each abstains between its two thresholds."""

    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(numerator, denominator)

    def vote(is_good: Column, is_bad: Column) -> Column:
        return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)

    symbol_ratio = ratio("n_symbols", "n_words")
    alpha_word_ratio = 1 - ratio("n_letterless", "n_words")
    mean_word_length = ratio("word_chars", "n_words")
    non_letter_ratio = ratio("n_non_letters", "word_chars")
    dup_ngram_ratio = ratio("n_repeat_words", "n_words")
    adjacent_dup_ratio = ratio("n_stutters", "n_words")
    dup_line_ratio = ratio("n_dup_lines", "n_lines")
    sentence_ratio = ratio("n_sentences", "n_words")
    # Vocabulary size grows sublinearly with text length (Heaps' law).
    lexical_diversity = try_divide("n_distinct", F.pow("n_words", 0.9))
    return {
        "few_symbols": vote(symbol_ratio < 0.03, symbol_ratio > 0.1),
        "words_have_letters": vote(alpha_word_ratio > 0.95, alpha_word_ratio < 0.8),
        "mostly_letters": vote(non_letter_ratio < 0.1, non_letter_ratio > 0.14),
        "usual_word_length": vote(
            mean_word_length.between(4, 7), ~mean_word_length.between(3, 10)
        ),
        "few_repeated_phrases": vote(dup_ngram_ratio < 0.15, dup_ngram_ratio > 0.4),
        "few_repeated_lines": vote(
            (dup_line_ratio < 0.1) & (col("n_lines") > 2), dup_line_ratio > 0.3
        ),
        "no_stutter": vote(adjacent_dup_ratio < 0.05, adjacent_dup_ratio > 0.2),
        "varied_words": vote(lexical_diversity > 0.9, lexical_diversity < 0.6),
        "has_sentences": vote(sentence_ratio.between(0.03, 0.3), sentence_ratio < 0.01),
    }


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's vote probabilities per class.

    Each rule thus has separate accuracies on good and bad documents. A rule detects only one of
    many kinds of low-quality text, so a negative vote tends to weigh far more than a positive one.
    """

    prior: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    def weight(self, rule_index: int, vote: int) -> float:
        """Return a vote's contribution to the log-odds that the document is good."""
        return log(self.on_good[rule_index][vote] / self.on_bad[rule_index][vote])

    def p_good(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        weights = (
            self.weight(rule_index, vote) for rule_index, vote in enumerate(votes)
        )
        return (1 + tanh((_logit(self.prior) + sum(weights)) / 2)) / 2

    def p_good_column(self, votes: Sequence[Column]) -> Column:
        """Return ``p_good`` as a Spark expression over vote columns."""
        weights = (
            lit([self.weight(rule_index, value) for value in _VOTES])[vote - BAD]
            for rule_index, vote in enumerate(votes)
        )
        return (1 + F.tanh((_logit(self.prior) + sum(weights)) / 2)) / 2


def score_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the ``quality_signals`` plus per-rule ``votes``, ``p_good`` and ``good``.

    The label model is fitted on the corpus-wide count of each vote pattern, which takes at most
    3**r rows for r rules. ``good`` is true when the posterior ``p_good`` reaches the threshold. All
    rules abstain on a text without words; it gets the prior and is never good. Nulls, duplicates
    and other edge cases are handled as in ``quality_signals``.
    """
    rules = rules or default_rules()
    signals = materialize(quality_signals(docs), "quality-signals")
    with_votes = signals.withColumn(
        "votes", struct(*(rules[name].alias(name) for name in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    p_good = model.p_good_column([col("votes")[name] for name in rules])
    is_good = (p_good >= threshold) & (col("n_words") > 0)
    return with_votes.withColumns({"p_good": p_good, "good": is_good})


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the label model from the document count of each vote pattern.

    Expectation-maximisation is initialised by labelling a document good if no rule votes ``BAD``.
    """
    posteriors = {votes: float(BAD not in votes) for votes in sorted(pattern_counts)}
    for _ in range(_MAX_EM_ITERATIONS):
        good_counts = {
            votes: pattern_counts[votes] * posterior
            for votes, posterior in posteriors.items()
        }
        bad_counts = {
            votes: pattern_counts[votes] - count for votes, count in good_counts.items()
        }
        model = LabelModel(
            (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2),
            [
                _estimate_vote_probabilities(good_counts, rule_index, GOOD)
                for rule_index in range(num_rules)
            ],
            [
                _estimate_vote_probabilities(bad_counts, rule_index, BAD)
                for rule_index in range(num_rules)
            ],
        )
        previous, posteriors = posteriors, {
            votes: model.p_good(votes) for votes in posteriors
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < _TOLERANCE
            for votes in posteriors
        ):
            break
    return model


def _estimate_vote_probabilities(
    counts: Mapping[tuple, float], rule_index: int, label: int
) -> dict[int, float]:
    vote_counts = {vote: _INITIAL_VOTE_PROBABILITIES[vote * label] for vote in _VOTES}
    for votes, count in counts.items():
        vote_counts[votes[rule_index]] += count
    return {
        vote: count / sum(vote_counts.values()) for vote, count in vote_counts.items()
    }


def _logit(probability: float) -> float:
    return log(probability / (1 - probability))


def quality_signals(docs: DataFrame) -> DataFrame:
    """Compute full-text statistics per ``doc_id``. Words are delimited by ASCII whitespace.

    - ``n_words``, ``n_distinct``: total and distinct words.
    - ``word_chars``, ``n_non_letters``: total and non-letter code points in words.
    - ``n_symbols``: occurrences of any of ``#*$%&|<>``.
    - ``n_letterless``: words without a letter.
    - ``n_sentences``: words that end a sentence.
    - ``n_stutters``: words equal to the preceding word.
    - ``n_repeat_words``: words in any trigram that occurs more than once.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.

    All counts are 0 for null or empty text, and identical texts get identical counts. Null ids are
    dropped, duplicate ids count once (see ``deduplicate_by_id``), other columns are ignored, and
    empty input gives empty output.
    """
    text = col("text")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    words = regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    # A generator stops the optimizer from inlining words and lines into every dependent expression.
    tokenized = select_document_texts(docs).select(
        "doc_id",
        "text",
        inline(array(struct(words.alias("words"), lines.alias("lines")))),
    )
    words = col("words")

    def count_matches(pattern: str) -> Column:
        return regexp_count(concat(lit(" "), text), lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_non_letters": count_matches(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]"),
        "n_symbols": count_matches(_SYMBOLS),
        "n_distinct": size(array_distinct(words)),
        "n_letterless": count_matches(
            rf"[{WHITESPACE_CHARS}][^\p{{L}}{WHITESPACE_CHARS}]++(?!\p{{L}})"
        ),
        "n_sentences": count_matches(rf"[.!?](?![^{WHITESPACE_CHARS}])"),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_repeat_words": _repeated_ngram_words(words),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    columns = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select("doc_id", *columns)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the items and keep those that have the same key as an adjacent item."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return _let(sort_array(items), keep_duplicates)


def _repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted as integers, with a hash in the high bits and the position in the low bits.
    Hash matches are then verified against the actual words.
    """
    position_mask = lit((1 << 31) - 1)

    def get_trigram(pos: Column) -> list[Column]:
        return [get(words, pos + offset) for offset in range(3)]

    def encode_trigram(pos: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(pos)), 31).bitwiseOR(pos)

    def decode_trigram(code: Column) -> Column:
        pos = code.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(pos)).alias("run"), pos.alias("place")
        )

    codes = transform(sequence(lit(0), size(words) - 3), encode_trigram)
    candidates = _filter_duplicate_items(codes, lambda code: shiftright(code, 31))
    duplicates = _filter_duplicate_items(
        transform(candidates, decode_trigram), lambda trigram: trigram["run"]
    )
    covered = flatten(
        transform(duplicates["place"], lambda pos: sequence(pos, pos + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)
