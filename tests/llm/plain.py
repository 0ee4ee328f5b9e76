"""Brute-force reference implementations of the operators, over a dict of document id to text."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_flagged_spans(flags):
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def repeated_bytes(texts, length=100):
    """Return the removed duplicate spans and the remaining bytes for each document id."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = b"\x01" * length
            seen.add(window)
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result[doc_id] = (find_flagged_spans(duplicate_mask), remaining)
    return result


def repeated_words(texts, width=50):
    """Return the removed duplicate spans and the remaining words for each document id."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        windows = [
            " ".join(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        duplicate_mask = bytearray(len(tokens))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + width] = b"\x01" * width
        seen.update(windows)
        remaining = [
            word
            for word, is_duplicate in zip(tokens, duplicate_mask, strict=True)
            if not is_duplicate
        ]
        result[doc_id] = (find_flagged_spans(duplicate_mask), remaining)
    return result


def shingles(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        " ".join(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {""}


def near_duplicates(texts):
    """Return each document's shingle count and the smallest id in its connected component."""
    shingle_sets = {doc_id: shingles(texts[doc_id]) for doc_id in sorted(texts)}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            intersection_sizes[pair] += count
    parents = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for (left_id, right_id), count in intersection_sizes.items():
        if 100 * count >= 75 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - count
        ):
            min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
            parents[max_root] = min_root
    return {
        doc_id: (len(doc_shingles), find_root(doc_id))
        for doc_id, doc_shingles in shingle_sets.items()
    }


def best_fit_loads(lengths, capacity):
    """Pack items one at a time using best-fit decreasing and return the sorted bin loads."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def pieces(texts, tokenizer, capacity=2048):
    """Split each document's token ids into chunks, keyed by document id and chunk index."""
    result = {}
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            result[doc_id, chunk_index] = token_ids[start : start + capacity]
    return result


def shaped_secrets(text, whole_matches=False):
    """Return ``(kind, start, end)`` for each secret detected by a regex pattern."""
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        ("assign", rf"""(?ai)({keywords})["']? *[:=] *["']?([\w+/.=-]+)""", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    findings = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def quality_signals(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_distinct": len(set(tokens)),
        "n_letterless": sum(not any(map(str.isalpha, word)) for word in tokens),
        "n_sentences": sum(word[-1] in ".!?" for word in tokens),
        "n_stutters": sum(map(str.__eq__, tokens, tokens[1:])),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }
