"""Naive reference implementations used to verify the corpus operators."""

import math
import re
from collections import Counter

import numpy as np
import xxhash

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams := windows(tokens, 8))
    n_repeats = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeats > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def strip_repeated_passages(docs, window_size):
    """Yield (doc_id, n_words, n_removed, remaining text) for each (doc_id, text) pair."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in windows(words(text), window_size) if doc_id is not None else ():
            min_doc_ids[hash(ngram)] = min(doc_id, min_doc_ids.get(hash(ngram), doc_id))
    for doc_id, text in docs:
        tokens = words(text)
        ngrams = windows(tokens, window_size) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if min_doc_ids[hash(ngram)] < doc_id
        ]
        removed = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(tokens), len(removed), " ".join(
            w for i, w in enumerate(tokens) if i not in removed
        )


def find_pattern_secrets(text):
    """Return (kind, start, end) for each secret pattern match, by start and then pattern order."""
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(SECRET_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[2 if kind == "assign" else 0])
        >= {"assign": 6, "access": 20, "hex": 24}[kind]
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def peak_entropy(token, window_size):
    distributions = (
        [n / window_size for n in Counter(ngram).values()]
        for ngram in windows(token, window_size)
    )
    return max(
        (-sum(p * math.log2(p) for p in probs) for probs in distributions), default=None
    )


def simhash(text):
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = windows(tokens, min(4, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Return the set of connected components, each a frozenset of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def hamming_components(fingerprints, radius):
    values = np.array(sorted(set(fingerprints)), np.uint64)
    edges = (
        (a, b)
        for a in values.tolist()
        for b in values[np.bitwise_count(values ^ a) <= radius]
    )
    return components(values.tolist(), ((a, int(b)) for a, b in edges))


def local_alignment_score(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[j] - 1))
        best_score = max(best_score, *row)
    return best_score
