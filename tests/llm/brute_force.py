"""Brute-force reference implementations used to verify the production operators."""

import re
from collections import Counter

import numpy as np
import xxhash


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def words_outside_repeats(texts, size):
    """Yield each text's words that are not covered by an n-gram repeated anywhere in ``texts``."""
    counts = Counter(
        window for text in texts for window in sliding_windows(words_of(text), size)
    )
    for words in map(words_of, texts):
        starts = [
            i
            for i, window in enumerate(sliding_windows(words, size))
            if counts[window] > 1
        ]
        covered = {start + offset for start in starts for offset in range(size)}
        yield [word for i, word in enumerate(words) if i not in covered]


def statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(words) - len(next(words_outside_repeats([text], 3))),
    }


def fingerprint(text, size=3):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = sliding_windows(words, min(size, len(words))) if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    majority = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(majority))


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def close_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return {
        (i, int(j))
        for i, value in enumerate(values)
        for j in np.flatnonzero(np.bitwise_count(values ^ value) <= max_distance)
        if i < j
    }


def edit_distance(pattern, text, anywhere=False):
    """Return the Levenshtein distance to ``text``, or to its closest span if ``anywhere``."""
    row = [0 if anywhere else end for end in range(len(text) + 1)]
    for word in pattern:
        prev_row, row = row, [row[0] + 1]
        for end, text_word in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[end + 1] + 1,
                    prev_row[end] + (word != text_word),
                )
            )
    return min(row) if anywhere else row[-1]


def find_best_match(pattern, text, max_edits):
    """Return the edit distance and earliest end position of the closest span in ``text``.

    Uses the full dynamic programming matrix. Returns None if the distance exceeds ``max_edits``.
    """
    ends = np.arange(len(text) + 1)
    row = np.zeros_like(ends)
    for word in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != word)))
        row = np.minimum.accumulate(row - ends) + ends
        if row.min() > max_edits:
            return None
    return int(row.min()), int(row.argmin())


def feistel_permute(index, size, key):
    """Apply an eight-round Feistel network, cycle walking until the result is below ``size``."""
    n_bits = (size - 1).bit_length()
    half_masks = [2 ** (n_bits // 2) - 1, 2**n_bits - 2 ** (n_bits // 2)]
    while True:
        for round_idx in range(8):
            round_hash = 42
            for value, n_bytes in (
                (key, 8),
                (round_idx, 4),
                (index & half_masks[round_idx % 2], 8),
            ):
                round_hash = xxhash.xxh64_intdigest(
                    value.to_bytes(n_bytes, "little"), round_hash
                )
            index ^= round_hash & half_masks[1 - round_idx % 2]
        if index < size:
            return index
