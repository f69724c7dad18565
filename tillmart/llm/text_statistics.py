"""Per-document text statistics for quality filtering."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillmart.llm import ragged
from tillmart.llm.segments import parts, iter_row_groups
from tillmart.llm.tasks import apply_arrow_udf
from tillmart.llm.words import TokenizedTexts, ngram_hashes, mix64

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_marked_words",
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3

type _Counts = dict[str, np.ndarray]


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of the following counts, all 0 for null or empty text:

    - ``n_words``: words; ``word_chars``: code points in those words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``n_capital_words``: words containing A-Z; ``n_marked_words``: words with non-letter ASCII.

    Long texts are processed in parts; only their lines and one hash per word are held in memory.
    """
    return apply_arrow_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS), text
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    totals = {name: np.zeros(len(texts), np.int64) for name in STATISTICS}
    for rows, is_long in iter_row_groups(texts):
        counts = (
            _long_text_statistics(texts[rows])
            if is_long
            else _short_text_statistics(texts[rows])
        )
        for name, values in (counts | _line_counts(texts[rows])).items():
            totals[name][rows] = values
    return ragged.to_struct(**totals)


def _short_text_statistics(texts: pa.Array) -> _Counts:
    words = TokenizedTexts.of(texts)
    window_starts, text_indices = words.window_starts(_REPEAT_WINDOW)
    keys = ngram_hashes(words.hashes(), _REPEAT_WINDOW)[window_starts] + mix64(
        text_indices.astype(np.uint64)
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeat = np.zeros(len(words.starts), bool)
    is_repeat[window_starts[order[np.concatenate([duplicates, duplicates + 1])]]] = True
    return _word_counts(words) | {
        "n_repeat_words": ragged.counts(_window_coverage_mask(is_repeat), words.offsets)
    }


def _long_text_statistics(text: pa.Array) -> _Counts:
    def hash_windows(part: pa.Array) -> np.ndarray:
        return ngram_hashes(TokenizedTexts.of(part).hashes(), _REPEAT_WINDOW)

    counts_by_part = [_word_counts(TokenizedTexts.of(part)) for part, _ in parts(text)]
    counts = {
        name: sum(part_counts[name] for part_counts in counts_by_part)
        for name in counts_by_part[0]
    }
    overlapping_parts = list(parts(text, overlap=_REPEAT_WINDOW - 1))
    all_hashes = np.empty(max(counts["n_words"][0] - _REPEAT_WINDOW + 1, 0), np.uint64)
    for part, first_word in overlapping_parts:
        part_hashes = hash_windows(part)
        all_hashes[first_word : first_word + len(part_hashes)] = part_hashes
    all_hashes.sort()
    is_repeat = np.empty(len(all_hashes), bool)
    for part, first_word in overlapping_parts:
        part_hashes, inverse = np.unique(hash_windows(part), return_inverse=True)
        is_duplicate = (
            np.searchsorted(all_hashes, part_hashes, "right")
            - np.searchsorted(all_hashes, part_hashes)
            > 1
        )
        is_repeat[first_word : first_word + len(inverse)] = is_duplicate[inverse]
    return counts | {
        "n_repeat_words": _window_coverage_mask(is_repeat).sum(keepdims=True)
    }


def _window_coverage_mask(is_window_start: np.ndarray) -> np.ndarray:
    covered = np.zeros(len(is_window_start) + _REPEAT_WINDOW, bool)
    for offset in range(_REPEAT_WINDOW):
        covered[offset : offset + len(is_window_start)] |= is_window_start
    return covered


def _word_counts(words: TokenizedTexts) -> _Counts:
    data = words.data
    byte_offsets = words.byte_offsets

    def count_words_containing(byte_mask: np.ndarray) -> np.ndarray:
        has_match = np.zeros(len(words.starts), bool)
        has_match[np.searchsorted(words.ends, np.flatnonzero(byte_mask), "right")] = (
            True
        )
        return ragged.counts(has_match, words.offsets)

    word_bytes = ragged.sum_lists(words.ends - words.starts, words.offsets)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_symbol = np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - ragged.counts(data & 0xC0 == 0x80, byte_offsets),
        "n_symbols": ragged.counts(is_symbol, byte_offsets),
        "n_capital_words": count_words_containing(data - np.uint8(ord("A")) < 26),
        "n_marked_words": count_words_containing(
            (data > 0x20) & (data < 0x7F) & ~is_letter
        ),
    }


def _line_counts(texts: pa.Array) -> _Counts:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    text_indices = ragged.parent_indices(line_lists.value_lengths().to_numpy())
    is_nonblank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    distinct_keys = np.unique(
        (text_indices << 32 | lines.dictionary_encode().indices.to_numpy())[is_nonblank]
    )
    n_lines = np.bincount(text_indices[is_nonblank], minlength=len(texts))
    n_distinct = np.bincount(distinct_keys >> 32, minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
