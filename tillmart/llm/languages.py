"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams. A text is split into short
spans, each assumed to be monolingual, and its language shares are inferred from their likelihoods.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillmart.errors import ConfigurationError
from tillmart.llm import ragged
from tillmart.llm.mixtures import quantize_log_likelihoods, select_mixtures
from tillmart.llm.segments import split_at_char_boundaries, iter_row_groups
from tillmart.llm.tasks import (
    SLICE_BYTES,
    Batches,
    sanitize_utf8,
    map_batches,
    apply_arrow_udf,
)
from tillmart.llm.words import sliding_uint64
from tillmart.sources.scratch import stash

UNDETERMINED = "und"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PADDING_BYTES = 8
# A slice's log-likelihood matrix has a row per language, so slices shrink beyond this many.
_LANGUAGES_PER_FULL_SLICE = 32
_LANGUAGES_PER_TASK, _LANGUAGES_PER_FETCH = 48, 16
_GAIN_DTYPE = np.dtype(np.float16)
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_PREDICTION_TYPE = """struct<
    lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>
>"""


@dataclass(frozen=True)
class LanguageIdConfig:
    """Settings for training and applying a language identification model.

    Byte n-grams of each length in ``orders`` are always hashed into ``2 ** slot_bits`` slots.
    Training fails if the model, which is broadcast, would exceed ``model_bytes``. The language may
    change every ``span_bytes``, and each extra language must add ``penalty`` nats of likelihood.
    """

    orders: tuple[int, ...] = (1, 3, 5)
    slot_bits: int = 17
    model_bytes: int = 256 * 1024**2
    smoothing: float = 0.01
    span_bytes: int = 32
    penalty: float = 10.0

    def __post_init__(self) -> None:
        if not self.orders or not all(
            1 <= order <= _PADDING_BYTES for order in self.orders
        ):
            raise ConfigurationError(f"N-grams must have 1 to {_PADDING_BYTES} bytes")

    @property
    def n_cells(self) -> int:
        """The number of *cells*: the hash slots of all n-gram orders, concatenated."""
        return len(self.orders) << self.slot_bits


@dataclass(frozen=True)
class LanguageModel:
    """Sparse n-gram weights for ``languages``, in alphabetical order.

    ``seen`` holds a packed bitmap of the cells observed in each language. ``gains`` holds, for each
    observed cell, its log-likelihood ratio against a language in which it was never observed.
    """

    languages: list[str]
    seen: list[np.ndarray]
    gains: list[np.ndarray]
    rules: LanguageIdConfig

    @property
    def nbytes(self) -> int:
        """The size of the model in bytes."""
        return sum(array.nbytes for array in (*self.seen, *self.gains))

    def tables(self) -> Iterator[np.ndarray]:
        """Yield a dense array of per-cell gains for each language."""
        for bitmap, gains in zip(self.seen, self.gains, strict=True):
            table = np.zeros(self.rules.n_cells, np.float32)
            table[_set_bit_indices(bitmap)] = gains
            yield table


def train_language_model(
    labelled_df: DataFrame, rules: LanguageIdConfig = LanguageIdConfig()
) -> LanguageModel:
    """Train a model on the full ``text`` of each row that has a ``lang``; no other column is read.

    Each task pre-aggregates its n-gram counts, so a dominant language does not cause skew. Rows are
    not deduplicated, and empty input gives a model without languages.
    """
    examples_df = labelled_df.select(
        col("lang").cast("string"), sanitize_utf8("text")
    ).dropna()
    bitmap_bytes = -(-rules.n_cells // 8)
    language_rows = (
        examples_df.select("lang")
        .distinct()
        .take(rules.model_bytes // bitmap_bytes + 1)
    )
    languages = sorted(row.lang for row in language_rows)
    _check_model_size(len(languages) * bitmap_bytes, rules)

    count_ngrams = partial(_count_ngrams, languages, rules)
    partial_counts_df = map_batches(
        examples_df, count_ngrams, "language int, cell int, count long"
    )
    counts_df = stash(
        partial_counts_df.groupBy("language", "cell").agg(F.sum("count").alias("count"))
    )
    _check_model_size(
        len(languages) * bitmap_bytes + counts_df.count() * _GAIN_DTYPE.itemsize, rules
    )

    bitmaps = []
    gains = []
    mean_frequencies = np.zeros(rules.n_cells)
    for frequencies in _iter_ngram_frequencies(counts_df, len(languages), rules):
        bitmaps.append(np.packbits(frequencies > 0))
        gains.append(frequencies[frequencies > 0].astype(np.float32))
        mean_frequencies += frequencies / len(languages)
    # Smooth each language towards the mean of all, and that towards the uniform distribution, so
    # an n-gram unseen in every language favours none, regardless of their training data sizes.
    background = rules.smoothing * (mean_frequencies + 2.0**-rules.slot_bits) / 2
    for language, bitmap in enumerate(bitmaps):
        discounted = (1 - rules.smoothing) * gains[language]
        gains[language] = np.log1p(
            discounted / background[_set_bit_indices(bitmap)]
        ).astype(_GAIN_DTYPE)
    return LanguageModel(languages, bitmaps, gains, rules)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score and ``mixture`` for each row, predicted from its text alone.

    The mixture lists the selected languages by descending share, with ties broken alphabetically;
    lang_pred and score are its first language and share. A text that is null or has no letter, and
    any text under a model without languages, gets "und", 0 and an empty mixture. A long text is
    read in full, in chunks, keeping one byte per span and language. Empty input gives no rows.
    Invalid UTF-8 bytes do not count as letters.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    prediction = apply_arrow_udf(
        partial(_predict_languages, broadcast_model),
        _PREDICTION_TYPE,
        sanitize_utf8("text"),
    )
    return docs_df.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _check_model_size(n_bytes: int, rules: LanguageIdConfig) -> None:
    if n_bytes > rules.model_bytes:
        raise ConfigurationError(
            f"These languages need model_bytes of {n_bytes} or more"
        )


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap).view(bool))


def _iter_ngram_frequencies(
    counts_df: DataFrame, n_languages: int, rules: LanguageIdConfig
) -> Iterator[np.ndarray]:
    """Yield each language's cell frequencies, normalized within each n-gram order."""
    for language_batch in batched(range(n_languages), _LANGUAGES_PER_FETCH):
        batch_counts = counts_df.filter(
            col("language").between(language_batch[0], language_batch[-1])
        ).toArrow()
        for language in language_batch:
            language_counts = batch_counts.filter(pc.field("language") == language)
            table = np.zeros((len(rules.orders), 2**rules.slot_bits))
            table.ravel()[language_counts["cell"].to_numpy()] = language_counts[
                "count"
            ].to_numpy()
            yield (table / np.maximum(table.sum(axis=1, keepdims=True), 1)).ravel()


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding 8-byte windows of the lower-cased texts, and the window count per text.

    Non-letter ASCII is replaced with spaces, and each text is padded with spaces.
    """
    padded = pc.binary_join_element_wise(
        " ", texts.cast(pa.string()), " " * _PADDING_BYTES, ""
    )
    data, offsets = _normalize_texts(padded)
    is_start = _ngram_start_mask(data)
    return sliding_uint64(data)[is_start], np.diff(offsets) - ragged.counts(
        ~is_start, offsets
    )


def _iter_byte_windows(
    text: pa.Array, chunk_bytes: int, alignment: int = 1
) -> Iterator[np.ndarray]:
    """Yield the ``_byte_windows`` of one long text in chunks.

    The length of every chunk but the last is a multiple of ``alignment``.
    """
    pending_bytes = np.full(1, 0x20, np.uint8)
    pending_windows = np.empty(0, np.uint64)
    for chunk in (
        *split_at_char_boundaries(text, chunk_bytes),
        pa.array([" " * 2 * _PADDING_BYTES]),
    ):
        data = np.append(pending_bytes, _normalize_texts(chunk)[0])
        # Defer the last positions, whose windows need bytes from the next chunk.
        n_ready = max(len(data) - _PADDING_BYTES, 0)
        windows = np.append(
            pending_windows,
            sliding_uint64(data)[:n_ready][_ngram_start_mask(data)[:n_ready]],
        )
        n_aligned = len(windows) - len(windows) % alignment
        pending_bytes = data[n_ready:]
        pending_windows = windows[n_aligned:]
        yield windows[:n_aligned]
    yield pending_windows


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.from_bytes(pc.utf8_lower(texts))
    return (
        np.frombuffer(data.tobytes().translate(_NON_LETTERS_TO_SPACE), np.uint8),
        offsets,
    )


def _ngram_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark n-gram starts, keeping only the last of consecutive spaces, which also skips padding."""
    is_start = data != 0x20
    is_start[:-1] |= is_start[1:]
    return is_start


def _hash_ngrams(windows: np.ndarray, rules: LanguageIdConfig) -> Iterator[np.ndarray]:
    for order_index, order in enumerate(rules.orders):
        hashes = (windows & np.uint64(256**order - 1)) * _HASH_MULTIPLIER
        hashes >>= np.uint64(64 - rules.slot_bits)
        hashes += np.uint64(order_index << rules.slot_bits)
        yield hashes.view(np.int64)


def _count_ngrams(
    languages: list[str], rules: LanguageIdConfig, batches: Batches
) -> Batches:
    buffers: dict[int, np.ndarray] = {}
    window_counts = np.zeros(len(languages), np.int64)

    def flush(language: int) -> pa.RecordBatch:
        counts, window_counts[language] = buffers.pop(language), 0
        cells = np.flatnonzero(counts).astype(np.int32)
        labels = np.full_like(cells, language)
        return pa.record_batch(
            {"language": labels, "cell": cells, "count": counts[cells]}
        )

    for language, windows in _iter_labelled_windows(languages, batches):
        if language not in buffers:
            if len(buffers) == _LANGUAGES_PER_TASK:
                yield flush(min(buffers, key=window_counts.item))
            buffers[language] = np.zeros(rules.n_cells, np.int64)
        window_counts[language] += len(windows)
        for cells in _hash_ngrams(windows, rules):
            np.add.at(buffers[language], cells, 1)
    yield from map(flush, list(buffers))


def _iter_labelled_windows(
    languages: list[str], batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in (batch.sort_by("lang") for batch in batches):
        labels = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        for start, end in pairwise(ragged.run_offsets(labels).tolist()):
            language = int(labels[start])
            texts = batch["text"][start:end]
            for rows, is_long in iter_row_groups(texts):
                if is_long:
                    for windows in _iter_byte_windows(texts[rows], SLICE_BYTES):
                        yield language, windows
                else:
                    yield language, _byte_windows(texts[rows])[0]


def _predict_languages(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model = shared.value
    chunk_bytes = SLICE_BYTES // (1 + len(model.languages) // _LANGUAGES_PER_FULL_SLICE)
    groups = (texts[rows] for rows, _ in iter_row_groups(texts, chunk_bytes))
    return pa.concat_arrays(
        [_predict_batch(model, group, chunk_bytes) for group in groups]
    )


def _predict_batch(model: LanguageModel, texts: pa.Array, chunk_bytes: int) -> pa.Array:
    has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    shares = np.zeros((len(texts), 1 + len(model.languages)))
    if model.languages and has_letters.true_count:
        valid_texts = texts.filter(has_letters) if has_letters.false_count else texts
        mixtures = select_mixtures(
            *compute_span_costs(model, valid_texts, chunk_bytes), model.rules.penalty
        )
        shares[has_letters.to_numpy(zero_copy_only=False), 1:] = np.minimum(
            mixtures.T, 1
        )

    names = pa.array([UNDETERMINED, *model.languages])
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    selected = shares > 0
    components = ragged.to_struct(
        lang=names.take(order[selected]), share=shares[selected]
    )
    return ragged.to_struct(
        lang_pred=names.take(order[:, 0]),
        score=pa.array(shares[:, 0]),
        mixture=ragged.to_lists(
            components, ragged.lengths_to_offsets(selected.sum(axis=1))
        ),
    )


def compute_span_costs(
    model: LanguageModel, texts: pa.Array, chunk_bytes: int = SLICE_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quantized cost of every span in every language, and the span count per text.

    A single text is read ``chunk_bytes`` at a time, which does not affect the costs.
    """
    if len(texts) > 1:
        return _score_spans(model, *_byte_windows(texts))
    cost_buffer = bytearray()
    for windows in _iter_byte_windows(texts, chunk_bytes, model.rules.span_bytes):
        if len(windows):
            cost_buffer += _score_spans(model, windows, np.array([len(windows)]))[
                0
            ].T.tobytes()
    costs = np.frombuffer(cost_buffer, np.uint8).reshape(-1, len(model.languages)).T
    return costs, np.array([costs.shape[1]])


def _score_spans(
    model: LanguageModel, windows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rules = model.rules
    text_indices, _, span_lengths = ragged.cut(lengths, rules.span_bytes)
    starts = ragged.lengths_to_offsets(span_lengths)[:-1]
    cells_by_order = list(_hash_ngrams(windows, rules))
    log_likelihoods = [
        np.add.reduceat(sum(map(table.take, cells_by_order)), starts)
        for table in model.tables()
    ]
    # Normalize by the number of times that overlapping n-grams count each byte.
    costs = quantize_log_likelihoods(np.array(log_likelihoods) / sum(rules.orders))
    return costs, np.bincount(text_indices, minlength=len(lengths))
