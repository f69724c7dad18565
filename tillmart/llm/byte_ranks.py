"""Convert a byte-level BPE vocabulary for ``tiktoken``, which encodes unseen words much faster.

``tokenizers`` merges only the pairs in its merge list, while ``tiktoken`` merges any pair whose
concatenated bytes form a token. The two are equivalent if every token's text encodes to that single
token: until a merge crosses a span's boundary, the span is merged exactly as it would be on its own.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillmart.llm import ragged

# The pre-tokenization regex used by byte-level BPE.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}), 0x100))
_MIN_THREE_BYTE_LEAD = 0xE0


def build_rank_encoding(tokenizer: Tokenizer, model: dict) -> Encoding | None:
    """Build an encoding with the same ids as ``tokenizer``, or None if ``model`` can't ensure that."""
    if model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        return None
    vocab = model["vocab"]
    alphabet = list(map(chr, [*_PRINTABLE_BYTES, *_UNICODE_TO_BYTE]))
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    is_compatible = (
        all(char in vocab for char in alphabet)
        and all(
            vocab[earlier] < vocab[later] for earlier, later in pairwise(merged_tokens)
        )
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )
    if not is_compatible:
        return None
    ranks = {_token_to_bytes(token): vocab[token] for token in alphabet + merged_tokens}
    return Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def compatible_text_mask(texts: pa.Array, added_tokens: list[str]) -> np.ndarray:
    """Return a mask of the texts that both libraries are known to pre-tokenize identically.

    These contain no added tokens and no code points at or above U+0800, where the libraries'
    Unicode versions may disagree on which characters are letters.
    """
    data, offsets = ragged.from_bytes(texts)
    is_compatible = ragged.counts(data >= _MIN_THREE_BYTE_LEAD, offsets) == 0
    for token in added_tokens:
        is_compatible &= ~pc.match_substring(texts, token).to_numpy(
            zero_copy_only=False
        )
    return is_compatible


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")
