"""Tests for BPE encoding of random pre-tokens far longer than any natural word."""

import random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import generate_text
from tillmart.llm.token_counts import PairMerger


def random_string(alphabet, count):
    return "".join(random.Random(count).choices(alphabet, k=count))


@pytest.mark.parametrize("name", ["word_vocabulary", "byte_vocabulary"])
def test_splitting_long_words_matches_reference_tokenizer(request, name):
    vocabulary = request.getfixturevalue(name)
    texts = [
        random_string(ascii_lowercase, 30_000),
        random_string("acgt", 20_000),
        "short",
        random_string("!?.-=*#", 20_000),
        random_string("éñдом語日本", 5_000),
        "".join(filter(str.isalpha, generate_text(1, 3_000))),
        random_string(
            "the inter nation al ization un believ able ing s".split(), 5_000
        ),
    ]
    expected = Tokenizer.from_str(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    assert PairMerger(vocabulary).encode(pa.array(texts)).to_pylist() == [
        e.ids for e in expected
    ]


def test_long_word_needs_far_fewer_rounds_than_distinct_merges(word_vocabulary):
    class RoundCountingMerger(PairMerger):
        rounds = 0

        def _pair_ranks(self, *arrays):
            self.rounds += 1
            return super()._pair_ranks(*arrays)

    merger = RoundCountingMerger(word_vocabulary)
    ids = merger.encode(pa.array([random_string(ascii_lowercase, 100_000)])).flatten()
    assert merger.rounds < len(ids.unique()) / 3
