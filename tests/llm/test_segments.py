import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import sliding_windows, words_of
from tillmart.llm.segments import iter_segments


@given(
    st.lists(st.none() | st.text("ab é\n", max_size=80)),
    st.integers(0, 3),
    st.integers(1, 20),
)
@settings(deadline=None, max_examples=300)
def test_every_ngram_appears_in_exactly_one_segment(texts, overlap, size):
    actual = [[] for _ in texts]
    for segment in iter_segments(pa.array(texts, pa.string()), overlap, size):
        for ngrams, segment_text in zip(
            actual[segment.rows], segment.texts.to_pylist(), strict=True
        ):
            ngrams.extend(
                enumerate(
                    sliding_windows(words_of(segment_text), overlap + 1),
                    segment.first_word,
                )
            )
    assert actual == [
        list(enumerate(sliding_windows(words_of(text), overlap + 1))) for text in texts
    ]
