import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import words_of
from tillmart.llm import ragged, worker_memory
from tillmart.llm.tasks import iter_slices, rebatch_by_key
from tillmart.llm.words import TokenizedTexts

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "\x00", " ", "\n", "\x0c", "\x1c", "\xa0", "c" * 15]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join))


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_splits_each_text_and_assigns_unique_word_ids(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    assert tokenized.spaced()[0].tobytes().decode() == "".join(
        f"{word} " for word in expected
    )
    for word_ids in (tokenized.hashes().tolist(), tokenized.symbols().tolist()):
        assert (
            len(set(word_ids))
            == len(set(expected))
            == len(set(zip(word_ids, expected)))
        )


@given(TEXTS, st.integers(1, 40))
@settings(deadline=None)
def test_slices_cover_all_texts_and_exceed_target_size_by_at_most_one_text(
    texts, target_bytes
):
    chunks = [
        texts[text_slice]
        for text_slice in iter_slices(pa.array(texts, pa.string()), target_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len("".join(filter(None, chunk[:-1])).encode()) < target_bytes
        for chunk in chunks
    )


@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 5), st.integers(1, 5))
@settings(deadline=None)
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, input_size, target_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(input_size)
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_size)
    ]
    assert sum(groups, []) == keys
    assert sum(len(set(group)) for group in groups) == len(set(keys))


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
@settings(deadline=None)
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = ragged.merge_intervals(starts, starts + lengths)
    assert ragged.concat_ranges(
        merged_starts, merged_ends - merged_starts
    ).tolist() == sorted({*ragged.concat_ranges(starts, lengths)})
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_worker_cache_evicts_idle_objects():
    cached = worker_memory.kept(list, "abc")
    worker_memory.release_idle_memory()
    assert worker_memory.kept(list, "abc") is cached
    for _ in range(worker_memory.MAX_IDLE_TASKS + 1):
        worker_memory.release_idle_memory()
    assert worker_memory.kept(list, "abc") is not cached
