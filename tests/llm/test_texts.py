import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm.arrays import slice_by_size
from shelfpulse.llm.texts import hash_ngrams, split_batches, split_words
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text("ab é\n\x00\xa0", max_size=40), min_size=1, max_size=8
)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_hashes_match_iff_ngrams_match(texts, n):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    hashes, counts = hash_ngrams(words.hashes(), words.counts, n, keep_short=True)
    expected = [
        [tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))]
        for w in map(words_of, texts)
    ]
    ngrams = [ngram for doc_ngrams in expected for ngram in doc_ngrams]
    assert counts.tolist() == [len(doc_ngrams) for doc_ngrams in expected]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * offset + "b" + "a" * (99 - offset) for offset in range(100)]
    assert len(set(split_words(pa.array([" ".join(words)])).hashes())) == 100


def test_splits_batches_at_row_boundaries_without_data_loss():
    batch = pa.record_batch({"text": ["a" * 3000, None, "b" * 10, "c" * 900, "d"]})
    chunks = list(split_batches([batch], 1000))
    assert len(chunks) > 1 and pa.Table.from_batches(chunks) == pa.table(batch)
    assert list(slice_by_size(np.array([], int), 10)) == []
