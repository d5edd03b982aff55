import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hammerlot.llm.arrays import factorize_hashes, slice_batches, hash_words
from hammerlot.llm.steps import count_slots
from tests.llm.support import reference_tokenize

TEXTS = st.lists(st.none() | st.text("aAÉé \t\n\x1f\xa0\0", max_size=40), min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in reference_tokenize(text)]
    assert np.diff(offsets).tolist() == [
        len(reference_tokenize(text)) for text in texts
    ]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)))
def test_factorize_distinguishes_hashes_differing_only_in_low_bits(values):
    uniques, codes = factorize_hashes(np.array(values, np.uint64))
    assert uniques.tolist() == sorted(set(values))
    assert uniques[codes].tolist() == values


@settings(deadline=None, database=None)
@given(TEXTS)
def test_slice_batches_yields_each_row_once(texts):
    batches = slice_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], n_bytes=16
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_count_slots_sums_counts_across_partitions(spark):
    def compute_slots(batches):
        return (batch["id"].to_numpy() ** 2 % 9001 for batch in batches)

    counts = count_slots(spark.range(30_000, numPartitions=5), 9001, compute_slots)
    assert np.array_equal(
        counts, np.bincount(np.arange(30_000) ** 2 % 9001, minlength=9001)
    )
