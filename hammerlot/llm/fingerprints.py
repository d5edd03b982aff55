"""Order MinHash fingerprints as native column expressions, with no shuffle or Python UDFs.

A text is a sequence of word k-mers. Each k-mer is hashed with its occurrence number, so repeats are
distinguished. The k-mers with the smallest hashes are sorted by position and hashed together into
one signature entry. An entry matches between two texts only if they contain the same k-mers in the
same order, so the fraction of matching entries decreases with edit distance even when their bags
of words are identical (Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for
the edit distance", 2019).

One hash function yields `BINS` entries, each from its own range of hash values, so a text is sorted
once per function instead of once per entry.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

BINS = 16
TUPLE_SIZE = 2

# A k-mer is packed into one long: its hash in the high bits and its position in the low bits. The
# position field is wide enough for any Spark string, and the hash's top four bits select the bin.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_BIN_SHIFT = 60
_EMPTY_BIN = 0
_HEX_DIGITS = 8

# Cap the word length so that text in writing systems without spaces is split into chunks.
_WORD_PATTERN = r"\S{1,24}"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` references it repeatedly in nested functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def _pack_kmer(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(lit(~_POSITION_MASK).cast("long")).bitwiseOR(position)


def _unpack_hash(kmer: Column) -> Column:
    return shiftright(kmer, _POSITION_BITS)


def _unpack_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(lit(_POSITION_MASK).cast("long"))


def _build_kmers(words: Column, k: int) -> Column:
    """Build the k-mer ending at each word. Leading k-mers are partial, to support short texts."""

    def build_kmer(word: Column, position: Column) -> Column:
        preceding_words = (get(words, position - offset) for offset in range(1, k))
        return _pack_kmer(xxhash64(word, *preceding_words), position)

    return transform(words, build_kmer)


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash each repeated k-mer with its occurrence number. ``kmers`` must be sorted."""

    def is_repeat(index: Column) -> Column:
        return _unpack_hash(get(kmers, index)).eqNullSafe(
            _unpack_hash(get(kmers, index - 1))
        )

    def rehash_run(first: Column, last: Column) -> Column:
        return transform(
            sequence(first, last),
            lambda index, occurrence: _pack_kmer(
                xxhash64(_unpack_hash(kmers[index]), occurrence),
                _unpack_position(kmers[index]),
            ),
        )

    def rehash_repeats(repeat_indices: Column) -> Column:
        run_starts = F.filter(repeat_indices, lambda index: ~is_repeat(index - 1))
        run_ends = F.filter(repeat_indices, lambda index: ~is_repeat(index + 1))
        return flatten(zip_with(run_starts, run_ends, rehash_run))

    indices = transform(kmers, lambda _, index: index)
    return concat(
        F.filter(kmers, lambda _, index: ~is_repeat(index)),
        _let(F.filter(indices, lambda index: is_repeat(index)), rehash_repeats),
    )


def _signature_entries(kmers: Column, seed: Column, tuple_size: int) -> Column:
    """Rehash ``kmers`` with ``seed``, then hash each bin's smallest k-mers in text order."""

    def get_bin(kmer: Column) -> Column:
        return shiftright(kmer, _BIN_SHIFT)

    def select_smallest_per_bin(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda kmer, i: ~get_bin(kmer).eqNullSafe(
                get_bin(get(ranked, i - tuple_size))
            ),
        )

    def sort_by_position(selected: Column) -> Column:
        keyed = transform(
            selected,
            lambda kmer: struct(_unpack_position(kmer).alias("at"), kmer.alias("kmer")),
        )
        return sort_array(keyed)["kmer"]

    def hash_bin(bin_kmers: Column) -> Column:
        hashed = F.hash(
            transform(bin_kmers, lambda kmer: _unpack_hash(kmer))
        ).bitwiseOR(lit(1))
        return when(size(bin_kmers) > 0, hashed).otherwise(_EMPTY_BIN)

    def hash_bins(selected: Column) -> Column:
        return transform(
            sequence(lit(-BINS // 2), lit(BINS // 2 - 1)),
            lambda bin_id: _let(
                F.filter(selected, lambda kmer: get_bin(kmer) == bin_id), hash_bin
            ),
        )

    rehashed = transform(
        kmers,
        lambda kmer: _pack_kmer(
            xxhash64(seed, _unpack_hash(kmer)), _unpack_position(kmer)
        ),
    )
    return _let(
        sort_by_position(_let(sort_array(rehashed), select_smallest_per_bin)), hash_bins
    )


def order_minhash(
    text: Column, k: int = 2, tuple_size: int = TUPLE_SIZE, n_functions: int = 4
) -> Column:
    """Compute the signature of the full ``text`` as an array of ``n_functions * BINS`` integers.

    ``k`` is the number of words per k-mer and ``tuple_size`` the number of k-mers per entry;
    increasing either makes the signature more sensitive to edits. Hashing is case-sensitive but
    ignores the type and amount of whitespace. An entry is 0 if a short text leaves its bin empty,
    and all entries are 0 for null or blank text.
    """
    if min(k, tuple_size, n_functions) < 1:
        raise ValueError("k, tuple_size and n_functions must be positive.")
    words = regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)
    kmers = sort_array(_let(words, lambda tokens: _build_kmers(tokens, k)))
    return _let(
        _let(kmers, _rehash_repeated_kmers),
        lambda unique_kmers: flatten(
            transform(
                sequence(lit(1), lit(n_functions)),
                lambda seed: _signature_entries(unique_kmers, seed, tuple_size),
            )
        ),
    )


def estimate_similarity(
    signature: Column, other: Column, tuple_size: int = TUPLE_SIZE
) -> Column:
    """Estimate the fraction of k-mers, from 0 to 1, that two texts share in the same order.

    An entry matches only if all its k-mers do, so this is the ``tuple_size``-th root of the match
    rate over entries that are non-empty in either signature. Two blank texts have similarity 1.
    """
    matches = zip_with(
        signature,
        other,
        lambda a, b: when((a != _EMPTY_BIN) | (b != _EMPTY_BIN), a == b),
    )
    match_rate = _let(
        array_compact(matches),
        lambda compared: coalesce(
            try_divide(size(array_remove(compared, False)), size(compared)), lit(1.0)
        ),
    )
    return F.pow(match_rate, 1 / tuple_size)


def to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string, with eight digits per entry."""
    digits = transform(
        signature, lambda entry: lpad(F.hex(entry), 16, "0").substr(9, _HEX_DIGITS)
    )
    return lower(array_join(digits, ""))


def add_fingerprints(docs: DataFrame, **minhash_params: int) -> DataFrame:
    """Add or replace a ``signature`` column with the `order_minhash` of ``text``.

    All rows are kept and hashed independently, so duplicate rows and texts get the same signature.
    """
    return docs.withColumn("signature", order_minhash(col("text"), **minhash_params))
