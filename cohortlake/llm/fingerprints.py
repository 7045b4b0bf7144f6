"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, ISMB 2019) as native Spark expressions.

Each k-mer is paired with its occurrence number, so repeated k-mers are distinct. Each fingerprint entry selects
the few smallest pairs under its own permutation and hashes their k-mers in text order. Two texts share an entry
only if those k-mers appear in the same order, so similarity decreases with edit distance even between texts
made of the same k-mers.

The permutations are rotations of a single hash ring, so one sort covers all entries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    greatest,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
    zip_with,
)

from cohortlake.functions import ColumnOrName
from cohortlake.llm.columns import index_range, let, coalesce_to_empty
from cohortlake.llm.frames import read_corpus

# Matches words of up to 24 characters, or single characters in scripts that are written without spaces.
TOKEN_PATTERN = r"[^\x00-\x20\x{0E00}-\x{0EFF}\x{2E80}-\x{10FFFF}]{1,24}|\S"
KMER_TOKENS = 3
KMERS_PER_ENTRY = 2
FINGERPRINT_ENTRIES = 64
SEPARATOR = "-"
# A hash (high bits) and a text position (low bits) are packed into one long, so sorts operate on plain longs.
POSITION_MASK = 2**30 - 1


def _tag_with_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~POSITION_MASK) + position


def _strip_position(tagged: Column) -> Column:
    return tagged.bitwiseAND(~POSITION_MASK)


def _position(tagged: Column) -> Column:
    return tagged.bitwiseAND(POSITION_MASK)


def _build_kmers(tokens: Column, k: int) -> Column:
    """Return position-tagged k-mer hashes in text order. A text with fewer than ``k`` tokens yields one k-mer."""
    starts = index_range(greatest(size(tokens) - k + 1, lit(1)))
    return transform(
        starts,
        lambda i: _tag_with_position(
            xxhash64(*(get(tokens, i + n) for n in range(k))), i
        ),
    )


def _build_hash_ring(ordered: Column) -> Column:
    """Build a sorted hash ring from sorted k-mers by hashing each k-mer with its occurrence number."""

    def build_ring(run_starts: Column) -> Column:
        def hash_occurrences(start: Column, run_index: Column) -> Column:
            end = coalesce(get(run_starts, run_index + 1), size(ordered)) - 1
            return transform(
                sequence(start, end),
                lambda i: _tag_with_position(
                    xxhash64(_strip_position(ordered[i]), i - start),
                    _position(ordered[i]),
                ),
            )

        return sort_array(flatten(transform(run_starts, hash_occurrences)))

    def is_run_start(i: Column) -> Column:
        return ~_strip_position(ordered[i]).eqNullSafe(
            _strip_position(get(ordered, i - 1))
        )

    return let(F.filter(index_range(size(ordered)), is_run_start), build_ring)


def _min_kmer_indexes(ring: Column, num_entries: int) -> Column:
    """Return the index of the smallest k-mer for each ring rotation, i.e. the first one after the rotation's origin."""
    origins = [
        (i * 2**64 // num_entries - 2**63) | POSITION_MASK for i in range(num_entries)
    ]
    merged = sort_array(
        concat(ring, expr(f"array({', '.join(f'{origin}L' for origin in origins)})"))
    )
    origin_indexes = let(
        merged,
        lambda arr: F.filter(
            index_range(size(arr)), lambda i: _position(arr[i]) == POSITION_MASK
        ),
    )
    return transform(origin_indexes, lambda i, origins_before: i - origins_before)


def order_minhash(
    text: ColumnOrName,
    kmer_tokens: int = KMER_TOKENS,
    picks: int = KMERS_PER_ENTRY,
    entries: int = FINGERPRINT_ENTRIES,
) -> Column:
    """Compute a text's fingerprint: ``entries`` hexadecimal hashes, each over ``picks`` k-mers in text order.

    Identical texts have identical fingerprints. Whitespace only separates tokens, so null, empty and blank texts
    all get the same fingerprint.
    """
    if min(kmer_tokens, picks, entries) < 1:
        raise ValueError("kmer_tokens, picks and entries must be positive")

    def build_signature(kmers: Column, ring: Column) -> Column:
        def hash_entry(start: Column) -> Column:
            positions = array(
                *(_position(ring[(start + n) % size(ring)]) for n in range(picks))
            )
            selected_kmers = transform(
                sort_array(positions),
                lambda pos: _strip_position(kmers[pos.cast("int")]),
            )
            return lpad(F.hex(shiftrightunsigned(xxhash64(selected_kmers), 32)), 8, "0")

        return array_join(
            transform(_min_kmer_indexes(ring, entries), hash_entry), SEPARATOR
        )

    def fingerprint_kmers(kmers: Column) -> Column:
        return let(
            let(sort_array(kmers), _build_hash_ring),
            lambda ring: build_signature(kmers, ring),
        )

    tokens = regexp_extract_all(coalesce_to_empty(text), lit(TOKEN_PATTERN), 0)
    return let(
        let(tokens, lambda token_array: _build_kmers(token_array, kmer_tokens)),
        fingerprint_kmers,
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching entries in two fingerprints, from 0 to 1, or null if either is null."""
    matches = zip_with(
        split(left, SEPARATOR), split(right, SEPARATOR), lambda x, y: x == y
    )
    return let(
        matches, lambda flags: size(array_remove(flags, False)) / array_size(flags)
    )


def with_fingerprints(
    documents_df: DataFrame,
    kmer_tokens: int = KMER_TOKENS,
    picks: int = KMERS_PER_ENTRY,
    entries: int = FINGERPRINT_ENTRIES,
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. Does not shuffle, filter or deduplicate."""
    return documents_df.withColumn(
        "fingerprint", order_minhash("text", kmer_tokens, picks, entries)
    )


def document_fingerprints(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute the fingerprint of every document in the corpus."""
    return with_fingerprints(read_corpus(spark, corpus)).select("doc_id", "fingerprint")
