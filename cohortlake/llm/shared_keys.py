"""Find keys shared by multiple holders, scaling to roughly one key per word in the corpus."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlake.llm.batches import (
    hash_to_bucket,
    group_by_bucket,
    find_sorted,
    mix64,
    lengths_to_offsets,
    pack_integers,
    positions_in_runs,
    run_start_mask,
    unpack_integers,
)
from cohortlake.llm.frames import compute_shard_count
from cohortlake.llm.messages import MESSAGE_SCHEMA, build_message_batch, map_shards

KEYS_PER_SHARD = 2_000_000
HOT_KEY_MARKER = 2**31 - 1
# Sentinel tag for an entry that only notifies a shard of a hot key. Real tags are offset by 1 when serialised.
HOT_KEY_NOTICE = 0
LOW_32_BITS_MASK = 0xFFFFFFFF


class Postings(NamedTuple):
    """Flattened posting lists: holder ``n`` has one note and ``counts[n]`` of the keys, and each key has one tag."""

    holders: np.ndarray
    notes: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    tags: np.ndarray


def _build_posting_messages(postings: Postings, num_shards: int) -> pa.RecordBatch:
    """Route each posting to its key's home shard, salting keys that are hot within this block to avoid skew."""
    holder_order = np.argsort(postings.holders.view(np.uint64), kind="stable")
    holder_idx = np.repeat(holder_order, postings.counts[holder_order])
    posting_idx = lengths_to_offsets(postings.counts)[holder_idx] + positions_in_runs(
        postings.counts[holder_order]
    )
    keys = postings.keys[posting_idx]
    tags = postings.tags[posting_idx] + 1
    home_shards = hash_to_bucket(keys, num_shards)

    hot_threshold = len(keys) // (16 * num_shards) + 2
    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[hot_threshold:][
            sorted_keys[hot_threshold:] == sorted_keys[:-hot_threshold]
        ]
    )
    is_hot = find_sorted(hot_keys, keys)[0]
    target_shards = home_shards.copy()
    target_shards[is_hot] = hash_to_bucket(
        mix64(keys[is_hot] ^ postings.holders[holder_idx[is_hot]]), num_shards
    )

    def pack_message(rows: np.ndarray, is_notice: bool) -> bytes:
        run_starts = np.flatnonzero(run_start_mask(holder_idx[rows]))
        run_holder_idx = holder_idx[rows[run_starts]]
        # Holder ids take up more of each message as the shard count grows, so send each once, delta-encoded.
        is_new_holder = run_start_mask(postings.holders[run_holder_idx])
        holder_deltas = np.diff(
            postings.holders[run_holder_idx[is_new_holder]], prepend=0
        )
        run_arrays = (
            holder_deltas,
            is_new_holder,
            postings.notes[run_holder_idx],
            np.diff(run_starts, append=len(rows)),
        )
        salted_homes = (home_shards[rows] + 1) * (is_hot[rows] & (not is_notice))
        return pack_integers(
            *run_arrays,
            keys[rows] & LOW_32_BITS_MASK,
            np.where(is_notice, HOT_KEY_NOTICE, tags[rows]),
            salted_homes,
        )

    notice_rows = np.flatnonzero(is_hot)[np.unique(keys[is_hot], return_index=True)[1]]
    messages = [
        (shard, pack_message(rows, False))
        for shard, rows in group_by_bucket(target_shards)
    ]
    messages += [
        (shard, pack_message(notice_rows[rows], True))
        for shard, rows in group_by_bucket(home_shards[notice_rows])
    ]
    return build_message_batch(
        [shard for shard, _ in messages],
        [0] * len(messages),
        [data for _, data in messages],
    )


def _unpack_message(message: pa.Scalar) -> list[np.ndarray]:
    holder_deltas, is_new_holder, *other_arrays = unpack_integers(message.as_py())
    return [np.cumsum(holder_deltas)[np.cumsum(is_new_holder) - 1], *other_arrays]


def _find_shared_keys_in_shard(
    shard: int, messages: pa.Table
) -> Iterator[pa.RecordBatch]:
    holders, notes, counts, keys, tags, salted_homes = map(
        np.concatenate, zip(*map(_unpack_message, messages["data"]))
    )
    holder_idx = np.repeat(np.arange(len(counts), dtype=np.int32), counts)

    def build_result_batch(
        rows: np.ndarray, home_shard: np.ndarray | int, frequency: np.ndarray
    ) -> pa.RecordBatch:
        row_holder_idx = holder_idx[rows]
        columns = [
            holders[row_holder_idx],
            notes[row_holder_idx],
            home_shard << 32 | keys[rows],
            tags[rows] - 1,
            frequency,
        ]
        return pa.record_batch(
            columns, names=["holder", "note", "key", "tag", "frequency"]
        )

    salted_rows, rows = np.flatnonzero(salted_homes), np.flatnonzero(salted_homes == 0)
    yield build_result_batch(
        salted_rows,
        salted_homes[salted_rows] - 1,
        np.full(len(salted_rows), HOT_KEY_MARKER),
    )

    rows = np.sort(keys[rows] << 31 | rows)
    is_key_start = run_start_mask(rows >> 31)
    rows = rows[~(is_key_start & np.roll(is_key_start, -1))] & 2**31 - 1
    rows = rows[np.lexsort((tags[rows], holders[holder_idx[rows]], keys[rows]))]
    # Deduplicate holders that were sent by multiple blocks.
    is_first = run_start_mask(keys[rows], holders[holder_idx[rows]], tags[rows])
    rows = rows[holder_idx[rows] == holder_idx[rows[is_first]][np.cumsum(is_first) - 1]]
    key_idx = np.cumsum(run_start_mask(keys[rows])) - 1
    frequency = np.bincount(key_idx)
    frequency[key_idx[tags[rows] == HOT_KEY_NOTICE]] = HOT_KEY_MARKER
    is_shared = (frequency[key_idx] > 1) & (tags[rows] != HOT_KEY_NOTICE)
    yield build_result_batch(rows[is_shared], shard, frequency[key_idx[is_shared]])


def find_shared_keys(
    df: DataFrame,
    build_postings: Callable[[Iterator[pa.RecordBatch]], Iterable[Postings]],
    expected_keys: int,
) -> DataFrame:
    """Return (``holder``, ``note``, ``key``, ``tag``) for every posting whose key is shared with another holder.

    Keys are truncated to their shard number plus 32 bits, so about 1 in 2,000 unshared postings is returned as a
    false positive. All postings of a key have the same ``frequency``: the posting count, or ``HOT_KEY_MARKER`` if
    there were too many for one shard. Only postings of hot keys can be duplicated.
    """
    num_shards = compute_shard_count(df.sparkSession, expected_keys, KEYS_PER_SHARD)

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_posting_messages(postings, num_shards)
            for postings in build_postings(batches)
        )

    schema = "holder long, note long, key long, tag long, frequency long"
    return map_shards(
        df.mapInArrow(build_messages, MESSAGE_SCHEMA),
        num_shards,
        _find_shared_keys_in_shard,
        schema,
    )
