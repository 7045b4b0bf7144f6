import random
from collections import Counter

from cohortlake.llm.shared_keys import Postings, find_shared_keys
from tests.support import assert_rows_equal, create_df


def test_shared_postings_preserve_holder_note_and_tag(spark):
    rng = random.Random(1)
    holders = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(100)),
    ]
    keys = [rng.getrandbits(64) - 2**63 for _ in range(3_000)]
    # Each holder has two key lists, some of which are empty.
    rows = [
        (holder, note, rng.sample(keys[note::2], rng.randrange(30)))
        for holder in holders
        for note in (0, 1)
    ]

    def generate_postings(batches):
        for batch in batches:
            flat_keys = batch["keys"].flatten().to_numpy()
            counts = batch["keys"].value_lengths().to_numpy()
            yield Postings(
                batch["holder"].to_numpy(),
                batch["note"].to_numpy(),
                counts,
                flat_keys,
                flat_keys % 7,
            )

    df = create_df(spark, "holder long, note long, keys array<long>", rows).repartition(
        2
    )
    key_counts = Counter(key for *_, row_keys in rows for key in row_keys)
    expected = [
        (holder, note, key % 2**32, key % 7)
        for holder, note, row_keys in rows
        for key in row_keys
        if key_counts[key] > 1
    ]
    shared_df = find_shared_keys(df, generate_postings, len(keys))
    assert_rows_equal(
        shared_df.select("holder", "note", shared_df.key % 2**32, "tag"), expected
    )
