"""Exact Jaccard similarity self-join on word shingles, returning connected components of similar documents.

1. Documents with identical shingle sets share one set id (``holder``), so exact duplicates add no further work.
2. PartEnum signatures guarantee that every pair of similar sets shares at least one bucket.
3. Each bucket's members are compared with a pivot, and the resulting edges are merged into groups. This resolves
   nearly all buckets without enumerating the pairs within a group.
4. Only members outside their bucket's largest group are compared further, against a growing sample and eventually
   all members, so no edge between groups is missed. Large buckets are first split by their members' rarest shingles,
   which avoids comparing outliers with every member of a large group of near-duplicates.

Shingles and sets are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from cohortlake.llm.batches import split_batch, iter_text_blocks
from cohortlake.llm.columns import div, coalesce_to_empty
from cohortlake.llm.frames import (
    Stage,
    broadcast_if_small,
    is_broadcastable,
    lookup,
    read_corpus,
    staging,
)
from cohortlake.llm.partenum import PartEnum, select_rarest_signatures
from cohortlake.llm.shared_keys import Postings, find_shared_keys
from cohortlake.llm.shingles import Sets, compute_shingle_sets
from cohortlake.operators.components import connected_components
from cohortlake.operators.rows import unique_column_name
from cohortlake.sources.files import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80
SHINGLES_PER_BLOCK = 1 << 20
PROBE_GROWTH_FACTOR = 64
TILE_MEMBERS = 512
LARGE_BUCKET_THRESHOLD = 32
MEMBER_COLUMNS = ["key", "holder", "size", "reach"]
PAIR_COLUMNS = ["one", "one_group", "other", "other_group"]


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"),
        _row_hash().alias("row"),
        coalesce_to_empty("text").alias("text"),
    )


def _row_hash() -> Column:
    return xxhash64(col("doc_id").cast("long"), coalesce_to_empty("text"))


def _build_set_profiles(texts: DataFrame, words: int) -> DataFrame:
    """Compute each row's shingle set ``size`` and set id (``holder``). Rows without words use their row hash as the id."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = compute_shingle_sets(block["text"], words)
            set_ids = np.where(sets.sizes > 0, sets.ids, block["row"].to_numpy())
            yield block.drop_columns("text").append_column(
                "size", sets.sizes
            ).append_column("holder", set_ids)

    return texts.mapInArrow(
        profile_batches, "doc_id long, row long, size long, holder long"
    )


def _build_signature_buckets(
    texts: DataFrame, profiles: DataFrame, words: int, scheme: PartEnum, stage: Stage
) -> DataFrame:
    """Return (``key``, ``holder``) for selected signatures shared by multiple sets, deduplicating identical buckets."""

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        return (
            scheme.signatures(compute_shingle_sets(block["text"], words).distinct())
            for block in iter_text_blocks(batches)
        )

    signatures = stage(
        select_rarest_signatures(
            find_shared_keys(
                texts.select("text"), compute_signatures, _total_size(profiles)
            )
        )
    )
    bucket_fingerprints = signatures.groupBy("key").agg(
        F.count("*").alias("holders"), bit_xor("holder").alias("company")
    )
    distinct_buckets = (
        bucket_fingerprints.filter(col("holders") > 1)
        .groupBy("holders", "company")
        .agg(F.min("key").alias("key"))
    )
    return lookup(
        signatures, stage(distinct_buckets.select("key")), "key", "holder", "inner"
    )


def _total_size(rows: DataFrame) -> int:
    return rows.agg(zeroifnull(F.sum("size"))).first()[0]


def _build_shingle_sets(
    texts: DataFrame, profiles: DataFrame, buckets: DataFrame, words: int, stage: Stage
) -> DataFrame:
    """Compute the ``size`` and ``shingles`` of every set that appears in a bucket."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = compute_shingle_sets(block["text"], words)
            yield pa.record_batch(
                {"holder": sets.ids, "size": sets.sizes, "shingles": sets.to_arrow()}
            )

    representatives = profiles.groupBy("holder").agg(F.min("row").alias("row"))
    required_rows = stage(
        representatives.join(buckets.select("holder").distinct(), "holder").select(
            "row"
        )
    )
    selected_texts = (
        texts.select("row", "text")
        .join(broadcast_if_small(required_rows), "row", "left_semi")
        .dropDuplicates(["row"])
    )
    return selected_texts.mapInArrow(
        shingle_batches, "holder long, size long, shingles array<long>"
    )


def _find_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return (``holder``, ``size``, ``key``, ``frequency``) for each shingle that occurs in more than one set."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        for batch in batches:
            for block in split_batch(batch, batch["size"], SHINGLES_PER_BLOCK):
                elements, sizes = Sets.from_arrow(block["shingles"])
                yield Postings(
                    block["holder"].to_numpy(),
                    sizes,
                    sizes,
                    elements,
                    np.zeros_like(elements),
                )

    return find_shared_keys(sets, build_postings, _total_size(sets)).withColumnRenamed(
        "note", "size"
    )


def _apply_size_filter(rows: DataFrame, max_overlap: Column, percent: int) -> DataFrame:
    """Keep rows that can meet the threshold with at most ``max_overlap`` shared shingles.

    Adds ``reach``, the maximum size of a matching set.
    """
    bounded_rows = rows.withColumn("common", least(max_overlap.cast("long"), "size"))
    size = col("size")
    max_match_size = div(col("common") * (100 + percent), percent) - size
    return bounded_rows.filter(100 * col("common") >= percent * size).withColumn(
        "reach", max_match_size
    )


def _split_large_buckets(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Reassign the members of large buckets to finer buckets keyed by shingle (prefix filtering).

    Two similar sets both appear in the bucket of their rarest shared shingle. Any other shingles they share must be
    more frequent, which bounds their overlap.
    """
    member_sets = sets.join(
        broadcast_if_small(members.select("holder").distinct()), "holder", "left_semi"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("holder").orderBy(desc("frequency"), desc("key"))
    )
    return _apply_size_filter(
        _find_shared_shingles(member_sets), frequency_rank, percent
    ).withColumn("key", bitwise_not("key"))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that contain more than one group.

    Each row has the ``total`` member count, the ``largest`` group, the ``smallest`` set size and the ``pivot``, which
    is the member with the highest ratio of ``reach`` to ``size``.
    """
    centrality = struct((col("reach") / col("size")).alias("centrality"), "holder")
    group_stats = members.groupBy("key", "group").agg(
        F.count("*").alias("members"),
        F.max(centrality).alias("pivot"),
        F.min("size").alias("smallest"),
    )
    bucket_stats = group_stats.groupBy("key").agg(
        F.sum("members").alias("total"),
        F.max(struct("members", "group")).alias("largest"),
        F.min("smallest").alias("smallest"),
        F.max("pivot").holder.alias("pivot"),
    )
    return bucket_stats.filter(col("total") > col("largest.members"))


def _generate_candidate_pairs(members: DataFrame, num_probes: int) -> DataFrame:
    """Pair members with probes from other groups, using the pivot or a sample of about ``num_probes`` bucket members.

    The ``tile`` column salts a probe's pairs in large buckets and keeps them together in small ones.
    """
    if num_probes == 1:
        is_probe = col("holder") == col("pivot")
        is_query = ~is_probe
    else:
        is_probe = pmod("holder", lit(2**32)) / 2**32 * col("total") < num_probes
        is_query = col("group") != col("largest.group")

    # Tile both sides of the join so that pair generation for a large bucket is spread across many tasks.
    num_row_tiles = div(col("total") - col("largest.members"), TILE_MEMBERS) + 1
    num_column_tiles = div(least("total", lit(num_probes)), TILE_MEMBERS) + 1

    def assign_tiles(
        df: DataFrame,
        alias: str,
        num_salts: Column,
        num_replicas: Column,
        salt_col: str,
        replica_col: str,
    ) -> DataFrame:
        member = struct("holder", "group", "size", "reach").alias(alias)
        replica_index = explode(sequence(lit(0), num_replicas - 1)).alias(replica_col)
        return df.select(
            "key",
            member,
            pmod(F.hash("holder"), num_salts).alias(salt_col),
            replica_index,
        )

    queries = assign_tiles(
        members.filter(is_query),
        "one",
        num_row_tiles,
        num_column_tiles,
        "row",
        "column",
    )
    probes = assign_tiles(
        members.filter(is_probe),
        "other",
        num_column_tiles,
        num_row_tiles,
        "column",
        "row",
    )
    pairs = queries.join(probes, ["key", "row", "column"])
    eligible_pairs = pairs.filter(
        "one.group != other.group AND one.size <= other.reach AND other.size <= one.reach"
    )
    flattened_pairs = eligible_pairs.select(
        "one.holder", "one.group", "other.holder", "other.group", "row"
    ).toDF(*PAIR_COLUMNS, "row")
    return flattened_pairs.groupBy(PAIR_COLUMNS).agg(F.max("row").alias("tile"))


def _links(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold. Probe sets are shuffled once per tile, not per pair."""
    left_sets, right_sets = (
        sets.select("holder", "shingles").toDF(side, f"{side}_shingles")
        for side in ("one", "other")
    )
    if is_broadcastable(sets):
        pairs = candidates.join(broadcast(left_sets), "one").join(
            broadcast(right_sets), "other"
        )
    else:
        probes = right_sets.join(
            broadcast_if_small(candidates.select("other", "tile").distinct()), "other"
        )
        pairs = left_sets.join(broadcast_if_small(candidates), "one").join(
            probes, ["other", "tile"]
        )
    intersection_size = F.size(array_intersect("one_shingles", "other_shingles")).cast(
        "long"
    )
    size_sum = F.size("one_shingles").cast("long") + F.size("other_shingles")
    return pairs.filter((100 + percent) * intersection_size >= percent * size_sum)


def _apply_group_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup(rows, merges.toDF("group", "merged"), "group", "holder")
    return joined.withColumn("group", coalesce("merged", "group")).drop("merged")


def _cluster_similar_sets(
    buckets: DataFrame, sets: DataFrame, percent: int, stage: Stage
) -> DataFrame:
    """Assign a ``group`` to every set that shares enough shingles to have a potential match."""
    shared_counts = _find_shared_shingles(sets).groupBy("holder", "size").count()
    eligible_sets = stage(
        _apply_size_filter(shared_counts, col("count"), percent).select(
            "holder", "size", "reach"
        )
    )
    buckets = buckets.join(broadcast_if_small(eligible_sets), "holder")
    groups = eligible_sets.select("holder", col("holder").alias("group"))
    for num_probes in (PROBE_GROWTH_FACTOR**iteration for iteration in count()):
        members = buckets.join(broadcast_if_small(groups), "holder")
        unresolved_buckets = stage(_find_unresolved_buckets(members))
        max_bucket_size = unresolved_buckets.agg(F.max("total")).first()[0]
        if max_bucket_size is None:
            return groups
        members = stage(
            lookup(members, unresolved_buckets, "key", "holder", "inner").filter(
                "reach >= smallest"
            )
        )
        edges = _links(
            stage(_generate_candidate_pairs(members, num_probes)), sets, percent
        )
        groups = stage(
            _apply_group_merges(
                groups, stage(connected_components(edges, "one_group", "other_group"))
            )
        )
        if max_bucket_size <= (max_resolved_size := max(num_probes, 2)):
            return groups

        bucket_size = col("total")
        if num_probes == 1 and max_bucket_size > LARGE_BUCKET_THRESHOLD:
            sub_buckets = stage(
                _split_large_buckets(
                    members.filter(bucket_size > LARGE_BUCKET_THRESHOLD), sets, percent
                ).select(MEMBER_COLUMNS)
            )
            buckets = (
                members.filter(
                    bucket_size.between(max_resolved_size + 1, LARGE_BUCKET_THRESHOLD)
                )
                .select(MEMBER_COLUMNS)
                .union(sub_buckets)
            )
        else:
            buckets = members.filter(bucket_size > max_resolved_size).select(
                MEMBER_COLUMNS
            )


def _assign_document_groups(
    documents: DataFrame, words: int, percent: int
) -> DataFrame:
    """Return the ``doc_id``, ``row`` hash, ``size`` and ``group`` of every input row."""
    texts = _select_texts(documents)
    scheme = PartEnum(percent)
    with staging(documents.sparkSession) as stage:
        profiles = stage(_build_set_profiles(texts, words))
        with staging(documents.sparkSession) as temp_stage:
            buckets = stage(
                _build_signature_buckets(texts, profiles, words, scheme, temp_stage)
            )
        sets = stage(_build_shingle_sets(texts, profiles, buckets, words, stage))
        groups = _cluster_similar_sets(buckets, sets, percent, stage)
        document_groups = lookup(profiles, groups, "holder", "row").withColumn(
            "group", coalesce("group", "holder")
        )
        return materialize(document_groups.drop("holder"), "similar-groups")


def similar_groups(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Each full text is ASCII-lowercased and converted to a set of shingles of ``words`` consecutive words. Shorter texts
    form a single shingle. Two texts are connected when their Jaccard similarity is at least ``percent`` percent.

    Null or blank texts have no shingles and match nothing. Duplicate rows each produce a result, null ids are excluded
    from the minimum, other columns are ignored, and empty input produces empty output.
    """
    document_groups = _assign_document_groups(documents, words, percent)
    component_ids = document_groups.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(document_groups, component_ids, "group", "row").select(
        "doc_id", col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unmodified row with the minimum id per ``similar_groups`` component."""
    join_key_col = unique_column_name("identity", documents)
    sort_key = struct(isnull("doc_id"), "doc_id", "row")
    representatives = (
        _assign_document_groups(documents, words, percent)
        .groupBy("group")
        .agg(min_by(struct("doc_id", "row"), sort_key))
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), _row_hash().alias("row")
    )
    retained_documents = documents.withColumn(join_key_col, join_key).join(
        representatives.drop("group").toDF(join_key_col), join_key_col, "left_semi"
    )
    return retained_documents.dropDuplicates([join_key_col]).drop(join_key_col)


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to a near-duplicate group using five-word shingles and a Jaccard threshold of 0.8."""
    return similar_groups(read_corpus(spark, corpus))
