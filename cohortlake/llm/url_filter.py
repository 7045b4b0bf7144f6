"""Match URLs against allowlists and blocklists of any size.

Site rules and individually blocked URLs are both normalised to canonical keys. Each URL generates a few candidate
keys, a blocked Bloom filter discards nearly all unlisted ones, and an exact hash join verifies the rest. Rows
without a Bloom filter hit are never shuffled.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohortlake.functions import ColumnOrName
from cohortlake.llm import bloom
from cohortlake.llm.batches import lengths_to_offsets
from cohortlake.llm.bloom import might_contain
from cohortlake.llm.columns import ascii_lower, coalesce_to_empty
from cohortlake.llm.frames import NUM_SALTS
from cohortlake.operators.rows import unique_column_name

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"^(?i)(utm_\w*|fbclid|gclid|msclkid|ref)(=|$)"
# Rule keys join host and path with "?" and URL keys start with "#". Neither character can occur in a host or path.
RULE_JOINT, URL_MARK = "?", "#"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(regexp_extract(coalesce_to_empty(url), URL_PARTS_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce_to_empty(url), URL_PARTS_PATTERN, 2)


def canonical_url(url: ColumnOrName) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking parameters, and sorts
    the remaining query parameters.
    """
    host = regexp_replace(
        substring_index(url_host(url), "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )
    params = split(regexp_extract(coalesce_to_empty(url), URL_PARTS_PATTERN, 3), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = nullif(array_join(sort_array(non_tracking_params), "&"), lit(""))
    return when(
        host != "", concat_ws("?", concat(host, rtrim(url_path(url), lit("/"))), query)
    )


def _rule_entry_columns(
    key: Column, rule: Column, verdict: Column, *precedence: Column
) -> list[Column]:
    """Build the ``key`` and ``entry`` columns. If several entries match a URL, the highest-ranked one applies."""
    rank = array(*precedence, (verdict == BLOCK).cast("int"))
    return [
        key.alias("key"),
        struct(rank.alias("rank"), rule.alias("rule"), verdict.alias("verdict")).alias(
            "entry"
        ),
    ]


def _build_rule_entries(
    rules_df: DataFrame, blocked_urls_df: DataFrame | None
) -> DataFrame:
    key = concat_ws(RULE_JOINT, "host", "path")
    rule = concat("host", "path")
    entries_df = rules_df.select(
        _rule_entry_columns(key, rule, col("verdict"), length(rule), length("host"))
    )
    if blocked_urls_df is None:
        return entries_df
    key = concat(lit(URL_MARK), canonical_url("url"))
    url_entries_df = blocked_urls_df.select(
        _rule_entry_columns(key, lit(None).cast("string"), lit(BLOCK), lit(0), lit(0))
    )
    return entries_df.union(url_entries_df.filter(col("key").isNotNull()))


def _candidate_rule_keys(rules_df: DataFrame) -> Column:
    """Return the rule keys that could match a row's ``host`` and ``path``.

    Keys are generated only for the shapes (host label count, path length) that occur in the rules. Rules totalling
    n characters have fewer than 2 n^(2/3) distinct shapes.
    """
    shapes = (
        rules_df.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )
    label_counts, path_lengths = (
        lit([shape[i] for shape in shapes]).cast("array<int>") for i in (0, 1)
    )

    def build_key(label_count: Column, path_length: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -label_count)
        return concat_ws(RULE_JOINT, domain, left("path", path_length))

    return array_distinct(zip_with(label_counts, path_lengths, build_key))


def _probe_bloom_filter(
    entries_df: DataFrame, keys_col: str, max_filter_bytes: int
) -> Column:
    """Build a Bloom filter over the entries and return whether it might contain each key in ``keys_col``."""
    bloom_filter = bloom.build_bloom_filter(
        entries_df.select(xxhash64("key").alias("hash")), max_filter_bytes
    )
    broadcast_filter = entries_df.sparkSession.sparkContext.broadcast(bloom_filter)

    @arrow_udf("array<boolean>")
    def probe_hashes(hashes: pa.Array) -> pa.Array:
        is_hit = might_contain(broadcast_filter.value, hashes.flatten().to_numpy())
        return pa.ListArray.from_arrays(
            lengths_to_offsets(hashes.value_lengths().to_numpy()), is_hit
        )

    return probe_hashes(transform(keys_col, lambda key: xxhash64(key)))


def apply_url_rules(
    df: DataFrame,
    rules_df: DataFrame,
    blocked_urls_df: DataFrame | None = None,
    max_filter_bytes: int = bloom.MAX_BYTES,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` based on the ``url`` column.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule takes precedence, then the longer host, then ``block`` over ``allow``. If no rule
    matches, ``rule`` is null and the URL is blocked only if it has the same canonical form as a ``url`` in
    ``blocked_urls_df``.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Rules without a host or a known
    verdict are ignored, and a null rule path matches all paths. Duplicate rows are preserved, and any input may be
    empty.
    """
    rules_df = rules_df.select(
        ascii_lower("host").alias("host"),
        coalesce_to_empty("path").alias("path"),
        "verdict",
    )
    rules_df = rules_df.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    entries_df = (
        _build_rule_entries(rules_df, blocked_urls_df)
        .groupBy("key")
        .agg(F.max("entry").alias("entry"))
    )

    keys_col, hits_col, salt_col, match_col = (
        unique_column_name(name, df) for name in ("keys", "hits", "salt", "winner")
    )
    url_keys = (
        []
        if blocked_urls_df is None
        else [concat_ws("", lit(URL_MARK), canonical_url("url"))]
    )
    hit_keys = zip_with(
        keys_col,
        _probe_bloom_filter(entries_df, keys_col, max_filter_bytes),
        lambda key, is_hit: when(is_hit, key),
    )
    probed_df = (
        df.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn(keys_col, concat(_candidate_rule_keys(rules_df), array(*url_keys)))
        .withColumns(
            {
                hits_col: array_compact(hit_keys),
                salt_col: pmod(F.hash("url"), lit(NUM_SALTS)),
            }
        )
        .drop(keys_col)
    )

    candidates_df = probed_df.filter(size(hits_col) > 0)
    candidate_keys_df = (
        candidates_df.select(hits_col, salt_col)
        .distinct()
        .withColumn("key", explode(hits_col))
    )
    matches_df = candidate_keys_df.join(entries_df.hint("shuffle_hash"), "key")
    best_matches_df = matches_df.groupBy(hits_col, salt_col).agg(
        F.max("entry").alias(match_col)
    )
    result_df = probed_df.filter(size(hits_col) == 0).unionByName(
        candidates_df.join(best_matches_df, [hits_col, salt_col], "left"),
        allowMissingColumns=True,
    )
    verdict_cols = {
        "rule": col(match_col).rule,
        "verdict": coalesce(col(match_col).verdict, lit(ALLOW)),
    }
    return result_df.withColumns(verdict_cols).drop(hits_col, salt_col, match_col)
