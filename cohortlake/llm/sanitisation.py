"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, JASIST 2016), in Spark expressions.

The protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers in the corpus. Masking
them is not enough if a nearby name or rare word identifies them just as well. Corpus statistics measure how much of
an entity's information content a term discloses:

    disclosure(entity, term) = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

This is 1 for a term that never occurs without the entity. In texts containing the entity, a term at or above the
threshold is replaced by its generalisation if that is below the threshold, and redacted otherwise.

Every entity is evaluated, even one that occurs in a single text. In that case any word unique to the text has a
disclosure of 1, whether it is a name or a typo. A term must therefore also be associated with the entity beyond
chance, in one of two ways:

- It recurs with the entity: (texts with both) * PMI > log(number of texts). It is then masked regardless of position.
- It occurs near an identifier: within a window small enough that, at the corpus's rate of singleton terms, at most one
  singleton is expected in it. It is then masked throughout that text.

All counts are over distinct texts, so exact duplicates never affect the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    bit_or,
    bit_xor,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    explode,
    explode_outer,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    repeat,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cohortlake.functions.text import lower_preserving_offsets
from cohortlake.llm.columns import let, coalesce_to_empty
from cohortlake.llm.frames import (
    NUM_SALTS,
    Stage,
    lookup,
    read_corpus,
    get_shuffle_partitions,
    staging,
)
from cohortlake.llm.identifiers import (
    IDENTIFIER_RULES,
    find_identifiers,
    collect_spans,
    has_identifier,
    find_pattern_matches,
    replace_spans,
)
from cohortlake.operators.rows import unique_column_name, union_by_name
from cohortlake.sources.files import materialize

TERM_KIND = "term"
TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
REDACTION_PLACEHOLDER = "[REMOVED]"
MAX_DISCLOSURE = 0.95
# Row limits for two broadcast tables. They affect shuffle volume, never the results.
COPY_FILTER_ROWS = 1 << 18
COMMON_TERMS = 1 << 19

Generaliser = Callable[[Column], Column]


def initial(term: Column) -> Column:
    """Generalise a term to its first character, so that ``smith`` becomes ``s*``."""
    return when(length(term) > 1, concat(substring(term, 1, 1), lit("*")))


def _extract_terms(text: Column, generalise: Generaliser) -> Column:
    """Return the distinct terms of a text and their generalisations."""
    distinct_terms = array_distinct(
        regexp_extract_all(lower_preserving_offsets(text), lit(TERM_PATTERN), 0)
    )
    return let(
        distinct_terms,
        lambda terms: array_union(
            terms, array_compact(transform(terms, lambda term: generalise(term)))
        ),
    )


def _build_entity_table(mentions: DataFrame) -> DataFrame:
    """Return (``key``, ``entity``) rows with the entity's document frequency as ``with_entity``.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one representative is kept.
    A long address list therefore costs no more than a single address.
    """
    entities = mentions.groupBy("entity").agg(
        count("*").alias("with_entity"), bit_xor(xxhash64("key")).alias("where")
    )
    representatives = entities.groupBy("where", "with_entity").agg(F.min("entity"))
    return lookup(
        mentions,
        representatives.drop("where").toDF("with_entity", "entity"),
        "entity",
        "key",
        "inner",
    )


def _deduplicate_texts(documents: DataFrame, stage: Stage) -> DataFrame:
    """Return the distinct ``text`` values, shuffling only those that a bitmap of repeated hashes flags as possible duplicates."""
    texts = documents.select(coalesce_to_empty("text").alias("text"))
    digest = col("digest")
    hashed = texts.withColumn("digest", xxhash64("text"))
    slot = pmod(shiftright(digest, 6), lit(COPY_FILTER_ROWS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(digest, lit(64)).cast("int")
    )
    duplicate_hashes = hashed.groupBy("digest").count().filter(col("count") > 1)
    bitmap = stage(
        duplicate_hashes.groupBy(slot.alias("slot")).agg(bit_or(bit_mask).alias("bits"))
    )
    joined = hashed.join(broadcast(bitmap), slot == col("slot"), "left")
    is_unique = zeroifnull("bits").bitwiseAND(bit_mask) == 0
    return (
        joined.filter(is_unique)
        .select("text")
        .union(joined.filter(~is_unique).select("text").distinct())
    )


def _compute_corpus_stats(
    documents: DataFrame, stage: Stage, generalise: Generaliser
) -> tuple[DataFrame, int, float]:
    """Return each ``term``'s document frequency (``count``), the number of distinct texts, and the proximity radius in words."""
    texts = _deduplicate_texts(documents, stage)
    # Append a null sentinel term to each text so that texts and words are counted in the same pass.
    terms_with_sentinel = array_append(
        _extract_terms(col("text"), generalise), lit(None)
    )
    with_word_counts = texts.select(
        "text", regexp_count("text", lit(TERM_PATTERN)).alias("words")
    )
    terms = with_word_counts.select(explode(terms_with_sentinel).alias("term"), "words")
    is_sentinel = col("term").isNull()
    aggregations = count("*").alias("count"), F.sum(
        when(is_sentinel, col("words"))
    ).alias("words")
    counts = stage(terms.groupBy("term").agg(*aggregations))
    total, num_words, num_singletons = counts.agg(
        zeroifnull(F.sum(when(is_sentinel, col("count")))),
        zeroifnull(F.sum("words")),
        count_if((col("count") == 1) & col("term").rlike(f"^{TERM_PATTERN}$")),
    ).first()
    return counts.drop("words"), total, num_words / (2 * max(num_singletons, 1))


def _disclosure_conditions(
    joint_count: Column, total: int, max_disclosure: float
) -> tuple[Column, Column]:
    """Return conditions for whether a term reaches ``max_disclosure`` and whether it recurs with the entity.

    The document frequencies of the term and the entity are read from the ``count`` and ``with_entity`` columns.
    """
    information_content = log(total / col("with_entity"))
    pmi = information_content + log(joint_count / col("count"))
    # An entity that occurs in every text has zero information content, so there is nothing to disclose.
    is_risky = (information_content > 0) & (pmi >= max_disclosure * information_content)
    return is_risky, joint_count * pmi > log(lit(total))


def _filter_candidate_cooccurrences(
    cooccurrences: DataFrame, counts: DataFrame, total: int, max_disclosure: float
) -> DataFrame:
    """Keep the entity-term co-occurrences that could be risky, adding the term's ``count`` if it is a common term.

    Most co-occurrences involve a term so common that it would be safe even if it appeared in all of the entity's texts.
    """
    total_occurrences = counts.agg(zeroifnull(F.sum("count"))).first()[0]
    common_terms = counts.filter(col("count") > total_occurrences / COMMON_TERMS)
    may_be_risky, _ = _disclosure_conditions(col("with_entity"), total, max_disclosure)
    return cooccurrences.join(broadcast(common_terms), "term", "left").filter(
        isnull("count") | may_be_risky
    )


def _find_risky_terms(
    candidates: DataFrame, counts: DataFrame, total: int, max_disclosure: float
) -> DataFrame:
    """Return, per text ``key``, each ``term`` reaching ``max_disclosure`` for one of its entities, and whether it ``recurs``."""
    salted = candidates.withColumn("salt", pmod(F.hash("key"), lit(NUM_SALTS)))
    pair_counts = salted.groupBy("entity", "with_entity", "term", "count").agg(
        count("*").alias("with_both"), collect_set("salt").alias("salts")
    )
    # Common terms already have their count, so only rare terms reach this join and it is not skewed.
    rare_pairs = (
        pair_counts.filter(isnull("count"))
        .drop("count")
        .join(counts.hint("merge"), "term")
    )
    all_pairs = pair_counts.dropna(subset="count").unionByName(rare_pairs)
    is_risky, recurs = _disclosure_conditions(col("with_both"), total, max_disclosure)
    risky_pairs = all_pairs.filter(is_risky).withColumn("recurs", recurs)
    replicated = risky_pairs.select(
        "entity", "term", "recurs", explode("salts").alias("salt")
    )
    matched = salted.join(replicated.hint("merge"), ["entity", "term", "salt"])
    return matched.groupBy("key", "term").agg(bool_or("recurs").alias("recurs"))


def _repartition_by_key(rows: DataFrame) -> DataFrame:
    """Hash-partition by ``key``. A union preserves co-partitioning, so a per-text window over it needs no shuffle."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), "key")


def _locate_risky_terms(
    texts: DataFrame, identifiers: DataFrame, risky_terms: DataFrame
) -> DataFrame:
    """Return each occurrence of a risky term with its ``distance`` in words from the nearest identifier (1 if adjacent).

    ``texts`` is already partitioned by key. Identifiers and risky terms are co-partitioned with it to avoid shuffling words.
    """
    words = find_pattern_matches(texts, {TERM_KIND: TERM_PATTERN}).withColumnRenamed(
        "match", "term"
    )
    combined = union_by_name(
        [
            words,
            _repartition_by_key(identifiers.select("key", "kind", "start")),
            _repartition_by_key(risky_terms),
        ]
    )
    is_word = col("kind") == TERM_KIND
    position = col("place")
    running_window = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, 0)
    forwards = running_window.orderBy("start")
    backwards = running_window.orderBy(desc("start"))
    # Rows from ``risky_terms`` have a null kind. They only propagate ``recurs`` to the occurrences of their term.
    flagged = combined.withColumn(
        "recurs", F.max("recurs").over(Window.partitionBy("key", "term"))
    ).dropna(subset="kind")
    with_positions = flagged.withColumn(
        "place", count_if(is_word).over(forwards)
    ).filter(~is_word | isnotnull("recurs"))
    identifier_pos = when(~is_word, position)
    distance = least(
        position - F.max(identifier_pos).over(forwards),
        F.min(identifier_pos).over(backwards) + 1 - position,
    )
    return with_positions.withColumn("distance", distance).filter(is_word).drop("place")


def _build_term_spans(
    texts: DataFrame,
    identifiers: DataFrame,
    risky_terms: DataFrame,
    reach: float,
    generalise: Generaliser,
) -> DataFrame:
    """Return the spans of risky terms that recur or occur within ``reach`` words of an identifier.

    The replacement is the term's generalisation, or the redaction placeholder if that is null or also risky.
    """
    is_near = F.min("distance").over(Window.partitionBy("key", "term")) <= reach
    to_mask = (
        _locate_risky_terms(texts, identifiers, risky_terms)
        .withColumn("near", is_near)
        .filter(col("recurs") | col("near"))
    )
    redactions = risky_terms.select(
        "key", col("term").alias("general"), lit(REDACTION_PLACEHOLDER).alias("removal")
    ).hint("merge")
    generalised = to_mask.withColumn("general", generalise(col("term"))).join(
        redactions, ["key", "general"], "left"
    )
    replacement = coalesce("removal", "general", lit(REDACTION_PLACEHOLDER))
    return generalised.select(
        "key", "kind", "start", "end", replacement.alias("replacement")
    )


def _build_spans_by_text(
    documents: DataFrame, stage: Stage, generalise: Generaliser, max_disclosure: float
) -> DataFrame:
    """Return the ``key`` and ``spans`` of every distinct text that has at least one span."""
    text = col("text")
    pii_texts = documents.filter(has_identifier(text)).groupBy(
        _text_key(text).alias("key")
    )
    pii_texts = stage(pii_texts.agg(first(text).alias("text")))
    identifiers = stage(find_identifiers(pii_texts))
    placeholders = create_map(
        *(
            lit(part)
            for rule in IDENTIFIER_RULES
            for part in (rule.kind, f"[{rule.kind.upper()}]")
        )
    )
    identifier_spans = identifiers.withColumn(
        "replacement", placeholders[col("kind")]
    ).drop("entity")

    def blank_out(span: Column) -> Column:
        return repeat(lit(" "), span.end - greatest(span.start, span.covered))

    with staging(documents.sparkSession) as temp_stage:
        counts, total, reach = _compute_corpus_stats(documents, temp_stage, generalise)
        entities = temp_stage(
            _build_entity_table(identifiers.select("key", "entity").distinct())
        )
        entity_terms = pii_texts.select(
            "key", _extract_terms(text, generalise).alias("terms")
        ).join(entities.hint("merge"), "key")
        # With a plain explode, Spark would infer a non-empty filter that recomputes the terms.
        cooccurrences = entity_terms.select(
            *entities.columns, explode_outer("terms").alias("term")
        )
        candidates = temp_stage(
            _filter_candidate_cooccurrences(
                cooccurrences, counts, total, max_disclosure
            )
        )
        risky_terms = stage(
            _find_risky_terms(candidates, counts, total, max_disclosure)
        )
    at_risk_spans = collect_spans(identifier_spans).join(
        risky_terms.select("key").distinct(), "key", "left_semi"
    )
    at_risk_texts = _repartition_by_key(pii_texts).join(
        at_risk_spans.hint("merge"), "key"
    )
    masked_texts = at_risk_texts.select(
        "key",
        lower_preserving_offsets(replace_spans(text, col("spans"), blank_out)).alias(
            "text"
        ),
    )
    return collect_spans(
        identifier_spans.unionByName(
            _build_term_spans(masked_texts, identifiers, risky_terms, reach, generalise)
        )
    )


def _text_key(text: Column) -> Column:
    return sha2(coalesce_to_empty(text), 224)


def sanitise(
    documents: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    generalise: Generaliser = initial,
) -> DataFrame:
    """Add or replace the ``spans`` and ``sanitised`` columns for rows with a ``doc_id`` and a ``text``.

    ``spans`` lists (``kind``, ``start``, ``end``) in text order. In ``sanitised``, identifiers are replaced by
    placeholders such as ``[EMAIL]``, and risky terms by their generalisation or ``[REMOVED]``. A term is masked if its
    disclosure reaches ``max_disclosure`` and it either recurs with the entity or occurs near an identifier (see the
    module docstring). Exact duplicates count as one text. ``generalise`` maps a lower-case term to a broader one or null.

    A text without identifiers, including a null text, is returned unchanged with no spans. Texts are never truncated,
    spans of different kinds may overlap, duplicate rows and null ids are preserved, and empty input gives empty output.
    """
    key_col = unique_column_name("key", documents)
    spans_col = unique_column_name("found", documents)
    with staging(documents.sparkSession) as stage:
        spans = _build_spans_by_text(
            documents.select("text"), stage, generalise, max_disclosure
        )
        spans = materialize(spans.toDF(key_col, spans_col), "personal-data-spans")
    joined = lookup(
        documents.withColumn(key_col, _text_key(col("text"))), spans, key_col, "doc_id"
    )
    output_spans = transform(
        spans_col,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    output_columns = {
        "spans": coalesce(output_spans, array()),
        "sanitised": replace_spans(col("text"), col(spans_col)),
    }
    return joined.withColumns(output_columns).drop(key_col, spans_col)


def personal_data_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's span counts by kind, a hash of its identifier offsets, and the offsets of all spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in IDENTIFIER_RULES]
    return sanitise(read_corpus(spark, corpus)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(kinds), 256).alias("base_sha256"),
        format_spans([*kinds, TERM_KIND]).alias("spans"),
        size(filter_spans(TERM_KIND)).cast("long").alias("n_terms"),
    )
