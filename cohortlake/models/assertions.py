"""Assertion classification for conditions mentioned in notes: affirmed, negated, suspected or family history.

The classifier uses cue phrases and their scope, following ConText (Harkema, Dowling, Thornblade and Chapman, Journal
of Biomedical Informatics 42, 2009). Each text is tokenised once, then a single pass tracks the active scope.
A cue's reach is counted in words and resets at each list item, so padding and list length do not affect the result.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from cohortlake.functions.predicates import decode
from cohortlake.functions.text import lower_preserving_offsets
from cohortlake.operators.notes import SECTION_KEY, explode_sections
from cohortlake.operators.rows import union_by_name
from cohortlake.sources.warehouse import Warehouse

AFFIRMED = "affirmed"
FAMILY = "family_history"
NEGATED = "negated"
SUSPECTED = "suspected"

# Whole-word patterns for lower-cased text, including common typos. "febre" must not match the month "febrer".
# In every pattern in this module, a space matches any run of horizontal whitespace.
CONDITIONS = {
    "diabetes": r"diab[eèé]?t\p{L}*",
    "infection": r"infecci[oó]\p{L}*",
    "fever": "febre|fiebre",
    "chest_pain": r"dolor tor\S{1,2}cico?|chest pain",
    "pain": "dolor|pain",
    "hearing_loss": r"hipoac[uú]\p{L}+|p[eèé]rd(?:ua|ida) auditiva",
    "endophthalmitis": r"endo(?:f|ph)th?almi\p{L}+",
    "psychosis": r"psicosis?|psic[oòó]tic\p{L}*|esquizofr[eèé]n\p{L}+",
}


class Cues(NamedTuple):
    """Cue patterns: ``leading`` applies to a list starting within ``reach`` words; ``trailing`` follows a list."""

    leading: str
    reach: int
    trailing: str


# Catalan, Spanish and English cues. If several classes match, the first wins: "no se descarta" is suspected.
RELATIVE_PATTERN = (
    "mare|pares?|madre|padres?|germ[aà]|germana|herman[oa]s?|avi|[aà]via|abuel[oa]s?|oncle|t[ií][oa]|filla?|hij[oa]s?"
    "|mother|father|sister|brother"
)
RELATIVE_PHRASE_PATTERN = (
    f"(?:(?:la|el|su|una?|seu|seva|his|her) |l')*(?:{RELATIVE_PATTERN}|fam[ií]lia)"
)
NEGATIVE_ANSWER_PATTERN = r":\h*+no(?!\h*+\p{L})"
CUES = {
    FAMILY: Cues(
        f"{RELATIVE_PATTERN}|(?:antecedente?s?|hist[oò]ria) familiar(?:e?s)?|family history|af",
        5,
        f"(?:en|al?|del?|p[eo]r parte? del?) {RELATIVE_PHRASE_PATTERN}",
    ),
    SUSPECTED: Cues(
        "poss?ible|probable|sospita|sospecha|dubte|duda|dudos[oa]|(?:a |p[eo]r )?descartar"
        "|no (?:se|es) (?:puede |pot )?(?:descartar?|excluir|excloure)"
        "|podr[ií]a(?: tratarse| tractar-se| ser)?|compatible|suggestiu|suggestiva|sugestiv[oa]|suspected|rule out",
        3,
        r"\?|(?:a|p[eo]r|pendi?ente? de) (?:descartar|confirmar)|poss?ible|probable|dudos[oa]|en estudio?"
        "|no descartad[oa]",
    ),
    NEGATED: Cues(
        "no|ni|sense|sin|ni?ega(?: que (?:el|la) paciente?)?|abs[eè]ncia|ausencia|descarta|descartad[oa]|descartat"
        "|negati(?:u|v[oa]) (?:para|per a)|nunca|mai|ning[uú]na?|cap|without|denies|never",
        4,
        f"descartad[oa]s?|descartats?|descartades|negati(?:u|v[oa])(?! para| per a)|absent|ausente|{NEGATIVE_ANSWER_PATTERN}",
    ),
}
# Phrases that terminate any scope: contrastive words, references back to the patient, and pseudo-cues.
SCOPE_TERMINATORS = (
    "per[oò]|aunque|encara que|tot i que|but|adem[aá]s|a m[eé]s|pacient|paciente|patient"
    f"|(?:acude|acudeix|viene|ve|vive|viu|acompa(?:ñ|ny)a[dt][oa]?) (?:con|amb|p[eo]r|de) {RELATIVE_PHRASE_PATTERN}"
    "|no (?:cede|cedeix|mejora|millora|remite|remet|fuma|bebe|beu|s[oó]lo|nom[eé]s)"
    "|(?:sin|sense) (?:duda|dubte|mejor[ií]a|millora|cambios|canvis|embargo)"
)
# Words that end a negation by introducing an affirmed condition: "sense al·lèrgies amb diabetis".
NEGATION_TERMINATORS = "amb|con|with|(?:y|i|and) (?:tiene|t[eé]|presenta|has)"
CONJUNCTIONS = "y|e|i|o|u|ni|and|or"
SENTENCE_TERMINATORS = r".;!?\r\n"
TRAILING_CUE_WINDOW = 1

STATE_SCHEMA = """struct<read: int, scope: string, cue: string, gap: int, listed: int, since_mention: int,
    found: array<struct<char_pos: int, mention: string, assertion: string, cue: string>>>"""


def _build_alternation(*patterns: str) -> str:
    return "(?:" + "|".join(patterns).replace(" ", r"\h++") + ")"


def _tokenise(text: Column, conditions: Mapping[str, str]) -> Column:
    """Split text into phrase, word and punctuation tokens. ``length`` counts from the end of the previous token."""
    cue_patterns = (
        pattern for cues in CUES.values() for pattern in (cues.trailing, cues.leading)
    )
    phrase = rf"{_build_alternation(*conditions.values(), SCOPE_TERMINATORS, *cue_patterns, NEGATION_TERMINATORS)}(?!\p{{L}})"
    skipped = rf"(?:(?!{NEGATIVE_ANSWER_PATTERN})[^\p{{L}},{SENTENCE_TERMINATORS}]|(?<=\d)[.,](?=\d))*+"
    pattern = lit(rf"\G{skipped}({phrase}|\p{{L}}++|[,{SENTENCE_TERMINATORS}])")

    def build_token(full_match: Column, token: Column) -> Column:
        def matches(*patterns: str) -> Column:
            return token.rlike(rf"^{_build_alternation(*patterns)}\z")

        return struct(
            token.alias("text"),
            length(full_match).alias("length"),
            matches(*conditions.values()).alias("is_mention"),
            matches(SCOPE_TERMINATORS, f"[{SENTENCE_TERMINATORS}]").alias("stops"),
            matches(NEGATION_TERMINATORS).alias("ends_negation"),
            matches(CONJUNCTIONS, ",").alias("joins"),
            coalesce(
                *(when(matches(cues.leading), label) for label, cues in CUES.items())
            ).alias("opens"),
            coalesce(
                *(when(matches(cues.trailing), label) for label, cues in CUES.items())
            ).alias("closes"),
        )

    return zip_with(
        regexp_extract_all(text, pattern, 0),
        regexp_extract_all(text, pattern, 1),
        build_token,
    )


def _advance_state(state: Column, token: Column) -> Column:
    """Consume one token. ``gap`` counts words since the cue or list item; ``listed``, the current list's mentions."""
    offset = state.read + token.length
    null = lit(None)
    zero = lit(0)

    def update_state(**fields: Column) -> Column:
        names = ("scope", "cue", "gap", "listed", "since_mention", "found")
        return struct(offset, *(fields.get(name, state[name]) for name in names)).cast(
            STATE_SCHEMA
        )

    def reset_scope(**fields: Column) -> Column:
        return update_state(
            **dict(scope=null, cue=null, gap=zero, listed=zero, since_mention=null)
            | fields
        )

    def relabel(item: Column, index: Column) -> Column:
        relabelled = item.withField("assertion", token.closes).withField(
            "cue", token.text
        )
        return when(
            (index >= size(state.found) - state.listed) & (item.assertion != FAMILY),
            relabelled,
        ).otherwise(item)

    mention = struct(
        (offset - length(token.text) + 1).alias("char_pos"),
        token.text.alias("mention"),
        coalesce(state.scope, lit(AFFIRMED)).alias("assertion"),
        state.cue.alias("cue"),
    )
    mention_state = update_state(
        gap=zero,
        listed=state.listed + 1,
        since_mention=zero,
        found=array_append(state.found, mention),
    )
    closes_list = token.closes.isNotNull() & (
        state.since_mention <= TRAILING_CUE_WINDOW
    )
    # A cue cannot override a family scope that has no mention yet: "Mare sense diabetis" is still family history.
    opens_scope = token.opens.isNotNull() & ~(
        state.scope.eqNullSafe(FAMILY) & (state.listed == 0)
    )
    max_gap = decode(
        state.scope,
        {label: cues.reach for label, cues in CUES.items()},
        CUES[SUSPECTED].reach,
    )
    return (
        when(token.is_mention, mention_state)
        .when(closes_list, reset_scope(found=transform(state.found, relabel)))
        .when(
            token.stops | (token.ends_negation & (state.scope == NEGATED)),
            reset_scope(),
        )
        .when(opens_scope, reset_scope(scope=token.opens, cue=token.text))
        .when(token.joins, update_state(gap=zero, since_mention=null))
        .when(state.gap >= max_gap, reset_scope())
        .otherwise(
            update_state(
                gap=state.gap + 1,
                since_mention=coalesce(state.since_mention + 1, _is_list_item(state)),
            )
        )
    )


def _is_list_item(state: Column) -> Column:
    """Return 0 inside a list, else null. A word after a conjunction is a list item, so a trailing cue may follow it."""
    return when(state.listed > 0, 0)


def classify_mentions(
    sections: DataFrame, conditions: Mapping[str, str] = CONDITIONS
) -> DataFrame:
    """Return one row per mention in the full ``section_text``, replacing that column with the mention's fields.

    ``char_pos`` is the 1-based offset in code points, ``mention`` the matched text, ``condition`` the condition
    name, ``assertion`` the assigned class, and ``cue`` the phrase that determined the class.
    """
    passthrough_cols = sections.drop("section_text").columns
    text = lower_preserving_offsets("section_text")
    initial_state = struct(*map(lit, (0, None, None, 0, 0, None)), array()).cast(
        STATE_SCHEMA
    )
    mention_array = aggregate(
        _tokenise(text, conditions), initial_state, _advance_state
    ).found
    mentions = sections.filter(
        text.rlike(_build_alternation(*conditions.values()))
    ).select(*passthrough_cols, inline(mention_array))
    condition_matches = (
        when(col("mention").rlike(rf"^{_build_alternation(pattern)}\z"), name)
        for name, pattern in conditions.items()
    )
    return mentions.select(
        *passthrough_cols,
        "char_pos",
        coalesce(*condition_matches).alias("condition"),
        "mention",
        "assertion",
        "cue",
    )


def mention_assertion_model(
    spark: SparkSession, warehouse: str, conditions: Mapping[str, str] = CONDITIONS
) -> DataFrame:
    """Classify every mention of a condition in the notes as affirmed, negated, suspected or family history."""
    sections = explode_sections(Warehouse(spark, warehouse).notes())
    sections = sections.select(
        "report_id",
        "version",
        "patient_ref",
        "section_pos",
        "section_id",
        "section_text",
    )
    return classify_mentions(sections, conditions).distinct()


def assertion_accuracy(
    spark: SparkSession,
    warehouse: str,
    split: str = "test",
    conditions: Mapping[str, str] = CONDITIONS,
) -> DataFrame:
    """Evaluate the classifier per class against the annotations in one split of ``mention_labels``.

    Report sections and ``note_passages`` are scored separately. ``located`` counts the annotations whose position
    matches a detected mention, and ``accuracy`` is the fraction of those that are classified correctly.
    """
    source = Warehouse(spark, warehouse)
    labels = source.table("mention_labels").filter(
        (col("split") == split) & col("label").isin(AFFIRMED, *CUES)
    )
    passages = source.table("note_passages").withColumnRenamed(
        "passage_text", "section_text"
    )
    corpora = {
        "passages": (passages, ["passage_id"]),
        "reports": (explode_sections(source.notes()), list(SECTION_KEY)),
    }

    def join_predictions(
        origin: str, sections: DataFrame, keys: list[str]
    ) -> DataFrame:
        predictions = classify_mentions(
            sections.select(*keys, "section_text"), conditions
        ).distinct()
        return (
            labels.dropna(subset=keys)
            .join(predictions, [*keys, "char_pos"], "left")
            .withColumn("origin", lit(origin))
        )

    n_correct = count_if(col("assertion") == col("label"))
    n_located = count("assertion")
    return (
        union_by_name(
            join_predictions(origin, *corpus) for origin, corpus in corpora.items()
        )
        .groupBy("origin", "label")
        .agg(
            count("*").alias("readings"),
            n_located.alias("located"),
            n_correct.alias("read_alike"),
            try_divide(n_correct, n_located).alias("accuracy"),
        )
    )
