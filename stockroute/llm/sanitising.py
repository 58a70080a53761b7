"""Mask personal data, and with it the terms from which a reader could tell what was masked.

Every distinct detected value is a protected entity. Naming it gives away ``-log p(entity)`` of information, and a term
gives away the pointwise mutual information of the two, both estimated from the texts of the whole corpus. See Sánchez
and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016). What is left between them,
``-log p(entity | term)``, is the reader's remaining *doubt*. Thresholds are set on that, since it rests on the evidence
for the pair alone, and does not shrink as unrelated documents are added.

Only built-in functions are used, and the text of a document without personal data is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    first,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stockroute.llm.detectors import PII_DETECTORS, PiiDetector
from stockroute.llm.expressions import find_matches, text_or_empty
from stockroute.llm.spans import find_spans, drop_nested_spans, replace_spans
from stockroute.llm.spreading import skew_safe_lookup, pin_with_row_ids
from stockroute.operators.details import prefilter_details
from stockroute.operators.frames import spread, union_by_name
from stockroute.storage import materialize

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
TERM_PATTERN = f"[{TERM_CHARACTERS}]+"
CAPITALISED_TERM_PATTERN = rf"\p{{Lu}}(?<![{TERM_CHARACTERS}].)[{TERM_CHARACTERS}]*"

# The start of a text, line or sentence, and its first term. The full stop of a title ends no sentence.
HONORIFIC_PATTERN = r"(?:Mr|Mrs|Ms|Mx|Dr|Prof)\."
SENTENCE_START_PATTERN = rf"(?:\A|[.!?:…\n\r](?<!{HONORIFIC_PATTERN}))[^{TERM_CHARACTERS}]*+[{TERM_CHARACTERS}]*+"

GENERALISED, REMOVED = "generalised", "removed"


@dataclass(frozen=True)
class SanitisationPolicy:
    """What is protected, and up to how many bits of doubt a term is generalised, or even removed.

    Any term is judged if it comes with the entity in ``min_support`` different texts. On less evidence, every rare
    word of a document would seem to give its entities away. So there a term counts as if half a text more had it
    without the entity, and only names are generalised: terms that at least half of their documents in the corpus
    capitalise inside a sentence. A term must also tell ``min_gain`` bits, or else all common words would seem to give
    away an entity that most texts have.

    A generalised term becomes what ``taxonomy`` has as ``broader`` for that ``term``, or else a placeholder for a
    number, a name or a word.
    """

    detectors: Sequence[PiiDetector] = PII_DETECTORS
    generalise_up_to: float = 0.75
    remove_up_to: float = 0.05
    min_gain: float = 2.0
    min_support: int = 3
    taxonomy: DataFrame | None = None

    def verdict(self, shared_texts: Column, entity_share: Column) -> Column:
        """Whether a term that has ``term_texts`` and ``is_name`` is removed, or only generalised. Null if it stays."""
        supported = shared_texts >= self.min_support
        certainty = shared_texts / (
            col("term_texts") + when(supported, 0.0).otherwise(0.5)
        )
        telling = (certainty >= 2**-self.generalise_up_to) & (
            certainty >= entity_share * 2**self.min_gain
        )
        return when(
            telling & (supported | col("is_name")),
            supported & (certainty >= 2**-self.remove_up_to),
        )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text: str = "text",
) -> DataFrame:
    """Add the ``spans`` (``kind``, ``start``, ``end``) to hide, and the text without them as ``sanitised``.

    Detected spans come first, by detector and start, and those of different kinds may overlap. The kinds
    ``generalised`` and ``removed`` follow, for terms that disclose an entity of the same document.

    A text without personal data, null and empty ones included, has no spans and stays as it is. Every row is returned
    once, and copies of a text with personal data count as one text. A text of any length is searched whole, and the
    work on one with many entities is spread over the tasks. A term exactly at a threshold is hidden.
    """
    row = (
        col("row")
        .withField("spans", col("spans"))
        .withField("sanitised", col("sanitised"))
    )
    return _sanitise_rows(docs, policy, text).select(row.alias("row")).select("row.*")


def sanitise_texts(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text: str = "text",
) -> DataFrame:
    """The same rows and columns, with each text replaced by what ``sanitise`` makes of it."""
    row = col("row").withField(text, col("sanitised"))
    return _sanitise_rows(docs, policy, text).select(row.alias("row")).select("row.*")


def _sanitise_rows(docs: DataFrame, policy: SanitisationPolicy, text: str) -> DataFrame:
    """Each input ``row``, as a struct, with its ``spans`` and its ``sanitised`` text."""
    content = text_or_empty(text)
    is_exposed = reduce(
        or_, [detector.occurs(content) for detector in policy.detectors]
    )
    exposed = pin_with_row_ids(
        docs.where(is_exposed).select(
            struct("*").alias("row"),
            sha2(content, 256).alias("text_key"),
            concat(*[detector.spans(content) for detector in policy.detectors]).alias(
                "detected"
            ),
        )
    ).withColumn("text", col("row")[text])
    texts = _collect_text_entities(exposed)
    disclosing = _find_disclosing_terms(
        texts, docs.select(content.alias("text")), policy
    )
    exposed = skew_safe_lookup(
        exposed, _find_term_spans(texts, disclosing, policy), "text_key", "serial"
    )

    spans = transform(
        concat(
            "detected",
            _filter_spans_by_kind("outermost", GENERALISED),
            _filter_spans_by_kind("outermost", REMOVED),
        ),
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    masked = exposed.withColumn(
        "outermost", drop_nested_spans(concat("detected", coalesce("terms", array())))
    ).select(
        "row",
        spans.alias("spans"),
        replace_spans(col("text"), col("outermost")).alias("sanitised"),
    )
    return masked.union(docs.where(~is_exposed).select(struct("*"), array(), text))


def _filter_spans_by_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _hash_term(term: Column) -> Column:
    return xxhash64(lower(term))


def _hash_distinct_terms(terms: Column) -> Column:
    return array_distinct(transform(array_distinct(terms), _hash_term))


def _collect_text_entities(exposed: DataFrame) -> DataFrame:
    """Each distinct ``text`` with its number of ``copies`` and its ``entities``, of which the rarest is first.

    Entities that come in exactly the same texts have the same statistics, so they are treated as one. A mirrored list
    of a thousand addresses then costs as much as one address.
    """
    values = transform(
        "detected", lambda span: concat_ws(":", span["kind"], lower(span["value"]))
    )
    distinct = exposed.groupBy("text_key").agg(
        count("*").alias("copies"),
        first("text").alias("text"),
        first("detected").alias("detected"),
    )
    mentions = distinct.select(
        "text_key", explode(array_distinct(values)).alias("value")
    )
    counted = mentions.groupBy("value").agg(
        bit_xor(xxhash64("text_key")).alias("entity"), count("*").alias("entity_texts")
    )
    entities = (
        skew_safe_lookup(mentions, counted, "value", "text_key")
        .groupBy("text_key")
        .agg(
            sort_array(collect_set(struct("entity_texts", "entity"))).alias("entities")
        )
    )
    return materialize(distinct.drop("detected").join(entities, "text_key"))


def _find_candidate_terms(
    uses: DataFrame, corpus: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """The terms that would disclose an entity if all the texts with personal data that use them had the same one.

    No other term can disclose any, so only these few are ever paired with entities.
    """
    text, one = col("text"), lit(1).cast("long")
    inside_sentences = find_matches(
        regexp_replace(text, SENTENCE_START_PATTERN, " "), CAPITALISED_TERM_PATTERN
    )
    kinds = posexplode(
        array(
            _hash_distinct_terms(find_matches(text, TERM_PATTERN)),
            _hash_distinct_terms(inside_sentences),
        )
    )
    listed = corpus.select(kinds.alias("named", "terms"))
    everywhere = listed.selectExpr(
        "explode(terms) AS term", "1 - named AS docs", "named"
    )
    counted = (
        union_by_name([everywhere, uses.select("term", one.alias("exposed"), "copies")])
        .groupBy("term")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("docs", "named", "exposed", "copies")
            ]
        )
        .selectExpr(
            "term",
            "exposed",
            "docs - copies + exposed AS term_texts",
            "2 * named >= docs AS is_name",
        )
    )
    return materialize(
        counted.where(policy.verdict(col("exposed"), lit(0)).isNotNull()).drop(
            "exposed"
        )
    )


def _find_disclosing_terms(
    texts: DataFrame, corpus: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Each ``term`` of a text that discloses an entity there, and whether it is ``removed``."""
    (surplus,) = texts.agg(F.sum(col("copies") - 1)).first()
    text_count = max(corpus.count() - (surplus or 0), 1)
    uses = texts.select(
        "text_key",
        "copies",
        size("entities").alias("breadth"),
        col("entities")[0]["entity_texts"].alias("rarest"),
        _hash_distinct_terms(find_matches(col("text"), TERM_PATTERN)).alias("term"),
    ).withColumn("term", explode("term"))
    suspects = _find_candidate_terms(uses, corpus, policy)
    uses = materialize(prefilter_details(uses, suspects, "term").join(suspects, "term"))

    # Every term shares at least its own text with every entity of that text, which takes no pairing to see.
    alone = uses.select(
        "text_key",
        "term",
        policy.verdict(lit(1), col("rarest") / text_count).alias("removed"),
    )
    mentions = texts.select("text_key", inline("entities")).where(
        col("entity_texts") > 1
    )
    verdict = policy.verdict(
        col("shared_texts"), col("entity_texts") / text_count
    ).alias("removed")
    disclosing = materialize(
        _shared_texts(uses, mentions).select("term", "entity", verdict).dropna()
    )
    together = uses.join(disclosing, "term").join(
        mentions, ["text_key", "entity"], "left_semi"
    )
    found = alone.dropna().union(together.select(*alone.columns))
    return materialize(
        found.groupBy("text_key", "term").agg(bool_or("removed").alias("removed"))
    )


def _shared_texts(uses: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the texts that a term and an entity share, for at least all pairs that share more than one.

    Such a pair also meets outside the term's broadest text, the one with the most entities. So that text is only looked
    up for the pairs that were found elsewhere, and a directory of thousands of addresses is never paired out.
    """
    by_term = uses.groupBy("term", "term_texts", "is_name")
    broadest = materialize(
        by_term.agg(F.max(struct("breadth", "text_key"))["text_key"].alias("text_key"))
    )
    elsewhere = spread(
        uses.join(broadest, ["term", "text_key"], "left_anti"), "term", "text_key"
    )
    listed = mentions.groupBy("text_key").agg(
        collect_list(struct("entity", "entity_texts")).alias("entities")
    )
    return (
        skew_safe_lookup(
            elsewhere.select("text_key", "term"), listed, "text_key", "term"
        )
        .select("term", inline("entities"))
        .groupBy("term", "entity", "entity_texts")
        .count()
        .join(broadest, "term")
        .join(
            mentions.select("text_key", "entity", lit(1).alias("there")),
            ["text_key", "entity"],
            "left",
        )
        .withColumn("shared_texts", col("count") + coalesce("there", lit(0)))
    )


def _find_term_spans(
    texts: DataFrame, disclosing: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """For each text, the spans of all occurrences of its disclosing ``terms``."""
    value = col("span.value")
    occurrences = (
        texts.join(disclosing, "text_key", "left_semi")
        .select(
            "text_key", explode(find_spans(col("text"), TERM_PATTERN)).alias("span")
        )
        .withColumn("term", _hash_term(value))
        .join(disclosing, ["text_key", "term"])
    )
    broader = (
        when(value.rlike(r"\p{N}"), "[NUMBER]")
        .when(value.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    if policy.taxonomy is not None:
        known = policy.taxonomy.groupBy(_hash_term(col("term")).alias("term")).agg(
            F.min("broader").alias("broader")
        )
        occurrences = skew_safe_lookup(occurrences, known, "term", "text_key")
        broader = coalesce("broader", broader)

    removed = col("removed")
    span = (
        col("span")
        .withField("kind", when(removed, REMOVED).otherwise(GENERALISED))
        .withField("replacement", when(removed, "").otherwise(broader))
    )
    return occurrences.groupBy("text_key").agg(collect_list(span).alias("terms"))
