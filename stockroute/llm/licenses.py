"""Find license wording in documents by diagonal voting, even where it has been reflowed or edited.

Every run of a few words is hashed and joined to the places where the templates have it. A hit votes for its
*diagonal*, its place in the document minus its place in the template. An intact copy puts all votes on one diagonal,
and each inserted or deleted word moves the rest to the next, so neighbouring diagonals are merged. A span with enough
votes is then verified by its edit distance in words. See Wilbur and Lipman, "Rapid similarity searches of nucleic acid
and protein data banks" (1983), and Jokinen and Ukkonen, "Two algorithms for approximate string matching in static
texts" (1991).

Only built-in functions are used. The hits are shuffled, but a text without a candidate span hardly ever is.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    decode,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    isnull,
    least,
    levenshtein,
    lit,
    lpad,
    max_by,
    min_by,
    posexplode,
    regexp_count,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from stockroute.llm.expressions import (
    bisect_left,
    indices,
    let,
    find_matches,
    text_or_empty,
)
from stockroute.llm.license_texts import KNOWN_LICENSES, create_templates_df
from stockroute.llm.spreading import bloom_filtered_lookup
from stockroute.storage import materialize

# ASCII letters and digits, and everything outside ASCII. Java looks single characters up in a table, which is over ten
# times faster than trying the same ones as ranges.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
NGRAM_SIZE = 3

# Templates are broadcast if they have been counted to have no more words than this in all.
MAX_BROADCAST_WORDS = 1_000_000

# For its edit distance a passage is spelled with one character a word, taken from this code point upwards.
FIRST_CODE_POINT = 0x10000

# Votes cannot see an edit beyond the outermost of them, so each end of an edited span is tried this far to either side.
MAX_BOUNDARY_SHIFT_WORDS = 8


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    *,
    gram_words: int = NGRAM_SIZE,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, and in ``licenses`` every verified span, in order of start and then template name.

    A span has its ``start`` and exclusive ``end``, counted in words from 0, the ``template`` with its ``label``, and a
    ``score``. ``templates`` has the columns of ``Template``, and defaults to the known licenses. Their names must
    differ, and each needs at least ``gram_words`` words. Punctuation and the case of A to Z do not matter.

    A template that must stand word for word is reported at every place. Of the others, where several fit the same
    passage only the one that agrees with it most is, or all that tie.

    Every row is returned once, repeated ones too, and ids play no part. A null or empty text has no words and no spans.
    A text of any length is searched whole.
    """
    known = _compile_templates(
        (
            create_templates_df(docs.sparkSession, KNOWN_LICENSES)
            if templates is None
            else templates
        ),
        gram_words,
    )
    rows = docs.select(
        struct("*").alias("row"),
        unhex(sha2(text_or_empty(text), 256)).alias("text_key"),
    )
    content = text_or_empty(f"row.{text}")
    grams = _explode_ngrams(
        rows.select("text_key", _words(content).alias("words")), gram_words
    )
    candidates = _find_candidates(grams, known, gram_words)

    spans = when(isnull("candidates"), array()).otherwise(
        _suppress_overlapping_spans(_verify_candidates(content, col("candidates")))
    )
    row = (
        col("row")
        .withField("n_words", col("n_words"))
        .withField("licenses", col("licenses"))
    )
    scanned = bloom_filtered_lookup(
        rows, candidates, "text_key", col("row").cast("string")
    ).select(
        "row",
        regexp_count(content, lit(WORD_PATTERN)).cast("long").alias("n_words"),
        spans.alias("licenses"),
    )
    return scanned.select(row.alias("row")).select("row.*")


def _words(text: Column) -> Column:
    return find_matches(translate(text, ascii_uppercase, ascii_lowercase), WORD_PATTERN)


def _explode_ngrams(rows: DataFrame, size: int) -> DataFrame:
    """In the place of ``words``, a row for each run of ``size`` of them, with its ``place`` and its hash ``gram``."""
    count = greatest(F.size("words") - size + 1, lit(0))
    runs = arrays_zip(
        *[F.slice("words", shift + 1, count).alias(str(shift)) for shift in range(size)]
    )
    others = [name for name in rows.columns if name != "words"]
    placed = rows.select(*others, posexplode(runs).alias("place", "run"))
    return placed.select(*others, "place", xxhash64("run").alias("gram"))


def _encode_words_as_chars(words: Column, vocabulary: Column) -> Column:
    """One character for each word. All words outside ``vocabulary`` share one."""
    codes = transform(
        words,
        lambda word: lpad(
            F.hex(array_position(vocabulary, word) + FIRST_CODE_POINT), 8, "0"
        ),
    )
    return decode(unhex(array_join(codes, "")), "UTF-32")


def _compile_templates(templates: DataFrame, gram_words: int) -> DataFrame:
    """The stored templates with their ``words``, their ``length`` and ``slack``, the number of edits that they allow.

    The slack is held to what leaves one run of words intact, since a passage without any could get no vote.
    """
    length = F.size("words")
    allowed = floor(length * (1 - col("min_score").cast("decimal(7,6)")))
    slack = greatest(
        least(coalesce(allowed, lit(0)), floor(length / gram_words) - 1), lit(0)
    )
    worded = templates.withColumn("words", _words(text_or_empty("text")))
    return materialize(
        worded.select(
            col("name").alias("template"),
            "label",
            "words",
            length.alias("length"),
            slack.alias("slack"),
        )
    )


def _find_candidates(grams: DataFrame, known: DataFrame, gram_words: int) -> DataFrame:
    """For each text that has any, its ``candidates``: templates with the ``spans`` that got enough votes for them."""
    count, names, shortest, words = known.agg(
        F.count("*"), count_distinct("template"), F.min("length"), F.sum("length")
    ).first()
    if names < count or (count and shortest < gram_words):
        raise ValueError(
            f"Every template needs a name of its own and at least {gram_words} words"
        )
    sent = broadcast if (words or 0) <= MAX_BROADCAST_WORDS else lambda table: table

    index = _explode_ngrams(known.drop("label"), gram_words).withColumnRenamed(
        "place", "offset"
    )
    # Equal texts cast the same votes, so a diagonal holds at most one offset for each word of its template.
    diagonals = (
        grams.join(sent(index), "gram")
        .groupBy(
            "text_key",
            "template",
            "length",
            "slack",
            (col("place") - col("offset")).alias("diagonal"),
        )
        .agg(collect_set("offset").alias("offsets"))
    )
    spans = (
        _merge_diagonals(diagonals, gram_words)
        .groupBy("text_key", "template")
        .agg(collect_set("span").alias("spans"))
    )
    candidate = struct(*known.columns, "spans")
    return (
        spans.join(sent(known), "template")
        .groupBy("text_key")
        .agg(collect_list(candidate).alias("candidates"))
    )


def _merge_diagonals(diagonals: DataFrame, gram_words: int) -> DataFrame:
    """The ``span`` of each band of neighbouring diagonals that has as many votes as a match must have.

    A match has its votes on ``slack + 1`` consecutive diagonals at most. Bands are twice as wide and overlap by half,
    so one of them holds it whole. An edit spoils at most ``gram_words`` votes, which gives the number to ask for. The
    span starts where the band's first vote puts the template's start, and ends where its last one puts the end.
    """
    cell = floor(col("diagonal") / (col("slack") + 1))
    votes = F.size("offsets")
    bands = when(col("slack") == 0, array(cell)).otherwise(array(cell - 1, cell))
    start = min_by("diagonal", struct(array_min("offsets"), -votes, "diagonal"))
    end = max_by("diagonal", struct(array_max("offsets"), votes, "diagonal")) + col(
        "length"
    )
    span = struct(greatest(start, lit(0)).alias("start"), end.alias("end"))
    return (
        diagonals.withColumn("band", explode(bands))
        .groupBy("text_key", "template", "length", "slack", "band")
        .agg(F.sum(votes).alias("votes"), span.alias("span"))
        .where(col("votes") > col("length") - gram_words * (col("slack") + 1))
    )


def _verify_candidates(text: Column, candidates: Column) -> Column:
    """The candidate spans whose words are within their template's slack of its words."""

    def of_template(words: Column, known: Column) -> Column:
        vocabulary = known["words"]

        def checked(span: Column, wanted: Column) -> Column:
            def edits(start: Column, end: Column) -> Column:
                # Inside an array function, a slice would copy all words of the text for every span.
                passage = transform(
                    indices(end - start), lambda step: words[start + step]
                )
                return levenshtein(_encode_words_as_chars(passage, vocabulary), wanted)

            def labelled(found: Column) -> Column:
                return struct(
                    *[found[name].alias(name) for name in ("start", "end")],
                    *[
                        known[name].alias(name)
                        for name in ("template", "label", "length", "slack")
                    ],
                    found["edits"].alias("edits"),
                )

            return let(
                _refine_span_boundaries(span, F.size(words), known["slack"], edits),
                labelled,
            )

        def all_checked(wanted: Column) -> Column:
            return transform(known["spans"], lambda span: checked(span, wanted))

        return F.filter(
            let(_encode_words_as_chars(vocabulary, vocabulary), all_checked),
            lambda span: span["edits"] <= span["slack"],
        )

    def of_all_templates(words: Column) -> Column:
        return flatten(transform(candidates, lambda known: of_template(words, known)))

    return let(_words(text), of_all_templates)


def _refine_span_boundaries(
    span: Column,
    n_words: Column,
    slack: Column,
    edits: Callable[[Column, Column], Column],
) -> Column:
    """Move first the span's start and then its end to the nearest place with the fewest ``edits``."""

    def measured(found: Column, start_shift: Column, end_shift: Column) -> Column:
        start = greatest(found["start"] + start_shift, lit(0)).cast("long")
        end = least(found["end"] + end_shift, n_words).cast("long")
        moved = F.abs(start_shift + end_shift).cast("long")
        return struct(
            edits(start, end).alias("edits"),
            moved.alias("moved"),
            start.alias("start"),
            end.alias("end"),
        )

    def improved(found: Column, at_end: Column) -> Column:
        reach = least(found["edits"], slack.cast("int"), lit(MAX_BOUNDARY_SHIFT_WORDS))
        tried = transform(
            sequence(-reach, reach),
            lambda by: measured(found, by * (1 - at_end), by * at_end),
        )
        return when(reach == 0, found).otherwise(array_min(tried))

    return aggregate(lit([0, 1]), measured(span, lit(0), lit(0)), improved)


def _suppress_overlapping_spans(verified: Column) -> Column:
    """Leave out each tolerant span that shares over half of itself with a better one, and put the rest in order."""

    def agreement(span: Column) -> Column:
        return span["length"] - 2 * span["edits"]

    def beats(rival: Column, span: Column, is_earlier: Column) -> Column:
        shared = least(rival["end"], span["end"]) - greatest(
            rival["start"], span["start"]
        )
        is_twin = (
            (agreement(rival) == agreement(span))
            & (rival["template"] == span["template"])
            & is_earlier
        )
        return (2 * shared > span["end"] - span["start"]) & (
            (agreement(rival) > agreement(span)) | is_twin
        )

    def unbeaten(ordered: Column) -> Column:
        """A span is compared only with those that start near enough to reach it."""

        def stands(span: Column, place: Column, known: Column) -> Column:
            first, end = (
                bisect_left(known["starts"], at)
                for at in (span["start"] - known["longest"], span["end"])
            )
            return ~exists(
                sequence(first, end - 1),
                lambda other: beats(ordered[other], span, other < place),
            )

        longest = array_max(
            transform(ordered, lambda span: span["end"] - span["start"])
        )
        bounds = struct(ordered["start"].alias("starts"), longest.alias("longest"))
        return let(
            bounds,
            lambda known: F.filter(
                ordered, lambda span, place: stands(span, place, known)
            ),
        )

    def reported(span: Column) -> Column:
        score = ((span["length"] - span["edits"]) / span["length"]).alias("score")
        return struct(
            *[span[name].alias(name) for name in ("start", "template", "end", "label")],
            score,
        )

    def chosen(spans: Column) -> Column:
        tolerant = let(
            sort_array(F.filter(spans, lambda span: span["slack"] > 0)), unbeaten
        )
        return concat(F.filter(spans, lambda span: span["slack"] == 0), tolerant)

    return sort_array(transform(let(verified, chosen), reported))
