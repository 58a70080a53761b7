"""SQL statements, in DuckDB's dialect, of the corpus reports that SQL can express. The tests hold the jobs to them."""

from stockroute.llm.quality import STOP_WORDS

_STOP_WORD_LIST = ", ".join(
    f"'{form}'" for word in sorted(STOP_WORDS) for form in (word, word.capitalize())
)

QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM repeated r WHERE r.doc_id = t.doc_id) AS n_repeat_words,
        (SELECT count(*) FROM placed p WHERE p.doc_id = t.doc_id AND word IN ({_STOP_WORD_LIST})) AS n_stop_words,
        len(lines) AS n_lines,
        len([l FOR l IN lines IF regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')]) AS n_bullets,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[\x20\x09-\x0D]*$'))) AS n_ellipses
    FROM texts t
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'n_words' END,
        CASE WHEN n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'mean_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols_per_word' END,
        CASE WHEN n_words = 0 OR 100 * n_stop_words < 3 * n_words THEN 'stop_word_share' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_word_share' END,
        CASE WHEN n_lines = 0 OR n_words < 3 * n_lines THEN 'words_per_line' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'duplicate_line_share' END,
        CASE WHEN 10 * n_bullets > 9 * n_lines THEN 'bullet_line_share' END,
        CASE WHEN 10 * n_ellipses > 3 * n_lines THEN 'ellipsis_line_share' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), vocabulary AS (
    SELECT lang, term,
        1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS lang_share
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), counts AS (
    SELECT lang, source, term, lang_share, count(doc) AS seen
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (seen + 5) // sum(seen + 5) OVER (PARTITION BY lang, source) AS share
    FROM counts
), findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(p.share - q.share)), 0) AS value
    FROM sources a
    JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares p ON p.lang = a.lang AND p.source = a.source
    LEFT JOIN shares q ON q.lang = b.lang AND q.source = b.source AND q.term = p.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, share - lang_share FROM shares WHERE seen > 0 AND share > lang_share
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
"""

_ASSIGNMENT_CTE = """nearest_{0} AS MATERIALIZED (
    SELECT vec_id, point, cluster, centroid,
        list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(point, centroid)]) AS distance
    FROM points, centroids_{0}
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
)"""

_CENTROID_UPDATE_CTE = """centroids_{1} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids_{0} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY dimension) AS moved
        FROM (
            SELECT cluster, dimension, floor(sum(point[dimension]) / count(*))::BIGINT AS mean
            FROM nearest_{0}, range(1, 65) dimensions(dimension) GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster)
)"""

_ITERATION_CTES = ", ".join(
    f"{_ASSIGNMENT_CTE}, {_CENTROID_UPDATE_CTE}".format(done, done + 1)
    for done in range(5)
)

EMBEDDING_CLUSTERS_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY sha256('2:' || vec_id) NULLS LAST, point) - 1 AS place
    FROM (
        SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
        FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
    )
), centroids_0 AS (
    SELECT place::INTEGER AS cluster, point AS centroid FROM points WHERE place < 40
), {_ITERATION_CTES}, {_ASSIGNMENT_CTE.format(5)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia, (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM nearest_5
"""
