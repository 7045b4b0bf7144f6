WITH texts AS (
    SELECT id, lower(unnest(sections).section_text) AS text
    FROM (SELECT DISTINCT ON (id, version) * FROM clinical_reports)
),
words AS (
    SELECT word, count(*) AS occurrences, count(DISTINCT id) AS reports
    FROM (SELECT id, unnest(regexp_extract_all(text, '\pL+')) AS word FROM texts)
    GROUP BY word
)
-- DuckDB measures the distance in bytes. The terms are ASCII, so any other letter may stand as one byte.
SELECT term, word, levenshtein(term, regexp_replace(word, '[^a-z]', '#', 'g'))::int AS distance, occurrences,
       reports
FROM (SELECT *, unnest(['diabetes', 'insulina', 'hipoacusia', 'endoftalmitis']) AS term FROM words)
WHERE distance <= 2
