"""Reference implementations of the deduplication jobs in DuckDB SQL, over a `documents` view.

The queries compare text rather than hashes, favour readability over performance, and assume
unique document ids.
"""

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORDS_SQL = f"regexp_extract_all(coalesce({{}}, ''), '[^{_WHITESPACE_CHARS}]+')"
_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda start: array_to_string(words[start : start + 4], ' ')
    )) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER_SQL.format("text"))} AS words FROM documents)
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(target) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

_STRIPPED_LINE_SQL = (
    f"regexp_replace(line, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"
)

COMMON_LINE_REMOVAL = f"""
WITH lines AS (
    SELECT *, {_ASCII_LOWER_SQL.format(_STRIPPED_LINE_SQL)} AS line_key
    FROM (
        SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS pieces FROM documents)
    )
),
common AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM lines
    WHERE length(line_key) >= 40
    GROUP BY line_key
    HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY line_no) FILTER (keeper IS NULL OR doc_id = keeper), ''
    )) AS kept_sha256
FROM lines LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS word_no
    FROM (SELECT doc_id, {_WORDS_SQL.format("text")} AS found FROM documents)
),
passages AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM words
),
repeats AS (
    SELECT doc_id, word, word_no,
        len(passage) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS starts_repeat
    FROM passages
),
judged AS (
    SELECT *, bool_or(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN 12 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
