"""DuckDB reference queries for selected corpus jobs, run against a ``documents`` view."""

EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

# Covers the counts and base rules of the quality checks. The calibrated rules are not included.
BASE_QUALITY_COUNTS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
        FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1)
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts
    LEFT JOIN (SELECT doc_id, count(DISTINCT covered) AS n_covered FROM repeated GROUP BY ALL) USING (doc_id)"""
