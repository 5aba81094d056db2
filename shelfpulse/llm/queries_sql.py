"""Brute-force DuckDB SQL reference implementations of the corpus queries.

The queries use all-pairs comparisons, so they are only suitable for small tables with unique ids.
"""

import string

from shelfpulse.llm.secret_scan import BASE_RULES, DEFAULT_RULES, Rule

_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = (
    f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TERM_PATTERN = r"'[a-z0-9\x{80}-\x{10FFFF}]+'"

_COMPONENTS_CTE = """
reached AS (
    SELECT one, other FROM links
    UNION SELECT reached.one, links.other FROM reached JOIN links ON reached.other = links.one
),
components AS (SELECT one, min(other) AS smallest FROM reached GROUP BY one)
"""

MINHASH_NEAR_DEDUP = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents
),
starts AS (
    SELECT *, unnest(generate_series(1, greatest(len(words) - 4, least(len(words), 1)))) AS place
    FROM split
),
shingles AS (SELECT DISTINCT doc_id, words[place:place + 4] AS shingle FROM starts),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
LEFT JOIN components ON one = doc_id
"""

EMBEDDING_NEAR_DEDUP = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, len(embedding) AS width, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_or([x != 0 FOR x IN embedding])
        AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
pairs AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other, a.vector, b.vector AS other_vector
    FROM usable a JOIN usable b USING (label, width)
),
links AS (SELECT one, other FROM pairs WHERE list_cosine_similarity(vector, other_vector) >= 0.98),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id AND other != vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON one = vec_id
"""

BM25_TOP_K = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_TERM_PATTERN}) AS terms FROM documents),
sized AS (SELECT *, len(terms) / avg(len(terms)) OVER () AS size FROM split),
postings AS (
    SELECT doc_id, term, size, count(*) AS frequency
    FROM (SELECT doc_id, size, unnest(terms) AS term FROM sized)
    GROUP BY ALL
),
weights AS (
    SELECT term, ln(1 + ((SELECT count(*) FROM split) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
    FROM postings GROUP BY term
),
gains AS (
    SELECT doc_id, term, idf * 2.2 * frequency / (frequency + 1.2 * (0.25 + 0.75 * size)) AS gain
    FROM postings JOIN weights USING (term)
),
scores AS (
    SELECT asked.doc_id AS query_id, gains.doc_id, round(sum(gain), 6) AS score
    FROM postings asked JOIN gains USING (term)
    WHERE asked.doc_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, doc_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 10
"""

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
windows AS (
    SELECT doc_id, place, array_to_string(words[place:place + 49], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, len(words) - 49)) AS place FROM split)
),
repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256({_TEXT}) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def _format_rule_row(rule_index: int, rule: Rule) -> str:
    patterns = f"$re${rule.pattern}$re$, $re${rule.confirm or rule.pattern}$re$"
    return f"({rule_index}, '{rule.kind}', {rule in BASE_RULES}, {patterns})"


SECRET_FINDINGS = f"""
WITH rules (number, kind, is_base, pattern, confirm) AS (
    VALUES {", ".join(_format_rule_row(*indexed_rule) for indexed_rule in enumerate(DEFAULT_RULES))}
),
split AS (
    SELECT doc_id, rules.*, regexp_extract_all(text, pattern) AS found,
        regexp_split_to_array(text, pattern) AS gaps
    FROM documents JOIN rules ON regexp_matches(text, pattern)
),
matches AS (
    SELECT * EXCLUDE (found, gaps), unnest(found) AS secret, unnest(gaps) AS gap,
        generate_subscripts(gaps, 1) AS turn
    FROM split
),
spans AS (
    SELECT *, sum(length(gap || secret)) OVER (PARTITION BY doc_id, kind ORDER BY turn) AS stop,
        stop - length(secret) AS start, concat_ws(':', kind, start, stop) AS span
    FROM matches
    QUALIFY regexp_full_match(secret, confirm)
)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(span ORDER BY start, number) FILTER (is_base), '')) AS base_sha256,
    coalesce(string_agg(span ORDER BY start, number), '') AS spans
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""
