"""DuckDB equivalents of the corpus queries that can be fully or partially expressed in SQL."""

import string


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_NORMALIZED_DOCS = f"""SELECT doc_id, {_ascii_lower_sql("coalesce(text, '')")} AS text FROM documents"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size, doc_id = keep_id AS kept,
       sha256(text) AS text_sha256
FROM ({_NORMALIZED_DOCS}) WINDOW equals AS (PARTITION BY text)"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_NORMALIZED_DOCS})),
sets AS (SELECT doc_id, list_distinct([array_to_string(words[place + 1 : place + 5], ' ')
                                       FOR place IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
         FROM worded),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
          GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (SELECT doc_id, doc_id FROM sets
                            UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

_URL_REGEX_ARGS = "coalesce(url, ''), '://([^/?#]*)([^?#]*)'"

URL_RULES = f"""
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM (SELECT page_id, {_ascii_lower_sql(f"regexp_extract({_URL_REGEX_ARGS}, 1)")} AS host, regexp_extract({_URL_REGEX_ARGS}, 2) AS path FROM pages)
LEFT JOIN (VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/'))
          rules(domain, prefix) ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path"""
