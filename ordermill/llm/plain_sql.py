"""Plain DuckDB SQL equivalents of the corpus jobs, where expressible; see :mod:`ordermill.functions.plain_sql`."""

import string

from ordermill.llm.queries import BLOCKED_WORDS, URL_RULES


def _lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _tokenize(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_lower('text')}, '{pattern}'), [])"


def _word_ngrams(size: int) -> str:
    return f"[array_to_string(words[i:i + {size - 1}], ' ') FOR i IN range(1, greatest(len(words) - {size - 2}, 2))]"


_WHITESPACE_TOKENS = _tokenize(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_TOKENS = _tokenize(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_URL_PART = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"

URL_VERDICTS = f"""
    WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
    parsed AS (SELECT page_id, {_lower(_URL_PART.format(1))} AS host, {_URL_PART.format(2)} AS path FROM pages)
    SELECT page_id, parsed.host, parsed.path, rules.host || rules.path AS rule,
           coalesce(rules.verdict, if(list_has_any(regexp_split_to_array(parsed.host, '[^a-z]+'),
                                                   {list(BLOCKED_WORDS)}), 'block', 'allow')) AS verdict
    FROM parsed LEFT JOIN rules
    ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest({_word_ngrams(5)}) AS shingle
        FROM (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents) WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    links AS (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
    reached(doc_id, member) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON member = one)
    SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
    windows AS (
        SELECT item_id::VARCHAR AS item_id, least(len(words), 13) AS size, unnest({_word_ngrams(13)}) AS run
        FROM (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words FROM benchmark) WHERE len(words) > 0),
    runs AS (
        SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
               unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM texts, (SELECT DISTINCT size FROM windows)),
    hits AS (SELECT doc_id, item_id, unnest(range(first, first + size)) AS hit FROM runs JOIN windows USING (size, run))
    SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
