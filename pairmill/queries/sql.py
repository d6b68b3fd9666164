"""Subqueries and expressions shared by the SQL definitions."""

QUERY_TEXTS = """(
    SELECT qid, min(query) AS query FROM search_queries WHERE qid IS NOT NULL GROUP BY qid
)"""

PASSAGE_TEXTS = """(
    SELECT docid, min(passage) AS passage FROM passages WHERE docid IS NOT NULL GROUP BY docid
)"""

KNOWN_JUDGEMENTS = "(SELECT * FROM qrels WHERE qid IN (SELECT qid FROM search_queries))"

LABELLED_TEXTS = (
    "(SELECT * FROM labelled_pairs WHERE text IS NOT NULL AND label IS NOT NULL)"
)

CLASSIFIED = (
    "(SELECT * FROM scored_pairs WHERE label IN (0, 1) AND prediction IN (0, 1))"
)

TOKENS = "regexp_extract_all(lower(text), '[a-z0-9_]+')"

CONFUSION_CELLS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn
"""


def explode_terms(documents: str) -> str:
    """Build a subquery with one row per `term` occurrence in `documents`, excluding stop words."""
    return f"""(
        SELECT * FROM (SELECT * EXCLUDE (text), unnest({TOKENS}) AS term FROM {documents})
        WHERE term NOT IN (SELECT lower(word) FROM stop_words)
    )"""


def idf(documents: str) -> str:
    """Build the IDF expression for a term with document frequency `df` in `documents`."""
    return f"if(df >= 2, ln(((SELECT count(*) FROM {documents}) + 1) / (df + 1)), 0)"


VOCABULARY = f"""(
    SELECT *, {idf(LABELLED_TEXTS)} AS idf
    FROM (
        SELECT term, count(DISTINCT (qid, docid)) AS df, count(*) AS occurrences
        FROM {explode_terms(LABELLED_TEXTS)} GROUP BY term
    )
)"""

TOKENIZED_PAIRS = f"""(
    SELECT *, list_filter(tokens, lambda token: NOT list_contains(stop_list, token)) AS terms
    FROM (
        SELECT *, {TOKENS} AS tokens,
               (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
        FROM labelled_pairs
    )
)"""
