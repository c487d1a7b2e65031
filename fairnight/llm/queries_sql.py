"""Unoptimized DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
    WITH texts AS (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark),
    worded AS (
        SELECT side, id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts),
    windows AS (
        SELECT DISTINCT id AS item_id, width,
               unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
        FROM (SELECT *, least(len(words), 13) AS width FROM worded WHERE side = 'item' AND len(words) > 0)),
    runs AS (
        SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS start,
               unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
        FROM worded, (SELECT DISTINCT width FROM windows) WHERE side = 'document'),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
        FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (run))
        GROUP BY doc_id)
    SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM worded LEFT JOIN hits ON id = hits.doc_id WHERE side = 'document'"""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, first_page, NULL) AS refers_to
    FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
                 min(page_id) OVER (PARTITION BY payload) AS first_page,
                 payload_bytes >= 100 AND page_id > first_page AS is_revisit
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

SIMILARITY_CLASSES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS run
        FROM worded WHERE len(words) > 0),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (run) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
        WHERE 100 * common >= 90 * (a.size + b.size - common)),
    reached AS (
        SELECT doc_id, doc_id AS one FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links USING (one))
    SELECT doc_id, size AS n_shingles, min(one) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""

_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

FIRST_OCCURRENCES = r"""
    WITH worded AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
               unnest([array_to_string(words[i : i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS run
        FROM worded),
    later AS (
        SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1),
    repeated AS (
        SELECT doc_id, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS passage
        FROM (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place
              FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1))),
    kept AS (
        SELECT doc_id, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS text
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
        ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM later) USING (doc_id, place)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(size, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256,
           doc_id IN (SELECT doc_id FROM repeated GROUP BY doc_id, passage HAVING count(*) > 50) AS has_long_repeat
    FROM worded LEFT JOIN kept USING (doc_id)"""

BENCHMARK_SEARCH = f"""
    WITH postings AS MATERIALIZED (
        SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents) GROUP BY ALL),
    lengths AS (
        SELECT doc_id, sum(tf)::BIGINT AS n, count(*) OVER () AS documents, sum(n) OVER ()::BIGINT AS terms
        FROM postings GROUP BY doc_id),
    scores AS (
        SELECT item_id, doc_id, sum(
            floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * documents // terms))))::BIGINT AS score
        FROM (SELECT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark)
        JOIN (SELECT term, count(*) AS df FROM postings GROUP BY term) USING (term)
        JOIN postings USING (term) JOIN lengths USING (doc_id)
        GROUP BY ALL)
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10"""
