"""DuckDB reference queries used to independently validate this package's jobs."""

REPEATED_LINES_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines),
    frequent AS (
        SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
        GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
    judged AS (
        SELECT *, coalesce(doc_id < keeper, false) AS goes
        FROM keyed LEFT JOIN frequent USING (key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
               AS kept_sha256
    FROM judged GROUP BY doc_id"""

HARD_NEGATIVES_SQL = """
    WITH usable AS (
        SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_same,
               list_dot_product(a.vector, b.vector)::BIGINT AS score
        FROM usable a JOIN usable b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0),
    positives AS (
        SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE is_same
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
    SELECT anchor_id, positive_id,
           row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT
               AS rank,
           vec_id AS negative_id, positive_score, score AS negative_score
    FROM positives JOIN scored USING (anchor_id)
    WHERE NOT is_same AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
    QUALIFY rank <= 10"""
