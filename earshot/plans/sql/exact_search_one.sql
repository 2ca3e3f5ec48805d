-- The 500 best corpus lines for the first valid query.
WITH lines AS (
    SELECT 'query' AS source, line_no, features FROM query_lines
    UNION ALL
    SELECT 'corpus', line_no, features FROM corpus_lines
),
decoded AS (
    SELECT
        source,
        line_no,
        string_split(regexp_extract(features, '^ *\[(.*)\] *$', 1), ',') AS items,
        [
            try_cast(item AS FLOAT) FOR item IN items
            IF regexp_full_match(item, ' *-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(item AS FLOAT))
        ] AS numbers
    FROM lines
),
queries AS (
    SELECT line_no AS query_line, numbers::DOUBLE[] AS vector
    FROM decoded
    WHERE source = 'query' AND len(items) = 20 AND len(numbers) = 20
    ORDER BY line_no
    LIMIT 1
),
corpus AS (
    SELECT line_no AS corpus_line, numbers::DOUBLE[] AS vector
    FROM decoded
    WHERE source = 'corpus' AND len(items) = 20 AND len(numbers) = 20
),
scores AS (
    SELECT query_line, corpus_line, list_dot_product(queries.vector, corpus.vector) AS score
    FROM queries, corpus
)
SELECT
    query_line,
    row_number() OVER (PARTITION BY query_line ORDER BY score DESC, corpus_line)::INTEGER AS pos,
    corpus_line,
    score
FROM scores
QUALIFY pos <= 500
