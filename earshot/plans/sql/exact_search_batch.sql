-- The 500 best corpus lines for every valid query, by scoring all of them.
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
),
corpus AS (
    SELECT line_no AS corpus_line, numbers::DOUBLE[] AS vector
    FROM decoded
    WHERE source = 'corpus' AND len(items) = 20 AND len(numbers) = 20
),
scores AS NOT MATERIALIZED (
    SELECT query_line, corpus_line, list_dot_product(queries.vector, corpus.vector) AS score
    FROM queries, corpus
),
bars AS (
    SELECT query_line, list_last(max(score, 500)) AS bar FROM scores GROUP BY query_line
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY query_line ORDER BY score DESC, corpus_line) AS pos
    FROM scores
    JOIN bars USING (query_line)
    WHERE score >= bar
    QUALIFY pos <= 500
)
SELECT
    query_line,
    coalesce(list(corpus_line ORDER BY pos) FILTER (pos IS NOT NULL), []) AS neighbors,
    max(score) AS best_score,
    min(score) AS last_score
FROM queries
LEFT JOIN best USING (query_line)
GROUP BY query_line
