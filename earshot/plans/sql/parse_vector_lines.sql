-- Every line of both vector files with its status and, if it is ok, its vector.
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
)
SELECT
    source,
    line_no,
    CASE
        WHEN len(numbers) = len(items) THEN if(len(items) = 20, 'ok', 'wrong_length')
        ELSE 'malformed'
    END AS status,
    CASE WHEN status <> 'malformed' THEN len(items)::INTEGER END AS dims,
    CASE WHEN status = 'ok' THEN numbers END AS vector
FROM decoded
