WITH spellings AS (
    SELECT category, count(*) AS n_rows, sum(amount)::DECIMAL(22, 2) AS amount_total,
           lower(trim(regexp_replace(category, '[\s\v]+', ' ', 'g'), ' ')) AS normalized
    FROM retail_transactions GROUP BY category
), common AS (
    SELECT normalized AS label, sum(n_rows) AS n_label FROM spellings WHERE normalized <> ''
    GROUP BY normalized HAVING 100 * n_label >= (SELECT count(*) FROM retail_transactions)
), compared AS (
    -- DuckDB counts bytes, so each pair is first rewritten in an ASCII alphabet of its own.
    SELECT category, label, n_label,
           array_to_string(list_distinct(string_split(normalized || label, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS plain,
           levenshtein(translate(normalized, letters, plain), translate(label, letters, plain))::INT AS distance
    FROM spellings JOIN common ON abs(length(normalized) - length(label)) <= 2
)
SELECT spellings.*, label AS suggested, distance
FROM spellings LEFT JOIN (SELECT * FROM compared WHERE distance <= 2) USING (category)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY distance, n_label DESC, label) = 1
