WITH typed AS (
    SELECT card_id, disp_id, nullif(regexp_replace(card_type, '^[\s\v\xA0]+|[\s\v\xA0]+$', '', 'g'), '') AS card_type,
           try_strptime('19' || regexp_extract(issued, '^[\s\v\xA0]*([0-9]{6})', 1), '%Y%m%d')::DATE AS issued_date
    FROM (SELECT disp_id, unnest(cards, recursive := true) FROM raw_holders)
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
