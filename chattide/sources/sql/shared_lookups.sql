-- Each collector's lookup, with its entries if it succeeded.
SELECT *,
    CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END
    END AS items
FROM collectors
