WITH pieces AS (
    SELECT row_id, generate_subscripts(string_split(amenities, ','), 1) AS mention,
        regexp_replace(
            unnest(string_split(amenities, ',')),
            '^[\t-\r\x1c-\x1f\x85\pZ\[\]''"]+|[\t-\r\x1c-\x1f\x85\pZ\[\]''"]+$', '', 'g'
        ) AS piece
    FROM ${silver_history}
)
SELECT row_id, lower(piece) AS amenity,
    row_number() OVER (PARTITION BY row_id ORDER BY min(mention))::INT AS list_position
FROM pieces
WHERE piece NOT IN ${null_token_list}
GROUP BY row_id, lower(piece)
