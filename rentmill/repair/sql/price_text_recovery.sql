WITH parsed AS (
    SELECT row_id,
        regexp_replace(
            translate(price_display_raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[\t-\r\x1c-\x1f\x85\pZ$,]', '', 'g'
        ) AS rest,
        regexp_extract(
            rest,
            '^(\d{1,12}(?:\.\d+)?)(?:-(\d{1,12}(?:\.\d+)?))?(?:pw|p/w|/week|perweek|(pcm|/month|permonth))?$',
            ['low', 'high', 'monthly']
        ) AS price
    FROM bronze_rentals
)
SELECT row_id,
    CASE WHEN coalesce(rest, '') = '' THEN 'missing' WHEN coalesce(price.low, '') = '' THEN 'unparsed'
        WHEN price.monthly <> '' THEN 'monthly' ELSE 'weekly' END AS price_form,
    list_avg([TRY_CAST(price.low AS DOUBLE), TRY_CAST(price.high AS DOUBLE)])
        * if(price_form = 'monthly', 12, 1) / if(price_form = 'monthly', 52, 1) AS weekly_rent,
    (price.high <> '') IS TRUE AS is_range
FROM parsed
