WITH forms AS (
    SELECT row_id,
        regexp_replace(listed_date_raw, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS written,
        '(?i:jan(uary)?|feb(ruary)?|mar(ch)?|apr(il)?|may|june?|july?|aug(ust)?|sep(tember)?|oct(ober)?|nov(ember)?|dec(ember)?)'
            AS month_name,
        CASE WHEN coalesce(written, '') = '' THEN 'missing'
            WHEN regexp_full_match(written, '(?s)\d{4}-\d\d?-\d\d?([T ].*)?') THEN 'iso'
            WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN 'slash'
            WHEN regexp_full_match(written, '\d{8}') THEN 'compact'
            WHEN regexp_full_match(written, '\d\d? ' || month_name || ' \d{4}') THEN 'day_month'
            WHEN regexp_full_match(written, month_name || ' \d\d?, \d{4}') THEN 'month_day'
            ELSE 'unparsed' END AS form
    FROM bronze_rentals
),
dates AS (
    SELECT row_id, form, CASE form
        WHEN 'iso' THEN try_strptime(regexp_extract(written, '^[\d-]+'), '%Y-%m-%d')
        WHEN 'slash' THEN try_strptime(written, '%d/%m/%Y')
        WHEN 'compact' THEN try_strptime(written, '%Y%m%d')
        WHEN 'day_month' THEN try_strptime(written, ['%d %B %Y', '%d %b %Y'])
        WHEN 'month_day' THEN try_strptime(written, ['%B %d, %Y', '%b %d, %Y'])
    END::DATE AS found
    FROM forms
)
SELECT row_id,
    if(form IN ('missing', 'unparsed') OR year(found) >= 1, form, 'impossible') AS date_form,
    CASE WHEN year(found) >= 1 THEN found END AS listed_date
FROM dates
