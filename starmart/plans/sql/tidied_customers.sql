-- Every customer row with tidy text.
WITH tidied AS (
    SELECT customer_id, src_seq, (name, city, country) AS raw,
           nullif(trim(regexp_replace(
               COLUMNS(['name', 'city', 'country']), '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' '), '')
    FROM src_customer
)
SELECT * EXCLUDE (raw), raw IS DISTINCT FROM (name, city, country) AS changed FROM tidied
