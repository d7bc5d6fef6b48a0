-- Every customer row after the spelling, bounds and missing-text rules.
SELECT customer_id, src_seq, coalesce(t.name, 'UNKNOWN') AS name, coalesce(t.city, 'UNKNOWN') AS city,
       coalesce(spelling, t.country, 'UNKNOWN') AS country,
       CASE WHEN t.credit_limit < 0 THEN 0 WHEN t.credit_limit > 25000 THEN 25000
            ELSE t.credit_limit END AS credit_limit,
       (t.name IS NULL)::INT + (t.city IS NULL)::INT + (t.country IS NULL OR spelling IS NOT NULL)::INT
           + ((t.credit_limit NOT BETWEEN 0 AND 25000) IS TRUE)::INT AS corrections
FROM tidy_customer_rows t
LEFT JOIN (VALUES ('Baldorenia', 'Valdorenia'), ('Teraluna', 'Teraluña'), ('Norvesia', 'Norvessia'))
    AS known(misspelling, spelling) ON misspelling = t.country
WHERE effective_date IS NULL
