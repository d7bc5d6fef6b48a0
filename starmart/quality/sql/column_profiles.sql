-- Nulls, cardinality, skew and untidy text per source column.
WITH frequencies AS (
    SELECT table_name, column_name, value, count(*) AS n FROM source_values GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_count,
       if(is_text, coalesce(sum(n) FILTER (regexp_matches(value, '^$|^ | $|  |[\t\r\n\x{00A0}]')), 0),
          NULL)::BIGINT AS untidy_count,
       if(is_text, coalesce(max(length(value)), 0), NULL)::INT AS max_length
FROM (SELECT *, column_name IN ('name', 'city', 'country', 'supplier', 'category_id', 'description')
             AS is_text FROM source_columns)
LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
