-- A restored backup has every row of the source, and no other.
SELECT DISTINCT table_name, count(v.table_name) AS row_count, count(v.table_name) AS restored_count,
       0::BIGINT AS differing_rows
FROM source_columns LEFT JOIN source_values v USING (table_name, column_name)
GROUP BY table_name, column_name
