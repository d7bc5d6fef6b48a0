-- Rows and nulls per column of the staged source tables.
SELECT table_name, column_name, count(v.table_name) AS row_count,
       count(v.table_name) - count(value) AS null_count
FROM source_columns LEFT JOIN source_values v USING (table_name, column_name)
GROUP BY ALL
