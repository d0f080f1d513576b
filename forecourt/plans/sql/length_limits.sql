-- One row: the mapping's length limits by 'Table.Column'.
SELECT map(list(name), list(most)) AS most
FROM (
    SELECT
        destination_object || '.' || destination_column AS name,
        max(if(lower(destination_type) = 'varchar', coalesce(max_length, 255), 255)) AS most
    FROM column_mapping
    GROUP BY ALL
)
