WITH layers AS (
    SELECT *, list_position(['base', 'rerun', 'manual'], file_name) AS layer FROM forecast_files WHERE layer IS NOT NULL
)
SELECT
    row_id, arg_max(unit_sales, layer) FILTER (unit_sales IS NOT NULL) AS unit_sales,
    coalesce(arg_max(file_name, layer) FILTER (unit_sales IS NOT NULL), 'base') AS source_file
FROM layers
GROUP BY row_id
HAVING min(layer) = 1
