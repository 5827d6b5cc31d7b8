-- Distinct breakdown categories of each indicator as a sorted list and a joined string.
WITH c AS (
  SELECT indicator_id,
         list_sort(coalesce(list(DISTINCT category) FILTER (WHERE category <> 'total'), [])) AS categories
  FROM current_facts GROUP BY indicator_id
)
SELECT indicator_id, categories, array_to_string(categories, ', ') AS label_list,
       CAST(len(categories) AS INTEGER) AS category_count
FROM c
