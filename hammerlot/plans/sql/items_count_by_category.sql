SELECT category_id, category_name, count(item_id) AS n_items
FROM categories LEFT JOIN {{available_items}} USING (category_id)
GROUP BY ALL
