-- uses: flat_records
SELECT * EXCLUDE (pull_order, category_id) FROM flat_records
