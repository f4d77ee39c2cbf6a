-- uses: similar_items
SELECT * FROM similar_items
