-- uses: cleaned
SELECT raw_id, reason, raw_json, load_date FROM cleaned WHERE reason IS NOT NULL
