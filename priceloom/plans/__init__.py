"""Jobs that write tables: extraction, loads, reprocessing and publishing."""
