SELECT * FROM shows QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY id) = 1
