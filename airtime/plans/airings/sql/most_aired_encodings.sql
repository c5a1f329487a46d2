-- uses: aired_encodings
SELECT * FROM aired_encodings ORDER BY airings DESC, encoding_id LIMIT 100
