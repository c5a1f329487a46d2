-- uses: invoice_lines
SELECT * EXCLUDE (invoice_kind) FROM invoice_lines WHERE invoice_kind = 'encoder'
