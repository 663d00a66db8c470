{dictionaries}
SELECT * FROM indexed
