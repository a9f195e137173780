SELECT * FROM ratings WHERE COLUMNS(*) IS NOT NULL
