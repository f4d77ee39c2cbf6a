-- uses: rebuilt
SELECT * FROM rebuilt
