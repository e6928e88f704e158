-- uses: generate_database
SELECT * FROM generate_database
