-- uses: staged, features
SELECT * FROM features
