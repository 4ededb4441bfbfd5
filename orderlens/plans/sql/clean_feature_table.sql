-- uses: staged, features
SELECT * FROM clean
