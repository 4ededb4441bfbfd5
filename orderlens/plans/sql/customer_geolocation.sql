-- uses: staged, features
SELECT c.customer_id, g.customer_lat, g.customer_lng
FROM s_customers c LEFT JOIN f_geo g ON c.customer_zip_code_prefix = g.zip
