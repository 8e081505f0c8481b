-- uses: dim_users
SELECT user_id, level, first_name, last_name, gender, row_activation_date AS since
FROM dim_users WHERE row_activation_date <= DATE '2024-03-01' AND DATE '2024-03-01' < row_expiration_date
