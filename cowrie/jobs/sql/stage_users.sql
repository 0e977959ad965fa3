SELECT * FROM stg_user
