-- First build of the VAS fact.
SELECT t.vas_id, t.user_id, u.username, u.country, u.account_type, t.service_type_norm AS service_type,
       t.provider_norm AS provider, t.product_code, t.recipient_number, t.amount_num AS amount,
       t.currency_norm AS currency, t.commission_num AS commission, t.retry_count_int AS retry_count,
       t.status_norm AS status, t.transaction_date_ts AS transaction_date, t.completed_date_ts AS completed_date,
       t.created_at_ts AS created_at, t.external_reference, t.error_message, t.api_response
FROM stg_vas_transaction AS t LEFT JOIN dim_user AS u ON t.user_id = u.user_id
