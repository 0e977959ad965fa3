SELECT provider_norm, error_message,
       CASE WHEN api_response IS NULL THEN NULL
            WHEN lower(ltrim(api_response, ' ')) LIKE '<%' THEN 'html'
            ELSE coalesce(CASE WHEN json_valid(api_response) THEN json_extract_string(api_response, '$.code') END, 'unparsed')
       END AS response_code,
       count(*) AS failures,
       sum(amount_num) FILTER (WHERE currency_norm = 'NGN') AS ngn_amount
FROM stg_vas_transaction_unique WHERE status_norm = 'failed'
GROUP BY 1, 2, 3
