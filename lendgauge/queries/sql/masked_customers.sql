SELECT customer_id,
       lpad(if(length(national_id) > 4, national_id[-4:], ''), length(national_id)::INT, '*') AS national_id_masked,
       customer_since_date
FROM retail_customers
