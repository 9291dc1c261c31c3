-- uses: read_credit_sample
SELECT line_id, product.product_id, abs(product.tenor_months - duration_months) AS tenor_gap,
       least(greatest(amount, product.min_amount), product.max_amount)::DECIMAL(12, 2) AS matched_amount,
       matched_amount <> amount AS clamped
FROM (SELECT *,
             (SELECT p FROM loan_products p ORDER BY abs(tenor_months - duration_months), product_id LIMIT 1) AS product
      FROM read_credit_sample)
WHERE product.product_id IS NOT NULL
