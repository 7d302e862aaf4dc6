WITH $current_rows
SELECT * EXCLUDE (updated_at, committed_at), if(payment_type = 'credit_card', 12, 1) AS allowed_installments
FROM current_payments
WHERE payment_installments < 1 OR payment_installments > allowed_installments
