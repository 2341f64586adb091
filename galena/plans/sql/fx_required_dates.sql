SELECT DISTINCT strftime(transaction_date, '%Y-%m-%d') AS rate_date
FROM fin_transactions WHERE transaction_date IS NOT NULL
