"""Plain SQL (DuckDB dialect) stating the results of the banking reports, changes and rules."""

#: transfers counted once per transaction id
_UNIQUE_TRANSFERS = """
  SELECT * FROM bank_transfers QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1
"""

#: DKK transferred per sender account type, largest first
TRANSFERS_BY_ACCOUNT_TYPE_SQL = f"""
WITH t AS ({_UNIQUE_TRANSFERS}),
s AS (SELECT DISTINCT a.account_id, ty.account_type_name
      FROM bank_accounts a JOIN account_types ty ON a.account_type_id = ty.account_type_id)
SELECT s.account_type_name, count(*) AS transfers,
       CAST(sum(t.amount * t.exchange_rate) AS DECIMAL(38,4)) AS amount_dkk
FROM t JOIN s ON t.account_from = s.account_id
GROUP BY s.account_type_name
ORDER BY amount_dkk DESC NULLS LAST
"""

#: negative balances with their type's credit limit
OVERDRAWN_ACCOUNTS_SQL = """
SELECT a.account_id, a.standing, a.currency, a.customer_cpr, t.credit_limit
FROM bank_accounts a LEFT JOIN account_types t ON a.account_type_id = t.account_type_id
WHERE a.standing < 0
ORDER BY a.standing
"""

#: outgoing transfers per customer
TRANSACTIONS_PER_CUSTOMER_SQL = f"""
WITH t AS ({_UNIQUE_TRANSFERS}),
o AS (SELECT DISTINCT customer_cpr, account_id FROM bank_accounts WHERE customer_cpr IS NOT NULL)
SELECT o.customer_cpr, count(*) AS transfers, min(t.account_from) AS first_account,
       min(t.amount) AS smallest_amount
FROM t JOIN o ON t.account_from = o.account_id
GROUP BY o.customer_cpr
ORDER BY smallest_amount NULLS LAST
"""

#: each balance in DKK, rounded per account
CONVERT_CURRENCY_SQL = """
SELECT a.account_id, a.currency, a.standing, CAST(round(CAST(a.standing AS DECIMAL(30,2)) * r.rate, 2) AS DECIMAL(15,2)) AS dkk
FROM bank_accounts a LEFT JOIN currency_rates r ON a.currency = r.currency
"""

#: total DKK per customer, rounded per account first
CUSTOMER_STANDING_SQL = """
SELECT a.customer_cpr, count(*) AS accounts,
       CAST(sum(CAST(round(CAST(a.standing AS DECIMAL(30,2)) * r.rate, 2) AS DECIMAL(15,2))) AS DECIMAL(38,2)) AS total_dkk
FROM bank_accounts a LEFT JOIN currency_rates r ON a.currency = r.currency
WHERE a.customer_cpr IS NOT NULL
GROUP BY a.customer_cpr
"""

#: sender transfer counts and exact distinct receivers, the baseline of the estimate
COUNTERPARTIES_EXACT = f"""
WITH t AS ({_UNIQUE_TRANSFERS})
SELECT account_from, count(*) AS transfers, count(DISTINCT account_to) AS counterparties
FROM t WHERE account_from IS NOT NULL GROUP BY account_from
"""

#: every (row, broken rule) of the account table
ACCOUNT_INTEGRITY_SQL = """
WITH d AS (SELECT account_id FROM bank_accounts GROUP BY account_id HAVING count(*) > 1)
SELECT account_id, 'duplicate_id' AS rule, account_id AS value FROM bank_accounts WHERE account_id IN (SELECT account_id FROM d)
UNION ALL SELECT account_id, 'id_length', account_id FROM bank_accounts WHERE length(account_id) > 8
UNION ALL SELECT account_id, 'name_length', account_name FROM bank_accounts WHERE length(account_name) > 24
UNION ALL SELECT account_id, 'cpr_length', customer_cpr FROM bank_accounts WHERE length(customer_cpr) > 10
"""

#: foreign-key values with no parent
ORPHAN_REFERENCES_SQL = """
SELECT 'bank_transfers.account_from' AS child, account_from AS value, count(*) AS rows FROM bank_transfers
WHERE account_from IS NOT NULL AND account_from NOT IN (SELECT account_id FROM bank_accounts) GROUP BY account_from
UNION ALL
SELECT 'bank_transfers.account_to', account_to, count(*) FROM bank_transfers
WHERE account_to IS NOT NULL AND account_to NOT IN (SELECT account_id FROM bank_accounts) GROUP BY account_to
UNION ALL
SELECT 'bank_accounts.currency', currency, count(*) FROM bank_accounts
WHERE currency IS NOT NULL AND currency NOT IN (SELECT currency FROM currency_rates) GROUP BY currency
UNION ALL
SELECT 'bank_accounts.account_type_id', account_type_id, count(*) FROM bank_accounts
WHERE account_type_id IS NOT NULL AND account_type_id NOT IN (SELECT account_type_id FROM account_types)
GROUP BY account_type_id
"""

#: commissions strictly between 1.5 and 3 raised by 2.5%
COMMISSION_UPDATE_SQL = """
SELECT currency, commission,
       CASE WHEN commission > 1.5 AND commission < 3 THEN CAST(round(commission * 1.025, 3) AS DECIMAL(6,3))
            ELSE commission END AS new_commission,
       coalesce(commission > 1.5 AND commission < 3, false) AS changed
FROM currency_rates
"""

#: Premier tier limit set to 6300.00
CREDIT_LIMIT_UPDATE_SQL = """
SELECT account_type_id, account_type_name,
       CASE WHEN account_type_name = 'Premier' THEN CAST(6300.00 AS DECIMAL(15,2)) ELSE credit_limit END AS credit_limit,
       interest
FROM account_types
"""

#: transfers surviving the purge as of 2023-01-01
PURGE_TRANSFERS_SQL = """
SELECT * FROM bank_transfers
WHERE NOT coalesce(amount * exchange_rate < 1000 OR CAST(transaction_timestamp AS DATE) < DATE '2022-12-01', false)
"""

#: accounts with deleted type 0161 nulled
DELETE_SET_NULL_SQL = """
SELECT account_id, account_name, currency, standing, open_date,
       CASE WHEN account_type_id IN ('0161') THEN NULL ELSE account_type_id END AS account_type_id, customer_cpr
FROM bank_accounts
"""

#: one year of interest with the credit-limit rule
ACCRUE_INTEREST_SQL = """
WITH j AS (
  SELECT a.account_id, a.standing,
         CASE WHEN a.standing IS NOT NULL AND t.interest IS NOT NULL
              THEN CAST(round(CAST(a.standing AS DECIMAL(30,2)) * (1 + t.interest), 2) AS DECIMAL(15,2)) ELSE a.standing END AS new_standing,
         t.credit_limit
  FROM bank_accounts a LEFT JOIN account_types t ON a.account_type_id = t.account_type_id)
SELECT account_id, standing, new_standing, NOT coalesce(new_standing < -credit_limit, false) AS accepted FROM j
"""

#: balance changes from December 2022 transfers, guarded by the credit limit
GUARDED_BALANCE_UPDATE_SQL = f"""
WITH t AS ({_UNIQUE_TRANSFERS}),
single AS (SELECT account_id, any_value(standing) AS standing, any_value(account_type_id) AS account_type_id
           FROM bank_accounts GROUP BY account_id HAVING count(*) = 1),
c AS (
  SELECT t.transaction_id, s.account_id, t.transaction_timestamp, CAST(s.standing - t.amount AS DECIMAL(16,2)) AS new_standing,
         ty.credit_limit
  FROM t JOIN single s ON t.account_from = s.account_id
  LEFT JOIN account_types ty ON s.account_type_id = ty.account_type_id
  WHERE t.transaction_timestamp >= TIMESTAMP '2022-12-01 00:00:00' AND t.amount IS NOT NULL),
a AS (SELECT *, NOT coalesce(new_standing < -credit_limit, false) AS accepted FROM c),
l AS (SELECT transaction_id FROM a WHERE accepted
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY transaction_timestamp DESC, transaction_id DESC) = 1)
SELECT a.transaction_id, a.account_id, a.new_standing, a.credit_limit, a.accepted,
       a.transaction_id IN (SELECT transaction_id FROM l) AS final
FROM a
"""

#: batch of accounts opened from 2022 checked against the base
INSERT_ACCOUNTS_SQL = """
WITH base AS (SELECT * FROM bank_accounts WHERE open_date < DATE '2022-01-01'),
batch AS (SELECT * FROM bank_accounts WHERE open_date >= DATE '2022-01-01'),
bc AS (SELECT account_id, count(*) AS n FROM batch GROUP BY account_id),
r AS (
  SELECT b.account_id, b.open_date,
    CASE WHEN b.account_id IS NULL OR b.account_id IN (SELECT account_id FROM base)
              OR (SELECT n FROM bc WHERE bc.account_id = b.account_id) > 1 THEN 'duplicate_key'
         WHEN b.account_type_id IS NOT NULL AND b.account_type_id NOT IN (SELECT account_type_id FROM account_types)
              THEN 'unknown_type'
         WHEN b.currency IS NOT NULL AND b.currency NOT IN (SELECT currency FROM currency_rates) THEN 'unknown_currency'
         WHEN length(b.account_name) > 24 THEN 'too_long' END AS reason
  FROM batch b)
SELECT account_id, open_date, reason IS NULL AS accepted, reason FROM r
"""

CUSTOMER_EXPOSURE_SQL = """
WITH a AS (
  SELECT customer_cpr, round(standing::DECIMAL(20,2) * rate, 2) AS dkk, standing IS NOT NULL AND rate IS NULL AS open
  FROM bank_accounts LEFT JOIN currency_rates USING (currency)
), l AS (
  SELECT customer_cpr, round(loan_amount::DECIMAL(20,2) * rate, 2) AS dkk, loan_amount IS NOT NULL AND rate IS NULL AS open
  FROM loans LEFT JOIN currency_rates USING (currency)
), ta AS (SELECT customer_cpr, sum(dkk) AS dkk, count(*) FILTER (WHERE open) AS n FROM a GROUP BY 1),
   tl AS (SELECT customer_cpr, sum(dkk) AS dkk, count(*) FILTER (WHERE open) AS n FROM l GROUP BY 1)
SELECT c.customer_cpr, c.employee_id, coalesce(ta.dkk, 0) AS balance_dkk, coalesce(tl.dkk, 0) AS loans_dkk,
       coalesce(ta.dkk, 0) - coalesce(tl.dkk, 0) AS net_dkk, coalesce(ta.n, 0) + coalesce(tl.n, 0) AS unconverted
FROM bank_customers c LEFT JOIN ta USING (customer_cpr) LEFT JOIN tl USING (customer_cpr)
"""

BANK_SCHEMA_CHECK_SQL = """
WITH p AS (SELECT loan_id, unnest(payments, recursive := true) FROM loans)
SELECT 'cards' AS table_name, 'duplicate_key' AS rule, card_number || '|' || expiration_date AS row_key, count(*) AS rows
FROM cards WHERE card_number IS NOT NULL AND expiration_date IS NOT NULL GROUP BY card_number, expiration_date HAVING count(*) > 1
UNION ALL
SELECT 'loan_payments', 'duplicate_key', loan_id || '|' || account_id || '|' || strftime(payment_timestamp, '%Y-%m-%d %H:%M:%S.%f'), count(*)
FROM p WHERE account_id IS NOT NULL AND payment_timestamp IS NOT NULL GROUP BY loan_id, account_id, payment_timestamp HAVING count(*) > 1
UNION ALL
SELECT 'bank_customers', 'not_allowed', customer_cpr, count(*) FROM bank_customers WHERE lower(title) NOT IN ('mr.', 'ms.') GROUP BY customer_cpr
UNION ALL
SELECT 'loans', 'precision', loan_id::VARCHAR, count(*) FROM loans WHERE interest_rate <> round(interest_rate, 3) OR abs(interest_rate) >= 1 GROUP BY loan_id
"""

LOAN_STATUS_SQL = """
WITH q AS (SELECT loan_id, unnest(payments) AS pay FROM loans), p AS (SELECT DISTINCT loan_id, pay, pay.amount AS amount FROM q)
SELECT l.loan_id, l.initial_amount AS total, l.loan_amount AS remaining, coalesce(sum(p.amount), 0) AS paid
FROM loans l JOIN p USING (loan_id) GROUP BY ALL
"""

HIGH_LIMIT_CARDS_SQL = """
WITH best AS (
  SELECT c.account_id, max({'m': (t.limits).monthly_amount, 'n': c.card_number, 'd': c.expiration_date}) AS top
  FROM cards c JOIN bank_register t ON t.kind = 'card_type' AND t.record_id = c.card_type_id WHERE c.account_id IS NOT NULL GROUP BY 1
), owner AS (SELECT account_id, min(customer_cpr) AS customer_cpr FROM bank_accounts GROUP BY 1)
SELECT b.account_id, top.n AS card_number, top.d AS expiration_date, top.m AS monthly_amount, o.customer_cpr, u.employee_id,
       nullif(concat_ws(' ', (e.employee).first_name, (e.employee).last_name), '') AS adviser, e.branch_id AS adviser_branch_id, r.name AS adviser_branch
FROM best b LEFT JOIN owner o USING (account_id) LEFT JOIN bank_customers u USING (customer_cpr)
LEFT JOIN bank_register e ON e.kind = 'employee' AND e.record_id = u.employee_id
LEFT JOIN bank_register r ON r.kind = 'branch' AND r.record_id = e.branch_id WHERE top.m > 50000
"""

CARD_CATALOG_SQL = """
SELECT c.card_number, c.expiration_date, c.account_id, c.card_type_id, b.name AS brand, g.name AS category
FROM cards c LEFT JOIN bank_register t ON t.kind = 'card_type' AND t.record_id = c.card_type_id
LEFT JOIN bank_register b ON b.kind = 'card_brand' AND b.record_id = t.brand_id
LEFT JOIN bank_register g ON g.kind = 'card_category' AND g.record_id = t.category_id
"""

CARDS_PER_CUSTOMER_SQL = """
WITH owner AS (SELECT account_id, min(customer_cpr) AS customer_cpr FROM bank_accounts GROUP BY 1)
SELECT u.customer_cpr, count(c.account_id) AS cards FROM bank_customers u LEFT JOIN owner o USING (customer_cpr)
LEFT JOIN (SELECT DISTINCT * FROM cards) c ON c.account_id = o.account_id GROUP BY 1
"""

#: monthly statements, worked back from the current balance; received cents are rounded in whole numbers
ACCOUNT_STATEMENTS_SQL = f"""
WITH a AS (SELECT account_id, any_value(currency) AS currency, any_value(standing) AS standing
           FROM (SELECT DISTINCT * FROM bank_accounts) GROUP BY account_id HAVING count(*) = 1),
t AS (SELECT *, CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month FROM ({_UNIQUE_TRANSFERS})),
v AS (
  SELECT a.account_id, t.month, CAST(t.amount * 100 AS HUGEINT) * CAST(t.exchange_rate * 100 AS HUGEINT) * 1000000 AS top,
         CAST(nullif(r.rate, 0) * 100000000 AS HUGEINT) AS bottom
  FROM t JOIN a ON t.account_to = a.account_id LEFT JOIN currency_rates r ON r.currency = a.currency),
s AS (
  SELECT account_id, month, sign(top) * ((2 * abs(top) + bottom) // (2 * bottom)) AS received, 0 AS sent,
         top IS NULL OR bottom IS NULL AS unvalued FROM v
  UNION ALL
  SELECT a.account_id, t.month, 0, CAST(t.amount * 100 AS HUGEINT), t.amount IS NULL FROM t JOIN a ON t.account_from = a.account_id),
m AS (SELECT account_id, month, coalesce(sum(received), 0) AS received, coalesce(sum(sent), 0) AS sent,
             count(*) FILTER (WHERE unvalued) AS unvalued FROM s GROUP BY ALL),
c AS (SELECT m.*, CAST(a.standing * 100 AS HUGEINT)
             - coalesce(sum(received - sent) OVER (PARTITION BY m.account_id ORDER BY month DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS closing
      FROM m JOIN a ON a.account_id = m.account_id)
SELECT account_id, month, (closing - received + sent) / 100 AS opening, received / 100 AS received, sent / 100 AS sent,
       closing / 100 AS closing, unvalued FROM c
"""
