"""Reference SQL (DuckDB dialect) stating what the balance and report jobs return.

Each constant is a plain SQL query over views named after the stored tables.
The tests run them in DuckDB and compare with the Spark jobs. Usage percentages
are computed in integer cents so that rounding is exact.
"""

# Shared pieces: the ledger once per id, each account's checkpoint and its balance.
_BALANCES = """
led AS (SELECT DISTINCT ON (id) * FROM ledger_txns),
newest AS (
  SELECT account_id, cutoff_date, closing_balance, id,
         row_number() OVER (PARTITION BY account_id ORDER BY cutoff_date DESC, id DESC) AS rn
  FROM account_statements),
cp AS (
  SELECT a.id AS account_id,
         coalesce(s.cutoff_date, DATE '1900-01-01') AS cutoff_date,
         coalesce(s.closing_balance, 0) AS closing_balance,
         s.id IS NOT NULL AS has_statement
  FROM card_accounts a LEFT JOIN newest s ON s.account_id = a.id AND s.rn = 1),
delta AS (
  SELECT cp.account_id, cp.cutoff_date, cp.closing_balance, cp.has_statement,
         CAST(coalesce(sum(CASE WHEN rtrim(l.transaction_type) IN ('PUR', 'WIT') THEN l.amount
                                WHEN rtrim(l.transaction_type) IN ('PAY', 'REV') THEN -l.amount
                                ELSE 0 END), 0) AS DECIMAL(12,2)) AS delta
  FROM cp LEFT JOIN led l
    ON l.account_id = cp.account_id AND l.created_at > CAST(cp.cutoff_date AS TIMESTAMP)
   AND rtrim(l.status) = 'ACT' AND l.amount > 0
  GROUP BY ALL),
bal AS (
  SELECT account_id, CAST(closing_balance + delta AS DECIMAL(12,2)) AS current_balance FROM delta)
"""


def _usage(balance: str, limit: str) -> str:
    """Exact ``round(balance / limit * 100, 2)`` with halves away from zero, via integer cents."""
    b = f"CAST(round({balance} * 100) AS HUGEINT)"
    lim = f"CAST(round({limit} * 100) AS HUGEINT)"
    return (f"CAST(sign({b}) * ((2 * abs({b}) * 10000 + {lim}) // (2 * {lim})) AS DECIMAL(18,0)) / 100")


LATEST_STATEMENT_SQL = "WITH " + _BALANCES + """
SELECT account_id, cutoff_date, CAST(closing_balance AS DECIMAL(12,2)) AS closing_balance, has_statement FROM cp
"""

LEDGER_DELTA_SQL = "WITH " + _BALANCES + "SELECT account_id, cutoff_date, delta FROM delta"

ACCOUNT_BALANCES_SQL = "WITH " + _BALANCES + "SELECT account_id, current_balance FROM bal"

BALANCE_AS_OF_SQL = """
WITH led AS (SELECT DISTINCT ON (id) * FROM ledger_txns),
newest AS (
  SELECT account_id, cutoff_date, closing_balance,
         row_number() OVER (PARTITION BY account_id ORDER BY cutoff_date DESC, id DESC) AS rn
  FROM account_statements WHERE CAST(cutoff_date AS TIMESTAMP) <= TIMESTAMP '2025-03-01 00:00:00'),
cp AS (
  SELECT a.id AS account_id, coalesce(s.cutoff_date, DATE '1900-01-01') AS cutoff_date,
         coalesce(s.closing_balance, 0) AS closing_balance
  FROM card_accounts a LEFT JOIN newest s ON s.account_id = a.id AND s.rn = 1)
SELECT cp.account_id, CAST(cp.closing_balance + coalesce(sum(
         CASE WHEN rtrim(l.transaction_type) IN ('PUR', 'WIT') THEN l.amount
              WHEN rtrim(l.transaction_type) IN ('PAY', 'REV') THEN -l.amount ELSE 0 END), 0)
       AS DECIMAL(12,2)) AS balance
FROM cp LEFT JOIN led l
  ON l.account_id = cp.account_id AND l.created_at > CAST(cp.cutoff_date AS TIMESTAMP)
 AND l.created_at <= TIMESTAMP '2025-03-01 00:00:00'
 AND rtrim(l.status) = 'ACT' AND l.amount > 0
GROUP BY cp.account_id, cp.closing_balance
"""

BALANCE_SNAPSHOT_SQL = "WITH " + _BALANCES + f"""
SELECT a.id AS account_id, a.account_number, a.credit_limit, b.current_balance,
       CAST({_usage('b.current_balance', 'a.credit_limit')} AS DECIMAL(7,2)) AS usage_percent,
       CAST(a.credit_limit - b.current_balance AS DECIMAL(12,2)) AS available_credit,
       TIMESTAMP '2025-04-01 00:00:00' AS computed_at
FROM card_accounts a JOIN bal b ON b.account_id = a.id
WHERE rtrim(a.account_type) = 'CRD' AND rtrim(a.status) = 'ACT' AND a.credit_limit > 0
"""

PERSON_EXPOSURE_SQL = "WITH " + _BALANCES + f""",
per AS (
  SELECT a.person_id, count(*) AS crd_accounts, CAST(sum(a.credit_limit) AS DECIMAL(14,2)) AS total_limit,
         CAST(sum(b.current_balance) AS DECIMAL(14,2)) AS total_balance
  FROM card_accounts a JOIN bal b ON b.account_id = a.id
  WHERE rtrim(a.account_type) = 'CRD' AND a.credit_limit IS NOT NULL
  GROUP BY a.person_id)
SELECT person_id, crd_accounts, total_limit, total_balance,
       CASE WHEN total_limit = 0 THEN NULL
            ELSE CAST({_usage('total_balance', 'total_limit')} AS DECIMAL(9,2)) END AS usage_percent
FROM per WHERE person_id IN (SELECT id FROM persons)
"""

CREDIT_RISK_LIVE_SQL = "WITH " + _BALANCES + f""",
u AS (
  SELECT c.id AS card_id, c.cardholder_name, a.account_number, a.credit_limit, CAST(b.current_balance AS DECIMAL(18,2)) AS current_balance,
         CAST(a.credit_limit - b.current_balance AS DECIMAL(18,2)) AS available_credit,
         CAST({_usage('b.current_balance', 'a.credit_limit')} AS DECIMAL(22,2)) AS usage_percent
  FROM payment_cards c JOIN card_accounts a ON a.id = c.account_id JOIN bal b ON b.account_id = a.id
  WHERE a.credit_limit > 0)
SELECT *, CASE WHEN usage_percent <= 90 THEN 'MEDIUM' ELSE 'HIGH' END AS risk
FROM u WHERE usage_percent >= 70
"""

CREDIT_RISK_SNAPSHOT_SQL = "WITH " + _BALANCES + f""",
snap AS (
  SELECT a.id AS account_id, a.account_number, a.credit_limit, b.current_balance,
         CAST({_usage('b.current_balance', 'a.credit_limit')} AS DECIMAL(7,2)) AS usage_percent,
         CAST(a.credit_limit - b.current_balance AS DECIMAL(12,2)) AS available_credit
  FROM card_accounts a JOIN bal b ON b.account_id = a.id
  WHERE rtrim(a.account_type) = 'CRD' AND rtrim(a.status) = 'ACT' AND a.credit_limit > 0)
SELECT c.id AS card_id, c.cardholder_name, s.account_number, s.credit_limit, s.current_balance,
       s.available_credit, s.usage_percent,
       CASE WHEN s.usage_percent >= 90 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level,
       TIMESTAMP '2025-04-01 00:00:00' AS computed_at
FROM snap s JOIN payment_cards c ON c.account_id = s.account_id
WHERE rtrim(c.status) = 'ACT' AND s.usage_percent >= 70
"""

CARD_ACTIVITY_SUMMARY_SQL = """
WITH led AS (SELECT DISTINCT ON (id) * FROM ledger_txns)
SELECT c.card_number, c.cardholder_name, count(*) AS cant_trx,
       CAST(sum(CASE WHEN rtrim(l.transaction_type) IN ('PUR', 'WIT') THEN l.amount END) AS DECIMAL(22,2)) AS sum_amounts,
       CAST(sum(CASE WHEN rtrim(l.transaction_type) = 'PAY' THEN l.amount END) AS DECIMAL(22,2)) AS payback,
       max(l.created_at) AS last_trx_at
FROM payment_cards c JOIN led l ON l.card_id = c.id
GROUP BY c.card_number, c.cardholder_name
"""

INTERNATIONAL_TRAVEL_AUDIT_SQL = """
WITH led AS (SELECT DISTINCT ON (id) * FROM ledger_txns WHERE is_international)
SELECT c.cardholder_name, c.id AS card_id, c.card_number, l.id AS transaction_id, t.id AS report_id,
       l.created_at AS trx_date, l.amount, l.merchant_country, l.merchant_name,
       CASE WHEN t.id IS NOT NULL THEN 'AUTHORIZED' ELSE 'UNAUTHORIZED INTERNATIONAL TRANSACTION' END AS travel_status
FROM led l JOIN payment_cards c ON c.id = l.card_id
LEFT JOIN travel_reports t ON t.card_id = l.card_id
 AND l.created_at BETWEEN CAST(t.departure_date AS TIMESTAMP) AND CAST(t.return_date AS TIMESTAMP)
"""

TRAVEL_COUNTRY_CHECK_SQL = """
WITH led AS (SELECT DISTINCT ON (id) * FROM ledger_txns WHERE is_international)
SELECT l.id AS transaction_id, l.card_id, CAST(l.created_at AS DATE) AS trx_date, l.merchant_country,
       EXISTS (SELECT 1 FROM travel_reports t
               WHERE t.card_id = l.card_id AND rtrim(t.status) = 'ACT'
                 AND CAST(l.created_at AS DATE) BETWEEN t.departure_date AND t.return_date
                 AND list_contains(list_transform(t.countries, lambda x: upper(trim(x))),
                                   upper(trim(l.merchant_country)))) AS covered
FROM led l
"""

BLOCKED_CARD_ACTIVITY_SQL = """
WITH led AS (SELECT DISTINCT ON (id) * FROM ledger_txns)
SELECT l.id AS transaction_id, l.card_id, b.id AS block_id, l.created_at, l.transaction_type, l.amount, l.status
FROM led l JOIN card_blocks b ON b.card_id = l.card_id AND l.created_at >= b.blocked_at
 AND (b.unblocked_at IS NULL OR l.created_at < b.unblocked_at)
"""

ACCOUNT_CARD_MISMATCH_SQL = """
WITH led AS (SELECT DISTINCT ON (id) * FROM ledger_txns)
SELECT l.id AS transaction_id, l.card_id, l.account_id AS ledger_account_id, c.account_id AS card_account_id
FROM led l JOIN payment_cards c ON c.id = l.card_id WHERE l.account_id <> c.account_id
"""

UNMASKED_CARD_NUMBERS_SQL = """
SELECT id AS card_id, bin, right(regexp_replace(card_number, '\\s', '', 'g'), 4) AS last4
FROM payment_cards WHERE regexp_full_match(regexp_replace(card_number, '\\s', '', 'g'), '[0-9]{13,19}')
"""

BLOCK_STATUS_SQL = """
SELECT card_id, count(*) AS blocks, count(*) FILTER (WHERE active) AS active_blocks,
       count(*) FILTER (WHERE unblocked_at IS NULL) AS open_blocks,
       count(*) FILTER (WHERE (active AND unblocked_at IS NOT NULL) OR (NOT active AND unblocked_at IS NULL)) AS inconsistent,
       max(blocked_at) AS last_blocked_at
FROM card_blocks GROUP BY card_id
"""

CATALOG_DECODE_SQL = """
WITH led AS (SELECT DISTINCT ON (id) id, rtrim(transaction_type) AS t, rtrim(origin) AS o, rtrim(status) AS s FROM ledger_txns)
SELECT id, t AS transaction_type,
       CASE t WHEN 'PUR' THEN 'Purchase' WHEN 'WIT' THEN 'Withdrawal' WHEN 'REV' THEN 'Reversal'
              WHEN 'PAY' THEN 'Payment' WHEN 'ADJ' THEN 'Adjustment' END AS type_description,
       o AS origin,
       CASE o WHEN 'POS' THEN 'Point of Sale' WHEN 'ATM' THEN 'ATM Withdrawal' WHEN 'BRN' THEN 'Bank Branch'
              WHEN 'WEB' THEN 'Online Purchase' WHEN 'APP' THEN 'Mobile Application' END AS origin_description,
       s AS status,
       CASE s WHEN 'ACT' THEN 'Active' WHEN 'INA' THEN 'Inactive' WHEN 'BLO' THEN 'Blocked'
              WHEN 'CAN' THEN 'Cancelled' WHEN 'DEC' THEN 'Deceased' END AS status_description
FROM led
"""

DUPLICATE_LOG_SQL = """
WITH led AS (SELECT DISTINCT ON (id) * FROM ledger_txns
             WHERE card_id IS NOT NULL AND amount IS NOT NULL AND merchant_name IS NOT NULL
               AND authorization_code IS NOT NULL),
prev AS (
  SELECT id, created_at,
         lag(id) OVER w AS pid, lag(created_at) OVER w AS pts
  FROM led WINDOW w AS (PARTITION BY card_id, amount, merchant_name, authorization_code ORDER BY created_at, id))
SELECT id AS transaction_id, pid AS duplicate_of, false AS resolved
FROM prev WHERE pid IS NOT NULL AND created_at - pts < INTERVAL 5 MINUTE
"""

EXPIRED_CARD_ACTIVITY_SQL = """
WITH led AS (SELECT DISTINCT ON (id) * FROM ledger_txns),
c AS (
  SELECT id, expiry_month, expiry_year, TRY_CAST(trim(expiry_month) AS INTEGER) AS m,
         TRY_CAST(trim(expiry_year) AS INTEGER) AS y
  FROM payment_cards
  WHERE regexp_full_match(expiry_month, '\\s*[0-9]+\\s*') AND regexp_full_match(expiry_year, '\\s*[0-9]+\\s*'))
SELECT l.id AS transaction_id, l.card_id, l.created_at, c.expiry_month, c.expiry_year
FROM led l JOIN c ON c.id = l.card_id
WHERE c.m BETWEEN 1 AND 12 AND c.y BETWEEN 1 AND 9998
  AND l.created_at >= CAST(make_date(c.y, c.m, 1) + INTERVAL 1 MONTH AS TIMESTAMP)
"""

CARD_BIN_CONSISTENCY_SQL = """
SELECT c.id AS card_id, c.bin, 'unknown_bin' AS issue FROM payment_cards c
 WHERE c.bin NOT IN (SELECT bin FROM card_bins)
UNION ALL
SELECT c.id, c.bin, 'inactive_bin' FROM payment_cards c JOIN card_bins b ON b.bin = c.bin WHERE NOT b.active
UNION ALL
SELECT c.id, c.bin, 'prefix_mismatch' FROM payment_cards c WHERE substr(c.card_number, 1, 6) <> c.bin
UNION ALL
SELECT c.id, c.bin, 'type_mismatch' FROM payment_cards c JOIN card_bins b ON b.bin = c.bin
  JOIN card_requests r ON r.id = c.request_id WHERE b.card_type <> r.card_type
"""

# Authorization: requests once per request_id with amounts rounded to cents.
_REQUESTS = """
req AS (SELECT DISTINCT ON (request_id) * REPLACE (CAST(round(amount, 2) AS DECIMAL(12,2)) AS amount)
        FROM auth_submissions),
elig AS (
  SELECT r.request_id, r.card_id,
         CASE WHEN c.id IS NULL OR b.bin IS NULL THEN 'CARD_NF'
              WHEN rtrim(c.status) <> 'ACT' THEN 'CARD_INACT'
              WHEN EXISTS (SELECT 1 FROM card_blocks k WHERE k.card_id = r.card_id AND k.active) THEN 'CARD_BLK'
         END AS code,
         c.status AS card_status, CASE WHEN b.bin IS NOT NULL THEN c.account_id END AS account_id,
         b.card_type AS bin_type
  FROM req r LEFT JOIN payment_cards c ON c.id = r.card_id LEFT JOIN card_bins b ON b.bin = c.bin),
lim AS (
  SELECT e.request_id, e.account_id, CAST(coalesce(bal.current_balance, 0) AS DECIMAL(12,2)) AS balance,
         a.credit_limit, r.amount,
         (e.bin_type = 'CRD' AND rtrim(r.transaction_type) = 'PUR') AS checked
  FROM elig e JOIN req r USING (request_id)
  LEFT JOIN bal ON bal.account_id = e.account_id LEFT JOIN card_accounts a ON a.id = e.account_id
  WHERE e.code IS NULL),
dup AS (
  SELECT r.request_id, max(l.id) AS duplicate_of
  FROM req r LEFT JOIN led l ON l.card_id = r.card_id AND l.amount = r.amount
   AND l.merchant_name = r.merchant_name AND l.authorization_code = r.authorization_code
   AND l.created_at > r.requested_at - INTERVAL 5 MINUTE AND l.created_at <= r.requested_at
  GROUP BY r.request_id)
"""

CARD_ELIGIBILITY_SQL = "WITH " + _BALANCES + "," + _REQUESTS + """
SELECT request_id, card_id, code IS NULL AS eligible, code AS rejection_code,
       CASE code WHEN 'CARD_NF' THEN 'Card not found' WHEN 'CARD_INACT' THEN 'Card is not active: ' || card_status
                 WHEN 'CARD_BLK' THEN 'Card is currently blocked' END AS rejection_reason
FROM elig
"""

CREDIT_LIMIT_CHECK_SQL = "WITH " + _BALANCES + "," + _REQUESTS + """
SELECT request_id, account_id, balance, credit_limit, amount, checked,
       NOT (checked AND coalesce(balance + amount > credit_limit, false)) AS passes
FROM lim
"""

DUPLICATE_FLAG_SQL = "WITH " + _BALANCES + "," + _REQUESTS + """
SELECT request_id, duplicate_of IS NOT NULL AS is_duplicate FROM dup
"""

AUTHORIZE_BATCH_FROZEN_SQL = "WITH " + _BALANCES + "," + _REQUESTS + """,
dec AS (
  SELECT e.request_id, e.card_status,
         CASE WHEN e.code IS NOT NULL THEN e.code
              WHEN l.checked AND coalesce(l.balance + l.amount > l.credit_limit, false) THEN 'INSUF_LIM'
              WHEN d.duplicate_of IS NOT NULL THEN 'DUPLICATE'
              WHEN r.amount <= 0 THEN 'INVALID'
              ELSE 'APPROVED' END AS code
  FROM elig e JOIN req r USING (request_id) LEFT JOIN lim l USING (request_id) JOIN dup d USING (request_id))
SELECT request_id, code = 'APPROVED' AS approved, code AS rejection_code,
       CASE code WHEN 'CARD_NF' THEN 'Card not found' WHEN 'CARD_INACT' THEN 'Card is not active: ' || card_status
                 WHEN 'CARD_BLK' THEN 'Card is currently blocked' WHEN 'INSUF_LIM' THEN 'Insufficient credit limit'
                 WHEN 'DUPLICATE' THEN 'Duplicate transaction detected' WHEN 'INVALID' THEN 'amount must be positive'
                 ELSE 'Transaction authorized successfully' END AS rejection_reason
FROM dec
"""

TOKEN_CONSUME_CHECK_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * REPLACE (CAST(round(amount, 2) AS DECIMAL(12,2)) AS amount)
             FROM auth_submissions),
j AS (
  SELECT r.request_id,
         CASE WHEN t.token IS NULL THEN 'INVALID_TOKEN'
              WHEN t.card_id <> r.card_id THEN 'TOKEN_MISMATCH'
              WHEN NOT t.used AND r.requested_at > t.expires_at THEN 'TOKEN_EXPIRED'
              WHEN t.expected_amount IS NOT NULL AND t.expected_amount <> r.amount THEN 'AMOUNT_MISMATCH'
              WHEN t.used THEN 'REPLAY' ELSE 'FRESH' END AS outcome,
         t.result_approved, t.result_code, t.result_reason, t.result_transaction_id
  FROM req r LEFT JOIN txn_tokens t ON lower(trim(t.token)) = lower(trim(r.token)))
SELECT request_id, outcome,
       CASE WHEN outcome = 'REPLAY' THEN result_approved END AS result_approved,
       CASE WHEN outcome = 'REPLAY' THEN result_code END AS result_code,
       CASE WHEN outcome = 'REPLAY' THEN result_reason END AS result_reason,
       CASE WHEN outcome = 'REPLAY' THEN result_transaction_id END AS result_transaction_id
FROM j
"""

TOKEN_EXPIRY_SWEEP_SQL = """
SELECT token, card_id, expires_at FROM txn_tokens
WHERE NOT used AND expires_at < TIMESTAMP '2025-04-01 00:00:00'
"""


def _unpivot_nulls(table: str, columns: list[str], key: str = "id") -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key, 'not_null' AS rule, "
        f"'{c}' AS column_name FROM {table} WHERE {c} IS NULL" for c in columns)


NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join([
    _unpivot_nulls("ledger_txns", ["card_id", "account_id", "transaction_type", "origin", "amount", "currency",
                                   "status", "is_international", "created_by", "created_at"]),
    _unpivot_nulls("payment_cards", ["account_id", "request_id", "bin", "card_number", "cardholder_name",
                                     "expiry_month", "expiry_year", "is_additional", "status", "created_by",
                                     "created_at"]),
    _unpivot_nulls("card_accounts", ["account_number", "person_id", "account_type", "currency", "status",
                                     "created_by", "created_at"]),
    _unpivot_nulls("persons", ["first_name", "first_surname", "birth_date", "gender", "status", "created_by",
                               "created_at"]),
])

CHECK_RULE_VIOLATIONS_SQL = """
SELECT 'persons' AS table_name, CAST(id AS VARCHAR) AS row_key, 'gender' AS rule, 'gender' AS column_name
FROM persons WHERE gender NOT IN ('M', 'F', 'O')
UNION ALL SELECT 'travel_reports', CAST(id AS VARCHAR), 'travel_dates', 'return_date'
FROM travel_reports WHERE return_date <= departure_date
UNION ALL SELECT 'ledger_txns', CAST(id AS VARCHAR), 'amount', 'amount' FROM ledger_txns WHERE amount <= 0
UNION ALL SELECT 'entity_changes', CAST(seq AS VARCHAR), 'operation', 'op' FROM entity_changes
WHERE op NOT IN ('U', 'D')
"""


def _dupes(table: str, cols: list[str]) -> str:
    value = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, {value} AS key_value, "
            f"count(*) AS row_count FROM {table} WHERE {present} GROUP BY {', '.join(cols)} HAVING count(*) > 1")


DUPLICATE_KEY_VIOLATIONS_SQL = " UNION ALL ".join([
    *[_dupes(t, ["id"]) for t in ("persons", "card_accounts", "card_requests", "payment_cards", "card_blocks",
                                  "account_statements", "travel_reports", "ledger_txns")],
    _dupes("card_accounts", ["account_number"]), _dupes("payment_cards", ["card_number"]),
    _dupes("account_statements", ["account_id", "cutoff_date"]), _dupes("txn_tokens", ["token"]),
])


def _orphans(table: str, col: str, target: str, target_col: str, key: str = "id") -> str:
    return (f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key, 'foreign_key' AS rule, "
            f"'{col}' AS column_name FROM {table} WHERE {col} IS NOT NULL "
            f"AND {col} NOT IN (SELECT {target_col} FROM {target} WHERE {target_col} IS NOT NULL)")


ORPHAN_REFERENCES_SQL = " UNION ALL ".join([
    _orphans("card_accounts", "person_id", "persons", "id"),
    _orphans("card_requests", "account_id", "card_accounts", "id"),
    _orphans("payment_cards", "account_id", "card_accounts", "id"),
    _orphans("account_statements", "account_id", "card_accounts", "id"),
    _orphans("ledger_txns", "account_id", "card_accounts", "id"),
    _orphans("payment_cards", "request_id", "card_requests", "id"),
    _orphans("payment_cards", "bin", "card_bins", "bin"),
    _orphans("card_blocks", "card_id", "payment_cards", "id"),
    _orphans("travel_reports", "card_id", "payment_cards", "id"),
    _orphans("ledger_txns", "card_id", "payment_cards", "id"),
    _orphans("txn_tokens", "card_id", "payment_cards", "id", key="token"),
])

LEDGER_CONFORM_SQL = """
SELECT id, card_id, account_id, rtrim(transaction_type) AS transaction_type, rtrim(origin) AS origin, amount,
       rtrim(currency) AS currency, rtrim(status) AS status, merchant_name, merchant_city,
       rtrim(merchant_country) AS merchant_country, merchant_category, latitude, longitude, authorization_code,
       is_international, raw_payload, created_by, created_at
FROM ledger_txns
"""

# Statements. Ledger movement is the signed sum of posted rows (ACT, amount above 0, once per id).
_MOVES = """
led AS (SELECT DISTINCT ON (id) * FROM ledger_txns),
mv AS (SELECT account_id, created_at,
              CASE WHEN rtrim(transaction_type) IN ('PUR', 'WIT') THEN amount
                   WHEN rtrim(transaction_type) IN ('PAY', 'REV') THEN -amount ELSE 0 END AS signed
       FROM led WHERE rtrim(status) = 'ACT' AND amount > 0)
"""

STATEMENT_CLOSE_SQL = "WITH " + _MOVES + """,
prior AS (
  SELECT account_id, cutoff_date, closing_balance,
         row_number() OVER (PARTITION BY account_id ORDER BY cutoff_date DESC, id DESC) AS rn
  FROM account_statements WHERE cutoff_date < DATE '2025-03-15'),
cp AS (
  SELECT a.id AS account_id, coalesce(p.cutoff_date, DATE '1900-01-01') AS prior_cut,
         coalesce(p.closing_balance, 0) AS opening
  FROM card_accounts a LEFT JOIN prior p ON p.account_id = a.id AND p.rn = 1),
cl AS (
  SELECT cp.account_id, cp.opening,
         CAST(cp.opening + coalesce(sum(m.signed), 0) AS DECIMAL(12,2)) AS closing
  FROM cp LEFT JOIN mv m ON m.account_id = cp.account_id AND m.created_at > CAST(cp.prior_cut AS TIMESTAMP)
   AND m.created_at <= TIMESTAMP '2025-03-15 00:00:00'
  GROUP BY cp.account_id, cp.opening)
SELECT account_id, DATE '2025-03-15' AS cutoff_date, CAST(opening AS DECIMAL(12,2)) AS opening_balance,
       closing AS closing_balance,
       CAST(CASE WHEN closing > 0 THEN round(closing * 0.10, 2) ELSE 0 END AS DECIMAL(12,2)) AS minimum_payment,
       DATE '2025-03-30' AS payment_due_date
FROM cl
"""

STATEMENT_RECONCILIATION_SQL = "WITH " + _MOVES + """,
s AS (
  SELECT st.*, (SELECT p.closing_balance FROM account_statements p
                WHERE p.account_id = st.account_id AND p.cutoff_date < st.cutoff_date
                ORDER BY p.cutoff_date DESC, p.id DESC LIMIT 1) AS expected_opening,
               coalesce((SELECT max(p.cutoff_date) FROM account_statements p
                         WHERE p.account_id = st.account_id AND p.cutoff_date < st.cutoff_date),
                        DATE '1900-01-01') AS from_cut
  FROM account_statements st),
e AS (
  SELECT s.id AS statement_id, s.account_id, s.cutoff_date, s.opening_balance, s.expected_opening,
         s.closing_balance,
         CAST(s.opening_balance + coalesce(sum(m.signed), 0) AS DECIMAL(12,2)) AS expected_closing
  FROM s LEFT JOIN mv m ON m.account_id = s.account_id AND m.created_at > CAST(s.from_cut AS TIMESTAMP)
   AND m.created_at <= CAST(s.cutoff_date AS TIMESTAMP)
  GROUP BY s.id, s.account_id, s.cutoff_date, s.opening_balance, s.expected_opening, s.closing_balance)
SELECT * FROM e
WHERE (expected_opening IS NOT NULL AND opening_balance <> expected_opening) OR closing_balance <> expected_closing
"""

STATEMENT_BACKFILL_SQL = "WITH " + _MOVES + """,
cuts AS (SELECT unnest([DATE '2024-10-15', DATE '2024-11-15', DATE '2024-12-15', DATE '2025-01-15',
                        DATE '2025-02-15', DATE '2025-03-15']) AS cutoff_date),
g AS (
  SELECT a.id AS account_id, c.cutoff_date,
         CAST(coalesce((SELECT sum(m.signed) FROM mv m WHERE m.account_id = a.id
                        AND m.created_at <= CAST(c.cutoff_date AS TIMESTAMP)), 0) AS DECIMAL(12,2)) AS closing
  FROM card_accounts a, cuts c)
SELECT account_id, cutoff_date,
       CAST(coalesce(lag(closing) OVER (PARTITION BY account_id ORDER BY cutoff_date), 0) AS DECIMAL(12,2))
         AS opening_balance,
       closing AS closing_balance
FROM g
"""

MINIMUM_PAYMENT_STATUS_SQL = """
WITH led AS (SELECT DISTINCT ON (id) * FROM ledger_txns),
pay AS (SELECT account_id, created_at, amount FROM led
        WHERE rtrim(transaction_type) = 'PAY' AND rtrim(status) = 'ACT' AND amount > 0),
s AS (SELECT * FROM account_statements
      WHERE minimum_payment > 0 AND payment_due_date IS NOT NULL AND payment_due_date <= DATE '2025-03-28'),
j AS (
  SELECT s.id AS statement_id, s.account_id, s.cutoff_date, s.minimum_payment,
         CAST(coalesce(sum(p.amount), 0) AS DECIMAL(12,2)) AS paid_amount
  FROM s LEFT JOIN pay p ON p.account_id = s.account_id AND p.created_at > CAST(s.cutoff_date AS TIMESTAMP)
   AND p.created_at < CAST(s.payment_due_date + 1 AS TIMESTAMP)
  GROUP BY s.id, s.account_id, s.cutoff_date, s.minimum_payment)
SELECT *, CASE WHEN paid_amount >= minimum_payment THEN 'MET' ELSE 'MISSED' END AS status FROM j
"""

ISSUER_ACTIVITY_SQL = """
WITH led AS (SELECT DISTINCT ON (id) * FROM ledger_txns),
per_card AS (
  SELECT card_id, count(*) AS n,
         sum(CASE WHEN rtrim(transaction_type) = 'PUR' AND rtrim(status) = 'ACT' AND amount > 0 THEN amount END) AS p,
         count(*) FILTER (WHERE is_international) AS intl
  FROM led GROUP BY card_id)
SELECT b.issuer_id, b.issuer_name, b.card_type, count(*) AS active_cards, sum(pc.n) AS ledger_rows,
       CAST(coalesce(sum(pc.p), 0) AS DECIMAL(22,2)) AS purchase_total, sum(pc.intl) AS international_rows
FROM per_card pc JOIN payment_cards c ON c.id = pc.card_id JOIN card_bins b ON b.bin = c.bin
GROUP BY b.issuer_id, b.issuer_name, b.card_type
"""
