"""Plain SQL statements of the models, for cross-checking the Spark plans.

Each statement runs in DuckDB over the landing tables registered as views
under their own names.  They are written in the direct, unoptimised form of
each rule -- every candidate pair ranked, lateral top-1 version lookups by
ranking all earlier versions, policies joined to every calendar day they
cover -- so that comparing them with the Spark jobs tests the rewrites
(lowest-with-lowest pairing, next-start ranges, month expansion,
drill-across) rather than repeating them.  The run clock is
2024-12-31 23:59:59 UTC and the calendar spans 800 days either side.
"""

from __future__ import annotations


def _ts_text(col: str) -> str:
    """Postgres-style UTC text of a timestamp with a ``+00`` suffix."""
    return (
        f"(strftime(timezone('UTC', {col}), '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN epoch_us({col}) % 1000000 <> 0 THEN '.' || "
        f"rtrim(lpad(CAST(epoch_us({col}) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END || '+00')"
    )


def _utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


AS_OF = "TIMESTAMPTZ '2024-12-31 23:59:59+00'"
_NORMALIZE = "trim(regexp_replace(upper(full_name), '[ \\t\\n\\r\\x0B\\f]+', ' ', 'g'), ' ')"

STAGING_CTES = f"""
stg_lending_branches AS (
  SELECT DISTINCT branch_id, branch_name, city, opened_at,
    'staging.lending_branches' AS record_source, 'lending_core' AS source_system, loaded_at
  FROM lending_branches),
stg_lending_customers AS (
  SELECT DISTINCT customer_id AS lending_customer_id, national_id, phone_number, full_name,
    {_NORMALIZE} AS normalized_full_name, email, primary_branch_id, created_at,
    'staging.lending_customers' AS record_source, 'lending_core' AS source_system, loaded_at
  FROM lending_customers),
stg_insurance_policy_holders AS (
  SELECT DISTINCT policy_holder_id, national_id, phone_number, full_name,
    {_NORMALIZE} AS normalized_full_name, email, created_at,
    'staging.insurance_policy_holders' AS record_source, 'insurance_core' AS source_system, loaded_at
  FROM insurance_policy_holders),
stg_lending_loan_applications AS (
  SELECT DISTINCT application_id, customer_id AS lending_customer_id, branch_id, amount_requested,
    status AS application_status, applied_at,
    'staging.lending_loan_applications' AS record_source, 'lending_core' AS source_system, loaded_at
  FROM lending_loan_applications),
stg_loan_rows AS (
  SELECT DISTINCT loan_id, application_id, customer_id AS lending_customer_id, branch_id,
    principal_amount, status AS loan_status, disbursement_date, created_at,
    'staging.lending_loans' AS record_source, 'lending_core' AS source_system, loaded_at
  FROM lending_loans),
stg_lending_loans AS (
  SELECT * FROM stg_loan_rows
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC) = 1),
stg_lending_repayments AS (
  SELECT DISTINCT repayment_id, loan_id, amount, paid_at, status AS repayment_status,
    'staging.lending_repayments' AS record_source, 'lending_core' AS source_system, loaded_at
  FROM lending_repayments),
stg_insurance_policies AS (
  SELECT DISTINCT policy_id, policy_holder_id, policy_number, product_type, premium_amount,
    coverage_start_date, coverage_end_date, status AS policy_status,
    'staging.insurance_policies' AS record_source, 'insurance_core' AS source_system, loaded_at
  FROM insurance_policies),
stg_insurance_claims AS (
  SELECT DISTINCT claim_id, policy_id, claim_amount, status AS claim_status, filed_at, settled_at,
    'staging.insurance_claims' AS record_source, 'insurance_core' AS source_system, loaded_at
  FROM insurance_claims)"""


BASE = "WITH" + STAGING_CTES


def _with(body: str) -> str:
    """A statement over the model chain (unused CTEs are not evaluated)."""
    return BASE + "\n" + body


# Row-set statements of the staging models.
STG_LENDING_BRANCHES = _with("SELECT * FROM stg_lending_branches")
STG_LENDING_CUSTOMERS = _with("SELECT * FROM stg_lending_customers")
STG_LENDING_LOAN_APPLICATIONS = _with("SELECT * FROM stg_lending_loan_applications")
STG_LENDING_REPAYMENTS = _with("SELECT * FROM stg_lending_repayments")
STG_INSURANCE_POLICY_HOLDERS = _with("SELECT * FROM stg_insurance_policy_holders")
STG_INSURANCE_POLICIES = _with("SELECT * FROM stg_insurance_policies")
STG_INSURANCE_CLAIMS = _with("SELECT * FROM stg_insurance_claims")
CURRENT_LOANS = _with(
    "SELECT loan_id, application_id, lending_customer_id, branch_id, principal_amount, loan_status, "
    "disbursement_date, created_at, record_source, source_system, loaded_at FROM stg_lending_loans"
)

APPLICATION_FUNNEL_MONTHLY = _with(
    "SELECT a.branch_id, CAST(date_trunc('month', " + _utc_date("a.applied_at") + ") AS DATE) AS month_start_date, "
    "count(*) AS application_count, "
    "count(*) FILTER (WHERE a.application_status = 'approved') AS approved_count, "
    "count(*) FILTER (WHERE a.application_status = 'rejected') AS rejected_count, "
    "count(*) FILTER (WHERE a.application_status = 'pending') AS pending_count, "
    "count(*) FILTER (WHERE a.application_status IS NULL OR a.application_status NOT IN ('approved', 'rejected', 'pending')) AS other_status_count, "
    "CAST(sum(a.amount_requested) AS DECIMAL(24,2)) AS amount_requested, "
    "count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stg_lending_loans l WHERE l.application_id = a.application_id)) AS converted_count, "
    "count(*) FILTER (WHERE a.application_status = 'approved') / count(*) AS approval_rate, "
    "count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stg_lending_loans l WHERE l.application_id = a.application_id)) / count(*) AS conversion_rate "
    "FROM stg_lending_loan_applications a GROUP BY 1, 2"
)

# Identity resolution.

# Dimensions and facts.

# Mart and its measures.

# Metrics, views and reports.

# Checks.
CHECK_NOT_NULL = "SELECT * FROM lending_branches WHERE city IS NULL"
CHECK_UNIQUE = (
    "SELECT repayment_id, count(*) AS row_count FROM lending_repayments WHERE repayment_id IS NOT NULL "
    "GROUP BY 1 HAVING count(*) > 1"
)
CHECK_UNIQUE_COMBINATION = (
    "SELECT customer_id, loaded_at, count(*) AS row_count FROM lending_customers GROUP BY 1, 2 HAVING count(*) > 1"
)
CHECK_ACCEPTED_VALUES = (
    "SELECT status, count(*) AS row_count FROM lending_repayments "
    "WHERE status IS NOT NULL AND status NOT IN ('completed', 'failed') GROUP BY 1"
)
CHECK_RELATIONSHIP = (
    "SELECT r.loan_id, count(*) AS row_count FROM lending_repayments r WHERE r.loan_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM lending_loans l WHERE l.loan_id = r.loan_id) GROUP BY 1"
)
CHECK_FRESHNESS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, max(loaded_at) AS max_loaded_at, "
    f"CAST(floor((epoch_us({AS_OF}) - epoch_us(max(loaded_at))) / 1000000) AS BIGINT) AS age_seconds, "
    f"coalesce(floor((epoch_us({AS_OF}) - epoch_us(max(loaded_at))) / 1000000) < 172800, false) AS passed FROM {t}"
    for t in (
        "lending_branches",
        "lending_customers",
        "insurance_policy_holders",
        "lending_loan_applications",
        "lending_loans",
        "lending_repayments",
        "insurance_policies",
        "insurance_claims",
    )
)
_EMAIL_OK = "regexp_full_match(email, '[^@ \\t\\n\\r\\x0B\\f]+@[^@ \\t\\n\\r\\x0B\\f]+\\.[^@ \\t\\n\\r\\x0B\\f]+')"
CHECK_EMAIL_FORMAT = (
    f"SELECT 'lending_customers' AS table_name, customer_id AS id, loaded_at, email FROM lending_customers "
    f"WHERE email IS NOT NULL AND NOT {_EMAIL_OK} UNION ALL "
    f"SELECT 'insurance_policy_holders', policy_holder_id, loaded_at, email FROM insurance_policy_holders "
    f"WHERE email IS NOT NULL AND NOT {_EMAIL_OK}"
)
CHECK_MINIMUM_AMOUNT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min({c}) AS min_value, "
    f"count(*) FILTER (WHERE {c} < 0) AS below_zero_rows, coalesce(min({c}) >= 0, false) AS passed FROM {t}"
    for t, c in (
        ("lending_loan_applications", "amount_requested"),
        ("lending_loans", "principal_amount"),
        ("lending_repayments", "amount"),
        ("insurance_policies", "premium_amount"),
        ("insurance_claims", "claim_amount"),
    )
)
CHECK_SNAPSHOT_HISTORY = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(DISTINCT loaded_at) FROM {t}) AS batch_count, "
    f"(SELECT max(n) FROM (SELECT count(*) AS n FROM {t} GROUP BY {k})) AS max_rows_per_key, "
    f"(SELECT count(DISTINCT loaded_at) FROM {t}) >= 3 AND "
    f"(SELECT max(n) FROM (SELECT count(*) AS n FROM {t} GROUP BY {k})) >= 2 AS passed"
    for t, k in (("lending_customers", "customer_id"), ("lending_branches", "branch_id"))
)

# Loaders (the stand-in splits used by their jobs are stated inline).
UPSERT_BY_KEY = (
    "WITH c AS (SELECT DISTINCT * FROM lending_customers), "
    "t AS (SELECT * FROM c WHERE loaded_at = TIMESTAMPTZ '2023-06-30 23:59:59+00'), "
    "u AS (SELECT * FROM c WHERE loaded_at = TIMESTAMPTZ '2024-12-31 23:59:59+00') "
    "SELECT * FROM t WHERE customer_id NOT IN (SELECT customer_id FROM u) UNION ALL SELECT * FROM u"
)
APPEND_LANDING_BATCH = "SELECT * FROM lending_repayments"
LAND_FULL_REFRESH = (
    "SELECT repayment_id, loan_id, amount, paid_at, status, TIMESTAMPTZ '2025-01-31 23:59:59+00' AS loaded_at "
    "FROM (SELECT DISTINCT * FROM lending_repayments) "
    "QUALIFY row_number() OVER (PARTITION BY repayment_id ORDER BY loaded_at DESC) = 1"
)
LAND_SNAPSHOT = (
    "WITH d AS (SELECT DISTINCT * FROM lending_customers) "
    "SELECT * FROM d WHERE loaded_at <> TIMESTAMPTZ '2025-01-31 23:59:59+00' UNION ALL "
    "SELECT customer_id, national_id, phone_number, full_name, email, primary_branch_id, created_at, "
    "TIMESTAMPTZ '2025-01-31 23:59:59+00' FROM d WHERE loaded_at = (SELECT max(loaded_at) FROM d)"
)

#: Every month end against every loan version and payment before it.
LOAN_BOOK_MONTHLY = f"""
WITH months AS (
  SELECT CAST(m + INTERVAL 1 MONTH AS DATE) AS after_end
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS s(m)),
known AS (
  SELECT after_end, l.* FROM months JOIN (SELECT DISTINCT * FROM lending_loans) l ON {_utc_date("loaded_at")} < after_end
  QUALIFY row_number() OVER (PARTITION BY after_end, loan_id ORDER BY loaded_at DESC) = 1),
book AS (SELECT * FROM known WHERE disbursement_date < after_end AND status <> 'closed'),
paid AS (
  SELECT b.after_end, b.loan_id, sum(r.amount) AS paid, max({_utc_date("r.paid_at")}) FILTER (r.amount > 0) AS last_paid
  FROM book b JOIN (SELECT DISTINCT * FROM lending_repayments WHERE status = 'completed') r
    ON r.loan_id = b.loan_id AND {_utc_date("r.paid_at")} < b.after_end
  GROUP BY ALL),
owed AS (
  SELECT branch_id, after_end - 1 AS month_end_date, greatest(principal_amount - coalesce(paid, 0), 0) AS owed,
    status = 'defaulted' OR (after_end - 1 - disbursement_date > 90 AND coalesce(after_end - 1 - last_paid > 90, true)) AS at_risk
  FROM book LEFT JOIN paid USING (after_end, loan_id))
SELECT branch_id, CAST(month_end_date AS DATE) AS month_end_date, count(*) AS loan_count, sum(owed) AS outstanding_amount,
  coalesce(sum(owed) FILTER (at_risk), 0) AS at_risk_amount,
  CAST(coalesce(sum(owed) FILTER (at_risk), 0) AS DOUBLE) / nullif(CAST(sum(owed) AS DOUBLE), 0) AS at_risk_ratio
FROM owed GROUP BY branch_id, month_end_date"""

#: Every policy on every day of its coverage.
EARNED_PREMIUM_MONTHLY = f"""
WITH policies AS (SELECT DISTINCT ON (policy_id) *, greatest(coverage_end_date, coverage_start_date) AS last_day FROM insurance_policies),
days AS (
  SELECT product_type, premium_amount::DOUBLE / (last_day - coverage_start_date + 1) AS part,
    unnest(generate_series(coverage_start_date::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY)) AS day
  FROM policies),
earned AS (SELECT product_type, date_trunc('month', day)::DATE AS month_start_date, sum(part) AS earned FROM days GROUP BY ALL),
claimed AS (
  SELECT product_type, date_trunc('month', {_utc_date("filed_at")})::DATE AS month_start_date, sum(claim_amount) AS claimed
  FROM (SELECT DISTINCT * FROM insurance_claims) JOIN policies USING (policy_id) GROUP BY ALL)
SELECT product_type, month_start_date, round(coalesce(earned, 0), 2) AS earned_premium, coalesce(claimed, 0) AS claim_amount,
  round(claimed_or_zero / nullif(earned, 0), 4) AS loss_ratio
FROM (SELECT *, coalesce(claimed, 0)::DOUBLE AS claimed_or_zero FROM earned FULL JOIN claimed USING (product_type, month_start_date))"""

ORACLE_SQL: dict[str, str] = {
    "stg_lending_branches": STG_LENDING_BRANCHES,
    "stg_lending_customers": STG_LENDING_CUSTOMERS,
    "stg_lending_loan_applications": STG_LENDING_LOAN_APPLICATIONS,
    "stg_lending_repayments": STG_LENDING_REPAYMENTS,
    "stg_insurance_policy_holders": STG_INSURANCE_POLICY_HOLDERS,
    "stg_insurance_policies": STG_INSURANCE_POLICIES,
    "stg_insurance_claims": STG_INSURANCE_CLAIMS,
    "stg_lending_loans": CURRENT_LOANS,
    "application_funnel_monthly": APPLICATION_FUNNEL_MONTHLY,
    "stream_loans_merge": CURRENT_LOANS,
    "loan_book_monthly": LOAN_BOOK_MONTHLY,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_unique_combination": CHECK_UNIQUE_COMBINATION,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_relationship": CHECK_RELATIONSHIP,
    "check_freshness": CHECK_FRESHNESS,
    "check_email_format": CHECK_EMAIL_FORMAT,
    "check_minimum_amount": CHECK_MINIMUM_AMOUNT,
    "check_snapshot_history": CHECK_SNAPSHOT_HISTORY,
}
