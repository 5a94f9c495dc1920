"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each entry is a self-contained statement over the raw tables ``purchases``,
``purchase_files`` and ``purchase_events`` registered as views. The shared stages
(clean table, enriched table, customer features, RFM scores) are common table
expressions, so every statement restates the whole computation independently of
the Spark operators. Tests run these in DuckDB and compare with the Spark queries.
"""

from __future__ import annotations

from cartwise.schema import CUSTOMER_NUMERIC, TX_NUMERIC

# Leading/trailing Unicode white space plus U+001C..U+001F, in RE2 syntax.
_WS = r"[\pZ\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\pL+|\\PL+'), "
        "lambda r: upper(r[1]) || lower(r[2:])), '')"
    )


def _band(x: str) -> str:
    return (
        f"CASE WHEN {x} > 0 AND {x} <= 25 THEN 'Under 25' WHEN {x} > 25 AND {x} <= 34 THEN '25-34' "
        f"WHEN {x} > 34 AND {x} <= 44 THEN '35-44' WHEN {x} > 44 AND {x} <= 54 THEN '45-54' "
        f"WHEN {x} > 54 AND {x} <= 64 THEN '55-64' WHEN {x} > 64 AND {x} <= 120 THEN '65+' END"
    )


def _band_order(x: str) -> str:
    return (
        f"CASE WHEN {x} > 0 AND {x} <= 25 THEN 1 WHEN {x} > 25 AND {x} <= 34 THEN 2 "
        f"WHEN {x} > 34 AND {x} <= 44 THEN 3 WHEN {x} > 44 AND {x} <= 54 THEN 4 "
        f"WHEN {x} > 54 AND {x} <= 64 THEN 5 WHEN {x} > 64 AND {x} <= 120 THEN 6 END"
    )


CLEAN = f"""clean AS (
  SELECT row_id, customer_id,
    strptime(replace(purchase_date, 'T', ' '), '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS purchase_ts,
    {_title(_strip('product_category'))} AS product_category,
    product_price, quantity, total_amount,
    {_strip('payment_method')} AS payment_method,
    coalesce(CAST(returns AS INTEGER), 0) AS returned,
    {_strip('customer_name')} AS customer_name,
    age,
    {_title(_strip('gender'))} AS gender,
    churn
  FROM purchases)"""

ENRICHED = f"""enriched AS (
  SELECT *, product_price * quantity AS total_spending,
    CAST(year(purchase_ts) AS INTEGER) AS purchase_year,
    CAST(month(purchase_ts) AS INTEGER) AS purchase_month,
    strftime(purchase_ts, '%Y-%m') AS purchase_period,
    {_band('age')} AS age_group
  FROM clean)"""

FEATURES = f"""anchor AS (SELECT max(purchase_ts) AS anchor_ts FROM clean),
feats0 AS (
  SELECT customer_id,
    max(purchase_ts) AS last_purchase_ts,
    count(*) AS frequency,
    CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS clv,
    CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / count(total_amount) AS aov,
    arg_min(age, row_id) FILTER (WHERE age IS NOT NULL) AS age,
    arg_min(gender, row_id) FILTER (WHERE gender IS NOT NULL) AS gender,
    sum(returned) / count(returned) AS return_rate,
    arg_min(churn, row_id) FILTER (WHERE churn IS NOT NULL) AS churn
  FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id),
feats AS (
  SELECT customer_id, date_sub('day', last_purchase_ts, anchor_ts) AS recency, frequency, clv, aov,
    age, gender, return_rate, churn, {_band('age')} AS age_group,
    CAST(frequency > 1 AS INTEGER) AS is_repeat, last_purchase_ts
  FROM feats0, anchor)"""


def _score(metric: str, order: str) -> str:
    rank = (
        f"CASE WHEN {metric} IS NOT NULL THEN row_number() OVER "
        f"(PARTITION BY {metric} IS NULL ORDER BY {metric} {order}, customer_id) END"
    )
    n = f"count({metric}) OVER ()"
    return f"CASE WHEN {metric} IS NULL THEN NULL WHEN {n} = 1 THEN 1 ELSE greatest(1, (5 * ({rank} - 1) + {n} - 2) // ({n} - 1)) END"


SCORED = f"""scores AS (
  SELECT *, CAST({_score('recency', 'DESC')} AS INTEGER) AS r_score,
    CAST({_score('frequency', 'ASC')} AS INTEGER) AS f_score,
    CAST({_score('clv', 'ASC')} AS INTEGER) AS m_score
  FROM feats),
seg AS (
  SELECT *, CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'High Value (Champions)'
    WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
    WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
    ELSE 'Lost Customers' END AS segment
  FROM scores)"""

PROFILES = """profiles AS (
  SELECT segment, count(*) AS customer_count, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
    CAST(sum(CAST(clv AS DECIMAL(28,2))) AS DOUBLE) / count(clv) AS avg_clv, avg(aov) AS avg_aov,
    avg(age) AS avg_age, avg(return_rate) AS avg_return_rate, avg(churn) AS churn_rate
  FROM seg GROUP BY segment)"""

_STAGES = {"clean": CLEAN, "enriched": ENRICHED, "features": FEATURES, "scored": SCORED, "profiles": PROFILES}
_NEEDS = {
    "clean": ["clean"],
    "enriched": ["clean", "enriched"],
    "features": ["clean", "features"],
    "scored": ["clean", "features", "scored"],
    "profiles": ["clean", "features", "scored", "profiles"],
    "all": ["clean", "enriched", "features", "scored", "profiles"],
}


def _with(stage: str | None, body: str) -> str:
    if stage is None:
        return body
    return "WITH " + ",\n".join(_STAGES[s] for s in _NEEDS[stage]) + "\n" + body


_MONEY = "CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18,2))), 0) AS DOUBLE)"
_MONEY_NULL = "CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE)"
_CLEAN_COLS = (
    "row_id, customer_id, purchase_ts, product_category, product_price, quantity, total_amount, "
    "payment_method, returned, customer_name, age, gender, churn"
)


def _describe(source: str, cols) -> str:
    parts = []
    for c in cols:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


def _corr(cols) -> str:
    parts = []
    for a in cols:
        for b in cols:
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            ok = f"regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0"
            val = "1.0" if a == b else f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {ok} THEN {val} END AS corr FROM enriched")
    return "\nUNION ALL\n".join(parts)


_RAW_TYPES = (
    ("row_id", "bigint"), ("customer_id", "bigint"), ("purchase_date", "string"), ("product_category", "string"),
    ("product_price", "double"), ("quantity", "int"), ("total_amount", "double"), ("payment_method", "string"),
    ("customer_age", "int"), ("returns", "double"), ("customer_name", "string"), ("age", "int"),
    ("gender", "string"), ("churn", "int"),
)
_ENRICHED_COLS = _CLEAN_COLS.split(", ") + [
    "total_spending", "purchase_year", "purchase_month", "purchase_period", "age_group"
]


def _schema_profile() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null FROM purchases"
        for i, (c, t) in enumerate(_RAW_TYPES, start=1)
    )


def _null_counts() -> str:
    raw = [
        f"SELECT 'raw' AS stage, '{c}' AS column_name, count(*) - count({c}) AS null_count FROM purchases"
        for c, _ in _RAW_TYPES
    ]
    enr = [
        f"SELECT 'enriched' AS stage, '{c}' AS column_name, count(*) - count({c}) AS null_count FROM enriched"
        for c in _ENRICHED_COLS
    ]
    return "\nUNION ALL\n".join(raw + enr)


def _dup_keys(prefix: str = "") -> str:
    return ", ".join(prefix + c for c, _ in _RAW_TYPES if c != "row_id")


_BOX = """box AS (
  SELECT product_category, count(*) AS n, quantile_cont(total_amount, 0.25) AS q1,
    quantile_cont(total_amount, 0.5) AS median, quantile_cont(total_amount, 0.75) AS q3
  FROM clean WHERE product_category IS NOT NULL AND total_amount IS NOT NULL GROUP BY product_category),
fences AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM box)"""


def _stat_stage(body: str) -> str:
    return "WITH " + CLEAN + ",\n" + ENRICHED + ",\n" + body


_HIST = """vals AS (SELECT CAST(age AS DOUBLE) AS v FROM enriched WHERE age IS NOT NULL),
st AS (SELECT count(v) AS n, min(v) AS vmin, max(v) AS vmax, stddev_samp(v) AS sd FROM vals HAVING count(v) > 0),
rng AS (SELECT *, CASE WHEN vmin = vmax THEN vmin - 0.5 ELSE vmin END AS lo,
  CASE WHEN vmin = vmax THEN vmax + 0.5 ELSE vmax END AS hi FROM st)"""


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB statement stating its result."""
    q: dict[str, str] = {}
    q["clean_transactions"] = _with("clean", f"SELECT {_CLEAN_COLS} FROM clean")
    q["enrich_transactions"] = _with("enriched", "SELECT * FROM enriched")
    q["drop_redundant_column"] = "SELECT * EXCLUDE (customer_age) FROM purchases"
    q["impute_returns"] = "SELECT row_id, coalesce(CAST(returns AS INTEGER), 0) AS returned FROM purchases"
    q["strip_whitespace"] = (
        f"SELECT row_id, {_strip('product_category')} AS product_category, {_strip('payment_method')} AS payment_method, "
        f"{_strip('gender')} AS gender, {_strip('customer_name')} AS customer_name FROM purchases"
    )
    q["title_case"] = (
        f"SELECT row_id, {_title(_strip('product_category'))} AS product_category, "
        f"{_title(_strip('gender'))} AS gender FROM purchases"
    )
    q["parse_timestamp"] = (
        "SELECT row_id, strptime(replace(purchase_date, 'T', ' '), '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS purchase_ts "
        "FROM purchases"
    )
    q["date_parts"] = _with("enriched", "SELECT row_id, purchase_year, purchase_month FROM enriched")
    q["month_period"] = _with(
        "clean",
        "SELECT row_id, strftime(purchase_ts, '%Y-%m') AS purchase_period, date_trunc('month', purchase_ts)::TIMESTAMP "
        "AS month_start FROM clean",
    )
    q["total_spending"] = "SELECT row_id, product_price * quantity AS total_spending FROM purchases"
    q["age_group"] = f"SELECT row_id, {_band('age')} AS age_group, {_band_order('age')} AS age_group_order FROM purchases"
    q["filter_category"] = _with("clean", f"SELECT {_CLEAN_COLS} FROM clean WHERE product_category = 'Clothing'")
    q["drop_duplicate_rows"] = _with(
        "clean",
        f"SELECT {_CLEAN_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, purchase_ts, "
        "product_category, product_price, quantity, total_amount, payment_method, returned, customer_name, age, "
        "gender, churn ORDER BY row_id) AS k FROM clean) WHERE k = 1",
    )
    q["anchor_date"] = _with("clean", "SELECT max(purchase_ts) AS anchor_ts FROM clean")
    feat_cols = "customer_id, recency, frequency, clv, aov, age, gender, return_rate, churn, age_group, is_repeat"
    q["customer_features"] = _with("features", f"SELECT {feat_cols} FROM feats")
    q["customer_recency"] = _with("features", "SELECT customer_id, last_purchase_ts, recency FROM feats")
    q["customer_frequency"] = _with("features", "SELECT customer_id, frequency FROM feats")
    q["customer_lifetime_value"] = _with("features", "SELECT customer_id, clv FROM feats")
    q["customer_average_order"] = _with("features", "SELECT customer_id, aov FROM feats")
    q["customer_first_attributes"] = _with("features", "SELECT customer_id, age, gender, churn FROM feats")
    q["customer_return_rate"] = _with("features", "SELECT customer_id, return_rate FROM feats")
    q["repeat_flag"] = _with("features", "SELECT customer_id, frequency, is_repeat FROM feats")
    q["ordinal_rank"] = _with(
        "features",
        "SELECT customer_id, clv AS metric_value, row_number() OVER (ORDER BY clv, customer_id) AS rank FROM feats",
    )
    q["quantile_bucket"] = _with(
        "features",
        "SELECT customer_id, rank, CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (rank - 1) + n - 2) // (n - 1)) END "
        "AS INTEGER) AS bucket FROM (SELECT customer_id, row_number() OVER (ORDER BY clv, customer_id) AS rank, "
        "count(*) OVER () AS n FROM feats)",
    )
    q["rfm_scores"] = _with("scored", "SELECT customer_id, r_score, f_score, m_score FROM seg")
    q["rfm_segments"] = _with(
        "scored", "SELECT customer_id, recency, frequency, clv, r_score, f_score, m_score, segment FROM seg"
    )
    q["segment_counts"] = _with("scored", "SELECT segment, count(*) AS customers FROM seg GROUP BY segment")
    q["segment_profiles"] = _with("profiles", "SELECT * FROM profiles")
    q["segment_contribution"] = _with(
        "scored",
        "SELECT segment, count(*) AS customers, count(*) / (SELECT count(*) FROM seg) AS customer_share, "
        "CAST(sum(CAST(clv AS DECIMAL(28,2))) AS DOUBLE) AS revenue, "
        "CAST(sum(CAST(clv AS DECIMAL(28,2))) AS DOUBLE) / nullif((SELECT CAST(sum(CAST(clv AS DECIMAL(28,2))) AS DOUBLE) "
        "FROM seg), 0) AS revenue_share FROM seg GROUP BY segment",
    )
    q["lost_segment_metrics"] = _with(
        "scored",
        "SELECT count(*) FILTER (WHERE segment = 'Lost Customers') AS customer_count, "
        "avg(return_rate) FILTER (WHERE segment = 'Lost Customers') AS avg_return_rate, "
        "avg(recency) FILTER (WHERE segment = 'Lost Customers') AS avg_recency FROM seg",
    )
    q["segment_monthly_revenue"] = (
        "WITH " + ",\n".join([CLEAN, ENRICHED, FEATURES, SCORED])
        + f"\nSELECT date_trunc('month', e.purchase_ts)::TIMESTAMP AS month_start, s.segment, {_MONEY} AS revenue, "
        "count(*) AS purchases, count(DISTINCT e.customer_id) AS customers FROM enriched e JOIN seg s USING (customer_id) "
        "WHERE e.purchase_ts IS NOT NULL GROUP BY 1, 2"
    )
    q["segment_category_mix"] = _with(
        "scored",
        f"SELECT segment, product_category, revenue, purchases, revenue / nullif(seg_total, 0) AS share FROM ("
        f"SELECT s.segment, c.product_category, {_MONEY} AS revenue, count(*) AS purchases, "
        f"sum({_MONEY}) OVER (PARTITION BY s.segment) AS seg_total FROM clean c JOIN seg s USING (customer_id) "
        "GROUP BY 1, 2) WHERE product_category IS NOT NULL",
    )
    q["revenue_by_category"] = _with(
        "clean",
        f"SELECT product_category, {_MONEY} AS revenue, count(*) AS transactions FROM clean "
        "WHERE product_category IS NOT NULL GROUP BY 1",
    )
    q["monthly_revenue"] = _with(
        "clean",
        f"SELECT date_trunc('month', purchase_ts)::TIMESTAMP AS month_start, {_MONEY} AS revenue, "
        "count(*) AS transactions FROM clean WHERE purchase_ts IS NOT NULL GROUP BY 1",
    )
    q["category_monthly_revenue"] = _with(
        "enriched",
        f"SELECT date_trunc('month', purchase_ts)::TIMESTAMP AS month_start, product_category, {_MONEY} AS revenue, "
        "count(*) AS purchases FROM enriched WHERE purchase_ts IS NOT NULL AND product_category IS NOT NULL GROUP BY 1, 2",
    )
    q["payment_method_share"] = _with(
        "clean",
        "SELECT payment_method, count(*) AS transactions, count(*) / sum(count(*)) OVER () AS share FROM clean "
        "WHERE payment_method IS NOT NULL GROUP BY 1",
    )
    q["gender_counts"] = _with(
        "clean", "SELECT gender, count(*) AS transactions FROM clean WHERE gender IS NOT NULL GROUP BY 1"
    )
    q["frequency_distribution"] = _with("features", "SELECT frequency, count(*) AS customers FROM feats GROUP BY 1")
    q["category_by_gender"] = _with(
        "clean",
        "SELECT gender, product_category, count(*) AS transactions FROM clean WHERE gender IS NOT NULL "
        "AND product_category IS NOT NULL GROUP BY 1, 2",
    )
    q["repeat_customer_rate"] = _with(
        "features",
        "SELECT count(*) AS customers, count(*) FILTER (WHERE frequency > 1) AS repeat_customers, "
        "(count(*) FILTER (WHERE frequency > 1)) / nullif(count(*), 0) AS repeat_rate FROM feats",
    )
    q["churn_rate"] = _with(
        "features",
        "SELECT count(*) AS customers, count(*) FILTER (WHERE churn = 1) AS churned, avg(churn) AS churn_rate FROM feats",
    )
    for name, key in (
        ("churn_by_category", "product_category"),
        ("churn_by_return", "returned"),
        ("churn_by_payment_method", "payment_method"),
    ):
        q[name] = _with(
            "clean", f"SELECT {key}, count(*) AS rows, avg(churn) AS churn_rate FROM clean WHERE {key} IS NOT NULL GROUP BY 1"
        )
    q["churn_by_age_group"] = _with(
        "features",
        "SELECT age_group, CASE age_group WHEN 'Under 25' THEN 1 WHEN '25-34' THEN 2 WHEN '35-44' THEN 3 "
        "WHEN '45-54' THEN 4 WHEN '55-64' THEN 5 WHEN '65+' THEN 6 END AS band_order, count(*) AS customers, "
        "avg(churn) AS churn_rate FROM feats WHERE age_group IS NOT NULL GROUP BY 1",
    )
    drivers = []
    for dim, grain, src, key in (
        ("category", "transaction", "clean", "product_category"),
        ("return", "transaction", "clean", "returned"),
        ("payment_method", "transaction", "clean", "payment_method"),
        ("age_group", "customer", "seg", "age_group"),
        ("gender", "customer", "seg", "gender"),
        ("segment", "customer", "seg", "segment"),
    ):
        drivers.append(
            f"SELECT '{dim}' AS dimension, CAST({key} AS VARCHAR) AS value, '{grain}' AS grain, count(*) AS n, "
            f"avg(churn) AS churn_rate FROM {src} WHERE {key} IS NOT NULL GROUP BY {key}"
        )
    q["churn_driver_table"] = _with("scored", "\nUNION ALL\n".join(drivers))
    q["category_revenue_share"] = _with(
        "clean",
        f"SELECT product_category, {_MONEY} AS revenue, {_MONEY} / nullif((SELECT {_MONEY_NULL} FROM clean), 0) "
        "AS revenue_share FROM clean WHERE product_category IS NOT NULL GROUP BY 1",
    )
    q["mean_order_value"] = _with("features", "SELECT avg(aov) AS mean_aov, count(aov) AS customers_used FROM feats")
    q["table_shape"] = _with(
        "clean",
        "SELECT 'raw' AS stage, count(*) AS row_count, 14 AS column_count, count(DISTINCT customer_id) AS "
        "distinct_customers FROM purchases UNION ALL SELECT 'clean', count(*), 13, count(DISTINCT customer_id) FROM clean",
    )
    q["schema_profile"] = _schema_profile()
    q["null_counts"] = _with("enriched", _null_counts())
    q["duplicate_count"] = (
        f"SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, count(*) AS distinct_rows FROM "
        f"(SELECT count(*) AS n FROM purchases GROUP BY {_dup_keys()})"
    )
    q["age_column_check"] = (
        "SELECT count(*) FILTER (WHERE NOT coalesce(customer_age = age, false)) = 0 AS identical, "
        "count(*) FILTER (WHERE NOT coalesce(customer_age = age, false)) AS mismatches, "
        "count(*) FILTER (WHERE customer_age IS NULL OR age IS NULL) AS null_pairs FROM purchases"
    )
    exp = "product_price * CAST(quantity AS DOUBLE)"
    q["amount_reconciliation"] = (
        f"SELECT count(*) FILTER (WHERE NOT coalesce(total_amount = {exp}, false)) = 0 AS identical, "
        f"count(*) FILTER (WHERE NOT coalesce(total_amount = {exp}, false)) AS mismatches, "
        f"count(*) FILTER (WHERE total_amount > {exp}) AS rows_above, "
        f"count(*) FILTER (WHERE total_amount < {exp}) AS rows_below FROM purchases"
    )
    q["amount_ratio_summary"] = (
        "SELECT count(r) AS count, avg(r) AS mean, stddev_samp(r) AS std, min(r) AS min, quantile_cont(r, 0.25) AS p25, "
        "quantile_cont(r, 0.5) AS p50, quantile_cont(r, 0.75) AS p75, max(r) AS max, count(*) FILTER (WHERE z) AS "
        f"zero_divisors FROM (SELECT CASE WHEN {exp} <> 0 THEN total_amount / ({exp}) END AS r, {exp} = 0 AS z "
        "FROM purchases)"
    )
    q["value_counts"] = (
        "SELECT 'payment_method' AS column_name, payment_method AS value, count(*) AS count FROM purchases "
        "WHERE payment_method IS NOT NULL GROUP BY 2 UNION ALL SELECT 'product_category', product_category, count(*) "
        "FROM purchases WHERE product_category IS NOT NULL GROUP BY 2"
    )
    q["value_counts_with_nulls"] = (
        "SELECT 'returns' AS column_name, CASE WHEN returns IS NULL THEN NULL ELSE printf('%.1f', returns) END AS value, "
        "count(*) AS count FROM purchases GROUP BY 2 UNION ALL SELECT 'churn', CAST(churn AS VARCHAR), count(*) "
        "FROM purchases GROUP BY 2"
    )
    q["purchase_audit"] = (
        f"SELECT count(*) AS row_count, (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n "
        f"FROM purchases GROUP BY {_dup_keys()})) AS duplicate_rows, "
        "count(*) FILTER (WHERE NOT coalesce(customer_age = age, false)) = 0 AS ages_identical, "
        "count(*) FILTER (WHERE NOT coalesce(customer_age = age, false)) AS age_mismatches, "
        f"count(*) FILTER (WHERE NOT coalesce(total_amount = {exp}, false)) = 0 AS amounts_identical, "
        f"count(*) FILTER (WHERE NOT coalesce(total_amount = {exp}, false)) AS amount_mismatches, "
        "count(*) FILTER (WHERE returns IS NULL) AS null_returns, count(*) FILTER (WHERE churn IS NULL) AS null_churn "
        "FROM purchases"
    )
    q["preview_rows"] = "SELECT * FROM purchases ORDER BY row_id LIMIT 5"
    q["describe_transactions"] = _with("enriched", _describe("enriched", TX_NUMERIC))
    q["describe_customers"] = _with("features", _describe("feats", CUSTOMER_NUMERIC))
    q["correlation_matrix"] = _with("enriched", _corr(TX_NUMERIC))
    q["age_histogram"] = _stat_stage(
        _HIST + """,
counted AS (SELECT least(CAST(floor((v - lo) * 20 / (hi - lo)) AS BIGINT) + 1, 20) AS bin, count(*) AS rows
  FROM vals, rng GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 20 AS bin_start, lo + g.bin * (hi - lo) / 20 AS bin_end,
  coalesce(c.rows, 0) AS rows
FROM rng, (SELECT unnest(range(1, 21)) AS bin) g LEFT JOIN counted c ON c.bin = g.bin"""
    )
    q["age_density"] = _stat_stage(
        _HIST + """,
par AS (SELECT *, sd * pow(n, -0.2) AS h, (hi - lo) / 20 AS w FROM rng WHERE n >= 2 AND sd > 0),
grid AS (SELECT p + 1 AS point, vmin + p * (vmax - vmin) / 199 AS g FROM par, (SELECT unnest(range(0, 200)) AS p)),
vc AS (SELECT v, count(*) AS c FROM vals GROUP BY v)
SELECT CAST(point AS INTEGER) AS point, g AS age_value,
  sum(c * exp(-((g - v) / h) * ((g - v) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density,
  sum(c * exp(-((g - v) / h) * ((g - v) / h) / 2)) / (n * h * sqrt(2 * pi())) * n * w AS scaled
FROM grid, vc, par GROUP BY point, g, n, h, w"""
    )
    q["amount_box_stats"] = (
        "WITH " + CLEAN + ",\n" + _BOX + """
SELECT f.product_category, f.n, q1, median, q3, iqr,
  min(c.total_amount) FILTER (WHERE c.total_amount >= lo AND c.total_amount <= hi) AS lower_whisker,
  max(c.total_amount) FILTER (WHERE c.total_amount >= lo AND c.total_amount <= hi) AS upper_whisker,
  count(*) FILTER (WHERE c.total_amount < lo OR c.total_amount > hi) AS outliers
FROM fences f JOIN clean c ON c.product_category = f.product_category AND c.total_amount IS NOT NULL
GROUP BY f.product_category, f.n, q1, median, q3, iqr"""
    )
    q["amount_outliers"] = (
        "WITH " + CLEAN + ",\n" + _BOX + """
SELECT row_id, customer_id, c.product_category, total_amount,
  CASE WHEN total_amount < lo THEN 'low' ELSE 'high' END AS side
FROM clean c JOIN fences f ON c.product_category = f.product_category
WHERE total_amount < lo OR total_amount > hi"""
    )
    fit = """fit AS (SELECT regr_count(clv, age) AS n, regr_sxx(clv, age) AS sxx, regr_syy(clv, age) AS syy,
  regr_sxy(clv, age) AS sxy, regr_avgx(clv, age) AS mx, regr_avgy(clv, age) AS my,
  min(age) FILTER (WHERE clv IS NOT NULL) AS lo, max(age) FILTER (WHERE clv IS NOT NULL) AS hi FROM feats)"""
    q["age_clv_regression"] = _with(
        "features",
        "SELECT n, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope, "
        "CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept, "
        "CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2 FROM (SELECT "
        "regr_count(clv, age) AS n, regr_sxx(clv, age) AS sxx, regr_syy(clv, age) AS syy, regr_sxy(clv, age) AS sxy, "
        "regr_avgx(clv, age) AS mx, regr_avgy(clv, age) AS my FROM feats)",
    )
    q["age_clv_confidence_band"] = (
        "WITH " + ",\n".join([CLEAN, FEATURES, fit])
        + """,
par AS (SELECT *, sxy / sxx AS slope, my - sxy / sxx * mx AS icpt,
  sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0)) AS s FROM fit WHERE n >= 3 AND sxx > 0),
grid AS (SELECT p AS point, lo + (p - 1) * (hi - lo) / 99 AS x, par.* FROM par, (SELECT unnest(range(1, 101)) AS p))
SELECT CAST(point AS INTEGER) AS point, x AS age_value, icpt + slope * x AS fit,
  icpt + slope * x - 1.96 * s * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) AS lower,
  icpt + slope * x + 1.96 * s * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) AS upper FROM grid"""
    )
    q["insight_metrics"] = (
        "WITH " + ",\n".join([CLEAN, FEATURES, SCORED, PROFILES])
        + f""",
tot AS (SELECT count(*) AS nc, CAST(sum(CAST(clv AS DECIMAL(28,2))) AS DOUBLE) AS rv FROM seg),
champ AS (SELECT count(*) AS c, CAST(sum(CAST(clv AS DECIMAL(28,2))) AS DOUBLE) AS r FROM seg
  WHERE segment = 'High Value (Champions)' HAVING count(*) > 0)
SELECT 1 AS insight_id, 'churn_rate' AS metric, (SELECT avg(churn) FROM feats) AS value
UNION ALL SELECT 2, 'churn_returned_0', coalesce((SELECT avg(churn) FROM clean WHERE returned = 0), 0)
UNION ALL SELECT 2, 'churn_returned_1', coalesce((SELECT avg(churn) FROM clean WHERE returned = 1), 0)
UNION ALL SELECT 3, 'champions_customer_share', (SELECT c / nc FROM champ, tot)
UNION ALL SELECT 3, 'champions_revenue_share', (SELECT r / nullif(rv, 0) FROM champ, tot)
UNION ALL SELECT 3, 'champions_avg_frequency', (SELECT avg_frequency FROM profiles WHERE segment = 'High Value (Champions)')
UNION ALL SELECT 3, 'champions_avg_aov', (SELECT avg_aov FROM profiles WHERE segment = 'High Value (Champions)')
UNION ALL SELECT 4, 'churn_crypto', coalesce((SELECT avg(churn) FROM clean WHERE payment_method = 'Crypto'), 0)
UNION ALL SELECT 4, 'churn_credit_card', coalesce((SELECT avg(churn) FROM clean WHERE payment_method = 'Credit Card'), 0)
UNION ALL SELECT 5, 'clothing_revenue_share', (SELECT {_MONEY_NULL} FROM clean WHERE product_category = 'Clothing')
  / nullif((SELECT {_MONEY_NULL} FROM clean), 0)
UNION ALL SELECT 7, 'repeat_rate', (SELECT avg(CAST(frequency > 1 AS INTEGER)) FROM feats)
UNION ALL SELECT 9, 'lost_avg_return_rate', (SELECT avg(return_rate) FROM seg WHERE segment = 'Lost Customers')
UNION ALL SELECT 9, 'lost_avg_recency', (SELECT avg(recency) FROM seg WHERE segment = 'Lost Customers')
UNION ALL SELECT 10, 'mean_aov', (SELECT avg(aov) FROM feats)"""
    )
    q.update(stream_queries())
    return q


EVENTS = f"""ev AS (
  SELECT event_id, customer_id, event_ts AS purchase_ts, arrival_ts,
    {_title(_strip('product_category'))} AS product_category, product_price, quantity, total_amount,
    {_strip('payment_method')} AS payment_method, coalesce(returned, 0) AS returned, age,
    {_title(_strip('gender'))} AS gender, churn
  FROM (SELECT DISTINCT * FROM purchase_events))"""


def stream_queries() -> dict[str, str]:
    """Batch restatements of the event-feed stream results."""
    q: dict[str, str] = {}
    w = "WITH " + EVENTS + "\n"
    q["stream_ingest_events"] = w + "SELECT * FROM ev"
    q["stream_monthly_revenue"] = w + (
        f"SELECT date_trunc('month', purchase_ts)::TIMESTAMP AS month_start, {_MONEY} AS revenue, count(*) AS purchases "
        "FROM ev GROUP BY 1"
    )
    q["stream_hourly_category_revenue"] = w + (
        "SELECT date_trunc('hour', purchase_ts)::TIMESTAMP AS window_start, "
        "(date_trunc('hour', purchase_ts) + INTERVAL 1 HOUR)::TIMESTAMP AS window_end, product_category, "
        f"{_MONEY} AS revenue, count(*) AS purchases FROM ev WHERE product_category IS NOT NULL GROUP BY 1, 2, 3"
    )
    q["stream_payment_method_share"] = w + (
        "SELECT payment_method, count(*) AS purchases, count(*) / sum(count(*)) OVER () AS share FROM ev "
        "WHERE payment_method IS NOT NULL GROUP BY 1"
    )
    q["stream_churn_by_category"] = w + (
        "SELECT product_category, count(*) AS purchases, avg(churn) AS churn_rate FROM ev "
        "WHERE product_category IS NOT NULL GROUP BY 1"
    )
    q["stream_customer_state"] = w + (
        f"SELECT customer_id, count(*) AS frequency, {_MONEY} AS clv, {_MONEY_NULL} / count(total_amount) AS aov, "
        "max(purchase_ts) AS last_purchase_ts, "
        "arg_min(age, (purchase_ts, event_id)) FILTER (WHERE age IS NOT NULL) AS age, "
        "arg_min(gender, (purchase_ts, event_id)) FILTER (WHERE gender IS NOT NULL) AS gender, "
        "arg_min(churn, (purchase_ts, event_id)) FILTER (WHERE churn IS NOT NULL) AS churn, "
        "avg(returned) AS return_rate FROM ev GROUP BY customer_id"
    )
    q["stream_late_events"] = w + (
        "SELECT event_id, customer_id, purchase_ts AS event_ts, arrival_ts, "
        "CAST(floor(epoch(mark) - epoch(purchase_ts)) AS BIGINT) AS behind_seconds, "
        "CAST(floor(epoch(arrival_ts) - epoch(purchase_ts)) AS BIGINT) AS delay_seconds FROM ("
        "SELECT *, max(purchase_ts) OVER (ORDER BY arrival_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
        "AS mark FROM ev) WHERE mark - purchase_ts > INTERVAL 1 HOUR"
    )
    q["stream_duplicate_deliveries"] = (
        "SELECT event_id, count(*) AS deliveries, min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS "
        "last_arrival_ts FROM purchase_events GROUP BY event_id HAVING count(*) > 1"
    )
    union = f"""u AS (
  SELECT customer_id, purchase_ts, total_amount, returned, age, gender, churn, 0 AS src, NULL::TIMESTAMP AS t, row_id AS k
  FROM clean
  UNION ALL
  SELECT customer_id, purchase_ts, total_amount, returned, age, gender, churn, 2, purchase_ts, event_id FROM ev),
anchor AS (SELECT max(purchase_ts) AS anchor_ts FROM u),
f0 AS (SELECT customer_id, max(purchase_ts) AS last_ts, count(*) AS frequency, {_MONEY} AS clv,
  {_MONEY_NULL} / count(total_amount) AS aov,
  arg_min(age, (src, t, k)) FILTER (WHERE age IS NOT NULL) AS age,
  arg_min(gender, (src, t, k)) FILTER (WHERE gender IS NOT NULL) AS gender,
  sum(returned) / count(returned) AS return_rate,
  arg_min(churn, (src, t, k)) FILTER (WHERE churn IS NOT NULL) AS churn
  FROM u WHERE customer_id IS NOT NULL GROUP BY customer_id)"""
    q["stream_customer_features_refresh"] = "WITH " + CLEAN + ",\n" + EVENTS + ",\n" + union + (
        "\nSELECT customer_id, date_sub('day', last_ts, anchor_ts) AS recency, frequency, clv, aov, age, gender, "
        f"return_rate, churn, {_band('age')} AS age_group, CAST(frequency > 1 AS INTEGER) AS is_repeat FROM f0, anchor"
    )
    return q
