"""DuckDB SQL stating what the scoring queries return for the run of
2026-12-01 over the export tables (registered as views under their names).

The statements are written independently of the DataFrame code, with plain
windows over whole groups, and serve as a cross-check of it.
"""

from fractions import Fraction


def exact_quantile_sql(source: str, groups: str, value: str, level: str, scale: str) -> str:
    """A query over ``source`` returning ``groups`` and ``value_q``: the linearly
    interpolated ``level`` quantile of integer ``value`` divided by ``scale``.

    With the values sorted as x0..x(n-1) and h = level (n - 1), the quantile is
    x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h]); h is formed from
    ``level`` as an exact fraction and the only rounding is the final division.
    """
    q = Fraction(level)
    num, den = q.numerator, q.denominator
    return f"""SELECT {groups}, n,
    CAST(x0 * {den} + r * (coalesce(x1, x0) - x0) AS DOUBLE) / ({den}.0 * {scale}) AS value_q
  FROM (
    SELECT {groups}, max(n) AS n, max(v) FILTER (WHERE k = h) AS x0,
      max(v) FILTER (WHERE k = h + 1) AS x1, max(r) AS r
    FROM (
      SELECT {groups}, v, k, n, ({num} * (n - 1)) // {den} AS h, ({num} * (n - 1)) % {den} AS r
      FROM (
        SELECT {groups}, CAST({value} AS BIGINT) AS v,
          row_number() OVER (PARTITION BY {groups} ORDER BY {value}) - 1 AS k,
          count(*) OVER (PARTITION BY {groups}) AS n
        FROM {source}
      )
    ) GROUP BY {groups}
  )"""


# Relation text -> id / name, per the ERP's JSON shapes.
_ID = """CASE WHEN json_type({c}) = 'ARRAY' THEN
      CASE WHEN json_type({c}, '$[0]') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract({c}, '$[0]') AS BIGINT) END
    WHEN json_type({c}) IN ('UBIGINT', 'BIGINT') THEN CAST({c} AS BIGINT) END"""
_NAME = """CASE WHEN json_type({c}) = 'ARRAY' AND json_type({c}, '$[1]') = 'VARCHAR'
    THEN nullif(json_extract_string({c}, '$[1]'), '') END"""

SCORING_CTES = f"""
rules AS (
  SELECT segment, segment_pos, window_days, recent_days, frequency_cut FROM segment_config
),
roster_ok AS (
  SELECT partner_id FROM (SELECT DISTINCT partner_id, partner_name, segment FROM segment_roster)
  GROUP BY partner_id HAVING count(*) = 1
),
customers AS (
  SELECT DISTINCT r.partner_id, r.partner_name, r.segment
  FROM segment_roster r JOIN roster_ok k ON k.partner_id = r.partner_id
),
confirmed AS (
  SELECT DISTINCT order_id, date_order, partner_id, currency_id, amount_untaxed, seller_name
  FROM erp_orders
  WHERE state IN ('sale', 'done') AND company_id IN (1, 5)
    AND date_order >= CAST(DATE '2026-12-01' - (SELECT max(window_days) FROM segment_config) AS TIMESTAMP)
    AND date_order < TIMESTAMP '2026-12-02 00:00:00'
),
partners_decoded AS (
  SELECT partner_id,
    {_ID.format(c='commercial_partner_ref')} AS account_id,
    {_NAME.format(c='commercial_partner_ref')} AS account_name,
    {_ID.format(c='salesperson_ref')} AS manager_user_id,
    {_NAME.format(c='salesperson_ref')} AS manager_name
  FROM erp_partners
),
rolled AS (
  SELECT c.*, coalesce(p.account_id, c.partner_id) AS account_id
  FROM confirmed c LEFT JOIN partners_decoded p ON p.partner_id = c.partner_id
  WHERE c.partner_id IS NOT NULL
),
latest AS (
  SELECT currency_id, rate_id, rate_date,
         CASE WHEN rate IS NULL OR rate = 0 THEN 1.0::DOUBLE ELSE rate END AS rate
  FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_id ORDER BY rate_date DESC, rate_id DESC) AS rn
    FROM erp_rates WHERE company_id IN (1, 5) AND rate_date <= DATE '2026-12-01'
  ) WHERE rn = 1
),
base AS (
  SELECT coalesce(max(l.rate), 1.0::DOUBLE) AS base_rate FROM latest l
  WHERE l.currency_id = (SELECT min(currency_id) FROM erp_currencies WHERE code = 'GTQ')
),
converted AS (
  SELECT r.*, r.amount_untaxed * (SELECT base_rate FROM base) / coalesce(l.rate, 1.0::DOUBLE) AS amount_gtq
  FROM rolled r LEFT JOIN latest l ON l.currency_id = r.currency_id
),
facts AS (
  SELECT c.order_id, c.account_id AS partner_id, c.date_order AS order_date, c.amount_gtq, s.segment
  FROM converted c JOIN customers s ON s.partner_id = c.account_id
  WHERE s.segment IS NOT NULL
),
window_orders AS (
  SELECT f.*, r.window_days FROM facts f JOIN rules r ON r.segment = f.segment
  WHERE f.order_date >= CAST(DATE '2026-12-01' - r.window_days AS TIMESTAMP)
),
rfm AS (
  SELECT partner_id, any_value(segment) AS segment, max(order_date) AS last_order,
    CAST(floor((epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(max(order_date))) / 86400000000.0) AS BIGINT) AS R_days,
    count(DISTINCT order_id) AS F,
    CAST(sum(floor(amount_gtq * 10000 + 0.5)) AS BIGINT) AS m_units
  FROM window_orders GROUP BY partner_id
),
filled AS (
  SELECT c.partner_id, c.partner_name, c.segment, r.segment_pos, r.window_days, r.recent_days, r.frequency_cut,
    m.last_order,
    CAST(coalesce(m.R_days, r.window_days) AS BIGINT) AS R_days,
    CAST(coalesce(m.F, 0) AS BIGINT) AS F,
    CAST(coalesce(m.m_units, 0) AS BIGINT) AS m_units,
    coalesce(m.m_units, 0) / 10000.0::DOUBLE AS M_gtq,
    m.partner_id IS NOT NULL AS active_in_window
  FROM customers c JOIN rules r ON r.segment = c.segment
  LEFT JOIN rfm m ON m.partner_id = c.partner_id
),
last_seller AS (
  SELECT account_id, order_id, date_order, seller_name FROM (
    SELECT account_id, order_id, date_order, seller_name,
      row_number() OVER (PARTITION BY account_id ORDER BY date_order DESC, order_id ASC) AS rn
    FROM rolled
  ) WHERE rn = 1
),
assigned AS (
  SELECT c.partner_id, p.manager_name AS am_name
  FROM customers c LEFT JOIN partners_decoded p ON p.partner_id = c.partner_id
),
managers AS (
  SELECT a.partner_id,
    coalesce(nullif(a.am_name, ''), nullif(ls.seller_name, ''), 'Sin asignar') AS am_name
  FROM assigned a LEFT JOIN last_seller ls ON ls.account_id = a.partner_id
),
active_managers AS (
  SELECT DISTINCT {_NAME.format(c='user_ref')} AS am_name FROM erp_employees
  WHERE employee_id IN (
    SELECT employee_id FROM erp_contracts WHERE state = 'open' AND company_id IN (1, 5, 7)
  ) AND {_NAME.format(c='user_ref')} IS NOT NULL
),
ranked AS (
  SELECT f.*, m.am_name,
    count(*) FILTER (WHERE f.active_in_window) OVER (PARTITION BY f.segment) AS n_act,
    rank() OVER (PARTITION BY f.segment, f.active_in_window ORDER BY f.R_days)
      + (count(*) OVER (PARTITION BY f.segment, f.active_in_window, f.R_days) - 1) / 2.0::DOUBLE AS r_avg,
    rank() OVER (PARTITION BY f.segment, f.active_in_window ORDER BY f.F)
      + (count(*) OVER (PARTITION BY f.segment, f.active_in_window, f.F) - 1) / 2.0::DOUBLE AS f_avg,
    rank() OVER (PARTITION BY f.segment, f.active_in_window ORDER BY f.m_units)
      + (count(*) OVER (PARTITION BY f.segment, f.active_in_window, f.m_units) - 1) / 2.0::DOUBLE AS m_avg
  FROM filled f LEFT JOIN managers m ON m.partner_id = f.partner_id
),
pcts AS (
  SELECT *,
    CASE WHEN active_in_window AND n_act >= 2 THEN 1.0::DOUBLE - r_avg / n_act ELSE 0.0::DOUBLE END AS R_pct,
    CASE WHEN active_in_window AND n_act >= 2 THEN f_avg / n_act ELSE 0.0::DOUBLE END AS F_pct,
    CASE WHEN active_in_window AND n_act >= 2 THEN m_avg / n_act ELSE 0.0::DOUBLE END AS M_pct
  FROM ranked
),
active_spend AS (SELECT segment, am_name, m_units FROM pcts WHERE active_in_window),
thresholds AS (
  SELECT segment, am_name, value_q AS m_threshold_gtq
  FROM ({exact_quantile_sql("active_spend", "segment, am_name", "m_units", "0.6", "10000.0")})
),
flagged AS (
  SELECT p.*, t.m_threshold_gtq AS m_threshold,
    coalesce(p.active_in_window AND p.M_gtq >= t.m_threshold_gtq, false) AS high_M
  FROM pcts p LEFT JOIN thresholds t ON t.segment = p.segment AND t.am_name = p.am_name
),
flags AS (
  SELECT *,
    active_in_window AND R_days <= recent_days AS high_R,
    F_pct >= frequency_cut AS high_F
  FROM flagged
),
scored AS (
  SELECT *,
    CASE WHEN R_pct <= 0.2 THEN 1 WHEN R_pct <= 0.4 THEN 2 WHEN R_pct <= 0.6 THEN 3 WHEN R_pct <= 0.8 THEN 4 ELSE 5 END AS R_score,
    CASE WHEN F_pct <= 0.2 THEN 1 WHEN F_pct <= 0.4 THEN 2 WHEN F_pct <= 0.6 THEN 3 WHEN F_pct <= 0.8 THEN 4 ELSE 5 END AS F_score,
    CASE WHEN M_pct <= 0.2 THEN 1 WHEN M_pct <= 0.4 THEN 2 WHEN M_pct <= 0.6 THEN 3 WHEN M_pct <= 0.8 THEN 4 ELSE 5 END AS M_score,
    CASE WHEN NOT active_in_window THEN 'inactivo'
      ELSE coalesce(nullif(concat(CASE WHEN high_R THEN 'R' ELSE '' END, CASE WHEN high_F THEN 'F' ELSE '' END,
                                  CASE WHEN high_M THEN 'M' ELSE '' END), ''), 'otros') END AS tier,
    am_name IN (SELECT am_name FROM active_managers) AS is_active_am
  FROM flags
),
snapshot AS (
  SELECT DATE '2026-12-01' AS snapshot_date, partner_id, partner_name, am_name, is_active_am, segment,
    CAST(window_days AS BIGINT) AS window_days, active_in_window, R_days, F, M_gtq,
    CAST(R_score AS BIGINT) AS R_score, CAST(F_score AS BIGINT) AS F_score, CAST(M_score AS BIGINT) AS M_score, tier
  FROM scored
)"""


def _with(select: str) -> str:
    return f"WITH {SCORING_CTES}\n{select}"


LOAD_SEGMENTS_SQL = _with("SELECT partner_id, partner_name, segment FROM customers")
DECODE_RELATIONS_SQL = _with(
    "SELECT partner_id, account_id, account_name, manager_user_id, manager_name FROM partners_decoded"
)
CONFIRMED_ORDERS_SQL = _with(
    "SELECT order_id, date_order, partner_id, currency_id, amount_untaxed, seller_name FROM confirmed"
)
ROLL_UP_ACCOUNTS_SQL = _with("SELECT order_id, partner_id, account_id FROM rolled")
LATEST_RATES_SQL = _with("SELECT currency_id, rate_id, rate_date, rate FROM latest")
BASE_RATE_SQL = _with("SELECT base_rate FROM base")
CONVERT_CURRENCY_SQL = _with("SELECT order_id, currency_id, amount_untaxed, amount_gtq FROM converted")
ATTACH_SEGMENT_SQL = _with(
    "SELECT c.order_id, c.account_id, s.segment FROM rolled c "
    "JOIN customers s ON s.partner_id = c.account_id WHERE s.segment IS NOT NULL"
)
ORDER_FACTS_SQL = _with("SELECT order_id, partner_id, order_date, amount_gtq, segment FROM facts")
SEGMENT_WINDOW_ORDERS_SQL = _with(
    "SELECT order_id, partner_id, order_date, amount_gtq, segment, window_days FROM window_orders"
)
CUSTOMER_RFM_SQL = _with(
    "SELECT partner_id, segment, last_order, R_days, F, m_units / 10000.0::DOUBLE AS M_gtq FROM rfm"
)
FILL_INACTIVE_SQL = _with(
    "SELECT partner_id, segment, window_days, last_order, R_days, F, M_gtq, active_in_window FROM filled"
)
ACTIVE_MANAGERS_SQL = _with("SELECT am_name FROM active_managers")
ASSIGNED_MANAGERS_SQL = _with("SELECT partner_id, am_name FROM assigned")
LAST_ORDER_SELLER_SQL = _with("SELECT account_id, order_id, date_order, seller_name FROM last_seller")
RESOLVE_MANAGERS_SQL = _with("SELECT partner_id, am_name FROM managers")
PERCENTILE_RANKS_SQL = _with("SELECT partner_id, segment, R_pct, F_pct, M_pct FROM pcts")
SCORE_BUCKET_SQL = _with("SELECT partner_id, R_score, F_score, M_score FROM scored")
IS_RECENT_SQL = _with("SELECT partner_id, R_days, recent_days, high_R FROM scored")
IS_FREQUENT_SQL = _with("SELECT partner_id, F_pct, high_F FROM scored")
ASSIGN_TIER_SQL = _with("SELECT partner_id, high_R, high_F, high_M, tier FROM scored")
MANAGER_THRESHOLDS_SQL = _with("SELECT segment, am_name, m_threshold_gtq FROM thresholds")
FLAG_HIGH_VALUE_SQL = _with("SELECT partner_id, segment, am_name, M_gtq, m_threshold, high_M FROM flagged")
THRESHOLD_AUDIT_SQL = _with(
    "SELECT DATE '2026-12-01' AS snapshot_date, t.am_name, t.segment, t.m_threshold_gtq, "
    "CAST(count(*) FILTER (WHERE f.active_in_window) AS BIGINT) AS n_active_clients, "
    "CAST(count(*) FILTER (WHERE f.high_M) AS BIGINT) AS n_above_threshold "
    "FROM thresholds t JOIN flagged f ON f.segment = t.segment AND f.am_name = t.am_name "
    "GROUP BY t.am_name, t.segment, t.m_threshold_gtq"
)
FLAG_ACTIVE_MANAGER_SQL = _with("SELECT partner_id, am_name, is_active_am FROM snapshot")
RFM_SNAPSHOT_SQL = _with("SELECT * FROM snapshot")
SNAPSHOT_ROWS_SQL = RFM_SNAPSHOT_SQL
WITH_DEFAULT_SQL = _with(
    "SELECT c.partner_id, CAST(coalesce(m.F, 0) AS BIGINT) AS F, "
    "coalesce(m.m_units / 10000.0::DOUBLE, 0.0::DOUBLE) AS M_gtq, CAST(coalesce(m.R_days, 0) AS BIGINT) AS R_days "
    "FROM customers c LEFT JOIN rfm m ON m.partner_id = c.partner_id"
)
CUSTOMER_UNIVERSE_SQL = _with("SELECT partner_id, segment, active_in_window FROM filled")
SEGMENT_ACTIVITY_SQL = _with(
    "SELECT segment, CAST(count(*) FILTER (WHERE active_in_window) AS BIGINT) AS n_active, "
    "CAST(count(*) FILTER (WHERE NOT active_in_window) AS BIGINT) AS n_inactive FROM snapshot GROUP BY segment"
)
GLOBAL_SUMMARY_SQL = _with(
    "SELECT CAST(count(*) AS BIGINT) AS n_total, "
    "CAST(count(*) FILTER (WHERE active_in_window) AS BIGINT) AS n_active, "
    "CAST(count(*) FILTER (WHERE NOT active_in_window) AS BIGINT) AS n_inactive FROM snapshot"
)
SEGMENT_FLAG_SHARES_SQL = _with(
    "SELECT segment, CAST(count(*) AS BIGINT) AS n_customers, "
    "CAST(count(*) FILTER (WHERE high_R) AS BIGINT) AS n_recent, "
    "100.0::DOUBLE * count(*) FILTER (WHERE high_R) / count(*) AS pct_recent, "
    "CAST(count(*) FILTER (WHERE high_M) AS BIGINT) AS n_high_value, "
    "100.0::DOUBLE * count(*) FILTER (WHERE high_M) / count(*) AS pct_high_value "
    "FROM scored GROUP BY segment"
)
SEGMENT_TIER_MIX_SQL = _with(
    "SELECT segment, tier, CAST(list_position(['RFM','RF','RM','FM','R','F','M','otros','inactivo'], tier) AS INTEGER) AS tier_pos, "
    "CAST(count(*) AS BIGINT) AS n, "
    "100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share_pct "
    "FROM snapshot GROUP BY segment, tier"
)
GLOBAL_TIER_MIX_SQL = _with(
    "SELECT tier, CAST(count(*) AS BIGINT) AS n, "
    "100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, tier) AS INTEGER) AS position "
    "FROM snapshot GROUP BY tier"
)
SHARE_PCT_SQL = _with(
    "SELECT r.segment, CAST(count(s.partner_id) FILTER (WHERE s.tier = 'RFM') AS BIGINT) AS part, "
    "CAST(count(s.partner_id) AS BIGINT) AS total, "
    "CASE WHEN count(s.partner_id) = 0 THEN NULL ELSE "
    "100.0::DOUBLE * count(s.partner_id) FILTER (WHERE s.tier = 'RFM') / count(s.partner_id) END AS pct "
    "FROM rules r LEFT JOIN snapshot s ON s.segment = r.segment GROUP BY r.segment"
)
MANAGER_COVERAGE_SQL = _with(
    "SELECT CAST(count(DISTINCT am_name) FILTER (WHERE am_name <> 'Sin asignar') AS BIGINT) AS n_managers, "
    "CAST(count(*) FILTER (WHERE am_name <> 'Sin asignar') AS BIGINT) AS n_with_manager, "
    "CAST(count(*) AS BIGINT) AS n_customers FROM managers"
)
def _segment_quantile(level: str) -> str:
    parts = {
        name: exact_quantile_sql("active_scored", "segment", column, level, scale)
        for name, column, scale in (("r", "R_days", "1.0"), ("f", "F", "1.0"), ("m", "m_units", "10000.0"))
    }
    return (
        f"SELECT r.segment, {level}::DOUBLE AS level, r.value_q AS r_days, f.value_q AS f, m.value_q AS m_gtq "
        f"FROM ({parts['r']}) r JOIN ({parts['f']}) f ON f.segment = r.segment "
        f"JOIN ({parts['m']}) m ON m.segment = r.segment"
    )


SEGMENT_QUANTILES_SQL = (
    "WITH " + SCORING_CTES + ",\nactive_scored AS (SELECT * FROM scored WHERE active_in_window)\n"
    + "\nUNION ALL\n".join(_segment_quantile(q) for q in ("0.25", "0.5", "0.75", "0.9"))
)
ALL_SEGMENTS_SQL = _with(
    "SELECT v.segment, v.segment IN (SELECT segment FROM rules) AS configured, "
    "CAST((SELECT count(*) FROM customers c WHERE c.segment = v.segment) AS BIGINT) AS n_roster, "
    "CAST((SELECT count(*) FROM snapshot s WHERE s.segment = v.segment) AS BIGINT) AS n_scored, "
    "CAST((SELECT count(*) FROM facts f WHERE f.segment = v.segment) AS BIGINT) AS n_orders "
    "FROM (SELECT segment FROM customers UNION SELECT segment FROM rules) v WHERE v.segment IS NOT NULL"
)
RUN_COUNTS_SQL = _with(
    "SELECT * FROM (VALUES "
    "('roster', 1, (SELECT count(*) FROM customers)), "
    "('active_managers', 2, (SELECT count(*) FROM active_managers)), "
    "('raw_orders', 3, (SELECT count(*) FROM confirmed)), "
    "('segmented_orders', 4, (SELECT count(*) FROM facts)), "
    "('snapshot_rows', 5, (SELECT count(*) FROM snapshot)), "
    "('order_rows', 6, (SELECT count(*) FROM facts)), "
    "('threshold_rows', 7, (SELECT count(*) FROM thresholds))"
    ") AS t(stage, stage_pos, n)"
)
DISTINCT_KEYS_SQL = _with(
    "SELECT DISTINCT 'employee' AS kind, employee_id AS key_id FROM erp_contracts "
    "WHERE state = 'open' AND company_id IN (1, 5, 7) AND employee_id IS NOT NULL "
    "UNION SELECT DISTINCT 'partner', partner_id FROM confirmed WHERE partner_id IS NOT NULL"
)
RECENCY_DAYS_SQL = (
    "SELECT DISTINCT order_id, date_order, CAST(floor((epoch_us(TIMESTAMP '2026-12-01 00:00:00') "
    "- epoch_us(date_order)) / 86400000000.0) AS BIGINT) AS r_days FROM erp_orders"
)
WINDOW_BOUNDS_SQL = (
    "SELECT segment, CAST(DATE '2026-12-01' - window_days AS TIMESTAMP) AS window_start, "
    "TIMESTAMP '2026-12-02 00:00:00' AS window_end, "
    "CAST(DATE '2026-12-01' - (SELECT max(window_days) FROM segment_config) AS TIMESTAMP) AS extract_start, "
    "'2026-12-01' AS as_of_text FROM segment_config"
)
SCAN_SOURCE_SQL = (
    "SELECT rate_id, currency_id, rate_date, rate, company_id FROM erp_rates "
    "WHERE rate_date <= DATE '2026-12-01' AND company_id IN (1, 5)"
)
ORDER_BY_COUNT_SQL = (
    "SELECT segment, CAST(count(*) AS BIGINT) AS n, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, segment ASC NULLS LAST) AS INTEGER) AS position "
    "FROM segment_roster GROUP BY segment"
)
PURCHASE_CYCLE_SQL = (
    "WITH " + SCORING_CTES + ",\ngaps AS ("
    "SELECT segment, gap_us FROM ("
    "SELECT f.segment, epoch_us(f.order_date) - epoch_us(lag(f.order_date) OVER ("
    "PARTITION BY f.partner_id ORDER BY f.order_date, f.order_id)) AS gap_us "
    "FROM facts f JOIN rules r ON r.segment = f.segment) WHERE gap_us IS NOT NULL)\n"
    "SELECT segment, 0.9::DOUBLE AS q, CAST(n AS BIGINT) AS n_gaps, value_q AS gap_days FROM ("
    + exact_quantile_sql("gaps", "segment", "gap_us", "0.9", "86400000000.0")
    + ")"
)
ROSTER_QUARANTINE_SQL = (
    "SELECT partner_id, CAST(count(*) AS BIGINT) AS n_rows FROM segment_roster GROUP BY partner_id "
    "HAVING count(DISTINCT (coalesce(partner_name, chr(0)), coalesce(segment, chr(0)), partner_name IS NULL, segment IS NULL)) > 1"
)
