"""DuckDB SQL stating what the portfolio queries return: the history of
``score_history`` with period metrics over the order facts of the 2026-12-01
run, period 2026-06-01 to 2026-11-30, manager 'Tomás Galindo'."""

from tierwise.operators.history_sql import HISTORY_CTES
from tierwise.plans.snapshot_sql import SCORING_CTES

PORTFOLIO_CTES = f"""{SCORING_CTES},
{HISTORY_CTES},
period AS (
  SELECT * FROM facts
  WHERE order_date >= TIMESTAMP '2026-06-01 00:00:00' AND order_date < TIMESTAMP '2026-12-01 00:00:00'
),
period_metrics AS (
  SELECT partner_id, CAST(CAST(sum(CAST(CAST(amount_gtq AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE) AS M_periodo, CAST(count(DISTINCT order_id) AS BIGINT) AS F_periodo,
    CAST(floor((epoch_us(TIMESTAMP '2026-11-30 00:00:00') - epoch_us(max(order_date))) / 86400000000.0) AS BIGINT)
      AS R_periodo
  FROM period GROUP BY partner_id
),
attached AS (
  SELECT c.*, coalesce(m.M_periodo, 0.0::DOUBLE) AS M_periodo, coalesce(m.F_periodo, 0) AS F_periodo,
    CAST(coalesce(m.R_periodo, DATE '2026-11-30' - (SELECT CAST(min(order_date) AS DATE) FROM facts)) AS BIGINT)
      AS R_periodo
  FROM compared c LEFT JOIN period_metrics m ON m.partner_id = c.partner_id
),
view AS (SELECT * FROM attached WHERE am_name = 'Tomás Galindo')"""

_VIEW_COLUMNS = (
    "snapshot_date, partner_id, partner_name, am_name, is_active_am, segment, window_days, "
    "active_in_window, R_days, F, M_gtq, R_score, F_score, M_score, tier, tier_prev, tier_rank, "
    "tier_rank_prev, movimiento, M_periodo, F_periodo, R_periodo"
)


def _with(select: str) -> str:
    return f"WITH {PORTFOLIO_CTES}\n{select}"


PERIOD_ORDERS_SQL = _with("SELECT order_id, partner_id, order_date, amount_gtq, segment FROM period")
PERIOD_METRICS_SQL = _with("SELECT partner_id, M_periodo, F_periodo, R_periodo FROM period_metrics")
ATTACH_PERIOD_METRICS_SQL = _with(f"SELECT {_VIEW_COLUMNS} FROM attached")
PORTFOLIO_VIEW_SQL = _with(f"SELECT {_VIEW_COLUMNS} FROM view")
FILTER_PORTFOLIO_SQL = _with(
    f"SELECT {_VIEW_COLUMNS} FROM attached WHERE am_name = 'Tomás Galindo' "
    "AND segment IN ('MAYORISTAS', 'INDUSTRIA')"
)
PORTFOLIO_KPIS_SQL = _with(
    "SELECT CAST(count(*) AS BIGINT) AS n_customers, "
    "CAST(count(*) FILTER (WHERE F_periodo > 0) AS BIGINT) AS n_buyers, "
    "CASE WHEN count(*) = 0 THEN NULL ELSE 100.0::DOUBLE * count(*) FILTER (WHERE F_periodo > 0) / count(*) END AS buyers_pct, "
    "CAST(count(*) FILTER (WHERE tier = 'RFM') AS BIGINT) AS n_rfm, "
    "CASE WHEN count(*) = 0 THEN NULL ELSE 100.0::DOUBLE * count(*) FILTER (WHERE tier = 'RFM') / count(*) END AS rfm_pct, "
    "CAST(count(*) FILTER (WHERE movimiento = '↑ subió') AS BIGINT) AS n_up, "
    "coalesce(CAST(CAST(sum(CAST(CAST(M_periodo AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE), 0.0::DOUBLE) AS volume_gtq FROM view"
)
TIER_DISTRIBUTION_SQL = _with(
    "SELECT tier, CAST(row_number() OVER (ORDER BY coalesce(list_position("
    "['RFM','RF','RM','FM','R','F','M','otros','inactivo'], tier), 10), tier) AS INTEGER) AS position, "
    "CAST(count(*) AS BIGINT) AS n FROM view GROUP BY tier"
)
MOVEMENT_DISTRIBUTION_SQL = _with(
    "SELECT movimiento, CAST(count(*) AS BIGINT) AS n, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, movimiento) AS INTEGER) AS position "
    "FROM view WHERE (SELECT bool_or(tier_prev IS NOT NULL) FROM view) GROUP BY movimiento"
)
SEGMENT_TIER_COUNTS_SQL = _with(
    "SELECT segment, tier, CAST(count(*) AS BIGINT) AS n FROM view GROUP BY segment, tier"
)
PORTFOLIO_TABLE_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY tier_rank DESC, M_periodo DESC, partner_id) AS INTEGER) AS position, "
    "partner_id, partner_name, segment, tier, tier_prev, movimiento, F_periodo, R_periodo, M_periodo, "
    "'Q' || format('{:,}', CAST(round_even(M_periodo, 0) AS BIGINT)) AS spend_text FROM view"
)
MANAGER_PERIOD_SUMMARY_SQL = _with(
    "SELECT am_name, CAST(count(*) AS BIGINT) AS n_customers, "
    "CAST(count(*) FILTER (WHERE F_periodo > 0) AS BIGINT) AS n_buyers, "
    "CAST(count(*) FILTER (WHERE tier = 'RFM') AS BIGINT) AS n_rfm, "
    "CAST(count(*) FILTER (WHERE movimiento = '↑ subió') AS BIGINT) AS n_up, "
    "coalesce(CAST(CAST(sum(CAST(CAST(M_periodo AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE), 0.0::DOUBLE) AS volume_gtq FROM attached GROUP BY am_name"
)
ORDER_DATE_BOUNDS_SQL = _with(
    "SELECT coalesce(CAST(min(order_date) AS DATE), DATE '2026-12-01' - 720) AS min_date, "
    "coalesce(CAST(max(order_date) AS DATE), DATE '2026-12-01') AS max_date, "
    "least(greatest(coalesce(CAST(min(order_date) AS DATE), DATE '2026-12-01' - 720), DATE '2026-12-01' - 365), "
    "coalesce(CAST(max(order_date) AS DATE), DATE '2026-12-01')) AS default_from, "
    "coalesce(CAST(max(order_date) AS DATE), DATE '2026-12-01') AS default_to FROM facts"
)
