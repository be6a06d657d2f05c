"""DuckDB SQL stating what the snapshot-history queries return over the
``score_history`` table, used to cross-check the DataFrame code."""

HISTORY_CTES = """
dates AS (
  SELECT days[1] AS latest, days[2] AS previous
  FROM (SELECT list(DISTINCT snapshot_date ORDER BY snapshot_date DESC) AS days FROM score_history)
),
ranks(label, place) AS (
  VALUES ('RFM', 7), ('RF', 6), ('RM', 6), ('FM', 6), ('R', 4), ('F', 3), ('M', 3), ('otros', 2), ('inactivo', 1)
),
two_latest AS (
  SELECT h.*, CAST(coalesce(place, 0) AS BIGINT) AS tier_rank, h.snapshot_date = latest AS is_latest
  FROM (SELECT DISTINCT * FROM score_history) h CROSS JOIN dates LEFT JOIN ranks ON label = h.tier
  WHERE h.snapshot_date IN (latest, previous)
),
history_ranked AS (
  SELECT *, coalesce(earlier.tier_rank, 0) AS tier_rank_prev, earlier.tier AS tier_prev
  FROM (
    SELECT *, max(CASE WHEN NOT is_latest THEN {'tier': tier, 'tier_rank': tier_rank} END)
      OVER (PARTITION BY partner_id) AS earlier
    FROM two_latest
  ) WHERE is_latest
),
compared AS (
  SELECT *, CASE WHEN tier_prev IS NULL THEN 'nuevo'
    WHEN tier_rank > tier_rank_prev THEN '↑ subió'
    WHEN tier_rank < tier_rank_prev THEN '↓ bajó' ELSE '= estable' END AS movimiento
  FROM history_ranked
)"""

_COLUMNS = (
    "snapshot_date, partner_id, partner_name, am_name, is_active_am, segment, window_days, "
    "active_in_window, R_days, F, M_gtq, R_score, F_score, M_score, tier"
)


def _with(select: str) -> str:
    return f"WITH {HISTORY_CTES}\n{select}"


SNAPSHOT_DATES_SQL = _with("SELECT latest, previous FROM dates")
SNAPSHOT_AT_SQL = f"SELECT {_COLUMNS} FROM score_history WHERE snapshot_date = DATE '2026-11-03'"
COMPARE_SNAPSHOTS_SQL = _with(
    f"SELECT {_COLUMNS}, tier_prev, tier_rank, tier_rank_prev, movimiento FROM compared"
)
MOVEMENT_SQL = _with("SELECT partner_id, tier, tier_prev, movimiento FROM compared")
TIER_TRANSITION_MATRIX_SQL = _with(
    "SELECT tier_prev, tier, CAST(count(*) AS BIGINT) AS n FROM compared GROUP BY tier_prev, tier"
)
TIER_RANK_SQL = _with(
    "SELECT DISTINCT h.tier, CAST(CASE h.tier WHEN 'RFM' THEN 7 WHEN 'RF' THEN 6 WHEN 'RM' THEN 6 "
    "WHEN 'FM' THEN 6 WHEN 'R' THEN 4 WHEN 'F' THEN 3 WHEN 'M' THEN 3 WHEN 'otros' THEN 2 "
    "WHEN 'inactivo' THEN 1 ELSE 0 END AS BIGINT) AS tier_rank FROM score_history h"
)
SNAPSHOT_TREND_SQL = (
    "SELECT snapshot_date, tier, CAST(count(*) AS BIGINT) AS n, "
    "100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share_pct "
    "FROM (SELECT DISTINCT snapshot_date, partner_id, tier FROM score_history) GROUP BY snapshot_date, tier"
)
FORMAT_AMOUNT_SQL = _with(
    "SELECT partner_id, M_gtq, 'Q' || format('{:,}', CAST(round_even(M_gtq, 0) AS BIGINT)) AS m_text FROM history_ranked"
)
ORDER_TIERS_SQL = _with(
    "SELECT tier, CAST(count(*) AS BIGINT) AS n, CAST(row_number() OVER (ORDER BY "
    "coalesce(list_position(['RFM','RF','RM','FM','R','F','M','otros','inactivo'], tier), 10), tier) AS INTEGER) "
    "AS position FROM history_ranked GROUP BY tier"
)
QUINTILE_SCORE_SQL = _with(
    "SELECT partner_id, segment, p, CAST(CASE WHEN p <= 0.2 THEN 1 WHEN p <= 0.4 THEN 2 WHEN p <= 0.6 THEN 3 "
    "WHEN p <= 0.8 THEN 4 ELSE 5 END AS BIGINT) AS score FROM ("
    "SELECT partner_id, segment, (rank() OVER (PARTITION BY segment ORDER BY M_gtq) "
    "+ (count(*) OVER (PARTITION BY segment, M_gtq) - 1) / 2.0::DOUBLE) / count(*) OVER (PARTITION BY segment) AS p "
    "FROM history_ranked)"
)
FILTER_OPTIONS_SQL = _with(
    "SELECT 'manager' AS facet, am_name AS value, CAST(row_number() OVER (ORDER BY am_name) AS INTEGER) AS position "
    "FROM (SELECT DISTINCT am_name FROM compared WHERE is_active_am AND am_name IS NOT NULL) "
    "UNION ALL SELECT 'segment', segment, CAST(row_number() OVER (ORDER BY segment) AS INTEGER) "
    "FROM (SELECT DISTINCT segment FROM compared) "
    "UNION ALL SELECT 'tier', tier, CAST(row_number() OVER (ORDER BY coalesce(list_position("
    "['RFM','RF','RM','FM','R','F','M','otros','inactivo'], tier), 10), tier) AS INTEGER) "
    "FROM (SELECT DISTINCT tier FROM compared)"
)
MANAGER_TIER_MOVEMENT_SQL = _with(
    "SELECT am_name, CAST(count(*) AS BIGINT) AS n_customers, "
    "CAST(count(*) FILTER (WHERE movimiento = '↑ subió') AS BIGINT) AS n_up, "
    "CAST(count(*) FILTER (WHERE movimiento = '↓ bajó') AS BIGINT) AS n_down, "
    "CAST(count(*) FILTER (WHERE movimiento = '= estable') AS BIGINT) AS n_stable, "
    "CAST(count(*) FILTER (WHERE movimiento = 'nuevo') AS BIGINT) AS n_new "
    "FROM compared GROUP BY am_name"
)
