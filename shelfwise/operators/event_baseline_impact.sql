-- During and post daily rates of each current-calendar event by state against the 30 days before it.
WITH daily AS (
  SELECT s.state_abbr, f.sale_date, sum(f.gross_revenue) AS rev, sum(f.gross_profit) AS prof, sum(f.quantity_sold) AS units
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id GROUP BY ALL
), names AS (SELECT label AS event_name, start_date AS ns, end_date AS ne FROM event_calendar WHERE calendar_name = 'current' AND rule_kind = 'event_name'),
periods AS (SELECT label AS p, start_date AS ps, end_date AS pe FROM event_calendar WHERE calendar_name = 'current' AND rule_kind = 'event_period'),
win AS (SELECT n.event_name, p.p AS event_window, p.ps, p.pe FROM names n JOIN periods p ON p.ps >= n.ns AND p.pe <= n.ne
        WHERE p.p IN ('During Event', 'Post-Event')),
base AS (SELECT event_name, min(ps) - 30 AS bs, min(ps) - 1 AS be FROM win WHERE event_window = 'During Event' GROUP BY event_name),
wsum AS (SELECT w.event_name, w.event_window, d.state_abbr, sum(rev) AS rev, sum(prof) AS prof, sum(units) AS units
         FROM win w JOIN daily d ON d.sale_date BETWEEN w.ps AND w.pe GROUP BY ALL),
bsum AS (SELECT b.event_name, d.state_abbr, sum(rev) AS rev, sum(prof) AS prof, sum(units) AS units
         FROM base b JOIN daily d ON d.sale_date BETWEEN b.bs AND b.be GROUP BY ALL),
keys AS (SELECT event_name, event_window, state_abbr FROM wsum
         UNION SELECT w.event_name, w.event_window, b.state_abbr FROM bsum b JOIN win w ON w.event_name = b.event_name),
j AS (
  SELECT k.event_name, k.state_abbr, k.event_window, (w.pe - w.ps + 1) AS days,
         coalesce(ws.rev, 0)::DOUBLE AS wr, coalesce(ws.prof, 0)::DOUBLE AS wp, coalesce(ws.units, 0)::DOUBLE AS wu,
         coalesce(bs.rev, 0)::DOUBLE AS br, coalesce(bs.prof, 0)::DOUBLE AS bp, coalesce(bs.units, 0)::DOUBLE AS bu
  FROM keys k JOIN win w ON w.event_name = k.event_name AND w.event_window = k.event_window
  LEFT JOIN wsum ws ON ws.event_name = k.event_name AND ws.event_window = k.event_window AND ws.state_abbr IS NOT DISTINCT FROM k.state_abbr
  LEFT JOIN bsum bs ON bs.event_name = k.event_name AND bs.state_abbr IS NOT DISTINCT FROM k.state_abbr
)
SELECT event_name, state_abbr, event_window, CAST(days AS INTEGER) AS window_days, wr / days AS revenue_rate, br / 30 AS baseline_revenue_rate,
       (wr / days - br / 30) * days AS revenue_impact, (wp / days - bp / 30) * days AS profit_impact, (wu / days - bu / 30) * days AS units_impact
FROM j
