"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each statement runs over the input tables registered as views under their
names (``price_snaps``, ``markets``, ``intraday_prices``, ...) and is an
independent, deliberately plain restatement of a query: windows use ordinary
sliding frames and exponential weights use λ^(-i) directly, rather than the
blocked running sums of the Spark plans.  Tests compare the Spark queries with
these statements.
"""

from __future__ import annotations

# Cleaning: accepted day texts, canonical asset, validated price, latest record wins.
CLEAN_PRICES = r"""
norm AS (
  SELECT snap_id, market_id,
         lower(regexp_replace(asset, '^\s+|\s+$', '', 'g')) AS asset,
         CASE WHEN regexp_matches(snapped_at, '^\d{4}-\d{2}-\d{2}( 00:00:00 UTC|T00:00:00\+00:00)?$')
              THEN to_timestamp(date_diff('day', DATE '1970-01-01',
                                          CAST(try_strptime(substr(snapped_at, 1, 10), '%Y-%m-%d') AS DATE)) * 86400)
         END AS ts,
         CASE WHEN NOT isnan(price) THEN price END AS price,
         ingested_at
  FROM price_snaps),
typed AS (
  SELECT market_id, asset, ts, CASE WHEN price >= 0 THEN price END AS price, snap_id, ingested_at
  FROM norm WHERE ts IS NOT NULL),
clean AS (
  SELECT market_id, asset, ts, price, snap_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY market_id, asset, ts
                                 ORDER BY ingested_at DESC, snap_id DESC) AS rk FROM typed)
  WHERE rk = 1)"""

# Alignment on days with every asset of the market, forward-filled returns, complete days.
PANEL = r""",
n_assets AS (SELECT market_id, count(DISTINCT asset) AS n FROM clean GROUP BY market_id),
aligned AS (
  SELECT c.market_id, c.ts, c.asset, c.price
  FROM clean c
  JOIN (SELECT market_id, ts, count(*) AS k FROM clean GROUP BY market_id, ts) d USING (market_id, ts)
  JOIN n_assets USING (market_id)
  WHERE d.k = n_assets.n),
filled AS (
  SELECT market_id, ts, asset,
         last_value(price IGNORE NULLS) OVER (PARTITION BY market_id, asset ORDER BY ts
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM aligned),
sret AS (
  SELECT market_id, ts, asset,
         CASE WHEN lag(p) OVER w = 0 THEN NULL ELSE p / lag(p) OVER w - 1 END AS ret
  FROM filled WINDOW w AS (PARTITION BY market_id, asset ORDER BY ts)),
rets AS (
  SELECT s.market_id, s.ts, s.asset, s.ret
  FROM sret s
  JOIN (SELECT market_id, ts, count(ret) AS k FROM sret GROUP BY market_id, ts) d USING (market_id, ts)
  JOIN n_assets USING (market_id)
  WHERE d.k = n_assets.n)"""

RETURNS = CLEAN_PRICES + PANEL

# The last valid tick of each asset and hour, in the shape of clean prices.
HOURLY_PRICES = r"""
clean AS (
  SELECT market_id, asset, date_trunc('hour', ticked_at) AS ts, arg_max(price, (ticked_at, tick_id)) AS price
  FROM intraday_prices WHERE price > 0 AND isfinite(price)
  GROUP BY ALL)"""

# Pairs of assets on the same day.
PAIRS = r""",
pairs AS (
  SELECT a.market_id, a.ts, a.asset AS asset_a, b.asset AS asset_b, a.ret AS x, b.ret AS y
  FROM rets a JOIN rets b ON a.market_id = b.market_id AND a.ts = b.ts)"""

STATIC_MATRIX = RETURNS + PAIRS + r""",
static AS (
  SELECT market_id, asset_a, asset_b,
         CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
              THEN CASE WHEN asset_a = asset_b THEN 1.0
                        ELSE greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)))) END
         END AS corr
  FROM pairs GROUP BY market_id, asset_a, asset_b)"""

ROLLING = RETURNS + PAIRS + r""",
roll_raw AS (
  SELECT market_id, ts, asset_a, asset_b,
         count(*) OVER w AS n, covar_samp(x, y) OVER w AS c, stddev_samp(x) OVER w AS sx, stddev_samp(y) OVER w AS sy
  FROM pairs
  WINDOW w AS (PARTITION BY market_id, asset_a, asset_b ORDER BY ts ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)),
roll_cells AS (
  SELECT market_id, ts, asset_a, asset_b,
         CASE WHEN n = 90 AND sx > 0 AND sy > 0
              THEN CASE WHEN asset_a = asset_b THEN 1.0 ELSE greatest(-1.0, least(1.0, c / (sx * sy))) END END AS corr
  FROM roll_raw),
rolling AS (
  SELECT * FROM roll_cells
  WHERE (market_id, ts) NOT IN (SELECT market_id, ts FROM roll_cells WHERE corr IS NULL))"""

# Exponential weights λ^(-i) with λ = 1 - 2/61; the common factor cancels in every ratio.
EWMA = RETURNS + r""",
idx AS (
  SELECT market_id, ts, asset, ret,
         pow(1 - 2.0 / 61, -(row_number() OVER (PARTITION BY market_id, asset ORDER BY ts) - 1)) AS w
  FROM rets),
ew_pairs AS (
  SELECT a.market_id, a.ts, a.asset AS asset_a, b.asset AS asset_b, a.w, a.ret AS x, b.ret AS y
  FROM idx a JOIN idx b ON a.market_id = b.market_id AND a.ts = b.ts),
ew_sums AS (
  SELECT market_id, ts, asset_a, asset_b,
         sum(w) OVER v AS sw, sum(w * x) OVER v AS sx, sum(w * y) OVER v AS sy,
         sum(w * x * x) OVER v AS sxx, sum(w * y * y) OVER v AS syy, sum(w * x * y) OVER v AS sxy
  FROM ew_pairs
  WINDOW v AS (PARTITION BY market_id, asset_a, asset_b ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ew_moments AS (
  SELECT market_id, ts, asset_a, asset_b, sxx / sw AS mxx, syy / sw AS myy,
         sxx / sw - (sx / sw) * (sx / sw) AS vx, syy / sw - (sy / sw) * (sy / sw) AS vy,
         sxy / sw - (sx / sw) * (sy / sw) AS cxy
  FROM ew_sums),
ew_cells AS (
  SELECT market_id, ts, asset_a, asset_b,
         CASE WHEN vx > 1e-9 * mxx AND vy > 1e-9 * myy
              THEN CASE WHEN asset_a = asset_b THEN 1.0 ELSE greatest(-1.0, least(1.0, cxy / sqrt(vx * vy))) END END AS corr
  FROM ew_moments),
ewma AS (
  SELECT * FROM ew_cells
  WHERE (market_id, ts) NOT IN (SELECT market_id, ts FROM ew_cells WHERE corr IS NULL))"""

REPORT_MATRIX = ROLLING + r""",
mean_pair AS (SELECT market_id, asset_a, asset_b, avg(corr) AS corr FROM rolling GROUP BY market_id, asset_a, asset_b),
report AS (
  SELECT m.market_id, m.asset_a, m.asset_b,
         CASE WHEN m.asset_a = m.asset_b OR t.corr IS NULL THEN m.corr ELSE (m.corr + t.corr) / 2 END AS corr
  FROM mean_pair m LEFT JOIN mean_pair t
    ON m.market_id = t.market_id AND m.asset_a = t.asset_b AND m.asset_b = t.asset_a)"""

FLAG_STEPS = r""",
mret AS (SELECT market_id, ts, avg(ret) AS ret FROM rets GROUP BY market_id, ts),
down AS (SELECT market_id, ts, CASE WHEN ret > 0 THEN 0.0 ELSE ret END AS downside FROM mret),
dvol AS (
  SELECT market_id, ts,
         CASE WHEN count(*) OVER w = 14 THEN stddev_samp(downside) OVER w END AS downside_vol
  FROM down WINDOW w AS (PARTITION BY market_id ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
thr AS (
  SELECT market_id, ts, downside_vol,
         CASE WHEN count(downside_vol) OVER g >= 365 THEN quantile_cont(downside_vol, 0.85) OVER g END AS threshold
  FROM dvol WINDOW g AS (PARTITION BY market_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
flags AS (
  SELECT market_id, ts, downside_vol, threshold,
         coalesce(downside_vol > threshold * (1 + 1e-12), false) AS is_stress
  FROM thr)"""

FLAGS = RETURNS + FLAG_STEPS

PERIODS = FLAGS + r""",
changes AS (
  SELECT market_id, ts, is_stress,
         CASE WHEN lag(is_stress) OVER (PARTITION BY market_id ORDER BY ts) = is_stress THEN 0 ELSE 1 END AS changed
  FROM flags),
runs AS (
  SELECT market_id, ts, is_stress,
         sum(changed) OVER (PARTITION BY market_id ORDER BY ts
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM changes),
stress AS (
  SELECT market_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows
  FROM runs WHERE is_stress GROUP BY market_id, run
  HAVING date_diff('day', min(ts), max(ts)) + 1 >= 2),
bounds AS (
  SELECT market_id, min(ts) AS first_ts, max(ts) AS last_ts
  FROM flags WHERE downside_vol IS NOT NULL GROUP BY market_id),
events AS (
  SELECT s.market_id, s.start_ts, s.end_ts FROM stress s
  UNION ALL SELECT market_id, last_ts + INTERVAL 1 DAY, NULL FROM bounds),
gaps AS (
  SELECT e.market_id, e.start_ts,
         coalesce(lag(e.end_ts) OVER (PARTITION BY e.market_id ORDER BY e.start_ts),
                  b.first_ts - INTERVAL 1 DAY) AS prev_end
  FROM events e JOIN bounds b USING (market_id)),
normal AS (
  SELECT market_id, prev_end + INTERVAL 1 DAY AS start_ts, start_ts - INTERVAL 1 DAY AS end_ts
  FROM gaps WHERE date_diff('day', prev_end, start_ts) > 1),
timeline AS (
  SELECT market_id, 'stress' AS kind, start_ts, end_ts FROM stress
  UNION ALL SELECT market_id, 'normal', start_ts, end_ts FROM normal)"""

REGIME_CORR = PERIODS + r""",
tagged AS (
  SELECT r.market_id, r.ts, r.asset, r.ret, CASE WHEN f.is_stress THEN 'stress' ELSE 'normal' END AS regime
  FROM rets r JOIN flags f USING (market_id, ts) WHERE f.downside_vol IS NOT NULL),
rpairs AS (
  SELECT a.market_id, a.regime, a.asset AS asset_a, b.asset AS asset_b, a.ret AS x, b.ret AS y
  FROM tagged a JOIN tagged b ON a.market_id = b.market_id AND a.ts = b.ts),
rcorr AS (
  SELECT market_id, regime, asset_a, asset_b,
         CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
              THEN CASE WHEN asset_a = asset_b THEN 1.0
                        ELSE greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)))) END
         END AS corr
  FROM rpairs GROUP BY market_id, regime, asset_a, asset_b),
rsum AS (
  SELECT b.market_id,
         coalesce(avg(CASE WHEN c.regime = 'normal' AND c.asset_a <> c.asset_b THEN c.corr END), 0.0) AS normal_corr,
         coalesce(avg(CASE WHEN c.regime = 'stress' AND c.asset_a <> c.asset_b THEN c.corr END), 0.0) AS stress_corr
  FROM bounds b LEFT JOIN rcorr c USING (market_id) GROUP BY b.market_id)"""

# Analyst windows, canonical kind, latest created_at then largest window_id wins.
WINDOW_LABELS = r"""
win AS (
  SELECT window_id, market_id, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind, start_ts, end_ts, created_at
  FROM regime_windows),
good_win AS (
  SELECT * FROM win WHERE kind IN ('stress', 'normal') AND (end_ts IS NULL OR end_ts >= start_ts))"""

PREDICTIONS = r"""
scored AS (
  SELECT market_id, score_day, p_stress FROM (
    SELECT *, row_number() OVER (PARTITION BY market_id, score_day ORDER BY scored_at DESC, score_id DESC) AS rk
    FROM stress_scores) WHERE rk = 1),
preds AS (
  SELECT market_id, score_day, p_stress, CASE WHEN p_stress >= 0.35 THEN 'stress' ELSE 'normal' END AS prediction
  FROM scored WHERE p_stress IS NOT NULL)"""


def report_from(truth_cte: str) -> str:
    """Per-class metrics, accuracy, macro and weighted averages over ``truth_cte(market_id, label, prediction)``."""
    return f""",
contrib AS (
  SELECT market_id, label AS class_name, CAST(label = prediction AS BIGINT) AS tp,
         CAST(label <> prediction AS BIGINT) AS fn, 0 AS fp, 1 AS support FROM {truth_cte}
  UNION ALL
  SELECT market_id, prediction, 0, 0, CAST(label <> prediction AS BIGINT), 0 FROM {truth_cte}),
per_class AS (
  SELECT market_id, class_name,
         coalesce(sum(tp) / nullif(sum(tp) + sum(fp), 0), 0.0) AS precision,
         coalesce(sum(tp) / nullif(sum(tp) + sum(fn), 0), 0.0) AS recall,
         CAST(sum(support) AS BIGINT) AS support
  FROM contrib GROUP BY market_id, class_name),
per_class_f1 AS (
  SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM per_class)
SELECT market_id, class_name, precision, recall, f1, support FROM per_class_f1
UNION ALL
SELECT market_id, 'accuracy', NULL, NULL, avg(CAST(label = prediction AS DOUBLE)), count(*) FROM {truth_cte} GROUP BY market_id
UNION ALL
SELECT market_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
FROM per_class_f1 GROUP BY market_id
UNION ALL
SELECT market_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT)
FROM per_class_f1 GROUP BY market_id"""

# Rolling 90-row slope of each asset's return on the day's mean return of its market.
ROLLING_BETA = RETURNS + r""",
beta_in AS (SELECT market_id, ts, asset, ret, avg(ret) OVER (PARTITION BY market_id, ts) AS mret FROM rets),
beta AS (
  SELECT market_id, ts, asset, count(ret) OVER w AS n,
         CASE WHEN var_samp(mret) OVER w > 0 THEN covar_samp(ret, mret) OVER w / var_samp(mret) OVER w END AS beta
  FROM beta_in WINDOW w AS (PARTITION BY market_id, asset ORDER BY ts ROWS BETWEEN 89 PRECEDING AND CURRENT ROW))"""

# Stress over normal volatility per asset, ranked by the ratio within the market.
VOLATILITY_RATIO = REGIME_CORR + r""",
rvol AS (SELECT market_id, regime, asset, stddev_samp(ret) AS vol FROM tagged GROUP BY market_id, regime, asset),
vwide AS (
  SELECT market_id, asset, max(CASE WHEN regime = 'normal' THEN vol END) AS normal_vol,
         max(CASE WHEN regime = 'stress' THEN vol END) AS stress_vol
  FROM rvol GROUP BY market_id, asset),
vratio AS (SELECT *, CASE WHEN normal_vol > 0 THEN stress_vol / normal_vol END AS ratio FROM vwide)"""

# Mean off-diagonal rolling correlation in the 10 days before and from each stress start.
REGIME_TRANSITION = ROLLING + PERIODS.removeprefix(RETURNS) + r""",
daily_corr AS (SELECT market_id, ts, avg(corr) AS c FROM rolling WHERE asset_a <> asset_b GROUP BY market_id, ts),
transition AS (
  SELECT s.market_id, s.start_ts, s.end_ts,
         avg(CASE WHEN d.ts < s.start_ts THEN d.c END) AS before_corr,
         avg(CASE WHEN d.ts >= s.start_ts THEN d.c END) AS after_corr,
         count(CASE WHEN d.ts < s.start_ts THEN 1 END) AS n_before,
         count(CASE WHEN d.ts >= s.start_ts THEN 1 END) AS n_after
  FROM stress s LEFT JOIN daily_corr d ON d.market_id = s.market_id
       AND d.ts >= s.start_ts - INTERVAL 10 DAY AND d.ts < s.start_ts + INTERVAL 10 DAY
  GROUP BY s.market_id, s.start_ts, s.end_ts)"""


def _with(body: str) -> str:
    return "WITH " + body.strip()


ORACLES: dict[str, str] = {
    "normalize_prices": _with(CLEAN_PRICES) + "\nSELECT snap_id, market_id, asset, ts, price, ingested_at FROM norm",
    "ingest_price_snapshots": _with(CLEAN_PRICES) + "\nSELECT * FROM clean",
    "align_panel": _with(RETURNS) + "\nSELECT market_id, ts, asset, price FROM aligned",
    "simple_returns": _with(RETURNS) + "\nSELECT * FROM sret",
    "drop_incomplete_days": _with(RETURNS) + "\nSELECT * FROM rets",
    "build_returns_panel": _with(RETURNS) + "\nSELECT * FROM rets",
    "fill_gaps": _with(RETURNS) + r"""
SELECT market_id, ts, asset,
       coalesce(last_value(price IGNORE NULLS) OVER (PARTITION BY market_id, asset ORDER BY ts
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(price IGNORE NULLS) OVER (PARTITION BY market_id, asset ORDER BY ts
                                                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS price
FROM aligned""",
    "zero_filled_returns": _with(RETURNS) + r"""
SELECT d.market_id, d.ts, a.asset, coalesce(s.ret, 0.0) AS ret
FROM (SELECT DISTINCT market_id, ts FROM sret) d
JOIN (SELECT DISTINCT market_id, asset FROM sret) a USING (market_id)
LEFT JOIN sret s ON s.market_id = d.market_id AND s.ts = d.ts AND s.asset = a.asset""",
    "summary_statistics": _with(RETURNS) + r"""
SELECT market_id, asset, count(ret) AS n, avg(ret) AS mean, stddev_samp(ret) AS std, min(ret) AS min,
       quantile_cont(ret, 0.25) AS q25, quantile_cont(ret, 0.5) AS q50, quantile_cont(ret, 0.75) AS q75,
       max(ret) AS max,
       CASE WHEN count(ret) >= 3 THEN coalesce(skewness(ret), 0.0) END AS skew,
       CASE WHEN count(ret) >= 4 THEN coalesce(kurtosis(ret), 0.0) END AS kurtosis
FROM rets GROUP BY market_id, asset""",
    "rolling_volatility": _with(RETURNS) + r"""
SELECT market_id, ts, asset, CASE WHEN count(ret) OVER w = 30 THEN stddev_samp(ret) OVER w END AS vol
FROM rets WINDOW w AS (PARTITION BY market_id, asset ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)""",
    "asset_order": _with(RETURNS) + r"""
SELECT market_id, asset, CAST(row_number() OVER (PARTITION BY market_id ORDER BY asset) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT market_id, asset FROM rets)""",
    "correlation_matrix": _with(STATIC_MATRIX) + "\nSELECT * FROM static",
    "correlation_distance": _with(STATIC_MATRIX) + "\nSELECT market_id, asset_a, asset_b, 1 - corr AS distance FROM static",
    "rolling_correlation": _with(ROLLING) + "\nSELECT * FROM rolling",
    "ewma_correlation": _with(EWMA) + "\nSELECT * FROM ewma",
    "mean_pair_correlation": _with(REPORT_MATRIX) + "\nSELECT * FROM mean_pair",
    "symmetrize": _with(REPORT_MATRIX) + "\nSELECT * FROM report",
    "history_loss_audit": _with(CLEAN_PRICES) + r""",
spans AS (SELECT market_id, asset, min(ts) AS first_ts, max(ts) AS last_ts FROM clean GROUP BY market_id, asset),
per_day AS (SELECT market_id, ts, count(*) AS k FROM clean GROUP BY market_id, ts),
sizes AS (SELECT market_id, count(*) AS n FROM spans GROUP BY market_id),
cells AS (
  SELECT s.market_id, s.asset, s.first_ts, s.last_ts, d.ts, d.k, z.n, c.ts IS NOT NULL AS here
  FROM spans s JOIN per_day d USING (market_id) JOIN sizes z USING (market_id)
  LEFT JOIN clean c ON c.market_id = s.market_id AND c.asset = s.asset AND c.ts = d.ts)
SELECT market_id, asset, first_ts, last_ts, count(*) FILTER (WHERE here) AS n_days,
       count(*) FILTER (WHERE NOT here) AS missing_days,
       count(*) FILTER (WHERE NOT here AND ts > first_ts AND ts < last_ts) AS gap_days,
       count(*) FILTER (WHERE NOT here AND k = n - 1) AS blocked_days, count(*) FILTER (WHERE k = n) AS aligned_days
FROM cells GROUP BY market_id, asset, first_ts, last_ts""",
    "asset_mean_correlation": _with(ROLLING + EWMA.removeprefix(RETURNS)) + r"""
SELECT 'rolling' AS series, market_id, ts, asset_b AS asset, avg(corr) AS mean_corr FROM rolling GROUP BY market_id, ts, asset_b
UNION ALL
SELECT 'ewma', market_id, ts, asset_b, avg(corr) FROM ewma GROUP BY market_id, ts, asset_b""",
    "market_correlation": _with(REPORT_MATRIX) + r"""
SELECT market_id, coalesce(avg(CASE WHEN asset_a <> asset_b THEN corr END), 0.0) AS value FROM report GROUP BY market_id""",
    "correlation_band": _with(REPORT_MATRIX) + r"""
SELECT market_id, value, CASE WHEN value > 0.70 THEN 'very high' WHEN value > 0.50 THEN 'high' ELSE 'weak' END AS band
FROM (SELECT market_id, coalesce(avg(CASE WHEN asset_a <> asset_b THEN corr END), 0.0) AS value
      FROM report GROUP BY market_id)""",
    "anchor_summary": _with(REPORT_MATRIX) + r"""
, peers AS (SELECT market_id, asset_a AS anchor, asset_b AS peer, corr FROM report
            WHERE asset_a = 'corecoin' AND asset_b <> 'corecoin' AND corr IS NOT NULL)
SELECT market_id, anchor,
       arg_min(peer, (-corr, peer)) AS most_peer, max(corr) AS most_corr,
       arg_min(peer, (corr, peer)) AS least_peer, min(corr) AS least_corr, avg(corr) AS mean_corr
FROM peers GROUP BY market_id, anchor""",
    "anchor_peers": _with(REPORT_MATRIX) + r"""
SELECT market_id, asset_a AS anchor, asset_b AS peer, corr,
       CAST(row_number() OVER (PARTITION BY market_id ORDER BY corr DESC, asset_b) AS INTEGER) AS rank
FROM report WHERE asset_a = 'corecoin' AND asset_b <> 'corecoin' AND corr IS NOT NULL""",
    "extreme_pairs": _with(REPORT_MATRIX) + r"""
, up AS (SELECT * FROM report WHERE asset_a < asset_b AND corr IS NOT NULL)
SELECT market_id, 'highest' AS which, asset_a, asset_b, corr FROM (
  SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY corr DESC, asset_a, asset_b) AS rk FROM up) WHERE rk = 1
UNION ALL
SELECT market_id, 'lowest', asset_a, asset_b, corr FROM (
  SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY corr, asset_a, asset_b) AS rk FROM up) WHERE rk = 1""",
    "market_return": _with(FLAGS) + "\nSELECT * FROM mret",
    "market_index": _with(FLAGS) + r"""
SELECT market_id, ts, product(1 + ret) OVER (PARTITION BY market_id ORDER BY ts
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS market_index
FROM mret""",
    "downside_returns": _with(FLAGS) + "\nSELECT * FROM down",
    "downside_volatility": _with(FLAGS) + "\nSELECT * FROM dvol",
    "expanding_quantile": _with(FLAGS) + "\nSELECT market_id, ts, threshold FROM thr",
    "stress_flags": _with(FLAGS) + "\nSELECT * FROM flags",
    "stress_periods": _with(PERIODS) + "\nSELECT * FROM stress",
    "normal_periods": _with(PERIODS) + "\nSELECT * FROM normal",
    "regime_timeline": _with(PERIODS) + "\nSELECT * FROM timeline",
    "regime_returns": _with(REGIME_CORR) + "\nSELECT * FROM tagged",
    "regime_correlation": _with(REGIME_CORR) + "\nSELECT * FROM rcorr",
    "regime_volatility": _with(REGIME_CORR) + r"""
SELECT market_id, regime, asset, stddev_samp(ret) AS vol, count(ret) AS n FROM tagged GROUP BY market_id, regime, asset""",
    "regime_counts": _with(PERIODS) + r"""
SELECT b.market_id,
       count(*) FILTER (WHERE NOT f.is_stress) AS normal_days, count(*) FILTER (WHERE f.is_stress) AS stress_days,
       coalesce(max(p.n), 0) AS n_stress_periods
FROM bounds b JOIN flags f ON f.market_id = b.market_id AND f.downside_vol IS NOT NULL
LEFT JOIN (SELECT market_id, count(*) AS n FROM stress GROUP BY market_id) p ON p.market_id = b.market_id
GROUP BY b.market_id""",
    "correlation_difference": _with(REGIME_CORR) + r"""
SELECT market_id, asset_a, asset_b,
       max(CASE WHEN regime = 'stress' THEN corr END) - max(CASE WHEN regime = 'normal' THEN corr END) AS diff
FROM rcorr GROUP BY market_id, asset_a, asset_b""",
    "regime_summary": _with(REGIME_CORR) + r"""
SELECT market_id, normal_corr, stress_corr, stress_corr - normal_corr AS increase FROM rsum""",
    "label_days_by_window": _with(FLAGS + "," + WINDOW_LABELS) + r"""
, hits AS (
  SELECT d.market_id, d.ts, w.kind, w.window_id,
         row_number() OVER (PARTITION BY d.market_id, d.ts ORDER BY w.created_at DESC, w.window_id DESC) AS rk
  FROM mret d JOIN good_win w ON w.market_id = d.market_id AND w.start_ts <= d.ts
                              AND (w.end_ts IS NULL OR d.ts <= w.end_ts))
SELECT d.market_id, d.ts, coalesce(h.kind, 'normal') AS label, h.window_id
FROM mret d LEFT JOIN (SELECT * FROM hits WHERE rk = 1) h USING (market_id, ts)""",
    "threshold_predictions": _with(PREDICTIONS) + "\nSELECT * FROM preds",
    "classification_report": _with(PREDICTIONS + "," + WINDOW_LABELS) + r"""
, truth AS (
  SELECT p.market_id, p.prediction, coalesce(h.kind, 'normal') AS label
  FROM preds p LEFT JOIN (
    SELECT p2.market_id, p2.score_day, w.kind,
           row_number() OVER (PARTITION BY p2.market_id, p2.score_day ORDER BY w.created_at DESC, w.window_id DESC) AS rk
    FROM preds p2 JOIN good_win w ON w.market_id = p2.market_id
      AND w.start_ts <= to_timestamp(date_diff('day', DATE '1970-01-01', p2.score_day) * 86400)
      AND (w.end_ts IS NULL OR to_timestamp(date_diff('day', DATE '1970-01-01', p2.score_day) * 86400) <= w.end_ts)
  ) h ON h.market_id = p.market_id AND h.score_day = p.score_day AND h.rk = 1)""" + report_from("truth"),
    "intraday_stress_job": _with(HOURLY_PRICES + PANEL + FLAG_STEPS) + "\nSELECT * FROM flags",
    "read_saved_results": _with(REGIME_CORR) + r"""
SELECT 'correlation' AS result, market_id, regime, asset_a, asset_b, corr AS value FROM rcorr
UNION ALL
SELECT 'volatility', market_id, regime, asset, asset, stddev_samp(ret) FROM tagged GROUP BY market_id, regime, asset""",
    "rolling_beta": _with(ROLLING_BETA) + "\nSELECT market_id, ts, asset, beta FROM beta WHERE n = 90",
    "regime_volatility_ratio": _with(VOLATILITY_RATIO) + r"""
SELECT market_id, asset, normal_vol, stress_vol, ratio,
       CASE WHEN ratio IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY market_id
            ORDER BY ratio DESC NULLS LAST, asset) AS INTEGER) END AS rank
FROM vratio""",
    "correlation_regime_transition": _with(REGIME_TRANSITION) + r"""
SELECT market_id, start_ts, end_ts, before_corr, after_corr, after_corr - before_corr AS change,
       n_before, n_after FROM transition""",
    "score_evaluation_vs_detected": _with(PERIODS + "," + PREDICTIONS) + r"""
, truth AS (
  SELECT p.market_id, p.prediction, coalesce(t.kind, 'normal') AS label
  FROM preds p LEFT JOIN timeline t ON t.market_id = p.market_id
    AND t.start_ts <= to_timestamp(date_diff('day', DATE '1970-01-01', p.score_day) * 86400)
    AND to_timestamp(date_diff('day', DATE '1970-01-01', p.score_day) * 86400) <= t.end_ts)""" + report_from("truth"),
}
