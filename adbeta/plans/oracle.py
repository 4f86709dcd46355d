"""DuckDB SQL stating what the reports return, used to test them.

Each entry is a complete query over views named like the input tables
(``ad_events``, ``campaigns``, ``creative_hours``, ``load_marks``,
``audit_counts``, ``published_params``). The SQL is written for DuckDB and
is independent of the Spark code: it spells out the definitions directly
(whole-second delays, fixed -04:00 offset, null handling) so the two can be
compared row for row.
"""

from __future__ import annotations

# Named building blocks; each query lists the ones it needs, in order.
_BLOCKS: dict[str, str] = {
    "parsed": r"""
parsed AS (
  SELECT id, ds, site, event, path,
    try_strptime(regexp_replace(server_timestamp, 'Z$', '+0000'),
                 ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) AS ts,
    "user".user_id AS user_id, device.user_agent AS user_agent,
    CASE WHEN json_valid(event_data) THEN event_data END AS j,
    event_data, server_timestamp
  FROM ad_events)""",
    "typed": r"""
typed AS (
  SELECT id, ds, site, event, path, ts, user_id, user_agent,
    json_extract_string(j, '$.print_id') AS print_id,
    json_extract_string(j, '$.click_id') AS click_id,
    json_extract_string(j, '$.content_source') AS content_source,
    json_extract_string(j, '$.valid') AS valid,
    try_cast(trim(json_extract_string(j, '$.campaign_id')) AS BIGINT) AS campaign_id,
    try_cast(trim(json_extract_string(j, '$.line_item_id')) AS BIGINT) AS line_item_id,
    try_cast(trim(json_extract_string(j, '$.creative_id')) AS BIGINT) AS creative_id,
    coalesce(lower(user_agent) LIKE '%libwww%' OR lower(user_agent) LIKE '%wget%'
      OR lower(user_agent) LIKE '%lwp%' OR lower(user_agent) LIKE '%bbbike%'
      OR lower(user_agent) LIKE '%java%' OR lower(user_agent) LIKE '%spider%'
      OR lower(user_agent) LIKE '%crawl%' OR lower(user_agent) LIKE '%slurp%'
      OR lower(user_agent) LIKE '%bot%' OR lower(user_agent) LIKE '%feedburner%'
      OR lower(user_agent) LIKE '%googleimageproxy%' OR lower(user_agent) LIKE '%google web preview%', true) AS is_bot,
    lpad(CAST(((epoch_us(ts) // 1000000 - 14400) // 3600) % 24 AS VARCHAR), 2, '0') AS hour,
    j
  FROM parsed)""",
    "vp": """
vp AS (
  SELECT id, ds, site, print_id, user_id, ts, campaign_id, line_item_id, creative_id, hour
  FROM typed
  WHERE event = 'display_prints' AND content_source = 'DSP' AND valid = 'true' AND NOT is_bot)""",
    "vc": """
vc AS (
  SELECT ds, site, user_id, print_id, click_id, ts
  FROM typed
  WHERE event = 'display_clicks' AND content_source = 'DSP' AND NOT is_bot
    AND site IN ('MLA', 'MLB', 'MLC', 'MCO', 'MLM', 'MLU', 'MEC', 'MPE'))""",
    "conv": r"""
conv AS (
  SELECT ds,
    lpad(CAST(((epoch_us(ts) // 1000000 - 14400) // 3600) % 24 AS VARCHAR), 2, '0') AS hour,
    site,
    try_cast(trim(json_extract_string(j, '$.events[0].event_data.campaign_id')) AS BIGINT) AS campaign_id,
    try_cast(trim(json_extract_string(j, '$.events[0].event_data.line_item_id')) AS BIGINT) AS line_item_id,
    try_cast(trim(json_extract_string(j, '$.events[0].event_data.creative_id')) AS BIGINT) AS creative_id,
    json_extract_string(j, '$.conversion.order_id') AS order_id
  FROM parsed WHERE path = '/display/attribution/orders')""",
    "strat": """
strat AS (
  SELECT campaign_id, max(strategy) AS strategy FROM (
    SELECT campaign_id,
      CASE WHEN json_valid(goal) AND json_type(goal) = 'VARCHAR'
                AND json_valid(json_extract_string(goal, '$'))
           THEN json_extract_string(json_extract_string(goal, '$'), '$.strategy') END AS strategy
    FROM campaigns WHERE campaign_type = 'PROGRAMMATIC') GROUP BY campaign_id)""",
    "attributed": """
attributed AS (
  SELECT p.id, p.ds, p.hour, p.site, p.print_id, p.campaign_id, p.line_item_id, p.creative_id,
    c.click_id, CAST(CASE WHEN c.print_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS target
  FROM vp p LEFT JOIN vc c
    ON p.print_id = c.print_id AND p.site = c.site
   AND (p.user_id = c.user_id OR c.user_id IS NULL)
   AND epoch_us(c.ts) - epoch_us(p.ts) < 86401000000)""",
    "deduped": """
deduped AS (
  SELECT DISTINCT id, ds, hour, site, campaign_id, line_item_id, creative_id, target FROM attributed)""",
    "hourly": """
hourly AS (
  SELECT ds, hour, site, campaign_id, line_item_id, creative_id, CAST(NULL AS VARCHAR) AS sample_type,
    count(*) AS n_prints, CAST(sum(target) AS BIGINT) AS n_clicks
  FROM deduped GROUP BY ALL)""",
    "hconv": """
hconv AS (
  SELECT ds, hour, site, campaign_id, line_item_id, creative_id, count(DISTINCT order_id) AS n_conversions
  FROM conv GROUP BY ALL)""",
    "attached": """
attached AS (
  SELECT h.*, coalesce(c.n_conversions, 0) AS n_conversions
  FROM hourly h LEFT JOIN hconv c
    ON h.ds = c.ds AND h.hour = c.hour AND h.site = c.site AND h.campaign_id = c.campaign_id
   AND h.line_item_id = c.line_item_id AND h.creative_id = c.creative_id)""",
    "perf": """
perf AS (
  SELECT a.*, s.strategy FROM attached a LEFT JOIN strat s ON a.campaign_id = s.campaign_id)""",
    "facts": """
facts AS (
  SELECT *, make_timestamptz(year(ds), month(ds), day(ds), try_cast(trim(hour) AS BIGINT), 0, 0.0, 'UTC')
            + INTERVAL 4 HOUR AS hstart
  FROM creative_hours WHERE try_cast(trim(hour) AS BIGINT) BETWEEN 0 AND 23
  UNION ALL
  SELECT *, NULL AS hstart FROM creative_hours
  WHERE try_cast(trim(hour) AS BIGINT) IS NULL OR try_cast(trim(hour) AS BIGINT) NOT BETWEEN 0 AND 23)""",
    "lifetime": """
lifetime AS (
  SELECT site, campaign_id, line_item_id, creative_id, max(strategy) AS strategy,
    CAST(sum(n_prints) AS BIGINT) AS n_prints, CAST(sum(n_clicks) AS BIGINT) AS n_clicks,
    CAST(coalesce(sum(n_conversions), 0) AS BIGINT) AS n_conversions,
    CAST((epoch_us(max(hstart)) - epoch_us(min(hstart))) // 3600000000 + 1 AS BIGINT) AS hours
  FROM facts WHERE creative_id IS NOT NULL GROUP BY site, campaign_id, line_item_id, creative_id)""",
    "daily": """
daily AS (
  SELECT ds, site, campaign_id, line_item_id, creative_id, max(strategy) AS strategy,
    CAST(sum(n_prints) AS BIGINT) AS n_prints, CAST(sum(n_clicks) AS BIGINT) AS n_clicks,
    CAST(coalesce(sum(n_conversions), 0) AS BIGINT) AS n_conversions,
    CAST((epoch_us(max(hstart)) - epoch_us(min(hstart))) // 3600000000 + 1 AS BIGINT) AS hours
  FROM facts WHERE creative_id IS NOT NULL GROUP BY ds, site, campaign_id, line_item_id, creative_id)""",
    "eligible": """
eligible AS (SELECT * FROM lifetime WHERE n_prints >= 500)""",
    "window": """
win AS (
  SELECT e.site, e.campaign_id, e.line_item_id, e.creative_id,
    count(d.ds) FILTER (WHERE d.ds >= DATE '2024-03-25') AS recent_rows,
    sum(d.n_prints) FILTER (WHERE d.ds >= DATE '2024-03-25') AS recent_prints,
    sum(d.n_clicks) FILTER (WHERE d.ds >= DATE '2024-03-25') AS recent_clicks,
    count(d.ds) AS all_rows, sum(d.n_prints) AS all_prints, sum(d.n_clicks) AS all_clicks
  FROM eligible e LEFT JOIN daily d
    ON d.site = e.site AND d.line_item_id = e.line_item_id AND d.creative_id = e.creative_id
   AND d.ds < DATE '2024-03-28'
  GROUP BY ALL),
windowed AS (
  SELECT site, campaign_id, line_item_id, creative_id,
    CAST(coalesce(CASE WHEN recent_rows >= 3 THEN recent_prints ELSE all_prints END, 0) AS BIGINT) AS window_prints,
    CAST(coalesce(CASE WHEN recent_rows >= 3 THEN recent_clicks ELSE all_clicks END, 0) AS BIGINT) AS window_clicks,
    recent_rows >= 3 AS full_window,
    CAST(CASE WHEN recent_rows >= 3 THEN recent_rows ELSE all_rows END AS BIGINT) AS rows_used
  FROM win)""",
    "posteriors": """
posteriors AS (
  SELECT e.*,
    CAST(CASE WHEN e.strategy = 'conversion' THEN e.n_conversions + 1 ELSE w.window_clicks + 1 END AS DOUBLE) AS alpha,
    CAST(CASE WHEN e.strategy = 'conversion' THEN e.n_prints - e.n_conversions + 1
              ELSE w.window_prints - w.window_clicks + 1 END AS DOUBLE) AS beta
  FROM eligible e JOIN windowed w USING (site, campaign_id, line_item_id, creative_id))""",
    "totals": """
totals AS (
  SELECT site, campaign_id, line_item_id, count(*) AS n_creatives, CAST(sum(n_prints) AS BIGINT) AS n_prints,
    CAST(sum(n_clicks) AS BIGINT) AS n_clicks, CAST(sum(n_conversions) AS BIGINT) AS n_conversions,
    max(hours) AS hours, max(strategy) AS strategy
  FROM eligible GROUP BY ALL)""",
    "priors": """
priors AS (
  SELECT site, campaign_id, line_item_id, strategy,
    CAST(CASE WHEN strategy = 'conversion' THEN n_conversions ELSE n_clicks END AS DOUBLE)
      / nullif(CAST(n_creatives * hours AS DOUBLE), 0) + 1 AS alpha,
    CAST(n_prints - CASE WHEN strategy = 'conversion' THEN n_conversions ELSE n_clicks END AS DOUBLE)
      / nullif(CAST(n_creatives * hours AS DOUBLE), 0) + 1 AS beta,
    CAST(0.2 AS DOUBLE) AS epsilon
  FROM totals)""",
    "cdays": """
cdays AS (
  SELECT ds, site, campaign_id, line_item_id, creative_id,
    CAST(sum(n_prints) AS BIGINT) AS n_prints, CAST(sum(n_clicks) AS BIGINT) AS n_clicks
  FROM creative_hours WHERE ds BETWEEN DATE '{start}' AND DATE '2024-03-27'
  GROUP BY ALL HAVING sum(n_prints) >= 100)""",
    "lidaily": """
lidaily AS (
  SELECT ds, site, campaign_id, line_item_id,
    string_agg(CAST(creative_id AS VARCHAR), ',' ORDER BY creative_id) AS creative_ids,
    count(DISTINCT creative_id) AS n_creatives,
    CAST(sum(n_prints) AS BIGINT) AS n_prints, CAST(sum(n_clicks) AS BIGINT) AS n_clicks,
    avg(100.0 * n_clicks / nullif(n_prints, 0)) AS avg_ctr_by_creative,
    100.0 * sum(n_clicks) / nullif(sum(n_prints), 0) AS ctr_by_line_item
  FROM cdays GROUP BY ALL HAVING count(DISTINCT creative_id) > 1)""",
    "lift": """
lift AS (
  SELECT site, campaign_id, line_item_id, creative_ids, n_creatives,
    min(ds) AS min_ds, max(ds) AS max_ds, CAST(sum(n_prints) AS BIGINT) AS n_prints,
    avg(avg_ctr_by_creative) AS avg_ctr_by_creative, avg(ctr_by_line_item) AS ctr_by_line_item,
    CAST(date_sub('day', min(ds), max(ds)) + 1 AS INTEGER) AS n_days,
    CAST(sum(n_clicks) AS BIGINT) AS n_clicks,
    avg(avg_ctr_by_creative) * sum(n_prints) / 100.0 AS avg_ctr_by_creative_x_n_prints,
    (avg(ctr_by_line_item) - avg(avg_ctr_by_creative)) * sum(n_prints) / 100.0 AS additional_clicks,
    avg(ctr_by_line_item) - avg(avg_ctr_by_creative) AS lift,
    (avg(ctr_by_line_item) - avg(avg_ctr_by_creative)) / nullif(avg(avg_ctr_by_creative), 0) AS relative_increment
  FROM lidaily GROUP BY site, campaign_id, line_item_id, creative_ids, n_creatives
  HAVING date_sub('day', min(ds), max(ds)) + 1 > 2)""",
    "series": """
series AS (
  SELECT ds, campaign_id, line_item_id, creative_id, CAST(sum(n_prints) AS BIGINT) AS n_prints,
    CAST(sum(n_clicks) AS BIGINT) AS n_clicks, sum(n_clicks) / nullif(sum(n_prints), 0) AS ctr
  FROM creative_hours WHERE campaign_id = 4417 AND line_item_id = 12001 AND ds >= DATE '2024-03-05'
  GROUP BY ALL)""",
    "recount": """
aprints AS (
  SELECT * FROM typed WHERE event = 'display_prints' AND NOT is_bot AND site = 'MLA'
    AND ds >= DATE '2024-03-01' AND ds < DATE '2024-03-29'),
aclicks AS (
  SELECT * FROM typed WHERE event = 'display_clicks' AND NOT is_bot AND site = 'MLA'
    AND ds >= DATE '2024-03-01' AND ds < DATE '2024-03-29'),
recount AS (
  SELECT p.ds AS cday, CAST((epoch_us(p.ts) // 3600000000) % 24 AS BIGINT) AS chour, p.content_source,
    p.campaign_id, p.line_item_id, p.creative_id,
    CAST(count(c.print_id) AS BIGINT) AS n_clicks, CAST(count(*) AS BIGINT) AS n_prints
  FROM aprints p LEFT JOIN aclicks c
    ON p.print_id = c.print_id AND (p.user_id = c.user_id OR c.user_id IS NULL)
   AND epoch_us(c.ts) - epoch_us(p.ts) < 86401000000
  GROUP BY ALL)""",
    "reconciled": """
reconciled AS (
  SELECT coalesce(r.cday, s.cday) AS cday, coalesce(r.chour, s.chour) AS chour,
    CASE WHEN r.cday IS NOT NULL THEN r.content_source ELSE s.content_source END AS content_source,
    CASE WHEN r.cday IS NOT NULL THEN r.campaign_id ELSE s.campaign_id END AS campaign_id,
    CASE WHEN r.cday IS NOT NULL THEN r.line_item_id ELSE s.line_item_id END AS line_item_id,
    CASE WHEN r.cday IS NOT NULL THEN r.creative_id ELSE s.creative_id END AS creative_id,
    r.n_clicks, r.n_prints, s.n_clicks AS artifact_n_clicks, s.n_prints AS artifact_n_prints,
    CASE WHEN r.cday IS NOT NULL AND s.cday IS NOT NULL THEN 'both'
         WHEN r.cday IS NOT NULL THEN 'recount' ELSE 'stored' END AS side
  FROM recount r FULL OUTER JOIN audit_counts s
    ON r.cday = s.cday AND r.chour = s.chour AND r.content_source = s.content_source
   AND r.campaign_id = s.campaign_id AND r.line_item_id = s.line_item_id AND r.creative_id = s.creative_id)""",
    "complete": """
complete AS (
  SELECT cday, chour, content_source, campaign_id, line_item_id, creative_id,
    n_clicks, n_prints, artifact_n_clicks, artifact_n_prints
  FROM reconciled
  WHERE cday IS NOT NULL AND chour IS NOT NULL AND content_source IS NOT NULL AND campaign_id IS NOT NULL
    AND line_item_id IS NOT NULL AND creative_id IS NOT NULL AND n_clicks IS NOT NULL AND n_prints IS NOT NULL
    AND artifact_n_clicks IS NOT NULL AND artifact_n_prints IS NOT NULL)""",
    "wellformed": r"""
marks AS (
  SELECT site, ds_hour,
    coalesce(regexp_full_match(ds_hour, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])')
             AND try_strptime(substr(ds_hour, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AS ok
  FROM load_marks)""",
    "cursor": """
sites(site) AS (VALUES ('MLA'), ('MLB'), ('MLC'), ('MCO'), ('MLM'), ('MLU'), ('MEC'), ('MPE')),
latest AS (SELECT site, max(ds_hour) AS ds_hour FROM marks WHERE ok GROUP BY site),
cur AS (
  SELECT s.site, coalesce(l.ds_hour, '2024-03-21T00') AS ds_hour, l.ds_hour IS NULL AS from_fallback,
    CAST(substr(coalesce(l.ds_hour, '2024-03-21T00'), 1, 10) AS DATE) AS cursor_ds,
    make_timestamptz(CAST(substr(coalesce(l.ds_hour, '2024-03-21T00'), 1, 4) AS BIGINT),
                     CAST(substr(coalesce(l.ds_hour, '2024-03-21T00'), 6, 2) AS BIGINT),
                     CAST(substr(coalesce(l.ds_hour, '2024-03-21T00'), 9, 2) AS BIGINT),
                     CAST(substr(coalesce(l.ds_hour, '2024-03-21T00'), 12, 2) AS BIGINT), 0, 0.0, 'UTC')
      + INTERVAL 4 HOUR AS start_ts
  FROM sites s LEFT JOIN latest l USING (site))""",
}


def _sql(blocks: list[str], select: str, **fmt: str) -> str:
    body = ",\n".join(_BLOCKS[b].strip().format(**fmt) if fmt else _BLOCKS[b].strip() for b in blocks)
    return f"WITH {body}\n{select}"


_EVENTS = ["parsed", "typed"]
_FACT_CHAIN = [*_EVENTS, "vp", "vc", "conv", "strat", "attributed", "deduped", "hourly", "hconv", "attached", "perf"]
_EST = ["facts", "lifetime", "daily", "eligible", "window", "posteriors"]
_PRIORS = ["facts", "lifetime", "eligible", "totals", "priors"]
_LIFT = ["cdays", "lidaily", "lift"]
_AUDIT = [*_EVENTS, "recount", "reconciled", "complete"]

SCANNED_EVENTS = """SELECT * FROM ad_events WHERE site IN ('MLA', 'MLB')
  AND ds >= DATE '2024-03-05' AND ds < DATE '2024-03-12'"""

PARSED_EVENTS = _sql(_EVENTS, """SELECT id, ds, site, event, path, ts, user_id, user_agent, print_id, click_id,
  content_source, valid, campaign_id, line_item_id, creative_id FROM typed""")

HUMAN_EVENTS = """SELECT * FROM ad_events WHERE NOT coalesce(
  lower(device.user_agent) LIKE '%libwww%' OR lower(device.user_agent) LIKE '%wget%'
  OR lower(device.user_agent) LIKE '%lwp%' OR lower(device.user_agent) LIKE '%bbbike%'
  OR lower(device.user_agent) LIKE '%java%' OR lower(device.user_agent) LIKE '%spider%'
  OR lower(device.user_agent) LIKE '%crawl%' OR lower(device.user_agent) LIKE '%slurp%'
  OR lower(device.user_agent) LIKE '%bot%' OR lower(device.user_agent) LIKE '%feedburner%'
  OR lower(device.user_agent) LIKE '%googleimageproxy%' OR lower(device.user_agent) LIKE '%google web preview%', true)"""

VALID_PRINTS = _sql([*_EVENTS, "vp"], "SELECT id, ds, site, print_id, user_id, ts, campaign_id, line_item_id, creative_id FROM vp")
VALID_CLICKS = _sql([*_EVENTS, "vc"], "SELECT * FROM vc")
CONVERSION_EVENTS = _sql(["parsed", "conv"], "SELECT * FROM conv")
CAMPAIGN_STRATEGY = _sql(["strat"], "SELECT * FROM strat")
LOCAL_HOUR = _sql([*_EVENTS, "vp"], "SELECT id, ds, site, ts, hour FROM vp")
RECENT_PRINT_COUNT = _sql(
    [*_EVENTS, "vp"],
    """SELECT s.site, coalesce(c.n, 0) AS prints, coalesce(c.n, 0) > 0 AS has_traffic
FROM (VALUES ('MLA'), ('MLB'), ('MLC'), ('MCO'), ('MLM'), ('MLU'), ('MEC'), ('MPE')) s(site)
LEFT JOIN (SELECT site, count(*) AS n FROM vp WHERE ds >= DATE '2024-03-21' GROUP BY site) c USING (site)""",
)
ATTRIBUTED_CLICKS = _sql([*_EVENTS, "vp", "vc", "attributed"], "SELECT * FROM attributed")
DEDUPED_PRINTS = _sql([*_EVENTS, "vp", "vc", "attributed", "deduped"], "SELECT * FROM deduped")
HOURLY_PRINTS_CLICKS = _sql([*_EVENTS, "vp", "vc", "attributed", "deduped", "hourly"], "SELECT * FROM hourly")
HOURLY_CONVERSIONS = _sql(["parsed", "conv", "hconv"], "SELECT * FROM hconv")
HOURS_WITH_CONVERSIONS = _sql(_FACT_CHAIN[:-1], "SELECT * FROM attached")
HOURLY_PERFORMANCE = _sql(_FACT_CHAIN, "SELECT * FROM perf")
DAILY_COUNTS_UNATTRIBUTED = _sql(
    [*_EVENTS, "vp"],
    """, p AS (SELECT ds, site, campaign_id, line_item_id, creative_id, count(*) AS n_prints FROM vp
  WHERE site = 'MLA' AND ds >= DATE '2024-03-01' AND ds < DATE '2024-03-29' GROUP BY ALL),
c AS (SELECT ds, site, campaign_id, line_item_id, creative_id, count(*) AS n_clicks FROM typed
  WHERE site = 'MLA' AND ds >= DATE '2024-03-01' AND ds < DATE '2024-03-29'
    AND event = 'display_clicks' AND content_source = 'DSP' AND NOT is_bot GROUP BY ALL)
SELECT p.*, coalesce(c.n_clicks, 0) AS n_clicks FROM p LEFT JOIN c
  ON p.ds = c.ds AND p.site = c.site AND p.campaign_id = c.campaign_id
 AND p.line_item_id = c.line_item_id AND p.creative_id = c.creative_id""",
).replace("\n, p AS", ",\np AS")

NEWEST_HOUR_TRIMMED = """WITH newest AS (
  SELECT site, max(CAST(ds AS VARCHAR) || 'T' || hour) AS h FROM creative_hours WHERE hour IS NOT NULL GROUP BY site)
SELECT f.* FROM creative_hours f LEFT JOIN newest n ON f.site = n.site
WHERE n.h IS NULL OR f.hour IS NULL OR CAST(f.ds AS VARCHAR) || 'T' || f.hour <> n.h"""

FACTS_AFTER_DELETE = """SELECT * FROM creative_hours
WHERE NOT coalesce(site = 'MLB' AND ds BETWEEN DATE '2024-03-10' AND DATE '2024-03-12', false)"""

RESOLVED_CURSOR = _sql(["wellformed", "cursor"], "SELECT site, ds_hour, from_fallback, start_ts FROM cur")

EVENTS_AFTER_CURSOR = _sql(
    ["wellformed", "cursor"],
    """SELECT e.* FROM ad_events e JOIN cur c ON e.site = c.site
WHERE e.ds >= c.cursor_ds
  AND try_strptime(regexp_replace(e.server_timestamp, 'Z$', '+0000'),
                   ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) > c.start_ts""",
)

ADVANCED_CURSOR = _sql(
    ["wellformed", "cursor"],
    """SELECT site, ds_hour FROM load_marks
UNION ALL
SELECT DISTINCT f.site, CAST(f.ds AS VARCHAR) || 'T' || f.hour FROM creative_hours f JOIN cur c ON f.site = c.site
WHERE f.hour IS NOT NULL AND CAST(f.ds AS VARCHAR) || 'T' || f.hour > c.ds_hour""",
)

REBUILT_CURSOR = """SELECT site, max(CAST(ds AS VARCHAR) || 'T' || hour) AS ds_hour
FROM creative_hours WHERE hour IS NOT NULL GROUP BY site"""

DEDUPED_CURSOR = "SELECT DISTINCT site, ds_hour FROM load_marks"

REWOUND_CURSOR = _sql(
    ["wellformed"],
    """, latest AS (SELECT site, max(ds_hour) AS ds_hour FROM marks WHERE ok GROUP BY site)
SELECT m.site, m.ds_hour FROM load_marks m LEFT JOIN latest l ON m.site = l.site AND m.ds_hour = l.ds_hour
WHERE l.ds_hour IS NULL""",
).replace("\n, latest AS", ",\nlatest AS")

CURSOR_FORMAT = _sql(
    ["wellformed"],
    """SELECT site, count(*) AS element_count, count(*) FILTER (WHERE ds_hour IS NULL) AS missing_count,
  count(*) FILTER (WHERE ds_hour IS NOT NULL AND NOT ok) AS unexpected_count,
  count(*) FILTER (WHERE ds_hour IS NOT NULL AND NOT ok) = 0 AS success
FROM marks GROUP BY site""",
)

SITE_FACTS_WITH_HOUR_START = _sql(["facts"], """SELECT ds, hour, site, campaign_id, line_item_id, creative_id, sample_type,
  n_prints, n_clicks, n_conversions, strategy, hstart AS ts FROM facts WHERE site = 'MLA'""")

RECENT_FACTS = """SELECT *, try_cast(trim(hour) AS BIGINT) AS int_hour FROM creative_hours WHERE ds >= DATE '2024-03-21'"""

CREATIVE_LIFETIME = _sql(["facts", "lifetime"], "SELECT * FROM lifetime")
CREATIVE_DAILY = _sql(["facts", "daily"], "SELECT * FROM daily")
ELIGIBLE_CREATIVES = _sql(["facts", "lifetime", "eligible"], "SELECT * FROM eligible")
LINE_ITEM_TOTALS = _sql(["facts", "lifetime", "eligible", "totals"], "SELECT * FROM totals")
RECENCY_WINDOW = _sql(["facts", "lifetime", "daily", "eligible", "window"], "SELECT * FROM windowed")
CREATIVE_HISTORY = _sql(
    ["facts", "lifetime", "daily", "eligible"],
    """SELECT e.site, e.campaign_id, e.line_item_id, e.creative_id, d.ds, d.n_prints, d.n_clicks
FROM eligible e JOIN daily d ON d.site = e.site AND d.line_item_id = e.line_item_id
 AND d.creative_id = e.creative_id AND d.ds < DATE '2024-03-28'""",
)
CLICK_POSTERIOR = _sql(
    _EST,
    """SELECT site, campaign_id, line_item_id, creative_id, alpha, beta FROM posteriors
WHERE strategy IS DISTINCT FROM 'conversion'""",
)
CONVERSION_POSTERIOR = _sql(
    _EST, "SELECT site, campaign_id, line_item_id, creative_id, alpha, beta FROM posteriors WHERE strategy = 'conversion'"
)
CREATIVE_POSTERIORS = _sql(_EST, "SELECT * FROM posteriors")
LINE_ITEM_PRIORS = _sql(_PRIORS, "SELECT * FROM priors")
CREATIVE_DAYS = _sql(["cdays"], "SELECT * FROM cdays", start="2024-03-02")
LINE_ITEM_DAILY_CTR = _sql(["cdays", "lidaily"], "SELECT * FROM lidaily", start="2024-03-02")
CREATIVE_SET_LIFT = _sql(_LIFT, "SELECT * FROM lift", start="2024-03-02")
LIFT_SUMMARY = _sql(
    _LIFT,
    """SELECT sum(additional_clicks) AS total_additional_clicks, sum(avg_ctr_by_creative_x_n_prints) AS baseline_clicks,
  sum(additional_clicks) / nullif(sum(avg_ctr_by_creative_x_n_prints), 0) AS relative_lift FROM lift""",
    start="2024-03-02",
)
LIFT_SUMMARY_BY_SITE = _sql(
    _LIFT,
    """SELECT site, sum(additional_clicks) AS total_additional_clicks,
  sum(avg_ctr_by_creative_x_n_prints) AS baseline_clicks,
  sum(additional_clicks) / nullif(sum(avg_ctr_by_creative_x_n_prints), 0) AS relative_lift
FROM lift GROUP BY site""",
    start="2024-03-02",
)
RANKED_LIFT = _sql(
    _LIFT,
    """SELECT *, CAST(rank() OVER (ORDER BY relative_increment DESC NULLS LAST) AS INTEGER) AS rank FROM lift""",
    start="2024-03-02",
)
CREATIVE_CTR_SERIES = _sql(["series"], "SELECT * FROM series")
CREATIVE_TOTALS = _sql(
    ["series"],
    """SELECT CAST(creative_id AS VARCHAR) AS label, CAST(sum(n_prints) AS BIGINT) AS n_prints,
  CAST(sum(n_clicks) AS BIGINT) AS n_clicks, sum(n_clicks) / nullif(sum(n_prints), 0) AS ctr FROM series GROUP BY creative_id
UNION ALL
SELECT 'Total', CAST(sum(n_prints) AS BIGINT), CAST(sum(n_clicks) AS BIGINT), sum(n_clicks) / nullif(sum(n_prints), 0) FROM series""",
)
PRINT_SHARE = _sql(
    ["series"],
    """SELECT ds, campaign_id, line_item_id, creative_id, n_prints,
  n_prints / nullif(sum(n_prints) OVER (PARTITION BY ds, campaign_id, line_item_id), 0) AS share FROM series""",
)
CUMULATIVE_CTR = _sql(
    ["series"],
    """SELECT ds, creative_id,
  CAST(sum(n_prints) OVER w AS BIGINT) AS cum_prints, CAST(sum(n_clicks) OVER w AS BIGINT) AS cum_clicks,
  sum(n_clicks) OVER w / nullif(sum(n_prints) OVER w, 0) AS cum_ctr
FROM series WINDOW w AS (PARTITION BY creative_id ORDER BY ds RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
)
COVERAGE = """SELECT count(DISTINCT campaign_id) AS campaigns, count(DISTINCT line_item_id) AS line_items,
  CAST(sum(n_prints) AS BIGINT) AS n_prints FROM creative_hours WHERE ds >= DATE '2024-03-05'"""
MULTI_CREATIVE_COVERAGE = _sql(
    ["cdays", "lidaily"],
    """SELECT count(DISTINCT campaign_id) AS campaigns, count(DISTINCT line_item_id) AS line_items,
  CAST(sum(n_prints) AS BIGINT) AS n_prints FROM lidaily""",
    start="2024-03-05",
)
RECOMPUTED_HOURLY_COUNTS = _sql(_EVENTS + ["recount"], "SELECT * FROM recount")
RECONCILED_COUNTS = _sql(_EVENTS + ["recount", "reconciled"], "SELECT * FROM reconciled")
COMPLETE_RECONCILED_ROWS = _sql(_AUDIT, "SELECT * FROM complete")
COMPARED_CTR = _sql(
    _AUDIT,
    """SELECT campaign_id, line_item_id, creative_id, CAST(sum(n_clicks) AS BIGINT) AS n_clicks,
  CAST(sum(n_prints) AS BIGINT) AS n_prints, CAST(sum(artifact_n_clicks) AS BIGINT) AS artifact_n_clicks,
  CAST(sum(artifact_n_prints) AS BIGINT) AS artifact_n_prints,
  sum(n_clicks) / nullif(sum(n_prints), 0) AS recount_ctr,
  sum(artifact_n_clicks) / nullif(sum(artifact_n_prints), 0) AS stored_ctr
FROM complete GROUP BY ALL""",
)
FACT_KEY_DUPLICATES = """SELECT ds, hour, site, campaign_id, line_item_id, creative_id, count(*) AS n_rows,
  count(DISTINCT (sample_type, n_prints, n_clicks, n_conversions, strategy)) = 1 AS identical,
  CAST(sum(n_prints) AS BIGINT) AS total_prints
FROM creative_hours GROUP BY ALL HAVING count(*) > 1"""

_BACKFILL_TRIM = """, newest AS (SELECT site, max(CAST(ds AS VARCHAR) || 'T' || hour) AS h FROM {src} WHERE hour IS NOT NULL GROUP BY site)
SELECT f.* FROM {src} f LEFT JOIN newest n ON f.site = n.site
WHERE n.h IS NULL OR f.hour IS NULL OR CAST(f.ds AS VARCHAR) || 'T' || f.hour <> n.h"""

HOURLY_FACT_BACKFILL = _sql(_FACT_CHAIN, _BACKFILL_TRIM.format(src="perf")).replace("\n, newest AS", ",\nnewest AS")
CLICK_FACT_BACKFILL = _sql(
    [*_EVENTS, "vp", "vc", "attributed", "deduped", "hourly"], _BACKFILL_TRIM.format(src="hourly")
).replace("\n, newest AS", ",\nnewest AS")

# The incremental loads: recomputed hours from each site's start hour on, the
# newest withheld, beside the stored rows before it. A click logged over seven
# days before its print is never credited.
_BLOCKS["recently_attributed"] = _BLOCKS["attributed"].replace("ON p.print_id = c.print_id", "ON c.ds >= p.ds - 7 AND p.print_id = c.print_id")
_RECENT_CHAIN = ["recently_attributed" if b == "attributed" else b for b in _FACT_CHAIN]
_FROM_START = """,
begins AS (SELECT site, strftime(strptime(ds_hour, '%Y-%m-%dT%H') - INTERVAL {rewind} HOUR, '%Y-%m-%dT%H') AS h FROM cur),
computed AS (SELECT f.* FROM {src} f JOIN begins b ON f.site = b.site WHERE CAST(f.ds AS VARCHAR) || 'T' || f.hour >= b.h),
newest AS (SELECT site, max(CAST(ds AS VARCHAR) || 'T' || hour) AS h FROM computed GROUP BY site),
kept AS (SELECT f.* FROM computed f JOIN newest n ON f.site = n.site WHERE CAST(f.ds AS VARCHAR) || 'T' || f.hour <> n.h),
old AS (SELECT f.* FROM creative_hours f LEFT JOIN begins b ON f.site = b.site
  WHERE b.site IS NULL OR CAST(f.ds AS VARCHAR) || 'T' || f.hour < b.h)
SELECT {old} FROM old UNION ALL SELECT * FROM kept"""
HOURLY_FACT_INCREMENTAL = _sql(["wellformed", "cursor", *_RECENT_CHAIN], "").rstrip() + _FROM_START.format(rewind=0, src="perf", old="*")
CLICK_FACT_INCREMENTAL = _sql(
    ["wellformed", "cursor", *_EVENTS, "vp", "vc", "recently_attributed", "deduped", "hourly"], ""
).rstrip() + _FROM_START.format(rewind=24, src="hourly", old="* EXCLUDE (n_conversions, strategy)")

CLICK_CREATIVE_LIFETIME = f"""SELECT site, campaign_id, line_item_id, creative_id, CAST(sum(n_prints) AS BIGINT) AS n_prints,
  CAST(sum(n_clicks) AS BIGINT) AS n_clicks,
  date_diff('hour', min(ds + to_hours(CAST(hour AS BIGINT))), max(ds + to_hours(CAST(hour AS BIGINT)))) + 1 AS hours
FROM ({CLICK_FACT_BACKFILL}) WHERE creative_id IS NOT NULL GROUP BY ALL"""

REPAIRED_FACTS = """SELECT * FROM creative_hours QUALIFY row_number() OVER (
  PARTITION BY ds, hour, site, campaign_id, line_item_id, creative_id
  ORDER BY n_prints DESC, n_clicks DESC, n_conversions DESC NULLS LAST, strategy DESC NULLS LAST, sample_type DESC NULLS LAST) = 1"""

UNEXPECTED_VALUES = """WITH known(site) AS (VALUES ('MLA'), ('MLB'), ('MLC'), ('MCO'), ('MLM'), ('MLU'), ('MEC'), ('MPE'))
SELECT rule, value, count(*) AS n_rows FROM (
  SELECT 'fact_site_in_set' AS rule, site AS value FROM creative_hours WHERE ds >= DATE '2024-03-21' AND site NOT IN (FROM known)
  UNION ALL SELECT 'log_site_in_set', site FROM ad_events WHERE site NOT IN (FROM known)
  UNION ALL SELECT 'log_timestamp_format', server_timestamp FROM ad_events WHERE NOT regexp_full_match(server_timestamp,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}-[0-9]{4}')
  UNION ALL SELECT 'cursor_format', ds_hour FROM load_marks WHERE ds_hour IS NOT NULL AND NOT coalesce(
    regexp_full_match(ds_hour, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])')
    AND try_strptime(substr(ds_hour, 1, 10), '%Y-%m-%d') IS NOT NULL, false)) GROUP BY ALL"""

LOG_ACCOUNTING = _sql([*_EVENTS, "vp", "conv"], """SELECT ds, site, event, outcome, count(*) AS n_rows FROM (
  SELECT ds, site, event, CASE WHEN content_source IS DISTINCT FROM 'DSP' THEN 'other_source'
    WHEN valid IS DISTINCT FROM 'true' THEN 'not_valid' WHEN is_bot THEN 'bot' ELSE 'counted' END AS outcome
  FROM typed WHERE event = 'display_prints'
  UNION ALL
  SELECT ds, site, event, CASE WHEN content_source IS DISTINCT FROM 'DSP' THEN 'other_source'
    WHEN site NOT IN ('MLA', 'MLB', 'MLC', 'MCO', 'MLM', 'MLU', 'MEC', 'MPE') THEN 'unknown_site' WHEN is_bot THEN 'bot'
    WHEN EXISTS (FROM vp p WHERE p.print_id = t.print_id AND p.site = t.site AND (p.user_id = t.user_id OR t.user_id IS NULL)
      AND epoch_us(t.ts) - epoch_us(p.ts) < 86401000000) THEN 'counted'
    WHEN NOT EXISTS (FROM vp p WHERE p.print_id = t.print_id AND p.site = t.site) THEN 'no_print'
    WHEN NOT EXISTS (FROM vp p WHERE p.print_id = t.print_id AND p.site = t.site AND (p.user_id = t.user_id OR t.user_id IS NULL))
      THEN 'other_user' ELSE 'outside_window' END
  FROM typed t WHERE event = 'display_clicks'
  UNION ALL
  SELECT ds, site, event, CASE WHEN hour IS NULL OR campaign IS NULL OR line_item IS NULL OR creative IS NULL THEN 'no_key'
    WHEN EXISTS (FROM vp p WHERE p.ds = o.ds AND p.hour = o.hour AND p.site = o.site AND p.campaign_id = o.campaign
      AND p.line_item_id = o.line_item AND p.creative_id = o.creative) THEN 'counted' ELSE 'no_print' END
  FROM (SELECT ds, site, event, hour,
      try_cast(trim(json_extract_string(j, '$.events[0].event_data.campaign_id')) AS BIGINT) AS campaign,
      try_cast(trim(json_extract_string(j, '$.events[0].event_data.line_item_id')) AS BIGINT) AS line_item,
      try_cast(trim(json_extract_string(j, '$.events[0].event_data.creative_id')) AS BIGINT) AS creative
    FROM typed WHERE event NOT IN ('display_prints', 'display_clicks') AND path = '/display/attribution/orders') o
  UNION ALL
  SELECT ds, site, event, 'unused' FROM ad_events
  WHERE event NOT IN ('display_prints', 'display_clicks') AND path IS DISTINCT FROM '/display/attribution/orders') GROUP BY ALL""")

# Streaming attribution: both sides need an instant, and a click may precede
# its print by at most 300 seconds.
_BLOCKS["banded"] = """
attributed AS (
  SELECT p.id, p.ds, p.hour, p.site, p.print_id, p.campaign_id, p.line_item_id, p.creative_id,
    c.click_id, CAST(CASE WHEN c.print_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS target
  FROM (SELECT * FROM vp WHERE ts IS NOT NULL) p
  LEFT JOIN (SELECT * FROM vc WHERE ts IS NOT NULL) c
    ON p.print_id = c.print_id AND p.site = c.site
   AND (p.user_id = c.user_id OR c.user_id IS NULL)
   AND epoch_us(c.ts) - epoch_us(p.ts) < 86401000000
   AND epoch_us(c.ts) - epoch_us(p.ts) >= -300000000)"""
BANDED_ATTRIBUTION = _sql([*_EVENTS, "vp", "vc", "banded"], "SELECT * FROM attributed")
BANDED_CLOSED_HOURS = _sql(
    [*_EVENTS, "vp", "vc", "banded", "deduped", "hourly"], _BACKFILL_TRIM.format(src="hourly")
).replace("\n, newest AS", ",\nnewest AS")

POSTERIOR_BACKTEST = """WITH facts AS (FROM creative_hours WHERE creative_id IS NOT NULL AND campaign_id IS NOT NULL AND line_item_id IS NOT NULL),
days(d) AS (SELECT CAST(unnest(generate_series(DATE '2024-03-08', DATE '2024-03-27', INTERVAL 1 DAY)) AS DATE)),
daily AS (SELECT ds, site, campaign_id, line_item_id, creative_id, sum(n_prints) AS n, sum(n_clicks) AS k FROM facts GROUP BY ALL),
eligible AS (SELECT d, site, campaign_id, line_item_id, creative_id FROM facts JOIN days ON ds < d GROUP BY ALL
  HAVING sum(n_prints) >= 500 AND max(strategy) IS DISTINCT FROM 'conversion'),
recent AS (SELECT d, w, site, line_item_id, creative_id, count(*) FILTER (ds >= d - w) AS days_seen,
    sum(n) FILTER (ds >= d - w) AS recent_n, sum(k) FILTER (ds >= d - w) AS recent_k, sum(n) AS all_n, sum(k) AS all_k
  FROM daily JOIN days ON ds < d CROSS JOIN (VALUES (1), (3), (7), (14)) AS windows(w) GROUP BY ALL),
predicted AS (SELECT d, w, site, campaign_id, line_item_id, creative_id,
    (CASE WHEN days_seen >= w THEN recent_k ELSE all_k END + 1) / (CASE WHEN days_seen >= w THEN recent_n ELSE all_n END + 2) AS p
  FROM eligible JOIN recent USING (d, site, line_item_id, creative_id))
SELECT w AS window_days, count(*) AS n_scored, CAST(sum(n) AS BIGINT) AS n_prints, CAST(sum(k) AS BIGINT) AS n_clicks,
  sum(n * p) AS expected_clicks, sum(n * (k / n - p) ** 2) / sum(n) AS squared_error
FROM predicted x JOIN daily y ON y.ds = x.d AND y.site = x.site AND y.campaign_id = x.campaign_id
  AND y.line_item_id = x.line_item_id AND y.creative_id = x.creative_id AND y.n <> 0 GROUP BY w"""

PUBLISHED_CALIBRATION = """WITH documents AS (
  SELECT artifact_id, env, site, version, published_at, body FROM published_params WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
campaigns AS (SELECT artifact_id, unnest(CAST(body AS JSON[])) AS c FROM documents),
line_items AS (SELECT artifact_id, c, unnest(CAST(c -> 'line_items' AS JSON[])) AS li FROM campaigns),
creatives AS (SELECT artifact_id, c, li, unnest(CAST(li -> 'creatives' AS JSON[])) AS cr FROM line_items),
listed AS (
  SELECT artifact_id, CAST(c ->> 'campaign_id' AS BIGINT) AS campaign_id, CAST(li ->> 'line_item' AS BIGINT) AS line_item_id,
    CAST(cr ->> 'creative_id' AS BIGINT) AS creative_id, max(CAST(cr ->> 'alpha' AS DOUBLE)) AS alpha, max(CAST(cr ->> 'beta' AS DOUBLE)) AS beta
  FROM creatives GROUP BY ALL HAVING count(*) = 1 AND alpha > 0 AND beta > 0),
hours AS (SELECT *, CAST(ds AS TIMESTAMP) + to_hours(try_cast(hour AS INTEGER) + 4) AS begins FROM creative_hours WHERE hour IS NOT NULL),
forced AS (
  SELECT h.*, p.artifact_id, p.env FROM hours h JOIN documents p ON p.site = h.site AND CAST(p.published_at AS TIMESTAMP) <= h.begins
  WHERE NOT EXISTS (FROM documents q WHERE q.site = p.site AND q.env = p.env AND CAST(q.published_at AS TIMESTAMP) <= h.begins
    AND (q.published_at > p.published_at OR (q.published_at = p.published_at AND (q.version > p.version OR (q.version = p.version AND q.artifact_id > p.artifact_id)))))),
strategies AS (SELECT site, campaign_id, line_item_id, creative_id, max(strategy) AS strategy FROM creative_hours GROUP BY ALL),
successes AS (
  SELECT f.* EXCLUDE (strategy), CASE WHEN s.strategy = 'conversion' THEN coalesce(n_conversions, 0) ELSE n_clicks END AS success
  FROM forced f JOIN strategies s USING (site, campaign_id, line_item_id, creative_id))
SELECT artifact_id, env, site, campaign_id, line_item_id, creative_id, CAST(sum(n_prints) AS BIGINT) AS n_prints,
  CAST(sum(success) AS BIGINT) AS n_successes, sum(n_prints) * any_value(alpha / (alpha + beta)) AS expected_successes,
  any_value(alpha / (alpha + beta)) AS published_rate, sum(success) / nullif(sum(n_prints), 0) AS observed_rate
FROM successes JOIN listed USING (artifact_id, campaign_id, line_item_id, creative_id) GROUP BY ALL"""

_SAME_KEY = " AND ".join(f"s.{k} IS NOT DISTINCT FROM f.{k}" for k in ("ds", "hour", "site", "campaign_id", "line_item_id", "creative_id"))
LATE_CLICKS_CREDITED = _sql(["wellformed", "cursor", *_FACT_CHAIN], "").rstrip() + f""",
stale AS (
  SELECT DISTINCT p.ds, p.hour, p.site, p.campaign_id, p.line_item_id, p.creative_id
  FROM vp p JOIN vc c ON p.print_id = c.print_id AND p.site = c.site AND (p.user_id = c.user_id OR c.user_id IS NULL)
    AND epoch_us(c.ts) - epoch_us(p.ts) < 86401000000 AND c.ds > p.ds AND c.ds >= DATE '2024-03-01'
  JOIN cur ON cur.site = p.site AND CAST(p.ds AS VARCHAR) || 'T' || p.hour < cur.ds_hour)
SELECT * FROM creative_hours f WHERE NOT EXISTS (FROM stale s WHERE {_SAME_KEY})
UNION ALL SELECT * FROM perf f WHERE EXISTS (FROM stale s WHERE {_SAME_KEY})"""

_ID_VALUES = " UNION ALL ".join(
    f"SELECT '{k}_number' AS rule, json_extract_string(j, '$.{k}') AS value, {k} IS NOT NULL AS passes FROM valid"
    for k in ("campaign_id", "line_item_id", "creative_id")
)
EVENT_LOG_VALIDATION = _sql(_EVENTS, "").rstrip() + f""",
valid AS (FROM typed WHERE event = 'display_prints' AND content_source = 'DSP' AND valid = 'true' AND NOT is_bot),
tested AS (
  SELECT 'site_in_set' AS rule, site AS value, site IN ('MLA', 'MLB', 'MLC', 'MCO', 'MLM', 'MLU', 'MEC', 'MPE') AS passes FROM ad_events
  UNION ALL SELECT 'timestamp_format', server_timestamp, regexp_full_match(server_timestamp,
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}-[0-9]{{4}}') FROM ad_events
  UNION ALL {_ID_VALUES}),
offending AS (SELECT rule, value, count(*) AS count FROM tested WHERE value IS NOT NULL AND NOT passes GROUP BY rule, value
  QUALIFY row_number() OVER (PARTITION BY rule ORDER BY count(*) DESC, value) <= 20),
listed AS (SELECT rule, list(struct_pack(value := value, count := count) ORDER BY count DESC, value) AS examples FROM offending GROUP BY rule),
totals AS (SELECT rule, count(*) AS n, count(*) FILTER (value IS NULL) AS missing, count(*) FILTER (value IS NOT NULL AND NOT passes) AS bad FROM tested GROUP BY rule)
SELECT 'user_id_exists' AS rule, true AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS DOUBLE) AS missing_percent, CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS DOUBLE) AS unexpected_percent_total, [] AS partial_unexpected_counts
UNION ALL SELECT rule, bad = 0, n, missing, 100 * missing / n, bad, 100 * bad / nullif(n - missing, 0), 100 * bad / n, coalesce(examples, [])
FROM totals LEFT JOIN listed USING (rule)"""

ORACLE_SQL: dict[str, str] = {
    "scan_events": SCANNED_EVENTS,
    "parse_events": PARSED_EVENTS,
    "drop_bots": HUMAN_EVENTS,
    "valid_prints": VALID_PRINTS,
    "valid_clicks": VALID_CLICKS,
    "conversion_events": CONVERSION_EVENTS,
    "campaign_strategy": CAMPAIGN_STRATEGY,
    "local_hour": LOCAL_HOUR,
    "recent_print_count": RECENT_PRINT_COUNT,
    "attribute_clicks": ATTRIBUTED_CLICKS,
    "dedupe_prints": DEDUPED_PRINTS,
    "hourly_prints_clicks": HOURLY_PRINTS_CLICKS,
    "hourly_conversions": HOURLY_CONVERSIONS,
    "attach_conversions": HOURS_WITH_CONVERSIONS,
    "attach_strategy": HOURLY_PERFORMANCE,
    "hourly_performance": HOURLY_PERFORMANCE,
    "click_hourly_performance": HOURLY_PRINTS_CLICKS,
    "daily_counts_unattributed": DAILY_COUNTS_UNATTRIBUTED,
    "trim_open_hour": NEWEST_HOUR_TRIMMED,
    "delete_fact_rows": FACTS_AFTER_DELETE,
    "resolve_cursor": RESOLVED_CURSOR,
    "events_after_cursor": EVENTS_AFTER_CURSOR,
    "advance_cursor": ADVANCED_CURSOR,
    "cursor_rebuild": REBUILT_CURSOR,
    "cursor_dedupe": DEDUPED_CURSOR,
    "cursor_rewind": REWOUND_CURSOR,
    "cursor_format_check": CURSOR_FORMAT,
    "scan_hourly_facts": SITE_FACTS_WITH_HOUR_START,
    "recent_facts": RECENT_FACTS,
    "creative_lifetime": CREATIVE_LIFETIME,
    "creative_daily": CREATIVE_DAILY,
    "eligible_creatives": ELIGIBLE_CREATIVES,
    "line_item_totals": LINE_ITEM_TOTALS,
    "recency_window": RECENCY_WINDOW,
    "creative_history": CREATIVE_HISTORY,
    "click_posterior": CLICK_POSTERIOR,
    "conversion_posterior": CONVERSION_POSTERIOR,
    "creative_posteriors": CREATIVE_POSTERIORS,
    "all_sites_estimation": CREATIVE_POSTERIORS,
    "line_item_priors": LINE_ITEM_PRIORS,
    "creative_days": CREATIVE_DAYS,
    "line_item_daily_ctr": LINE_ITEM_DAILY_CTR,
    "creative_set_lift": CREATIVE_SET_LIFT,
    "lift_summary": LIFT_SUMMARY,
    "lift_summary_by_site": LIFT_SUMMARY_BY_SITE,
    "rank_by_lift": RANKED_LIFT,
    "lift_monitor_report": RANKED_LIFT,
    "creative_ctr_series": CREATIVE_CTR_SERIES,
    "creative_totals": CREATIVE_TOTALS,
    "print_share": PRINT_SHARE,
    "cumulative_ctr": CUMULATIVE_CTR,
    "coverage": COVERAGE,
    "multi_creative_coverage": MULTI_CREATIVE_COVERAGE,
    "recompute_hourly_counts": RECOMPUTED_HOURLY_COUNTS,
    "reconcile_counts": RECONCILED_COUNTS,
    "complete_rows": COMPLETE_RECONCILED_ROWS,
    "compare_ctr": COMPARED_CTR,
    "audit_reconciliation": COMPARED_CTR,
    "fact_key_uniqueness": FACT_KEY_DUPLICATES,
    "hourly_fact_backfill": HOURLY_FACT_BACKFILL,
    "click_fact_backfill": CLICK_FACT_BACKFILL,
    "stream_incremental_load": HOURLY_FACT_BACKFILL,
    "hourly_fact_incremental": HOURLY_FACT_INCREMENTAL,
    "click_fact_incremental": CLICK_FACT_INCREMENTAL,
    "click_creative_lifetime": CLICK_CREATIVE_LIFETIME,
    "fact_table_repair": REPAIRED_FACTS,
    "unexpected_values": UNEXPECTED_VALUES,
    "log_accounting": LOG_ACCOUNTING,
    "stream_attribute_clicks": BANDED_ATTRIBUTION,
    "stream_hourly_counts": BANDED_CLOSED_HOURS,
    "posterior_backtest": POSTERIOR_BACKTEST,
    "published_calibration": PUBLISHED_CALIBRATION,
    "late_click_credit": LATE_CLICKS_CREDITED,
    "event_log_validation": EVENT_LOG_VALIDATION,
}
