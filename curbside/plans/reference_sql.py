"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each constant is a complete query over the source tables registered as views
under their own names. The tests run them next to the Spark plans on the same
tables and compare the rows. They state results, not plans: the window
deduplications here would not survive a skewed key at scale, which is why
the Spark plans use combinable aggregates instead.
"""

# The occupancy history: parsed times, first landing hour wins, smallest state within it.
HISTORY_CTE = r"""
parsed AS (
  SELECT spaceid, occupancystate, landed_at,
         CASE WHEN regexp_full_match(eventtime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
              THEN try_strptime(substr(eventtime, 1, 10) || ' ' || substr(eventtime, 12, 8), '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CAST(substr(rpad(coalesce(regexp_extract(eventtime, '\.(\d+)$', 1), ''), 6, '0'), 1, 6) AS BIGINT))
         END AS event_timestamp
  FROM feed_events),
history AS (
  SELECT spaceid, occupancystate, event_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY spaceid, event_timestamp
                                 ORDER BY date_trunc('hour', landed_at), occupancystate NULLS LAST) AS rn
    FROM parsed) WHERE rn = 1),
inv_flat AS (
  SELECT spaceid, blockface,
         CASE WHEN regexp_full_match(latlng.latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(latlng.latitude AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(latlng.longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(latlng.longitude AS DOUBLE) END AS longitude
  FROM meter_inventory),
inventory AS (
  SELECT spaceid, blockface, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY spaceid
                                 ORDER BY latitude NULLS LAST, longitude NULLS LAST, blockface NULLS LAST) AS rn
    FROM inv_flat) WHERE rn = 1),
enriched AS (
  SELECT h.spaceid, h.occupancystate, h.event_timestamp, i.blockface, i.latitude, i.longitude
  FROM history h LEFT JOIN inventory i ON h.spaceid = i.spaceid),
current_state AS (
  SELECT spaceid, occupancystate, event_timestamp, blockface, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY spaceid ORDER BY event_timestamp DESC NULLS LAST) AS rn
    FROM enriched) WHERE rn = 1)
"""


def _with(body: str) -> str:
    return "WITH " + HISTORY_CTE.strip() + "\n" + body.strip()


OCCUPANCY_HISTORY_SQL = _with("SELECT * FROM history")

ENRICHED_HISTORY_SQL = _with("SELECT * FROM enriched")

ENRICHMENT_COVERAGE_SQL = _with(
    "SELECT count(*) AS total, count(latitude) AS joined, count(latitude) > 0 AS ok FROM enriched")

FIRST_VACANT_SPOTS_SQL = _with("""
SELECT spaceid, coalesce(nullif(blockface, ''), 'Unknown Location') AS address,
       latitude AS lat, longitude AS lng, occupancystate AS status
FROM enriched WHERE occupancystate = 'VACANT'
ORDER BY spaceid NULLS LAST, event_timestamp NULLS LAST LIMIT 5""")

FIRST_STREETS_SQL = _with("""
SELECT DISTINCT blockface FROM enriched WHERE blockface IS NOT NULL ORDER BY blockface LIMIT 20""")

CURRENT_SPACE_STATE_SQL = _with("SELECT * FROM current_state")

STATE_AS_OF_SQL = _with("""
SELECT spaceid, occupancystate, event_timestamp AS since FROM (
  SELECT *, row_number() OVER (PARTITION BY spaceid ORDER BY event_timestamp DESC) AS rn
  FROM history WHERE event_timestamp IS NOT NULL AND event_timestamp <= TIMESTAMP '2026-03-15 08:00:00')
WHERE rn = 1""")

BUSIEST_SENSORS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, spaceid) AS INTEGER) AS rank, spaceid, count(*) AS events
FROM history WHERE spaceid IS NOT NULL GROUP BY spaceid ORDER BY events DESC, spaceid LIMIT 20""")

ORPHAN_EVENT_SPACES_SQL = _with("""
SELECT spaceid, count(*) AS events, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM history h WHERE spaceid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.spaceid = h.spaceid)
GROUP BY spaceid""")

BLOCKFACE_DIRECTORY_SQL = _with("""
SELECT blockface, count(*) AS meters,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located,
       avg(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS center_lat,
       avg(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS center_lng
FROM inventory WHERE blockface IS NOT NULL GROUP BY blockface""")

STREET_AVAILABILITY_SQL = _with("""
SELECT blockface, count(*) AS spaces,
       count(*) FILTER (WHERE occupancystate = 'VACANT') AS vacant,
       count(*) FILTER (WHERE occupancystate = 'OCCUPIED') AS occupied,
       count(*) FILTER (WHERE occupancystate = 'VACANT') / count(*) AS vacant_share,
       max(event_timestamp) AS last_event
FROM current_state WHERE blockface IS NOT NULL GROUP BY blockface""")

OCCUPANCY_ROLLUP_SQL = _with("""
SELECT CASE grouping(day, blockface) WHEN 0 THEN 'detail' WHEN 1 THEN 'day' ELSE 'total' END AS level,
       day, blockface, count(*) AS events,
       count(*) FILTER (WHERE occupancystate = 'VACANT') AS vacant,
       count(*) FILTER (WHERE occupancystate = 'OCCUPIED') AS occupied,
       count(DISTINCT spaceid) AS spaces
FROM (SELECT CAST(event_timestamp AS DATE) AS day, * FROM enriched WHERE event_timestamp IS NOT NULL)
GROUP BY ROLLUP (day, blockface)""")

BATCH_MANIFEST_SQL = _with("""
SELECT batch_file, min(landed_at) AS landed_at, count(*) AS rows, count(DISTINCT spaceid) AS spaces,
       count(*) FILTER (WHERE event_timestamp IS NULL) AS bad_times,
       min(event_timestamp) AS min_event, max(event_timestamp) AS max_event
FROM (SELECT p.*, f.batch_file FROM parsed p POSITIONAL JOIN feed_events f) GROUP BY batch_file""")

LATE_EVENT_REPORT_SQL = _with("""
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE lag > 7200) AS late, count(*) FILTER (WHERE lag > 86400) AS very_late,
       count(*) FILTER (WHERE lag < 0) AS early, max(lag) AS max_lag_seconds
FROM (SELECT event_timestamp,
             CAST(trunc(epoch_us(landed_at - event_timestamp) / 1000000.0) AS BIGINT) AS lag
      FROM parsed WHERE event_timestamp IS NOT NULL)
GROUP BY 1""")

GEOCODED_ADDRESSES_SQL = r"""
WITH cand AS (
  SELECT upper(regexp_replace(trim(address_key, ' ' || chr(9) || chr(10) || chr(13)), '\s+', ' ', 'g')) AS address_key,
         match_rank, lat, lng
  FROM address_candidates WHERE lat IS NOT NULL AND lng IS NOT NULL),
best AS (
  SELECT address_key, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY address_key ORDER BY match_rank, lat, lng) AS rn FROM cand)
  WHERE rn = 1),
addr AS (
  SELECT DISTINCT address,
         upper(regexp_replace(trim(address, ' ' || chr(9) || chr(10) || chr(13)) || ', LOS ANGELES, CA', '\s+', ' ', 'g')) AS address_key,
         trim(address, ' ' || chr(9) || chr(10) || chr(13)) <> '' AS nonblank
  FROM search_requests WHERE address IS NOT NULL)
SELECT a.address, a.address_key,
       CASE WHEN a.nonblank THEN b.lat END AS lat, CASE WHEN a.nonblank THEN b.lng END AS lng,
       coalesce(a.nonblank AND b.lat IS NOT NULL, false) AS resolved
FROM addr a LEFT JOIN best b ON a.address_key = b.address_key
"""

ADDRESS_SUGGESTIONS_SQL = f"""
WITH geocoded AS ({GEOCODED_ADDRESSES_SQL}),
known AS (
  SELECT upper(regexp_replace(trim(address_key, ' ' || chr(9) || chr(10) || chr(13)), '\\s+', ' ', 'g')) AS suggestion, match_rank, lat, lng
  FROM address_candidates WHERE lat IS NOT NULL AND lng IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY suggestion ORDER BY match_rank, lat, lng) = 1)
SELECT address_key, suggestion, levenshtein(address_key, suggestion)::INT AS edits, known.lat, known.lng
FROM (SELECT DISTINCT address_key FROM geocoded WHERE NOT resolved) JOIN known ON levenshtein(address_key, suggestion) <= 2
"""

NEAREST_VACANT_TO_LANDMARK_SQL = _with(r"""
, point AS (
  SELECT lat AS plat, lng AS plng FROM (
    SELECT *, row_number() OVER (ORDER BY match_rank, lat, lng) AS rn FROM address_candidates
    WHERE upper(regexp_replace(trim(address_key), '\s+', ' ', 'g')) = '1 CIVIC CENTER PLAZA, LOS ANGELES, CA'
      AND lat IS NOT NULL AND lng IS NOT NULL) WHERE rn = 1),
dist AS (
  SELECT e.*, 2 * 6371008.8 * asin(least(1, sqrt(
           pow(sin(radians(p.plat - e.latitude) / 2), 2)
           + cos(radians(e.latitude)) * cos(radians(p.plat)) * pow(sin(radians(p.plng - e.longitude) / 2), 2)))) AS d
  FROM enriched e, point p
  WHERE e.occupancystate = 'VACANT' AND e.latitude IS NOT NULL AND e.longitude IS NOT NULL)
SELECT spaceid, coalesce(nullif(blockface, ''), 'Unknown') AS address, latitude AS lat, longitude AS lng,
       round(d, 1) AS distance_meters, occupancystate AS status, CAST(NULL AS VARCHAR) AS error
FROM dist WHERE d <= 500 ORDER BY d, spaceid NULLS LAST, event_timestamp NULLS LAST LIMIT 5""")

# Every proximity request against every matching history row, ranked per request.
NEAREST_SPOTS_PER_REQUEST_SQL = _with(r"""
, cand_keys AS (
  SELECT upper(regexp_replace(trim(address_key, ' ' || chr(9) || chr(10) || chr(13)), '\s+', ' ', 'g')) AS address_key,
         match_rank, lat, lng
  FROM address_candidates WHERE lat IS NOT NULL AND lng IS NOT NULL),
best AS (
  SELECT address_key, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY address_key ORDER BY match_rank, lat, lng) AS rn FROM cand_keys)
  WHERE rn = 1),
reqs AS (
  SELECT request_id, coalesce(address, '') AS addr, coalesce(status, 'VACANT') AS want,
         coalesce(max_results, 5) AS k, coalesce(radius_meters, 500.0) AS radius
  FROM search_requests WHERE tool = 'find_parking_near_address'),
r AS (
  SELECT q.*, b.lat AS plat, b.lng AS plng,
         trim(q.addr, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND b.lat IS NOT NULL AS resolved
  FROM reqs q LEFT JOIN best b
    ON upper(regexp_replace(trim(q.addr, ' ' || chr(9) || chr(10) || chr(13)) || ', LOS ANGELES, CA', '\s+', ' ', 'g'))
       = b.address_key),
cand AS (
  SELECT r.request_id, r.k, e.*, 2 * 6371008.8 * asin(least(1, sqrt(
           pow(sin(radians(r.plat - e.latitude) / 2), 2)
           + cos(radians(e.latitude)) * cos(radians(r.plat)) * pow(sin(radians(r.plng - e.longitude) / 2), 2)))) AS d,
         r.radius
  FROM r JOIN enriched e ON e.occupancystate = r.want
  WHERE r.resolved AND e.latitude IS NOT NULL AND e.longitude IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY d, spaceid NULLS LAST, event_timestamp NULLS LAST) AS rank
  FROM cand WHERE d <= radius)
SELECT request_id, CAST(rank AS INTEGER) AS rank, spaceid, coalesce(nullif(blockface, ''), 'Unknown') AS address,
       latitude AS lat, longitude AS lng, round(d, 1) AS distance_meters, occupancystate AS status,
       CAST(NULL AS VARCHAR) AS error
FROM ranked WHERE rank <= k
UNION ALL
SELECT request_id, 1, NULL, NULL, NULL, NULL, NULL, NULL,
       'Could not find coordinates for address: ' || addr || '. Try adding ''St'' or ''Ave''.'
FROM r WHERE NOT resolved""")

# All three tools for every logged call, by brute force, one result table.
ANSWER_REQUESTS_SQL = _with(r"""
, cand_keys AS (
  SELECT upper(regexp_replace(trim(address_key, ' ' || chr(9) || chr(10) || chr(13)), '\s+', ' ', 'g')) AS address_key,
         match_rank, lat, lng
  FROM address_candidates WHERE lat IS NOT NULL AND lng IS NOT NULL),
best AS (
  SELECT address_key, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY address_key ORDER BY match_rank, lat, lng) AS rn FROM cand_keys)
  WHERE rn = 1),
calls AS (
  SELECT request_id, tool, coalesce(street_name, '') AS street, coalesce(address, '') AS addr,
         coalesce(status, 'VACANT') AS want,
         coalesce(max_results, CASE WHEN tool = 'get_unique_streets' THEN 20 ELSE 5 END) AS k,
         coalesce(radius_meters, 500.0) AS radius
  FROM search_requests),
street_hits AS (
  SELECT c.request_id, c.tool, c.k, e.*,
         row_number() OVER (PARTITION BY c.request_id ORDER BY e.spaceid NULLS LAST, e.event_timestamp NULLS LAST) AS rank
  FROM calls c JOIN enriched e ON e.occupancystate = c.want
  WHERE c.tool = 'query_parking'
    AND (c.street = '' OR upper(e.blockface) LIKE '%' || replace(upper(c.street), '\', '\\') || '%' ESCAPE '\')),
streets AS (
  SELECT blockface, row_number() OVER (ORDER BY blockface) AS rank
  FROM (SELECT DISTINCT blockface FROM enriched WHERE blockface IS NOT NULL)),
r AS (
  SELECT q.*, b.lat AS plat, b.lng AS plng,
         trim(q.addr, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND b.lat IS NOT NULL AS resolved
  FROM calls q LEFT JOIN best b
    ON upper(regexp_replace(trim(q.addr, ' ' || chr(9) || chr(10) || chr(13)) || ', LOS ANGELES, CA', '\s+', ' ', 'g'))
       = b.address_key
  WHERE q.tool = 'find_parking_near_address'),
near AS (
  SELECT r.request_id, r.tool, r.k, r.radius, e.*, 2 * 6371008.8 * asin(least(1, sqrt(
           pow(sin(radians(r.plat - e.latitude) / 2), 2)
           + cos(radians(e.latitude)) * cos(radians(r.plat)) * pow(sin(radians(r.plng - e.longitude) / 2), 2)))) AS d
  FROM r JOIN enriched e ON e.occupancystate = r.want
  WHERE r.resolved AND e.latitude IS NOT NULL AND e.longitude IS NOT NULL),
near_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY d, spaceid NULLS LAST, event_timestamp NULLS LAST) AS rank
  FROM near WHERE d <= radius)
SELECT request_id, tool, CAST(rank AS INTEGER) AS rank, spaceid,
       coalesce(nullif(blockface, ''), 'Unknown Location') AS address, latitude AS lat, longitude AS lng,
       CAST(NULL AS DOUBLE) AS distance_meters, occupancystate AS status, CAST(NULL AS VARCHAR) AS blockface,
       CAST(NULL AS VARCHAR) AS error
FROM street_hits WHERE rank <= k
UNION ALL
SELECT c.request_id, c.tool, CAST(s.rank AS INTEGER), NULL, NULL, NULL, NULL, NULL, NULL, s.blockface, NULL
FROM calls c JOIN streets s ON s.rank <= c.k WHERE c.tool = 'get_unique_streets'
UNION ALL
SELECT request_id, tool, CAST(rank AS INTEGER), spaceid, coalesce(nullif(blockface, ''), 'Unknown'),
       latitude, longitude, round(d, 1), occupancystate, NULL, NULL
FROM near_ranked WHERE rank <= k
UNION ALL
SELECT request_id, tool, 1, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       'Could not find coordinates for address: ' || addr || '. Try adding ''St'' or ''Ave''.'
FROM r WHERE NOT resolved
UNION ALL
SELECT request_id, tool, 1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'Unknown tool'
FROM calls WHERE tool IS NULL OR tool NOT IN ('query_parking', 'get_unique_streets', 'find_parking_near_address')""")

# Great-circle metres from point {a} to point {b}, in the same operation order as the Spark plans.
_HAVERSINE = """2 * 6371008.8 * asin(least(1, sqrt(
  pow(sin((radians({b}lat) - radians({a}lat)) / 2), 2)
  + cos(radians({a}lat)) * cos(radians({b}lat)) * pow(sin((radians({b}lng) - radians({a}lng)) / 2), 2))))"""

RESOLVED_POINTS_CTE = r"""
, cand_keys AS (
  SELECT upper(regexp_replace(trim(address_key, ' ' || chr(9) || chr(10) || chr(13)), '\s+', ' ', 'g')) AS address_key,
         match_rank, lat, lng
  FROM address_candidates WHERE lat IS NOT NULL AND lng IS NOT NULL),
best AS (
  SELECT address_key, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY address_key ORDER BY match_rank, lat, lng) AS rn FROM cand_keys)
  WHERE rn = 1),
points AS (
  SELECT a.address, b.lat, b.lng
  FROM (SELECT DISTINCT address FROM search_requests
        WHERE address IS NOT NULL AND trim(address, ' ' || chr(9) || chr(10) || chr(13)) <> '') a
  JOIN best b ON upper(regexp_replace(trim(a.address, ' ' || chr(9) || chr(10) || chr(13)) || ', LOS ANGELES, CA',
                                     '\s+', ' ', 'g')) = b.address_key)
"""

RADIUS_PAIRS_SQL = _with(RESOLVED_POINTS_CTE + """
, m AS (SELECT spaceid, latitude AS mlat, longitude AS mlng FROM inventory
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT p.address, m.spaceid, """ + _HAVERSINE.format(a="p.", b="m.m") + """ AS distance_meters
      FROM points p, m)
SELECT address, spaceid, distance_meters FROM d WHERE distance_meters <= 500""")

METER_NEIGHBORS_SQL = _with("""
, m AS (SELECT spaceid, latitude AS lat, longitude AS lng FROM inventory
        WHERE spaceid IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT a.spaceid AS spaceid_a, b.spaceid AS spaceid_b, """ + _HAVERSINE.format(a="a.", b="b.") + """ AS distance_meters
      FROM m a, m b WHERE a.spaceid <> b.spaceid)
SELECT * FROM d WHERE distance_meters <= 50""")

VACANCY_NEAR_ADDRESSES_SQL = _with(RESOLVED_POINTS_CTE + """
, s AS (SELECT spaceid, occupancystate, latitude AS slat, longitude AS slng FROM current_state
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT p.address, s.occupancystate, """ + _HAVERSINE.format(a="p.", b="s.s") + """ AS dist
      FROM points p, s)
SELECT p.address, count(d.dist) AS spaces_nearby,
       count(d.dist) FILTER (WHERE d.occupancystate = 'VACANT') AS vacant_nearby,
       min(d.dist) FILTER (WHERE d.occupancystate = 'VACANT') AS nearest_vacant_meters
FROM points p LEFT JOIN d ON p.address = d.address AND d.dist <= 500
GROUP BY p.address""")

MISPLACED_METERS_SQL = _with("""
, m AS (SELECT * FROM inventory WHERE latitude IS NOT NULL AND longitude IS NOT NULL
        AND blockface IS NOT NULL AND trim(blockface, ' ' || chr(9) || chr(10) || chr(13)) <> ''),
c AS (SELECT blockface, quantile_cont(latitude, 0.5) AS clat, quantile_cont(longitude, 0.5) AS clng
      FROM m GROUP BY blockface HAVING count(*) >= 3),
d AS (SELECT m.spaceid, m.blockface, m.latitude, m.longitude,
             """ + _HAVERSINE.format(a="m.", b="c.c").replace("m.lat", "m.latitude").replace("m.lng", "m.longitude") + """ AS distance_meters
      FROM m JOIN c ON m.blockface = c.blockface)
SELECT * FROM d WHERE distance_meters > 1000""")

SILENT_SENSORS_SQL = _with("""
, per AS (SELECT spaceid, max(event_timestamp) AS last_event,
                 count(*) FILTER (WHERE event_timestamp >= TIMESTAMP '2026-03-30 00:00:00') AS recent
          FROM history WHERE event_timestamp < TIMESTAMP '2026-03-31 00:00:00' GROUP BY spaceid)
SELECT i.spaceid, i.blockface, per.last_event FROM inventory i LEFT JOIN per ON i.spaceid = per.spaceid
WHERE i.spaceid IS NOT NULL AND coalesce(per.recent, 0) = 0""")

INVENTORY_QUALITY_SQL = r"""
WITH f AS (
  SELECT *, CASE WHEN regexp_full_match(latlng.latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(latlng.latitude AS DOUBLE) END AS la,
            CASE WHEN regexp_full_match(latlng.longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(latlng.longitude AS DOUBLE) END AS lo
  FROM meter_inventory)
SELECT count(*) AS rows,
       (SELECT count(DISTINCT spaceid) FROM meter_inventory) AS distinct_spaces,
       (SELECT count(*) FROM (SELECT spaceid FROM meter_inventory WHERE spaceid IS NOT NULL
                              GROUP BY spaceid HAVING count(*) > 1)) AS repeated_spaces,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM meter_inventory)) AS exact_repeats,
       count(*) FILTER (WHERE la IS NULL OR lo IS NULL) AS no_location,
       count(*) FILTER (WHERE la = 0 AND lo = 0) AS zero_location,
       count(*) FILTER (WHERE la < -90 OR la > 90 OR lo < -180 OR lo > 180) AS out_of_range,
       count(*) FILTER (WHERE blockface IS NULL OR trim(blockface, ' ' || chr(9) || chr(10) || chr(13)) = '')
         AS no_blockface
FROM f
"""

_ADDRESS_KEY = ("upper(regexp_replace(trim(address, ' ' || chr(9) || chr(10) || chr(13)) || ', LOS ANGELES, CA', "
                r"'\s+', ' ', 'g'))")

UNRESOLVED_ADDRESSES_SQL = r"""
WITH cand_keys AS (
  SELECT upper(regexp_replace(trim(address_key, ' ' || chr(9) || chr(10) || chr(13)), '\s+', ' ', 'g')) AS address_key
  FROM address_candidates WHERE lat IS NOT NULL AND lng IS NOT NULL),
reqs AS (
  SELECT *, """ + _ADDRESS_KEY + """ AS address_key,
         trim(address, ' ' || chr(9) || chr(10) || chr(13)) <> '' AS nonblank
  FROM search_requests WHERE tool = 'find_parking_near_address' AND address IS NOT NULL)
SELECT address_key, count(*) AS requests, count(DISTINCT session_id) AS sessions,
       min(requested_at) AS first_requested, max(requested_at) AS last_requested
FROM reqs r
WHERE NOT (nonblank AND EXISTS (SELECT 1 FROM cand_keys c WHERE c.address_key = r.address_key))
GROUP BY address_key
"""

REQUEST_USAGE_SQL = r"""
WITH cand_keys AS (
  SELECT DISTINCT upper(regexp_replace(trim(address_key, ' ' || chr(9) || chr(10) || chr(13)), '\s+', ' ', 'g'))
         AS address_key
  FROM address_candidates WHERE lat IS NOT NULL AND lng IS NOT NULL),
reqs AS (
  SELECT r.*, (trim(address, ' ' || chr(9) || chr(10) || chr(13)) <> ''
               AND """ + _ADDRESS_KEY + """ IN (SELECT address_key FROM cand_keys)) AS resolved
  FROM search_requests r)
SELECT CAST(requested_at AS DATE) AS day, tool, count(*) AS calls, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE status IS NULL) AS default_status,
       count(*) FILTER (WHERE tool = 'find_parking_near_address'
                        AND (address IS NULL OR NOT coalesce(resolved, false))) AS unresolved
FROM reqs GROUP BY 1, 2
"""

RAW_BATCH_RETENTION_SQL = """
SELECT batch_file, min(landed_at) AS landed_at, count(*) AS rows,
       min(landed_at) < TIMESTAMP '2026-04-06 00:00:00' - INTERVAL 30 DAYS AS expired
FROM feed_events GROUP BY batch_file
"""

FEED_DUPLICATE_REPORT_SQL = _with("""
, f AS (SELECT p.event_timestamp, e.* FROM parsed p POSITIONAL JOIN feed_events e),
d AS (SELECT CAST(landed_at AS DATE) AS landing_day, * FROM f),
keys AS (SELECT landing_day, spaceid, event_timestamp, count(DISTINCT occupancystate) AS states
         FROM d GROUP BY ALL)
SELECT landing_day, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT landing_day, spaceid, occupancystate, eventtime, batch_file,
                                                 landed_at FROM d) x WHERE x.landing_day = d.landing_day)
         AS exact_repeats,
       count(*) - (SELECT count(*) FROM keys k WHERE k.landing_day = d.landing_day) AS repeated_events,
       (SELECT count(*) FROM keys k WHERE k.landing_day = d.landing_day AND k.states > 1
          AND k.spaceid IS NOT NULL AND k.event_timestamp IS NOT NULL) AS conflicting_keys
FROM d GROUP BY landing_day""")

NEWEST_EVENTS_SQL = _with("""
SELECT spaceid, occupancystate, eventtime FROM (SELECT p.event_timestamp, e.* FROM parsed p POSITIONAL JOIN feed_events e)
WHERE event_timestamp IS NOT NULL
ORDER BY event_timestamp DESC, spaceid NULLS LAST, occupancystate NULLS LAST, eventtime NULLS LAST LIMIT 1000""")

PUBLISHED_VERSION_SQL = _with("SELECT *, 1 AS version FROM enriched")

NEAREST_CURRENT_VACANT_TO_LANDMARK_SQL = NEAREST_VACANT_TO_LANDMARK_SQL.replace(
    "FROM enriched e, point p", "FROM current_state e, point p")

BLOCKFACE_PARTS_SQL = _with(r"""
, n AS (
  SELECT blockface, upper(regexp_replace(trim(blockface, ' ' || chr(9) || chr(10) || chr(13)), '\s+', ' ', 'g')) AS t
  FROM (SELECT DISTINCT blockface FROM inventory WHERE blockface IS NOT NULL))
SELECT blockface,
       CASE WHEN regexp_matches(t, '^[0-9]+ ') THEN TRY_CAST(regexp_extract(t, '^([0-9]+) ', 1) AS INTEGER) END
         AS block_number,
       nullif(regexp_replace(CASE WHEN regexp_matches(t, '^[0-9]+ ') THEN regexp_extract(t, '^[0-9]+ (.*)$', 1)
                                  ELSE t END, '\s*\([^()]*\)$', ''), '') AS street
FROM n""")

FEED_GAPS_SQL = r"""
WITH landed AS (
  SELECT DISTINCT nullif(regexp_extract(batch_file, '(poller-[^/]+)/', 1), '') AS poller,
         date_trunc('hour', landed_at) AS hour_start FROM feed_events),
span AS (SELECT poller, min(hour_start) AS a, max(hour_start) AS b FROM landed GROUP BY poller),
expected AS (SELECT poller, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour_start FROM span)
SELECT e.poller, e.hour_start FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.poller IS NOT DISTINCT FROM e.poller AND l.hour_start = e.hour_start)
"""

# State spells by the textbook window form (fine for checking; skew-prone at scale).
SPELLS_CTE = r"""
, ev AS (
  SELECT spaceid, event_timestamp AS ts, occupancystate AS st FROM history
  WHERE spaceid IS NOT NULL AND event_timestamp IS NOT NULL AND occupancystate IS NOT NULL),
seq AS (
  SELECT *, lag(st) OVER w AS prev, lead(ts) OVER w AS nxt
  FROM ev WINDOW w AS (PARTITION BY spaceid ORDER BY ts)),
grp AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> st THEN 1 ELSE 0 END)
              OVER (PARTITION BY spaceid ORDER BY ts) AS g FROM seq),
spells AS (
  SELECT spaceid, min(st) AS occupancystate, min(ts) AS started,
         CASE WHEN bool_or(nxt IS NULL) THEN NULL ELSE max(nxt) END AS ended, count(*) AS events
  FROM grp GROUP BY spaceid, g)
"""

STATE_SPELLS_SQL = _with(SPELLS_CTE + """
SELECT spaceid, occupancystate, started, ended, events,
       CAST(trunc(epoch_us(ended - started) / 1000000.0) AS BIGINT) AS duration_seconds
FROM spells""")

SPACE_UTILIZATION_SQL = _with(SPELLS_CTE + """
, obs AS (
  SELECT spaceid, occupancystate,
         epoch_us(coalesce(ended, (SELECT max(event_timestamp) FROM history)) - started) / 1000000.0 AS secs
  FROM spells WHERE occupancystate IN ('VACANT', 'OCCUPIED')),
per AS (
  SELECT spaceid, sum(secs) AS observed_seconds,
         sum(CASE WHEN occupancystate = 'OCCUPIED' THEN secs ELSE 0 END) AS occupied_seconds
  FROM obs GROUP BY spaceid HAVING sum(secs) > 0)
SELECT p.spaceid, i.blockface, observed_seconds, occupied_seconds, occupied_seconds / observed_seconds AS utilization
FROM per p LEFT JOIN inventory i ON p.spaceid = i.spaceid""")

DWELL_TIME_STATS_SQL = _with(SPELLS_CTE + """
, stays AS (
  SELECT i.blockface, CAST(trunc(epoch_us(s.ended - s.started) / 1000000.0) AS BIGINT) AS d
  FROM spells s JOIN inventory i ON s.spaceid = i.spaceid
  WHERE s.occupancystate = 'OCCUPIED' AND s.ended IS NOT NULL AND i.blockface IS NOT NULL)
SELECT blockface, count(*) AS stays, avg(d) AS mean_seconds, quantile_cont(d, 0.5) AS median_seconds,
       max(d) AS max_seconds
FROM stays GROUP BY blockface""")

TURNOVER_BY_BLOCKFACE_DAY_SQL = _with("""
, ev AS (
  SELECT spaceid, event_timestamp AS ts, occupancystate AS st,
         lag(occupancystate) OVER (PARTITION BY spaceid ORDER BY event_timestamp) AS prev
  FROM history WHERE spaceid IS NOT NULL AND event_timestamp IS NOT NULL AND occupancystate IS NOT NULL),
meters AS (SELECT blockface, count(*) AS meters FROM inventory WHERE blockface IS NOT NULL GROUP BY blockface),
arrivals AS (
  SELECT i.blockface, CAST(e.ts AS DATE) AS day, count(*) AS arrivals
  FROM ev e JOIN inventory i ON e.spaceid = i.spaceid
  WHERE e.st = 'OCCUPIED' AND e.prev = 'VACANT' AND i.blockface IS NOT NULL GROUP BY 1, 2)
SELECT a.blockface, a.day, a.arrivals, m.meters, a.arrivals / m.meters AS turnover
FROM arrivals a JOIN meters m ON a.blockface = m.blockface""")

FLAPPING_SENSORS_SQL = _with(SPELLS_CTE + """
SELECT spaceid, CAST(started AS DATE) AS day,
       count(*) FILTER (WHERE epoch_us(ended - started) < 60000000) AS short_spells, count(*) AS spells
FROM spells WHERE ended IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE epoch_us(ended - started) < 60000000) >= 20""")

OCCUPANCY_BY_HOUR_CTE = SPELLS_CTE + r"""
, obs AS (
  SELECT s.spaceid, s.occupancystate, s.started, i.blockface,
         coalesce(s.ended, (SELECT max(event_timestamp) FROM history)) AS until
  FROM spells s JOIN inventory i ON s.spaceid = i.spaceid
  WHERE s.occupancystate IN ('VACANT', 'OCCUPIED') AND i.blockface IS NOT NULL),
parts AS (
  SELECT *, unnest(generate_series(date_trunc('hour', started), date_trunc('hour', until - INTERVAL 1 MICROSECOND),
                                   INTERVAL 1 HOUR)) AS hour_start
  FROM obs WHERE until > started),
secs AS (
  SELECT blockface, spaceid, occupancystate, hour_start,
         epoch_us(least(until, hour_start + INTERVAL 1 HOUR) - greatest(started, hour_start)) / 1000000.0 AS secs
  FROM parts),
by_hour AS (
  SELECT blockface, hour_start, sum(secs) AS observed_seconds,
         sum(CASE WHEN occupancystate = 'OCCUPIED' THEN secs ELSE 0 END) AS occupied_seconds,
         count(DISTINCT spaceid) AS spaces
  FROM secs WHERE secs > 0 GROUP BY blockface, hour_start)
"""

OCCUPANCY_BY_BLOCKFACE_HOUR_SQL = _with(OCCUPANCY_BY_HOUR_CTE + """
SELECT blockface, hour_start, observed_seconds, occupied_seconds,
       occupied_seconds / observed_seconds AS occupancy_rate, spaces
FROM by_hour""")

HOUR_OF_WEEK_PROFILE_SQL = _with(OCCUPANCY_BY_HOUR_CTE + """
SELECT blockface, CAST(isodow(hour_start) AS INTEGER) AS dow, CAST(hour(hour_start) AS INTEGER) AS hour,
       sum(occupied_seconds) / sum(observed_seconds) AS occupancy_rate, count(*) AS hours_observed
FROM by_hour GROUP BY 1, 2, 3""")

METER_RATE_COMPLIANCE_SQL = _with(SPELLS_CTE + r"""
, texts AS (SELECT spaceid, upper(regexp_replace(timelimit, '\s+', '', 'g')) AS t FROM meter_inventory),
limits AS (
  SELECT spaceid, max(CAST(regexp_extract(t, '^[0-9]+') AS BIGINT) * CASE WHEN t LIKE '%HR' THEN 3600 ELSE 60 END) AS l
  FROM texts WHERE regexp_full_match(t, '[0-9]*[1-9][0-9]*(HR|MIN)') GROUP BY spaceid),
stays AS (
  SELECT spaceid, CAST(trunc(epoch_us(ended - started) / 1000000.0) AS BIGINT) AS d
  FROM spells WHERE occupancystate = 'OCCUPIED' AND ended IS NOT NULL)
SELECT spaceid, l AS limit_seconds, count(*) AS stays, count(*) FILTER (WHERE d > l) AS overstays,
       sum(d) AS occupied_seconds, sum(greatest(d - l, 0)) AS over_limit_seconds, sum(greatest(d - l, 0)) / sum(d) AS over_limit_share
FROM stays JOIN limits USING (spaceid) GROUP BY spaceid, l HAVING sum(d) > 0""")

OCCUPANCY_TREND_SQL = _with(OCCUPANCY_BY_HOUR_CTE + """
, days AS (
  SELECT blockface, CAST(hour_start AS DATE) AS day, sum(observed_seconds) AS observed_seconds,
         sum(occupied_seconds) AS occupied_seconds, sum(occupied_seconds) / sum(observed_seconds) AS occupancy_rate
  FROM by_hour GROUP BY 1, 2)
SELECT d.*, p.occupancy_rate AS previous_rate, d.occupancy_rate - p.occupancy_rate AS rate_change
FROM days d LEFT JOIN days p ON p.blockface = d.blockface AND p.day = d.day - 7""")

UNMET_DEMAND_SQL = _with(RESOLVED_POINTS_CTE + """
, r AS (
  SELECT s.request_id, s.requested_at AS at, coalesce(s.radius_meters, 500) AS radius, p.lat, p.lng
  FROM search_requests s JOIN points p ON s.address = p.address
  WHERE s.tool = 'find_parking_near_address' AND coalesce(s.status, 'VACANT') = 'VACANT'),
m AS (SELECT spaceid, latitude AS mlat, longitude AS mlng FROM inventory
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT r.*, m.spaceid, """ + _HAVERSINE.format(a="r.", b="m.m") + """ AS dist FROM r, m),
near AS (SELECT * FROM d WHERE dist <= radius),
known AS (SELECT * FROM history WHERE spaceid IS NOT NULL AND event_timestamp IS NOT NULL),
seen AS (
  SELECT n.request_id, coalesce(bool_or(h.occupancystate = 'VACANT'), false) AS any_vacant
  FROM near n ASOF LEFT JOIN known h ON n.spaceid = h.spaceid AND n.at >= h.event_timestamp GROUP BY n.request_id)
SELECT CAST(floor(lat / 0.005) AS INTEGER) AS cell_lat, CAST(floor(lng / 0.005) AS INTEGER) AS cell_lng,
       count(*) AS searches, count(*) FILTER (WHERE any_vacant IS NOT TRUE) AS unmet,
       count(*) FILTER (WHERE any_vacant IS NULL) AS no_meters,
       count(*) FILTER (WHERE any_vacant IS NOT TRUE) / count(*) AS unmet_share
FROM r LEFT JOIN seen USING (request_id) GROUP BY 1, 2""")

METER_VERSIONS_SQL = r"""
WITH flat AS (
  SELECT * EXCLUDE latlng,
         CASE WHEN regexp_full_match(latlng.latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(latlng.latitude AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(latlng.longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(latlng.longitude AS DOUBLE) END AS longitude
  FROM inventory_snapshots),
pulls AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS after
  FROM (SELECT DISTINCT snapshot_date FROM flat)),
meters AS (
  SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY snapshot_date, spaceid ORDER BY
    latitude NULLS LAST, longitude NULLS LAST, blockface NULLS LAST, metertype NULLS LAST, ratetype NULLS LAST,
    raterange NULLS LAST, timelimit NULLS LAST) = 1),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY spaceid, blockface, latitude, longitude, metertype, ratetype, raterange, timelimit
                                   ORDER BY n) AS run
  FROM meters JOIN pulls USING (snapshot_date))
SELECT spaceid, min(snapshot_date) AS valid_from,
       CASE WHEN max(n) < (SELECT max(n) FROM pulls) THEN max(after) END AS valid_to,
       blockface, latitude, longitude, metertype, ratetype, raterange, timelimit
FROM runs GROUP BY spaceid, run, blockface, latitude, longitude, metertype, ratetype, raterange, timelimit"""

SOON_VACANT_SPACES_SQL = _with(SPELLS_CTE.replace(
    "occupancystate IS NOT NULL)", "occupancystate IS NOT NULL AND event_timestamp <= TIMESTAMP '2026-03-15 08:00:00')") + """
, stays AS (SELECT s.*, i.blockface, trunc(epoch_us(ended - started) / 1000000.0) AS secs
            FROM spells s LEFT JOIN inventory i USING (spaceid) WHERE occupancystate = 'OCCUPIED'),
cur AS (SELECT *, CAST(trunc(epoch_us(TIMESTAMP '2026-03-15 08:00:00' - started) / 1000000.0) AS BIGINT) AS now
        FROM stays WHERE ended IS NULL)
SELECT c.spaceid, c.blockface, c.started, c.now, count(f.spaceid), count(f.spaceid) FILTER (WHERE f.secs <= c.now + 900),
       count(f.spaceid) FILTER (WHERE f.secs <= c.now + 900) / nullif(count(f.spaceid), 0)
FROM cur c LEFT JOIN stays f ON f.blockface = c.blockface AND f.ended IS NOT NULL AND f.secs > c.now
GROUP BY 1, 2, 3, 4""")

RATE_CHANGE_EFFECT_SQL = _with(SPELLS_CTE + ", versions AS (" + METER_VERSIONS_SQL + """),
obs AS (SELECT spaceid, occupancystate AS st, started, coalesce(ended, (SELECT max(event_timestamp) FROM history)) AS until
        FROM spells WHERE occupancystate IN ('VACANT', 'OCCUPIED')),
steady AS (SELECT spaceid FROM versions GROUP BY 1
           HAVING count(*) = count(raterange) AND count(DISTINCT raterange) = 1),
changes AS (SELECT b.spaceid, b.valid_from AS day, a.raterange AS old_rate, b.raterange AS new_rate
            FROM versions a JOIN versions b ON a.spaceid = b.spaceid AND a.valid_to = b.valid_from AND a.raterange <> b.raterange),
spans AS (SELECT DISTINCT day, side, day + to_days(CAST(7 * side - 7 AS INTEGER)) AS lo, day + to_days(CAST(7 * side AS INTEGER)) AS hi
          FROM changes, (VALUES (0), (1)) v(side)),
cut AS (SELECT spaceid, day, side, st, epoch_us(least(until, hi) - greatest(started, lo)) AS t
        FROM obs JOIN spans ON started < hi AND until > lo),
own AS (SELECT spaceid, day, side, sum(CASE WHEN st = 'OCCUPIED' THEN t ELSE 0 END) / nullif(sum(t), 0) AS share FROM cut GROUP BY 1, 2, 3),
others AS (SELECT day, side, sum(CASE WHEN st = 'OCCUPIED' THEN t ELSE 0 END) / nullif(sum(t), 0) AS share
           FROM cut SEMI JOIN steady USING (spaceid) GROUP BY 1, 2)
SELECT c.spaceid, c.day, old_rate, new_rate, b.share, a.share, cb.share, ca.share, (a.share - b.share) - (ca.share - cb.share)
FROM changes c
LEFT JOIN own b ON b.spaceid = c.spaceid AND b.day = c.day AND b.side = 0
LEFT JOIN own a ON a.spaceid = c.spaceid AND a.day = c.day AND a.side = 1
LEFT JOIN others cb ON cb.day = c.day AND cb.side = 0
LEFT JOIN others ca ON ca.day = c.day AND ca.side = 1""")

STALE_STATE_SHARE_SQL = _with(SPELLS_CTE + """
, first_landed AS (SELECT spaceid, event_timestamp, min(landed_at) AS landed FROM parsed
                   WHERE spaceid IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2),
loaded AS (SELECT e.spaceid, e.ts, e.st, date_trunc('hour', landed - INTERVAL 5 MINUTE - INTERVAL 1 MICROSECOND) + INTERVAL 65 MINUTE AS load
           FROM ev e JOIN first_landed f ON f.spaceid = e.spaceid AND f.event_timestamp = e.ts),
loads AS (SELECT unnest(generate_series(min(load), max(load), INTERVAL 1 HOUR)) AS load FROM loaded),
shown AS (SELECT l.load, e.spaceid, arg_max(e.st, e.ts) AS st FROM loads l JOIN loaded e ON e.load <= l.load GROUP BY 1, 2),
wrong AS (SELECT s.load, s.st, epoch_us(least(coalesce(p.ended, s.load + INTERVAL 1 HOUR), s.load + INTERVAL 1 HOUR)
                                        - greatest(p.started, s.load)) / 1000000.0 AS secs
          FROM shown s JOIN spells p ON p.spaceid = s.spaceid AND p.started < s.load + INTERVAL 1 HOUR
                                    AND (p.ended IS NULL OR p.ended > s.load)
          WHERE (s.st = 'VACANT' AND p.occupancystate = 'OCCUPIED') OR (s.st = 'OCCUPIED' AND p.occupancystate = 'VACANT')),
vacant AS (SELECT load, 3600.0 * count(*) FILTER (WHERE st = 'VACANT') AS secs FROM shown GROUP BY 1),
sums AS (SELECT load, coalesce(sum(secs) FILTER (WHERE st = 'VACANT'), 0) AS taken, coalesce(sum(secs) FILTER (WHERE st = 'OCCUPIED'), 0) AS missed
         FROM wrong GROUP BY 1)
SELECT v.load, CAST(v.secs AS DOUBLE), CAST(coalesce(taken, 0) AS DOUBLE), CAST(coalesce(missed, 0) AS DOUBLE), coalesce(taken, 0) / nullif(v.secs, 0)
FROM vacant v LEFT JOIN sums USING (load)""")

# Query name -> reference SQL, for the queries whose result SQL states exactly.
REFERENCE_SQL = {
    "load_occupancy": OCCUPANCY_HISTORY_SQL,
    "build_enriched": ENRICHED_HISTORY_SQL,
    "refresh_tables": ENRICHED_HISTORY_SQL,
    "incremental_enrich": ENRICHED_HISTORY_SQL,
    "validate_enrichment": ENRICHMENT_COVERAGE_SQL,
    "search_spots": FIRST_VACANT_SPOTS_SQL,
    "list_streets": FIRST_STREETS_SQL,
    "current_space_state": CURRENT_SPACE_STATE_SQL,
    "state_as_of": STATE_AS_OF_SQL,
    "busiest_sensors": BUSIEST_SENSORS_SQL,
    "orphan_event_spaces": ORPHAN_EVENT_SPACES_SQL,
    "blockface_directory": BLOCKFACE_DIRECTORY_SQL,
    "street_availability": STREET_AVAILABILITY_SQL,
    "occupancy_rollup": OCCUPANCY_ROLLUP_SQL,
    "batch_manifest": BATCH_MANIFEST_SQL,
    "late_event_report": LATE_EVENT_REPORT_SQL,
    "geocode_addresses": GEOCODED_ADDRESSES_SQL,
    "address_suggestions": ADDRESS_SUGGESTIONS_SQL,
    "spots_near_address": NEAREST_VACANT_TO_LANDMARK_SQL,
    "feed_gaps": FEED_GAPS_SQL,
    "state_sessions": STATE_SPELLS_SQL,
    "space_utilization": SPACE_UTILIZATION_SQL,
    "dwell_time_stats": DWELL_TIME_STATS_SQL,
    "turnover_by_blockface_day": TURNOVER_BY_BLOCKFACE_DAY_SQL,
    "flapping_sensors": FLAPPING_SENSORS_SQL,
    "occupancy_by_blockface_hour": OCCUPANCY_BY_BLOCKFACE_HOUR_SQL,
    "hour_of_week_profile": HOUR_OF_WEEK_PROFILE_SQL,
    "misplaced_meters": MISPLACED_METERS_SQL,
    "silent_sensors": SILENT_SENSORS_SQL,
    "inventory_quality": INVENTORY_QUALITY_SQL,
    "unresolved_addresses": UNRESOLVED_ADDRESSES_SQL,
    "feed_duplicate_report": FEED_DUPLICATE_REPORT_SQL,
    "latest_events": NEWEST_EVENTS_SQL,
    "read_published_version": PUBLISHED_VERSION_SQL,
    "spots_near_address_current": NEAREST_CURRENT_VACANT_TO_LANDMARK_SQL,
    "parse_blockface": BLOCKFACE_PARTS_SQL,
    "compact_history": OCCUPANCY_HISTORY_SQL,
    "inventory_history": METER_VERSIONS_SQL,
    "meter_rate_compliance": METER_RATE_COMPLIANCE_SQL,
    "occupancy_trend_by_blockface": OCCUPANCY_TREND_SQL,
    "soon_vacant_spaces": SOON_VACANT_SPACES_SQL,
    "rate_change_effect": RATE_CHANGE_EFFECT_SQL,
    "stale_state_share": STALE_STATE_SHARE_SQL,
}
