"""DuckDB SQL that states what the batch jobs return, used to test them.

Each constant is one self-contained query over the tables registered as
views under their own names.  The SQL follows the definitions directly
(per-row parsing, window functions, plain joins) and shares no code with the
Spark jobs, so agreement between the two is evidence for both.
"""

from __future__ import annotations

# Long street suffixes and their abbreviations, as in geoforge.functions.keys.
_SUFFIXES = [
    ("STREET", "ST"), ("ROAD", "RD"), ("AVENUE", "AVE"), ("DRIVE", "DR"), ("LANE", "LN"),
    ("CIRCLE", "CIR"), ("COURT", "CT"), ("PLACE", "PL"), ("TERRACE", "TER"), ("BOULEVARD", "BLVD"),
]


def _norm(x: str) -> str:
    return f"trim(regexp_replace(upper(coalesce({x}, '')), '[\\s\\v]+', ' ', 'g'))"


def _key_address(x: str) -> str:
    a = _norm(x)
    last = f"regexp_extract({a}, '[^ ]*$')"
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _SUFFIXES)
    return f"(left({a}, length({a}) - length({last})) || CASE {last} {cases} ELSE {last} END)"


def _key_zip(x: str) -> str:
    z = f"split_part({_norm(x)}, '-', 1)"
    return f"(CASE WHEN regexp_full_match({z}, '[0-9]{{1,4}}') THEN lpad({z}, 5, '0') ELSE {z} END)"


def _key_country(x: str) -> str:
    c = _norm(x)
    return f"(CASE WHEN {c} IN ('US', 'UNITED STATES') THEN 'USA' ELSE {c} END)"


def _keys(prefix: str = "") -> str:
    p = prefix
    return (
        f"{_key_address(p + 'address')} AS k_address, {_norm(p + 'city')} AS k_city, "
        f"{_norm(p + 'state')} AS k_state, {_key_zip(p + 'zip')} AS k_zip, {_key_country(p + 'country')} AS k_country"
    )


_FIELDS = ["username", "address", "address2", "city", "state", "zip", "country"]
_UNQUOTE = "(?s)^\"((?:[^\"]|\"\")*)\"(.*)$"
_SPLIT = "list_transform(regexp_extract_all(',' || {l}, ',(\"(?:[^\"]|\"\")*\"[^,]*|[^,]*)', 1), lambda x: " \
    f"CASE WHEN regexp_matches(x, '{_UNQUOTE}') THEN replace(regexp_extract(x, '{_UNQUOTE}', 1), '\"\"', '\"') " \
    f"|| regexp_extract(x, '{_UNQUOTE}', 2) ELSE x END)"

# Non-blank lines with their field count and seven fields.
PARSED_CTE = f"""
_raw AS (
  SELECT *, regexp_replace(line, '\\r$', '') AS _l FROM address_lines
),
_split AS (
  SELECT *, {_SPLIT.format(l='_l')} AS _f FROM _raw WHERE NOT regexp_full_match(_l, '[\\s\\v]*')
),
parsed AS (
  SELECT line_id, source, line_no, exported_at, received_at, line, CAST(len(_f) AS INTEGER) AS n_fields,
         {", ".join(f"coalesce(_f[{i + 1}], '') AS {c}" for i, c in enumerate(_FIELDS))}
  FROM _split
),
keyed AS (
  SELECT *, {_keys()} FROM parsed
)"""

# Usable gazetteer rows with keys, and the two lookup sides.
GAZETTEER_CTE = f"""
_gaz AS (
  SELECT *, {_keys()} FROM gazetteer
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
    AND NOT (lat = 0 AND lng = 0)
),
zp AS (
  SELECT k_address, k_zip, k_country, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY k_address, k_zip, k_country ORDER BY lat, lng) AS _r
    FROM _gaz WHERE k_address <> '' AND k_zip <> '' AND k_country <> '') WHERE _r = 1
),
cp AS (
  SELECT k_address, k_city, k_state, k_country, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY k_address, k_city, k_state, k_country ORDER BY lat, lng) AS _r
    FROM _gaz WHERE k_address <> '' AND k_city <> '' AND k_state <> '' AND k_country <> '') WHERE _r = 1
)"""

MATCHED_CTE = """
matched AS (
  SELECT k.*,
    CASE WHEN k.n_fields < 7 THEN NULL WHEN z.lat IS NOT NULL THEN 'zip' WHEN c.lat IS NOT NULL THEN 'city' END AS matched_by,
    CASE WHEN k.n_fields < 7 THEN NULL WHEN z.lat IS NOT NULL THEN z.lat ELSE c.lat END AS lat,
    CASE WHEN k.n_fields < 7 THEN NULL WHEN z.lat IS NOT NULL THEN z.lng ELSE c.lng END AS lng
  FROM keyed k
  LEFT JOIN zp z ON k.k_address <> '' AND z.k_address = k.k_address AND z.k_zip = k.k_zip AND z.k_country = k.k_country
  LEFT JOIN cp c ON k.k_address <> '' AND c.k_address = k.k_address AND c.k_city = k.k_city
                AND c.k_state = k.k_state AND c.k_country = k.k_country
),
geocoded AS (
  SELECT *, CASE WHEN n_fields < 7 THEN 'malformed' WHEN matched_by IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status
  FROM matched
)"""

_PREFIX = f"WITH {PARSED_CTE},{GAZETTEER_CTE},{MATCHED_CTE}\n"

GEOCODED_LINES = _PREFIX + f"""
SELECT line_id, source, line_no, {", ".join(_FIELDS)}, lat, lng, status FROM geocoded"""

_PARSED_ONLY = f"WITH {PARSED_CTE}\n"

SCANNED_LINES = _PARSED_ONLY + f"""
SELECT line_id, source, line_no, n_fields, {", ".join(_FIELDS)} FROM parsed"""

NON_BLANK_LINES = _PARSED_ONLY + """
SELECT line_id, source, line_no, exported_at, received_at, line FROM parsed"""

PROJECTED_FIELDS = _PARSED_ONLY + f"""
SELECT line_id, {", ".join(_FIELDS)}, n_fields >= 7 AS well_formed FROM parsed"""

LOCATION_STRINGS = _PARSED_ONLY + """
SELECT line_id, address || ', ' || city || ' ' || state || ' ' || zip || ' ' || country AS location
FROM parsed WHERE n_fields >= 7"""

ADDRESS_KEYS = _PARSED_ONLY + f"""
SELECT line_id, k_address, k_city, k_state, k_zip, k_country FROM keyed WHERE n_fields >= 7"""

LOOKUP_MATCHES = _PREFIX + """
SELECT line_id, matched_by, lat, lng FROM geocoded WHERE n_fields >= 7"""

NINE_FIELD_RECORDS = _PREFIX + f"""
SELECT line_id, {", ".join(_FIELDS)}, lat, lng FROM geocoded WHERE status = 'ok'"""

REJECTED_LINES = _PREFIX + """
SELECT line_id, source, line_no, line, status,
       CASE WHEN status = 'malformed' THEN 'fewer than 7 fields' ELSE 'no gazetteer match' END AS error
FROM geocoded WHERE status <> 'ok'"""

LINES_BEFORE_FIRST_FAILURE = _PREFIX + """
, firsts AS (
  SELECT source, min(line_no * 0) AS _z, arg_min(line_no, (line_no, line_id)) AS f_no,
         arg_min(line_id, (line_no, line_id)) AS f_id
  FROM geocoded WHERE status <> 'ok' GROUP BY source
)
SELECT g.line_id, g.source, g.line_no, g.username, g.lat, g.lng
FROM geocoded g LEFT JOIN firsts f USING (source)
WHERE f.f_no IS NULL OR g.line_no < f.f_no OR (g.line_no = f.f_no AND g.line_id < f.f_id)"""

SOURCE_MATCH_RATES = _PREFIX + """
SELECT source, count(*) AS lines, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'not_found') AS not_found,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       (count(*) FILTER (WHERE status = 'ok'))::DOUBLE / count(*) AS ok_rate
FROM geocoded GROUP BY source"""

STATE_COVERAGE = _PREFIX + """
SELECT k_state, count(*) AS lines, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE matched_by = 'zip') AS by_zip, count(*) FILTER (WHERE matched_by = 'city') AS by_city,
       (count(*) FILTER (WHERE status = 'ok'))::DOUBLE / count(*) AS ok_rate
FROM geocoded WHERE n_fields >= 7 GROUP BY k_state"""

TOP_UNRESOLVED = _PREFIX + """
, c AS (SELECT k_address, k_zip, k_city, k_state, count(*) AS lines FROM geocoded WHERE status = 'not_found'
        GROUP BY ALL)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY lines DESC, k_address::BLOB, k_zip::BLOB, k_city::BLOB, k_state::BLOB) AS INTEGER) AS rank,
         k_address, k_zip, k_city, k_state, lines FROM c) WHERE rank <= 100"""

DENSITY_CELLS = _PREFIX + """
SELECT floor(lat * 100) / 100 AS cell_lat, floor(lng * 100) / 100 AS cell_lng, count(*) AS lines,
       count(DISTINCT username) AS users
FROM geocoded WHERE status = 'ok' GROUP BY ALL"""

DAILY_UPLOADS = _PREFIX + """
, nb AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
           count(*) FILTER (WHERE status = 'malformed') AS malformed, count(*) FILTER (WHERE status = 'ok') AS ok
         FROM geocoded GROUP BY 1),
allrows AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT source) AS files, count(*) AS lines,
                   count(*) FILTER (WHERE regexp_full_match(regexp_replace(line, '\\r$', ''), '[\\s\\v]*')) AS blank
            FROM address_lines GROUP BY 1)
SELECT a.day, a.files, a.lines, a.blank, coalesce(nb.malformed, 0) AS malformed, coalesce(nb.ok, 0) AS ok
FROM allrows a LEFT JOIN nb USING (day)"""

LOCATION_COUNTS = LOCATION_STRINGS.replace(
    "SELECT line_id, address || ', ' || city || ' ' || state || ' ' || zip || ' ' || country AS location",
    "SELECT address || ', ' || city || ' ' || state || ' ' || zip || ' ' || country AS location, "
    "count(*) AS lines, min(line_id) AS first_line_id",
) + " GROUP BY 1"

_ANSWERS_CTE = """
calls AS (SELECT DISTINCT ON (call_id) * FROM provider_log ORDER BY call_id),
ok_best AS (SELECT location, arg_max({'place': place, 'lat': lat, 'lng': lng}, (requested_at, call_id)) AS a
            FROM calls WHERE status = 'OK' GROUP BY location),
ok_ans AS (SELECT location, a.place AS place, a.lat AS lat, a.lng AS lng FROM ok_best),
last_ans AS (SELECT location, arg_max(status, (requested_at, call_id)) AS last_status FROM calls GROUP BY location)"""

CACHED_ANSWERS = _PARSED_ONLY + "," + _ANSWERS_CTE + """,
loc AS (SELECT line_id, address || ', ' || city || ' ' || state || ' ' || zip || ' ' || country AS location
        FROM parsed WHERE n_fields >= 7)
SELECT l.line_id, l.location,
  CASE WHEN o.location IS NOT NULL THEN 'cached' WHEN a.location IS NOT NULL THEN 'failed_before' ELSE 'uncached' END AS status,
  CASE WHEN o.location IS NOT NULL THEN 'OK' ELSE a.last_status END AS provider_status,
  o.place, o.lat, o.lng
FROM loc l LEFT JOIN ok_ans o USING (location) LEFT JOIN last_ans a USING (location)"""

UNCACHED_LOCATIONS = _PARSED_ONLY + "," + _ANSWERS_CTE + """,
loc AS (SELECT address || ', ' || city || ' ' || state || ' ' || zip || ' ' || country AS location, count(*) AS lines
        FROM parsed WHERE n_fields >= 7 GROUP BY 1)
SELECT l.location, l.lines, a.location IS NOT NULL AS tried, a.last_status
FROM loc l LEFT JOIN last_ans a USING (location)
WHERE l.location NOT IN (SELECT location FROM ok_ans)"""

PROVIDER_DAILY_STATUS = """
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM provider_log ORDER BY call_id),
per AS (SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, status, count(*) AS calls,
               avg(latency_ms)::DOUBLE AS mean_latency_ms FROM calls GROUP BY 1, 2)
SELECT day, status, calls, calls / sum(calls) OVER (PARTITION BY day) AS share, mean_latency_ms FROM per"""

BUSY_SECONDS = """
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM provider_log ORDER BY call_id)
SELECT date_trunc('second', requested_at) AS second, count(*) AS calls FROM calls GROUP BY 1 HAVING count(*) > 20"""

LATE_LINES = """
SELECT CAST(exported_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(exported_at) > 86400000000::BIGINT) AS late,
       max((epoch_us(received_at) - epoch_us(exported_at)) / 3600000000.0) AS max_delay_hours
FROM address_lines GROUP BY 1"""

REPEATED_UPLOADS = """
WITH g AS (SELECT source, line_no, line, count(*) AS n FROM address_lines GROUP BY ALL)
SELECT s.source, max(g.n) AS copies, count(*) FILTER (WHERE g.n > 1) AS repeated_lines,
       min(a.received_at) AS first_received, max(a.received_at) AS last_received
FROM g JOIN (SELECT source, min(received_at) AS received_at FROM address_lines GROUP BY 1
             UNION ALL SELECT source, max(received_at) FROM address_lines GROUP BY 1) a USING (source)
JOIN (SELECT DISTINCT source FROM address_lines) s USING (source)
GROUP BY s.source HAVING count(*) FILTER (WHERE g.n > 1) > 0"""

_CHANGES_CTE = """
ch AS (
  SELECT * REPLACE (lower(trim(op)) AS op) FROM (SELECT DISTINCT ON (change_id) * FROM address_changes ORDER BY change_id)
  WHERE lower(trim(op)) IN ('upsert', 'delete') AND member_id IN (SELECT member_id FROM members)
)"""

CURRENT_ADDRESSES = "WITH " + _CHANGES_CTE + """,
w AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) AS _r FROM ch)
SELECT member_id, address, address2, city, state, zip, country, change_id, changed_at FROM w
WHERE _r = 1 AND op = 'upsert'"""

ADDRESS_HISTORY = "WITH " + _CHANGES_CTE + """,
h AS (SELECT *, lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at, change_id) AS valid_to FROM ch)
SELECT member_id, change_id, address, address2, city, state, zip, country, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current FROM h WHERE op = 'upsert'"""

USERNAME_COLLISIONS = """
SELECT username, count(*) AS accounts, list_sort(list(member_id)) AS member_ids FROM members
GROUP BY username HAVING count(*) >= 2"""

EMAIL_CHECKS = """
WITH r AS (SELECT member_id, CASE
    WHEN email IS NULL OR regexp_replace(email, '^[\\s\\v]+|[\\s\\v]+$', '', 'g') = '' THEN 'missing'
    WHEN NOT contains(email, '@') THEN 'no_at'
    WHEN email <> regexp_replace(email, '^[\\s\\v]+|[\\s\\v]+$', '', 'g') THEN 'padded'
    WHEN lower(regexp_extract(email, '^(.*)@', 1)) <> lower(username) THEN 'not_username' END AS reason
  FROM members)
SELECT member_id, reason IS NULL AS valid, reason FROM r"""

SHARED_EMAILS = """
WITH m AS (SELECT member_id, created_at, lower(regexp_replace(email, '^[\\s\\v]+|[\\s\\v]+$', '', 'g')) AS email FROM members)
SELECT email, count(DISTINCT member_id) AS accounts, list_sort(list(DISTINCT member_id)) AS member_ids,
       min(created_at) AS first_created
FROM m WHERE email IS NOT NULL AND contains(email, '@') GROUP BY email HAVING count(DISTINCT member_id) >= 2"""

LATEST_USER_LINES = _PARSED_ONLY + """
, w AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY exported_at DESC, received_at DESC, line_id DESC) AS _r
        FROM parsed WHERE n_fields >= 7)
SELECT username, line_id, address, address2, city, state, zip, country FROM w WHERE _r = 1"""

LINE_MEMBER_CANDIDATES = _PARSED_ONLY + """
, m AS (SELECT username, count(*) AS c, min(member_id) AS one FROM members GROUP BY username)
SELECT p.line_id, coalesce(m.c, 0) AS candidates, CASE WHEN m.c = 1 THEN m.one END AS member_id
FROM parsed p LEFT JOIN m USING (username) WHERE p.n_fields >= 7"""

DEDUPED_GAZETTEER = "WITH " + GAZETTEER_CTE + """
SELECT k_address, k_city, k_state, k_zip, k_country, arg_min(lat, (lat, lng)) AS lat, arg_min(lng, (lat, lng)) AS lng,
       count(DISTINCT gaz_id) AS n_rows, count(DISTINCT (lat, lng)) AS n_points
FROM _gaz GROUP BY ALL"""

GAZETTEER_CHECKS = f"""
WITH g AS (SELECT DISTINCT ON (gaz_id) * FROM gazetteer ORDER BY gaz_id),
k AS (SELECT gaz_id, lat, lng, {_keys()} FROM g),
r AS (SELECT gaz_id, CASE
   WHEN lat IS NULL OR lng IS NULL THEN 'no_coordinates'
   WHEN lat = 0 AND lng = 0 THEN 'zero'
   WHEN lat NOT BETWEEN -90 AND 90 OR lng NOT BETWEEN -180 AND 180 THEN 'out_of_range'
   WHEN k_address = '' THEN 'no_address'
   WHEN k_zip = '' AND (k_city = '' OR k_state = '') THEN 'no_place' END AS reason FROM k)
SELECT gaz_id, reason IS NULL AS valid, reason FROM r"""

MISSING_ZIP_FILLS = f"WITH {PARSED_CTE},{GAZETTEER_CTE}" + """
, tz AS (SELECT k_city, k_state, k_zip, count(DISTINCT gaz_id) AS n FROM _gaz
         WHERE k_zip <> '' AND k_city <> '' AND k_state <> '' GROUP BY ALL),
best AS (SELECT k_city, k_state, k_zip AS zip_filled FROM (
          SELECT *, row_number() OVER (PARTITION BY k_city, k_state ORDER BY n DESC, k_zip) AS _r FROM tz) WHERE _r = 1)
SELECT k.line_id, k.k_city, k.k_state, b.zip_filled
FROM keyed k LEFT JOIN best b USING (k_city, k_state) WHERE k.n_fields >= 7 AND k.k_zip = ''"""

LINE_CHECKS = f"""
WITH _raw AS (SELECT *, regexp_replace(line, '\\r$', '') AS _l FROM address_lines),
_s AS (SELECT *, {_SPLIT.format(l='_l')} AS _f, regexp_full_match(_l, '[\\s\\v]*') AS _blank FROM _raw),
p AS (SELECT *, len(_f) AS n, {", ".join(f"coalesce(_f[{i + 1}], '') AS {c}" for i, c in enumerate(_FIELDS))} FROM _s),
k AS (SELECT *, {_keys()} FROM p),
r AS (SELECT line_id, source, line_no, CASE WHEN _blank THEN 'blank' WHEN n < 7 THEN 'short'
        WHEN k_address = '' THEN 'no_address' WHEN NOT regexp_full_match(k_zip, '[0-9]{{5}}') THEN 'bad_zip'
        WHEN k_state = '' THEN 'no_state' END AS reason FROM k)
SELECT line_id, source, line_no, reason IS NULL AS valid, reason FROM r"""

_STRIP = "regexp_replace({x}, '^[\\s\\v]+|[\\s\\v]+$', '', 'g')"

NAME_POOL_LINES = f"SELECT pos, {_STRIP.format(x='name')} AS name FROM name_pool"

ADDRESS_POOL_FIELDS = f"""
WITH s AS (SELECT pos, {_SPLIT.format(l=_STRIP.format(x='line'))} AS _f FROM address_pool)
SELECT pos, {", ".join(f"coalesce(_f[{i + 1}], '') AS {c}" for i, c in enumerate(_FIELDS[1:]))} FROM s"""

STRIPPED_POOL_LINES = f"""
SELECT 'name' AS pool, pos, {_STRIP.format(x='name')} AS text FROM name_pool
UNION ALL SELECT 'address', pos, {_STRIP.format(x='line')} FROM address_pool"""


def _draw(tag: str, size: str) -> str:
    h = f"CAST(('0x' || substr(md5('42:{tag}:' || CAST(r.row_id AS VARCHAR)), 1, 15)) AS BIGINT)"
    return f"({h} % ({size} - 1) + 1)"


# Draws for N = number of members, seed 42, as the batch jobs use.
_DRAWS_CTE = f"""
sizes AS (SELECT (SELECT count(*) FROM name_pool) AS ns, (SELECT count(*) FROM address_pool) AS as_),
r AS (SELECT range AS row_id FROM range((SELECT count(*) FROM members))),
d AS (SELECT r.row_id, {_draw('first', 'ns')} AS first_pos, {_draw('last', 'ns')} AS last_pos,
             {_draw('address', 'as_')} AS addr_pos FROM r, sizes),
np AS ({NAME_POOL_LINES}),
ap AS ({ADDRESS_POOL_FIELDS.strip()}),
gen AS (SELECT d.*, f.name AS first_name, l.name AS last_name, left(f.name, 1) || l.name AS username,
               ap.* EXCLUDE (pos)
        FROM d JOIN np f ON f.pos = d.first_pos JOIN np l ON l.pos = d.last_pos JOIN ap ON ap.pos = d.addr_pos)"""

NAME_PAIR_DRAWS = f"WITH {_DRAWS_CTE}\nSELECT row_id, first_pos, last_pos, first_name, last_name FROM gen"

ADDRESS_DRAWS = f"WITH {_DRAWS_CTE}\nSELECT row_id, addr_pos, {', '.join(_FIELDS[1:])} FROM gen"

GENERATED_MEMBERS = f"""WITH {_DRAWS_CTE}
SELECT row_id, username, first_name, last_name, 'changeme' AS password, true AS active, username || '@test.com' AS email,
       {', '.join(_FIELDS[1:])} FROM gen"""

GENERATED_AND_GEOCODED = f"WITH {_DRAWS_CTE},{GAZETTEER_CTE}" + f"""
, k AS (SELECT *, {_keys()} FROM gen)
SELECT k.row_id, k.username, {', '.join('k.' + c for c in _FIELDS[1:])},
  CASE WHEN z.lat IS NOT NULL OR c.lat IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status,
  coalesce(z.lat, c.lat) AS lat, CASE WHEN z.lat IS NOT NULL THEN z.lng ELSE c.lng END AS lng
FROM k
LEFT JOIN zp z ON k.k_address <> '' AND z.k_address = k.k_address AND z.k_zip = k.k_zip AND z.k_country = k.k_country
LEFT JOIN cp c ON k.k_address <> '' AND c.k_address = k.k_address AND c.k_city = k.k_city
              AND c.k_state = k.k_state AND c.k_country = k.k_country"""

MEMBER_CURRENT_GEOCODES = f"WITH {_CHANGES_CTE},{GAZETTEER_CTE}" + f"""
, w AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) AS _r FROM ch),
cur AS (SELECT * FROM w WHERE _r = 1 AND op = 'upsert'),
k AS (SELECT member_id, {_keys()} FROM cur)
SELECT k.member_id, CASE WHEN z.lat IS NOT NULL OR c.lat IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status,
  coalesce(z.lat, c.lat) AS lat, CASE WHEN z.lat IS NOT NULL THEN z.lng ELSE c.lng END AS lng
FROM k
LEFT JOIN zp z ON k.k_address <> '' AND z.k_address = k.k_address AND z.k_zip = k.k_zip AND z.k_country = k.k_country
LEFT JOIN cp c ON k.k_address <> '' AND c.k_address = k.k_address AND c.k_city = k.k_city
              AND c.k_state = k.k_state AND c.k_country = k.k_country"""

# Query name -> reference SQL, for the jobs whose result SQL can state exactly.
BY_QUERY = {
    "geocode_table": GEOCODED_LINES,
    "scan_address_csv": SCANNED_LINES,
    "filter_blank_rows": NON_BLANK_LINES,
    "project_address_fields": PROJECTED_FIELDS,
    "location_string": LOCATION_STRINGS,
    "normalize_address_keys": ADDRESS_KEYS,
    "geocode_lookup": LOOKUP_MATCHES,
    "append_coordinates": NINE_FIELD_RECORDS,
    "geocode_rejects": REJECTED_LINES,
    "stop_at_first_failure": LINES_BEFORE_FIRST_FAILURE,
    "match_rate_by_source": SOURCE_MATCH_RATES,
    "coverage_by_state": STATE_COVERAGE,
    "top_unresolved_addresses": TOP_UNRESOLVED,
    "density_grid": DENSITY_CELLS,
    "daily_upload_summary": DAILY_UPLOADS,
    "distinct_locations": LOCATION_COUNTS,
    "geocode_from_provider_log": CACHED_ANSWERS,
    "provider_cache_gap": UNCACHED_LOCATIONS,
    "provider_status_daily": PROVIDER_DAILY_STATUS,
    "provider_rate_audit": BUSY_SECONDS,
    "late_lines_report": LATE_LINES,
    "duplicate_uploads": REPEATED_UPLOADS,
    "apply_address_changes": CURRENT_ADDRESSES,
    "address_history_scd2": ADDRESS_HISTORY,
    "username_collisions": USERNAME_COLLISIONS,
    "member_email_check": EMAIL_CHECKS,
    "duplicate_member_accounts": SHARED_EMAILS,
    "latest_line_per_user": LATEST_USER_LINES,
    "match_lines_to_members": LINE_MEMBER_CANDIDATES,
    "dedupe_gazetteer": DEDUPED_GAZETTEER,
    "validate_gazetteer": GAZETTEER_CHECKS,
    "fill_missing_zip": MISSING_ZIP_FILLS,
    "validate_address_lines": LINE_CHECKS,
    "scan_name_pool": NAME_POOL_LINES,
    "scan_address_pool": ADDRESS_POOL_FIELDS,
    "strip_pool_lines": STRIPPED_POOL_LINES,
    "sample_name_pairs": NAME_PAIR_DRAWS,
    "sample_addresses": ADDRESS_DRAWS,
    "generate_members": GENERATED_MEMBERS,
    "generate_and_geocode": GENERATED_AND_GEOCODED,
    "geocode_member_addresses": MEMBER_CURRENT_GEOCODES,
}


def _haversine(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    h = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lng2}) - radians({lng1})) / 2), 2)")
    return f"(2 * 6371008.8 * asin(least(1.0, sqrt({h}))))"


GAZETTEER_CONFLICTS = "WITH " + GAZETTEER_CTE + f"""
, pts AS (SELECT DISTINCT k_address, k_city, k_state, k_zip, k_country, lat, lng FROM _gaz),
pairs AS (SELECT a.k_address, a.k_city, a.k_state, a.k_zip, a.k_country,
                 {_haversine('a.lat', 'a.lng', 'b.lat', 'b.lng')} AS d
          FROM pts a JOIN pts b USING (k_address, k_city, k_state, k_zip, k_country)
          WHERE (a.lat, a.lng) < (b.lat, b.lng)),
n AS (SELECT k_address, k_city, k_state, k_zip, k_country, count(*) AS n_points FROM pts GROUP BY ALL)
SELECT k_address, k_city, k_state, k_zip, k_country, n.n_points, max(d) AS max_distance_m
FROM pairs JOIN n USING (k_address, k_city, k_state, k_zip, k_country)
GROUP BY ALL HAVING max(d) > 50"""

FUZZY_STREET_MATCHES = _PREFIX + """
, cand AS (
  SELECT g.line_id, z.k_address AS suggested_address, levenshtein(g.k_address, z.k_address) AS distance, z.lat, z.lng
  FROM geocoded g JOIN _gaz z ON z.k_zip = g.k_zip AND z.k_country = g.k_country
    AND split_part(z.k_address, ' ', 1) = split_part(g.k_address, ' ', 1)
  WHERE g.status = 'not_found' AND g.k_zip <> '' AND levenshtein(g.k_address, z.k_address) <= 2)
SELECT line_id, suggested_address, CAST(distance AS INTEGER) AS distance, lat, lng FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY distance, lat, lng, suggested_address) AS _r FROM cand)
WHERE _r = 1"""

PROVIDER_GAZETTEER_DISTANCES = _PREFIX[:-1] + "," + _ANSWERS_CTE + f"""
SELECT g.line_id, {_haversine('g.lat', 'g.lng', 'o.lat', 'o.lng')} AS distance_m,
       {_haversine('g.lat', 'g.lng', 'o.lat', 'o.lng')} > 100 AS disagree
FROM geocoded g JOIN ok_ans o ON o.location = g.address || ', ' || g.city || ' ' || g.state || ' ' || g.zip || ' ' || g.country
WHERE g.matched_by IS NOT NULL"""

MEMBER_MOVES = f"WITH {_CHANGES_CTE},{GAZETTEER_CTE}" + f"""
, h AS (SELECT *, lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at, change_id) AS valid_to FROM ch),
u AS (SELECT * FROM h WHERE op = 'upsert'),
k AS (SELECT member_id, change_id, changed_at, {_keys()} FROM u),
m AS (SELECT k.member_id, k.change_id, k.changed_at,
        CASE WHEN z.lat IS NOT NULL THEN z.lat ELSE c.lat END AS lat, CASE WHEN z.lat IS NOT NULL THEN z.lng ELSE c.lng END AS lng
      FROM k
      LEFT JOIN zp z ON k.k_address <> '' AND z.k_address = k.k_address AND z.k_zip = k.k_zip AND z.k_country = k.k_country
      LEFT JOIN cp c ON k.k_address <> '' AND c.k_address = k.k_address AND c.k_city = k.k_city
                    AND c.k_state = k.k_state AND c.k_country = k.k_country),
s AS (SELECT *, lag(change_id) OVER w AS p_id, lag(lat) OVER w AS p_lat, lag(lng) OVER w AS p_lng FROM m
      WINDOW w AS (PARTITION BY member_id ORDER BY changed_at, change_id))
SELECT member_id, p_id AS from_change_id, change_id AS to_change_id, {_haversine('p_lat', 'p_lng', 'lat', 'lng')} AS distance_m
FROM s WHERE lat IS NOT NULL AND p_lat IS NOT NULL"""


def _csv_field(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '[,\"\\r\\n]') THEN '\"' || replace({x}, '\"', '\"\"') || '\"' ELSE {x} END)"


DERIVED_USERNAMES = f"WITH {_DRAWS_CTE}\nSELECT row_id, first_name, last_name, username FROM gen"

DERIVED_EMAILS = f"WITH {_DRAWS_CTE}\nSELECT row_id, username, username || '@test.com' AS email FROM gen"

MEMBER_RECORDS = f"""WITH {_DRAWS_CTE}
SELECT row_id, username, first_name, last_name, 'changeme' AS password, true AS active, username || '@test.com' AS email
FROM gen"""

USER_ADDRESS_RECORDS = f"WITH {_DRAWS_CTE}\nSELECT row_id, username, {', '.join(_FIELDS[1:])} FROM gen"

MEMBER_CSV_LINES = f"""WITH {_DRAWS_CTE}
SELECT row_id + 1 AS out_line,
  {" || ',' || ".join(_csv_field(c) for c in ['username', 'first_name', 'last_name', "'changeme'", "'True'", "(username || '@test.com')"])} AS text
FROM gen"""

USER_ADDRESS_CSV_LINES = f"""WITH {_DRAWS_CTE}
SELECT row_id + 1 AS out_line, {" || ',' || ".join(_csv_field(c) for c in _FIELDS)} || ',,,' AS text FROM gen"""

DRAW_COUNTS = f"""WITH {_DRAWS_CTE},
obs AS (SELECT 'first' AS pool, first_pos AS pos FROM d UNION ALL SELECT 'last', last_pos FROM d
        UNION ALL SELECT 'address', addr_pos FROM d),
cnt AS (SELECT pool, pos, count(*) AS observed FROM obs GROUP BY ALL),
allpos AS (SELECT 'first' AS pool, pos FROM name_pool WHERE pos >= 1 UNION ALL SELECT 'last', pos FROM name_pool WHERE pos >= 1
           UNION ALL SELECT 'address', pos FROM address_pool WHERE pos >= 1),
n AS (SELECT count(*) AS n FROM members)
SELECT a.pool, a.pos, coalesce(c.observed, 0) AS observed,
  (SELECT n FROM n)::DOUBLE / (CASE WHEN a.pool = 'address' THEN (SELECT as_ FROM sizes) ELSE (SELECT ns FROM sizes) END - 1) AS expected
FROM allpos a LEFT JOIN cnt c USING (pool, pos)"""

HEAVY_HITTERS = _PARSED_ONLY + """
, k AS (SELECT k_address, k_zip FROM keyed WHERE n_fields >= 7),
c AS (SELECT k_address, k_zip, count(*) AS n FROM k GROUP BY ALL)
SELECT k_address, k_zip, n / (SELECT count(*) FROM k) AS share FROM c WHERE n >= 0.01 * (SELECT count(*) FROM k)"""

BY_QUERY.update({
    "gazetteer_conflicts": GAZETTEER_CONFLICTS,
    "fuzzy_street_match": FUZZY_STREET_MATCHES,
    "provider_vs_gazetteer_distance": PROVIDER_GAZETTEER_DISTANCES,
    "member_move_distances": MEMBER_MOVES,
    "derive_username": DERIVED_USERNAMES,
    "derive_email": DERIVED_EMAILS,
    "member_records": MEMBER_RECORDS,
    "user_address_records": USER_ADDRESS_RECORDS,
    "sink_members_csv": MEMBER_CSV_LINES,
    "sink_user_address_csv": USER_ADDRESS_CSV_LINES,
    "draw_uniformity_check": DRAW_COUNTS,
    "heavy_hitter_addresses": HEAVY_HITTERS,
})

FIRST_ARRIVALS_GEOCODED = _PREFIX + f"""
SELECT line_id, source, line_no, {", ".join(_FIELDS)}, lat, lng, status FROM geocoded
WHERE line_id IN (SELECT min(line_id) FROM parsed GROUP BY source, line_no)"""

HOURLY_VOLUME = """
SELECT time_bucket(INTERVAL 1 HOUR, exported_at) AS window_start, count(*) AS lines FROM address_lines
WHERE epoch_us(received_at) - epoch_us(exported_at) <= 86400000000::BIGINT GROUP BY 1"""

PROVIDER_ALERT_WINDOWS = """
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM provider_log ORDER BY call_id),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, requested_at) AS window_start, count(*) AS calls,
             count(*) FILTER (WHERE status NOT IN ('OK', 'ZERO_RESULTS')) AS failed FROM calls GROUP BY 1)
SELECT window_start, calls, failed, failed / calls AS rate FROM w WHERE calls >= 20 AND failed / calls > 0.2"""

GEOCODED_BY_EXPORT_DATE = _PREFIX + f"""
SELECT line_id, source, line_no, {", ".join(_FIELDS)}, lat, lng, status,
       CAST(exported_at AT TIME ZONE 'UTC' AS DATE) AS export_date FROM geocoded"""

SAMPLED_LINES = _PARSED_ONLY + """
SELECT line_id, source, line_no, exported_at, received_at, line FROM parsed
WHERE CAST(('0x' || substr(md5('42:sample:' || CAST(line_id AS VARCHAR)), 1, 15)) AS BIGINT)::DOUBLE / 1152921504606846976.0 < 0.01"""

BY_QUERY.update({
    "export_geocoded_by_date": GEOCODED_BY_EXPORT_DATE,
    "sample_lines_per_source": SAMPLED_LINES,
})

HOUSEHOLDS = "WITH RECURSIVE " + _CHANGES_CTE + f""",
w AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) AS _r FROM ch),
cur AS (SELECT * FROM w WHERE _r = 1 AND op = 'upsert'),
k AS (SELECT member_id, {_keys()} FROM cur),
mail AS (SELECT m.member_id, lower(regexp_replace(m.email, '^[\\s\\v]+|[\\s\\v]+$', '', 'g')) AS e
         FROM members m WHERE m.member_id IN (SELECT member_id FROM cur)),
links AS (SELECT member_id, 'a|' || k_address || '|' || k_zip AS v FROM k WHERE k_address <> '' AND k_zip <> ''
          UNION SELECT member_id, 'e|' || e FROM mail WHERE contains(e, '@')),
edges AS (SELECT a.member_id AS src, b.member_id AS dst FROM links a JOIN links b USING (v)),
reach(node, label) AS (SELECT src, dst FROM edges UNION SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.label),
comp AS (SELECT node AS member_id, min(label) AS household_id FROM reach GROUP BY node),
sizes AS (SELECT household_id, count(*) AS size FROM comp GROUP BY household_id)
SELECT c.member_id, c.household_id, s.size FROM comp c JOIN sizes s USING (household_id) WHERE s.size >= 2"""

BY_QUERY["household_groups"] = HOUSEHOLDS

FALLBACK_GEOCODES = _PREFIX[:-1] + "," + _ANSWERS_CTE + """
SELECT g.line_id,
  CASE WHEN g.matched_by IS NOT NULL THEN g.matched_by WHEN o.lat IS NOT NULL AND o.lng IS NOT NULL THEN 'provider_cache' END AS resolved_by,
  CASE WHEN g.matched_by IS NOT NULL THEN g.lat WHEN o.lat IS NOT NULL AND o.lng IS NOT NULL THEN o.lat END AS lat,
  CASE WHEN g.matched_by IS NOT NULL THEN g.lng WHEN o.lat IS NOT NULL AND o.lng IS NOT NULL THEN o.lng END AS lng
FROM geocoded g LEFT JOIN ok_ans o ON g.matched_by IS NULL
  AND o.location = g.address || ', ' || g.city || ' ' || g.state || ' ' || g.zip || ' ' || g.country
WHERE g.n_fields >= 7"""

BY_QUERY["geocode_with_fallback"] = FALLBACK_GEOCODES

GEOCODED_CSV_TEXT = _PREFIX + f"""
SELECT source, row_number() OVER (PARTITION BY source ORDER BY line_no, line_id) AS out_line,
  {" || ',' || ".join(_csv_field(c) for c in _FIELDS)} || ',' || CAST(lat AS VARCHAR) || ',' || CAST(lng AS VARCHAR) AS text
FROM geocoded WHERE status = 'ok'"""

BY_QUERY["sink_geocoded_csv"] = GEOCODED_CSV_TEXT

# New accounts take the largest existing member_id plus 1 plus their row_id.
LOADED_MEMBERS = f"""WITH {_DRAWS_CTE},
firsts AS (SELECT username, arg_min(row_id, row_id) AS row_id FROM gen GROUP BY username),
new AS (SELECT g.* FROM gen g JOIN firsts f USING (username, row_id)
        WHERE g.username NOT IN (SELECT username FROM members))
SELECT member_id, username, first_name, last_name, password, active, email, false AS is_new FROM members
UNION ALL
SELECT (SELECT coalesce(max(member_id), 0) FROM members) + row_id + 1, username, first_name, last_name, 'changeme',
       true, username || '@test.com', true FROM new"""

BY_QUERY["load_generated_members"] = LOADED_MEMBERS

_LOCATION = "address || ', ' || city || ' ' || state || ' ' || zip || ' ' || country"

PROVIDER_GEOCODES = _PARSED_ONLY + f"""
, asked AS (SELECT line_id, source, line_no, username, {_LOCATION} AS location FROM parsed WHERE n_fields >= 7),
replied AS (
  SELECT *, status = 'OK' AND lat IS NOT NULL AND lng IS NOT NULL AS ok FROM provider_replies
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY reply_id) = 1)
SELECT location, line_id, source, line_no, username,
       CASE WHEN r.ok THEN 'ok' WHEN r.status = 'ZERO_RESULTS' THEN 'not_found' ELSE 'error' END AS status, CAST(NULL AS VARCHAR) AS place,
       CASE WHEN r.ok THEN lat END AS lat, CASE WHEN r.ok THEN lng END AS lng,
       CASE WHEN r.status IS NULL THEN 'LookupError: no reply recorded' WHEN r.status = 'OK' AND NOT r.ok THEN 'ValueError: answer without coordinates'
            WHEN r.status NOT IN ('OK', 'ZERO_RESULTS') THEN 'TransientError: ' || r.status END AS error, 1 AS calls
FROM asked LEFT JOIN replied r USING (location)"""

# Every point against every place.
NEAREST_ENTRIES = f"""
WITH places AS (
  SELECT lat, lng, min(gaz_id) AS gaz_id, arg_min(address, gaz_id) AS address FROM gazetteer
  WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0) GROUP BY lat, lng),
calls AS (
  SELECT DISTINCT call_id, lat, lng FROM provider_log
  WHERE status = 'OK' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)),
points AS (SELECT DISTINCT lat, lng FROM calls),
nearest AS (
  SELECT p.lat, p.lng, min({{'d': {_haversine('p.lat', 'p.lng', 'g.lat', 'g.lng')}, 'gaz_id': gaz_id, 'address': address}}) AS best
  FROM points p CROSS JOIN places g GROUP BY p.lat, p.lng)
SELECT call_id, best.gaz_id, best.address, best.d AS distance_m FROM calls JOIN nearest USING (lat, lng)"""

# Both results of every line, with the entries known at the release and with all.
RELEASE_CHANGES = f"""
WITH old AS ({GEOCODED_LINES.replace("FROM gazetteer", "FROM (FROM gazetteer WHERE updated_at <= '2026-06-01 00:00:00+00'::TIMESTAMPTZ)")}),
new AS ({GEOCODED_LINES})
SELECT line_id, old.status AS old_status, old.lat AS old_lat, old.lng AS old_lng, new.status AS new_status, new.lat AS new_lat, new.lng AS new_lng
FROM old JOIN new USING (line_id)
WHERE (old.status, old.lat, old.lng) IS DISTINCT FROM (new.status, new.lat, new.lng)"""

_HOLDERS = "holders AS (SELECT username, count(*) AS n, min(member_id) AS member_id FROM members GROUP BY username)"

MEMBER_COORDINATES = _PREFIX[:-1] + f""",
{_HOLDERS},
last AS (SELECT username, line_id, lat, lng FROM geocoded WHERE status = 'ok'
         QUALIFY row_number() OVER (PARTITION BY username ORDER BY exported_at DESC, received_at DESC, line_id DESC) = 1)
SELECT last.username, line_id, lat, lng, CASE WHEN n = 1 THEN member_id END AS member_id,
       CASE WHEN n IS NULL THEN 'no_member' WHEN n > 1 THEN 'ambiguous' END AS reason
FROM last LEFT JOIN holders ON holders.username = last.username"""

REFRESHED_COORDINATES = _PREFIX[:-1] + "," + _ANSWERS_CTE + f""",
{_HOLDERS},
replied AS (SELECT * FROM provider_replies QUALIFY row_number() OVER (PARTITION BY location ORDER BY reply_id) = 1),
asked AS (SELECT *, {_LOCATION} AS location FROM geocoded WHERE n_fields >= 7),
found AS (
  SELECT a.username, a.line_id, a.exported_at, a.received_at,
    CASE WHEN a.status = 'ok' THEN 'gazetteer' WHEN o.lat IS NOT NULL AND o.lng IS NOT NULL THEN 'log'
         WHEN r.status = 'OK' AND r.lat IS NOT NULL AND r.lng IS NOT NULL THEN 'call' END AS origin,
    CASE origin WHEN 'gazetteer' THEN a.lat WHEN 'log' THEN o.lat WHEN 'call' THEN r.lat END AS lat,
    CASE origin WHEN 'gazetteer' THEN a.lng WHEN 'log' THEN o.lng WHEN 'call' THEN r.lng END AS lng
  FROM asked a LEFT JOIN ok_ans o ON o.location = a.location LEFT JOIN replied r ON r.location = a.location)
SELECT holders.member_id, f.username, line_id, lat, lng, origin FROM found f JOIN holders ON holders.username = f.username AND n = 1
WHERE origin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.username ORDER BY exported_at DESC, received_at DESC, line_id DESC) = 1"""

# Provider answers by the keys of their address, but for those with a gazetteer match.
MISSING_ENTRIES = f"""
WITH {GAZETTEER_CTE},
split AS (
  SELECT *, string_split(place, ', ') AS p FROM (SELECT DISTINCT ON (call_id) * FROM provider_log ORDER BY call_id)
  WHERE status = 'OK' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)),
named AS (
  SELECT call_id, requested_at, lat, lng, p[1] AS address, p[2] AS city, regexp_extract(p[3], '^(.*?)([^ ]*)$', 1) AS state,
    regexp_extract(p[3], '[^ ]*$') AS zip, p[4] AS country FROM split WHERE len(p) = 4),
keyed AS (SELECT *, {_keys()} FROM named),
entries AS (
  SELECT k_address, k_city, k_state, k_zip, k_country, arg_max({{'lat': lat, 'lng': lng}}, (requested_at, call_id)) AS best, count(*) AS answers
  FROM keyed WHERE k_address <> '' GROUP BY ALL)
SELECT k_address, k_city, k_state, k_zip, k_country, best.lat AS lat, best.lng AS lng, answers FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM zp WHERE zp.k_address = e.k_address AND zp.k_zip = e.k_zip AND zp.k_country = e.k_country)
  AND NOT EXISTS (SELECT 1 FROM cp WHERE cp.k_address = e.k_address AND cp.k_city = e.k_city AND cp.k_state = e.k_state AND cp.k_country = e.k_country)"""

BY_QUERY |= {
    "load_member_coordinates": MEMBER_COORDINATES,
    "refresh_member_coordinates": REFRESHED_COORDINATES,
    "extend_gazetteer": MISSING_ENTRIES,
    "regeocode_after_release": RELEASE_CHANGES,
    "geocode_provider": PROVIDER_GEOCODES,
    "reverse_geocode": NEAREST_ENTRIES,
}
