"""Reference SQL (DuckDB dialect) stating what each job returns, over the feed
tables registered as views under their table names. The tests run it with
DuckDB and compare its rows with the Spark job's rows.

The flight state is stated with window functions, record by record, rather
than with the aggregate folding the Spark jobs use, so the two are
independent statements of the same upsert rule.
"""

# Schedule fields carried into the state besides the key.
_FIELDS = [
    "airline_icao", "airline_iata", "flight_iata", "dep_icao", "dep_iata", "arr_icao",
    "arr_iata", "dep_time_utc", "arr_time_utc", "duration", "dep_delayed", "arr_delayed",
]

_LAST_WRITE = ",\n    ".join(
    f"last_value(CASE WHEN list_contains(ks, '{f}') THEN {{'v': {f}}} END IGNORE NULLS) OVER w AS {f}_w"
    for f in _FIELDS
)
_UNWRAP = ",\n  ".join(f"{f}_w.v AS {f}" for f in _FIELDS)

# Distinct schedule records with the key set of their raw JSON object.
SCHEDULE_RECORDS = """
records AS (
  SELECT DISTINCT ON (poll_id, pos) *, json_keys(raw) AS ks, CAST(dep_time_utc AS DATE) AS flight_date
  FROM schedule_obs
)"""

# Departure weather per (poll_id, station), read from the report body.
STATION_WEATHER = """
weather AS (
  SELECT DISTINCT ON (poll_id, station) poll_id, station,
    CASE WHEN json_valid(body) AND json_type(body, '$.flight_rules') = 'VARCHAR'
         THEN json_extract_string(body, '$.flight_rules') END AS flight_rules,
    CASE WHEN json_valid(body) AND json_type(body, '$.wind_speed.value') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(body, '$.wind_speed.value') AS BIGINT) END AS wind_speed
  FROM metar_reports
)"""

# Flight state: last write per field, weather of the key's first record.
def _flight_state(*key: str) -> str:
    keys = ", ".join(key)
    return f"""{SCHEDULE_RECORDS},
{STATION_WEATHER},
stamped AS (
  SELECT {keys}, poll_id, pos,
    {_LAST_WRITE},
    first_value(poll_id) OVER w AS first_poll,
    first_value(dep_icao) OVER w AS first_dep,
    row_number() OVER (PARTITION BY {keys} ORDER BY poll_id DESC, pos DESC) AS rn_last
  FROM records
  WINDOW w AS (PARTITION BY {keys} ORDER BY poll_id, pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
flight_state AS (
  SELECT {", ".join(f"s.{k}" for k in key)},
  {_UNWRAP},
  CASE WHEN s.status = 'active' THEN wx.flight_rules END AS flight_rules,
  CASE WHEN s.status = 'active' THEN wx.wind_speed END AS wind_speed
  FROM stamped s
  LEFT JOIN weather wx ON s.status = 'active' AND wx.poll_id = s.first_poll AND wx.station = s.first_dep
  WHERE s.rn_last = 1
),
landed AS (SELECT * FROM flight_state WHERE status = 'landed'),
active AS (SELECT * FROM flight_state WHERE status = 'active')"""


FLIGHT_STATE = _flight_state("flight_icao", "flight_number", "status")
FLIGHT_HISTORY = _flight_state("flight_icao", "flight_number", "status", "flight_date")


# Python-style rounding to two places of a double x (see functions.numeric.round2).
def _round2(x: str) -> str:
    p = f"(({x}) * 100.0)"
    f = f"floor({p})"
    big = f"(({x}) * 134217729.0)"
    hi = f"({big} - ({big} - ({x})))"
    err = f"(({hi} * 100.0 - {p}) + (({x}) - {hi}) * 100.0)"
    up = (f"({p} - {f} > 0.5 OR ({p} - {f} = 0.5 AND ({err} > 0 OR ({err} = 0 AND "
          f"CAST({f} AS BIGINT) % 2 <> 0))))")
    return f"(CASE WHEN ({x}) IS NULL THEN NULL ELSE ({f} + CASE WHEN {up} THEN 1 ELSE 0 END) / 100.0 END)"


LANDED_VIEW = f"""WITH {FLIGHT_STATE}
SELECT flight_icao, airline_icao, dep_icao, arr_icao, duration, dep_delayed FROM landed"""

ACTIVE_VIEW = f"""WITH {FLIGHT_STATE}
SELECT flight_icao, flight_number, dep_icao, dep_delayed, flight_rules, wind_speed FROM active"""

KNOWN_DELAYS = f"""WITH {FLIGHT_STATE}
SELECT dep_delayed FROM landed WHERE dep_delayed IS NOT NULL"""

AIRPORT_DELAY_TOTALS = f"""WITH {FLIGHT_STATE}
SELECT dep_icao, CAST(sum(coalesce(dep_delayed, 0)) AS BIGINT) AS total_delay, count(*) AS flights
FROM landed GROUP BY dep_icao"""

TOTAL_DELAY = f"""WITH {FLIGHT_STATE}
SELECT CAST(coalesce(sum(dep_delayed), 0) AS BIGINT) AS total FROM landed"""

FLIGHT_COUNT = f"""WITH {FLIGHT_STATE}
SELECT count(*) AS flights FROM landed"""

DELAY_OR_ZERO = """SELECT DISTINCT poll_id, pos, coalesce(dep_delayed, 0) AS delay FROM schedule_obs"""

DELAY_RATIO = f"""WITH {FLIGHT_STATE}
SELECT dep_icao, CAST(sum(coalesce(dep_delayed, 0)) AS DOUBLE) / count(*) AS ratio
FROM landed GROUP BY dep_icao"""

ROUND_TWO_PLACES = f"""WITH {FLIGHT_STATE},
ratios AS (SELECT dep_icao, CAST(sum(coalesce(dep_delayed, 0)) AS DOUBLE) / count(*) AS ratio
           FROM landed GROUP BY dep_icao)
SELECT dep_icao, {_round2('ratio')} AS rounded FROM ratios"""

AIRPORTS_DELAY_REPORT = f"""WITH {FLIGHT_STATE},
ratios AS (SELECT dep_icao, CAST(sum(coalesce(dep_delayed, 0)) AS DOUBLE) / count(*) AS ratio
           FROM landed GROUP BY dep_icao)
SELECT dep_icao, {_round2('ratio')} AS mean_delay FROM ratios
ORDER BY mean_delay DESC, dep_icao ASC NULLS LAST"""

MEAN_DELAY = f"""WITH {FLIGHT_STATE},
summary AS (SELECT coalesce(sum(dep_delayed), 0) AS total, count(*) AS n FROM landed),
mean AS (SELECT CASE WHEN n > 0 THEN {_round2('CAST(total AS DOUBLE) / n')} END AS mean_delay FROM summary)"""

MEAN_DELAY_REPORT = f"""{MEAN_DELAY}
SELECT mean_delay,
  '{{"Retard moyen d''airfrance":' || CASE WHEN mean_delay IS NULL THEN 'null'
     ELSE CAST(mean_delay AS VARCHAR) END || '}}' AS json
FROM mean"""

TRAINING_VIEW = f"""WITH {FLIGHT_STATE}
SELECT dep_delayed, dep_icao, arr_icao, duration, flight_rules, wind_speed FROM active"""

SCAN_FLIGHT_STATE = LANDED_VIEW


# -- weather and record views -------------------------------------------------

EXTRACT_WEATHER = f"""WITH {STATION_WEATHER}
SELECT poll_id, station, flight_rules, wind_speed FROM weather"""

DEPARTURE_STATIONS = """SELECT DISTINCT poll_id, dep_icao FROM schedule_obs WHERE dep_icao IS NOT NULL"""

STATION_REQUESTS = """SELECT DISTINCT poll_id, dep_icao, 'https://avwx.rest/api/metar/' || dep_icao AS url
FROM schedule_obs WHERE dep_icao IS NOT NULL"""

ATTACH_WEATHER = f"""WITH {SCHEDULE_RECORDS}, {STATION_WEATHER}
SELECT r.poll_id, r.pos, r.flight_icao, r.flight_number, r.status, r.dep_icao,
  CASE WHEN r.status = 'active' THEN w.flight_rules END AS flight_rules,
  CASE WHEN r.status = 'active' THEN w.wind_speed END AS wind_speed
FROM records r LEFT JOIN weather w ON r.status = 'active' AND w.poll_id = r.poll_id AND w.station = r.dep_icao"""

INSERT_ONLY_WEATHER = f"""WITH {SCHEDULE_RECORDS}, {STATION_WEATHER},
firsts AS (
  SELECT flight_icao, flight_number, poll_id, pos, dep_icao,
    row_number() OVER (PARTITION BY flight_icao, flight_number ORDER BY poll_id, pos) AS rn
  FROM records WHERE status = 'active')
SELECT f.flight_icao, f.flight_number, f.poll_id AS first_poll_id, f.pos AS first_pos,
  w.flight_rules, w.wind_speed
FROM firsts f LEFT JOIN weather w ON w.poll_id = f.poll_id AND w.station = f.dep_icao
WHERE f.rn = 1"""

SPLIT_ACTIVE = """SELECT DISTINCT poll_id, pos, status, coalesce(status = 'active', false) AS is_active
FROM schedule_obs"""

FILTER_CARRIER = """SELECT DISTINCT poll_id, pos, airline_icao, airline_iata, flight_icao
FROM schedule_obs WHERE airline_icao = 'AFR'"""

KNOWN_DEPARTURES = """SELECT DISTINCT poll_id, pos, dep_icao FROM schedule_obs WHERE dep_icao IS NOT NULL"""

_TYPED = ", ".join(f"'{f}'" for f in [
    "airline_icao", "airline_iata", "flight_icao", "flight_iata", "flight_number", "status",
    "dep_icao", "dep_iata", "arr_icao", "arr_iata", "dep_time_utc", "arr_time_utc",
    "duration", "dep_delayed", "arr_delayed"])

PARSE_SCHEDULE_RECORDS = f"""WITH {SCHEDULE_RECORDS}
SELECT poll_id, pos,
  CASE WHEN json_type(raw, '$.dep_delayed') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(raw, '$.dep_delayed') AS BIGINT) END AS dep_delayed,
  list_contains(ks, 'dep_delayed') AS has_dep_delayed,
  CASE WHEN json_type(raw, '$.arr_delayed') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(raw, '$.arr_delayed') AS BIGINT) END AS arr_delayed,
  list_contains(ks, 'arr_delayed') AS has_arr_delayed,
  CAST(len(list_filter(ks, lambda k: NOT list_contains([{_TYPED}], k))) AS BIGINT) AS extra_keys
FROM records"""

DEDUPE_LANDING = """SELECT poll_id, pos, any_value(fetched_at) AS fetched_at, any_value(landed_at) AS landed_at,
  count(*) AS copies, any_value(landed_at) > any_value(fetched_at) + INTERVAL 1 HOUR AS late
FROM schedule_obs GROUP BY poll_id, pos"""

MATCH_STATE = f"""WITH {SCHEDULE_RECORDS}
SELECT poll_id, pos, lag(poll_id) OVER w IS NOT NULL AS existed,
  lag(poll_id) OVER w AS prior_poll_id, lag(pos) OVER w AS prior_pos
FROM records
WINDOW w AS (PARTITION BY flight_icao, flight_number, status ORDER BY poll_id, pos)"""

_PRIOR = ",\n    ".join(
    f"last_value(CASE WHEN list_contains(ks, '{f}') THEN {{'v': {f}}} END IGNORE NULLS) OVER wp AS p_{f}"
    for f in _FIELDS
)
_CHANGED = "\n    OR ".join(
    f"(list_contains(ks, '{f}') AND (p_{f} IS NULL OR p_{f}.v IS DISTINCT FROM {f}))" for f in _FIELDS
)

UPSERT_POLL_METRICS = f"""WITH {SCHEDULE_RECORDS},
prior AS (
  SELECT *, row_number() OVER (PARTITION BY flight_icao, flight_number, status ORDER BY poll_id, pos) AS rn,
    {_PRIOR}
  FROM records
  WINDOW wp AS (PARTITION BY flight_icao, flight_number, status ORDER BY poll_id, pos
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
flags AS (
  SELECT poll_id, rn = 1 AS inserted, rn > 1 AS matched,
    rn > 1 AND ({_CHANGED}) AS modified
  FROM prior
)
SELECT poll_id, CAST(count(*) FILTER (WHERE inserted) AS BIGINT) AS upserted,
  CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS matched,
  CAST(count(*) FILTER (WHERE modified) AS BIGINT) AS modified
FROM flags GROUP BY poll_id"""

_STATE_COLS = ("flight_icao, flight_number, status, airline_icao, airline_iata, flight_iata, dep_icao, "
               "dep_iata, arr_icao, arr_iata, dep_time_utc, arr_time_utc, duration, dep_delayed, "
               "arr_delayed, flight_rules, wind_speed")

INGEST_FLIGHT_STATE = f"""WITH {FLIGHT_STATE}
SELECT {_STATE_COLS} FROM flight_state"""

MERGE_POLLS_INTO_STATE = INGEST_FLIGHT_STATE


def _state_before(name: str, cutoff: str) -> str:
    lw = ",\n    ".join(
        f"last_value(CASE WHEN list_contains(ks, '{f}') THEN {{'v': {f}}} END IGNORE NULLS) OVER w AS {f}_w"
        for f in _FIELDS
    )
    un = ", ".join(f"{f}_w.v AS {f}" for f in _FIELDS)
    return f"""{name}_s AS (
  SELECT flight_icao, flight_number, status, {lw},
    row_number() OVER (PARTITION BY flight_icao, flight_number, status ORDER BY poll_id DESC, pos DESC) AS rn
  FROM records, cutoffs WHERE poll_id < {cutoff}
  WINDOW w AS (PARTITION BY flight_icao, flight_number, status ORDER BY poll_id, pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
{name} AS (SELECT flight_icao, flight_number, status, {un} FROM {name}_s WHERE rn = 1)"""


_DIFFERS = " OR ".join(f"b.{f} IS DISTINCT FROM a.{f}" for f in _FIELDS)

STATE_SNAPSHOT_DIFF = f"""WITH {SCHEDULE_RECORDS},
cutoffs AS (SELECT min(poll_id) + (max(poll_id) - min(poll_id)) // 2 AS ca,
                   min(poll_id) + 3 * (max(poll_id) - min(poll_id)) // 4 AS cb FROM schedule_obs),
{_state_before('state_a', 'ca')},
{_state_before('state_b', 'cb')}
SELECT b.flight_icao, b.flight_number, b.status,
  CASE WHEN a_found IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM (SELECT *, true AS b_found FROM state_b) b
LEFT JOIN (SELECT *, true AS a_found FROM state_a) a
  ON b.flight_icao IS NOT DISTINCT FROM a.flight_icao AND b.flight_number IS NOT DISTINCT FROM a.flight_number
     AND b.status IS NOT DISTINCT FROM a.status
WHERE a_found IS NULL OR {_DIFFERS}"""


# -- feeds and exports -----------------------------------------------------------

_RECORD_TYPES = [
    ("airline_icao", "s"), ("flight_icao", "s"), ("flight_number", "s"), ("status", "s"),
    ("dep_icao", "s"), ("arr_icao", "s"), ("duration", "i"), ("dep_delayed", "i"), ("arr_delayed", "i"),
]


def _typed(doc: str, name: str, kind: str) -> str:
    if kind == "s":
        return (f"CASE WHEN json_type({doc}, '$.{name}') = 'VARCHAR' "
                f"THEN json_extract_string({doc}, '$.{name}') END AS {name}")
    return (f"CASE WHEN json_type({doc}, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({doc}, '$.{name}') AS BIGINT) END AS {name}")


# Elements of usable schedule responses, with their zero-based place.
RESPONSE_ELEMENTS = """
responses AS (SELECT DISTINCT ON (poll_id) * FROM schedule_responses),
usable AS (
  SELECT poll_id, body FROM responses
  WHERE json_valid(body) AND json_type(body, '$.response') = 'ARRAY'
),
positions AS (
  SELECT poll_id, body, unnest(range(CAST(json_array_length(body, '$.response') AS BIGINT))) AS pos FROM usable
),
elements AS (
  SELECT poll_id, pos, json_extract(body, '$.response[' || pos || ']') AS el FROM positions
)"""

UNWRAP_SCHEDULE_RESPONSES = f"""WITH {RESPONSE_ELEMENTS}
SELECT poll_id, pos, {", ".join(_typed("el", n, k) for n, k in _RECORD_TYPES)}, CAST(el AS VARCHAR) AS raw
FROM elements"""

SCHEDULES_EXPORT = f"""WITH {RESPONSE_ELEMENTS}
SELECT poll_id, pos, CAST(el AS VARCHAR) AS record FROM elements"""

QUARANTINE_BAD_RESPONSES = """WITH responses AS (SELECT DISTINCT ON (poll_id) * FROM schedule_responses)
SELECT response_id, poll_id, http_status,
  CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json' ELSE 'no_records' END AS reason
FROM responses
WHERE body IS NULL OR NOT json_valid(body) OR json_type(body, '$.response') IS DISTINCT FROM 'ARRAY'"""

POSITIONS_EXPORT = """SELECT DISTINCT poll_id, pos, airline_iata, lat, lng FROM position_obs WHERE airline_iata = 'AF'"""

_AIRLINE_COLS = ("id, fleet_average_age, airline_id, callsign, hub_code, iata_code, icao_code, country_iso2, "
                 "date_founded, iata_prefix_accounting, airline_name, country_name, fleet_size, status, type")

AIRLINE_PROFILE_EXPORT = f"""SELECT pos, {_AIRLINE_COLS} FROM airline_catalog
WHERE airline_name = 'Air France' ORDER BY pos LIMIT 1"""

LIVE_FLIGHTS_FOR_AIRLINE = """SELECT DISTINCT poll_id, pos, flight_status, airline.name AS airline_name,
  flight.icao AS flight_icao
FROM live_flights WHERE airline.name = 'American Airlines'"""

AIRLINE_RECORD_AT = """SELECT pos, id, airline_name, icao_code FROM airline_catalog WHERE pos = 17"""

AIRLINE_CATALOG_BY_CODE = """SELECT pos, airline_name, icao_code, iata_code FROM airline_catalog WHERE icao_code = 'AFR'"""

# -- maps ------------------------------------------------------------------------

_MERC = """
points AS (SELECT DISTINCT poll_id, pos, lat, lng FROM position_obs),
projected AS (
  SELECT poll_id, pos,
    CASE WHEN lat IS NOT NULL AND lng IS NOT NULL AND abs(lat) <= 85.0511287798066
         THEN 6378137.0 * radians(lng) END AS x,
    CASE WHEN lat IS NOT NULL AND lng IS NOT NULL AND abs(lat) <= 85.0511287798066
         THEN 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) END AS y
  FROM points
),
usable AS (SELECT * FROM projected WHERE x IS NOT NULL)"""

TO_POINTS = """SELECT DISTINCT poll_id, pos, hex,
  CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lng END AS x,
  CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lat END AS y
FROM position_obs"""

TO_WEB_MERCATOR = f"""WITH {_MERC}
SELECT poll_id, pos, x, y FROM projected"""

_HALF = "20037508.342789244"
_WORLD = "40075016.68557849"


def _tile(expr: str) -> str:
    return f"CAST(CASE WHEN ({expr}) IS NOT NULL THEN least(floor(({expr}) / {_WORLD} * 8), 7) END AS BIGINT)"


MAP_EXTENT = f"""WITH {_MERC},
box AS (SELECT min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y, count(*) AS points FROM usable)
SELECT min_x, max_x, min_y, max_y, points,
  {_tile(f'min_x + {_HALF}')} AS tile_x0, {_tile(f'max_x + {_HALF}')} AS tile_x1,
  {_tile(f'{_HALF} - max_y')} AS tile_y0, {_tile(f'{_HALF} - min_y')} AS tile_y1
FROM box"""

POSITION_DENSITY = f"""WITH {_MERC},
box AS (SELECT min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y FROM usable),
cells AS (
  SELECT
    CAST(least(CASE WHEN max_x - min_x > 0 THEN floor((x - min_x) / (max_x - min_x) * 3600) ELSE 0 END, 3599) AS BIGINT) AS px,
    CAST(least(CASE WHEN max_y - min_y > 0 THEN floor((max_y - y) / (max_y - min_y) * 3600) ELSE 0 END, 3599) AS BIGINT) AS py
  FROM usable, box
)
SELECT px, py, count(*) AS n, 1 - pow(0.5, count(*)) AS opacity FROM cells GROUP BY px, py"""

FLIGHTS_MAP_GRID = f"""WITH {_MERC},
cells AS (
  SELECT CAST(least(floor((x + {_HALF}) / {_WORLD} * 2048), 2047) AS BIGINT) AS px,
         CAST(least(floor(({_HALF} - y) / {_WORLD} * 2048), 2047) AS BIGINT) AS py
  FROM usable
)
SELECT px, py, count(*) AS n, 1 - pow(0.5, count(*)) AS opacity FROM cells GROUP BY px, py"""

# -- prediction requests -------------------------------------------------------------

_REQ_STR = ["dep_icao", "arr_icao", "flight_rules"]
_REQ_INT = ["duration", "wind_speed"]
_REQ_ALL = ["dep_icao", "arr_icao", "duration", "flight_rules", "wind_speed"]
_REQ_MISSING = " OR ".join(f"coalesce(json_type(body, '$.{f}'), 'NULL') = 'NULL'" for f in _REQ_ALL)
_REQ_TYPE = " OR ".join(
    [f"json_type(body, '$.{f}') <> 'VARCHAR'" for f in _REQ_STR]
    + [f"json_type(body, '$.{f}') NOT IN ('BIGINT', 'UBIGINT')" for f in _REQ_INT]
)


def _req_field(f: str) -> str:
    if f in _REQ_STR:
        return f"CASE WHEN reason IS NULL THEN json_extract_string(body, '$.{f}') END AS {f}"
    return f"CASE WHEN reason IS NULL THEN CAST(json_extract(body, '$.{f}') AS BIGINT) END AS {f}"


CHECKED_REQUESTS = f"""
requests AS (SELECT DISTINCT ON (request_id) request_id, body FROM prediction_requests),
reasons AS (
  SELECT request_id, body,
    CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
         WHEN {_REQ_MISSING} THEN 'missing'
         WHEN {_REQ_TYPE} THEN 'type' END AS reason
  FROM requests
),
checked AS (
  SELECT request_id, {", ".join(_req_field(f) for f in _REQ_ALL)}, reason IS NULL AS valid, reason
  FROM reasons
)"""

VALIDATE_PREDICTION_REQUESTS = f"""WITH {CHECKED_REQUESTS}
SELECT * FROM checked"""

# -- training rows and encoders --------------------------------------------------------

WITH_LABEL = f"""WITH {FLIGHT_STATE}
SELECT CAST(coalesce(dep_delayed, 0) AS BIGINT) AS label, dep_icao, arr_icao, duration, flight_rules, wind_speed
FROM active"""

_COMPLETE = f"""{FLIGHT_STATE},
complete AS (
  SELECT flight_icao, flight_number, CAST(coalesce(dep_delayed, 0) AS BIGINT) AS label,
    dep_icao, arr_icao, duration, flight_rules, wind_speed
  FROM active
  WHERE dep_icao IS NOT NULL AND arr_icao IS NOT NULL AND duration IS NOT NULL
    AND flight_rules IS NOT NULL AND wind_speed IS NOT NULL
)"""

COMPLETE_CASES = f"""WITH {_COMPLETE}
SELECT label, dep_icao, arr_icao, duration, flight_rules, wind_speed FROM complete"""

_RULES_INDEX = ("CASE flight_rules WHEN 'VFR' THEN 0.0 WHEN 'MVFR' THEN 1.0 WHEN 'IFR' THEN 2.0 "
                "WHEN 'LIFR' THEN 3.0 END")

INDEX_FLIGHT_RULES = f"""WITH {_COMPLETE}
SELECT flight_rules, {_RULES_INDEX} AS flight_rules_index FROM complete"""

_INDEXES = f"""{_COMPLETE},
codes AS (
  SELECT 'dep_icao' AS "column", dep_icao AS code, count(*) AS rows FROM complete GROUP BY dep_icao
  UNION ALL
  SELECT 'arr_icao', arr_icao, count(*) FROM complete GROUP BY arr_icao
),
indexed AS (
  SELECT "column", code, rows,
    row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, code ASC) - 1 AS idx,
    count(*) OVER (PARTITION BY "column") AS k
  FROM codes
)"""

INDEX_AIRPORTS = f"""WITH {_INDEXES}
SELECT "column", code, rows, idx FROM indexed"""

ENCODE_AIRPORTS = f"""WITH {_INDEXES}
SELECT "column", code, k - 1 AS width, CASE WHEN idx < k - 1 THEN idx END AS hot FROM indexed"""

ASSEMBLE_FEATURES = f"""WITH {_INDEXES},
numbered AS (
  SELECT *, row_number() OVER (ORDER BY flight_icao ASC NULLS FIRST, flight_number ASC NULLS FIRST) - 1 AS row_id
  FROM complete
),
widths AS (
  SELECT max(CASE WHEN "column" = 'dep_icao' THEN k END) - 1 AS wd,
         max(CASE WHEN "column" = 'arr_icao' THEN k END) - 1 AS wa FROM indexed
),
entries AS (
  SELECT row_id, 0 AS feature, CAST(duration AS DOUBLE) AS value FROM numbered
  UNION ALL
  SELECT n.row_id, 1 + d.idx, 1.0 FROM numbered n JOIN indexed d
    ON d."column" = 'dep_icao' AND d.code = n.dep_icao, widths WHERE d.idx < widths.wd
  UNION ALL
  SELECT n.row_id, 1 + widths.wd + a.idx, 1.0 FROM numbered n JOIN indexed a
    ON a."column" = 'arr_icao' AND a.code = n.arr_icao, widths WHERE a.idx < widths.wa
  UNION ALL
  SELECT n.row_id, 1 + widths.wd + widths.wa, {_RULES_INDEX.replace('flight_rules', 'n.flight_rules')}
    FROM numbered n, widths
  UNION ALL
  SELECT n.row_id, 2 + widths.wd + widths.wa, CAST(n.wind_speed AS DOUBLE) FROM numbered n, widths
)
SELECT CAST(row_id AS BIGINT) AS row_id, CAST(feature AS BIGINT) AS feature, value FROM entries WHERE value <> 0"""


# -- saved files and streams ---------------------------------------------------------

READ_JSON_RECORDS = f"""WITH {RESPONSE_ELEMENTS}
SELECT poll_id, pos, {_typed("el", "flight_icao", "s")}, {_typed("el", "status", "s")} FROM elements"""

APPEND_FLIGHT_LOG = """SELECT poll_id, pos, flight_status, airline.name AS airline_name FROM live_flights"""

AIRLINE_TABLE_EXPORT = """SELECT id, airline_name, icao_code, fleet_size FROM airline_catalog"""

INGEST_SCHEDULE_STREAM = f"""WITH {RESPONSE_ELEMENTS}
SELECT poll_id, pos, {_typed("el", "flight_icao", "s")}, {_typed("el", "flight_number", "s")},
  {_typed("el", "status", "s")}, {_typed("el", "dep_icao", "s")}, {_typed("el", "dep_delayed", "i")}
FROM elements"""


# -- history and punctuality ----------------------------------------------------

FLIGHT_STATE_HISTORY = f"""WITH {FLIGHT_HISTORY}
SELECT * FROM flight_state"""

_MEAN = _round2("CAST(sum(coalesce(dep_delayed, 0)) AS DOUBLE) / count(*)")

AIRPORT_DELAY_HISTORY = f"""WITH {FLIGHT_HISTORY}
SELECT dep_icao, flight_date, count(*) AS flights, CAST(sum(coalesce(dep_delayed, 0)) AS BIGINT) AS total_delay,
  {_MEAN} AS mean_delay
FROM landed GROUP BY dep_icao, flight_date"""

WEATHER_DELAY_REPORT = f"""WITH {FLIGHT_HISTORY}
SELECT a.flight_rules, count(*) AS flights, {_MEAN.replace("dep_delayed", "l.dep_delayed")} AS mean_delay
FROM landed l LEFT JOIN active a ON l.flight_icao IS NOT DISTINCT FROM a.flight_icao
  AND l.flight_number IS NOT DISTINCT FROM a.flight_number AND l.flight_date IS NOT DISTINCT FROM a.flight_date
GROUP BY a.flight_rules"""

STORED_STATE_REPORTS = f"""WITH {FLIGHT_STATE},
known AS (SELECT * FROM active WHERE dep_icao IS NOT NULL AND arr_icao IS NOT NULL AND duration IS NOT NULL
          AND flight_rules IS NOT NULL AND wind_speed IS NOT NULL)
SELECT 'airports_delay' AS report, dep_icao, count(*) AS n, {_MEAN} AS mean FROM landed GROUP BY dep_icao
UNION ALL SELECT 'mean_delay', NULL, count(*), {_MEAN} FROM landed
UNION ALL SELECT 'training', NULL, count(*), {_MEAN} FROM known"""

AIRLINE_PUNCTUALITY = f"""WITH
flights AS (
  SELECT *, row_number() OVER (
    PARTITION BY flight_date, flight.icao,
      CASE WHEN flight_date IS NULL OR flight.icao IS NULL THEN (poll_id, pos) END
    ORDER BY poll_id DESC, pos DESC) AS nth
  FROM live_flights
),
landed AS (SELECT airline.icao AS airline_icao, departure.delay AS dep_delayed FROM flights
           WHERE nth = 1 AND flight_status = 'landed'),
catalog AS (SELECT icao_code, min_by((airline_name, country_name), pos) AS its FROM airline_catalog
            WHERE icao_code IS NOT NULL GROUP BY icao_code)
SELECT airline_icao, any_value(its[1]) AS airline_name, any_value(its[2]) AS country_name, count(*) AS flights,
  {_MEAN} AS mean_delay
FROM landed LEFT JOIN catalog ON airline_icao = icao_code
GROUP BY airline_icao ORDER BY mean_delay DESC, airline_icao ASC NULLS LAST"""


# -- changes, versions and stores ---------------------------------------------

# The landed state after every poll, flight by flight, then per airport.
AIRPORT_DELAY_CHANGES = f"""WITH {SCHEDULE_RECORDS},
writes AS (
  SELECT flight_icao, flight_number, poll_id, pos,
    last_value(CASE WHEN list_contains(ks, 'dep_icao') THEN {{'v': dep_icao}} END IGNORE NULLS) OVER w AS dep,
    last_value(CASE WHEN list_contains(ks, 'dep_delayed') THEN {{'v': dep_delayed}} END IGNORE NULLS) OVER w AS delay
  FROM records WHERE status = 'landed'
  WINDOW w AS (PARTITION BY flight_icao, flight_number ORDER BY poll_id, pos)
),
after_poll AS (
  SELECT *, lead(poll_id) OVER (PARTITION BY flight_icao, flight_number ORDER BY poll_id) AS until
  FROM (SELECT * FROM writes QUALIFY row_number() OVER (PARTITION BY flight_icao, flight_number, poll_id ORDER BY pos DESC) = 1)
),
steps AS (
  SELECT dep.v AS dep_icao, poll_id, 1 AS n, coalesce(delay.v, 0) AS d FROM after_poll
  UNION ALL SELECT dep.v, until, -1, -coalesce(delay.v, 0) FROM after_poll WHERE until IS NOT NULL
),
net AS (SELECT poll_id, dep_icao, sum(n) AS n, sum(d) AS d FROM steps GROUP BY ALL HAVING sum(n) <> 0 OR sum(d) <> 0),
totals AS (
  SELECT poll_id, dep_icao, CAST(sum(n) OVER w AS BIGINT) AS flights, CAST(sum(d) OVER w AS BIGINT) AS total_delay
  FROM net WINDOW w AS (PARTITION BY dep_icao ORDER BY poll_id)
)
SELECT *, CASE WHEN flights <> 0 THEN {_round2("CAST(total_delay AS DOUBLE) / flights")} END AS mean_delay FROM totals"""

EXPIRE_STATE_VERSIONS = """WITH days AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS batch_date FROM schedule_obs),
firsts AS (
  SELECT min(CAST(fetched_at AS DATE)) AS first_date FROM schedule_obs GROUP BY flight_icao, flight_number, status
),
versions AS (SELECT row_number() OVER (ORDER BY batch_date) AS version, batch_date, count(*) OVER () AS n FROM days)
SELECT version, batch_date, (SELECT count(*) FROM firsts WHERE first_date <= batch_date) AS state_rows,
  version = 1 OR version > n - 3 AS readable
FROM versions"""

READ_STATE_FROM_STORES = f"""WITH {FLIGHT_STATE}
SELECT store, flight_icao, airline_icao, dep_icao, arr_icao, duration, dep_delayed
FROM landed, (VALUES ('json'), ('csv')) AS stores(store)"""

ANNOUNCED_DELAY_ERROR = f"""WITH {FLIGHT_HISTORY},
pairs AS (
  SELECT CAST(floor((epoch_us(r.dep_time_utc) - epoch_us(r.fetched_at)) / 3600000000) AS BIGINT) AS hours_before,
    r.dep_delayed - l.dep_delayed AS error, {{'a': r.flight_icao, 'b': r.flight_number, 'c': r.flight_date}} AS flight
  FROM records r JOIN landed l ON l.flight_date = r.flight_date AND l.flight_icao IS NOT DISTINCT FROM r.flight_icao
    AND l.flight_number IS NOT DISTINCT FROM r.flight_number
  WHERE r.status = 'scheduled' AND r.dep_delayed IS NOT NULL AND l.dep_delayed IS NOT NULL
)
SELECT hours_before, count(*) AS announcements, count(DISTINCT flight) AS flights, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error
FROM pairs GROUP BY hours_before"""

WEATHER_AT_DEPARTURE = f"""WITH {FLIGHT_HISTORY},
reports AS (
  SELECT DISTINCT m.station, m.fetched_at, m.report_id, w.flight_rules, w.wind_speed
  FROM metar_reports m JOIN weather w ON w.poll_id = m.poll_id AND w.station = m.station
  WHERE w.flight_rules IS NOT NULL AND w.wind_speed IS NOT NULL
),
flights AS (
  SELECT flight_icao, flight_number, flight_date, dep_icao,
    dep_time_utc + to_minutes(coalesce(dep_delayed, 0)) AS departed_at FROM landed
),
told AS (
  SELECT f.*, r.flight_rules, r.wind_speed, r.fetched_at FROM flights f LEFT JOIN reports r ON r.station = f.dep_icao AND r.fetched_at <= f.departed_at
  QUALIFY row_number() OVER (PARTITION BY f.flight_icao, f.flight_number, f.flight_date ORDER BY r.fetched_at DESC NULLS LAST, r.report_id DESC) = 1
)
SELECT flight_icao, flight_number, flight_date, dep_icao, departed_at, flight_rules, wind_speed,
  CAST(floor((epoch_us(departed_at) - epoch_us(fetched_at)) / 60000000) AS BIGINT) AS age_minutes
FROM told"""


def _plain_name(name: str) -> str:
    return f"trim(regexp_replace(lower(strip_accents({name})), '\\s+', ' ', 'g'))"


CODESHARE_PARTNERS = f"""WITH flights AS (
  SELECT DISTINCT ON (poll_id, pos) *,
    CASE WHEN flight_date IS NULL OR flight.icao IS NULL THEN {{'p': poll_id, 'n': pos}} END AS own
  FROM live_flights
),
latest AS (
  SELECT airline.icao AS airline_icao, flight.codeshared.airline_name AS name FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_date, flight.icao, own ORDER BY poll_id DESC, pos DESC) = 1
),
shared AS (SELECT airline_icao, {_plain_name("name")} AS partner, count(*) AS flights FROM latest WHERE name IS NOT NULL GROUP BY ALL),
catalog AS (
  SELECT {_plain_name("airline_name")} AS partner, icao_code FROM airline_catalog WHERE airline_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY partner ORDER BY pos) = 1
)
SELECT s.airline_icao, s.partner, c.icao_code AS partner_icao, s.flights FROM shared s LEFT JOIN catalog c ON c.partner = s.partner"""
