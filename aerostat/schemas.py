"""Column names and types shared by the feeds, the flight state and the reports."""

from __future__ import annotations

# Key of the flight state: one stored row per (flight_icao, flight_number, status);
# null matches null in every part.
STATE_KEY = ["flight_icao", "flight_number", "status"]

# Schedule fields carried into the flight state besides the key, in stored order.
STATE_FIELDS = [
    "airline_icao",
    "airline_iata",
    "flight_iata",
    "dep_icao",
    "dep_iata",
    "arr_icao",
    "arr_iata",
    "dep_time_utc",
    "arr_time_utc",
    "duration",
    "dep_delayed",
    "arr_delayed",
]

# Departure weather frozen into active state rows.
WEATHER_FIELDS = ["flight_rules", "wind_speed"]

STATE_COLUMNS = STATE_KEY + STATE_FIELDS + WEATHER_FIELDS

# Typed fields of one schedule record, with their Spark types. Times are
# 'YYYY-MM-DD HH:MM' text in UTC inside the raw record.
SCHEDULE_RECORD_TYPES = {
    "airline_icao": "string",
    "airline_iata": "string",
    "flight_icao": "string",
    "flight_iata": "string",
    "flight_number": "string",
    "status": "string",
    "dep_icao": "string",
    "dep_iata": "string",
    "arr_icao": "string",
    "arr_iata": "string",
    "dep_time_utc": "timestamp",
    "arr_time_utc": "timestamp",
    "duration": "bigint",
    "dep_delayed": "bigint",
    "arr_delayed": "bigint",
}
SCHEDULE_RECORD_FIELDS = list(SCHEDULE_RECORD_TYPES)

# Six fields the delay reports read, and the label source plus five
# predictors training reads.
LANDED_VIEW = ["flight_icao", "airline_icao", "dep_icao", "arr_icao", "duration", "dep_delayed"]
TRAINING_VIEW = ["dep_delayed", "dep_icao", "arr_icao", "duration", "flight_rules", "wind_speed"]
PREDICTORS = ["dep_icao", "arr_icao", "duration", "flight_rules", "wind_speed"]

# Fixed flight-rules vocabulary, in index order (VFR 0, MVFR 1, IFR 2, LIFR 3).
FLIGHT_RULES = ["VFR", "MVFR", "IFR", "LIFR"]

# Fifteen string fields of an airline catalog record, in catalog order.
AIRLINE_FIELDS = [
    "id",
    "fleet_average_age",
    "airline_id",
    "callsign",
    "hub_code",
    "iata_code",
    "icao_code",
    "country_iso2",
    "date_founded",
    "iata_prefix_accounting",
    "airline_name",
    "country_name",
    "fleet_size",
    "status",
    "type",
]
AIRLINE_DDL = ", ".join(f"`{c}` string" for c in AIRLINE_FIELDS)

# Fields of one aircraft position record.
POSITION_DDL = (
    "hex string, reg_number string, aircraft_icao string, airline_icao string, airline_iata string, "
    "flight_number string, flight_icao string, dep_icao string, arr_icao string, lat double, lng double, dir double, "
    "alt bigint, speed bigint, updated timestamp, status string"
)

# Labels the JSON answers are wrapped under.
MEAN_DELAY_LABEL = "Retard moyen d'airfrance"
PREDICTION_LABEL = "Random Forest prediction"
