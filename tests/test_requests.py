"""Prediction request validation."""

from aerostat.sources.requests import validate_requests

# Request bodies made up for the test.
REQUESTS = [
    (1, '{"dep_icao":"LFPG","arr_icao":"KJFK","duration":420,"flight_rules":"VFR","wind_speed":12,"x":1}', None),
    (2, '  {"dep_icao":" lfpg","arr_icao":"KJFK","duration":420,"flight_rules":"vfr","wind_speed":0}', None),
    (3, "dep_icao=LFPG&duration=420", "not_json"),
    (4, '{"dep_icao":"LFPG","arr_icao":"KJFK","duration":420,"wind_speed":12}', "missing"),
    (5, '{"dep_icao":"LFPG","arr_icao":"KJFK","duration":420,"flight_rules":null,"wind_speed":12}', "missing"),
    (6, '{"dep_icao":"LFPG","arr_icao":"KJFK","duration":"420","flight_rules":"VFR","wind_speed":12}', "type"),
    (7, '{"dep_icao":"LFPG","arr_icao":"KJFK","duration":420,"flight_rules":"VFR","wind_speed":12.5}', "type"),
    (8, "[1, 2]", "not_json"),
    (1, '{"dep_icao":"LFPG","arr_icao":"KJFK","duration":420,"flight_rules":"VFR","wind_speed":12,"x":1}', None),
]


def test_reasons_and_types(spark):
    df = spark.createDataFrame([(i, b) for i, b, _ in REQUESTS], "request_id bigint, body string")
    got = {r.request_id: r for r in validate_requests(df).collect()}
    assert len(got) == 8
    for rid, _, reason in REQUESTS:
        assert got[rid].reason == reason and got[rid].valid == (reason is None)
    assert (got[2].dep_icao, got[2].flight_rules, got[2].wind_speed) == (" lfpg", "vfr", 0)
    assert got[6].duration is None
