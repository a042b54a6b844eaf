"""Weather read from raw report bodies, each field null on its own."""

from aerostat.functions.weather import weather_from_body

# Report bodies made up for the test, including error pages.
BODIES = [
    ('{"flight_rules":"IFR","wind_speed":{"value":7}}', "IFR", 7),
    ('{"flight_rules":"IFR","wind_speed":null}', "IFR", None),
    ('{"wind_speed":{"value":0}}', None, 0),
    ('{"flight_rules":"VFR","wind_speed":5}', "VFR", None),
    ('{"flight_rules":" vfr","wind_speed":{"value":7.5}}', " vfr", None),
    ('{"flight_rules":3,"wind_speed":{"value":"12"}}', None, None),
    ('{"error":"x"}', None, None),
    ("<html>", None, None),
    (None, None, None),
]


def test_bodies(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(BODIES)], "i long, body string")
    rules, wind = weather_from_body("body")
    got = [(r[0], r[1]) for r in df.orderBy("i").select(rules, wind).collect()]
    assert got == [(fr, ws) for _, fr, ws in BODIES]
