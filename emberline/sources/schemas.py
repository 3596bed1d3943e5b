"""Declared schemas. Raw feed fields are nullable text, exactly as delivered."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Fields of one NYC dispatch record as the feed delivers it.
NYC_RECORD_FIELDS = [
    "starfire_incident_id",
    "incident_datetime",
    "incident_classification",
    "incident_classification_group",
    "valid_incident_rspns_time_indc",
    "first_activation_datetime",
    "first_on_scene_datetime",
    "incident_response_seconds_qy",
    "incident_travel_tm_seconds_qy",
    "incident_borough",
    "zipcode",
    "alarm_box_location",
    "engines_assigned_quantity",
]

# Fields of one LA unit record as the feed delivers it.
LA_RECORD_FIELDS = [
    "incident_number",
    "unit_type",
    "dispatch_sequence",
    "incident_creation_time_gmt",
    "en_route_time_gmt",
    "on_scene_time_gmt",
    "first_in_district",
    "station",
]

NYC_INCIDENTS = _struct(
    [("seq", T.LongType()), ("page_no", T.LongType()), ("pos", T.IntegerType())]
    + [(f, S) for f in NYC_RECORD_FIELDS]
    + [("fetched_at", T.TimestampNTZType())]
)

LA_INCIDENTS = _struct(
    [("seq", T.LongType())] + [(f, S) for f in LA_RECORD_FIELDS] + [("fetched_at", T.TimestampNTZType())]
)

FEED_PAGES = _struct(
    [
        ("file_id", T.LongType()),
        ("city", S),
        ("fetch_no", T.LongType()),
        ("http_status", T.IntegerType()),
        ("fetched_at", T.TimestampNTZType()),
        ("filter_field", S),
        ("filter_value", S),
        ("path", S),
        ("body", S),
    ]
)

SAVED_REPORTS = _struct(
    [("report_id", T.LongType()), ("written_at", T.TimestampNTZType()), ("path", S), ("body", S)]
)

BOROUGH_DIM = _struct([("neighborhood_id", T.LongType()), ("neighborhood", S)])

# Record layouts inside landed response bodies.
NYC_BODY_RECORD = _struct([(f, S) for f in NYC_RECORD_FIELDS])
LA_BODY_RECORD = _struct([(f, S) for f in LA_RECORD_FIELDS])

# Stored tables.
NYC_FIRES = T.StructType(
    [
        T.StructField("fire_id", T.LongType(), False),
        T.StructField("date", S, True),
        T.StructField("time", S, True),
        T.StructField("response_time", T.DoubleType(), True),
    ]
)
LA_FIRES = T.StructType(
    [
        T.StructField("fire_id", T.LongType(), False),
        T.StructField("time", S, True),
        T.StructField("response_time", T.DoubleType(), True),
    ]
)
NEIGHBORHOODS = BOROUGH_DIM
FIRE_NEIGHBORHOOD = _struct([("fire_id", T.LongType()), ("neighborhood_id", T.LongType())])
REJECTS = _struct([("city", S), ("seq", T.LongType()), ("reason", S)])

TABLE_SCHEMAS = {
    "nyc_incidents": NYC_INCIDENTS,
    "la_incidents": LA_INCIDENTS,
    "feed_pages": FEED_PAGES,
    "saved_reports": SAVED_REPORTS,
    "borough_dim": BOROUGH_DIM,
}
