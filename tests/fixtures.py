"""Small hand-made landed tables for the tests. All rows are invented."""

from __future__ import annotations

from pyspark.sql import functions as F

from emberline.sources.schemas import LA_INCIDENTS, NYC_INCIDENTS

ABSENT = object()


def nyc_rows(spark, rows):
    """rows: (seq, flag, datetime, seconds, borough[, group]) -> nyc_incidents frame."""
    data = []
    for r in rows:
        seq, flag, dt, secs, borough = r[:5]
        group = r[5] if len(r) > 5 else "Structural Fires"
        rec = {f.name: None for f in NYC_INCIDENTS.fields}
        rec.update(
            seq=seq,
            page_no=0,
            pos=seq,
            starfire_incident_id=f"I{seq}",
            incident_classification_group=group,
            valid_incident_rspns_time_indc=flag,
            first_activation_datetime=None if dt is ABSENT else dt,
            incident_response_seconds_qy=None if secs is ABSENT else secs,
            incident_borough=borough,
        )
        data.append(tuple(rec[f.name] for f in NYC_INCIDENTS.fields))
    return spark.createDataFrame(data, NYC_INCIDENTS)


def la_rows(spark, rows):
    """rows: (seq, created, on_scene) -> la_incidents frame."""
    data = []
    for seq, created, on_scene in rows:
        rec = {f.name: None for f in LA_INCIDENTS.fields}
        rec.update(
            seq=seq,
            incident_number=f"X{seq}",
            dispatch_sequence="1",
            incident_creation_time_gmt=None if created is ABSENT else created,
            on_scene_time_gmt=None if on_scene is ABSENT else on_scene,
            station="FS-001",
        )
        data.append(tuple(rec[f.name] for f in LA_INCIDENTS.fields))
    return spark.createDataFrame(data, LA_INCIDENTS)


# NYC hand fixture: one page of structural fires (made-up records).
NYC_FIXTURE = [
    (1, "Y", "2021-01-04T00:00:10.000", "207", "BRONX"),
    (2, "N", "2021-01-04T00:30:00.000", "999", "QUEENS"),
    (3, "Y", "2021-01-04T01:59:59.000", "100", "BROOKLYN"),
    (4, "Y", ABSENT, "300", "MANHATTAN"),
    (5, "Y", "2021-01-05T02:00:00.000", "245", "BRONX"),
    (6, "Y", "2021-01-05T23:59:00.000", "360", "QUEENS"),
]

# LA hand fixture (made-up clock readings).
LA_FIXTURE = [
    (1, "00:10:00.000", "00:15:30.000"),
    (2, "01:59:59.900", "02:04:01.100"),
    (3, "23:58:00.000", "00:03:00.000"),
    (4, "12:00:00", "12:05:00.000"),
    (5, "13:00:00.000", ABSENT),
    (6, "7:5:9.1", "07:10:09.100"),
    (7, "10:00:00.000", "10:00:07.500"),
]


def sorted_rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*(cols or df.columns)).collect()]


def col_values(df, c):
    return [r[0] for r in df.select(F.col(c)).collect()]
