"""Landed file formats, month validation and run-request resolution."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from tripmart.sources.requests import check_month, resolve_run_requests
from tripmart.sources.weather import (
    accepted_payloads, flatten_payloads, quarantined_payloads, read_payload_documents,
)
from tripmart.sources.zones import conform_zones, read_zone_file


@pytest.mark.parametrize("month, fits", [("2023-10", True), ("1999-12", True), ("2023-00", False), ("202310", False),
                                         ("2023-10 ", False), ("2023-10-01", False), ("october", False), (None, False)])
def test_month_form(month, fits):
    if fits:
        check_month(month)
    else:
        with pytest.raises(ValueError):
            check_month(month)


def test_zone_csv(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "zones.csv")
    # A made-up zone file for the test.
    with open(path, "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,N/A,Alpha Park,Core\n2,Westvale, Beta ,NA\n")
    rows = sorted(conform_zones(read_zone_file(spark, path)).collect())
    assert rows[0].borough is None and rows[1].zone == " Beta " and rows[1].service_zone is None


def test_weather_json_documents(spark):
    folder = tempfile.mkdtemp()
    # Made-up weather payloads for the test; the second has a short array.
    good = {"month": "2024-03", "fetched_at": "2024-04-08T06:35:00Z", "latitude": 1.0, "longitude": 2.0,
            "timezone": "America/New_York",
            "hourly": {"time": ["2024-03-10T01:00", "2024-03-10T03:00"], "temperature_2m": [1.0, None],
                       "precipitation": [0.0, 0.2], "snowfall": [0.0, 0.0], "wind_speed_10m": [3.0, 4.0]}}
    broken = dict(good, fetched_at="2024-04-09T06:35:00Z",
                  hourly=dict(good["hourly"], temperature_2m=[1.0]))
    for i, doc in enumerate([good, broken]):
        with open(os.path.join(folder, f"p{i}.json"), "w") as f:
            json.dump(doc, f, indent=2)
    payloads = read_payload_documents(spark, folder)
    assert quarantined_payloads(payloads).first().n_temperature == 1
    rows = flatten_payloads(accepted_payloads(payloads)).orderBy("obs_time").collect()
    assert [r.obs_time for r in rows] == [dt.datetime(2024, 3, 10, 1), dt.datetime(2024, 3, 10, 3)]
    assert rows[1].temperature_c is None and rows[1].precipitation_mm == 0.2


def test_run_requests_resolution(spark):
    # Made-up requests for the test.
    rows = [
        (1, dt.datetime(2024, 3, 1), "scheduled", dt.datetime(2024, 3, 1), None, "all", 1),
        (2, dt.datetime(2024, 3, 2), "manual", dt.datetime(2024, 3, 1), "2024-02", "trips", 1),
        (3, dt.datetime(2024, 3, 3), "manual", dt.datetime(2024, 3, 1), "2024-13", "all", 1),
        (4, dt.datetime(2024, 3, 4), "manual", dt.datetime(2024, 3, 1), "", "Trips", 1),
        (5, dt.datetime(2024, 3, 5), "retry", dt.datetime(2024, 1, 1), "2024-01 ", "zones", 2),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, trigger string, "
                                     "interval_start timestamp_ntz, conf_month string, dataset string, attempt int")
    got = {r.request_id: r for r in resolve_run_requests(df).collect()}
    assert got[1].month_text == "2024-01" and got[1].accepted and got[1].last_day == dt.date(2024, 1, 31)
    assert got[2].month_text == "2024-02" and got[2].last_day == dt.date(2024, 2, 29)
    assert not got[3].month_ok and got[3].first_day is None
    assert got[4].month_text == "2024-01" and got[4].month_ok and not got[4].dataset_ok
    assert not got[5].month_ok and not got[5].accepted
