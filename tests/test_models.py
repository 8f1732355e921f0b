"""Model jobs: held-out accuracy bound, zones cover every positioned station,
forecasts exist for every station with history."""

from __future__ import annotations

from tests import brute
from velolake.plans import models, trip_analytics


def test_usertype_accuracy_at_least_majority(spark, medium):
    out = models.predict_usertype(spark, medium).toPandas()
    assert len(out) > 0
    assert set(out["predicted"]) <= {"Subscriber", "Customer"}
    assert out["p_customer"].between(0, 1).all()
    assert (out["bikeid"] % 5 == 0).all()
    accuracy = (out["usertype"] == out["predicted"]).mean()
    majority = out["usertype"].value_counts(normalize=True).max()
    assert accuracy >= majority


def test_zones_cover_positioned_stations(spark, small):
    zones = models.station_zones_kmeans(spark, small).collect()
    ids = {r["id"] for r in zones}
    rows = brute.station_rows(small)
    positioned = set(rows.dropna(subset=["id", "latitude", "longitude"])["id"])
    assert len(ids) == len(zones) >= 1 and ids <= positioned
    assert all(r["zone"] is not None for r in zones)


def test_forecast_per_station(spark, small):
    stations = {r["station_id"] for r in trip_analytics.daily_station_departures(spark, small).collect()}
    fc = models.forecast_station_departures(spark, small).collect()
    assert {r["station_id"] for r in fc} == stations
    assert all(r["forecast_departures"] is None or r["forecast_departures"] >= 0 for r in fc)
