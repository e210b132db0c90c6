"""Models judged by held-out accuracy; delay propagation against a brute-force pairing."""

import datetime as dt

import pytest

from flightlens.operators import delays


def test_delay_pairs_follow_each_aircraft_day(spark):
    d = dt.date(2022, 3, 1)
    t = dt.datetime(2022, 3, 2)
    later = t + dt.timedelta(days=1)
    # Made-up messages: a corrected leg, one cancelled by its later message, and a gap between airports.
    legs = [
        (1, "A", "N1", d, 800, "X", "Y", 5.0, 20.0, "False", t),
        (2, "A", "N1", d, 1200, "Y", "Z", 25.0, 10.0, "False", t),
        (3, "A", "N1", d, 1200, "Y", "Z", 30.0, 12.0, "False", later),
        (4, "A", "N1", d, 1400, "Z", "W", 99.0, 99.0, "False", t),
        (5, "A", "N1", d, 1400, "Z", "W", None, None, "True", later),
        (6, "A", "N1", d, 1600, "Z", "X", 15.0, 0.0, "False", t),
        (7, "A", "N1", d, 1900, "Y", "X", 70.0, 0.0, "False", t),
        (8, "B", "N2", d, 900, "X", "Y", 0.0, 40.0, "False", t),
        (9, "B", "N2", d + dt.timedelta(days=1), 900, "Y", "X", 50.0, 0.0, "False", t),
    ]
    schema = (
        "message_id long, Airline string, Tail_Number string, FlightDate date, CRSDepTime int, Origin string, "
        "Dest string, DepDelay double, ArrDelay double, Cancelled string, ingested_at timestamp"
    )
    (a,) = delays.delay_propagation(spark.createDataFrame(legs, schema)).collect()
    # Arrivals 20 and 12 minutes late were followed by departures 30 and 15 minutes late.
    assert (a.airline, a.leg_pairs, a.avg_arr_delay, a.avg_next_dep_delay) == ("a", 2, 16.0, 22.5)
    assert (a.late_arrivals, a.passed_on_share) == (1, 1.0)
    assert a.carry_slope == pytest.approx((30.0 - 15.0) / (20.0 - 12.0))
