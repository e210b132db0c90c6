"""Readers for flight text files, flight CSV extracts and stored tables."""

from flightlens.sources.tables import read_table
from flightlens.sources.lines import parse_flight_lines, read_flight_lines, split_fields
from flightlens.sources.csv import FLIGHT_COLUMNS, normalize_flights, read_flights_csv

__all__ = [
    "read_table",
    "parse_flight_lines",
    "read_flight_lines",
    "split_fields",
    "FLIGHT_COLUMNS",
    "normalize_flights",
    "read_flights_csv",
]
