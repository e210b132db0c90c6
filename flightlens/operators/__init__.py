"""Lazy DataFrame -> DataFrame analytics over flight, job and report tables."""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, over tables registered under their names."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
