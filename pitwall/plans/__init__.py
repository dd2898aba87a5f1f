"""Jobs: each takes a SparkSession and a folder of landed tables and returns
a DataFrame.  Jobs that publish tables write them under the session's shared
folder and return what they wrote.

Queries whose result SQL can state exactly also have a ``<query>.sql`` file
here: the same result computed over the landed tables registered as views
under their own names.  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of a query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
