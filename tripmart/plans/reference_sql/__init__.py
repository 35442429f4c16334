"""DuckDB SQL stating what each query returns, written independently of the Spark code.

``layers.sql`` derives raw, staged, star and dimension tables from the landed
tables (registered as views under their own names); each ``<query>.sql`` adds
the query itself. :func:`reference_sql` joins the two into one statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _layers() -> str:
    return (_HERE / "layers.sql").read_text().strip().rstrip(",")


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one query."""
    body = (_HERE / f"{name}.sql").read_text().strip()
    if body[:14].upper() == "WITH RECURSIVE":
        return "WITH RECURSIVE " + _layers() + ",\n" + body[14:]
    head = "WITH " + _layers()
    if body[:4].upper() == "WITH":
        return head + ",\n" + body[4:]
    return head + "\n" + body


# Queries whose result equals another query's: the stream of deliveries ends
# in the same fact as applying the deliveries one by one.
SAME_RESULT = {"stream_trip_landings": "incremental_fact_upsert"}


def all_reference_sql() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    sql = {p.stem: reference_sql(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem != "layers"}
    sql.update({name: sql[same] for name, same in SAME_RESULT.items()})
    return sql
