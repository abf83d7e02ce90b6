"""Helpers for the DuckDB reference SQL kept beside the queries.

Each reference query reads the raw tables as views named after them and
restates what the Spark job returns, so tests can compare the two engines.
"""


def current_cte(table: str, key: str, name: str | None = None) -> str:
    """CTE with the current rows of a change feed: latest non-pre-image change, deletes removed."""
    return (f"{name or 'cur_' + table} AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY _commit_version DESC) AS _rn FROM {table} "
            f"WHERE _change_type <> 'update_preimage') WHERE _rn = 1 AND _change_type <> 'delete')")
