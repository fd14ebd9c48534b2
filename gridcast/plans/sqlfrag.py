"""Small DuckDB SQL fragments used by the reference SQL of several queries."""


def round2_sql(expr: str) -> str:
    """Half-up rounding of a double's shortest decimal text to two places (as Spark's round)."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"
