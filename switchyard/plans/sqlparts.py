"""Fragments shared by the reference SQL of the reports (DuckDB dialect).

The reference SQL states what a report returns in plain set terms, over views named like the
stored tables. Tests run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

T = "0.05000000074505806"


def utc(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


def month(col: str = "event_time") -> str:
    return f"strftime({utc(col)}, '%Y-%m')"


def quarter(col: str = "event_time") -> str:
    return f"(CAST(year({utc(col)}) AS VARCHAR) || '-' || CAST(quarter({utc(col)}) AS VARCHAR))"


def year(col: str = "event_time") -> str:
    return f"CAST(year({utc(col)}) AS VARCHAR)"


def grains(col: str = "event_time") -> str:
    """A lateral list of (grain, period) rows for a timestamp column."""
    return (f"(VALUES ('quarter', {quarter(col)}), ('year', {year(col)})) AS gp(grain, period)")


def prev_period(grain: str = "grain", period: str = "period") -> str:
    return (f"CASE WHEN {grain} = 'quarter' THEN CASE WHEN substr({period}, 6, 1) = '1' "
            f"THEN CAST(CAST(substr({period}, 1, 4) AS INT) - 1 AS VARCHAR) || '-4' "
            f"ELSE substr({period}, 1, 5) || CAST(CAST(substr({period}, 6, 1) AS INT) - 1 AS VARCHAR) END "
            f"ELSE CAST(CAST({period} AS INT) - 1 AS VARCHAR) END")


def change(base: str, keys: list[str], value: str, columns: list[str]) -> str:
    """SELECT of ``columns`` from CTE ``base`` plus change_ratio and change_label on ``value``
    against the key's previous calendar period."""
    on = " AND ".join([f"p.{k} IS NOT DISTINCT FROM c.{k}" for k in keys]
                      + ["p.grain = c.grain", f"p.period = {prev_period('c.grain', 'c.period')}"])
    cols = ", ".join(f"c.{c}" for c in columns)
    v, p = f"CAST(c.{value} AS DOUBLE)", f"CAST(p.{value} AS DOUBLE)"
    ratio = f"({v} - {p}) / {p}"
    return (f"SELECT {cols}, "
            f"CASE WHEN p.grain IS NULL THEN 0.0 WHEN {p} = 0 THEN CASE WHEN {v} = 0 THEN 0.0 END "
            f"ELSE {ratio} END AS change_ratio, "
            f"CASE WHEN p.grain IS NULL THEN '' WHEN {p} = 0 THEN CASE WHEN {v} = 0 THEN '' "
            f"WHEN {v} > 0 THEN 'increased' ELSE 'decreased' END "
            f"WHEN {ratio} >= {T} THEN 'increased' WHEN {ratio} <= -{T} THEN 'decreased' "
            f"ELSE 'flat' END AS change_label "
            f"FROM {base} c LEFT JOIN {base} p ON {on}")


def score(h1: str = "h1", h2: str = "h2", h3: str = "h3", worst: str = "worst") -> str:
    return (f"CAST(greatest(100 - 40 * {h1} - 10 * {h2} - 5 * {h3}, "
            f"CASE {worst} WHEN 1 THEN 0 WHEN 2 THEN 70 ELSE 80 END) AS INTEGER)")


LEVEL_FLAGS = ("max(CASE WHEN level = 1 THEN 1 ELSE 0 END) AS h1, "
               "max(CASE WHEN level = 2 THEN 1 ELSE 0 END) AS h2, "
               "max(CASE WHEN level = 3 THEN 1 ELSE 0 END) AS h3, min(level) AS worst")


def rated_amps(col: str = "rating") -> str:
    return (f"CASE WHEN {col} LIKE '%A' THEN TRY_CAST(substr({col}, 1, length({col}) - 1) "
            f"AS DOUBLE) END")


def rated_kva(col: str = "rating") -> str:
    return (f"CASE WHEN {col} LIKE '%kVA' THEN TRY_CAST(substr({col}, 1, length({col}) - 3) "
            f"AS DOUBLE) END")


def profile(base: str, keys: list[str], top_n: bool = False) -> str:
    """Alarm profile over CTE ``base`` of raised, de-duplicated rows (keys, variable, level)."""
    k = ", ".join(keys)
    extra = ", max(n) AS top_n" if top_n else ""
    extra_col = ", top_n" if top_n else ""
    return (f"pv AS (SELECT {k}, variable, count(*) AS n, "
            f"count(*) FILTER (WHERE level = 1) AS c1, count(*) FILTER (WHERE level = 2) AS c2, "
            f"count(*) FILTER (WHERE level = 3) AS c3 FROM {base} GROUP BY {k}, variable), "
            f"pg AS (SELECT {k}, CAST(sum(c1) AS BIGINT) AS n1, CAST(sum(c2) AS BIGINT) AS n2, "
            f"CAST(sum(c3) AS BIGINT) AS n3, arg_min(variable, (-n, variable)) AS top_variable{extra} "
            f"FROM pv GROUP BY {k}) "
            f"SELECT {k}, n1, n2, n3, n1 + n2 + n3 AS total, "
            f"CASE WHEN n1 + n2 + n3 = 0 THEN 0.0 ELSE n1 / (n1 + n2 + n3) END AS share1, "
            f"CASE WHEN n1 + n2 + n3 = 0 THEN 0.0 ELSE n2 / (n1 + n2 + n3) END AS share2, "
            f"CASE WHEN n1 + n2 + n3 = 0 THEN 0.0 ELSE n3 / (n1 + n2 + n3) END AS share3, "
            f"top_variable{extra_col} FROM pg")
