"""Reusable fragments of the reference SQL the tests compare the Spark jobs with.

The fragments are plain SQL text over views named after the tables (the
DuckDB dialect); they restate the rules of the jobs independently of the
DataFrame code.
"""


def norm_phone(x: str) -> str:
    """SQL for the vault's phone form of ``x`` (trim; +234, 234, 0 and bare forms)."""
    t = f"trim({x})"
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN NULL "
            f"WHEN {t} LIKE '+234%' THEN {t} "
            f"WHEN {t} LIKE '234%' THEN '+' || {t} "
            f"WHEN {t} LIKE '0%' THEN '+234' || substring({t}, 2) "
            f"ELSE '+234' || {t} END)")


# Active vault tokens: one per (type, value), the greatest when several.
TOKENS_CTE = ("tok AS (SELECT vt_type, raw_value, max(token) AS token FROM vt_token_cache "
              "WHERE status = 1 AND token IS NOT NULL AND token <> '' GROUP BY vt_type, raw_value)")


def app_no(app_id: str, number: str) -> str:
    """SQL for ``ng`` + tenant padded to 4 + ``-`` + trimmed number ('' when blank)."""
    return (f"(CASE WHEN trim({number}) = '' OR {number} IS NULL THEN '' ELSE "
            f"'ng' || printf('%04d', CASE WHEN {app_id} < 0 OR {app_id} IS NULL THEN 0 ELSE {app_id} END) "
            f"|| '-' || trim({number}) END)")


def epoch_date(x: str) -> str:
    """SQL for the UTC date of epoch seconds (ms at or above 10^12); 0 or NULL -> 1970-01-01."""
    secs = f"(CASE WHEN {x} >= 1000000000000 THEN {x} // 1000 ELSE {x} END)"
    return (f"(CASE WHEN {x} IS NULL OR {x} = 0 THEN DATE '1970-01-01' "
            f"ELSE CAST(make_timestamp(CAST({secs} AS BIGINT) * 1000000) AS DATE) END)")


def epoch_ms(x: str) -> str:
    """SQL for epoch seconds or ms as ms: positive below 10^12 is seconds; else 0."""
    return (f"(CASE WHEN {x} IS NULL OR {x} <= 0 THEN 0 WHEN {x} < 1000000000000 THEN {x} * 1000 "
            f"ELSE {x} END)")


def middle(x: str) -> str:
    """SQL for the text between the first and the last ``-`` (NULL with fewer than two)."""
    return (f"(CASE WHEN length({x}) - length(replace({x}, '-', '')) >= 2 THEN "
            f"substring({x}, strpos({x}, '-') + 1, length({x}) - strpos({x}, '-') - "
            f"length(string_split({x}, '-')[-1]) - 1) END)")


def suffix(x: str) -> str:
    """SQL for the text after the last ``-`` (the whole value when there is none)."""
    return f"(string_split({x}, '-')[-1])"


def latest(table: str, key: str, order: str) -> str:
    """SQL for the row with the greatest ``order`` per ``key``."""
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {order}) AS _rn FROM {table}) WHERE _rn = 1)")
