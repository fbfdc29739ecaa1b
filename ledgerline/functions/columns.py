"""Column expressions that standardise source values.

Every helper returns a built-in Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_str() -> Column:
    return F.lit(None).cast("string")


def null_long() -> Column:
    return F.lit(None).cast("long")


def zero() -> Column:
    return F.lit(0).cast("long")


def one() -> Column:
    return F.lit(1)


def try_cast(c: Column | str, dtype: str) -> Column:
    """Cast that gives NULL instead of failing on junk (ANSI mode stays on)."""
    return col(c).try_cast(dtype)


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    t = F.trim(col(c))
    return F.when(F.length(t) > 0, t)


def is_blank(c: Column | str) -> Column:
    """NULL or empty after trimming spaces."""
    return F.coalesce(F.length(F.trim(col(c))) == 0, F.lit(True))


# ---------------------------------------------------------------- phones

def normalize_phone(c: Column | str, dial_code: str = config.DIAL_CODE) -> Column:
    """The vault's phone form: ``+234`` followed by the national number.

    Trim; NULL or blank gives NULL; ``+234…`` is kept; ``234…`` gains ``+``; a
    leading ``0`` becomes ``+234``; anything else gains ``+234``. Idempotent.
    """
    t = F.trim(col(c))
    plus = f"+{dial_code}"
    return (
        F.when(t.isNull() | (F.length(t) == 0), F.lit(None).cast("string"))
        .when(t.startswith(plus), t)
        .when(t.startswith(dial_code), F.concat(F.lit("+"), t))
        .when(t.startswith("0"), F.concat(F.lit(plus), F.substring(t, 2, 1 << 20)))
        .otherwise(F.concat(F.lit(plus), t))
    )


def phone_candidates(c: Column | str, dial_code: str = config.DIAL_CODE) -> Column:
    """Ordered spellings of a phone, the trimmed input first, repeats removed.

    ``+234X`` adds ``X``; ``234X`` adds ``+234X`` and ``X``; ``0X`` adds ``+234X`` and
    ``X``; anything else adds ``+234`` + value. NULL or blank gives an empty array.
    """
    t = F.trim(col(c))
    plus = f"+{dial_code}"
    n = len(dial_code)
    rest_plus = F.substring(t, n + 2, 1 << 20)
    rest_dial = F.substring(t, n + 1, 1 << 20)
    rest_zero = F.substring(t, 2, 1 << 20)
    arr = (
        F.when(t.startswith(plus), F.array(t, rest_plus))
        .when(t.startswith(dial_code), F.array(t, F.concat(F.lit("+"), t), rest_dial))
        .when(t.startswith("0"), F.array(t, F.concat(F.lit(plus), rest_zero), rest_zero))
        .otherwise(F.array(t, F.concat(F.lit(plus), t)))
    )
    cleaned = F.array_distinct(F.filter(arr, lambda x: F.length(x) > 0))
    return F.when(is_blank(t), F.array().cast("array<string>")).otherwise(cleaned)


# ---------------------------------------------------------------- business keys

def format_application_no(app_id: Column | str, number: Column | str,
                          prefix: str = config.KEY_PREFIX) -> Column:
    """``ng`` + tenant padded to 4 + ``-`` + number; blank number gives ``''``; bad tenant 0."""
    num = F.trim(col(number).cast("string"))
    tenant = F.coalesce(try_cast(col(app_id), "long"), F.lit(0))
    tenant = F.when(tenant < 0, F.lit(0)).otherwise(tenant)
    formatted = F.concat(F.lit(prefix), F.format_string("%04d", tenant), F.lit("-"), num)
    return F.when(is_blank(num), F.lit("")).otherwise(formatted)


def format_loan_no(sn: Column | str, period: Column | int = 1, roll: Column | int = 0,
                   prefix: str = config.KEY_PREFIX) -> Column:
    """``ng-`` + core sn + ``-`` + period padded to 2 + roll padded to 3."""
    s = F.trim(col(sn).cast("string"))
    p = F.lit(period) if isinstance(period, int) else col(period)
    r = F.lit(roll) if isinstance(roll, int) else col(roll)
    formatted = F.concat(F.lit(f"{prefix}-"), s, F.lit("-"),
                         F.format_string("%02d", F.coalesce(p, F.lit(0))),
                         F.format_string("%03d", F.coalesce(r, F.lit(0))))
    return F.when(is_blank(s), F.lit("")).otherwise(formatted)


def key_suffix(c: Column | str) -> Column:
    """Text after the last ``-`` (the whole value when there is none)."""
    return F.substring_index(col(c), "-", -1)


def middle_segment(c: Column | str) -> Column:
    """Text between the first and the last ``-``; NULL with fewer than two ``-``."""
    v = col(c)
    dashes = F.length(v) - F.length(F.regexp_replace(v, "-", ""))
    first = F.instr(v, "-")
    last_from_end = F.length(F.substring_index(v, "-", -1))
    start = first + 1
    length = F.length(v) - last_from_end - first - 1
    return F.when(dashes >= 2, v.substr(start, length))


def key_tenant(c: Column | str) -> Column:
    """Digits between ``ng`` (any case) and the first ``-``, as a number; NULL if none."""
    d = F.regexp_extract(col(c), r"(?i)^ng([0-9]+)-", 1)
    return F.when(F.length(d) > 0, try_cast(d, "long"))


# ---------------------------------------------------------------- epochs and dates

def epoch_ms(c: Column | str, threshold: int = config.MS_THRESHOLD) -> Column:
    """Epoch seconds or milliseconds as milliseconds: positive values below the
    threshold are seconds; 0, negative, NULL or junk give 0."""
    n = try_cast(col(c), "long")
    return (
        F.when(n.isNull() | (n <= 0), F.lit(0).cast("long"))
        .when(n < threshold, n * 1000)
        .otherwise(n)
    )


def timestamp_ms(c: Column | str) -> Column:
    """A wall-clock UTC timestamp as epoch milliseconds; NULL gives 0.

    Computed against the NTZ epoch, so the session time zone plays no part.
    """
    ntz = col(c).cast("timestamp_ntz")
    ms = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)
    return F.coalesce(ms.cast("long"), F.lit(0).cast("long"))


def seconds_to_ntz(secs: Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz`` (zone-free)."""
    return F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_date(c: Column | str, tz: str = config.BATCH_TIME_ZONE,
               threshold: int = config.MS_THRESHOLD, none_date: bool = True) -> Column:
    """Calendar date in ``tz`` of an epoch value (seconds, or ms at/above threshold).

    0 or NULL gives 1970-01-01 when ``none_date``, else NULL.
    """
    n = try_cast(col(c), "long")
    secs = F.when(n >= threshold, F.floor(n / 1000)).otherwise(n).cast("long")
    ts = seconds_to_ntz(secs)
    if tz != "UTC":
        ts = F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)
    d = F.to_date(ts)
    if none_date:
        return F.when(n.isNull() | (n == 0), F.to_date(F.lit("1970-01-01"))).otherwise(d)
    return F.when(n.isNotNull() & (n != 0), d)


# ---------------------------------------------------------------- codes

def map_application_status(c: Column | str) -> Column:
    """Market status code -> target status code; other values and NULL pass through."""
    pairs = []
    for k, v in config.APPLICATION_STATUS_MAP.items():
        pairs += [F.lit(k), F.lit(v)]
    m = F.create_map(*pairs)
    s = col(c).cast("int")
    return F.coalesce(F.try_element_at(m, s), s)


def derive_loan_status(plan_status: Column | str, repaid: Column | str) -> Column:
    """Plan status 1 -> 20 when nothing is repaid else 24; 3 -> 23; 4 -> 25; 2 -> 27."""
    s = col(plan_status).cast("int")
    r = F.coalesce(col(repaid).cast("long"), F.lit(0))
    return (
        F.when((s == 1) & (r == 0), F.lit(20))
        .when(s == 1, F.lit(24))
        .when(s == 3, F.lit(23))
        .when(s == 4, F.lit(25))
        .when(s == 2, F.lit(27))
        .otherwise(s)
    )


def utm_source(channel: Column | str) -> Column:
    """Upper-cased, trimmed channel -> organic, facebook, tiktok, google; else NULL."""
    pairs = []
    for k, v in config.CHANNEL_SOURCES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.upper(F.trim(col(channel))))


def campaign_ids(channel: Column | str, google: tuple, facebook: tuple, stream: bool = False):
    """(campaign_id, ad_group_id): Google ids for exact ``GG``, Facebook ids for exact
    ``FB``, else NULL. The stream profile takes the Facebook ids for anything but ``GG``."""
    ch = col(channel)
    gg = ch == "GG"
    fb = F.lit(True) if stream else (ch == "FB")
    out = []
    for g, f in zip(google, facebook):
        out.append(F.when(gg, col(g)).when(fb, col(f)))
    return out


def clamp_zero(c: Column | str, keep_null: bool = True) -> Column:
    """Negative money becomes 0; NULL stays NULL (or becomes 0 when not ``keep_null``)."""
    v = col(c)
    out = F.when(v < 0, F.lit(0).cast("long")).otherwise(v)
    return out if keep_null else F.coalesce(out, F.lit(0).cast("long"))


# ---------------------------------------------------------------- profile text

def clip_trim(c: Column | str, width: int) -> Column:
    """Cut to ``width`` characters, trim spaces, blank becomes NULL."""
    return blank_to_null(F.substring(col(c), 1, width))


def full_name(first: Column, middle: Column, last: Column) -> Column:
    """Non-NULL name parts joined by one space; all NULL gives ''."""
    return F.concat_ws(" ", first, middle, last)


def clean_text(df: DataFrame, limits: dict, blank_only=(), name_parts=None, name_out: str = "full_name",
               clip: bool = True) -> DataFrame:
    """Clip each column of ``limits`` (column -> width) to its width, trim it and turn
    blanks into NULL; ``blank_only`` columns are trimmed and blanked without a
    width; with ``clip=False`` nothing is clipped. ``name_parts`` (cleaned) are
    joined with one space into ``name_out``. One projection for all columns.
    """
    cleaned = {c: (clip_trim(c, w) if clip else blank_to_null(c)) for c, w in limits.items()}
    cleaned.update({c: blank_to_null(c) for c in blank_only})
    out = df.withColumns(cleaned)
    if name_parts:
        out = out.withColumn(name_out, full_name(*[F.col(p) for p in name_parts]))
    return out
