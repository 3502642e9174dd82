"""Raw bar table: typed load of the extract, contract checks and filters.

The load judges every record on its own, so it is a single narrow (map-only)
stage over the feed; only the checks that look at a whole key (duplicates)
shuffle, and they shuffle on (symbol, date), which has no hot values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.functions import parse

PRICE_FIELDS = ("open", "high", "low", "close")
# Order in which the fields of a record are judged.
FIELD_ORDER = PRICE_FIELDS + ("volume",)
KEY = ["symbol", "date"]

REJECTS = [
    ("symbol", "string"),
    ("date", "string"),
    ("field", "string"),
    ("reason", "string"),
    ("raw_value", "string"),
]

LOAD_REPORT = [
    ("outcome", "string"),
    ("field", "string"),
    ("reason", "string"),
    ("records", "bigint"),
]

REFUSED = schema.RAW_BARS + [("reason", "string")]


class LoadError(RuntimeError):
    """The load is refused as a whole; the raw table is left unchanged."""


def judged(feed: DataFrame) -> DataFrame:
    """Feed records with typed values, the first failing field and its reason.

    Adds ``date_value``, one ``<field>_value`` per numeric field, ``field``,
    ``reason`` and ``raw_value`` (all NULL for a good record).
    """
    c = F.col
    values = {f"{f}_value": parse.price_value(c(f)) for f in PRICE_FIELDS}
    values["volume_value"] = parse.volume_value(c("volume"))
    values["date_value"] = parse.date_value(c("date"))
    typed = feed.withColumns(values)
    reasons = [
        (f, parse.failure_reason(c(f), c(f"{f}_value"),
                                 parse.INTEGER_FORM if f == "volume" else parse.PRICE_FORM))
        for f in FIELD_ORDER
    ]
    field = F.coalesce(*[F.when(r.isNotNull(), F.lit(f)) for f, r in reasons])
    reason = F.coalesce(*[r for _, r in reasons])
    raw = F.coalesce(*[F.when(field == f, c(f)) for f in FIELD_ORDER])
    return typed.withColumns({"field": field, "reason": reason, "raw_value": raw})


def good_bars(checked: DataFrame) -> DataFrame:
    """Records whose five numeric fields parse, as raw bar rows."""
    c = F.col
    return checked.filter(c("reason").isNull()).select(
        c("symbol"),
        c("date_value").alias("date"),
        *[c(f"{f}_value").alias(f) for f in ("open", "close", "high", "low")],
        c("volume_value").alias("volume"),
    )


def rejected(checked: DataFrame) -> DataFrame:
    """Refused records with the first failing field, reason and raw text."""
    return schema.conform(checked.filter(F.col("reason").isNotNull()), REJECTS)


def load_counts(checked: DataFrame) -> DataFrame:
    """Record counts per outcome (loaded, or rejected per field and reason)."""
    c = F.col
    outcome = F.when(c("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    return schema.conform(
        checked.groupBy(outcome.alias("outcome"), "field", "reason").agg(
            F.count(F.lit(1)).alias("records")
        ),
        LOAD_REPORT,
    )


def with_totals(checked: DataFrame) -> tuple[DataFrame, Observation]:
    """``checked`` for writing, and the counts that ``require_loadable`` needs,
    which are known once it is written."""
    c, seen = F.col, Observation()
    return checked.observe(
        seen,
        F.count_if(c("symbol").isNull()).alias("no_symbol"),
        F.count_if(c("date_value").isNull()).alias("bad_date"),
        F.count_if(c("reason").isNull()).alias("good"),
    ), seen


def require_loadable(row: dict[str, int]) -> None:
    """Refuse the whole load on a NULL symbol, a bad date, or no good record."""
    if row["no_symbol"]:
        raise LoadError(f"{row['no_symbol']} feed records have no symbol")
    if row["bad_date"]:
        raise LoadError(f"{row['bad_date']} feed records have no valid yyyy-MM-dd date")
    if not row["good"]:
        raise LoadError("no feed record survives typing")


# --- contract of the stored raw table ----------------------------------------

SCHEMA_CHECK = [
    ("column_name", "string"),
    ("rule", "string"),
    ("failing_rows", "bigint"),
    ("passed", "boolean"),
]


def require_declared_types(raw: DataFrame) -> None:
    """Fail when a raw column is missing or has another type than declared."""
    actual = {f.name: f.dataType for f in raw.schema.fields}
    for name, type_name in schema.RAW_BARS:
        want = schema.data_type(type_name)
        if name not in actual:
            raise LoadError(f"raw table has no column {name}")
        if actual[name] != want:
            raise LoadError(f"raw column {name} is {actual[name].simpleString()}, declared {type_name}")


def raw_schema_check(raw: DataFrame) -> DataFrame:
    """Eight rule rows (NULLs per column, symbol length) from one pass."""
    require_declared_types(raw)
    c = F.col
    counts = [
        F.count_if(c(name).isNull()).alias(f"not_null:{name}") for name, _ in schema.RAW_BARS
    ] + [F.count_if(F.char_length("symbol") > 20).alias("max_length_20:symbol")]
    row = raw.agg(*counts)
    stacked = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k.split(":")[1]).alias("column_name"),
                        F.lit(k.split(":")[0]).alias("rule"),
                        c(f"`{k}`").cast("bigint").alias("failing_rows"),
                    )
                    for k in row.columns
                ]
            )
        ).alias("r")
    ).select("r.*")
    return schema.conform(stacked.withColumn("passed", c("failing_rows") == 0), SCHEMA_CHECK)


def enforce_raw_schema(raw: DataFrame) -> None:
    """Refuse the load when any rule of the raw contract fails."""
    failing = raw_schema_check(raw).filter(~F.col("passed")).collect()
    if failing:
        broken = ", ".join(f"{r['rule']}({r['column_name']})={r['failing_rows']}" for r in failing)
        raise LoadError(f"raw table breaks its contract: {broken}")


DUP_KEYS = [
    ("symbol", "string"),
    ("date", "date"),
    ("row_count", "bigint"),
    ("distinct_versions", "bigint"),
]


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys held by two or more rows, with their number of distinct versions.

    Versions are full rows compared NULL-equal (a struct in a distinct
    count groups NULL fields together).
    """
    c = F.col
    row = F.struct(*[c(n) for n, _ in schema.RAW_BARS])
    out = (
        raw.filter(c("symbol").isNotNull() & c("date").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(row).alias("distinct_versions"))
        .filter(c("row_count") > 1)
    )
    return schema.conform(out, DUP_KEYS)


def without_repeated_keys(raw: DataFrame) -> DataFrame:
    """Drop every row of a (symbol, date) held by more than one row."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    return raw.withColumn("_n", n).filter(F.col("_n") == 1).drop("_n")


def backfill_split(raw: DataFrame) -> DataFrame:
    """Raw rows with the reason each is refused (NULL when accepted).

    Reasons in order of precedence: null_column, symbol_too_long,
    duplicate_key.  A key held by several rows refuses all of them.
    """
    c = F.col
    any_null = F.lit(False)
    for name, _ in schema.RAW_BARS:
        any_null = any_null | c(name).isNull()
    key_rows = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    return raw.withColumn("_n", key_rows).withColumn(
        "reason",
        F.when(any_null, F.lit("null_column"))
        .when(F.char_length("symbol") > 20, F.lit("symbol_too_long"))
        .when(c("_n") > 1, F.lit("duplicate_key")),
    ).drop("_n")


# --- calendar filters ----------------------------------------------------------

def weekdays_only(bars: DataFrame, column: str = "date") -> DataFrame:
    """Bars dated Monday to Friday (``weekday`` is 0 on Monday)."""
    return bars.filter(F.weekday(F.col(column)) < 5)


def lookback(bars: DataFrame, run_date: dt.date | str, days: int = 180, column: str = "date") -> DataFrame:
    """Bars dated from run_date - days to run_date - 1 day, inclusive."""
    run = F.lit(run_date).cast("date") if isinstance(run_date, str) else F.lit(run_date)
    d = F.col(column)
    return bars.filter((d >= F.date_sub(run, days)) & (d <= F.date_sub(run, 1)))



# Reference SQL (DuckDB dialect) for the raw-table checks and calendar filters.
DUPLICATE_KEYS_SQL = """
SELECT symbol, date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT {'o': open, 'c': close, 'h': high, 'l': low, 'v': volume}) AS BIGINT)
         AS distinct_versions
FROM daily_bars
WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date
HAVING count(*) > 1
"""

WEEKDAY_BARS_SQL = """
SELECT symbol, date, open, close, high, low, volume
FROM daily_bars
WHERE isodow(date) <= 5
"""

LOOKBACK_BARS_SQL = """
SELECT symbol, date, open, close, high, low, volume
FROM daily_bars
WHERE date BETWEEN DATE '2025-12-31' - INTERVAL 180 DAY AND DATE '2025-12-31' - INTERVAL 1 DAY
"""
