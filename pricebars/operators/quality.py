"""Declared data checks over the built layers.

A check counts failing rows (or failing distinct values); zero means it
passes.  All row-level checks of one table (not-null, expressions
and the three row assertions) are evaluated in a single
aggregate pass over that table; each uniqueness check is one ``groupBy`` on
its column.  Only one small row per table reaches the result, so the report
costs one scan per table plus one shuffle per key check.

For a layer that is being written, ``counted`` takes the same counts along with
the write, and the report does not read the layer again for them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.functions import prices

REPORT = [
    ("check_name", "string"),
    ("table_name", "string"),
    ("column_name", "string"),
    ("failing_rows", "bigint"),
    ("passed", "boolean"),
]

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED = "accepted_values"
EXPRESSION = "expression_is_true"

#: Tables with one row for each symbol or date and one key: they have so few rows
#: that the check of the key can carry the counts of all others along.
MARTS = ("agg_stock_summary", "agg_daily_market")


@dataclass(frozen=True)
class Check:
    """One declared check.

    ``kind`` is not_null, unique, accepted_values, expression_is_true or
    rows.  For ``expression_is_true`` the predicate must hold (unknown is not
    a failure); for ``rows`` the predicate selects failing rows.
    """

    name: str
    table: str
    column: str | None
    kind: str
    predicate: Callable[[], Column] | None = None
    values: tuple[str, ...] = field(default_factory=tuple)


def _not_null(table: str, columns: list[str]) -> list[Check]:
    return [Check(NOT_NULL, table, c, NOT_NULL) for c in columns]


OHLCV = ["symbol", "date", "open", "high", "low", "close", "volume"]


def high_below_low() -> Column:
    return F.col("high") < F.col("low")


def close_outside_range() -> Column:
    c = F.col
    return F.coalesce(c("close") < c("low"), F.lit(False)) | F.coalesce(c("close") > c("high"), F.lit(False))


def rsi_out_of_range() -> Column:
    r = F.col("rsi_14")
    return r.isNotNull() & ((r < 0) | (r > 100))


DECLARED: list[Check] = (
    _not_null("stock_price", OHLCV)
    + _not_null("stg_stock_price", OHLCV)
    + _not_null("int_stock_indicators", ["symbol", "date", "close"])
    + _not_null(
        "fct_stock_price",
        ["stock_price_key", "symbol", "date", "open", "high", "low", "close", "volume", "loaded_at"],
    )
    + _not_null("agg_stock_summary", ["symbol", "first_date", "last_date", "trading_days", "refreshed_at"])
    + _not_null("agg_daily_market", ["date", "symbol_count", "loaded_at"])
    + [
        Check(UNIQUE, "fct_stock_price", "stock_price_key", UNIQUE),
        Check(UNIQUE, "agg_stock_summary", "symbol", UNIQUE),
        Check(UNIQUE, "agg_daily_market", "date", UNIQUE),
        Check(ACCEPTED, "stg_stock_price", "price_direction", ACCEPTED, values=prices.DIRECTIONS),
        Check(ACCEPTED, "fct_stock_price", "price_direction", ACCEPTED, values=prices.DIRECTIONS),
        Check(ACCEPTED, "fct_stock_price", "rsi_signal", ACCEPTED, values=prices.RSI_SIGNALS),
        Check(ACCEPTED, "fct_stock_price", "price_vs_sma_14", ACCEPTED, values=prices.SMA_POSITIONS),
        Check(ACCEPTED, "fct_stock_price", "volume_signal", ACCEPTED, values=prices.VOLUME_SIGNALS),
        Check(EXPRESSION, "stg_stock_price", "close", EXPRESSION, lambda: F.col("close") > 0),
        Check(EXPRESSION, "agg_stock_summary", "trading_days", EXPRESSION, lambda: F.col("trading_days") > 0),
        Check("assert_high_gte_low", "stg_stock_price", None, "rows", high_below_low),
        Check("assert_close_within_range", "stg_stock_price", None, "rows", close_outside_range),
        Check("assert_rsi_in_valid_range", "fct_stock_price", "rsi_14", "rows", rsi_out_of_range),
    ]
)


def _row_measure(check: Check) -> Column:
    """Aggregate counting the failures of a row-level check."""
    c = F.col(check.column) if check.column else None
    if check.kind == NOT_NULL:
        return F.count_if(c.isNull())
    if check.kind == EXPRESSION:
        return F.count_if(~check.predicate())
    if check.kind == "rows":
        return F.count_if(check.predicate())
    if check.kind == ACCEPTED:
        return F.count_if(~c.isin(*check.values))
    raise ValueError(f"not a row-level check: {check.kind}")


def _row_checks(table: str) -> list[Check]:
    return [ch for ch in DECLARED if ch.table == table and ch.kind != UNIQUE]


def counted(layer: DataFrame, table: str) -> tuple[DataFrame, Observation]:
    """``layer`` for writing, and the failures of its declared row-level checks,
    which are known once it is written.

    Counting happens in the tasks that write, whose results Spark takes once
    even if a lost executor makes it repeat them.
    """
    seen = Observation()
    return layer.observe(seen, *[_row_measure(ch).alias(f"m{i}") for i, ch in enumerate(_row_checks(table))]), seen


def _stack(one_row: DataFrame, checks: list[Check]) -> DataFrame:
    return one_row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(ch.name).alias("check_name"),
                        F.lit(ch.table).alias("table_name"),
                        F.lit(ch.column).cast("string").alias("column_name"),
                        F.col(f"m{i}").cast("bigint").alias("failing_rows"),
                    )
                    for i, ch in enumerate(checks)
                ]
            )
        ).alias("r")
    ).select("r.*")


def _unique_failures(table: DataFrame, check: Check) -> DataFrame:
    c = F.col(check.column)
    repeated = table.filter(c.isNotNull()).groupBy(c).count().filter(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("m0"))


def _accepted_failures(table: DataFrame, checks: list[Check]) -> DataFrame:
    """Distinct values outside each check's list, counted over offending rows only."""
    c = lambda ch: F.col(ch.column)
    values = [F.struct(F.lit(i).alias("i"), F.when(~c(ch).isin(*ch.values), c(ch)).alias("value")) for i, ch in enumerate(checks)]
    wrong = table.select(F.explode(F.filter(F.array(*values), lambda v: v["value"].isNotNull())).alias("v")).select("v.*").distinct()
    return wrong.agg(*[F.count_if(F.col("i") == i).alias(f"m{i}") for i in range(len(checks))])


def run_checks(layers: dict[str, DataFrame], checks: list[Check] = DECLARED, seen: dict[str, Observation] | None = None) -> DataFrame:
    """Report with one row per check: failing count and pass flag.

    ``seen`` has what ``counted`` gave for the layers that were just written.
    Of a column with other than accepted values the distinct ones count, so
    such a column is read even then.
    """
    known: dict[Check, int] = {}
    for table, counts in (seen or {}).items():
        found = counts.get
        known |= {ch: found[f"m{i}"] for i, ch in enumerate(_row_checks(table)) if ch.kind != ACCEPTED or not found[f"m{i}"]}
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    accepted: dict[str, list[Check]] = {}
    for ch in checks:
        if ch.kind == UNIQUE:
            parts.append(_stack(_unique_failures(layers[ch.table], ch), [ch]))
        elif ch not in known:
            (accepted if ch.kind == ACCEPTED else by_table).setdefault(ch.table, []).append(ch)
    parts += [_stack(_accepted_failures(layers[table], chs), chs) for table, chs in accepted.items()]
    for table, chs in by_table.items():
        one_row = layers[table].agg(*[_row_measure(ch).alias(f"m{i}") for i, ch in enumerate(chs)])
        parts.append(_stack(one_row, chs))
    if rows := [(ch.name, ch.table, ch.column, known[ch]) for ch in checks if ch in known]:
        spark = next(iter(layers.values())).sparkSession
        parts.append(spark.createDataFrame(rows, schema.struct_type(REPORT[:4])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return schema.conform(out.withColumn("passed", F.col("failing_rows") == 0), REPORT)


def faults(layer: DataFrame, table: str, month: Column, *more: str) -> DataFrame:
    """Failures of the declared checks of a table, counted for each ``month``.

    ``more`` names other tables whose checked columns ``layer`` has in the same
    rows.  Rows (month, check, value, failing), ``check`` being the place in
    ``DECLARED``; those of a check without a value add up.  Of a column with other
    than accepted values each such value has rows of its own, as it may occur in
    several months but counts once.  Repeated values of a key are found within a month.
    """
    c = F.col
    # Derived first: the check of a key regroups the rows.
    rows, declared = layer.withColumn("month", month), [(i, ch) for i, ch in enumerate(DECLARED) if ch.table in (table, *more)]
    of = lambda *kinds: [(i, ch) for i, ch in declared if ch.kind in kinds]
    cell = lambda i, value, failing: F.struct(F.lit(i).alias("check"), value.cast("string").alias("value"), failing.cast("long").alias("failing"))
    plain, accepted, unique = of(NOT_NULL, EXPRESSION, "rows"), of(ACCEPTED), of(UNIQUE)
    # Only other than accepted values make groups of their own, so one pass serves all checks of rows.
    groups = [F.when(~c(ch.column).isin(*ch.values), c(ch.column)).alias(f"m{i}") for i, ch in accepted]
    cells = [cell(i, F.lit(None), c(f"m{i}")) for i, _ in plain] + [cell(i, c(f"m{i}"), c(f"m{i}").isNotNull()) for i, _ in accepted]
    if table in MARTS:
        groups += [c(ch.column).alias(f"m{i}") for i, ch in unique]
        cells += [cell(i, F.lit(None), c(f"m{i}").isNotNull() & (c("n") > 1)) for i, _ in unique]
    counts = rows.groupBy("month", *groups).agg(F.count(F.lit(1)).alias("n"), *[_row_measure(ch).alias(f"m{i}") for i, ch in plain])
    out = counts.select("month", F.explode(F.array(*cells)).alias("f"))
    for i, ch in unique if table not in MARTS else []:
        repeated = rows.filter(c(ch.column).isNotNull()).groupBy("month", c(ch.column).alias("key")).count().filter("count > 1")
        out = out.unionByName(repeated.groupBy("month").count().select("month", cell(i, F.lit(None), c("count")).alias("f")))
    return out.select("month", "f.*").filter("failing > 0")


def report_of(spark: SparkSession, found: list[DataFrame]) -> DataFrame:
    """The report of all declared checks from stored ``faults``."""
    declared = spark.createDataFrame([(i, ch.name, ch.table, ch.column) for i, ch in enumerate(DECLARED)], "check int, check_name string, table_name string, column_name string")
    total = spark.createDataFrame([], "check int, value string, failing bigint")
    for rows in found:
        total = total.unionByName(rows.select("check", "value", "failing"))
    once = total.groupBy("check", "value").agg(F.when(F.col("value").isNull(), F.sum("failing")).otherwise(1).alias("failing"))
    joined = declared.join(once.groupBy("check").agg(F.sum("failing").alias("failing")), "check", "left")
    failing = F.coalesce("failing", F.lit(0))
    return schema.conform(joined.withColumns({"failing_rows": failing, "passed": failing == 0}), REPORT)


def checks_of(kind: str) -> list[Check]:
    return [c for c in DECLARED if c.kind == kind]


def failing_rows(df: DataFrame, predicate: Column, columns: list[str]) -> DataFrame:
    """Rows a row-level check rejects, with the given columns."""
    return df.filter(predicate).select(*columns)


class CheckFailed(RuntimeError):
    """At least one data check failed."""


def failed_count(report: DataFrame) -> int:
    return report.filter(~F.col("passed")).count()


LAYER_SCHEMA = [
    ("table_name", "string"),
    ("position", "int"),
    ("column_name", "string"),
    ("declared_type", "string"),
    ("matches", "boolean"),
]


def layer_schema_rows(built: dict[str, DataFrame]) -> list[tuple]:
    """Declared columns of each layer against its built schema.

    Reads only the schemas (no data): one row per declared column, plus a
    failing row for every extra built column.
    """
    rows = []
    for table, declared in schema.LAYERS.items():
        actual = [(f.name, f.dataType) for f in built[table].schema.fields]
        for i, (name, type_name) in enumerate(declared):
            ok = i < len(actual) and actual[i][0] == name and actual[i][1] == schema.data_type(type_name)
            rows.append((table, i + 1, name, type_name, ok))
        for i in range(len(declared), len(actual)):
            rows.append((table, i + 1, actual[i][0], None, False))
    return rows


def layer_schema_report(spark, built: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame(layer_schema_rows(built), schema.struct_type(LAYER_SCHEMA))


class LayerSchemaError(CheckFailed):
    """A built layer does not have its declared columns."""


def require_layer_schemas(built: dict[str, DataFrame]) -> None:
    """Stop at the first layer whose columns, order or types differ."""
    rows = layer_schema_rows(built)
    for table in schema.LAYERS:
        bad = [r for r in rows if r[0] == table and not r[4]]
        if bad:
            raise LayerSchemaError(f"layer {table} does not match its declared columns: {bad}")


# Reference SQL (DuckDB dialect) for the two row-level checks on staged bars.
HIGH_BELOW_LOW_SQL = """
SELECT symbol, date, high, low
FROM daily_bars
WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0 AND high < low
"""

CLOSE_OUTSIDE_RANGE_SQL = """
SELECT symbol, date, high, low, close
FROM daily_bars
WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0
  AND (coalesce(close < low, false) OR coalesce(close > high, false))
"""
