"""Column-level price arithmetic, signals and keys.

All rounding is half away from zero (Spark's ``round`` on decimals and
doubles).  Ratios are computed in exact decimal arithmetic and rounded once;
integer literals are cast to narrow decimals so the intermediate precision
stays below 38 digits and no scale is lost before the final rounding.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebars.schema import DEC2, PRICE



def _hundred() -> Column:
    """The literal 100 as a narrow decimal, so ratios stay exact."""
    return F.lit(100).cast("decimal(3,0)")

# Accepted values of the categorical columns.
DIRECTIONS = ("UP", "DOWN", "FLAT")
RSI_SIGNALS = ("OVERBOUGHT", "OVERSOLD", "NEUTRAL")
SMA_POSITIONS = ("ABOVE_SMA", "BELOW_SMA", "AT_SMA")
VOLUME_SIGNALS = ("HIGH_VOLUME", "LOW_VOLUME", "NORMAL_VOLUME")


def to_price(value: Column) -> Column:
    """Round a number half away from zero to 4 decimals as decimal(12,4).

    NULL when the value is NULL, NaN, infinite or does not fit.
    """
    return value.try_cast(PRICE)


def daily_range(high: Column, low: Column) -> Column:
    return high - low


def daily_change(close: Column, open_: Column) -> Column:
    return close - open_


def price_direction(close: Column, open_: Column) -> Column:
    """UP / DOWN / FLAT; a NULL open compares as unknown and gives FLAT."""
    return (
        F.when(close > open_, F.lit("UP"))
        .when(close < open_, F.lit("DOWN"))
        .otherwise(F.lit("FLAT"))
    )


def pct_change(change: Column, prev_close: Column) -> Column:
    """Percent change against the previous close, NULL unless it is > 0."""
    return F.when(
        prev_close > 0, F.round(change * _hundred() / prev_close, 2)
    ).cast(DEC2)


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """Mean of a decimal column from its sum and count, rounded once.

    ``avg`` on decimals keeps only 4 extra digits before the final rounding;
    dividing the exact sum by the count keeps 20, so long histories round
    correctly too.
    """
    return F.round(total / count.cast("decimal(20,0)"), scale)


def percent(part: Column, whole: Column) -> Column:
    """Percentage of two counts, rounded half away from zero to 2 decimals.

    Divided as decimals: 23 of 160 is 14.375 and gives 14.38, where a double
    falls just below the tie.
    """
    return exact_mean((part * 100).cast("decimal(20,0)"), whole, 2).cast("double")


def whole_mean(total: Column, count: Column) -> Column:
    """Mean of an integer column rounded to a whole number, as double."""
    return F.round(total.cast("decimal(38,0)") / count.cast("decimal(20,0)"), 0).cast("double")


def in_units(value: Column, digits: int) -> Column:
    """A decimal with ``digits`` decimals as a whole number of its last digit."""
    return (value * F.lit(10**digits).cast("decimal(5,0)")).cast("bigint")


def from_units(units: Column, digits: int) -> Column:
    """The decimal that ``in_units`` made a whole number of, up to 18 digits before the point."""
    wide = units.cast("decimal(20,0)") * F.lit(f"{10**-digits:.{digits}f}").cast(f"decimal({digits},{digits})")
    return wide.cast(f"decimal(22,{digits})")


def square_parts(units: Column) -> dict[str, Column]:
    """Columns whose sums give the sum of the squares of ``units``, which lie
    between 0 and 2^40.  Sums of over a million of them still fit a bigint."""
    high, low = F.shiftright(units, 20), units.bitwiseAND(F.lit(2**20 - 1))
    return {"square_high": high * high, "square_mixed": high * low, "square_low": low * low}


def sum_of_squares(total: Callable[[str], Column]) -> Column:
    """The exact sum of squares from the ``total`` of each of ``square_parts``."""
    part = lambda name, weight: total(name).cast("decimal(19,0)") * F.lit(weight).cast("decimal(13,0)")
    return (part("square_high", 2**40) + part("square_mixed", 2**21) + part("square_low", 1)).cast("decimal(38,0)")


def square(units: Column) -> Column:
    """The exact square of a whole number."""
    wide = units.cast("decimal(18,0)")
    return wide * wide


def stddev(count: Column, total: Column, squares: Column, digits: int) -> Column:
    """Sample standard deviation rounded half away from zero to 2 decimals, from
    the count, sum and sum of squares of values in units of their last digit.

    With s the deviation, (2s)^2 n (n - 1) is a whole number of squared units.
    A root in doubles only guesses the rounded value; comparing squares with
    those of the two nearest ties settles it.  NULL for fewer than two values.
    """
    n = count.cast("decimal(10,0)")
    pairs = n * (n - F.lit(1).cast("decimal(1,0)"))
    spread = n * squares - square(total)
    root = F.sqrt(spread.cast("double") / F.nullif(pairs.cast("double"), F.lit(0.0)))
    guess = F.round(root / 10 ** (digits - 2)).cast("bigint")
    doubled = spread * F.lit(4).cast("decimal(1,0)")
    tie = lambda value: square(2 * value + 1) * pairs * F.lit(10 ** (2 * digits - 4)).cast("decimal(5,0)")
    up = F.when(doubled >= tie(guess), 1).otherwise(0)
    down = F.when((guess > 0) & (doubled < tie(guess - 1)), 1).otherwise(0)
    cents = (guess + up - down).cast("decimal(18,0)")
    return F.when(count > 1, cents / F.lit(100).cast("decimal(3,0)")).cast(DEC2)


def rsi(gain_sum: Column, loss_sum: Column) -> Column:
    """Relative strength index from frame sums of gains and losses.

    100 - 100 / (1 + avg_gain / avg_loss) equals 100 * gain / (gain + loss)
    because both averages share the frame length; 100 when there is no loss.
    """
    g = gain_sum.cast("decimal(18,4)")
    total = (gain_sum + loss_sum).cast("decimal(18,4)")
    return (
        F.when(loss_sum == 0, F.lit(100))
        .otherwise(F.round(g * _hundred() / total, 2))
        .cast(DEC2)
    )


def price_vs_sma(close: Column, sma: Column) -> Column:
    return (
        F.when(close > sma, F.lit("ABOVE_SMA"))
        .when(close < sma, F.lit("BELOW_SMA"))
        .otherwise(F.lit("AT_SMA"))
    )


def volume_signal(volume: Column, volume_sma: Column) -> Column:
    """Strict bounds at 1.5x and 0.5x the rounded 14-bar mean volume."""
    return (
        F.when(volume > volume_sma * 1.5, F.lit("HIGH_VOLUME"))
        .when(volume < volume_sma * 0.5, F.lit("LOW_VOLUME"))
        .otherwise(F.lit("NORMAL_VOLUME"))
    )


def rsi_signal(rsi_value: Column) -> Column:
    """Inclusive bounds at 70 and 30; a NULL RSI is NEUTRAL."""
    return (
        F.when(rsi_value >= 70, F.lit("OVERBOUGHT"))
        .when(rsi_value <= 30, F.lit("OVERSOLD"))
        .otherwise(F.lit("NEUTRAL"))
    )


def price_position(close: Column, high_n: Column, low_n: Column) -> Column:
    """Close within the trailing high-low range in percent, not clamped."""
    return (
        F.when(high_n == low_n, F.lit(50))
        .otherwise(F.round((close - low_n) * _hundred() / (high_n - low_n), 2))
        .cast(DEC2)
    )


def surrogate_key(symbol: Column, date: Column) -> Column:
    """MD5 hex of 'symbol-yyyy-MM-dd'; the date part has a fixed width, so
    two rows share a key exactly when they share (symbol, date)."""
    return F.md5(F.concat(symbol, F.lit("-"), F.date_format(date, "yyyy-MM-dd")))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# Reference SQL (DuckDB dialect) for the surrogate key of each staged bar.
SURROGATE_KEY_SQL = """
SELECT symbol, date, md5(symbol || '-' || strftime(date, '%Y-%m-%d')) AS stock_price_key
FROM daily_bars
WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0
"""
