"""DuckDB SQL fragments shared by several queries."""

from hailyard.queries.defaults import REPORT_PERIOD

COMPLETED_TRIPS_SQL = "(SELECT * FROM trips WHERE status = 'completed')"
DURATION_MINUTES_SQL = "date_sub('minute', start_ts, end_ts)"
SPEED_SQL = f"CASE WHEN {DURATION_MINUTES_SQL} >= 1 THEN (distance_km * 6000)::BIGINT / ({DURATION_MINUTES_SQL} * 100) END"
IN_REPORT_PERIOD_SQL = (
    f"start_ts::DATE BETWEEN DATE '{REPORT_PERIOD[0]}' AND DATE '{REPORT_PERIOD[1]}'"
)

BAND_SQL = """CASE WHEN hour(start_ts) BETWEEN 7 AND 9 OR hour(start_ts) BETWEEN 17 AND 19 THEN 'peak'
               WHEN hour(start_ts) BETWEEN 10 AND 22 THEN 'normal' ELSE 'low' END"""
BAND_FACTOR_SQL = f"(CASE {BAND_SQL} WHEN 'peak' THEN 1.50 WHEN 'normal' THEN 1.00 ELSE 0.80 END)::DECIMAL(3,2)"


def rounded_ratio_sql(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Build SQL that divides an amount by a positive count, rounding half away from zero with integer arithmetic."""
    scaled_dividend = f"(({dividend}) * {100 * 10**scale})::HUGEINT"
    quotient = f"sign({scaled_dividend}) * ((abs({scaled_dividend}) + 50 * ({divisor})) // nullif(100 * ({divisor}), 0))"
    return f"(({quotient})::DECIMAL(18,0) * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def dynamic_fare_sql(factor: str) -> str:
    """Build SQL for a trip's dynamic fare."""
    subtotal = f"round(5.00 + 1.50 * distance_km::DECIMAL(20,2) + 0.20 * {DURATION_MINUTES_SQL}::DECIMAL(20,0), 2)"
    return f"try_cast(round(try_cast({subtotal} AS DECIMAL(10,2)) * {factor}, 2) AS DECIMAL(10,2))"


def next_id_sql(max_id: str, order_by: str, *partition_by: str) -> str:
    """Build SQL for a new id: the current maximum id plus the row number within the window partition."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"coalesce({max_id}, 0) + row_number() OVER ({partition_clause} ORDER BY {order_by})"


def substitute_tables(statement: str, **tables: str) -> str:
    """Wrap the statement in a subquery whose CTEs replace the named tables with the given relations."""
    ctes = ", ".join(
        f"{name} AS (FROM {relation})" for name, relation in tables.items()
    )
    return f"(WITH {ctes} FROM ({statement}))"
