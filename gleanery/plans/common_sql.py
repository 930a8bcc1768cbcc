"""DuckDB SQL expression builders shared across query groups."""

_DECIMAL_NUMBER = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def parse_decimal(text: str) -> str:
    """Build SQL that parses a string as a finite decimal number, or null if invalid."""
    number = f"TRY_CAST(trim({text}) AS DOUBLE)"
    is_decimal = f"regexp_full_match({text}, '{_DECIMAL_NUMBER}')"
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END"


def parse_unix_seconds(text: str) -> str:
    """Build SQL that parses a string of 1 to 10 digits as Unix seconds, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,10}}') THEN {text}::BIGINT END"
    )


def words(text: str) -> str:
    """Build SQL that tokenizes text on space, tab, line feed, carriage return and form feed."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f]+')"


def terms_after(prefix_expr: str, line: str = "line") -> str:
    """Build SQL that extracts the terms following a prefix, given as a SQL expression."""
    return f"regexp_extract_all(lower({line}), {prefix_expr} || ' ([a-z'',.?!#]+)', 1)"


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def floor_time(timestamp: str, interval_seconds: int) -> str:
    """Build SQL that rounds a timestamp down to the start of its UTC time bucket."""
    return f"time_bucket(INTERVAL {interval_seconds} SECOND, {to_utc(timestamp)})"
