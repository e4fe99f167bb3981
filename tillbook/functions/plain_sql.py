"""DuckDB equivalents of this package's parsing and ratio expressions.

Each package's `plain_sql` module is a reference implementation of its reports, written for
simplicity rather than scale. The tests compare the Spark jobs against those queries.
"""

_DECIMAL_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_INTEGER_PATTERN = r"\s*[+-]?\d+\s*"
_TIMESTAMP_PATTERN = r"^\s*(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?)(Z|[+-]\d\d:\d\d)?\s*$"


def decimal(text: str) -> str:
    validated = f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') THEN trim({text}) END"
    return f"try_cast({validated} AS DECIMAL(18,4))"


def amount(text: str) -> str:
    return f"coalesce({decimal(text)}, 0)::DECIMAL(28,4)"


def integer(text: str, kind: str = "INTEGER") -> str:
    return f"try_cast(CASE WHEN regexp_full_match({text}, '{_INTEGER_PATTERN}') THEN {text} END AS {kind})"


def time(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '{_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP)"


def business_date(timestamp: str) -> str:
    return f"({timestamp} - INTERVAL 6 HOUR)::DATE"


def month(day: str) -> str:
    return f"date_trunc('month', {day})::DATE"


def json_or_null(text: str, kind: str) -> str:
    """Build SQL that returns `text` if it is JSON of type `kind` (ARRAY or OBJECT), else null."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = '{kind}' THEN {text} END"


def elements(text: str) -> str:
    return f"json_extract({json_or_null(text, 'ARRAY')}, '$[*]')"


def json_field(name: str, json_expr: str = "element") -> str:
    return f"json_extract_string({json_expr}, '$.{name}')"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a two-decimal ratio using integer math; 0 unless the denominator is positive."""
    dividend, divisor = map(
        "(({})::DECIMAL(32,4) * 10000)::HUGEINT".format, (numerator, denominator)
    )
    cents = (
        f"sign({dividend}) * ((200 * abs({dividend}) + {divisor}) // (2 * {divisor}))"
    )
    return (
        f"(CASE WHEN ({denominator}) > 0 THEN {cents} ELSE 0 END)::DECIMAL(28,0) * 0.01"
    )


def newest(relation: str, key: str, version_order: str = "") -> str:
    """Build a subquery that keeps the latest row per key, sorting by `version_order` first."""
    return f"""(
        SELECT * EXCLUDE (place) FROM (
            SELECT *, row_number() OVER () AS place FROM (
                SELECT * FROM {relation}
                ORDER BY {version_order} _airbyte_extracted_at DESC, COLUMNS(*) DESC NULLS LAST))
        QUALIFY place = min(place) OVER (PARTITION BY {key}))"""
