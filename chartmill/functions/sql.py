"""DuckDB SQL equivalents of the column expressions, used in the tests' reference queries."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"
BOILERPLATE_PATTERN = (
    r"(?:this document is confidential|electronically signed by|\[auto-generated\]"
    r"|printed on \p{Nd}{1,2}/\p{Nd}{1,2}/\p{Nd}{4})[^\n]*"
)


def strip_whitespace_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def canonicalize_code_sql(code: str) -> str:
    without_dots = f"replace({code}, '.', '')"
    return f"upper({strip_whitespace_sql(without_dots)})"


def strip_boilerplate_sql(text: str) -> str:
    return f"regexp_replace({text}, '{BOILERPLATE_PATTERN}', '', 'g')"


def collapse_whitespace_sql(text: str) -> str:
    return f"nullif(trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' '), '')"


def clean_text_sql(text: str) -> str:
    return collapse_whitespace_sql(strip_boilerplate_sql(f"lower({text})"))


def parse_date_sql(text: str) -> str:
    pattern = r"(?s)[\t-\r ]*\d{4}(-\d\d?(-\d\d?([T ].*)?)?)?[\t-\r ]*"
    padded_date = rf"regexp_extract({text}, '[\d-]+') || '-1-1'"
    date = rf"regexp_extract({padded_date}, '\d+-\d+-\d+')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({date} AS DATE) END"


def parse_timestamp_sql(text: str) -> str:
    text = f"trim({text}, ' ')"
    timezone_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    pattern = (
        rf"\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d{timezone_pattern}?)?"
    )
    offset_minutes = (
        f"coalesce(try_cast({text}[20:22] AS INT) * 60"
        f" + try_cast({text}[20] || {text}[24:25] AS INT), 0)"
    )
    utc_time = f"try_cast({text}[1:19] AS TIMESTAMP) - to_minutes({offset_minutes})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN timezone('UTC', {utc_time}) END"


def parse_amount_sql(text: str) -> str:
    text = f"trim({text}, ' ')"
    pattern = r"-?\d{1,10}(\.\d\d?)?"
    amount = f"try_cast({text} AS DECIMAL(12, 2))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {amount} END"


def age_at_sql(as_of_date: str, birth_date: str) -> str:
    return f"trunc(({as_of_date} - {birth_date}) / 365)::INT"


def bucket(key: str) -> str:
    high, low = (
        f"(('0x' || md5({key})[{half}])::UBIGINT % 100)" for half in ("1:16", "17:32")
    )
    return f"(({high} * {2**64 % 100} + {low}) % 100)::INT"


def assign_split_sql(key: str, val_start: int = 70, test_start: int = 85) -> str:
    return (
        f"CASE WHEN {bucket(key)} < {val_start} THEN 'train'"
        f" WHEN {bucket(key)} < {test_start} THEN 'val' ELSE 'test' END"
    )


def count_where_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"
