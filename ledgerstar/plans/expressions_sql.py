"""DuckDB expressions that the ``*_sql`` modules share. Most restate their namesake in ``functions``."""

WHITESPACE_PATTERN = r"[\s\x{0B}\x{85}\p{Z}]"
NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def collapse_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text(text: str) -> str:
    return f"nullif({collapse_whitespace(text)}, '')"


def to_code(text: str) -> str:
    joined = f"regexp_replace(strip_accents(upper({text})), '[^A-Z0-9]+', '_', 'g')"
    return f"rtrim(substr(trim({joined}, '_'), 1, 30), '_')"


def trade_name(text: str) -> str:
    name = (
        f"regexp_replace(upper({collapse_whitespace(text)}), ',? ?EN LIQUIDACION$', '')"
    )
    name = f"regexp_replace({name}, '^((BP|BANCO) ){{1,2}}', '')"
    # Without look-around, a match uses up the character before the next one, hence two passes.
    for _ in range(2):
        name = rf"regexp_replace({name}, '(^|[^\pL\pN_])S\. ?A\.?( |,|$)', '\1\2', 'g')"
    return f"trim(replace({collapse_whitespace(name)}, ' ,', ','), ' ,')"


def number(text: str, data_type: str = "DECIMAL(20,2)") -> str:
    is_number = f"regexp_full_match({text}, '{NUMBER_PATTERN}') AND isfinite(TRY_CAST({text} AS DOUBLE))"
    return f"CASE WHEN {is_number} THEN TRY_CAST({text} AS {data_type}) END"


def parse_date(text: str, then: str = "") -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d{then}') THEN TRY_CAST(({text})[:10] AS DATE) END"


def date_from_key(key: str) -> str:
    return f"CASE WHEN {key} BETWEEN 10000000 AND 99999999 THEN try_strptime({key}::VARCHAR, '%Y%m%d')::DATE END"


def decimal_sum(amount: str, only: str = "true") -> str:
    return f"(sum({amount}) FILTER ({only}))::DECIMAL(30,2)"


def rounded_ratio(
    dividend: str, divisor: str, decimals: int, factor: int = 1, digits: int = 20
) -> str:
    """``factor * dividend / divisor``, rounded half away from zero by integer arithmetic on cents."""
    top, bottom = (
        f"(({amount})::DECIMAL(30,2) * 100)::HUGEINT" for amount in (dividend, divisor)
    )
    units = f"(2 * {factor * 10**decimals} * abs({top}) + abs({bottom})) // nullif(2 * abs({bottom}), 0)"
    signed = f"(sign({top}) * sign({bottom}) * ({units}))::DECIMAL(30,0)"
    return f"({signed} * {10**-decimals:.{decimals}f})::DECIMAL({digits},{decimals})"
