"""Common table expressions (CTEs) and SQL helpers shared by the plans' DuckDB queries."""


def floor_to(value: str, step: int | str) -> str:
    """Build SQL that floors ``value`` to a multiple of ``step``, including for negative values."""
    return f"(({value}) - ((({value}) % ({step})) + ({step})) % ({step}))"


def millis(timestamp: str) -> str:
    """Build SQL that converts a timestamp to epoch milliseconds, rounding down."""
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"


def utc_date(epoch_ms: str) -> str:
    """Build SQL that converts epoch milliseconds to a UTC date."""
    return f"(DATE '1970-01-01' + ({floor_to(epoch_ms, 86400000)} // 86400000)::INT)"


def totals_match(left: str, right: str) -> str:
    """Build SQL that checks whether two totals are equal within a tolerance of 0.0001."""
    return f"({left} = {right} OR abs({left} - {right}) <= 0.0001)"


ORDERS_CTE = f"""
archived AS (
    SELECT arrival_no, partition_no, ingest_time, order_id, event_time, country,
           coalesce(amount, 0) AS amount,
           CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS finite_amount,
           {millis("event_time")} AS event_ms,
           {floor_to("event_ms", 60000)} AS window_start
    FROM order_records
    WHERE country IS NOT NULL AND event_time IS NOT NULL
)"""

HOURLY_CTE = f"""{ORDERS_CTE},
hourly AS (
    SELECT country, {floor_to("event_ms", 3600000)} AS hour_start,
           sum(finite_amount) AS total_amount
    FROM archived GROUP BY ALL
)"""

LATEST_TOTALS_CTE = """
published AS (
    SELECT country, window_start, arg_max(total_amount, emit_no) AS total_amount
    FROM aggregate_records WHERE country IS NOT NULL GROUP BY ALL
)"""

PAIRED_TOTALS_CTE = f"""{ORDERS_CTE}, {LATEST_TOTALS_CTE},
paired AS (
    SELECT country, window_start, recomputed, published.total_amount AS stored
    FROM (SELECT country, window_start, sum(amount) AS recomputed FROM archived GROUP BY ALL)
    FULL JOIN published USING (country, window_start)
)"""


def lateness_cte(source: str) -> str:
    """Build the ``judged`` CTE, which adds ``newest_before`` and ``late`` to ``source``."""
    return f"""
judged AS (
    SELECT *,
           max(event_ms) OVER (
               ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before,
           coalesce(window_start + 65000 <= newest_before, false) AS late
    FROM {source}
)"""


# Match JSON with regexes because DuckDB's parser is lenient and only parses whole documents.
_SPACE = r"[ \t\r\n]*"
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_SCALAR = rf"{_STRING}|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|null"


def _list_pattern(opening: str, item: str, closing: str) -> str:
    return f"{opening}{_SPACE}(?:{item}{_SPACE}(?:,{_SPACE}{item}{_SPACE})*)?{closing}"


def _object_pattern(value: str) -> str:
    return _list_pattern(r"\{", f"{_STRING}{_SPACE}:{_SPACE}{value}", r"\}")


def _value_pattern(depth: int) -> str:
    if depth == 0:
        return f"(?:{_SCALAR})"
    inner_pattern = _value_pattern(depth - 1)
    array_pattern = _list_pattern(r"\[", inner_pattern, r"\]")
    return f"(?:{_SCALAR}|{_object_pattern(inner_pattern)}|{array_pattern})"


# Regexes can't match arbitrary nesting, so field values are supported at most two levels deep.
_MEMBER_VALUE = _value_pattern(2)
_MEMBER = f"({_STRING}){_SPACE}:{_SPACE}({_MEMBER_VALUE})"

_DATE = r"\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
_ZONE = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"


def strip_whitespace(text: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def json_members_cte(cte_name: str, table: str, text: str) -> str:
    """Build a CTE that extracts the leading JSON ``object`` with its ``names`` and ``tokens``."""
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT *,
           nullif(regexp_extract({text}, '^{_SPACE}{_object_pattern(_MEMBER_VALUE)}'), '') AS object,
           [name::JSON ->> '$' FOR name IN regexp_extract_all(object, '{_MEMBER}', 1)] AS names,
           regexp_extract_all(object, '{_MEMBER}', 2) AS tokens
    FROM {table}
)"""


def member_token(name: str) -> str:
    """Build SQL that returns a field's last raw JSON value, or NULL if it is missing or null."""
    return f"nullif(list_reverse(tokens)[list_position(list_reverse(names), '{name}')], 'null')"


def is_nested(name: str) -> str:
    """Build SQL that checks whether a JSON field is an object or array."""
    return f"coalesce({member_token(name)}[1] IN ('{{', '['), false)"


def text_member(name: str) -> str:
    """Build SQL that reads a JSON field as a string."""
    value = member_token(name)
    return f"""CASE WHEN {value}[1] = '"' THEN {value}::JSON ->> '$' ELSE {value} END"""


def amount_member(name: str) -> str:
    """Build SQL that parses a JSON field as an amount, returning NULL if parsing fails."""
    text = strip_whitespace(f"coalesce({text_member(name)}, '')")
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity"
    return f"""CASE WHEN {text} = '' THEN 0
                    WHEN regexp_full_match({text}, '{number_pattern}') THEN {text}::DOUBLE END"""


def valid_time(text: str) -> str:
    """Build SQL that parses a full ISO 8601 timestamp with a time zone."""
    return rf"""CASE WHEN regexp_full_match({text}, '{_DATE}{_TIME_OF_DAY}{_ZONE}')
        THEN try_cast(regexp_replace({text}, '(\.\d{{6}})\d+', '\1') AS TIMESTAMPTZ) END"""


def parse_loose_time(text: str) -> str:
    """Build SQL that parses a timestamp in any format allowed in order files."""
    compact_pattern = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z$"
    candidates = (
        rf"regexp_replace({text}, '{compact_pattern}', '\1-\2-\3T\4:\5:\6Z')",
        f"({text} || 'Z')",
        f"({text} || 'T00:00:00Z')",
    )
    return f"coalesce({', '.join(map(valid_time, candidates))})"


def parsed_orders_cte(cte_name: str, table: str, text: str) -> str:
    """Build a CTE that parses ``text`` into order fields, ``stated_time`` and ``status``."""
    return f"""{json_members_cte(f"{cte_name}_members", table, text)},
{cte_name} AS MATERIALIZED (
    SELECT *,
           {text_member("order_id")} AS order_id,
           {text_member("timestamp")} AS timestamp_text,
           {text_member("country")} AS country,
           {amount_member("amount")} AS amount,
           {valid_time("timestamp_text")} AS stated_time,
           CASE WHEN object IS NULL OR amount IS NULL OR {is_nested("order_id")}
                     OR {is_nested("timestamp")} OR {is_nested("country")} THEN 'malformed'
                WHEN country IS NULL THEN 'missing_key'
                WHEN stated_time IS NULL THEN 'bad_timestamp'
                ELSE 'ok' END AS status
    FROM {cte_name}_members
)"""


MESSAGES_CTE = parsed_orders_cte("messages", "order_messages", "payload")


def lenient_orders_cte(time_predicate: str = "true") -> str:
    """Build the ``counted`` CTE, using placeholder orders for malformed messages.

    Messages without a valid event time fall back to their arrival time.
    """
    event_time = f"coalesce(CASE WHEN status = 'ok' AND {time_predicate} THEN stated_time END, ingest_time)"
    return f"""{MESSAGES_CTE},
counted AS (
    SELECT arrival_no,
           if(status = 'malformed', 'UNKNOWN', country) AS country,
           if(status = 'malformed', 0, amount) AS amount,
           NOT (status = 'ok' AND {time_predicate}) AS fell_back,
           {millis(event_time)} AS event_ms,
           {floor_to("event_ms", 60000)} AS window_start
    FROM messages WHERE status <> 'missing_key'
)"""


def valid_totals_query(cte_name: str) -> str:
    """Build a query for the minute totals of valid orders in a CTE from ``parsed_orders_cte``."""
    return f"""
SELECT country, window_start, window_start + 60000 AS window_end,
       sum(amount) AS total_amount, count(*) AS orders
FROM (SELECT *, {floor_to(millis("stated_time"), 60000)} AS window_start FROM {cte_name})
WHERE status = 'ok' GROUP BY ALL"""
