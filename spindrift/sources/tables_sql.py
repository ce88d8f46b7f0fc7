"""Shared DuckDB SQL expressions and CTEs for the reference queries in the *_sql modules.

The reference queries define the expected results that the tests compare the Spark plans against.
They are written for clarity rather than scalability.
"""

from collections.abc import Iterable

from spindrift.measures import (
    FEATURES,
    FILE_MEASURES,
    MEASURES,
    PER_MEASURE_MISSING_CODES,
)


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template per name, substituting {name} and upper-case {NAME}; join the results."""
    return separator.join(
        template.format(name=name, NAME=name.upper()) for name in names
    )


def has(names: Iterable[str]) -> str:
    """Build a predicate that is true if all the columns are non-null."""
    return render_each("{name} IS NOT NULL", names, " AND ")


def nullify_common_codes(names: Iterable[str]) -> str:
    """Build a select list that replaces non-finite values, 99 and 999 with null."""
    return render_each(
        "if(isfinite({name}) AND {name} NOT IN (99, 999), {name}, NULL) AS {name}",
        names,
    )


def nullify_measure_codes(names: Iterable[str]) -> str:
    """Build a select list that nulls non-finite values and each measure's missing-value code."""
    return ", ".join(
        f"if(isfinite({name}) AND {name} <> {PER_MEASURE_MISSING_CODES[name][0]}, {name}, NULL) AS {name}"
        for name in names
    )


def zero_noise(*names: str) -> str:
    """Build a select list that replaces near-zero floating-point noise with 0."""
    return render_each("if(abs({name}) < 1e-9, 0, {name}) AS {name}", names)


def timestamp_from_parts(
    year: str, month: str, day: str, hour: str, minute: str
) -> str:
    """Build an expression that combines date and time parts into a timestamp, or null if invalid."""
    return (
        f"CASE WHEN {year} BETWEEN 1000 AND 9999 AND {hour} BETWEEN 0 AND 23 "
        f"AND {minute} BETWEEN 0 AND 59 "
        f"THEN try(make_timestamp({year}, {month}, {day}, {hour}, {minute}, 0)) END"
    )


def parse_storm_time(date: str, hhmm: str, minute: str) -> str:
    """Build a timestamp from an MM/dd/yyyy date, the hour of hhmm and a minute; null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({date}, '[0-9]{{2}}/[0-9]{{2}}/[1-9][0-9]{{3}}') "
        f"AND {hhmm} BETWEEN 0 AND 2359 AND {minute} < 60 "
        f"THEN try_strptime({date}, '%m/%d/%Y') + to_minutes({hhmm} // 100 * 60 + {minute}) END"
    )


def parse_decimal(field: str) -> str:
    """Build an expression that parses a plain decimal string, or returns null if invalid."""
    return rf"if(regexp_full_match({field}, '[+-]?[0-9]+(\.[0-9]+)?'), try({field}::DOUBLE), NULL)"


def parse_integer(field: str, sql_type: str = "INTEGER") -> str:
    """Build an expression that parses an integer string, or returns null if invalid."""
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS {sql_type}), NULL)"


def split_fields(line: str) -> str:
    """Build an expression that splits a line into whitespace-delimited fields."""
    return rf"regexp_extract_all({line}, '[^ \t\r]+')"


def complete_rows_cte(source: str, measures: Iterable[str]) -> str:
    """Build the CTEs `dense` (keeps_NAME flags) and `complete` (rows with every dense measure)."""
    return f"""
dense AS (
    SELECT {render_each("5 * count({name}) >= 3 * count(*) AS keeps_{name}", measures)} FROM {source}),
complete AS (
    SELECT {source}.* REPLACE ({render_each("if(keeps_{name}, {name}, NULL) AS {name}", measures)})
    FROM {source}, dense
    WHERE observed_at IS NOT NULL
        AND {render_each("({name} IS NOT NULL OR NOT keeps_{name})", measures, " AND ")})"""


def calendar_cte(source: str, column: str = "obs_date", unit: str = "DAY") -> str:
    """Build the `calendar` CTE: a time spine over each station's range, left joined to source."""
    sql_type = "DATE" if unit == "DAY" else "TIMESTAMP"
    return f"""
steps AS (
    SELECT station_id, unnest(generate_series(
        min({column}), max({column}), INTERVAL 1 {unit}))::{sql_type} AS {column}
    FROM {source} GROUP BY station_id),
calendar AS (SELECT * FROM steps LEFT JOIN {source} USING (station_id, {column}))"""


def rolling_band_cte(
    source: str, value: str, partition_keys: str = "station_id", lag: int = 0
) -> str:
    """Build the `banded` CTE: the source with a seven-day rolling band ending lag days earlier."""
    return f"""
banded AS (
    SELECT *,
        if(count({value}) OVER week = 7, avg({value}) OVER week, NULL) AS band_mean,
        if(count({value}) OVER week = 7, stddev_samp({value}) OVER week, NULL) AS band_std,
        coalesce(abs({value} - band_mean) > 2 * band_std + 1e-9, false) AS anomaly
    FROM {source}
    WINDOW week AS (PARTITION BY {partition_keys} ORDER BY obs_date
        RANGE BETWEEN INTERVAL {lag + 6} DAY PRECEDING AND INTERVAL {lag} DAY PRECEDING))"""


def interpolation_cte(
    source: str,
    value: str,
    partition_keys: str = "station_id",
    column: str = "obs_date",
) -> str:
    """Build the `interpolated` CTE, adding `filled` and the nearest non-null values v0 and v1."""
    return f"""
interpolated AS (
    SELECT *,
        max(epoch({column})) FILTER ({value} IS NOT NULL) OVER back AS t0,
        min(epoch({column})) FILTER ({value} IS NOT NULL) OVER ahead AS t1,
        last_value({value} IGNORE NULLS) OVER back AS v0,
        last_value({value} IGNORE NULLS) OVER ahead AS v1,
        if(t1 > t0, v0 + (v1 - v0) * (epoch({column}) - t0) / (t1 - t0), v0) AS filled
    FROM {source}
    WINDOW back AS (PARTITION BY {partition_keys} ORDER BY {column}),
        ahead AS (PARTITION BY {partition_keys} ORDER BY {column} DESC))"""


def decomposition_cte(
    trend: str, phase: str, min_rows: int, column: str = "obs_date"
) -> str:
    """Build the `decomposed` CTE, splitting interpolated.filled into trend, seasonal and residual."""
    return f"""
trended AS (
    SELECT *, {phase} AS phase,
        if(count(*) OVER (PARTITION BY station_id) >= {min_rows}, {trend}, NULL) AS trend
    FROM interpolated WINDOW series AS (PARTITION BY station_id ORDER BY {column})),
seasons AS (
    SELECT station_id, phase,
        avg(filled - trend) - avg(avg(filled - trend)) OVER (PARTITION BY station_id) AS seasonal
    FROM trended GROUP BY station_id, phase),
decomposed AS (
    SELECT *, filled - trend - seasonal AS residual
    FROM trended JOIN seasons USING (station_id, phase))"""


def centred_window_agg(aggregate: str, half_width: int) -> str:
    """Build a window aggregate of `filled` over half_width rows either side of the current row."""
    return f"{aggregate}(filled) OVER (series ROWS BETWEEN {half_width} PRECEDING AND {half_width} FOLLOWING)"


def scoring_cte(source: str) -> str:
    """Build the `scored` CTE: the source scored by the saved forest. Requires WITH RECURSIVE."""
    features = ", ".join(FEATURES)
    when_clauses = render_each("WHEN '{name}' THEN {name}::DOUBLE", FEATURES, " ")
    feature_value = f"CASE feature {when_clauses} END"
    return f"""
walk AS (
    SELECT {features}, tree_no, node_no
    FROM (SELECT DISTINCT {features} FROM {source}), forest_nodes WHERE node_no = 1
    UNION ALL
    SELECT {features}, tree_no, 2 * node_no + if({feature_value} <= threshold, 0, 1)
    FROM walk JOIN forest_nodes USING (tree_no, node_no)
    WHERE feature IS NOT NULL AND threshold IS NOT NULL),
leaves AS (
    SELECT {features}, sum(yes_share) AS raw_score, raw_score / count(*) AS probability,
        (probability > 0.5)::DOUBLE AS prediction
    FROM walk JOIN forest_nodes USING (tree_no, node_no)
    WHERE feature IS NULL OR threshold IS NULL GROUP BY {features}),
scored AS (SELECT * FROM {source} JOIN leaves USING ({features}))"""


WEEKLY_DECOMPOSITION = decomposition_cte(
    f"if({centred_window_agg('count', 3)} = 7, {centred_window_agg('avg', 3)}, NULL)",
    "dayofweek(obs_date)",
    14,
)

# `stamped` adds time columns, `erased` nulls missing-value codes and `timed` drops invalid times.
READINGS = f"""
stamped AS (
    SELECT *,
        {timestamp_from_parts("obs_year", "obs_month", "obs_day", "obs_hour", "obs_minute")} AS observed_at,
        observed_at::DATE AS obs_date
    FROM readings),
erased AS (SELECT * REPLACE ({nullify_common_codes(MEASURES)}) FROM stamped),
timed AS (SELECT * FROM erased WHERE observed_at IS NOT NULL)"""

STORMS = f"""
storms AS (
    SELECT *, {parse_storm_time("begin_date", "begin_time", "0")} AS storm_hour FROM storm_events),
typed AS (SELECT * FROM storms WHERE event_type IS NOT NULL AND storm_hour IS NOT NULL)"""

# Training examples, built from the `complete` and `storms` CTEs.
EXAMPLES = f"""
featured AS (SELECT * FROM complete WHERE {has(FEATURES)}),
examples AS (
    SELECT featured.*, 'yes' AS label
    FROM featured JOIN storms ON observed_at = storm_hour WHERE event_type IS NOT NULL
    UNION ALL
    SELECT featured.*, if(event_type IS NULL, 'no', 'yes')
    FROM featured LEFT JOIN storms ON observed_at = storm_hour)"""


def _field_by_header(column_name: str) -> str:
    return f"cells[list_position(headings, '{column_name}')]"


# `data_lines` retains missing-value codes; `erased_lines` replaces them with null.
STATION_LINES = f"""
headers AS (
    SELECT file_path, {split_fields("ltrim(line_text, chr(65279))")} AS headings
    FROM history_lines WHERE line_no = 1),
split_lines AS (SELECT *, {split_fields("line_text")} AS cells FROM history_lines WHERE line_no > 2),
typed_lines AS (
    SELECT file_path, line_no,
        regexp_replace(string_split(file_path, '/')[-1], '(h[0-9]{{4}})?[.]txt$', '') AS station_id,
        {timestamp_from_parts(*(parse_integer(_field_by_header(name)) for name in ("#YY", "MM", "DD", "hh", "mm")))}
            AS observed_at,
        {", ".join(f"{parse_decimal(_field_by_header(name.upper()))} AS {name}" for name in FILE_MEASURES)}
    FROM split_lines JOIN headers USING (file_path) WHERE len(cells) <= len(headings)),
data_lines AS (SELECT * FROM typed_lines WHERE observed_at IS NOT NULL),
erased_lines AS (
    SELECT * REPLACE ({nullify_common_codes(FILE_MEASURES)}), observed_at::DATE AS obs_date
    FROM data_lines)"""

# Each token is a field plus its delimiter; a running count of newline delimiters gives record_no.
EXPORTED_STORMS = rf"""
token_lists AS (
    SELECT file_name,
        regexp_extract_all(csv_text || chr(10), '(?:"(?:[^"]|"")*"|[^,\r\n]*)(?:,|\r?\n)') AS list
    FROM storm_exports),
tokens AS (
    SELECT file_name, unnest(list) AS token, generate_subscripts(list, 1) AS place
    FROM token_lists),
csv_cells AS (
    SELECT file_name, place, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
        nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') AS cell,
        count(*) FILTER (ends_with(token, chr(10))) OVER (PARTITION BY file_name ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM tokens),
records AS (
    SELECT file_name, record_no, list(cell ORDER BY place) AS cells
    FROM csv_cells GROUP BY file_name, record_no HAVING count(*) > 1 OR max(raw) <> ''),
headed AS (
    SELECT *, first_value(cells) OVER file AS headings FROM records
    WINDOW file AS (PARTITION BY file_name ORDER BY record_no) QUALIFY row_number() OVER file > 1),
storms AS (
    SELECT file_name, {parse_integer(_field_by_header("EVENT_ID"), "BIGINT")} AS event_id,
        {_field_by_header("BEGIN_DATE")} AS begin_date, {parse_integer(_field_by_header("BEGIN_TIME"))} AS begin_time,
        {_field_by_header("EVENT_TYPE")} AS event_type,
        {parse_storm_time("begin_date", "begin_time", "0")} AS storm_hour
    FROM headed)"""

_FEED_MEASURES = (
    "wdir wspd gst wvht dpd apd mwd pres ptdy atmp wtmp dewp vis tide".split()
)
_FEED_NUMBERS = ", ".join(
    f"{parse_decimal(f'cells[{index}]')} AS {name}"
    for index, name in enumerate(_FEED_MEASURES, 9)
)

REPORTS = f"""
bodies AS (
    SELECT *, string_split(body_text, chr(10)) AS list FROM feed_snapshots WHERE status_code = 200),
feed_lines AS (
    SELECT snapshot_id, generate_subscripts(list, 1)::INTEGER AS line_no, fetched_at,
        {split_fields("split_part(unnest(list), '#', 1)")} AS cells
    FROM bodies),
reports AS (
    SELECT snapshot_id, line_no, fetched_at, cells[1] AS station_id,
        {parse_decimal("cells[2]")} AS lat, {parse_decimal("cells[3]")} AS lon,
        {timestamp_from_parts(*(parse_integer(f"cells[{index}]") for index in range(4, 9)))} AS observed_at,
        {_FEED_NUMBERS}
    FROM feed_lines WHERE len(cells) BETWEEN 1 AND 22),
watched AS (SELECT * FROM reports WHERE station_id IN (SELECT station_id FROM watch_stations))"""

# `members` explodes JSON object payloads by key, keeping the last value for duplicate keys.
MESSAGES = f"""
texts AS (SELECT message_id, sent_at, try(decode(payload)) AS text FROM feed_messages),
objects AS (
    SELECT *,
        CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS object
    FROM texts),
members AS (
    SELECT message_id, member.key,
        if(member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try(member.value::FLOAT), NULL) AS number
    FROM objects, json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1),
numbers AS (
    SELECT message_id, {render_each("max(number) FILTER (key = '{NAME}') AS {name}", FEATURES)}
    FROM members GROUP BY message_id),
messages AS (
    SELECT message_id, sent_at, {", ".join(FEATURES)},
        CASE WHEN object IS NULL THEN 'malformed' WHEN {has(FEATURES)} THEN 'ok'
            ELSE 'incomplete' END AS status
    FROM objects LEFT JOIN numbers USING (message_id)),
usable AS (SELECT * FROM messages WHERE status = 'ok')"""

PAYLOAD = """
json_object('WDIR', wdir, 'WSPD', wspd, 'GST', gst, 'PRES', pres, 'ATMP', atmp)::VARCHAR
    AS payload"""
