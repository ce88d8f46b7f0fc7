"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from itertools import count
from typing import Any

from spindrift.measures import FEATURES, MEASURES, WAVE_MEASURES
from tests.support import make_file_lines, make_reading, make_report_line, make_snapshot

Rows = list[dict[str, Any]]

# The following weeks include a leap day and the DST gap in the test session's time zone.
START = datetime(2020, 2, 24)
NEW_YEAR = datetime(2019, 12, 24)
FEED_START = datetime(2022, 3, 12, 22)
HOUR = timedelta(hours=1)
STORM_HOURS = [
    START + hours * HOUR for hours in (0, 1, 25, 48, 49, 234, 314, 315, 400, 480)
]
EDGE_CASE_VALUES = (None, math.nan, math.inf, -math.inf, 99.0, 999.0, 0.0)

FULL_HEADER = (
    "#YY  MM DD hh mm WDIR WSPD GST WVHT DPD APD MWD PRES ATMP WTMP DEWP VIS PTDY TIDE"
)
REORDERED_HEADER = "GST mm hh DD MM #YY WSPD SALT ATMP PRES WDIR WTMP MWD APD DPD WVHT"


def make_all_tables() -> dict[str, Rows]:
    """Build every test table, with rows shuffled deterministically."""
    tables = {
        "readings": make_readings(),
        "history_lines": history_lines(),
        "wanted_files": wanted_files(),
        "storm_events": storm_events(),
        "storm_exports": storm_exports(),
        "feed_snapshots": feed_snapshots(),
        "feed_messages": feed_messages(),
        "watch_stations": [
            {"station_id": s} for s in ("busy", "busy", "007", "bøje", "silent")
        ],
        "forest_nodes": forest_nodes(),
    }
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    return tables


def make_measures(rng: random.Random, stormy: bool = False) -> dict[str, float]:
    """Generate plausible measurements, with dewp, vis and tide mostly missing."""
    wind_speed = rng.uniform(12, 20) if stormy else rng.uniform(1, 9)
    values = {
        "wdir": rng.randrange(360),
        "wspd": wind_speed,
        "gst": 1.3 * wind_speed,
        "wvht": rng.uniform(0.5, 5.5),
        "dpd": rng.uniform(6, 16),
        "apd": rng.uniform(4, 9),
        "mwd": rng.randrange(200, 340),
        "pres": rng.uniform(1016, 1024) - wind_speed,
        "atmp": rng.uniform(-3, 15),
        "wtmp": rng.uniform(9, 14),
        "dewp": rng.choice([999, 999, 4.5]),
        "vis": rng.choice([99, 99, 10]),
        "tide": 99,
    }
    return {name: round(float(value), 1) for name, value in values.items()}


def _steps(start: datetime, days: int, step_hours: int) -> list[datetime]:
    return [start + offset * HOUR for offset in range(0, days * 24, step_hours)]


def _is_stormy(ts: datetime) -> bool:
    return ts in STORM_HOURS or ts.date() == (START + timedelta(days=9)).date()


def make_readings() -> Rows:
    rng, ids, rows = random.Random(1), count(1), []

    def add_reading(station_id: str, ts: datetime, **overrides: Any) -> None:
        rows.append(
            make_reading(
                next(ids),
                station_id,
                ts,
                **make_measures(rng, _is_stormy(ts)) | overrides,
            )
        )

    for ts in _steps(START, 24, 1):
        if (ts - START).days not in (17, 18):
            add_reading("busy", ts)
    for ts in _steps(NEW_YEAR + timedelta(minutes=50), 16, 6):
        add_reading("Busy", ts, **({"wvht": 99.0} if ts.day in (24, 25, 30, 8) else {}))
    for station_id, days in (("007", 13), ("7", 14), ("bøje", 1)):
        for ts in _steps(START, days, 24):
            add_reading(station_id, ts)
    for ts in _steps(START, 9, 3):
        add_reading("stuck", ts, wspd=0.1, gst=0.3, wvht=4.0)
    for ts in _steps(START, 4, 7):
        add_reading(
            "waves",
            ts,
            **{name: 99.0 for name in MEASURES if name not in WAVE_MEASURES},
        )
    for ts in STORM_HOURS[:2]:
        for measure in MEASURES:
            for value in EDGE_CASE_VALUES:
                add_reading("faulty", ts, **{measure: value})
        add_reading("faulty", ts, pres=9999.0)
    invalid_time_parts = {
        "obs_year": 20,
        "obs_month": 13,
        "obs_day": 30,
        "obs_hour": 24,
        "obs_minute": 60,
    }
    for field, value in invalid_time_parts.items():
        add_reading("timeless", START, **{field: value})
        add_reading("busy", START, **{field: None})
    # Skewed key: one station and minute holds a third of all rows, some of them late-arriving.
    for _ in range(len(rows) // 2):
        add_reading(
            "busy",
            STORM_HOURS[3] + 2 * HOUR,
            loaded_at=START + rng.randrange(3, 6) * 24 * HOUR,
        )
    return rows


def make_station_text(
    header: str, timestamps: list[datetime], sep: str = " ", line_suffix: str = ""
) -> str:
    """Build the text of a station file with one data line per timestamp."""
    rng = random.Random(f"{header}{timestamps[:1]}")
    lines = [header, "#yr  mo dy hr mn degT m/s"]
    for ts in timestamps:
        fields = dict(
            zip(("#YY", "MM", "DD", "hh", "mm"), f"{ts:%Y %m %d %H %M}".split())
        )
        fields |= {
            name.upper(): str(value)
            for name, value in make_measures(rng, _is_stormy(ts)).items()
        }
        lines.append(sep.join(fields.get(column, "99.0") for column in header.split()))
    return "\n".join(line + line_suffix for line in lines)


def make_station_texts() -> dict[str, str]:
    """Return the contents of each station file, keyed by path."""
    valid_line = "2020 02 24 01 00 200 5.0 6.5 1.2 9.0 6.0 280 1015.0 11.0 12.0 999.0 99.0 -0.4 99.00"
    edge_case_lines = [
        "",
        " \t\r",
        FULL_HEADER,
        valid_line,
        valid_line,
        f"  {valid_line}\t ",
        valid_line + valid_line,
        valid_line[:26],
        valid_line[:13],
        valid_line.replace("02 24", "02 30"),
        valid_line.replace("24 01 00", "24 24 00"),
        valid_line.replace("24 01 00", "24 1.0 00"),
        valid_line.replace("2020", "20"),
        valid_line.replace("1015.0", "9999.0"),
        *[
            valid_line.replace(" 5.0", f" {text}")
            for text in ("MM", "NaN", "7,5", "1e1", ".5", "+5")
        ],
        "junk " * 5000,
    ]
    return {
        "in/d1/busyh2020.txt": make_station_text(FULL_HEADER, _steps(START, 12, 1)),
        "in/d2/busyh2020.txt": make_station_text(
            REORDERED_HEADER, _steps(START, 2, 2), "\t", "\r"
        ),
        "in/d2/busy.txt": make_station_text(
            FULL_HEADER, _steps(START + 360 * HOUR, 8, 4), "   "
        ),
        "in/d1/0042h2019.txt": make_station_text(FULL_HEADER, _steps(NEW_YEAR, 8, 6)),
        "in/d1/0042h2020.txt": make_station_text(
            REORDERED_HEADER, _steps(NEW_YEAR + 192 * HOUR, 8, 6)
        ),
        "in/d1/offh2020.txt": make_station_text(
            FULL_HEADER, _steps(START + HOUR / 2, 3, 1)
        ),
        "in/d1/h2020h2020.txt": "\n".join(
            [make_station_text(FULL_HEADER, []), *edge_case_lines]
        ),
        "in/d1/bareh2020.txt": make_station_text(FULL_HEADER, []),
    }


def history_lines() -> Rows:
    rows = [
        row
        for path, text in make_station_texts().items()
        for row in make_file_lines(path, text)
    ]
    return (
        rows
        + make_file_lines(
            "in/d1/headless.txt", make_station_text(FULL_HEADER, [START])
        )[1:]
    )


def wanted_files() -> Rows:
    files = [
        ("busy", 2020),
        ("busy", 2020),
        ("busy", None),
        ("Busy", 2020),
        ("42", 2019),
        ("0042", 2019),
        ("bare", 2020),
        ("never", None),
    ]
    return [{"station_id": station_id, "file_year": year} for station_id, year in files]


def storm_events() -> Rows:
    ids, rows = count(1), []

    def add_event(begin: datetime, **overrides: Any) -> None:
        end = begin + timedelta(minutes=125)
        event = {
            "event_id": next(ids),
            "zone_name": 'Outer "Shoals", North',
            "begin_date": f"{begin:%m/%d/%Y}",
            "begin_time": int(f"{begin:%H%M}"),
            "event_type": "High Wind",
            "end_date": f"{end:%m/%d/%Y}",
            "end_time": int(f"{end:%H%M}"),
            "event_narrative": 'Spray,\n\nthen "more" spray.\r\n',
        }
        rows.append(event | overrides)

    for hour, minute in zip(STORM_HOURS, (59, 30, 0, 5, 45) * 2):
        add_event(hour + timedelta(minutes=minute))
    for event_type in ("high wind", "High Wind ", "Grêle", None):
        add_event(STORM_HOURS[2], event_type=event_type)
    add_event(START + 100 * HOUR, event_type=None)
    add_event(
        NEW_YEAR + 190 * HOUR, end_date="02/25/2020", event_narrative="long " * 20_000
    )
    add_event(datetime(2018, 6, 1))
    for date in (None, "02/30/2020", "2/24/2020", "2020-02-24", "02/24/2020 "):
        add_event(START, begin_date=date)
    for hhmm in (None, -1, 2400, 1075):
        add_event(START, begin_time=hhmm)
    add_event(START + 5 * HOUR, end_time=0)
    add_event(START + 6 * HOUR, end_date=None)
    return [*rows, rows[0], rows[13]]


def csv_text(columns: list[str], records: Rows, **dialect: Any) -> str:
    """Serialise the records as a storm CSV export with the given columns."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(column.upper() for column in columns)
    writer.writerows([record.get(column) for column in columns] for record in records)
    return buffer.getvalue()


def storm_exports() -> Rows:
    events = storm_events()
    columns = list(events[0])
    malformed = [events[1] | {"event_id": "n/a", "begin_time": "1:30"}]
    texts = {
        "plain.csv": csv_text(columns, events[:20] + malformed, lineterminator="\n")
        + "\n",
        "quoted.csv": csv_text(
            columns[::-1], events[12:], quoting=csv.QUOTE_ALL
        ).rstrip(),
        "untyped.csv": csv_text(["begin_time", "begin_date"], events[:2]),
        "header_only.csv": csv_text(columns, []),
    }
    return [{"file_name": name, "csv_text": text} for name, text in texts.items()]


def feed_snapshots() -> Rows:
    """Build snapshots polled every 20 minutes across midnight, with each report appearing twice."""
    rng, rows = random.Random(2), []
    for poll in range(30):
        ts = FEED_START + timedelta(minutes=40 * (poll // 2))
        stormy = poll // 2 not in (0, 5, 9, 10)
        lines = ["#STN LAT LON", ""]
        for station_id in ("busy", "BUSY", "007", "7", "bøje"):
            measures = make_measures(rng, stormy and station_id != "7")
            missing_features = {name: "MM" for name in FEATURES if rng.random() < 0.08}
            missing_pressure = {"pres": "MM"} if poll == 3 else {}
            lines.append(
                make_report_line(
                    station_id, ts, **measures | missing_features | missing_pressure
                )
            )
        rows.append(
            make_snapshot(100 - poll, FEED_START + timedelta(minutes=20 * poll), *lines)
        )

    stale_line = make_report_line(
        "busy", FEED_START + timedelta(minutes=40), **make_measures(rng, True)
    )
    edge_case_lines = [
        stale_line,
        stale_line + "\r",
        stale_line + " # a comment with 1 2 3",
        stale_line + " 23rd",
        stale_line[:40],
        "007",
        stale_line.replace("2022 03 12", "2022 13 12"),
        make_report_line(
            "007", FEED_START, wdir=99, wspd="7,5", gst="NaN", pres=999, atmp="+4"
        ),
    ]
    late_ts = FEED_START + timedelta(days=9)
    return [
        *rows,
        make_snapshot(1, late_ts, *edge_case_lines),
        make_snapshot(2, late_ts, stale_line.replace("busy", "7")),
        make_snapshot(3, late_ts),
        make_snapshot(4, late_ts, stale_line) | {"status_code": 503},
        make_snapshot(5, late_ts, stale_line) | {"status_code": None},
        make_snapshot(6, late_ts) | {"body_text": None},
    ]


def feed_messages() -> Rows:
    rng = random.Random(3)
    regular_payloads = [
        json.dumps(
            {name.upper(): make_measures(rng, n % 4 == 0)[name] for name in FEATURES}
        ).encode()
        for n in range(40)
    ]
    valid_payload = b'{"WDIR":99,"WSPD":14.0,"GST":18.25,"PRES":999,"ATMP":-0.5}'
    edge_case_payloads = [
        None,
        b"",
        b"[]",
        b"null",
        valid_payload[:-1],
        valid_payload + valid_payload,
        valid_payload.replace(b"WSPD", b"wspd"),
        valid_payload.replace(b"}", b',"GST":2}'),
        valid_payload.replace(b"}", b',"NOTE":"' + b"long " * 5000 + b'"}'),
        *[
            valid_payload.replace(b"14.0", value)
            for value in (b"null", b'"14"', b"true", b"[14]", b"1e1")
        ],
    ]
    messages = [
        (payload, rng.randrange(7200))
        for payload in regular_payloads + edge_case_payloads
    ]
    messages += [(valid_payload, 300)] * 30 + [(valid_payload, 299), (b"ping", 15_000)]
    return [
        {
            "message_id": n,
            "sent_at": FEED_START + timedelta(seconds=delay),
            "payload": payload,
        }
        for n, (payload, delay) in enumerate(messages)
    ]


def forest_nodes() -> Rows:
    nodes = [
        (1, 1, "gst", 12.0, 0.5),
        (1, 2, None, None, 0.05),
        (1, 3, "pres", 1003.5, 0.8),
        (1, 6, None, None, 0.97),
        (1, 7, None, None, 0.83),
        (2, 1, "wspd", 8.0, 0.5),
        (2, 2, "wdir", 180.0, 0.2),
        (2, 3, "atmp", None, 0.71),
        (2, 4, None, None, 0.13),
        (2, 5, None, 7.0, 0.22),
        (2, 6, None, None, 0.0),
        (2, 7, None, None, 0.0),
        (9, 1, None, None, 0.4),
    ]
    columns = ("tree_no", "node_no", "feature", "threshold", "yes_share")
    return [dict(zip(columns, node)) for node in nodes]
