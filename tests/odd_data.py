"""Generate a small edge-case dataset. All chat text, addresses and corruption are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ticktrail.schemas import KNOWN_STATUSES, MESSAGES, STATUSES, Feed

# Covers both DST transitions in the session time zone, a week boundary and the run timestamp.
DAYS = (
    [datetime(2024, 3, 10, 2), datetime(2024, 11, 3, 4)]
    + [
        datetime(2024, 11, 27) + timedelta(days=days)
        for days in (0, 1, 2, 4, 5, 7, 12, 27, 28)
    ]
    + [datetime(2024, 12, 31, 23), datetime(1969, 12, 31, 23, 59), datetime(2099, 1, 1)]
)
SECONDS = (0, 0, 1, 59, 60, 61, 120, 1800, 3600, 3660, 86_400)
MICROSECONDS = (0, 0, 0, 0, 1, -1, 250_000)
INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "12:30:00",
    "2024",
    "2024-11-31 08:15:00",
    "2024-11-30 24:00:00",
    "0000-01-01 00:00:00",
    " 2024-11-30 08:15:00",
    "2024-11-30 08:15:00\n",
    "2024-11-30 08:15:00.1234567",
    "25/11/2024 9:05",
)
TEXTS = (
    None,
    "",
    " \t",
    "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}",
    "\N{ZERO WIDTH SPACE}",
    "ok",
    "OK",
    " ok\N{LINE SEPARATOR}",
    "null",
    "NA",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{THUMBS UP SIGN}",
    'say "hi",\nthen \\ go\\',
    "my tablet refill is late",
    "please move my clinic visit",
)
ID_TEXTS = (
    None,
    "",
    "7",
    " +7 ",
    "-7.00",
    "7.5",
    "1,200",
    "3.00E+09",
    "\t7",
    str(2**63),
    "x",
)
FLOATS = (None, 7.0, -0.0, 7.5, float("nan"), float("inf"), 2.0**63, -(2.0**63), 1e300)


class EdgeCaseRowGenerator:
    """Generate low-cardinality rows to force collisions, with a third skewed to one key."""

    def __init__(self, size: int, seed: int) -> None:
        self.size = size
        self.random = random.Random(seed)

    def pick(self, default: object, *edge_cases: object) -> object:
        return default if self.random.random() < 0.9 else self.random.choice(edge_cases)

    def key(self, prefix: str, cardinality: int) -> str | None:
        number = (
            0 if self.random.random() < 1 / 3 else self.random.randrange(cardinality)
        )
        return self.pick(f"{prefix}{number}", None, None, "", " ", f"{prefix}{number} ")

    def time(self) -> str | None:
        choice = self.random.choice
        ts = choice([DAYS[2], choice(DAYS)]).replace(tzinfo=timezone.utc)
        ts += timedelta(seconds=choice(SECONDS), microseconds=choice(MICROSECONDS))
        naive_text = str(ts.replace(tzinfo=None))
        offset_ts = ts.astimezone(timezone(timedelta(minutes=choice([330, -240, -30]))))
        representations = (
            *[naive_text] * 6,
            naive_text.replace(" ", "T") + "Z",
            offset_ts.isoformat(),
            offset_ts.isoformat(" ", "minutes"),
            naive_text[:10],
            f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M:%S}",
            f"{ts:%m/%d/%Y %H:%M}",
        )
        return self.pick(choice(representations), *INVALID_TIMESTAMPS)

    def message(self) -> dict:
        choice = self.random.choice
        return {
            "id": self.pick(self.random.randrange(-3, 2 * self.size), None),
            "message_type": self.pick(
                choice(["text", "template", "hsm"]), None, "", " ", "Text"
            ),
            "masked_addressees": self.key("user-", 12),
            "masked_author": choice([None, "bot"]),
            "content": choice(
                ["Reminder {{1}}", choice(TEXTS), choice(TEXTS), self.key("t", 200)]
            ),
            "author_type": self.pick(
                choice(["USER", "OPERATOR"]), None, "BOT", " USER"
            ),
            "direction": self.pick(
                choice(["inbound", *["outbound"] * 2]), None, "", " inbound"
            ),
            "external_id": self.pick(
                f"x{self.random.randrange(4 * self.size)}", None, " ", "m1"
            ),
            "masked_from_addr": self.key("user-", 12),
            "is_deleted": self.pick("false", None, "TRUE"),
            "last_status": self.pick("sent", None, "read", "SENT"),
            "rendered_content": choice(TEXTS),
            "source_type": choice([None, "campaign", "flow"]),
            "uuid": self.key("m", self.size),
            **{name: self.time() for name in MESSAGES.times},
        }

    def status(self) -> dict:
        status = self.random.choice([*KNOWN_STATUSES, "sent", "failed", "failed"])
        return {
            "id": self.pick(self.random.randrange(3 * self.size), None),
            "status": self.pick(status, None, "", "SENT", "read ", "queued"),
            "uuid": self.key("s", self.size),
            "message_uuid": self.key("m", self.size),
            "message_id": self.pick(self.random.randrange(2 * self.size), None),
            "number_id": self.pick(self.random.randrange(3), None),
            **{name: self.time() for name in STATUSES.times},
        }

    def table(self, make_row: Callable[[], dict], count: int) -> list[dict]:
        """Generate ``count`` rows, a third of which duplicate another with at most one change."""
        rows = [make_row() for _ in range(count - count // 3)]
        for _ in range(count // 3):
            name, value = self.random.choice(list(make_row().items()))
            rows.append(self.random.choice(rows) | self.pick({name: value}, {}))
        self.random.shuffle(rows)
        return rows

    def export(self, feed: Feed, make_row: Callable[[], dict]) -> str:
        header = self.random.sample(
            [*feed.columns, "note", 'a "b", c'], len(feed.columns) + 1
        )
        buffer = io.StringIO()
        line_ending = self.random.choice(["\n", "\r\n"])
        quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        writer.writerow(header)
        notes = self.random.choice(
            [["1", " -2", "NA"], ["1", "2.5", "1e3"], ["true", " FALSE"]]
        )
        for row in self.table(make_row, self.random.choice([0, 1, 30, 30])):
            row = row | {
                "id": self.pick(row["id"], *ID_TEXTS),
                "note": self.random.choice(notes),
            }
            writer.writerow(
                [row.get(name) for name in header][: self.pick(None, 0, 1, 5)]
            )
        body = self.random.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
        return self.random.choice([body, body.removesuffix(line_ending)])


def _build_quality_rules() -> list[dict]:
    checks = [
        ("messages_raw", "content", "is_null", None, None),
        ("messages_raw", "content", "is_blank", None, None),
        ("messages_raw", "content", "longer_than", None, 1),
        ("messages_raw", "content", "longer_than", None, None),
        ("messages_raw", "Content", "is_null", None, None),
        ("messages_raw", "id", "longer_than", None, 2),
        ("messages_raw", "direction", "not_in", ["inbound", None], None),
        ("messages_raw", "direction", "not_in", [], None),
        ("messages_raw", "direction", "not_in", None, None),
        ("statuses_raw", "number_id", "not_in", ["0", "01"], None),
        ("statuses_raw", "status", "longer_than", None, 99),
        ("statuses_raw", "status", "rhymes", None, None),
        ("users", "id", "is_null", None, None),
    ]
    columns = (
        "source_table",
        "column_name",
        "test_kind",
        "allowed_values",
        "max_length",
    )
    return [
        dict(
            zip(columns, check),
            check_name=f"{check_type}_{i}",
            check_type=check_type,
            severity="error",
        )
        for i, check in enumerate(checks)
        for check_type in ("count", "percentage", ("flag", "boolean", "ratio")[i % 3])
    ]


def write_data_folder(folder: Path, size: int, seed: int = 1) -> str:
    """Write all input tables, with ``size`` raw messages, and return the folder's path."""

    def write_parquet(
        table: str, rows: list[dict], types: dict[str, pa.DataType]
    ) -> None:
        data = pa.Table.from_pylist(rows if size else [], pa.schema(types))
        pq.write_table(data, folder / f"{table}.parquet")

    generator = EdgeCaseRowGenerator(max(size, 1), seed)
    choice = generator.random.choice
    downloads = [
        ("messages", None),
        ("statuses", ""),
        ("messages", "<html>\n"),
        ("notes", "id\n1"),
    ]
    for feed, make_row, count in (
        (MESSAGES, generator.message, size),
        (STATUSES, generator.status, 3 * size),
    ):
        types = dict.fromkeys(feed.columns, pa.string()) | dict.fromkeys(
            feed.integers, pa.int64()
        )
        rows = generator.table(make_row, count + count // 2)
        write_parquet(feed.raw_table, rows[:count], types)

        load_dates = [
            date(2024, 12, 25),
            date(2024, 12, 26 if feed is MESSAGES else 27),
        ]
        daily_rows = [row | {"load_date": choice(load_dates)} for row in rows[count:]]
        write_parquet(
            f"{feed.name}_daily", daily_rows, types | {"load_date": pa.date32()}
        )

        inferred_types = {name: pa.float64() for name in feed.integers} | {
            "id": pa.string()
        }
        staged_rows = [
            row
            | {
                name: choice(ID_TEXTS if name == "id" else FLOATS)
                for name in inferred_types
            }
            for row in rows[:size]
        ]
        write_parquet(f"{feed.name}_staged", staged_rows, types | inferred_types)
        downloads += [(feed.name, generator.export(feed, make_row)) for _ in range(16)]

    write_parquet(
        "sheet_exports",
        [
            {"export_id": i - 1, "tab": tab, "file_name": "export.csv", "body": body}
            for i, (tab, body) in enumerate(downloads)
        ],
        {"export_id": pa.int64()}
        | dict.fromkeys(["tab", "file_name", "body"], pa.string()),
    )
    string_columns = "check_name source_table column_name test_kind check_type severity description".split()
    rule_types = {"allowed_values": pa.list_(pa.string()), "max_length": pa.int64()}
    write_parquet(
        "quality_rules",
        _build_quality_rules(),
        dict.fromkeys(string_columns, pa.string()) | rule_types,
    )
    return str(folder)
