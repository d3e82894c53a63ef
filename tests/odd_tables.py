"""Generate small input tables with ties, nulls, duplicates and boundary values.

All people, addresses and malformed values are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from caredesk.feeds import ALL_FEEDS

HIGH_VOLUME_CUSTOMER_ID = "C0"
INVALID_TIMESTAMPS = [
    "",
    " ",
    "2025",
    "2025-11",
    "2025-02-30",
    "2025-11-20 24:00",
    " 2025-11-20",
]
CATEGORIES = [
    "Billing/payment",
    " BILLING/PAYMENT ",
    "équipement",
    "didn't-work",
    "",
    " ",
    None,
]
NAMES = [
    "ann lee",
    " Ann Lee",
    "anne lee",
    "an le",
    "BO-RA o'lund",
    "Жора\tёж",
    "😀a",
    "",
    None,
]

# 2025-09-07 00:00 does not exist in the time zone of the test session.
_BASE_TIMESTAMPS = [
    datetime(2025, 9, 7),
    datetime(2025, 10, 31, 23, 59),
    datetime(2025, 11, 24),
]
_TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 0.25, 1, 24, 25, 72, 168)]
_MICROSECOND_JITTER = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
_LOAD_TIMES = [
    datetime(2025, 8, 31),
    datetime(2025, 9, 1),
    datetime(2025, 11, 1),
    *_BASE_TIMESTAMPS,
]


class _RandomDataGenerator(random.Random):
    def moment(self) -> datetime:
        offset = (
            self.choice(_TIME_OFFSETS)
            + self.choice(_TIME_OFFSETS)
            + self.choice(_MICROSECOND_JITTER)
        )
        return self.choice(_BASE_TIMESTAMPS) + offset

    def time_text(self, timestamp: datetime) -> str | None:
        micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        candidates = [
            *[str(timestamp)] * 6,
            f"{timestamp.isoformat()}Z",
            f"{timestamp:%Y-%m-%d %H:%M:%S.%f}999-03:00",
            f"{timestamp:%Y-%m-%d %H:%M}",
            str(timestamp.date()),
            str(
                self.choice(
                    [micros // 10**6, micros // 1000, micros, micros * 1000 + 999]
                )
            ),
            self.choice(INVALID_TIMESTAMPS),
            None,
        ]
        return self.choice(candidates)

    def customer_id(self) -> str | None:
        return self.choice(
            [HIGH_VOLUME_CUSTOMER_ID] * 6
            + ["C1", "C2", "C3", "C4", " c1 ", "C99", "", None]
        )

    def complaint(
        self, id_column: str, request_column: str, resolution_column: str
    ) -> dict:
        requested_at = self.moment()
        resolved_at = requested_at + self.choice(_TIME_OFFSETS) * self.choice(
            [1, 1, 1, -1]
        )
        return {
            id_column: self.choice([f"X{self.randrange(150)}"] * 9 + ["X0", None]),
            "customer_id": self.customer_id(),
            "complaint_category": self.choice(CATEGORIES),
            "agent_id": self.choice([1, 1, 2, 3, 4, 5, 6, 99, -7, None]),
            request_column: self.time_text(requested_at),
            resolution_column: self.time_text(resolved_at),
            "resolution_status": self.choice(
                ["Resolved", " resolved", "Backlog", "?", "", None]
            ),
            "generation_date": self.choice(
                [str(requested_at.date())] * 9 + ["soon", None]
            ),
        }

    def call(self) -> dict:
        return {
            **self.complaint("call_id", "call_start_time", "call_end_time"),
            "record_id": self.choice([self.randrange(120)] * 9 + [None]),
            "source_file": f"calls {self.randrange(9)}.csv",
            "load_timestamp": self.choice(_LOAD_TIMES),
        }

    def written(self, id_column: str) -> dict:
        return {
            **self.complaint(id_column, "request_date", "resolution_date"),
            "media_channel": self.choice(["forum", " Forum", "chat", "", None]),
            "post_text": self.choice(
                ["It keeps failing 😡", "not bad,\nthanks", "!", " ", None]
            ),
            "source_file": f"posts {self.randrange(9)}.json",
            "source_table": f"web_form_request_{self.randrange(9)}",
            "load_timestamp": self.time_text(self.choice(_LOAD_TIMES)),
        }

    def customer(self) -> dict:
        birth_dates = [
            "1900-01-01",
            "2000-12-31",
            "2001-01-01T05:00",
            "1980-06-01",
            "1961-01-01",
        ]
        signup_dates = [
            "2025-06-04",
            "2025-06-05",
            "2022-12-02",
            "2022-12-01",
            "2030-01-01",
        ]
        return {
            "customer_id": self.choice(
                [f"C{self.randrange(60)}"] * 3 + ["C1", "C2", None]
            ),
            "name": self.choice(NAMES),
            "email": self.choice(
                [f"É{self.randrange(50)}@x.test"] * 5 + [" é1@X.test", "", None]
            ),
            "gender": self.choice(["F", "M", None]),
            "date_of_birth": self.choice(
                [*birth_dates, "1960-12-31", "2025-02-30", None]
            ),
            "signup_date": self.choice([*signup_dates, "", None]),
            "address": self.choice(['1 "Main"\nRoad', "  ", None]),
            "load_timestamp": self.choice(_LOAD_TIMES),
        }

    def agent(self) -> dict:
        return {
            "id": self.choice([1, 2, 3, 4, 5, 6, 8, None]),
            "name": self.choice(NAMES),
            "experience": self.choice(["Mid", "7", None]),
            "state": self.choice(["North", "North", "North", None]),
            "load_timestamp": self.choice(_LOAD_TIMES[:2]),
        }

    def staged(self, row_no: int) -> dict:
        feed = self.choice(ALL_FEEDS)
        raw_ids = [
            7,
            7.0,
            12.5,
            -12.5,
            "007",
            "+1.49",
            "",
            "1,204",
            True,
            2**63,
            None,
            *range(9),
        ]
        values = {
            **self.agent(),
            **self.call(),
            **self.written("request_id"),
            **self.customer(),
        }
        values.update(
            {column: self.choice(raw_ids) for column in ("id", "agent_id", "record_id")}
        )
        document = {
            key: values.get(column, "S1") for column, key in feed.source_keys.items()
        }
        document["load_timestamp"] = self.choice([1763632800, "2025-11-20", "late"])
        document[self.choice(["extra", "Extra", "agent id"])] = self.choice(
            [[1], {"a": 1}, False]
        )
        document.pop(self.choice(list(document)))
        valid_paths = [
            f"{feed.name}/{suffix}"
            for suffix in ("d1/a.parquet", "d2/b/a.parquet", "/.parquet")
        ]
        invalid_paths = [
            f"{feed.name}/a.parquet",
            f"{feed.name}/d/a.PARQUET",
            f"x{valid_paths[0]}",
        ]
        payloads = [
            *[json.dumps(document)] * 15,
            "[1]",
            "null",
            '{"iD": 1',
            '{"iD": 1} more',
        ]
        path = self.choice(valid_paths * 5 + invalid_paths)
        return {"stage_path": path, "row_no": row_no, "data": self.choice(payloads)}


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    table_names = [
        "web_form_request_1",
        "web_form_requestsX",
        "web_form_request",
        "Web_Form_Request_2",
    ]
    catalog = [
        {"table_name": n, "table_schema": s}
        for n in table_names
        for s in ("support", "old")
    ]
    forms = [generator.written("request_id") for _ in range(150)]
    tables = {
        "call_logs_raw": [generator.call() for _ in range(300)],
        "social_media_raw": [generator.written("complaint_id") for _ in range(150)],
        "web_forms_raw": forms
        + _make_weekly_forms([1, 2, 3, 4, 5, 8, 0, 30, 1, 1, 1, 20]),
        "customers_raw": [generator.customer() for _ in range(120)],
        "agents_raw": [generator.agent() for _ in range(16)],
        "web_db_rows": [
            {**form, **generator.choice(catalog), "agent_id": "1.0"} for form in forms
        ],
    }
    tables = {name: rows + generator.sample(rows, 5) for name, rows in tables.items()}
    tables["web_db_tables"] = [
        *catalog,
        {**catalog[0], "table_name": "web_form_request_empty"},
    ]
    tables["stage_rows"] = [generator.staged(row_no) for row_no in range(1, 400)]
    return tables


def _make_weekly_forms(weekly_counts: list[int]) -> list[dict]:
    """Build web form complaints in one category, dated on the same weekday of consecutive weeks."""
    return [
        {
            "request_id": f"W{week}-{index}",
            "complaint_category": "outage",
            "request_date": str(_BASE_TIMESTAMPS[0] + timedelta(weeks=week)),
        }
        for week, count in enumerate(weekly_counts)
        for index in range(count)
    ]
