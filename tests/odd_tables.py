"""Small synthetic test tables with nulls, duplicates, hot keys and malformed text."""

import json
from datetime import datetime, timedelta
from random import Random

from tillroll.schemas import json_key

_RESOURCES = [f"RES.{n}" for n in range(30)] + [
    "",
    " RES.1",
    "res.2",
    'a|"b"\nc',
    "é",
    "😀",
]
_RESOURCES.append("\uffee")
_USERS = [f"USR.{n}" for n in range(12)] + ["", "usr.1", None]
_LISTED_CATEGORY_IDS = [
    "CAT.01",
    "CAT.02",
    "CAT.03",
    "CAT.071",
    "CAT.7.2",
    "CAT.misc",
    "",
    None,
]
_CATEGORY_IDS = ["CAT.001"] * 6 + ["CAT.002", "CAT.07.02", "CAT.01", "", None]
_NAMES = ["Plain", " padded ", 'a|"b"', "two\r\nlines", "back\\slash", "#1", "", None]
_RATES = ["0.125", "0.3333", "0.5", "0.50", "0.0", "tbd", None]
_PRICES = ["4.99"] * 4 + ["5.0", "5.00", "-4.99", "-7", "0.0001", "999999999.9999"]
_PRICES += ["4,99", "", None]
_DURATIONS = [1, 60, 60, 1800, 3601, 86400, 86401, 0, -60, 2**31 - 1, None]
_UTC_OFFSETS = ["+00:00"] * 4 + ["-07:00", "+05:30", "+18:00", "Z", ".125-03:00"]
_DAYS = [
    "2024-01-31",
    "2024-02-01",
    "2024-02-29",
    "2024-03-10",
    "2024-03-21",
    "2024-03-22",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "../../x",
    "2024/02/29 10:00:00",
    "2024-02-29",
    "2024-02-30T10:00:00Z",
    "2024-02-29T10:00:00",
    "2024-02-29T24:00:00Z",
    "2024-02-29T10:00:00+18:01",
    "2024-02-29T10:00:00Z\n",
    "1969-12-31T23:59:59.5+01:00",
]
_INVALID_BODIES = [None, "", "null", "[]", "{}", "{'id': 1}", "id=1", '{"id": "cut']


class _RecordGenerator(Random):
    def skewed(self, values: list):
        """Return the first value with probability 1/3; otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def moment(self) -> datetime:
        midnight = datetime.fromisoformat(self.choice(_DAYS))
        return midnight + timedelta(minutes=30 * self.randrange(48))

    def time(self, ts: datetime) -> str | None:
        if self.random() < 0.15:
            return self.choice(_INVALID_TIMESTAMPS)
        return ts.isoformat() + self.choice(_UTC_OFFSETS)

    def event(self, ts: datetime) -> dict:
        return {
            "event_id": self.skewed(
                ["stuck", None, "None", "", *[f"{n:x}" for n in range(400)]]
            ),
            "event_time": self.time(ts),
            "process_time": self.time(
                ts + timedelta(seconds=self.choice([-5, 5, 5, 90_000]))
            ),
            "resource_id": self.skewed([*_RESOURCES, None]),
            "user_id": self.skewed(_USERS),
            "country_code": self.skewed(["DE", "NA", "de", " DE", "", None]),
            "duration": self.choice(_DURATIONS),
            "item_price": self.choice(_PRICES),
        }

    def resource(self) -> dict:
        return {
            "name": self.skewed(_NAMES),
            "category_id": self.choice(_CATEGORY_IDS),
            "provider_id": self.skewed([*[f"PRO.{n}" for n in range(14)], None]),
            "promotion": self.choice([True, False, None]),
        }

    def email(self) -> str:
        padding = self.choice(["{}", " {}", "{} "])
        return padding.format(self.choice("aAéÉ") + str(self.randrange(12)))

    def document(self, record: dict) -> str | None:
        if self.random() < 0.1:
            return self.choice(_INVALID_BODIES)
        fields = {
            json_key(key): value
            for key, value in record.items()
            if self.random() > 0.02
        }
        if self.random() < 0.1:
            fields[self.choice(["duration", "promotion", "age"])] = self.choice(
                ["7", 7.5, 2**31]
            )
        if self.random() < 0.1:
            fields["extra"] = self.choice([[1], {"id": "inner", "duration": 0.5}])
        return json.dumps(
            fields, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def requests(self, records: list[dict]) -> list[tuple]:
        bodies = [
            self.document(record)
            for record in records
            for _ in range(self.randint(1, 2))
        ]
        return [
            (request_id, self.moment(), body) for request_id, body in enumerate(bodies)
        ]

    def delivery(self, delivery_id: int) -> dict:
        ts = self.moment()
        received_at = ts + timedelta(days=self.choice([0, 0, 0, 0, 1, 9]))
        return {
            "delivery_id": delivery_id,
            "received_at": received_at,
            **self.event(ts),
        }

    def stored_object(self, index: int) -> tuple:
        event = self.event(self.moment()) | {
            "event_id": self.choice([f"{index:x}"] * 9 + [None])
        }
        if self.random() < 0.2:
            event["use_id"] = event.pop("user_id")
        prefix = self.choice(
            ["events/"] * 6 + ["events/restored/", "Events/", "tmp/events/"]
        )
        return f"{prefix}event-{index:x}.json", self.moment(), self.document(event)

    def category(self) -> dict:
        return {
            "id": self.choice(_LISTED_CATEGORY_IDS),
            "name": self.skewed(_NAMES),
            "percent": self.skewed(_RATES),
        }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate edge-case rows for every input table, keyed by table name."""
    gen = _RecordGenerator(seed)
    events = [gen.delivery(i) for i in range(600)]
    events += gen.sample(events, 40) + events[:1] * 200
    gen.shuffle(events)
    catalog_ids = _RESOURCES[:20] + _RESOURCES[32:]
    ages = [0, 19, 119, None]
    emails = sorted({gen.email() for _ in range(60)})
    return {
        "usage_events": events,
        "event_objects": [gen.stored_object(i) for i in range(200)],
        "event_requests": gen.requests([gen.event(gen.moment()) for _ in range(200)]),
        "resource_docs": [
            {"id": resource_id, **gen.resource()} for resource_id in catalog_ids
        ],
        "resource_requests": gen.requests(
            [
                {"id": gen.skewed([*_RESOURCES[::2], None, 7]), **gen.resource()}
                for _ in range(90)
            ]
        ),
        "user_profiles": [
            {"email": email, "id": gen.skewed(_USERS[::-1]), "age": gen.choice(ages)}
            for email in emails
        ],
        "user_requests": gen.requests(
            [
                {
                    "email": gen.skewed([*emails, "new", "", None]),
                    "name": name,
                    "age": 30,
                }
                for name in _NAMES * 6
            ]
        ),
        "categories": [{"line_no": line_no, **gen.category()} for line_no in range(12)]
        + [{"line_no": 12, "id": "CAT.01", "name": "Big", "percent": "0.3333"}],
        "category_responses": gen.requests(
            [
                {"content": [gen.category() for _ in range(gen.randrange(9))]}
                for _ in range(16)
            ]
        ),
    }
