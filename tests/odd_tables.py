"""Small edge-case tables with ties, nulls, duplicates, boundary values and one hot channel.

All data is synthetic, including the chat messages and the deliberately malformed text.
"""

import json
import random
from datetime import timedelta, timezone

from chattide import schemas
from tests.made_up import (
    at,
    format_iso_timestamp,
    message,
    notification,
    make_rate_row,
    raw_frame,
    make_raw_record,
    session,
)

SECONDS_PER_DAY = 86_400
BOT_USER_ID = "58204417"
CHANNELS = ["7", "7", "7", "7", "10", "10", "9", "100", "é", "", "3", "44"]
USERS = [
    BOT_USER_ID,
    BOT_USER_ID,
    BOT_USER_ID,
    None,
    "",
    *(str(number) for number in range(1, 20)),
]
NAMES = [
    "Zorvanteli",
    "Zorvanteli",
    "Zorvanteli",
    "zorvanteli",
    "o'x",
    "",
    None,
    "Ｚ",
    "😀",
]
SESSIONS = [str(number) for number in range(95, 125)]
# Closed sessions with enough messages for an activity profile. Higher exponents skew chat earlier.
SHOWS = {"rush": 3, "twin": 3, "early": 1.5, "steady": 1, "build": 0.5, "finale": 0.2}
SHOW_SECONDS = 200
TEXTS = [
    *(None, "", " ", "gg", " GG ", "Gg", "gg\t", "ÉTÉ été", "é ノト 12", "😂 hi"),
    *('say "hi"\\\n', "a b\r", "see CLIPS.example/x", "clipsxexample", "clipſ.example"),
]
# Offsets that fall on, just before and just after window and interval boundaries.
TIME_OFFSETS_SECONDS = [0, 0, 0, 0, 0.000001, -0.000001, -0.5, 4.6]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-03-09",
    "2025-03-09 22:00:00Z",
    17,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseRowGenerator(random.Random(seed))
    return {
        schemas.COLLECTORS: generator.collectors(),
        schemas.POLLS: generator.polls(),
        schemas.FRAMES: generator.frames(),
        schemas.TOPIC: generator.records(),
        schemas.MESSAGES: generator.messages(),
        schemas.SESSIONS: generator.sessions(),
        schemas.MINUTE_RATES: generator.rates(60),
        schemas.FIVE_SECOND_RATES: generator.rates(5),
        schemas.IMPORTED_MESSAGES: generator.imported_messages(),
        schemas.CHATTER_LABELS: generator.labels(),
    }


def _make_full_show_messages() -> list[dict]:
    """Build 20 messages per `SHOWS` session from its exact start, plus one at its exclusive end."""
    return [
        message(
            f"{stream_id}{i}",
            SHOW_SECONDS * (i / 20) ** exponent,
            stream_id=stream_id,
            channel_id="44",
        )
        for stream_id, exponent in SHOWS.items()
        for i in range(21)
    ]


class _EdgeCaseRowGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def sometimes(self, probability: float) -> bool:
        return self.chance.random() < probability

    def moment(self, span_seconds: int, step: int = 5) -> float:
        return self.chance.randrange(0, span_seconds, step) + self.pick(
            TIME_OFFSETS_SECONDS
        )

    def time_text(self, seconds: float) -> object:
        """Return the timestamp in a random supported format, or occasionally an invalid value."""
        if self.sometimes(0.03):
            return self.pick(INVALID_TIMESTAMPS)
        offset_time = at(seconds).astimezone(timezone(-timedelta(hours=3, minutes=30)))
        naive_time = (at(seconds) + timedelta(hours=8)).replace(tzinfo=None)
        iso_nanos = format_iso_timestamp(seconds).replace("Z", "999Z")
        return self.pick(
            [
                format_iso_timestamp(seconds),
                iso_nanos,
                offset_time.isoformat(),
                naive_time.isoformat(),
            ]
        )

    def damaged(self, text: str) -> str:
        """Return the JSON text, occasionally corrupted so that it is not a single JSON object."""
        if not self.sometimes(0.05):
            return self.pick(["", " ", "\n"]) + text
        malformed = [
            text[:-1],
            text[: len(text) // 2],
            text + "}",
            text + text,
            f"[{text}]",
        ]
        return self.pick([*malformed, f"{text},{text}", "", "null", "12", "<html>"])

    def shuffled_fields(self, fields: dict) -> dict:
        """Shuffle the fields, randomly dropping some and casting some numeric IDs to integers."""
        retained_fields = [item for item in fields.items() if not self.sometimes(0.02)]
        self.chance.shuffle(retained_fields)
        return {
            name: int(value) if str(value).isdigit() and self.sometimes(0.1) else value
            for name, value in retained_fields
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.chance.sample(rows, len(rows) // 10) + rows[:1] * 20
        self.chance.shuffle(rows)
        return rows

    def collectors(self) -> list[dict]:
        users = [{"login": f"name{c}", "id": c} for c in CHANNELS if c != "44"]
        edge_case_users = [
            {"login": "name7", "id": 70},
            {"login": "noid"},
            {"id": "5"},
            None,
            3,
        ]
        payloads = [
            {"data": users},
            {"data": users[:6] + edge_case_users},
            {"data": []},
            {"data": 1},
        ]
        bodies = [
            *map(json.dumps, payloads),
            json.dumps(payloads[0])[:-2],
            None,
            json.dumps(payloads[0]),
        ]
        login_lists = ["name7,NAME10, name9,,name7,nameÉ,noid,", ""]
        return [
            {
                "collector_id": collector_id,
                "login_list": login_lists[collector_id % 3 == 2],
                "http_status": 200 if collector_id < 6 else None,
                "body": body,
            }
            for collector_id, body in enumerate(bodies)
        ]

    def polls(self) -> list[dict]:
        rows = []
        for i in range(150):
            seconds = 5400 + i // 3 * 30
            streams = [
                self.shuffled_fields(
                    {
                        "id": SESSIONS[(CHANNELS.index(channel) * 3 + i // 25) % 30]
                        + suffix,
                        "user_id": channel,
                        "user_name": self.pick(NAMES),
                        "started_at": self.time_text(seconds - self.moment(600) + 30),
                        "viewer_count": self.pick([0, 3, 10, 2.5, "12", None]),
                    }
                )
                for channel in self.chance.sample(
                    CHANNELS[:-2], self.pick([0, 6, 8, 10])
                )
                for suffix in [self.pick(["", "", "", "0", "00"])]
            ]
            rows.append(
                {
                    "poll_id": i * 7 % 151,
                    "collector_id": self.pick([1, 1, 2, 3]),
                    "polled_at": at(seconds),
                    "channel_ids": self.chance.sample(
                        [*CHANNELS[:-2], None], self.pick([0, 9])
                    ),
                    "http_status": self.pick([200] * 6 + [503, None]),
                    "body": self.damaged(json.dumps({"data": [*streams, None]})),
                }
            )
        return self.with_repeats(rows)

    def fragment(self) -> object:
        emote = {"text": self.pick(TEXTS), "emote": {"id": self.pick(["1", 2, None])}}
        mention = {"text": "@", "mention": {"user_id": self.pick(USERS)}, "emote": None}
        return self.pick(
            [emote, emote, mention, mention, mention, {"emote": "x"}, None, "word"]
        )

    def frame_text(self, seconds: float) -> str:
        if self.sometimes(0.08):
            message_type = self.pick(
                ["session_welcome", "session_reconnect", "session_keepalive", None]
            )
            payload = self.pick([{"session": {"id": f"c{seconds}"}}, {}, "odd"])
            return json.dumps(
                {"metadata": {"message_type": message_type}, "payload": payload}
            )
        fragments = [self.fragment() for _ in range(self.pick([0, 1, 1, 3]))]
        event = {
            "message_id": f"e{self.chance.randrange(900, 1900)}",
            "broadcaster_user_id": self.pick(CHANNELS),
            "broadcaster_user_name": self.pick(NAMES),
            "chatter_user_id": self.pick(USERS),
            "chatter_user_name": self.pick(NAMES),
            "message": self.pick(
                [{"text": self.pick(TEXTS), "fragments": fragments}] * 9 + [5]
            ),
        }
        subscription_type = (
            "channel.follow" if self.sometimes(0.03) else "channel.chat.message"
        )
        timestamp = self.time_text(seconds - self.pick([0, 0, 0, 5, 300]))
        return notification(timestamp, subscription_type, **self.shuffled_fields(event))

    def frames(self) -> list[dict]:
        rows = []
        for frame_id in range(900):
            seconds = 5400 + self.moment(1500, step=10)
            text = self.damaged(self.frame_text(seconds))
            rows.append(raw_frame(frame_id, text, seconds, self.pick([1, 1, 2, 3])))
        return self.with_repeats(rows)

    def records(self) -> list[dict]:
        rows, offsets = [], {0: -40, 1: 2**31 - 50, 5: 0}
        for _ in range(1200):
            appended = 2700 + self.chance.randrange(0, 1800, 5)
            delay = self.pick([0, 0, 30, 120, self.moment(900)])
            event = {
                "event_id": (
                    f"e{self.chance.randrange(1000)}" if self.sometimes(0.9) else "e999"
                ),
                "channel_id": self.pick(CHANNELS),
                "channel_name": self.pick(NAMES),
                "stream_id": self.pick([None, "unknown", "950", *SESSIONS[:5]]),
                "user_id": self.pick([*USERS, "new", "newer"]),
                "username": self.pick(NAMES),
                "text": self.pick(TEXTS),
                "timestamp": self.time_text(appended - delay),
                "more": {"text": ["}"]},
            }
            text = json.dumps(
                self.shuffled_fields(event), ensure_ascii=self.sometimes(0.5)
            )
            value = self.damaged(text).encode()
            if self.sometimes(0.02):
                value = self.pick(
                    [None, b"\xff\xfe", value.replace(b"more", b"mo\xc3")]
                )
            partition = self.pick([0, 0, 1, 5])
            offsets[partition] += self.pick([1] * 8 + [2, 33])
            rows.append(make_raw_record(offsets[partition], value, appended, partition))
        return rows

    def messages(self) -> list[dict]:
        rows = []
        for i in range(1500):
            seconds = self.pick(
                [-2 * SECONDS_PER_DAY, -SECONDS_PER_DAY, -22 * 3600 - 300, 0, 2700]
            ) + self.moment(600)
            row = message(
                f"e{i + 800}",
                seconds,
                channel_id=self.pick(CHANNELS),
                channel_name=self.pick(NAMES) if seconds > 0 else "steady",
                stream_id=self.pick([None, None, "unknown", *SESSIONS[:12]]),
                user_id=self.pick(USERS),
                username=self.pick(NAMES),
                text_message=self.pick(TEXTS),
                ingested_at=at(seconds + self.pick([2, 2, -1, 60, self.moment(5000)])),
            )
            bot_burst_overrides = {
                "channel_id": "7",
                "user_id": BOT_USER_ID,
                "event_time": at(self.moment(60)),
            }
            rows.append({**row, **bot_burst_overrides} if i % 20 == 0 else row)
        return rows + _make_full_show_messages()

    def sessions(self) -> list[dict]:
        rows = []
        for stream_id in SESSIONS:
            start = self.pick(
                [-SECONDS_PER_DAY, -SECONDS_PER_DAY, 0, 0, 2400]
            ) + self.moment(600, step=60)
            end = self.pick(
                [None, start - 60, start, start + 120, start + 300, start + 3000.5]
            )
            channel_columns = {
                "channel_id": self.pick(CHANNELS),
                "channel_name": self.pick(NAMES),
            }
            rows.append(session(stream_id, start, end, **channel_columns))
        return rows + [
            session(show_id, 0, SHOW_SECONDS, channel_id="44") for show_id in SHOWS
        ]

    def rates(self, window_seconds: int) -> list[dict]:
        windows = {
            (
                self.pick(CHANNELS),
                self.pick([-SECONDS_PER_DAY, 0, 2700])
                + window_seconds * self.chance.randrange(40),
            )
            for _ in range(300)
        }
        return [
            make_rate_row(
                start,
                self.pick([0, 1, 1, 4, 5, 60]),
                window_seconds,
                channel_id=channel,
                channel_name=self.pick(NAMES),
                stream_id=self.pick([None, *SESSIONS]),
                updated_at=self.pick([None, at(start + 9)]),
            )
            for channel, start in sorted(windows)
        ]

    def imported_messages(self) -> list[dict]:
        return [
            {**row, "import_id": import_id}
            for import_id, row in enumerate(self.messages()[:300])
        ]

    def labels(self) -> list[dict]:
        return [
            {
                "label_id": label_id,
                "user_id": self.pick(
                    [user for user in USERS if user is not None] + ["silent"]
                ),
                "is_bot": self.pick([True, False, False]),
                "labelled_at": at(self.pick([-SECONDS_PER_DAY, 0, 60])),
            }
            for label_id in range(40)
        ]
