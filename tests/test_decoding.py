"""Test decoding of records, frames, responses and timestamps. Malformed inputs are synthetic."""

import itertools
import json
import random

from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.strict_json import JsonArraySpec, with_json_object
from chattide.functions.times import minutes_between, parse_timestamp
from chattide.sources.events import (
    EVENT_FIELDS,
    decode_records,
    encode_event,
    extract_event_fields,
)
from chattide.sources.frames import parse_chat_with_mentions, decode_frames
from chattide.sources.responses import observe_channels
from tests.compare import values
from tests.made_up import (
    make_dataframe,
    at,
    make_chat_frame,
    format_iso_timestamp,
    notification,
    make_poll,
    raw_frame,
    make_raw_record,
)

VALID_EVENT_JSON = json.dumps(
    {"event_id": "a", "channel_id": "42", "timestamp": format_iso_timestamp(0)}
)


def decoded(spark, payloads: list) -> list[dict]:
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    records = [make_raw_record(offset, value) for offset, value in enumerate(encoded)]
    decoded_df = decode_records(make_dataframe(spark, schemas.TOPIC, records)).orderBy(
        "record_offset"
    )
    return decoded_df.toArrow().to_pylist()


def test_rejects_payloads_that_are_not_a_single_json_object(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            f"[{VALID_EVENT_JSON}]",
            "{x",
            VALID_EVENT_JSON[:-1],
            VALID_EVENT_JSON[:-3],
        ),
        *(
            VALID_EVENT_JSON + "x",
            VALID_EVENT_JSON + "}",
            VALID_EVENT_JSON + VALID_EVENT_JSON,
            f"{VALID_EVENT_JSON},{VALID_EVENT_JSON}",
            VALID_EVENT_JSON + ",",
            VALID_EVENT_JSON + "]",
        ),
        VALID_EVENT_JSON.replace('"', "'"),
        VALID_EVENT_JSON.replace("}", ",}"),
        *(
            VALID_EVENT_JSON.replace("}", f', "{sentinel}": ""}} junk}}')
            for sentinel in ("_end", "_end_of_text")
        ),
        VALID_EVENT_JSON + ', {"_end": ""}]} junk',
        *(
            VALID_EVENT_JSON.replace('"a"', number)
            for number in ("1.", "1.5e", "01.5", "-01", "1.5.2")
        ),
        VALID_EVENT_JSON.replace('"a"', '"a\nb"'),
        VALID_EVENT_JSON.replace('"a"', r'"a\x"'),
        VALID_EVENT_JSON.replace('"a"', "NaN"),
        VALID_EVENT_JSON.replace('"a"', "007"),
        VALID_EVENT_JSON.replace("{", '{"more": [1,, 2], '),
        VALID_EVENT_JSON.replace("{", '{"text": {"a" 1}, '),
        VALID_EVENT_JSON.encode().replace(b'"a"', b'"\xff"'),
    ]
    rows = decoded(spark, payloads)
    assert [(payload, row["reason"]) for payload, row in zip(payloads, rows)] == [
        (payload, "not_json") for payload in payloads
    ]
    assert rows[-1]["record_value"] == payloads[-1] and rows[0]["record_value"] is None


def test_fuzzed_json_parsing_matches_python_parser(spark):
    """Check every truncation and many random mutations of a synthetic JSON object."""
    valid_json = '{"id": "a}", "deep": {"list": [1, {"x": null}]}, "data": [{"id": "é"}, {"id": "\\""}]}'
    rng = random.Random(1)
    texts = {valid_json[:end] for end in range(len(valid_json) + 1)}
    for _ in range(8000):
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            replacement = rng.choice(["", "{}", "null", *"{}[]\",: \n\\'1"])
            text = (
                text[:position]
                + replacement
                + text[position + rng.choice([0, 0, 1, 11]) :]
            )
        texts.add(text)

    def get_expected_id_presence(text: str) -> list[bool] | None:
        try:
            value = json.loads(text)
        except ValueError:
            return None
        if not isinstance(value, dict):
            return None
        items = value["data"] if isinstance(value.get("data"), list) else []
        return [
            isinstance(item, dict) and item.get("id") is not None
            for item in (value, *items)
        ]

    input_df = spark.createDataFrame([(text,) for text in texts], "text string")
    schema = "id string, data array<{item}>"
    array_spec = JsonArraySpec("data", "id string")
    parsed_rows = with_json_object(
        input_df, "json", F.col("text"), schema, array_spec
    ).collect()
    for text, value in parsed_rows:
        id_presence = value and [
            bool(item) and item.id is not None for item in (value, *(value.data or []))
        ]
        assert id_presence == get_expected_id_presence(text), text


def test_rejection_reason_reports_first_invalid_field(spark):
    payloads = [
        "{}",
        '{"event_id": "a", "channel_id": null}',
        VALID_EVENT_JSON.replace(format_iso_timestamp(0), "soon"),
        VALID_EVENT_JSON,
    ]
    reasons = [row["reason"] for row in decoded(spark, payloads)]
    assert reasons == ["no_event_id", "no_channel_id", "bad_timestamp", None]


def test_non_string_values_are_decoded_as_strings(spark):
    fields = '"text": [1,true], "event_id": 12, "channel_id": -3'
    payload = f'{{{fields}, "timestamp": "{format_iso_timestamp(0)}", "x": {{}}}}'
    [row] = decoded(spark, [f" {payload}\r\n"])
    assert (row["event_id"], row["channel_id"], row["text"]) == ("12", "-3", "[1,true]")
    assert row["user_id"] is None and row["reason"] is None


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = ["1.50", "1e3", "-0", "-2.5E-07", "12345678901234567890.5", "1e999", "10"]
    text = '"event_id": 1.50'
    payloads = [
        f'{VALID_EVENT_JSON[:-1]}, "text": {json.dumps(text)}, "user_id" :\t{n}}}'
        for n in numbers
    ]
    rows = decoded(spark, [*payloads, *(f"{payload} " for payload in payloads)])
    assert [(row["user_id"], row["text"]) for row in rows] == [
        (n, text) for n in numbers * 2
    ]


def test_strings_round_trip_through_wire_format(spark):
    texts = [None, "", " a ", "null", 'q"\\/', "a\nb\r\t\x00 ", "😂é́ノ", "x" * 100_000]
    null_fields = dict.fromkeys(EVENT_FIELDS)
    schema = ", ".join(f"{name} string" for name in EVENT_FIELDS)
    events_df = spark.createDataFrame(
        [{**null_fields, "text": text} for text in texts], schema
    )
    records_df = events_df.select(encode_event().alias("record_value"))
    payloads = [bytes(value) for (value,) in records_df.collect()]
    assert [json.loads(value) for value in payloads] == [
        {**null_fields, "text": t} for t in texts
    ]
    assert not any(b"\n" in value for value in payloads)
    assert values(extract_event_fields(records_df)) == values(events_df)


def test_parse_timestamp_accepts_only_valid_timestamps(either_spark):
    expected = {
        "2025-03-09T22:00:00Z": 0,
        "2025-03-09T22:00:59.999999999Z": 59.999999,
        "2025-03-09T22:00:00.5-00:30": 1800.5,
        "2025-03-10T06:00:00+08:00": 0,
        "2025-03-10T06:00:01": 1,
        **dict.fromkeys(
            ["2025", "2025-03-09", "2025-03-09 22:00:00Z", "2025-03-09T22:00Z", "now"]
        ),
        **dict.fromkeys(
            ["2025-02-30T00:00:00Z", "2025-03-09T24:00:00Z", "2025-03-09T22:00:60Z"]
        ),
        **dict.fromkeys(
            ["2025-03-09T22:00:00.1234567890Z", "2025-03-09T22:00:00Z\n", ""]
        ),
    }
    input_df = either_spark.createDataFrame(
        [(text,) for text in expected], "text string"
    )
    assert (
        dict(values(input_df.withColumn("time", parse_timestamp(F.col("text")))))
        == expected
    )


def test_session_minutes_round_down(spark):
    times_df = spark.createDataFrame(
        [(at(s),) for s in (-60.5, -0.5, 0, 59.6, 60)], "time timestamp"
    )
    minutes_df = times_df.select(minutes_between(F.lit(at(0)), "time").alias("minute"))
    assert values(minutes_df) == [(-2,), (-1,), (0,), (0,), (1,)]


def test_frames_are_classified_as_chat_skipped_or_malformed(spark):
    chat_json = notification(
        format_iso_timestamp(0),
        message_id="a",
        broadcaster_user_id=42,
        message="no object",
    )
    expected = {
        chat_json: None,
        chat_json[:-1]: "not_json",
        chat_json.replace('"no object"', '{"text": oops}'): "not_json",
        chat_json.replace("channel.chat.message", "channel.follow"): "not_chat",
        '{"metadata": "session_keepalive"}': "not_chat",
        chat_json.replace('"message_id"', '"other"'): "no_event_id",
        chat_json.replace(format_iso_timestamp(0), "yesterday"): "bad_timestamp",
    }
    rows = list(itertools.starmap(raw_frame, enumerate(expected)))
    frames_df = make_dataframe(spark, schemas.FRAMES, rows)
    assert values(decode_frames(frames_df), "frame_id", "reason") == list(
        enumerate(expected.values())
    )


def test_malformed_fragment_does_not_affect_other_fragments(spark):
    fragments = [{"mention": {"user_id": 7}}, "word", None, {"mention": 1}]
    fragments += [{"mention": {"user_id": user}} for user in ("3", None, "7")]
    frame = make_chat_frame(1, "a", 0, message={"fragments": fragments})
    chat_df = parse_chat_with_mentions(make_dataframe(spark, schemas.FRAMES, [frame]))
    assert values(chat_df, "mentions") == [(["7", "3"],)]


def test_empty_poll_reports_offline_and_failed_polls_are_ignored(spark):
    polls = [
        make_poll(1, "100"),
        make_poll(1, "100"),
        make_poll(2, None),
        make_poll(3, "100", status=503),
        {**make_poll(4, "100"), "body": '{"data": null}'},
        {**make_poll(5, "100"), "body": '{"data": [{"id": "100", "user_id": "42"}'},
    ]
    observations_df = observe_channels(make_dataframe(spark, schemas.POLLS, polls))
    assert values(observations_df, "poll_id", "stream_id") == [(1, "100"), (2, None)]
