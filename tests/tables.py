"""Builders for small test input tables. All payloads, including the corrupt ones, are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START = datetime(2024, 2, 29, 23, 0)
TOPICS = {feed: f"coin-{feed}" for feed in ("transaction", "rate", "block")}

_TIME = pa.timestamp("us")
_LONG = pa.int64()
_TEXT = pa.string()
_FEED_COLUMNS = {
    "seq": _LONG,
    "arrival_time": _TIME,
    "msg_partition": _LONG,
    "msg_offset": _LONG,
    "msg_key": _TEXT,
    "msg_value": _TEXT,
}
_DOCUMENT_KEY_COLUMNS = {"doc_index": _TEXT, "doc_type": _TEXT, "doc_id": _TEXT}
COLUMNS = {
    "transaction_feed": _FEED_COLUMNS,
    "rate_feed": _FEED_COLUMNS,
    "block_feed": _FEED_COLUMNS,
    "offset_commits": {
        "commit_id": _LONG,
        "committed_at": _TIME,
        "consumer_group": _TEXT,
        "feed": _TEXT,
        "msg_partition": _LONG,
        "next_offset": _LONG,
    },
    "stored_documents": {
        **_DOCUMENT_KEY_COLUMNS,
        "doc_version": _LONG,
        "indexed_at": _TIME,
        "document": _TEXT,
    },
    "index_requests": {
        "request_id": _LONG,
        "requested_at": _TIME,
        **_DOCUMENT_KEY_COLUMNS,
        "document": _TEXT,
        "params": _TEXT,
    },
    "feed_documents": {
        **_DOCUMENT_KEY_COLUMNS,
        "indexed_at": _TIME,
        **dict.fromkeys(("rate_seq", "block_seq", "window_epoch"), _LONG),
        "document": _TEXT,
    },
}

# (feed, arrival time in seconds after START, payload)
Message = tuple[str, float, str | None]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def format_timestamp(seconds: float) -> str:
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%SZ")


def make_transaction(
    seconds: float,
    transaction_hash: str | None,
    amount: object,
    time_text: object = "t",
) -> Message:
    payload = {
        "transaction_total_amount": amount,
        "transaction_hash": transaction_hash,
        "transaction_timestamp": time_text,
    }
    return "transaction", seconds, json.dumps(payload)


def make_rate(seconds: float, value: object, time_text: object = "t") -> Message:
    return "rate", seconds, json.dumps({"rate": value, "timestamp": time_text})


def make_block(
    seconds: float,
    reward: object,
    miner: str | None = "m",
    time_text: object = "t",
    **extra_fields: object,
) -> Message:
    payload = {
        "block_reward": reward,
        "block_found_by": miner,
        "block_timestamp": time_text,
        **extra_fields,
    }
    return "block", seconds, json.dumps(payload)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet. Tables with no rows provided are written empty."""
    folder.mkdir(exist_ok=True)
    for table, columns in COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(table, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{table}.parquet",
        )
    return str(folder)


def write_feeds(
    folder: Path, messages: Iterable[Message], **rows_by_table: Iterable[Sequence]
) -> str:
    """Write messages to their feeds in reverse order. Each feed's ``seq`` and offsets count from 0 in input order."""
    feeds: dict[str, list] = {}
    for feed, seconds, payload in messages:
        feed_rows = feeds.setdefault(f"{feed}_feed", [])
        feed_rows.insert(
            0, (len(feed_rows), at(seconds), 0, len(feed_rows), "producer", payload)
        )
    return write_tables(folder, **feeds, **rows_by_table)


def make_kafka_stream(
    spark: SparkSession,
    folder: Path,
    messages: Sequence[Message],
    partition_offsets: Sequence[tuple[int, int]] = (),
) -> DataFrame:
    """Stream messages with the Kafka source schema. ``partition_offsets`` holds one (partition, offset) per message."""
    folder.mkdir()
    partition_offsets = partition_offsets or [
        (0, offset) for offset in range(len(messages))
    ]
    records = [
        {
            "key": b"producer",
            "value": payload.encode(),
            "topic": TOPICS[feed],
            "partition": partition,
            "offset": offset,
        }
        | {"timestamp": at(seconds).replace(tzinfo=UTC)}
        for (feed, seconds, payload), (partition, offset) in zip(
            messages, partition_offsets
        )
    ]
    pq.write_table(pa.Table.from_pylist(records), folder / "records.parquet")
    schema = "key binary, value binary, topic string, partition bigint, offset bigint, timestamp timestamp"
    return spark.readStream.schema(schema).parquet(str(folder))


_DAY = 86_400
# Cover both sides of a month boundary and the New York DST gap on 10 March 2024.
_BURST_STARTS = (0, 3_600, 2 * _DAY, 5 * _DAY, 9 * _DAY + 3 * 3_600)
_HASHES = (
    None,
    "",
    "a",
    "A",
    "a ",
    "123",
    "true",
    "{b}",
    'é\n"',
    *(f"h{n}" for n in range(40)),
)
_MINERS = (
    None,
    "",
    " ",
    "Pool",
    "pool ",
    " POOL",
    "Poöl",
    "Poöl",
    "矿池",
    *(f"m{n}" for n in range(5)),
)
_AMOUNTS = (0, -0.0, -3.5, 0.0001, 0.01, 1, 1000, 1e-12, 2e6, -4e6)
_EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "1709247600",
    "2024-02-30T00:00:00Z",
    "2024-03-01 00:00:00",
    "1969-12-31T23:59:59Z",
    "2044-01-01T00:00:00Z",
)
_DELAYS = (0, 1, 5, 299, 300, 301, 599, 600, 601, -599, -600, -601, 4_000, 2 * _DAY)
_PARAMS = (
    None,
    "",
    "{}",
    "[]",
    "x=1",
    '"s"',
    "{} {}",
    '{"a": null, "A": "\\u00e9\\"1", "a ": true}',
    '{"n": 1, "n": -2.5}',
)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write unsorted tables containing ties, window boundary values, hot keys, nulls and malformed JSON."""
    rng = random.Random(seed)
    feeds = {
        "transaction_feed": _generate_feed_rows(
            rng,
            700,
            lambda s, t: make_transaction(
                s, _skewed_choice(rng, _HASHES), _random_amount(rng), t
            ),
        ),
        "rate_feed": _generate_feed_rows(
            rng, 200, lambda s, t: make_rate(s, _random_rate(rng), t), not_before=400
        ),
        "block_feed": _generate_feed_rows(rng, 200, lambda s, t: _block(rng, s, t)),
    }
    commits = [
        (
            commit_id,
            at(rng.randrange(4)),
            group,
            feed,
            rng.randrange(num_partitions),
            rng.randrange(120),
        )
        for commit_id in range(40)
        for group, num_partitions in [
            rng.choice((("stats", 2), ("Stats", 5), ("archive", 1)))
        ]
        for feed in [rng.choice(("transaction", "rate", "block", "RATE"))]
    ]
    stored_docs = [
        (
            *doc_key,
            rng.randint(1, 3),
            _random_stored_time(rng),
            _random_document(rng, doc_key[0]),
        )
        for doc_key in _generate_document_keys(rng)
    ]
    target_keys = [row[:3] for row in stored_docs[:30]] + [
        ("rates", "rate", "new"),
        ("a/b", "x", "1"),
        ("Rates", "rate", "new"),
    ]
    target_keys += [(None, "rate", "1"), ("rates", "", "1"), ("rates", "rate", None)]
    texts = (
        stored_docs[0][5],
        stored_docs[1][5],
        '{"a": 1}',
        '{"a":1}',
        None,
        "[]",
        '{"a": 1',
        '{"a": 1} x',
        " {}\n",
    )
    requests = [
        (
            request_id,
            at(rng.randrange(60)),
            *_skewed_choice(rng, target_keys),
            rng.choice(texts),
            rng.choice(_PARAMS),
        )
        for request_id in rng.sample(range(1_000), 200)
    ]
    return write_tables(
        folder,
        **feeds,
        offset_commits=commits + commits[:5],
        stored_documents=stored_docs,
        index_requests=requests + requests[:20],
        feed_documents=_generate_sourced_documents(rng, feeds, stored_docs),
    )


def _generate_sourced_documents(
    rng: random.Random, feeds: dict[str, list], stored_docs: list[tuple]
) -> list[tuple]:
    """Generate documents from raw rate payloads, many duplicated, plus others with arbitrary or missing source references."""
    rates = (_skewed_choice(rng, feeds["rate_feed"]) for _ in range(300))
    rows = [
        (
            "rates",
            rng.choice(("rate",) * 9 + ("draft",)),
            f"r{i}",
            at(rng.randrange(3)),
            seq,
            1,
            None,
            text or "",
        )
        for i, (seq, *_, text) in enumerate(rates)
    ]
    window_epoch = int(at(3_900).replace(tzinfo=UTC).timestamp())
    for *doc_key, _, indexed_at, text in stored_docs:
        rows.append(
            (
                *doc_key,
                indexed_at,
                None,
                rng.choice(feeds["block_feed"])[0],
                rng.choice((window_epoch, 1)),
                text,
            )
        )
    return rows


def _skewed_choice(rng: random.Random, choices: Sequence):
    """Return ``choices[2]`` a third of the time to simulate a hot key; otherwise sample uniformly."""
    return choices[2] if rng.random() < 1 / 3 else rng.choice(choices)


def _random_amount(rng: random.Random) -> float:
    return (
        rng.choice(_AMOUNTS)
        if rng.random() < 0.2
        else round(10 ** rng.gauss(0, 1.5), 8)
    )


def _random_rate(rng: random.Random) -> float:
    return (
        rng.choice((0, -20_000, 200_000, 20_000))
        if rng.random() < 0.2
        else round(rng.gauss(20_000, 150), 4)
    )


def _block(rng: random.Random, seconds: float, time_text: str | None) -> Message:
    extra_fields = (
        {"block_hash": _skewed_choice(rng, _HASHES)} if rng.random() < 0.7 else {}
    )
    return make_block(
        seconds,
        rng.choice((6.25, 6.25, 7, 0, -1)),
        rng.choice(_MINERS),
        time_text,
        **extra_fields,
    )


def _generate_feed_rows(
    rng: random.Random, count: int, make_message, not_before: int = 0
) -> list[tuple]:
    rows = []
    for seq in rng.sample(range(-count, 10 * count), count):
        sampled_seconds = rng.choice(_BURST_STARTS) + rng.choice(
            (rng.randrange(0, 8_000, 100), round(rng.uniform(0, 8_000), 6))
        )
        seconds = max(
            not_before, _skewed_choice(rng, (sampled_seconds, sampled_seconds, 3_900))
        )
        time_text = (
            rng.choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else format_timestamp(seconds - rng.choice(_DELAYS))
        )
        payload = make_message(seconds, time_text)[2]
        offset = rng.randrange(150) + rng.choice((0, 0, 0, 1 << 20, 1 << 40))
        key = rng.choice((None, "", "p1", "p1", "P1", "p2"))
        rows.append(
            (
                seq,
                at(seconds),
                rng.randrange(3),
                offset,
                key,
                _fuzz_payload(rng, payload),
            )
        )
    return rows


def _fuzz_payload(rng: random.Random, payload: str) -> str | None:
    """Return the payload unchanged 70% of the time; otherwise return a random valid or malformed variant."""
    if rng.random() < 0.7:
        return payload
    fields = json.loads(payload)
    numeric_key, *_, last_key = fields
    return rng.choice(
        (
            f" \n{json.dumps(fields, indent=1, ensure_ascii=False)}\r\n",
            json.dumps(
                {
                    "inner": {numeric_key: None},
                    **fields,
                    "list": ["}", 1.5e300, {"": False}],
                }
            ),
            f'{{"{numeric_key}": "first", {payload[1:]}',
            f'{payload[:-1]}, "{numeric_key}": "12.50"}}',
            json.dumps(
                {
                    **fields,
                    numeric_key: rng.choice(
                        ("-007.5", "1e3", "1,5", " 1", "NaN", None, True, [1])
                    ),
                }
            ),
            json.dumps({**fields, numeric_key: "3", last_key: 5}),
            json.dumps({**fields, last_key: rng.choice((5, False, {}, []))}),
            json.dumps(
                {
                    key.upper() if key == numeric_key else key: value
                    for key, value in fields.items()
                }
            ),
            f'{payload[:-1]}, "{numeric_key}": {rng.choice(("1e999", "NaN", "01"))}}}',
            payload[: rng.randrange(len(payload))],
            payload + rng.choice((" x", "}", "]", ",1", payload)),
            payload.replace('"', "'"),
            rng.choice(
                (
                    None,
                    "",
                    " \t\n",
                    "null",
                    "7",
                    '"text"',
                    f"[{payload}]",
                    "{}",
                    "<html>",
                )
            ),
        )
    )


def _generate_document_keys(rng: random.Random) -> list[tuple[str, str, str]]:
    index_type_pairs = [
        ("rates", "rate"),
        ("blocks", "block"),
        ("transactions", "transaction"),
    ] * 5
    index_type_pairs += [
        ("rates", "draft"),
        ("blocks", "draft"),
        ("scratch", "rate"),
        ("", "block"),
    ]
    doc_keys = {
        (*rng.choice(index_type_pairs), f"{rng.choice('aAé')}{rng.randrange(60)}")
        for _ in range(400)
    }
    return sorted(doc_keys, key=repr, reverse=True)


def _random_stored_time(rng: random.Random) -> datetime:
    return at(rng.choice((-40, -31, -30, -29, 0)) * _DAY + rng.randrange(0, 7_200, 150))


def _random_document(rng: random.Random, index: str) -> str:
    time_text = rng.choice((None, "", "t1", "t2"))
    coin_amount = rng.choice((0, 2, 2.0, 2.5, -1))
    euro_amount = coin_amount * rng.choice((0, 0, 100, 150.5))
    if index == "transactions":
        amounts = {
            "transaction_total_amount": coin_amount,
            "transaction_total_amount_euro": euro_amount,
            "max_amount": coin_amount,
        }
        fields = {
            **amounts,
            "max_amount_euro": euro_amount,
            "nb_transaction": rng.choice((0, 3, 4, 4.5)),
            "transaction_timestamp": time_text,
        }
    elif index == "blocks":
        fields = {
            "block_reward": coin_amount,
            "block_reward_euro": euro_amount,
            "foundBy": rng.choice(_MINERS[:5]),
            "block_timestamp": time_text,
        }
    else:
        fields = {
            "rate": rng.choice((0, -5, 100, 100.0, 150.5, 99)),
            "timestamp": time_text,
        }
    return _fuzz_payload(rng, json.dumps(fields)) or ""
