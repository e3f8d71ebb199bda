"""Tests for window summary, pricing and offset rules, using hand-calculated expected values."""

import pytest

from feedstats.operators.summaries import Windowing, summarise_windows
from feedstats.plans.blocks import block_stats
from feedstats.plans.delivery import offset_audit
from feedstats.plans.windows import transaction_stats_5m
from feedstats.sources.tables import InputTables
from tests.checks import rows_of
from tests.tables import (
    at,
    make_block,
    make_rate,
    make_transaction,
    write_feeds,
    write_tables,
)

# Cases fill consecutive windows. Each holds messages and the expected (max, max EUR, total, total EUR, count, timestamp).
WINDOW_CASES = {
    "the last amount of a hash and the last rate count, and every message is counted": (
        [
            make_transaction(0, "a", 1.5),
            make_transaction(1, "b", 2),
            make_rate(2, 10),
            make_transaction(3, "a", 3, "last"),
            make_rate(4, 20),
        ],
        (3.0, 60.0, 5.0, 100.0, 3, "last"),
    ),
    "a rate alone gives a summary of zeros": (
        [make_rate(299.999999, 10)],
        (0.0, 0.0, 0.0, 0.0, 0, ""),
    ),
    "the rate of the window before is not used": (
        [make_transaction(0, "a", 1.5)],
        (1.5, 0.0, 1.5, 0.0, 1, "t"),
    ),
    "the maximum is at least zero": (
        [make_transaction(0, "a", -2), make_rate(1, 10)],
        (0.0, 0.0, -2.0, -20.0, 1, "t"),
    ),
    "null hashes are one hash, apart from the empty one": (
        [
            make_transaction(0, None, 1),
            make_transaction(1, None, 4),
            make_transaction(2, "", 2),
            make_rate(3, 1),
        ],
        (4.0, 4.0, 6.0, 6.0, 3, "t"),
    ),
    "an overwritten amount is not the maximum": (
        [
            make_transaction(5, "a", 3),
            make_transaction(5, "a", 1),
            make_rate(5, 7),
            make_rate(5, 2),
        ],
        (1.0, 2.0, 1.0, 2.0, 2, "t"),
    ),
    "a last timestamp of null stays null": (
        [make_transaction(0, "a", 1), make_transaction(1, "b", 1, None)],
        (1.0, 0.0, 2.0, 0.0, 2, None),
    ),
}


@pytest.fixture(scope="module")
def summaries(spark, tmp_path_factory):
    messages = [
        (feed, 300 * window_index + seconds, payload)
        for window_index, (window_messages, _) in enumerate(WINDOW_CASES.values())
        for feed, seconds, payload in window_messages
    ]
    summary_rows = rows_of(
        transaction_stats_5m(
            spark, write_feeds(tmp_path_factory.mktemp("windows"), messages)
        )
    )
    return dict(zip(WINDOW_CASES, (row[1:] for row in summary_rows), strict=True))


@pytest.mark.parametrize("rule", WINDOW_CASES)
def test_window_summary_matches_expected(summaries, rule):
    assert summaries[rule] == WINDOW_CASES[rule][1]


def test_tumbling_windows_support_start_offset(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path, [make_transaction(seconds, "a", 1) for seconds in (6.9, 7, 66.9, 67)]
    )
    actual_df = summarise_windows(
        InputTables(spark, data_dir).valid(), Windowing(60, offset=7)
    )
    assert rows_of(actual_df, "window_start", "nb_transaction") == [
        (at(-53), 1),
        (at(7), 2),
        (at(67), 1),
    ]


@pytest.mark.parametrize(("seconds", "offset"), [(0, 0), (60, 60), (60, -1)])
def test_invalid_window_spec_is_rejected(seconds, offset):
    with pytest.raises(ValueError):
        Windowing(seconds, offset)


def test_block_uses_latest_rate_as_of_arrival_regardless_of_age(spark, tmp_path):
    messages = [
        make_block(0, 2),
        make_rate(1, 10),
        make_block(2, 3),
        make_block(3, 1),
        make_rate(3, 99),
        make_rate(3, 20),
        make_block(900_000, 2),
    ]
    priced_df = block_stats(spark, write_feeds(tmp_path, messages))
    assert rows_of(priced_df, "seq", "block_reward_euro") == [
        (0, 0.0),
        (1, 30.0),
        (2, 20.0),
        (3, 40.0),
    ]


def test_offset_gaps_are_counted_within_and_across_bitmap_words(spark, tmp_path):
    offsets = (-65, -64, -1, 0, 0, 62, 63, 64, 127, 200)
    data_dir = write_tables(
        tmp_path,
        rate_feed=[(seq, at(0), 0, n, None, None) for seq, n in enumerate(offsets)],
    )
    assert rows_of(offset_audit(spark, data_dir)) == [
        ("rate", 0, 10, 9, 1, -65, 200, 4, 62 + 61 + 62 + 72, 72)
    ]
