"""Tests for parsing symbol lists, chart payloads and macro series. Malformed inputs are synthetic."""

import os
from datetime import date, datetime

from rankfolio.plans import ingest, macro
from rankfolio.sources import symbols
from rankfolio.sources.tables import read_table
from rankfolio.streaming.bar_streams import stream_payload_ingest
from tests.odd_market import make_chart_body
from tests.support import assert_rows, write_source_tables

FETCHED_AT = datetime(2025, 1, 10, 8)
MALFORMED_RESULT = ("malformed", "Malformed payload", 0)
EMPTY_RESULT = ("empty", "Empty result", 0)


def write_payloads(source_dir, *bodies):
    return write_source_tables(
        source_dir,
        chart_payloads=[
            (payload_id, "A", 0, FETCHED_AT, body)
            for payload_id, body in enumerate(bodies)
        ],
    )


def test_payload_status_uses_strict_validation(spark, tmp_path):
    valid_body = make_chart_body([1, None], [1, 2.5])
    cases = [
        (valid_body, ("ok", None, 2)),
        (f" \n{valid_body}\n", ("ok", None, 2)),
        (make_chart_body([1], None, []), ("ok", None, 1)),
        (
            '{"other": 1, "chart": {"result": [{"timestamp": [1]}, null]}}',
            ("ok", None, 1),
        ),
        ("{}", EMPTY_RESULT),
        ('{"chart": {"result": [null]}}', EMPTY_RESULT),
        (make_chart_body([], [1.0]), EMPTY_RESULT),
        (
            '{"chart": {"error": {"description": " Gone "}}}',
            ("provider_error", " Gone ", 0),
        ),
        (
            '{"chart": {"error": {"description": ""}}}',
            ("provider_error", "Provider error", 0),
        ),
        (
            '{"chart": {"error": {"description": null}}}',
            ("provider_error", "Provider error", 0),
        ),
        ('{"chart": {"error": {"description": 404}}}', MALFORMED_RESULT),
        ('{"chart": {"error": "text"}}', MALFORMED_RESULT),
        (make_chart_body([1, 2], []), MALFORMED_RESULT),
        (make_chart_body([1, 2], [1, 2], [1]), MALFORMED_RESULT),
        (make_chart_body([1.5], [1]), MALFORMED_RESULT),
        (make_chart_body([1], ["1.5"]), MALFORMED_RESULT),
        (make_chart_body([1], [float("nan")]), MALFORMED_RESULT),
        *[
            (body, MALFORMED_RESULT)
            for body in (
                None,
                "",
                "null",
                "[{}]",
                "<html>",
                "{'chart': {}}",
                valid_body[:-1],
            )
        ],
        *[
            (valid_body + suffix, MALFORMED_RESULT)
            for suffix in ("}", " x", valid_body, ', "more": 1')
        ],
        *[
            (valid_body + suffix, MALFORMED_RESULT)
            for suffix in (
                '],"x":[1',
                '],"x":[',
                '],"complete":true} <html>',
                "]}}",
                ",null",
            )
        ],
        *[
            (valid_body + suffix, MALFORMED_RESULT)
            for suffix in (']},"x":{"y":[1', ']},"wrapper":{"x":[' + valid_body)
        ],
        (make_chart_body([1, 2**63 - 1], [1, 2]), MALFORMED_RESULT),
        (make_chart_body([-9_223_372_037, None], [1, 2]), MALFORMED_RESULT),
        (make_chart_body([9_223_372_037], [1]), MALFORMED_RESULT),
        (make_chart_body([1_700_000_000, 1_700_086_400_000], [1, 2]), MALFORMED_RESULT),
    ]
    status_df = ingest.chart_payload_status(
        spark, write_payloads(tmp_path, *[body for body, _ in cases])
    )
    assert_rows(
        status_df.drop("ticker"),
        [(payload_id, *expected) for payload_id, (_, expected) in enumerate(cases)],
    )


def test_valid_payload_preserves_all_timestamps(spark, tmp_path):
    timestamps = [-9_223_372_036, 0, 1_700_000_000, 9_223_372_036]
    source_dir = write_payloads(tmp_path, make_chart_body(timestamps, [1.0] * 4))
    write_source_tables(tmp_path, symbol_files=[("all.txt", "all", "txt", "A")])
    for job in (
        ingest.chart_payload_bars,
        ingest.incremental_ingest,
        stream_payload_ingest,
    ):
        assert_rows(
            job(spark, source_dir).selectExpr("unix_seconds(timestamp(bar_time))"),
            [(value,) for value in timestamps],
        )


def test_symbol_list_rejects_json_injection(spark, tmp_path):
    assert ingest.symbol_lists(
        spark,
        write_source_tables(
            tmp_path, symbol_files=[("f", "east", "json", '["A"]],"x":["B"')]
        ),
    ).isEmpty()


def test_adj_close_falls_back_to_close_only_when_entire_series_is_missing(
    spark, tmp_path
):
    timestamps = [60, 0, 60, None]
    closes = [1.0, 2.0, 3.0, 4.0]
    adj_closes = [None, 7.0, 8.0, 9.0]
    source_dir = write_payloads(
        tmp_path,
        make_chart_body(timestamps, closes, adj_closes),
        make_chart_body(timestamps, closes, []),
    )
    first_time = datetime(1970, 1, 1)
    second_time = datetime(1970, 1, 1, 0, 1)
    assert_rows(
        ingest.chart_payload_bars(spark, source_dir).select(
            "payload_id", "bar_time", "open_price", "adj_close"
        ),
        [
            (0, first_time, None, 7.0),
            (0, second_time, None, None),
            (1, first_time, None, 2.0),
            (1, second_time, None, 1.0),
        ],
    )


def test_trims_and_numbers_symbols_and_reports_unparseable_files(spark, tmp_path):
    files = [
        ("text", "east", "txt", " NULL\t\r\n \r1E5\nA B\nNULL"),
        ("array", "west", "json", '[null, "NULL\\u3000", "", "null"]'),
        ("numbers", "west", "json", '["A", 1]'),
        ("object", "west", "json", '{"A": "B"}'),
        ("nothing", "west", "txt", None),
        ("sheet", "west", "xls", "A"),
    ]
    source_dir = write_source_tables(tmp_path, symbol_files=files)
    assert_rows(
        ingest.symbol_lists(spark, source_dir).drop("list_name"),
        [
            ("text", 1, "NULL", 2),
            ("text", 2, "1E5", 1),
            ("text", 3, "A B", 1),
            ("text", 4, "NULL", 2),
            ("array", 1, "NULL", 2),
            ("array", 2, "null", 1),
        ],
    )
    unparseable_df = symbols.find_unparseable_files(
        read_table(spark, source_dir, "symbol_files")
    )
    assert {row.file_path for row in unparseable_df.collect()} == {
        "numbers",
        "object",
        "nothing",
        "sheet",
    }


def test_macro_series_filters_by_date_and_keeps_first_row_per_date(spark, tmp_path):
    lines = [
        "DATE,X",
        "2015-01-13,too old",
        "2015-01-14, 1.5 ",
        "2020-01-01,.",
        "2020-01-01,2",
        "2020-01-02",
        "2020-01-03,3" + ",extra" * 30_000,
        '2020-01-04,"4',
        "2020-01-05,5\r6",
        "#2020-01-06,6",
        " 2020-01-07,7",
        "2020-02-30,8",
        "2025-01-10,-1E1",
        "2025-01-11,too new",
    ]
    source_dir = write_source_tables(
        tmp_path, macro_files=[(1, "X", "Name", FETCHED_AT, "\r\n".join(lines))]
    )
    assert_rows(
        macro.macro_series_load(spark, source_dir).select("obs_date", "obs_value"),
        [
            (date(2015, 1, 14), 1.5),
            (date(2020, 1, 1), None),
            (date(2020, 1, 2), None),
            (date(2020, 1, 3), 3.0),
            (date(2020, 1, 4), None),
            (date(2020, 1, 5), None),
            (date(2025, 1, 10), -10.0),
        ],
    )


def test_raw_files_are_read_as_source_tables(splitting_spark, tmp_path):
    landing_dir = tmp_path / "landed (new)"
    contents = {
        "symbol_files/lists/all_symbols.txt": "A/B\n",
        "symbol_files/east_symbols.json": '["A/B"]',
        "symbol_files/notes.md": "not a list",
        "chart_payloads/A%2FB/1.json": make_chart_body([0, 60], [9.0, 3.0]),
        "chart_payloads/A%2FB/0-retry.json": make_chart_body([0], [2.0]),
        "macro_files/GDP/january/Goods+services%2C real.csv": "DATE,GDP\n1999-01-01,5\n2001-09-10,6\n",
    }
    for name, content in contents.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(content)
        os.utime(landing_dir / name, (1_000_060_000, 1_000_060_000))

    symbols_df = ingest.symbol_lists(splitting_spark, str(landing_dir))
    assert_rows(
        symbols_df,
        [
            ("lists/all_symbols.txt", 1, "all", "A/B", 1),
            ("east_symbols.json", 1, "east", "A/B", 1),
        ],
    )
    appended_df = ingest.incremental_ingest(splitting_spark, str(landing_dir))
    assert_rows(
        appended_df.select("ticker", "adj_close", "daily_return"),
        [("A/B", 2.0, None), ("A/B", 3.0, 0.5)],
    )
    streamed_df = stream_payload_ingest(splitting_spark, str(landing_dir))
    assert_rows(
        streamed_df.select("ticker", "adj_close", "chunk_no"),
        [("A/B", 2.0, 0), ("A/B", 3.0, 1)],
    )
    series_df = macro.macro_series_load(splitting_spark, str(landing_dir))
    assert_rows(series_df, [("GDP", date(1999, 1, 1), 5.0, "Goods+services, real")])
