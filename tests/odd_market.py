"""Generate a small market dataset covering edge cases. All names, prices and malformed files are synthetic."""

import json
import random
from calendar import monthrange
from datetime import date, datetime, timedelta
from itertools import product

MONTHS = [(year, month) for year in range(2014, 2026) for month in range(1, 13)]
ARCHIVE_MONTHS = [(year, month) for year in range(1969, 1976) for month in range(1, 13)]
# No security trades in this month, so the following year has no formation date.
HALTED_MONTH = (2021, 3)
TICKERS = [
    "MKTFUND",
    "NULL",
    "1E5",
    "A^B",
    "a^b",
    "C/D",
    "E.F",
    "ÉG",
    "H",
    "I",
    "J",
    "K",
    "FLAT",
]


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases, probability: float = 0.03
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _add_skewed_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 5% of the rows, replicate one row to about a third of the table to simulate skew, then shuffle."""
    skewed_rows = (
        rows + rng.sample(rows, len(rows) // 20) + [rng.choice(rows)] * (len(rows) // 2)
    )
    rng.shuffle(skewed_rows)
    return skewed_rows


def _generate_security_days(
    rng: random.Random, permno: int, months: list[tuple[int, int]]
) -> list[tuple]:
    rows, price = [], rng.uniform(3, 40)
    for year, month in months:
        for day in (1, 12, 20, monthrange(year, month)[1]):
            if (year, month) == HALTED_MONTH or rng.random() < 0.08:
                continue
            ret = (
                0.0
                if permno in (3, 4)
                else _maybe_inject_edge_case(
                    rng, round(rng.gauss(0.004, 0.06), 6), [3.5, -0.7], 0.01
                )
            )
            price = min(max(price * (1 + ret), 3.0), 60.0)
            prc = _maybe_inject_edge_case(
                rng, round(price, 2), [None, 0.0, -round(price, 2), 5.0], 0.1
            )
            exchange = _maybe_inject_edge_case(rng, 1 + permno % 3, [None, 0, 4])
            rows.append(
                (
                    permno,
                    date(year, month, day),
                    _maybe_inject_edge_case(rng, ret, [None, -1.0, -66.0]),
                    prc,
                    exchange,
                )
            )
    return rows


def _generate_security_tables(rng: random.Random) -> dict[str, list[tuple]]:
    daily = []
    names = []
    delistings = [(99, date(1949, 5, 2), -0.3, -0.3, 500, None)]
    ratios = []
    for permno in range(1, 19):
        months = MONTHS[
            rng.choice([0, 0, 0, 9, 30]) : (
                None if permno < 10 else rng.randrange(64, 140)
            )
        ]
        if permno in (7, 8):
            gap_start = rng.randrange(70, 110)
            months = months[:gap_start] + months[gap_start + 3 * (permno - 6) :]
        rows = _generate_security_days(
            rng, permno, ARCHIVE_MONTHS + months if permno == 1 else months
        )
        daily += rows
        rename_date = rng.choice(rows)[1]
        names.append(
            (
                permno,
                rng.choice([*TICKERS, None, ""]),
                "OLD NAME ",
                date(1960, 1, 1),
                rename_date,
            )
        )
        names.append(
            (
                permno,
                rng.choice([*TICKERS, f"OWN{permno}"]),
                _maybe_inject_edge_case(rng, "NEW NAME", [None], 0.2),
                rename_date + timedelta(days=rng.choice([-60, 1, 90])),
                _maybe_inject_edge_case(rng, date(2025, 12, 31), [None], 0.2),
            )
        )
        dlret = (
            [-1.0, -0.4, None, -55.0, -1.0, 0.1][permno % 6] if permno >= 10 else None
        )
        delisting_date = rows[-1][1] + timedelta(days=3 * (permno == 17))
        delistings.append(
            (
                permno,
                delisting_date,
                dlret,
                dlret,
                100 if permno < 10 else rng.choice([231, 552, None]),
                -2.0,
            )
        )
        for year, month in months[5:] if permno != 5 else []:
            ratio_values = [
                _maybe_inject_edge_case(
                    rng, round(rng.uniform(-0.5, 3), 2), [None, 900.0]
                )
                for _ in range(5)
            ]
            if rng.random() < 0.7:
                ratios.append(
                    (
                        permno,
                        date(year, month, monthrange(year, month)[1]),
                        *ratio_values,
                    )
                )
    tables = {
        "security_daily": daily,
        "security_names": names,
        "security_delistings": delistings,
        "firm_ratios": ratios,
    }
    return {name: _add_skewed_duplicates(rng, rows) for name, rows in tables.items()}


def _generate_bars(rng: random.Random) -> list[tuple]:
    rows = [
        (
            "ONCE",
            datetime(2019, 6, 3, 14),
            None,
            None,
            None,
            None,
            None,
            None,
            datetime(2019, 6, 4),
        )
    ]
    for ticker in TICKERS:
        price = rng.uniform(3, 40)
        months = {"J": MONTHS[90:], "K": MONTHS[:80] + MONTHS[95:100]}.get(
            ticker, MONTHS
        )
        hours = (0, 15, 23) if ticker == "MKTFUND" else (14,)
        bar_times = (
            datetime(year, month, day, hour)
            for year, month in months
            for day in (1, 12, 20)
            for hour in hours
        )
        for bar_time in bar_times:
            price = (
                8.0
                if ticker == "FLAT"
                else max(round(price * (1 + rng.gauss(0.003, 0.04)), 1), 1.0)
            )
            for version in range(1 + (rng.random() < 0.05)):
                ohlc = [
                    _maybe_inject_edge_case(rng, price + offset, [None, 0.0])
                    for offset in (0.0, 0.5, -0.5, 0.0)
                ]
                invalid_prices = [None, None, 0.0, -price]
                adj_close = (
                    price
                    if ticker == "FLAT"
                    else _maybe_inject_edge_case(
                        rng, price + version, invalid_prices, 0.1
                    )
                )
                volume = _maybe_inject_edge_case(
                    rng, rng.randrange(1000), [None, 2**33]
                )
                rows.append(
                    (
                        ticker,
                        bar_time,
                        *ohlc,
                        volume,
                        adj_close,
                        bar_time + timedelta(hours=9, days=400 * version),
                    )
                )
    return _add_skewed_duplicates(rng, rows)


def make_chart_body(
    timestamps: list, closes: list, adj_closes: list | None = None
) -> str:
    """Build a JSON chart response containing only close prices and, optionally, adjusted closes."""
    indicators = {
        "quote": [{"close": closes}],
        **({} if adj_closes is None else {"adjclose": [{"adjclose": adj_closes}]}),
    }
    return json.dumps(
        {
            "chart": {
                "result": [{"timestamp": timestamps, "indicators": indicators}],
                "error": None,
            }
        }
    )


def _generate_payloads(rng: random.Random) -> list[tuple]:
    stored_bar_timestamp = int(
        (datetime(2025, 12, 20, 14) - datetime(1970, 1, 1)).total_seconds()
    )
    responses = []
    for ticker in ("NEW", "H", "I", "HOLE", "UNLISTED", "RETRY"):
        for chunk in (1, 0, 1):
            timestamps = [
                _maybe_inject_edge_case(
                    rng, stored_bar_timestamp + 43_200 * rng.randrange(12), [None], 0.1
                )
                for _ in range(8)
            ]
            prices = [
                _maybe_inject_edge_case(
                    rng, float(rng.randrange(5, 15)), [None, 0.0], 0.25
                )
                for _ in range(16)
            ]
            responses.append(
                (
                    ticker,
                    chunk,
                    make_chart_body(
                        timestamps, prices[:8], rng.choice([prices[8:], [], None])
                    ),
                )
            )
    responses += [
        ("NEW", 2, '{"chart": {"result": []}}'),
        ("HOLE", 3, '{"chart": {"error": {"description": "Slow down"}}}'),
        ("HOLE", 2, '{"chart": {"res'),
        ("RAGGED", 0, make_chart_body([1, 2], [1.0])),
        ("TIMELESS", 0, make_chart_body([None], [1.0])),
        ("GONE", 0, None),
    ]
    return [
        (payload_id, ticker, chunk, datetime(2026, 1, 2), body)
        for payload_id, (ticker, chunk, body) in enumerate(responses)
    ]


def _generate_macro_files(rng: random.Random) -> list[tuple]:
    def make_csv(value_fn) -> str:
        lines = [
            f"{year}-{month:02}-01,{value_fn(index)}"
            for index, (year, month) in enumerate(MONTHS)
        ]
        return "\r\n".join(
            [
                "DATE,X",
                *lines,
                "2024-02-30,1",
                "2024-05-01,77",
                "provisional",
                "2031-01-01,5",
                "",
            ]
        )

    def sample_value(_index: int) -> str:
        return _maybe_inject_edge_case(
            rng, f" {rng.gauss(100, 5):.2f} ", [".", "", "n/a", "1e2"], 0.1
        )

    downloads = [
        ("GDP", "Output", datetime(2025, 11, 1), make_csv(sample_value)),
        ("GDP", "Old output", datetime(2025, 10, 1), make_csv(sample_value)),
        ("GDP", "Broken", datetime(2025, 12, 1), "<html></html>"),
        ("gdp", None, datetime(2025, 11, 1), make_csv(sample_value)),
        (
            "STEPS",
            "Equal steps",
            datetime(2025, 11, 1),
            make_csv(lambda index: f"{index / 10:.1f}"),
        ),
        ("ENDED", "Long ago", datetime(2025, 11, 1), "DATE,ENDED\n1999-01-01,1"),
        ("LOST", "No body", datetime(2025, 11, 1), None),
    ]
    return [(file_id, *download) for file_id, download in enumerate(downloads)]


def _generate_option_quotes(rng: random.Random) -> list[tuple]:
    rows = []
    for permno, (year, month), strike in product(
        (*range(1, 30, 2), 999), MONTHS[60::2], (10.0, 15.0, 20.0, 25.0)
    ):
        option_type = _maybe_inject_edge_case(rng, rng.choice("CP"), ["", "c"])
        delta = _maybe_inject_edge_case(
            rng, rng.random() - (option_type == "P"), [None, -99.0, 0.0, 0.5, -0.5], 0.2
        )
        volatility = _maybe_inject_edge_case(rng, rng.random(), [None, -99.0, 0.0], 0.2)
        volume = _maybe_inject_edge_case(rng, rng.randint(1, 99), [None, 0], 0.2)
        rows.append(
            (
                permno,
                date(year, month, 9),
                date(year + 1, 1, 1),
                option_type,
                strike,
                volatility,
                delta,
                volume,
            )
        )
    return _add_skewed_duplicates(rng, rows)


def _generate_share_counts(rng: random.Random) -> list[tuple]:
    rows = [(1, date(1949, 1, 3), 500), (999, date(2015, 1, 1), 7)]
    for permno in (*range(2, 6), *range(8, 19)):
        for year, month in MONTHS[rng.choice([0, 0, 100]) : rng.choice([20, None]) : 3]:
            for day in rng.sample(
                [1, 15, monthrange(year, month)[1]], rng.randint(1, 2)
            ):
                share_count = _maybe_inject_edge_case(
                    rng, rng.choice([1_000, 1_000, 90_000, 2**33]), [None, 0, -99], 0.2
                )
                rows.append((permno, date(year, month, day), share_count))
    return _add_skewed_duplicates(rng, rows)


def odd_market(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    index_dates = [
        date(year, month, day)
        for year, month in MONTHS
        if (year, month) != (2020, 5)
        for day in (1, 15)
    ]
    return {
        **_generate_security_tables(rng),
        "price_bars": _generate_bars(rng),
        "chart_payloads": _generate_payloads(rng),
        "macro_files": _generate_macro_files(rng),
        "market_index": [
            (
                day,
                _maybe_inject_edge_case(rng, rng.gauss(0, 0.03), [None, -99.0]),
                rng.gauss(0, 0.03),
            )
            for day in index_dates
        ],
        "loaded_tickers": [
            (ticker,) for ticker in [*TICKERS, "NO_BARS"] if ticker != "H"
        ],
        "failed_tickers": [("RETRY", "Timed out"), ("GONE", None), ("I", "Earlier")],
        "symbol_files": [
            (
                "a/all.txt",
                "all",
                "txt",
                "NEW\r\n H\t\n\nI\rHOLE\nRETRY\nRAGGED\nTIMELESS\nGONE\nnew\nNEW",
            ),
            ("b/all.txt", "all", "txt", None),
            ("all.json", "all", "json", '["UNLISTED", null, " "]'),
            ("east.json", "east", "json", '["NEW ", "NULL"]'),
            ("west.txt", "west", "txt", "NEW\nNEW\n"),
            ("west.json", "west", "json", '["CUT'),
        ],
        "option_quotes": _generate_option_quotes(rng),
        "security_shares": _generate_share_counts(rng),
    }
