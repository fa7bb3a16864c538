"""A small export of edge-case rows: nulls, ties, duplicates, extreme values and malformed text.

All names, addresses and payments are synthetic test data, and the corrupt values are deliberate.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa

from tallylake.schemas import FEEDS, TRANSACTIONS, string_columns

_TABLE_TYPES = {
    **{f"raw_{feed.name}": feed.raw.types for feed in FEEDS},
    **{f"stored_{feed.name}": feed.typed.types for feed in FEEDS},
    "stored_quarantine": TRANSACTIONS.rejected.types,
    "landing_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "load_state": string_columns("job", "ingest_date"),
}

_CUSTOMERS = [*(f"C{n}" for n in range(20)), "c1", " C1", "Ç😀", "ÇＡ"]
_ACCOUNTS = [*(f"A{n}" for n in range(30)), "a1", "A1 ", 'A,"x"']
_SEGMENTS = ["Retail", "Retail", "Small Firm", "", None]
_TYPES = [*["DEBIT"] * 6, "CREDIT", "CREDIT", "FEE", "DEBIT\t", None]
_CATEGORIES = ["Food", "Food", "Café Visits", "Travel", "Rent", "", None]
_MERCHANTS = [
    *(f"Shop {n}" for n in range(7)),
    "shop 1",
    'The "Inn", Ltd',
    "茶屋\\",
    None,
]
_AMOUNTS = ["0.00", "0.01", *["9.99"] * 6, "10.00", "10.01", "25.50", "70.00", "333.33"]

_EDGE_CASE_NUMBERS = [
    *("1e3", "2.5E-1", " 5 ", "+7.5", ".5", "5.", "1.005", "0.004", "9999999999.99"),
    *(
        "0",
        "-0.0",
        "-3",
        "NaN",
        "Infinity",
        "10d",
        "1,5",
        "\t5",
        "1e14",
        "٣",
        "5\n",
        None,
    ),
]
_EDGE_CASE_DATES = [
    *("2024-02-29", "1970-01-01", "1582-10-10", "2099-12-31"),
    *(
        "2026-02-29",
        "2026-7-4",
        "04/07/2026",
        " 2026-07-04",
        "2026-07-04T00",
        "20260704",
        None,
    ),
]
_EDGE_CASE_STRINGS = [
    "  éCLAIR  shop ",
    "E-COMMERCE",
    "food\t",
    "two\nlines",
    "a\rb",
    '"',
    " ",
    None,
]


def write_export(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all export tables as Parquet and return the folder. Omitted tables are left empty."""
    with duckdb.connect() as connection:
        for name, types in _TABLE_TYPES.items():
            str_rows = [
                [v if v is None else str(v) for v in row]
                for row in tables.get(name, ())
            ]
            records = [dict(zip(types, row, strict=True)) for row in str_rows]
            schema = pa.schema(dict.fromkeys(types, pa.string()))
            connection.register(name, pa.Table.from_pylist(records, schema))
            casts = ", ".join(f'"{c}"::{dtype} AS "{c}"' for c, dtype in types.items())
            connection.execute(
                f"COPY (SELECT {casts} FROM {name}) TO '{folder}/{name}.parquet'"
            )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    stored = _generate_stored_transactions(rng)
    batches = sorted({str(row[7]) for row in stored})
    return {
        "stored_transactions": stored,
        **_generate_stored_snapshots(rng),
        "raw_transactions": _generate_raw_transactions(rng, stored),
        **_generate_raw_snapshots(rng),
        "landing_lines": _generate_landing_lines(),
        "load_state": [
            *(("transactions", batch) for batch in batches[1:]),
            *(("curated", batch) for batch in [*batches[:4], *batches[5:-4]]),
        ],
        "stored_quarantine": _generate_stored_quarantine(rng, stored, batches),
    }


def _random_date(rng: Random) -> date:
    return date(2025, 9, 1) + timedelta(rng.randrange(300))


def _maybe_edge_case(rng: Random, default, edge_cases: Sequence):
    return rng.choice(edge_cases) if rng.random() < 0.2 else default


def _generate_stored_transactions(rng: Random) -> list[tuple]:
    """Generate rows with skew (a third on one account), ids in two months and late arrivals."""
    rows = {}
    for _ in range(900):
        txn_id = f"T{rng.randrange(5000)}"
        day = _random_date(rng)
        # Accounts near the end of the list become inactive over time.
        active = [*_ACCOUNTS[: (date(2026, 10, 1) - day).days // 8], "unlisted"]
        account = "A0" if rng.random() < 1 / 3 else rng.choice(active)
        amount = f"{10 ** rng.randrange(3, 11) - 1}.99" if rng.random() < 0.02 else None
        details = amount or rng.choice(_AMOUNTS), *map(
            rng.choice, (_TYPES, _CATEGORIES)
        )
        arrival = day + timedelta(rng.choice([0, 20, 20, 20, 60]))
        batch = arrival.replace(day=1 if arrival.day < 15 else 15)
        key = txn_id, day.year, day.month
        rows[key] = (
            txn_id,
            account,
            day,
            *details,
            rng.choice(_MERCHANTS),
            batch,
            *key[1:],
        )
    return list(rows.values())


def _generate_person(rng: Random) -> tuple:
    name = _maybe_edge_case(
        rng, rng.choice(["Ada", "Bo", "Émile", "Cy"]), [" ÉMILE", "Emile", "", None]
    )
    email = _maybe_edge_case(
        rng, f"p{rng.randrange(25)}@example.com", [" P1@EXAMPLE.COM", "", None]
    )
    city = _maybe_edge_case(
        rng, rng.choice(["Oslo", "Lima", "Kyiv"]), ["oslo ", "", None]
    )
    return name, email, city, rng.choice(_SEGMENTS)


def _generate_stored_snapshots(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    owners = [*_CUSTOMERS, "nobody"]
    snapshot_date = "2026-07-01"

    def make_account(account_id: str) -> tuple:
        owner = "C0" if account_id == "A0" else choice(owners)
        account_type = choice(["Savings", "Loan", None])
        balance = choice(["0.00", "-12.34", "500.00", "999999999999.99"])
        return (
            account_id,
            owner,
            account_type,
            _random_date(rng),
            balance,
            choice(["OPEN", "IDLE", None]),
            snapshot_date,
        )

    def make_investment(index: int) -> tuple:
        product = choice(["Bond", "Reit", "", None])
        units = choice([1, 3, 2**31 - 1])
        price = choice([*_AMOUNTS, "9999999999.99"])
        day = _random_date(rng).replace(day=1)
        return (
            f"I{index}",
            choice(owners[-8:]),
            product,
            units,
            price,
            day,
            snapshot_date,
        )

    return {
        "stored_customers": [
            (c, *_generate_person(rng), _random_date(rng), snapshot_date)
            for c in _CUSTOMERS
        ],
        "stored_accounts": [
            make_account(a) for a in [*_ACCOUNTS, "unused 1", "unused 2", "unused 3"]
        ],
        "stored_investments": [make_investment(index) for index in range(80)],
    }


def _generate_raw_transactions(rng: Random, stored: Sequence[tuple]) -> list[tuple]:
    """Generate new rows, some invalid, and resent stored rows: unchanged, corrected or redated."""
    rows = []
    for batch in ("2026-05-03", "2026-06-01", "2026-09-08", "2026-09-16"):
        new_rows = [
            (
                _maybe_edge_case(rng, f"N{rng.randrange(90)}", [None, " N1", "n1"]),
                _maybe_edge_case(
                    rng, rng.choice(_ACCOUNTS), [None, "unlisted", "opened late"]
                ),
                _maybe_edge_case(
                    rng,
                    f"2026-0{rng.randrange(6, 9)}-1{rng.randrange(10)}",
                    _EDGE_CASE_DATES,
                ),
                rng.choice([*_AMOUNTS, *_AMOUNTS, *_EDGE_CASE_NUMBERS]),
                _maybe_edge_case(rng, rng.choice(_TYPES), [" debit ", "Credit"]),
                _maybe_edge_case(
                    rng, rng.choice(_CATEGORIES) or None, _EDGE_CASE_STRINGS
                ),
                _maybe_edge_case(rng, rng.choice(_MERCHANTS), _EDGE_CASE_STRINGS),
            )
            for _ in range(80)
        ]
        # In a landing file, an empty category is an empty CSV field, so it is read as null.
        resent = [(*row[:5], row[5] or None, row[6]) for row in rng.sample(stored, 12)]
        corrected = [(*row[:3], "1.23", *row[4:]) for row in resent[:4]]
        redated = [(*row[:2], "2026-07-31", *row[3:]) for row in resent[4:8]]
        for row in [*new_rows, *new_rows[:5], *corrected, *redated, *resent[8:]]:
            file_path = f"raw/transactions/ingest_date={batch}/{rng.choice('abB')}.csv"
            rows.append((*row, file_path, batch))
    return rows


def _generate_stored_quarantine(
    rng: Random, stored: Sequence[tuple], batches: list[str]
) -> list[tuple]:
    """Generate varied quarantined rows with random reject reasons that may not match the data."""
    reasons = ["orphan_account", "orphan_account", "invalid_date"]
    return [
        (
            *fields,
            rng.choice(reasons),
            file_path,
            rng.choice(batches[::5] + batches[-1:]),
        )
        for *fields, file_path, _ in _generate_raw_transactions(rng, stored)
    ]


def _generate_raw_snapshots(rng: Random) -> dict[str, list[tuple]]:
    def make_date() -> str:
        return _maybe_edge_case(rng, _random_date(rng), _EDGE_CASE_DATES)

    def make_owner_and_product() -> tuple:
        owner = _maybe_edge_case(rng, rng.choice(_CUSTOMERS[:6]), [None, "nobody"])
        return owner, _maybe_edge_case(rng, "fixed term", _EDGE_CASE_STRINGS)

    def make_number() -> str:
        return _maybe_edge_case(
            rng, "12", [*_EDGE_CASE_NUMBERS, "2147483647", "2147483648", " +4 "]
        )

    customers, accounts, investments = [], [], []
    for snapshot_date in ("2026-06-15", "2026-07-15", "2026-08-15", "2026-09-10"):
        for customer in rng.choices([*_CUSTOMERS, "newcomer", "", None], k=60):
            customers.append(
                (customer, *_generate_person(rng), make_date(), snapshot_date)
            )
        for account in rng.choices([*_ACCOUNTS, None], k=60):
            status = rng.choice(["OPEN", " open ", "OPEN", "FROZEN", None])
            accounts.append(
                (
                    account,
                    *make_owner_and_product(),
                    make_date(),
                    make_number(),
                    status,
                    snapshot_date,
                )
            )
        for investment in rng.choices(
            [*(f"I{n}" for n in range(60)), None, None], k=70
        ):
            investments.append(
                (
                    investment,
                    *make_owner_and_product(),
                    make_number(),
                    make_number(),
                    make_date(),
                    snapshot_date,
                )
            )
        accounts.append(("steady", None, None, None, None, None, snapshot_date))
    accounts.append(
        ("opened late", "C1", "loan", "2026-09-01", "0", "OPEN", "2026-09-10")
    )
    null_row = (*[None] * 6, "2026-09-10")
    return {
        "raw_customers": [*customers, null_row],
        "raw_accounts": [*accounts, null_row],
        "raw_investments": [*investments, null_row],
    }


def _generate_landing_lines() -> list[tuple]:
    header = ",".join(TRANSACTIONS.fields)
    line = "T1,A1,2026-07-01,5.00,DEBIT,Food,Shop"
    customer = {
        "customer_id": "C1",
        "name": 'É "x"\t',
        "email": "",
        "signup_date": "2026-01-01",
    }
    lines_by_path = {
        "transactions/ingest_date=2026-06-01/a.csv": [header, line, line, "", header],
        "transactions/ingest_date=2026-09-08/a b+%41.csv": [
            *("", " \t", header.upper(), "T2,A1", f"{line},extra", ",,,,,,"),
            *('T3,"",2026-07-01," 5,00 ", debit ,\\,"Inn, Ltd"', "#T4,A1,,,,,é"),
        ],
        "transactions/ingest_date=2026-09-08/only header.txt": [header],
        "transactions/ingest_date=2026-09-08/only blank.csv": [" "],
        "transactions/ingest_date=2026-09-08/_b.csv": [header, line],
        "transactions/ingest_date=2026-09-08/a 10:00.csv": [header, line],
        "transactions/ingest_date=2026-09-08/a.csv.gz": [header, line],
        "transactions/ingest_date=2026-09-08/[*]${x}.csv": [header, line],
        "transactions/ingest_date=2026-09-10/.c.csv": [header, line],
        "transactions/ingest_date=10:00 %41/a.csv": [header, line],
        "transactions/ingest_date=2026-09-08/part=1/nested.csv": [header, line],
        "transactions/ingest_date=2026-09-09/deeper/nested.csv": [header, line],
        "transactions/old/ingest_date=2026-01-01/stray.csv": [header, line],
        "transactions/INGEST_DATE=2026-01-01/stray.csv": [header, line],
        "transactions/ingest_date=2026-09-30": [line],
        "customers/ingest_date=2026-08-01/a.json": [json.dumps(customer)],
        "customers/ingest_date=2026-09-01/_a.json": [
            *(
                json.dumps(customer),
                json.dumps(customer),
                "",
                "{}",
                "not json",
                '{"customer_id": "C2',
            ),
            '{"customer_id": 7, "name": true, "city": null, "Segment": "x", "more": {"name": 1}}',
            "{'customer_id': 'C3'}",
            '{"customer_id": "C4"} {"customer_id": "C5"}',
            '{"customer_id": "C6"}, "name": "Ada"',
        ],
        "branches/ingest_date=someday/a.csv": ["anything"],
    }
    return [
        (f"raw/{path}", line_no, text)
        for path, lines in lines_by_path.items()
        for line_no, text in reversed(list(enumerate(lines, 1)))
    ]
