"""Builders for small raw CRM test tables. All names, addresses and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from sparkmart.sources.crm import CRM_TABLES

Record = Mapping[str, Any]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us"),
}


def write_raw_file(path: Path, table_name: str, records: Sequence[Record]) -> None:
    """One Parquet file as the loader writes it. Times may be ISO text; other columns are null."""
    column_defs = (
        column.split() for column in CRM_TABLES[table_name].columns.split(",")
    )
    columns = {
        name: pa.array([record.get(name) for record in records]).cast(
            _ARROW_TYPES[data_type]
        )
        for name, data_type in column_defs
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_raw_tables(folder: Path, **tables: Sequence[Record]) -> str:
    """Write all CRM source tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in CRM_TABLES:
        write_raw_file(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def contact(
    contact_id: int, updated: str, loaded: str | None = None, **values: Any
) -> Record:
    """Build a raw contact record. The load time defaults to the update time."""
    return {
        "id": contact_id,
        "updated_at": updated,
        "_loaded_at": loaded or updated,
        **values,
    }


def deal(
    deal_id: int, updated: str, loaded: str | None = None, **values: Any
) -> Record:
    """Build a raw deal record. The load time defaults to the update time."""
    return {
        "deal_id": deal_id,
        "updated_at": updated,
        "_loaded_at": loaded or updated,
        **values,
    }


def make_ticket(
    ticket_id: int, updated: str, loaded: str | None = None, **values: Any
) -> Record:
    """Build a raw ticket record. The load time defaults to the update time."""
    return {
        "ticket_id": ticket_id,
        "updated_at": updated,
        "_loaded_at": loaded or updated,
        **values,
    }


def prescription(prescription_id: int, loaded: str, **values: Any) -> Record:
    """Build a raw prescription record."""
    return {"prescription_id": prescription_id, "_loaded_at": loaded, **values}


# Time boundaries used by the jobs. Each is also offset by +/- 1 microsecond and +/- 3 days.
_BOUNDARY_TIMESTAMPS = (
    "2023-10-01 2023-12-31 2024-01-01 2024-03-10T02:30 2024-04-01 2024-06-01 2024-06-16 2024-06-28"
    " 2024-07-01 2024-09-01 2024-10-01 2024-10-03 2024-12-01 2024-12-25 2025-01-01"
)
_OFFSETS = [timedelta(microseconds=n) for n in (-1, 0, 1)] + [
    timedelta(days=n) for n in (-3, 3)
]
_TIMESTAMPS = [
    datetime.fromisoformat(t) + offset
    for t in _BOUNDARY_TIMESTAMPS.split()
    for offset in _OFFSETS
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2099, 1, 1),
]
_EVENT_TIMESTAMPS = _TIMESTAMPS + _EDGE_CASE_TIMESTAMPS * 5
_DATES = [
    None,
    date(1970, 1, 1),
    date(2099, 1, 1),
    *sorted({ts.date() for ts in _TIMESTAMPS[::4]}),
]
_IDS = [0, -1, -(2**63), 2**63 - 1, 2**24, 2**25 + 1, 2**40, *range(1, 24)]
_CONTACT_IDS = [None, 404, 1, 1, 1, 1, 1, 1, *_IDS]
_OWNER_IDS = [1, 2, 3, 12, 23, -5]
_STAGE_IDS = [None, 404, *range(1, 9)]
_NAMES = [None, "", " ", "Ada", "ada", "Zoë", "O'Neil", 'a "b", c', "-"]
_EMAILS = [
    *(None, "", "a@x.example", "A@X.example", " a@x.example", "a@x.example\n"),
    *("b@x", "é@x.example", "c+d@y.z.example"),
]
_CODES = [None, "", "de", " DE ", "DE\t", "fr", "01", "1", "éé", "XXX", "😀😀"]
_AMOUNTS = [
    *(
        None,
        "",
        "NaN",
        "Infinity",
        "1e3",
        "12d",
        ".5",
        "5.",
        "1,5",
        "€5",
        "5\n",
        "\t5",
        "٥",
        "-1",
    ),
    *(
        "0",
        "-0",
        "0.00",
        "+50",
        " 50.0 ",
        "500",
        "0.005",
        "10000",
        "10000.01",
        "50000.5",
        "007",
    ),
]
_CSV_FIELDS = [
    ["1", "+2", '"3"', "", "9223372036854775807", "9223372036854775808", "x"],
    ["4", "", '""', " 4"],
    ["5", "-0", "5.0"],
    ["6"],
    ["7", "-2147483648", "2147483648"],
    ["2024-02-29", "", "2023-02-29", "2024-2-9"],
    ["tablet", " x ", 'a"b', '"a"b'],
    ["1.5", "", "-3", "NaN", "1e3"],
    ["", '"a, ""b"""', '""""', "é\\", '"open', "a,b"],
    ["2024-03-10 02:30:00", "", "2024-01-01 24:00:00", "2024-01-01T00:00:00"],
]
_STAGES = [
    (1, "demo", 1, 1, 0.5, False),
    (2, "demo", 2, 1, 0.5, False),
    (3, "closed-won", 1, 2, 1.0, True),
    (4, "closed-lost", 1, 3, 0.0, True),
    (5, "proposal", 404, None, None, False),
    (6, None, None, None, None, None),
    (7, None, 2, None, None, None),
    (8, "lapsed", 2, 4, 0.0, True),
    (9, "unused", 3, 5, 0.1, False),
]
_COUNTRIES = [
    ("DE", "Germany", "West"),
    ("FR", 'Fr, "la"\nfrance', "Other"),
    ("01", "", None),
    ("ÉÉ", None, " East "),
    ("ZZ", "Nowhere", "West"),
]
_CATEGORIES = [
    ("DE", "Pills", True),
    ("01", None, False),
    ("FR", "Other", None),
    ("Z", "Z", None),
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write random rows sampled from small value pools to produce many ties and boundary cases."""
    rng = random.Random(seed)

    def make_change_log(
        count: int, key_pools: Mapping[str, Sequence], **value_pools: Sequence
    ) -> list[Record]:
        """Generate random rows. Rows sharing a key are exact duplicates, as the loader guarantees."""
        rows_by_key = {}
        for _ in range(count):
            row = {
                name: rng.choice(pool)
                for name, pool in {**key_pools, **value_pools}.items()
            }
            rows_by_key.setdefault(tuple(row[name] for name in key_pools), row)
        distinct_rows = list(rows_by_key.values())
        return distinct_rows + rng.choices(distinct_rows, k=count // 5)

    def make_unique_records(
        id_column: str, ids: Sequence[int], **value_pools: Sequence
    ) -> list[Record]:
        return [
            make_change_log(1, {id_column: [record_id]}, **value_pools)[0]
            for record_id in ids
        ]

    def make_key_pools(
        id_column: str, ids: Sequence[int] = tuple(_IDS)
    ) -> dict[str, Sequence]:
        return {
            id_column: ids,
            "updated_at": rng.sample(_TIMESTAMPS, 25),
            "_loaded_at": _TIMESTAMPS,
        }

    def make_static_records(table_name: str, rows: Sequence[Sequence]) -> list[Record]:
        names = [
            column.split()[0] for column in CRM_TABLES[table_name].columns.split(",")
        ]
        return [
            {"_loaded_at": _TIMESTAMPS[0], **dict(zip(names, row, strict=False))}
            for row in rows
        ]

    def make_csv_line() -> str:
        return ",".join(
            rng.choice(pool) if rng.random() < 0.3 else pool[0] for pool in _CSV_FIELDS
        )

    lines = [
        "",
        "prescription_id,contact_id",
        ",,,,,,,,,",
        "1",
        *(make_csv_line() for _ in range(300)),
    ]
    return write_raw_tables(
        folder,
        raw_contacts=make_change_log(
            200,
            make_key_pools("id"),
            first_name=_NAMES,
            last_name=_NAMES,
            email=_EMAILS + [None] * 10,
            country_code=_CODES + ["de"] * 15,
            pipeline_stage_id=_STAGE_IDS + [1] * 15,
            created_at=_EVENT_TIMESTAMPS,
        ),
        raw_deals=make_change_log(
            500,
            make_key_pools("deal_id", [*_IDS, *range(100, 180), *[1] * 30]),
            deal_name=[None, "", "Refill", "refill", "a bundle", "Bundle"],
            contact_id=_CONTACT_IDS,
            stage_id=_STAGE_IDS + [3] * 6,
            amount=_AMOUNTS + _AMOUNTS[-11:] * 2,
            close_date=_DATES + [None] * 15,
            created_at=_EVENT_TIMESTAMPS,
        ),
        raw_prescriptions=make_change_log(
            400,
            {"prescription_id": [*_IDS, *range(100, 300)], "_loaded_at": _TIMESTAMPS},
            contact_id=_CONTACT_IDS,
            owner_id=[None, 404, *_OWNER_IDS],
            product_id=[None, 404, *range(8)],
            quantity=[None, -3, -1, 0, 1, 1, 2, 2**31 - 1],
            prescription_date=_DATES,
            medication_type=[
                None,
                "",
                "tablet",
                "Tablet",
                " tablet",
                "liquid",
                "a.b`c",
                "topical",
            ],
            dosage_amount=[None, 0.0, -0.0, 2.5],
            notes=[None, "", 'line\n"two"', "word " * 5000],
            created_at=_EVENT_TIMESTAMPS,
        ),
        raw_tickets=make_change_log(
            300,
            make_key_pools("ticket_id", [*_IDS, *range(100, 140)]),
            subject=_NAMES,
            contact_id=_CONTACT_IDS,
            owner_id=[None, 404, *_OWNER_IDS],
            stage_id=_STAGE_IDS,
            priority=[None, "", "low", "LOW", "urgent"],
            created_at=_EVENT_TIMESTAMPS,
            resolved_at=_EVENT_TIMESTAMPS,
        ),
        raw_owners=make_change_log(
            45,
            {"owner_id": _OWNER_IDS, "_loaded_at": rng.sample(_TIMESTAMPS, 8)},
            first_name=["Ada"],
            last_name=[None, None, None, ""],
            email=["a@x.example"] * 4 + ["a@x", None],
            specialty=["skin"] * 5 + [None],
        ),
        raw_products=make_change_log(
            20,
            {"product_id": range(9), "_loaded_at": _TIMESTAMPS},
            product_name=_NAMES,
            category_code=_CODES,
            price=[None, 0.0, 0.005, 1.005, 2.675, 10.0, 10.0, -1.125],
            created_at=_EVENT_TIMESTAMPS,
        ),
        raw_funnels=make_change_log(
            25,
            make_key_pools("pipeline_id", [1, 2, 4]),
            pipeline_name=[None, "Sales", "sales"],
            is_active=[None, True, True],
        ),
        raw_stages=make_static_records("raw_stages", _STAGES),
        country_codes=make_static_records("country_codes", _COUNTRIES),
        product_categories=make_static_records("product_categories", _CATEGORIES),
        prescription_csv=make_static_records(
            "prescription_csv",
            [(n, f"{n // 2}.csv", line) for n, line in enumerate(lines)],
        ),
        legacy_deals=make_unique_records(
            "deal_id",
            [*_IDS, *range(130, 200)],
            deal_name=[None, "", "Refill"],
            contact_id=_CONTACT_IDS,
            stage_id=_STAGE_IDS,
            amount=[None, -1.0, 0.0, 50.0, 500.0],
            close_date=_DATES,
        ),
        legacy_contact_history=make_unique_records(
            "version_id",
            range(150),
            contact_id=_CONTACT_IDS[1:],
            email=_EMAILS,
            valid_from=[None, *_TIMESTAMPS[::9]],
            valid_to=[None, None, *_TIMESTAMPS[::9]],
            is_current=[None, True, False, False],
        ),
    )
