"""Generate small tables of edge-case values, with low-cardinality keys to force collisions.

All data, including the phone numbers, addresses and corrupt files, is synthetic.
"""

import csv
import hashlib
import io
import json
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from random import Random

from rollbook.schemas import (
    ENGAGEMENTS,
    ROSTER,
    ROSTER_UPDATES,
    SOURCES,
    SURVEY,
    WEEKLY_LOG,
    Table,
)
from tests.builders import build_csv_bytes, fid, build_workbook_bytes

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
MULTILINE_NOTE = 'pasted, "note" with a \\ and\na line break ' * 12

INVALID_IDS = [
    *(
        None,
        "",
        " \t",
        f" {fid(3)}",
        f"{fid(3)}\n",
        fid(4).lower(),
        f"{NO_BREAK_SPACE}prg-F00000005",
    ),
    *("PRG-F123", "PRG-F123456789", "PRG-F", "prg-f123", "PRG-F０００００００６", "x"),
]

# New York's daylight saving transition skips 02:00-03:00 on this date.
_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 45) + timedelta(seconds=seconds)
    for seconds in (
        0,
        0.5,
        600,
        1200,
        1800.000001,
        3600.4,
        3601,
        86_400,
        86_401,
        700_000,
    )
]

VALUE_POOLS = {
    "first_name": [
        None,
        "",
        "--",
        "Ana",
        "ANA",
        "Anna",
        "Ána",
        "A-na",
        'Bo "B"',
        "NA",
        "back\\",
    ],
    "last_name": [
        None,
        "7",
        "Oko",
        "Okoo",
        "Ako",
        "Koo",
        " o'ko, ",
        MULTILINE_NOTE,
        MULTILINE_NOTE + "x",
        "y" + MULTILINE_NOTE,
    ],
    "state": [
        *(["Velmora"] * 25),
        *(["Kwel-Ondar"] * 15),
        *(
            None,
            "",
            " ",
            " velmora",
            "VELMORA\t",
            f"{NO_BREAK_SPACE}Velmora{IDEOGRAPHIC_SPACE}",
            "Velmra",
        ),
        *(
            "Vlmoraa",
            "kwel-ONDAR ",
            "Kwel-Óndar",
            "c.d.r",
            "n'gavo",
            "ÉBRANI",
            "ọlvẹri",
            "a  b2c",
        ),
    ],
    "alc_code": [*"AAAAAAAABBCCDEFG", None, None, "ALC-UNKNOWN", "a", "A ", ""],
    "cohort_number": [None, 1, 3, 3, 4, 4, 4, 44, 0],
    "track": [None, "Data", "Data", "data", "Web, Apps"],
    "enrollment_date": [
        *(["2023-11-30", "2024-01-05", "2024-02-17", "2024-02-18"] * 12),
        *(None, "", " ", "soon", "2024-1-5"),
        *("2024-02-30", "2024-02-29", "0000-01-01", "1500-06-01"),
        *(
            " 2024-01-05",
            "2024-01-05\n",
            "2024-01-05 23:59:59",
            "2024-01-05 24:00:00",
            "2024-01",
        ),
        *(
            "2024/01/05",
            "05/01/2024",
            "31/04/2024",
            "05-fEb-2024",
            "05-Foo-2024",
            "9999-12-31",
        ),
    ],
    "completion_status": [
        None,
        "complete",
        "complete",
        "incomplete",
        "incomplete",
        "Complete",
    ],
    "certification_status": [None, "certified", "certified", "pending", "CERTIFIED"],
    "phone_number": [
        *(
            None,
            "",
            "n/a",
            "2341234567890",
            "+234 803-123-4567",
            "002348031234567",
            "009031234567",
        ),
        *(
            f"0703{NO_BREAK_SPACE}123 4567\n",
            "8031234567",
            "06031234567",
            "8031234567.0",
            "2348031234",
        ),
    ],
    "export_date": [
        None,
        date(2024, 4, 29),
        date(2024, 5, 6),
        date(2024, 5, 13),
        date(2024, 6, 3),
    ],
    "week_number": [None, -1, 0, 13, 99, *range(1, 13)],
    "geopolitical_zone": [None, "North", "North", "South", "north", "Éast"],
    "fellows_present": [None, -5, 0, 1, 3, 23, 40, 2_147_483_647],
    "sessions_held": [None, -1, 0, 0, 1, 8, 40],
    "facilitator_name": [None, "Ife", "ife", "Obi"],
    "data_quality_flag": [None, "ok", MULTILINE_NOTE],
    "week": [None, -1, 0, *range(1, 13), *range(1, 7)],
    "response_timestamp": [
        None,
        datetime(2024, 4, 28, 23, 59, 59),
        datetime(1969, 7, 1),
        *_TIMESTAMPS,
    ],
    "survey_score": [None, nan, inf, -1.0, -0.0, 0.0, 1.01, 1.0, 7.5, 2.675, 55.0],
    "email": [None, "", "no-at", "none@example.test", " NONE@example.test "],
    "employer_name": [
        *(["Big Works"] * 8),
        *(
            None,
            "",
            " ",
            "&",
            " big works",
            "BIG-WORKS",
            "Big Worcs",
            "Big Worcs 2",
            "Bíg Worcs",
        ),
        *(
            "Tiny Co",
            "Tiny Go",
            "Seven Co",
            "Seven Cob",
            "Évora Labs",
            MULTILINE_NOTE,
            MULTILINE_NOTE + "z",
        ),
        *(f"Firm {letter * 5}" for letter in "abcdefghijkl"),
    ],
    "sector": [None, "Farming", "Payments"],
    "engagement_type": [None, "hiring", "HIRING"],
    "engagement_date": [
        None,
        "soon",
        "2024-02-01",
        "2024-02-29",
        "2024-10-31",
        "2024-11-01",
    ],
    "fellows_referred": [None, -1, 0, 2, 2, 7, 2_147_483_647],
}


def _row(rng: Random, table: Table) -> dict:
    fellow_number = rng.choice([1, rng.randint(2, 150), rng.randint(2, 150)])
    row = {
        "fellow_id": (
            rng.choice(INVALID_IDS) if rng.random() < 0.1 else fid(fellow_number)
        )
    }
    row |= {name: rng.choice(pool) for name, pool in VALUE_POOLS.items()}
    if rng.random() < 0.7:
        # Consecutive IDs share a phone number or an email address, linking them transitively.
        row["phone_number"] = f"081{fellow_number // 2:08d}"
        row["email"] = f"Person{(fellow_number + 1) // 2}@example.test"
    if table is WEEKLY_LOG and rng.random() < 0.1:
        row["alc_code"] = f"RARE-{fellow_number}"
    return {name: row[name] for name in table.data_columns}


def _rows(rng: Random, table: Table, size: int) -> list[dict]:
    rows = [_row(rng, table) for _ in range(size)]
    rows += rng.sample(rows, size // 8)
    rows += [{**row, "alc_code": None} for row in rng.sample(rows, size // 8)]
    rng.shuffle(rows)
    # Generate positive and negative ingest_seq values with gaps of varying magnitude.
    magnitudes = (rng.getrandbits(rng.randint(1, 62)) for _ in rows * 2)
    candidate_seqs = {magnitude * rng.choice([1, -1]) for magnitude in magnitudes}
    ingest_seqs = sorted(rng.sample(sorted(candidate_seqs), len(rows)))
    return [{**row, "ingest_seq": seq} for row, seq in zip(rows, ingest_seqs)]


def _generate_inbox_file(rng: Random, source: Table) -> dict:
    header = rng.choice([source.required, source.data_columns])
    header = header + rng.choice(
        [[], [], ["remarks"], ["re.marks", header[0]], ["Week"]]
    )
    rng.shuffle(header)
    header = header[rng.choice([0, 0, 0, 0, 1]) :]
    as_workbook = rng.random() < 0.4

    def generate_field(value):
        if rng.random() < 0.1:
            edge_cases = [
                "NA",
                "null",
                "four",
                " 3",
                "1234567890",
                "2024-03-10 25:00:00",
            ]
            edge_cases += ["45389.5", 'a"b']
            numeric_cells = [
                45389.7139236111,
                45389.999999,
                7.0,
                Decimal("8.031234567E9"),
            ]
            return rng.choice(edge_cases + numeric_cells * as_workbook)
        is_number = isinstance(value, int) or value in (1.01, 7.5)
        return value if value is None or is_number else str(value)

    rows = [_row(rng, source) for _ in range(rng.choice([0, 1, 6, 25]))]
    records = [
        [generate_field(row.get(name, "seen")) for name in header] for row in rows
    ]
    records += records[:2] + [record[:-2] for record in records[:1]] + [[]]
    rng.shuffle(records)
    if as_workbook:
        title = rng.choice([None, "Return"])
        use_shared_strings = rng.random() < 0.5
        content = build_workbook_bytes([header, *records], title, use_shared_strings)
        return {"file_path": "in/a.XLSX", "content": content}
    content = build_csv_bytes(
        [header, *records],
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    suffix = rng.choice(
        [b""] * 8 + [b'x,"cut off', b"," * 20, b"\xff", b'5" disk,x', b" "]
    )
    prefix = rng.choice([b"", b"\xef\xbb\xbf", b"\n"])
    path = rng.choice(["in/a.csv", "in/b.CSV"])
    return {"file_path": path, "content": prefix + content + suffix}


def _build_workbook_with_wrong_codec() -> bytes:
    """Build a workbook whose ZIP central directory declares LZMA for an uncompressed entry."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            zipfile.ZipInfo("xl/_rels/workbook.xml.rels"), b"\0\0\5\0" + b"\xff" * 40
        )
    corrupted = bytearray(buffer.getvalue())
    corrupted[corrupted.index(b"PK\1\2") + 10] = zipfile.ZIP_LZMA
    return bytes(corrupted)


def _generate_inbox_rows(rng: Random) -> list[dict]:
    files = [
        _generate_inbox_file(rng, source)
        for source in SOURCES.values()
        for _ in range(20)
    ]
    for content in (
        None,
        b"",
        b"\r\n\n",
        b'"',
        b"a,b\n1,2",
        b"PK\x03\x04",
        "a,b".encode("utf-16"),
    ):
        for extension in ("csv", "xlsx", "j"):
            files.append({"file_path": f"in/odd.{extension}", "content": content})
    files.append(
        {
            "file_path": "in/blank.xlsx",
            "content": build_workbook_bytes([], title="Return"),
        }
    )
    required_columns = sorted(
        {name for source in SOURCES.values() for name in source.required}
    )
    files.append(
        {"content": build_csv_bytes([required_columns, ["1"] * len(required_columns)])}
    )
    files += rng.choices(files, k=40)
    files += [{**file, "file_path": "in/renamed.csv"} for file in rng.sample(files, 15)]
    rng.shuffle(files)
    survey_rows = [
        [*SURVEY.required, "Remarks"],
        ["PRG-F00000002", 5, None, 7.5, None, None, "fine"],
    ]
    files.append(
        {
            "file_path": "in/merged.xlsx",
            "content": build_workbook_bytes(survey_rows, merge="G1:H1"),
        }
    )
    files.append(
        {"file_path": "in/garbled.xlsx", "content": _build_workbook_with_wrong_codec()}
    )
    return [
        {
            **file,
            "declared_type": rng.choice([None] * 12 + ["roster", *SOURCES]),
            "force_rerun": rng.choice([None, False, False, True]),
            "listed_at": rng.choice(_TIMESTAMPS),
        }
        for file in files
    ]


def _generate_run_logs(rng: Random) -> list[dict]:
    def generate_log_json() -> str:
        timestamps = [
            *("2024-02-05T00:30:00.123456+01:00", "2024-02-05T06:00:00+00:00"),
            *("2024-03-10T02:30:00Z", "2024-03-10T23:00:00-05:00", None, 5, "Monday"),
        ]
        issues = [
            *(
                {"issue": "a", "count": 2},
                {"issue": "a", "count": "2"},
                {"issue": "A", "count": 1},
            ),
            *(
                {"issue": "b", "before_unique": 3},
                {"issue": None},
                {"issue": 4},
                "free text",
                None,
            ),
        ]
        field_pools = {
            "run_timestamp_utc": timestamps,
            "timestamp_utc": timestamps,
            "status": ["SUCCESS", "success", "Success", "ERROR", 1],
            "rows_in": [0, 30, 41, None, "30", 2.5, True],
            "rows_out": [0, 29, None, [1]],
            "issues_found": [
                [],
                *(rng.choices(issues, k=size) for size in (4, 6)),
                "no",
                {},
            ],
            "error": [None, 'said "no"', {"code": 1}],
            "unknown": [{"nested": [1, 2]}],
            **dict.fromkeys(["input_path", "input_file"], ["x", "y", 1]),
            **dict.fromkeys(["input_md5", "input_hash_md5"], ["x", "y", 1]),
            "processing_time_seconds": [0.0852, 2, 1e-05, "1"],
            "processing_time_s": [0.0852, 2, 1e-05, "1"],
        }
        record = {
            key: rng.choice(pool)
            for key, pool in field_pools.items()
            if rng.random() < 0.9
        }
        return json.dumps(record, indent=rng.choice([None, 2]))

    valid_log = json.dumps(
        {"run_timestamp_utc": "2024-02-05T06:00:00+00:00", "status": "success"}
    )
    malformed_logs = [
        None,
        "",
        "null",
        "7",
        valid_log[:-1],
        f"log: {valid_log}",
        f"{valid_log} done",
        f"[{valid_log}]",
    ]
    malformed_logs += [
        f"{valid_log},{valid_log}",
        f"{valid_log}]",
        valid_log.replace('"', "'"),
    ]
    payloads = (
        [generate_log_json() for _ in range(120)] + malformed_logs + [f" {valid_log}\n"]
    )
    logs = [
        {"log_id": log_id, "log_json": payload}
        for log_id, payload in enumerate(payloads)
    ]
    return logs + rng.choices(logs, k=20)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    sizes = {
        ROSTER: 320,
        ROSTER_UPDATES: 200,
        WEEKLY_LOG: 400,
        SURVEY: 700,
        ENGAGEMENTS: 400,
    }
    inbox = _generate_inbox_rows(rng)
    digests = [
        hashlib.md5(file["content"]).hexdigest() for file in inbox if file["content"]
    ]
    return {
        **{table.name: _rows(rng, table, size) for table, size in sizes.items()},
        "inbox_files": inbox,
        "processed_files": [
            {"input_md5": md5} for md5 in [*digests[:12], *digests[:3], "gone"]
        ],
        "run_logs": _generate_run_logs(rng),
    }
