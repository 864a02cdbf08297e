"""A small dataset consisting mostly of edge cases.

All data is synthetic, and much of it is deliberately malformed. Values are sampled from short
lists with a fixed seed, so that ties, duplicates and collisions are common.
"""

import random
import zipfile
from datetime import date, datetime, timedelta

from quaybook.vocabulary import MONTH_NAMES
from tests.support.build import (
    LEDGER_HEADER,
    YEARS,
    make_delivery,
    line,
    make_sheet_row,
    make_zip,
)

CODES = (
    ["0"] * 8
    + ["1"] * 4
    + [" 00", "-0.0", "0e5", "1.0\u2003", "0,0", "4", "O", "", None]
)
DATES = [
    *[
        "2024-01-15",
        "15.1.2024",
        "2023-01-31 23:59",
        "2024-02-29T12:00:00.5Z",
        "1.3.2025",
    ]
    * 3,
    *["2024-01-31T23:30-02:00", "2024-01-01T00:30:00+01:00", "\xa002.01.2024 7:05\n"],
    *[
        "2024-03-10 02:30",
        "2014-6-1",
        "01.13.2024",
        "3.3.2024 kl 8",
        "29.02.2023",
        "2024",
    ],
    *[
        "2024-01-15T24:00",
        "2024-01-15Z",
        "15.01.2024T10:00",
        "２０２４-01-15",
        "NA",
        None,
    ],
]
VALID_NUMBERS = [
    *["1", "1,0", "2,5", "1 200,25", "-1", "0"],
    *["+,5", "4.", "2e1", "0,0000005", "n/a", ""],
]
NUMBERS = [
    *VALID_NUMBERS * 4,
    None,
    "-",
    ".",
    " ",
    "1\xa0000",
    "1.000,5",
    "1e22",
    "٣",
    "1d",
    "NA ",
]
CELLS = [
    *["1", "2,5", "10", "-", ".", None] * 5,
    " . ",
    "1\n0",
    " ",
    "-3",
    "NULL",
    "Rundvekt",
]
LABELS = [
    *MONTH_NAMES[:4],
    "JANUAR ",
    "\tMai",
    "Totalt",
    " totalt",
    "Landingsmåned",
    "jan",
    None,
]


def generate_tables() -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "landing_lines": _generate_ledger_rows(rng),
        "crosstab_rows": _generate_sheet_rows(rng),
        "extract_archives": _generate_archive_rows(rng),
        "export_files": _generate_export_rows(rng),
        "vessel_register": _generate_register_rows(rng),
        "inbox_files": [
            {**file, "file_id": row_id}
            for row_id, file in enumerate(
                _generate_archive_rows(rng) + _generate_export_rows(rng)
            )
        ],
        "weigh_tickets": [
            {
                "ticket_id": row_id,
                "receiver_id": receiver_id,
                "weighed_on": day,
                "rundvekt": weight,
            }
            for row_id, (receiver_id, day, weight) in enumerate(
                [
                    (None, date(2024, 1, 1), "1"),
                    (1, None, "1"),
                    (2, date(2004, 1, 1), "junk"),
                ]
            )
        ],
        "receivers": [
            {"receiver_id": row_id, "region_name": region}
            for row_id, region in enumerate([" Øst", "øst\xa0", " ", None], 1)
        ],
        "species": [
            {"species_code": code, "species_name": code.title(), "parent_code": parent}
            for code, parent in [
                *[("cod", "ring 1"), ("ring 1", "ring 2"), ("ring 2", "ring 3")],
                *[
                    ("ring 3", "ring 1"),
                    ("eel", "eel"),
                    ("01", "step 0"),
                    ("step 9", "unknown"),
                ],
                *((f"step {row_id}", f"step {row_id + 1}") for row_id in range(9)),
            ]
        ],
    }


def _generate_ledger_rows(rng: random.Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(900):
        document_id = rng.choice([1, rng.randint(2, 150), rng.randint(2, 150)])
        received_at = datetime(2024, 1, 1) + timedelta(
            rng.choice([0, 14, 31, 45, 60, 300, 400])
        )
        key = (
            document_id,
            rng.randint(1, 2),
            rng.choice([0, 0, 1, 2, 30_000]),
            received_at,
        )
        rows_by_key[key] = line(
            document_id,
            line_no=key[1],
            version_no=key[2],
            received_at=received_at,
            extract_year=rng.randint(2023, 2025),
            dokumenttype=rng.choice(CODES),
            landingsdato=rng.choice(DATES),
            rundvekt=rng.choice(NUMBERS),
            forstehandsverdi=rng.choice(NUMBERS),
            vessel_id=rng.choice([1, 1, 2, rng.randint(3, 20), None]),
            receiver_id=rng.choice([1, 1, 2, 3, 4, 5, None]),
            species_code=rng.choice(
                ["cod", "cod", "eel", "01", "1", "ring 2", "", None]
            ),
        )
    replaced_ids = {n: n - 1 for n in range(201, 220)}
    replaced_ids |= {
        230: 230,
        231: 232,
        232: 233,
        233: 231,
        234: 231,
        240: 5,
        241: 5,
        242: 240,
        243: 241,
    }
    replacement_rows = [
        line(n, replaces_id=replaced_id) for n, replaced_id in replaced_ids.items()
    ]
    near_duplicates = [
        line(300, vessel_id=None, receiver_id=7),
        line(301, vessel_id=7, receiver_id=None),
        line(
            302,
            vessel_id=None,
            receiver_id=7,
            landingsdato="15.01.2024 9:00",
            rundvekt="1,00",
        ),
        *(line(303, line_no=n, vessel_id=None, receiver_id=7) for n in (1, 2)),
    ]
    emptied_month_rows = [
        line(310, landingsdato="2001-05-05", extract_year=2023),
        line(310, version_no=1, dokumenttype="4"),
    ]
    random_rows = list(rows_by_key.values())
    return [
        *random_rows,
        *rng.sample(random_rows, 80),
        *replacement_rows,
        *near_duplicates,
        *emptied_month_rows,
    ]


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    rows = [
        make_sheet_row(
            sheet_id,
            row_no,
            label := rng.choice(LABELS),
            receiver_id=sheet_id % 3 + 1,
            origin=rng.choice(["domestic", "domestic", "foreign"]),
            published_at=datetime(rng.randint(2024, 2025), 1, 1),
            totalt=rng.choice([*CELLS, *["100"] * 30, "junk"]),
            **{
                f"y{year}": rng.choice(CELLS + ["200"] * 30 * ("otalt" in str(label)))
                for year in YEARS
            },
        )
        for sheet_id in range(1, 30)
        for row_no in range(1, 200 if sheet_id == 1 else rng.randint(2, 8))
    ]
    edge_cases = [
        make_sheet_row(40, 1, "totalt", y2020="5"),
        make_sheet_row(41, 1, "mars", y2020="5", y2021="5 t"),
        make_sheet_row(42, 1, "mars", y2020="5", totalt="6"),
        make_sheet_row(42, 2, "Kilde", y2020="junk"),
    ]
    return [*rows, *rng.sample(rows, 30), *edge_cases]


def _generate_register_rows(rng: random.Random) -> list[dict]:
    start_dates = [
        date(2020, 1, 1),
        date(2024, 1, 15),
        date(2024, 1, 16),
        date(2024, 2, 1),
        None,
    ]
    return [
        {
            "entry_id": entry_id,
            "vessel_id": rng.randint(1, 15),
            "valid_from": rng.choice(start_dates),
            "flag": rng.choice(["NO", " no\xa0", "IS", " ", None]),
            "length_m": rng.choice(
                [14.99, 15, 28, 0, -3, float("nan"), float("inf"), None]
            ),
        }
        for entry_id in range(60)
    ]


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    def generate_valid_csv() -> str:
        records = [
            [
                rng.choice(CODES),
                rng.choice(DATES),
                *rng.choices(VALID_NUMBERS, k=2),
                'a;"b"\n\nc',
            ]
            for _ in range(rng.randint(1, 25))
        ]
        return _text(
            rng, [[*LEDGER_HEADER.split(";"), "Merknad"], *records], ";", shuffle=True
        )

    sale_line = "\n0;2024-01-15;1;1"
    uncompressed_zip = make_zip(
        {"a.csv": LEDGER_HEADER + sale_line}, zipfile.ZIP_STORED
    )
    conflicting_aliases = (
        "kvantum_rundvekt; RUNDVEKT ;rundvekt;dokumenttype;landings_dato"
    )
    contents = [
        *(make_zip({"a.csv": generate_valid_csv()}) for _ in range(14)),
        make_zip(
            {
                "notes.txt": "",
                "folder.csv/": "",
                "A.CSV": "\ufeff" + generate_valid_csv(),
                "b.csv": "x",
            }
        ),
        make_zip({"a.csv": LEDGER_HEADER}),
        make_zip({"a.csv": f"{conflicting_aliases}\n1;2;3;0;1.1.2024;;\n7"}),
        make_zip(
            {
                "a.csv": f"{LEDGER_HEADER}\n1;2024-01-15;junk;1\n0;no date;junk;1{sale_line}"
            }
        ),
        make_zip({"a.csv": f"{LEDGER_HEADER}{sale_line}\n0;2024-01-15;-;1"}),
        make_zip(
            {"a.csv": f"{LEDGER_HEADER}\n0;2024-01-15;junk;1{sale_line * 10};;extra"}
        ),
        make_zip({"a.csv": f"{LEDGER_HEADER}{sale_line * 10};extra"}),
        make_zip({"a.csv": f"{LEDGER_HEADER}{sale_line * 11}".encode() + b"\xe5"}),
        make_zip({"a.csv": f"{LEDGER_HEADER}{sale_line}".encode("latin-1")}),
        make_zip({"a.csv": "dokumenttype;landingsdato;rund vekt\n0;2024-01-15;junk"}),
        make_zip({"a.csv": "\ufeff\r\n\n"}),
        make_zip({"a.txt": LEDGER_HEADER}),
        make_zip({}),
        uncompressed_zip.replace(b"2024-01-15", b"2024-01-16"),
        uncompressed_zip[:-10],
        b"",
    ]
    rng.shuffle(contents)
    file_names = [
        f"fangstdata_{year}.csv.zip" for year in (2021, 2023, 2024, 2024, 2025)
    ]
    directories = ["", "x/", "x/y/", "z/"]
    return [
        *(
            make_delivery(
                archive_id,
                rng.choice(directories) + rng.choice(file_names),
                content,
                rng.randint(0, 2),
            )
            for archive_id, content in enumerate(contents * 2)
        ),
        make_delivery(100, "x/fangstdata_2024.csv.zip\n", uncompressed_zip),
        make_delivery(101, "x/old_fangstdata_2024.csv.zip", uncompressed_zip),
        make_delivery(102, "fangstdata_2024.csv.zip/other.zip", uncompressed_zip),
    ]


def _generate_export_rows(rng: random.Random) -> list[dict]:
    def generate_crosstab() -> list[list]:
        header = [
            "",
            "2023",
            " 2024 ",
            "2023",
            "2025*",
            "Dokument type",
            "Date",
            'Sum; "alle"',
        ]
        return [header] + [
            [
                rng.choice(LABELS),
                *rng.choices(CELLS, k=4),
                rng.choice(CODES),
                rng.choice(DATES),
            ]
            for _ in range(rng.randint(0, 20))
        ]

    def generate_ledger() -> list[list]:
        weight_column = rng.choice(["Rundvekt", "qty_kg"])
        amounts = [*VALID_NUMBERS, "-"]
        header = ["dokument type", "date", weight_column, "value_nok", "Ærlig"]
        return [header] + [
            [rng.choice(CODES), rng.choice(DATES), *rng.choices(amounts, k=2), "TRUE"]
            for _ in range(rng.randint(0, 20))
        ]

    def serialize_csv(table: list[list]) -> bytes:
        text = _text(rng, table, rng.choice(";,\t|"))
        bom_variants = [
            ("\ufeff" + text).encode(encoding)
            for encoding in ("utf-8", "utf-16-le", "utf-16-be")
        ]
        return rng.choice(
            [*bom_variants, text.encode(), text.encode("latin-1", "replace")]
        )

    edge_cases = [
        *[
            b"",
            b"\xef\xbb\xbf",
            b"\xff\xfe",
            b"\r\n\n",
            b"\xff\xfea;b\n1;2",
            b"a;b\n1;2\xe5",
        ],
        *[
            b"2023;2024\n1;2",
            b"a;b\nmai;1",
            b";2023\nmai;junk",
            b";2023\nmai;1;;x",
            b"art;m;2023",
        ],
        *[
            b'one\n"a;b"\n \n""\n5',
            b"a:b\n1:2\n3:4",
            b"Title\n;2023\nmai;1",
            b'a;b\n1\r2;"";""',
        ],
        b"i;big;d;e\n+1;9223372036854775808;1.;NA\n -9223372036854775808\t;1;2;\n",
    ]
    crosstabs = [
        serialize_csv(table) for table in [generate_crosstab() for _ in range(8)] * 3
    ]
    ledgers = [
        serialize_csv(table) for table in [generate_ledger() for _ in range(6)] * 2
    ]
    crosstab_names = ["landings_og_art.csv", "landings_og_art_utenland.csv"]
    files = [
        *((file_bytes, crosstab_names) for file_bytes in crosstabs + edge_cases),
        *(
            (file_bytes, ["sedler.csv", "sedler_utenland.csv"])
            for file_bytes in ledgers + edge_cases[:7]
        ),
        (b"date;rundvekt\n1.1.2024;junk\n2.1.2024;1", ["sedler_utenland.csv"]),
    ]
    return [
        make_delivery(
            file_id,
            f"{rng.randint(1, 12)}/{rng.choice(file_names)}",
            content,
            rng.randint(0, 2),
        )
        for file_id, (content, file_names) in enumerate(files)
    ]


def _text(
    rng: random.Random, table: list[list], delimiter: str, shuffle: bool = False
) -> str:
    def format_field(cell: str | None) -> str:
        text = cell or ""
        must_quote = any(char in text for char in ';,\t|"\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    if shuffle:
        column_order = rng.sample(range(len(table[0])), len(table[0]))
        table = [[record[i] for i in column_order] for record in table]
    line_endings = ["\n", "\r\n", "\n\r\n"]
    return "".join(
        delimiter.join(map(format_field, record)) + rng.choice(line_endings)
        for record in table
    )
