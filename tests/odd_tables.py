"""Small test tables covering edge cases. All addresses and corrupted values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sendledger.schema import (
    COUNTER_COLUMNS,
    HEADER_NAMES,
    REPORT_COLUMNS,
    TIME_COLUMNS,
)

TEXT = pa.string()
TIME = pa.timestamp("us")
INT = pa.int32()
LONG = pa.int64()
AUDIT_FIELDS = {"created_at": TIME, "updated_at": TIME}
RAW_FIELDS = dict.fromkeys(REPORT_COLUMNS, TEXT)
TYPED_FIELDS = (
    RAW_FIELDS
    | {"jyv": pa.float32()}
    | dict.fromkeys(TIME_COLUMNS, TIME)
    | dict.fromkeys(COUNTER_COLUMNS, INT)
)
SCHEMAS = {
    "inbox_files": {"file_name": TEXT, "arrived_at": TIME},
    "inbox_lines": {"file_name": TEXT, "line_no": LONG, "line_text": TEXT},
    "report_rows": {
        "file_name": TEXT,
        "row_no": LONG,
        "arrived_at": TIME,
        **RAW_FIELDS,
    },
    "estadistica": {"id_estadistica": LONG, **AUDIT_FIELDS, **TYPED_FIELDS},
    "visitante": {"id_visitas": LONG, **AUDIT_FIELDS, "email": TEXT}
    | {"fecha_primera_visita": TIME, "fecha_ultima_visita": TIME}
    | {"visitas_totales": INT, "visitas_anio_actual": INT, "visitas_mes_actual": INT},
    "errores": {
        "id_error": LONG,
        **AUDIT_FIELDS,
        "name_register": TEXT,
        "message_error": TEXT,
    },
    "bitacora": {"id_bitacora": LONG, **AUDIT_FIELDS}
    | {
        "registers_founds": INT,
        "registers_corrects": INT,
        "processing_time": pa.float32(),
    },
    "mail_domains": {"domain_name": TEXT, "accepts_mail": pa.bool_()},
}

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
NON_BMP_LETTER = "\N{MATHEMATICAL BOLD SMALL A}"
HOT_ADDRESS = "hot@mail.example"
ADDRESSES = [
    *(
        "ana@mail.example",
        "ANA@Mail.example",
        "peña@correo.example",
        "PEÑA@correo.example",
    ),
    *(
        "o'neil+x@a-b.example",
        "b@mial.example",
        "c@mail.exampl",
        "d@córreo.example",
        "e@x.y",
    ),
    *(
        "f@dead.example",
        "g@mixed.example",
        "h@sub.dead.example",
        f"i@x.{NON_BMP_LETTER}",
        "j@1.2a",
    ),
    *(
        "k@host.TEST",
        "k@test.example",
        "l@nodot",
        "m@-x.example",
        "n@x-.example",
        "o@x.example.",
    ),
    *(
        "p@x..example",
        "q@x.123",
        "r@",
        "@x.example",
        ".s@x.example",
        "t..t@x.example",
        "u@@x.y",
    ),
    *("v v@x.example", " w@x.example", "w@x.example\n", "no-at-sign", "", "-", "NaN"),
    "z@ail.example",
    *(
        f"{'a' * 64}@x.example",
        f"{'a' * 65}@x.example",
        f"{NON_BMP_LETTER * 64}@x.example",
    ),
    *(
        f"a@{'b' * 63}.example",
        f"a@{'b' * 64}.example",
        f"a@x.{'b' * 63}",
        f"a@x.{'b' * 64}",
    ),
    *(f"{'a' * 60}@{'b' * 32}.example", f"{'a' * 60}@{'b' * 31}.example"),
    *(f"a@{'b.' * 125}cd", f"a@{'b.' * 125}cde", f"{'a.' * 3000}a@x.example"),
]
DATE_TEXTS = [
    *(
        "03/06/2024 18:30",
        "8/6/2013 8:5",
        "31/05/2024 23:59",
        "01/01/2024 00:00",
        "9/6/2024 0:00",
    ),
    *(
        "10/03/2024 02:30",
        "05/11/2023 01:30",
        "29/02/2024 10:00",
        "1/1/0001 0:0",
        "10/10/1582 1:1",
    ),
    *("31/12/9999 23:59", "26/05/2024 12:00", "02/05/2024 12:00", None, "", "-", "NaN"),
]
BAD_DATE_TEXTS = [
    *("29/02/2023 10:00", "01/13/2024 10:00", "01/01/2024 24:00", "01/01/2024 10:60"),
    *("0/1/2024 1:1", "01/01/0000 10:00", "01/01/24 10:00", "01/01/2024 10:00:00"),
    *("01/01/2024", "2024-01-01 10:00"),
    *(
        " 01/01/2024 10:00",
        "01/01/2024 10:00\n",
        "01/01/2024  10:00",
        "٠١/01/2024 10:00",
        "N/A",
    ),
]
COUNTER_TEXTS = [
    "0",
    "1",
    "12",
    "+2",
    "-1",
    " 3 ",
    "007",
    "2147483647",
    "-2147483648",
    None,
    "-",
]
BAD_COUNTER_TEXTS = [
    "2147483648",
    "9223372036854775808",
    "2.5",
    "1e2",
    "x",
    "\t1",
    "٣",
    " ",
    "+",
]
FIELD_TEXTS = {
    "jyv": [
        None,
        "-",
        "NaN",
        "1.5",
        ".5",
        "5.",
        " -1e-2 ",
        "7",
        "1d",
        "1,5",
        "inf",
        "0x1p3",
        ".",
    ],
    "badmail": [None, "", "HARD", "hard", "Soft", "HARD ", "NaN"],
    "baja": [None, None, None, None, "SI", "si", "NO", "Sí"],
    "links": [
        None,
        "-",
        "1",
        "2, 10 ,2",
        ",,",
        " 3",
        "4,5,6,7",
        "1 1",
        NON_BMP_LETTER * 25,
    ],
    "navegadores": [None, "", "Lumaro", " LUMARO , x", ",x", 'Quelva "beta"', "Móvil"],
    "plataformas": [None, "Dravo", "dravo ", "a\\b"],
}

HEADER = ",".join(HEADER_NAMES)
FULL_LINE = (
    "ana@mail.example,1.5,HARD,SI,03/06/2024 18:30,4/6/2024 7:5,2,0,04/06/2024 07:10,1,0,"
    '"1,2",192.0.2.1,"Quelva ""beta""",a\\b'
)
PLAIN_LINE = "Beto@mail.example,,,,10/03/2024 02:30,-,0,0,-,0,0,-,-,-,-"
EDGE_CASE_LINES = [
    'N/A,NULL,"NA",nan,-,-, +1 ,-0,-,0,0,"",-,-,-',
    "-,,,,31/02/2024 10:00,x,0,0,-,0,0",
    f"f@dead.example,,,yes,1/6/2022 0:0,-,2147483648,0,-,0,0,{'1' * 26}x,-,-,-",
    'new@mail.example,,,,-,-,0,0,-,0,0,-,-,"' + 'a,""' * 3000 + '",-',
    "new@mail.example,,,,-,-,0,0,-,0,0, - ,-,-,-",
]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet files. Omitted tables are empty, and missing values are null."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write a skewed dataset: a third of the rows share an address, and many share a timestamp."""
    rng = random.Random(7)
    tables = {
        **_make_inbox(rng),
        "report_rows": [_make_report_row(rng, index) for index in range(900)],
        "estadistica": [_make_fact(rng, index) for index in range(900)],
        "visitante": _make_visitors(rng),
        "errores": [_make_error(rng, index) for index in range(200)],
        "bitacora": [_make_run_log_row(rng, index) for index in range(14)],
        "mail_domains": [
            {"domain_name": name, "accepts_mail": accepts_mail}
            for name, lookup_results in {
                "mail.example": [True, None],
                "MAIL.example": [True],
                "tail.example": [True],
                "correo.example": [True],
                "Dead.example": [False, False],
                "mixed.example": [True, False],
                "x.example": [None],
                "x.z": [True],
                "": [False],
            }.items()
            for accepts_mail in lookup_results
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(data_dir, **tables)


def _make_inbox(rng: random.Random) -> dict[str, list[dict]]:
    body = [FULL_LINE, PLAIN_LINE]
    quoted_header = ",".join(f'"{name}"' for name in HEADER_NAMES)
    lines_by_file = {
        "report.txt": [HEADER, *body],
        "report again.txt": [HEADER, *body],
        "report_reversed.txt": [HEADER, PLAIN_LINE, FULL_LINE],
        "report_values [50%+1].txt": [HEADER, *body, *EDGE_CASE_LINES],
        "reporte_año.txt": [
            BYTE_ORDER_MARK + quoted_header + "\r",
            FULL_LINE + "\r",
            "\r",
            "  ",
            PLAIN_LINE,
        ],
        "report_mark_line.txt": [
            BYTE_ORDER_MARK + " ",
            "",
            HEADER,
            *body,
            EDGE_CASE_LINES[-1],
        ],
        "report_late_mark.txt": ["", BYTE_ORDER_MARK + HEADER, *body, BYTE_ORDER_MARK],
        "report_only_mark.txt": [BYTE_ORDER_MARK],
        "report_blank.txt": ["", " "],
        "report_empty.txt": [],
        "report_header.txt": [HEADER],
        "report_headless.txt": body * 2,
        "report_header_twice.txt": [HEADER, *body, HEADER, *body],
        "report_semicolons.txt": [line.replace(",", ";") for line in (HEADER, *body)],
        "report_long.txt": [HEADER, *body, PLAIN_LINE + ",", FULL_LINE + ",x"],
        "report_cut.txt": [HEADER, *body, PLAIN_LINE[:27]],
        "report_wide.txt": [
            HEADER + ",,x",
            FULL_LINE + ",TRUE,1",
            PLAIN_LINE + ",false,1e3",
        ],
        "report_narrow.txt": ["email,jyv", "a@b.c,1", ",2"],
        "report_swapped.txt": [
            HEADER.replace("envio,Fecha open", "open,Fecha envio"),
            *body,
        ],
        "report_crossed.txt": [
            HEADER.replace("jyv,Badmail", "Badmail,jyv"),
            PLAIN_LINE,
        ],
        "report_doubled.txt": [HEADER.replace("Opens virales", "Opens"), *body],
        "report_huge.txt": [
            HEADER,
            FULL_LINE.replace(",2,0,", ",9223372036854775808,0,"),
        ],
        "report_sparse.txt": [HEADER, PLAIN_LINE.replace(",0,0,", ",,0,")],
        "Report_1.txt": [HEADER, *body],
        "report_1.TXT": [HEADER, *body],
        "report_old.txt/report_1.txt": [HEADER, *body],
        "day=1/report_1.txt": [HEADER, *body],
    }
    files = [
        {
            "file_name": name,
            "arrived_at": datetime(2024, 5, 30) + timedelta(rng.randrange(6)),
        }
        for name in lines_by_file
    ]
    lines_by_file["report_unlisted.txt"] = [HEADER, *body]
    lines = [
        {"file_name": name, "line_no": 2 + index * len(name) * 400, "line_text": text}
        for name, texts in lines_by_file.items()
        for index, text in enumerate(texts)
    ]
    return {"inbox_files": files, "inbox_lines": lines}


def _address(rng: random.Random) -> str:
    return rng.choice(
        [HOT_ADDRESS, rng.choice(ADDRESSES), f"u{rng.randrange(60)}@mail.example"]
    )


def _make_text_fields(rng: random.Random) -> dict:
    ips = [
        None,
        None,
        None,
        "proxy",
        " , ",
        f"ip{rng.randrange(900)} , ip{rng.randrange(900)}",
    ]
    return {
        name: rng.choice(texts) for name, texts in (FIELD_TEXTS | {"ips": ips}).items()
    }


def _make_report_row(rng: random.Random, index: int) -> dict:
    file_no = rng.choice([10, rng.randrange(14), rng.randrange(14)])
    source_metadata = {
        "file_name": f"report_{file_no}.txt",
        "row_no": 1 + index * 70,
        "arrived_at": datetime(2024, 6, 2, 23, 59) + timedelta(days=file_no % 3),
    }
    if index % 8 == 0:
        duplicate_fields = {
            "email": rng.choice([None, HOT_ADDRESS]),
            "baja": rng.choice([None, "NaN"]),
        }
        return source_metadata | duplicate_fields
    dates = DATE_TEXTS + (BAD_DATE_TEXTS if file_no > 6 else [])
    counters = COUNTER_TEXTS * 12 + BAD_COUNTER_TEXTS
    return (
        source_metadata
        | {
            "email": (
                ADDRESSES[index // 8 % len(ADDRESSES)]
                if index % 8 == 1
                else _address(rng)
            )
        }
        | _make_text_fields(rng)
        | {name: rng.choice(dates) for name in TIME_COLUMNS}
        | {name: rng.choice(counters) for name in COUNTER_COLUMNS}
        | ({"baja": "SI ", "ips": "1" * 51} if index % 50 == 3 else {})
    )


def _make_event_time(rng: random.Random) -> datetime | None:
    """Return None or a timestamp days or weeks from a New York DST gap, with microsecond jitter."""
    offset = timedelta(days=rng.choice([1, 7, 7]) * rng.randrange(-14, 12))
    timestamp = (
        datetime(2024, 3, 10, 2, 30)
        + offset
        + timedelta(microseconds=rng.choice([0, 0, -1]))
    )
    return rng.choice([None, *[timestamp] * 5])


def _make_audit_times(rng: random.Random) -> dict:
    days = rng.choice([-9, 0, 1, 4])
    hours = rng.choice([0, 2])
    base_time = datetime(2024, 3, 10) + timedelta(days=days, hours=hours)
    timestamp = base_time + timedelta(
        minutes=5 * rng.randrange(-3, 4), microseconds=rng.choice([0, 0, 1])
    )
    return {"created_at": timestamp, "updated_at": timestamp}


def _make_fact(rng: random.Random, index: int) -> dict:
    audit_fields = {"id_estadistica": 5 + index * 3, **_make_audit_times(rng)}
    if index % 9 == 0:
        duplicate_fields = {
            "email": HOT_ADDRESS,
            "fecha_envio": datetime(2024, 3, 10, 2, 30),
        }
        jyv = rng.choice([None, float("nan"), 0.0])
        return (
            audit_fields
            | duplicate_fields
            | {"jyv": jyv}
            | dict.fromkeys(COUNTER_COLUMNS, 0)
        )
    return (
        audit_fields
        | _make_text_fields(rng)
        | {"email": _address(rng)[:100], "jyv": rng.choice([None, 0.1, 3e38])}
        | {name: _make_event_time(rng) for name in TIME_COLUMNS}
        | {name: rng.choice([0] * 7 + [1, -1, 2**31 - 1]) for name in COUNTER_COLUMNS}
    )


def _make_visitors(rng: random.Random) -> list[dict]:
    emails = [
        "Hot@mail.example",
        "ana@mail.example",
        "PEÑA@correo.example",
        "no-at-sign",
        "g@x.y",
    ]
    emails += [f"U{number}@mail.example" for number in range(30)]
    update_times = [
        datetime(2024, 6, 10, 6),
        datetime(2024, 5, 31),
        datetime(2023, 6, 1),
    ]
    return [
        {
            "id_visitas": 2**31 - 20 + index,
            "created_at": datetime(1969, 12, 31, 23, 59, 59, 500_000),
            "updated_at": rng.choice(update_times),
            "email": email,
            "fecha_primera_visita": _make_event_time(rng),
            "fecha_ultima_visita": _make_event_time(rng),
            "visitas_totales": 2**31 - 1 if index == 0 else rng.randrange(2, 7),
            "visitas_anio_actual": rng.randrange(5),
            "visitas_mes_actual": rng.randrange(5),
        }
        for index, email in enumerate(emails)
    ]


def _make_error(rng: random.Random, index: int) -> dict:
    messages = [
        "email: row 1: domain",
        "email: row 2: domain",
        "Email: x",
        ":",
        "",
        "ñ" * 300,
    ]
    return {
        "id_error": 1000 - index,
        **_make_audit_times(rng),
        "name_register": rng.choice(
            ["report_1.txt", "Report_1.txt", "report_1.txt ", ""]
        ),
        "message_error": rng.choice(messages),
    }


def _make_run_log_row(rng: random.Random, index: int) -> dict:
    durations = [0.0, -5.0, float("nan"), float("inf"), 299.2, 600.0, 90_000.0]
    return {
        "id_bitacora": 50 - index,
        **_make_audit_times(rng),
        "registers_founds": rng.randrange(3),
        "registers_corrects": rng.randrange(3),
        "processing_time": durations[index % len(durations)],
    }
