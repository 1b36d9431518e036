"""A small edge-case dataset with nulls, duplicates, ties and malformed values.

All names, addresses and tax IDs are synthetic, and any corruption is intentional.
"""

import random
import zipfile
from datetime import date, datetime, timedelta

from tests.support import Landing, misread, tax_id, create_zip

KEYS = [f"{number:06}" for number in range(1, 41)]
EDGE_CASE_KEYS = [
    None,
    "",
    " 000001",
    "1",
    "000002 ",
    "0",
    "a,b",
    'a"b',
    "a\nb",
    "9" * 21,
    "999999",
]
DATES = [
    f"{year}-{month:02}-15" for year in (2023, 2024, 2025) for month in (2, 5, 8, 11)
]
EDGE_CASE_DATES = [
    *(None, "", "sem data", "2024-02-30", "00000000", "13/13/2024", "2024", "2024-4-1"),
    *("01/04/2024", "30/06/2024", "6/30/2024", "20240401", "2024/4/1", " 2025-12-31 "),
    *("2025-10-01 00:00:00", "2021-01-01"),
]
EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        "abc",
        "NaN",
        "inf",
        "1.234,56",
        "-1.234,56",
        "12,34,56",
        "1" + "0" * 16,
    ),
    *(
        "0",
        "0,00",
        "-5,00",
        "-0,004",
        "0,005",
        " 7,5 ",
        "1e3",
        "2,5E-1",
        "+3",
        "8.25",
        "100,00",
    ),
]
DESCRIPTIONS = [
    *["EVENTOS"] * 6,
    *("Sinistros  a liquidar ", 'megaeventos; e "SINISTROS"', "PROVISÃO DE EVENTOS"),
    *("RECEITAS", "EVENTO", "", None),
]
ACCOUNTS = ["4", "41", "411", "41101", "412", "21", "211", "31", "311", "", None]
NAMES = [
    *(
        None,
        "",
        "  ",
        "NA",
        "ALFA",
        "ALFA ",
        "alfa",
        "ALFAS",
        "\tBETA\u00a0",
        "B",
        "x" * 256,
    ),
    *(
        misread("SAÚDE"),
        "SAÚDE",
        "SAU\u0301DE",
        "saude",
        misread(misread("SAÚDE")),
        "SAÃšDE",
    ),
    *(
        misread("VOILÀ"),
        misread("É" * 255),
        "\U0001f600" * 200,
        "100% VIDA",
        "A_B",
        "A\\B",
    ),
    *('"GAMA", LTDA', "DUAS\nLINHAS", "DUAS\r\nLINHAS", "#1"),
]
STATES = ["SP", "SP", "SP", "RJ", "MG", "sp", "S", "S ", "", "EXTERIOR", None]
TAX_IDS = [
    *(tax_id(company, branch) for company in range(1, 15) for branch in (1, 2)),
    *(
        None,
        "",
        "ISENTO",
        "0" * 14,
        "11.222.333/0001-81",
        "11222333000181",
        "11222333000180",
    ),
    tax_id(3).lstrip("0"),
]
TERMS = [
    *(
        None,
        "",
        " ",
        "%",
        "_",
        "___",
        "a",
        "alfa",
        "ALFA ",
        "saÚde",
        "saúde",
        "SAUDE",
        "sa_de",
    ),
    *(
        "100\\%",
        "\\_",
        "\\\\",
        "\\a",
        "100\\",
        "a%a",
        "duas_linhas",
        "0001",
        tax_id(2),
        "nada",
    ),
    *("(", ".*", "é" * 30, "\N{COMBINING ACUTE ACCENT}"),
]

HEADER = b"DATA;REG_ANS;DESCRICAO;VL_SALDO_FINAL"
LEDGER_FILES = [
    HEADER + b"\n2025-01-01;000001;EVENTOS;1,00\n2025-01-01;000001;EVENTOS;1,00",
    HEADER + b'\r\n\r\n"2025-04-01";"000002";"a;""b""\r\nSINISTROS \xc1";"2,50"\r\n',
    b'\xef\xbb\xbf"VL_SALDO_FINAL";X;DESCRICAO;REG_ANS;DATA;DATA\n3;;eventos;000001;2025-07-01;x\n',
    b"\n\n"
    + HEADER
    + b"\n2025-01-01;000003;EVENTOS;4;surplus\n2025-01-01;000003;EVENTOS\n \n",
    HEADER + b'\n2025-01-01;"NA";EVENTOS;5\n2025-01-01;000002;5" EVENTOS;6\n""\n;;;;\n',
    HEADER + b'\n2025-01-01;000001;EVENTOS;7\n2025-01-01;000001;"cut',
    HEADER,
    HEADER.replace(b"REG_ANS", b"REG_ANS ") + b"\n2025-01-01;000001;EVENTOS;8\n",
    b'DATA;"REG',
    b"",
]
ONE, TWO = tax_id(1), tax_id(2)
REGISTRY_FILES = [
    f"REGISTRO_OPERADORA;CNPJ;Razao_Social;UF\n000001;{ONE};SAÚDE ;SP\n"
    f"000002;{TWO};SAÚDE;SP\n000002;{TWO};SAÚDE;SP\n000003;{TWO};C;LONG\n".encode(),
    f'" UF ";Registro_ANS;CNPJ;Razao_Social\nRJ;000001;{ONE};"A\nB"\nRJ\n;;;;'.encode(
        "utf-8-sig"
    ),
    f"Registro_ANS;REGISTRO_OPERADORA;CNPJ;Razao_Social;UF\n1;;{ONE};É;MG\n".encode(
        "latin-1"
    ),
    b"<html>Service unavailable</html>",
    None,
]


def land_edge_case_tables(landing: Landing) -> str:
    rng = random.Random(7)
    for _ in range(3):
        landing.add("ledger_lines", _make_ledger_rows(rng))
    landing.add("insurer_registry", _make_registry_rows(rng))
    landing.add("registry_snapshots", _make_snapshot_rows(rng))
    landing.add("api_requests", _make_request_rows(rng))
    landed_at = datetime(2025, 5, 1)
    names = [f"file {i}.csv" for i in range(len(LEDGER_FILES))]
    duplicate_files = [
        (name, LEDGER_FILES[0]) for name in ("copy.csv", "a/b.csv", "c.CSV", "d.txt")
    ]
    files = [*zip(names, LEDGER_FILES), *duplicate_files]
    landing.add(
        "ledger_files",
        [(*file, landed_at + timedelta(i)) for i, file in enumerate(files)],
    )
    _add_portal_tables(landing)
    return landing.path


def _make_ledger_rows(rng: random.Random) -> list[tuple]:
    def sample_value(valid_value, edge_cases):
        return valid_value if rng.random() < 0.8 else rng.choice(edge_cases)

    def make_row():
        file_id = rng.randrange(6)
        return (
            sample_value(
                rng.choice([KEYS[0], rng.choice(KEYS), rng.choice(KEYS)]),
                EDGE_CASE_KEYS,
            ),
            sample_value(rng.choice(DATES), EDGE_CASE_DATES),
            rng.choice(ACCOUNTS),
            rng.choice(DESCRIPTIONS),
            sample_value(
                f"{rng.randrange(10 ** rng.randrange(1, 6))},{rng.randrange(99)}",
                EDGE_CASE_AMOUNTS,
            ),
            f"file_{file_id}.csv",
            datetime(2024, 1, 1)
            + timedelta(days=200 * (file_id // 2), seconds=-rng.randrange(2)),
        )

    rows = [make_row() for _ in range(400)]
    resubmitted = [(*row[:5], "resent.csv", datetime(2026, 3, 1)) for row in rows[:40]]
    return rows + rows[20:60] + resubmitted


def _make_registry_entry(rng: random.Random, key: str | None) -> tuple:
    return key, rng.choice(TAX_IDS), rng.choice(NAMES), rng.choice(STATES)


def _make_registry_rows(rng: random.Random) -> list[tuple]:
    dates = [
        "2020-01-01",
        "2020-01-01",
        "2021-06-30",
        "2022-1-1",
        "0000-00-00",
        "n/d",
        None,
    ]
    entries = [
        _make_registry_entry(rng, key)
        for key in KEYS[:36] + KEYS[4:8] + EDGE_CASE_KEYS[:2] + EDGE_CASE_KEYS[4:-1]
    ]
    entries += [
        (f"7{i:05}", tax_id(100 + i), name, "SP") for i, name in enumerate(NAMES)
    ]
    entries += [("800000", None, None, None), ("800000 ", None, None, None)]
    return [(*entry, rng.choice(dates)) for entry in entries + entries[10:13]]


def _make_snapshot_rows(rng: random.Random) -> list[tuple]:
    versions = {
        key: [_make_registry_entry(rng, key) for _ in range(2)]
        for key in KEYS[:20] + [None]
    }
    rows = [
        (*rng.choice([first, first, first, second]), day)
        for day in (
            date(2023, 3, 31),
            date(2024, 1, 1),
            date(2024, 6, 30),
            date(2025, 2, 1),
        )
        for first, second in versions.values()
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]
    valid_rows = [(key, tax_id(1), "ALFA", "SP", date(2023, 9, 30)) for key in KEYS[:5]]
    return [*rows, *valid_rows, (None, None, None, None, date(2025, 9, 1))]


def _make_request_rows(rng: random.Random) -> list[tuple]:
    pagination = [
        (None, None),
        (1, 100),
        (2, 3),
        (2_000_000_000, 100),
        (0, 10),
        (1, 101),
        (1, 0),
    ]
    searches = [
        ("search", term, *page, None)
        for term in TERMS
        for page in rng.sample(pagination, 4)
    ]
    lookups = [("lookup", None, None, None, cnpj) for cnpj in TAX_IDS + TAX_IDS[:3]]
    requests = [*searches, *lookups, ("summary", "alfa", 1, 1, tax_id(1))]
    rows = [
        (i, datetime(2026, 3, 1) + timedelta(hours=i), *row)
        for i, row in enumerate(requests)
    ]
    return rows + rng.sample(rows, 20)


def _add_portal_tables(landing: Landing) -> None:
    def make_page(*hrefs: str) -> str:
        return "".join(f'<a href="{href}">link</a>' for href in hrefs)

    url_one = "https://one.example/f/"
    url_two = "https://two.example/f/"
    pages = {
        url_one: make_page(
            "2024/",
            "2025/",
            "2024/",
            "2023/",
            "old/#top",
            "../",
            "https://two.example/f/",
        ),
        url_one
        + "2025/": make_page("1T.zip", "2T&amp;x.ZIP", "3/")
        + "<!-- <a href='9T.zip'> -->",
        url_one + "2025/3/": make_page("hidden.zip"),
        url_one + "2024/": make_page("3/", "4/", "4/", "5/", "1/"),
        url_one + "2024/3/": make_page("z.zip", "a.zip", "z.zip"),
        url_one + "2024/4/": "<A title='>' HREF = b.zip>",
        url_one + "2023/": None,
        url_one + "old/": make_page("./", "deeper/", "/f/2025/1T.zip"),
        url_one + "old/deeper/": make_page("../../old/", "x.zip#part", "?page=2"),
        url_one
        + "old/deeper/?page=2": make_page(
            "//one.example/f/last.zip", "../../../outside.zip"
        ),
        url_two: make_page("2025/"),
        url_two
        + "2025/": make_page("c.zip", "c.zip", "d.zip", "b.zip", "a.zip", "0.zip"),
        "https://one.example/r/": make_page("a.csv?v=1", "../r/0.csv", "1.csv"),
        "https://two.example/r/": make_page("https://one.example/r/1.csv"),
        "https://bare.example/": make_page("notes.pdf"),
    }
    portals = [
        (1, url_one, "https://one.example/r/"),
        (2, url_two, "https://two.example/r/"),
        (3, url_two, "https://bare.example/"),
        (4, "https://gone.example/", "https://gone.example/r/"),
        (5, url_one + "old/", url_one + "2023/"),
    ]
    files = [(f"despesas_{i}.csv", content) for i, content in enumerate(LEDGER_FILES)]
    uncompressed_zip = create_zip(files[0], method=zipfile.ZIP_STORED)
    archives = {
        url_one
        + "2025/2T&x.ZIP": create_zip(
            *files, ("Eventos/", b""), ("Eventos/a.XLSX", b"\0")
        ),
        url_one
        + "2025/1T.zip": create_zip(
            (files[0][0], files[2][1]), ("../up.csv", files[0][1])
        ),
        url_one + "2024/4/b.zip": uncompressed_zip.replace(b"EVENTOS", b"EVENTOZ", 1),
        url_one
        + "2024/3/z.zip": create_zip(
            ("same.csv", files[1][1]), ("other.csv", files[0][1] + b"1")
        ),
        url_one + "2024/3/a.zip": uncompressed_zip[:-30],
        url_two
        + "2025/c.zip": create_zip(
            ("twice.csv", files[1][1]), ("twice.csv", files[0][1])
        ),
        url_two + "2025/b.zip": create_zip(),
        url_two + "2025/a.zip": None,
        "https://unlinked.example/x.zip": uncompressed_zip,
    }
    landing.add("portals", portals)
    landing.add("listing_pages", pages.items())
    landing.add("filing_archives", archives.items())
    registries = [
        (f"https://one.example/r/{i}.csv", content)
        for i, content in enumerate(REGISTRY_FILES)
    ]
    landing.add("registry_files", registries)
