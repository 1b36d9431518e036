"""Brute-force reference implementations (standard library only) of jobs not expressible in SQL."""

import csv
import hashlib
import io
import re
import unicodedata
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from html.parser import HTMLParser
from itertools import combinations
from math import isqrt
from urllib.parse import urljoin, urlsplit

from claimbook.functions.delimited import NULL_MARKERS
from tests.support import read_table_rows, tax_id

LEDGER_HEADINGS = ["DATA", "REG_ANS", "DESCRICAO", "VL_SALDO_FINAL"]
CENT = Decimal("0.01")
_EOF_SENTINEL = "end of the made-up file"


def parse_csv_records(content: bytes) -> tuple[list[list[str]], bool]:
    """Return the complete CSV records and whether all quoted fields are closed at EOF."""
    text = (
        content.removeprefix(b"\xef\xbb\xbf").decode("latin-1") + "\n" + _EOF_SENTINEL
    )
    *records, last = filter(
        None, csv.reader(io.StringIO(text, newline="\n"), delimiter=";")
    )
    return records, last == [_EOF_SENTINEL]


def parse_records_by_header(
    content: bytes | None, resolve_columns
) -> tuple[list[tuple], int] | None:
    """Return the accepted records and the rejected count, or None if the whole file is rejected."""
    records, quotes_closed = parse_csv_records(content or b"")
    if not records or not quotes_closed:
        return None
    header, required = resolve_columns(records[0])
    if not set(required) <= set(header):
        return None
    padded = [
        record + [""] * len(header)
        for record in records[1:]
        if len(record) <= len(header)
    ]
    values = [[record[header.index(name)] for name in required] for record in padded]
    accepted = [
        tuple(None if value in NULL_MARKERS else value for value in row)
        for row in values
    ]
    return accepted, len(records) - 1 - len(accepted)


def parse_ledger_records(content: bytes):
    return parse_records_by_header(content, lambda header: (header, LEDGER_HEADINGS))


def parse_registry_records(content: bytes | None) -> list[tuple]:
    def resolve_columns(header):
        names = [name.strip() for name in header]
        key = next(
            (n for n in ("REGISTRO_OPERADORA", "Registro_ANS") if n in names), None
        )
        return names, [key, "CNPJ", "Razao_Social", "UF"]

    records, _ = parse_records_by_header(content, resolve_columns) or ([], 0)
    return [(key, cnpj, repaired(name), uf) for key, cnpj, name, uf in records]


def repaired(name: str | None) -> str | None:
    try:
        return name and str(bytes(map(ord, name)), "utf-8")
    except ValueError:
        return name


def is_valid_tax_id(cnpj: str | None) -> bool:
    digits = "".join(re.findall("[0-9]", cnpj or ""))
    well_formed = re.fullmatch(r"(?!(\d)\1{13})\d{14}", digits)
    return bool(well_formed) and digits == tax_id(int(digits[:8]), int(digits[8:12]))


def folded(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not 0x300 <= ord(c) <= 0x36F).lower()


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def near_pairs(texts) -> list[tuple]:
    pairs = (
        pair
        for pair in combinations(sorted(texts), 2)
        if abs(len(pair[0]) - len(pair[1])) < 3
    )
    return [
        (*pair, distance) for pair in pairs if (distance := edit_distance(*pair)) <= 2
    ]


def parse_amount(text: str | None) -> Decimal:
    number = (text or "").replace(",", ".").strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", number):
        return Decimal(0)
    value = Decimal(number)
    return value.quantize(CENT, ROUND_HALF_UP) if 0 < value < 10**16 else Decimal(0)


def parse_period(text: str | None) -> tuple[int, int] | None:
    for fmt in (
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%Y%m%d",
        "%Y/%m/%d",
    ):
        try:
            date = datetime.strptime((text or "").strip(" "), fmt)
        except ValueError:
            continue
        return date.year, (date.month + 2) // 3
    return None


def kept_lines(records) -> list[tuple]:
    return [
        ((key, *period), parse_amount(amount))
        for date, key, description, amount in records
        if re.search("eventos|sinistros", description or "", re.IGNORECASE | re.ASCII)
        and key is not None
        and (period := parse_period(date))
    ]


def is_ledger(path: str) -> bool:
    return "/" not in path and path.endswith(".csv")


def consolidated(files) -> list[tuple]:
    """Aggregate quarterly totals from (name, content) pairs, skipping non-ledger files."""
    totals = defaultdict(Decimal)
    for name, content in files:
        records, _ = (is_ledger(name) and parse_ledger_records(content)) or ([], 0)
        for key, amount in kept_lines(records):
            totals[key] += amount
    return [(*key, total) for key, total in totals.items()]


def compute_statistics(amounts: list[Decimal]) -> tuple[Decimal, Decimal, Decimal]:
    """Return the total, mean and sample standard deviation using exact integer arithmetic."""
    cents = [int(amount * 100) for amount in amounts]
    count = len(amounts)
    var_numerator = count * sum(value * value for value in cents) - sum(cents) ** 2
    stddev = (
        (isqrt(4 * var_numerator // (count * (count - 1))) + 1) // 2 if count > 1 else 0
    )
    return sum(amounts), (2 * sum(cents) + count) // (2 * count) * CENT, stddev * CENT


def statistics(files, entries) -> list[tuple]:
    """Compute the published statistics from ledger files and encoding-repaired registry entries."""
    totals = defaultdict(list)
    amounts = defaultdict(list)
    for key, _, _, total in consolidated(files):
        totals[key].append(total)
    for key, cnpj, name, uf in entries:
        if key in totals and is_valid_tax_id(cnpj) and None not in (name, uf):
            amounts[name, uf] += totals[key]
    ranked = sorted(
        amounts, key=lambda group_key: (-sum(amounts[group_key]), group_key)
    )
    valid_groups = [
        (name, uf) for name, uf in ranked if len(name.strip()) < 256 and len(uf) < 3
    ]
    return [
        (rank, name.strip(), uf, *compute_statistics(amounts[name, uf]))
        for rank, (name, uf) in enumerate(valid_groups, 1)
    ]


def extract_hrefs(html: str | None) -> list[str]:
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            hrefs.append(tag == "a" and dict(reversed(attrs)).get("href"))

    AnchorParser().feed(html or "")
    return list(filter(None, hrefs))


def classify_link(href: str) -> str:
    patterns = {
        "year": "[0-9]{4}/",
        "quarter": "[1-4]/",
        "zip": r".*\.zip",
        "csv": r".*\.csv",
    }
    matches = (
        kind
        for kind, pattern in patterns.items()
        if re.fullmatch(pattern, href, re.I | re.S | re.A)
    )
    return next(matches, "other")


def resolve_href(page_url: str, href: str) -> str:
    return href if urlsplit(href).scheme else urljoin(page_url, href)


def read_zip_members(zip_bytes: bytes | None) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        return {
            info.filename: archive.read(info)
            for info in archive.infolist()
            if not info.is_dir()
        }
    except (zipfile.BadZipFile, zlib.error):
        return None


def digest(content: bytes) -> tuple[int, str]:
    return len(content), hashlib.sha256(content).hexdigest()


def is_relevant(name: str) -> bool:
    return bool(
        re.search(
            r"(despesas|sinistros|eventos).*\.(csv|txt|xlsx)\Z", name.lower(), re.S
        )
    )


class BruteForce:
    """Reference implementations. Each public method returns the expected rows of the job it names."""

    def __init__(self, data_dir):
        self._data_dir = data_dir

    def _rows(self, table: str) -> list[tuple]:
        return read_table_rows(self._data_dir, table)

    @cached_property
    def _links(self) -> dict[str, list[str]]:
        return {
            url: extract_hrefs(html)
            for url, html in self._rows("listing_pages")
            if html is not None
        }

    @cached_property
    def _archives(self) -> dict[str, dict[str, bytes] | None]:
        return {
            url: read_zip_members(zip_bytes)
            for url, zip_bytes in self._rows("filing_archives")
        }

    def _of_kind(self, page_url: str, kind: str) -> list[str]:
        return [
            href
            for href in self._links.get(page_url, [])
            if classify_link(href) == kind
        ]

    def _listed(self, root_url: str) -> list[tuple]:
        def list_links_desc(page_url, kind):
            return sorted(self._of_kind(page_url, kind))[::-1]

        def list_year_archives(year):
            direct_archives = [
                ("", name) for name in list_links_desc(root_url + year, "zip")
            ]
            return direct_archives or [
                (folder, name)
                for folder in list_links_desc(root_url + year, "quarter")
                for name in self._of_kind(root_url + year + folder, "zip")
            ]

        return [
            (
                root_url + year + folder + name,
                name,
                int(year[:4]),
                int(folder[0]) if folder else None,
            )
            for year in list_links_desc(root_url, "year")
            for folder, name in list_year_archives(year)
        ]

    def _extracted(
        self, root_url: str, max_archives: int | None = 3
    ) -> list[tuple[str, str, bytes]]:
        return [
            (name, url, content)
            for url, *_ in self._listed(root_url)[:max_archives]
            for name, content in (self._archives.get(url) or {}).items()
        ]

    def _raw_folder(self, root_url: str) -> dict[str, tuple[str, bytes]]:
        return {
            name: (url, content) for name, url, content in self._extracted(root_url)
        }

    def extract_page_links(self):
        for page_url, links in self._links.items():
            yield from (
                (page_url, pos, href, classify_link(href))
                for pos, href in enumerate(links, 1)
            )

    def resolve_page_links(self):
        files = self._rows("filing_archives") + self._rows("registry_files")
        fetched_urls = {
            *self._links,
            *(url for url, content in files if content is not None),
        }
        for page_url, pos, href, _ in self.extract_page_links():
            url = resolve_href(page_url, href)
            yield page_url, pos, href, url, url.split("#")[0] in fetched_urls

    def find_registry_csv(self):
        for portal, _, page_url in self._rows("portals"):
            if links := self._of_kind(page_url, "csv"):
                yield portal, "found", resolve_href(page_url, links[0])
            else:
                yield portal, "no_link" if page_url in self._links else "no_page", None

    def archive_manifest(self):
        for portal, root_url, _ in self._rows("portals"):
            yield from (
                (portal, pos, *row, pos <= 3)
                for pos, row in enumerate(self._listed(root_url), 1)
            )

    def crawl_reachable_archives(self):
        for portal, root_url, _ in self._rows("portals"):
            manifest_urls = {url for url, *_ in self._listed(root_url)}
            depths, queue = {root_url: 0}, [root_url]
            for page_url in queue:
                for href in self._links.get(page_url, []):
                    url = resolve_href(page_url, href).split("#")[0]
                    if url.startswith(root_url) and url not in depths:
                        depths[url] = depths[page_url] + 1
                        if classify_link(url) == "zip":
                            yield portal, url, depths[url], url in manifest_urls
                        else:
                            queue.append(url)

    def expand_archives(self):
        for url, members in self._archives.items():
            if members is None:
                yield url, "", None, None, False
            else:
                yield from (
                    (url, name, *digest(data), True) for name, data in members.items()
                )

    def ingest_latest_filings(self):
        for portal, root_url, _ in self._rows("portals"):
            for name, (url, content) in self._raw_folder(root_url).items():
                yield portal, name, url, *digest(content), is_relevant(name)

    def ingestion_run_summary(self):
        for portal, root_url, _ in self._rows("portals"):
            manifest, names = self._listed(root_url), [
                name for name, *_ in self._extracted(root_url)
            ]
            n_failed = sum(self._archives.get(url) is None for url, *_ in manifest[:3])
            member_counts = (
                len(names),
                sum(map(is_relevant, names)),
                len(names) - len(set(names)),
            )
            yield portal, len(manifest), len(manifest[:3]), n_failed, *member_counts

    def backfill_all_archives(self):
        for portal, root_url, _ in self._rows("portals"):
            contents = {
                data
                for name, _, data in self._extracted(root_url, None)
                if is_ledger(name)
            }
            yield from (
                (portal, *row)
                for row in consolidated((".csv", data) for data in contents)
            )

    def stream_archive_expenses(self):
        for url, members in self._archives.items():
            yield from ((url, *row) for row in consolidated((members or {}).items()))

    def read_ledger_files(self):
        for path, content, _ in self._rows("ledger_files"):
            records, _ = (is_ledger(path) and parse_ledger_records(content)) or ([], 0)
            yield from ((path, *record) for record in records)

    def read_registry_files(self):
        for url, content in self._rows("registry_files"):
            yield from ((url, *record) for record in parse_registry_records(content))

    def consolidate_ledger_files(self):
        return consolidated(row[:2] for row in self._rows("ledger_files"))

    def stream_ledger_files(self):
        for path, content, _ in self._rows("ledger_files"):
            if is_ledger(path) and (parsed := parse_ledger_records(content)):
                amounts = [amount for _, amount in kept_lines(parsed[0])]
                yield path, "loaded", len(parsed[0]), parsed[1], len(amounts), sum(
                    amounts
                )
            else:
                yield path, "rejected" if is_ledger(path) else "ignored", 0, 0, 0, 0

    def ledger_header_drift(self):
        arrivals_by_header = defaultdict(list)
        for _, content, arrival_time in self._rows("ledger_files"):
            records, _ = parse_csv_records(content)
            arrivals_by_header[tuple(records[0] if records else [""])].append(
                arrival_time
            )
        for header, timestamps in arrivals_by_header.items():
            missing = ",".join(name for name in LEDGER_HEADINGS if name not in header)
            yield ";".join(header), len(timestamps), min(timestamps), max(
                timestamps
            ), missing

    def _portal_registries(self) -> dict[int, list[tuple]]:
        files = dict(self._rows("registry_files"))
        registry_links = self.find_registry_csv()
        return {
            portal: parse_registry_records(files.get(url))
            for portal, _, url in registry_links
        }

    def portal_to_statistics(self):
        registries = self._portal_registries()
        for portal, root_url, _ in self._rows("portals"):
            files = (
                (name, content)
                for name, (_, content) in self._raw_folder(root_url).items()
            )
            yield from ((portal, *row) for row in statistics(files, registries[portal]))

    def serve_portal_dashboards(self):
        published_stats = list(self.portal_to_statistics())
        for portal, registry in self._portal_registries().items():
            key_counts = Counter(key for key, *_ in registry)
            trimmed = [
                (key, cnpj, name and name.strip(), uf)
                for key, cnpj, name, uf in registry
            ]
            insurers = [
                row
                for row in trimmed
                if row[0] is not None
                and key_counts[row[0]] == 1
                and all(
                    len(value or "") <= max_len
                    for value, max_len in zip(row, (20, 14, 255, 2))
                )
            ]
            first_page = sorted(
                insurers, key=lambda row: (row[2] is None, row[2], row[0])
            )[:10]
            ranked = [(row[2], row[4]) for row in published_stats if row[0] == portal]
            total, mean, _ = compute_statistics([amount for _, amount in ranked] or [0])
            counts = len(insurers), len(registry) - len(insurers)
            yield portal, *counts, first_page, total, mean, ranked[:5]

    def archives_to_rankings(self):
        files = (
            file
            for members in self._archives.values()
            for file in (members or {}).items()
        )
        entries = [
            (*row[:2], repaired(row[2]), row[3])
            for row in self._rows("insurer_registry")
        ]
        rows = statistics(files, entries)
        state_totals = defaultdict(list)
        for rank, name, uf, total, mean, _ in rows:
            state_totals[uf].append(total)
            if rank <= 5:
                yield "top_insurers", rank, name, uf, total, mean, None
        for rank, uf in enumerate(
            sorted(state_totals, key=lambda uf: (-sum(state_totals[uf]), uf))[:5], 1
        ):
            yield "top_states", rank, None, uf, *compute_statistics(state_totals[uf])[
                :2
            ], len(state_totals[uf])
        stddev_sum = sum(row[5] for row in rows)
        volatile = [row for row in rows if row[5] * len(rows) > stddev_sum]
        volatile.sort(key=lambda row: -row[5])
        for rank, (_, name, uf, _, mean, stddev) in enumerate(volatile, 1):
            yield "volatile_insurers", rank, name, uf, stddev, mean, None

    def similar_insurer_names(self):
        names_by_state = defaultdict(set)
        for _, _, name, uf, _ in self._rows("insurer_registry"):
            if uf is not None and (cleaned := (repaired(name) or "").strip()):
                names_by_state[uf].add((cleaned, folded(cleaned)))
        for uf, names in names_by_state.items():
            for (name_a, normalized_a), (name_b, normalized_b) in combinations(
                sorted(names), 2
            ):
                lower_bound = (Counter(normalized_a) - Counter(normalized_b)).total()
                if (
                    lower_bound <= 2
                    and (distance := edit_distance(normalized_a, normalized_b)) <= 2
                ):
                    yield uf, name_a, name_b, distance
