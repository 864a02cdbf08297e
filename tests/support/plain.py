"""Pure-Python reference parsers for numbers, dates and files, sharing no logic with the library."""

import io
import re
import zipfile
import zlib
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from types import SimpleNamespace

from quaybook.vocabulary import LEDGER_ALIASES, MISSING_TOKENS, MONTH_NAMES, ORIGINS
from tests.support.build import YEARS

_TIME_PATTERN = r"(?P<h>\d\d?):(?P<mi>\d\d)"
_DATE_PATTERNS = (
    rf"(?P<y>\d{{4}})-(?P<m>\d\d?)-(?P<d>\d\d?)"
    rf"([T ]{_TIME_PATTERN}(:(?P<s>\d\d)(?P<part>\.\d{{1,6}})?)?(Z|(?P<offset>[+-]\d\d:\d\d))?)?",
    rf"(?P<d>\d\d?)\.(?P<m>\d\d?)\.(?P<y>\d{{4}})( {_TIME_PATTERN}(:(?P<s>\d\d))?)?",
)


def present(text: str | None) -> str | None:
    return None if text in MISSING_TOKENS else text


def parse_decimal(text: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    if Decimal(text).copy_abs() >= Decimal("9999999999999999999999.9999995"):
        return None
    return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def strict(text: str | None) -> Decimal | None:
    if present(text) is None:
        return Decimal(0)
    return parse_decimal(text.strip().replace(" ", "").replace(",", "."))


def tolerant(text: str | None) -> Decimal | None:
    if present(text) is None or text.strip() in ("", "-", "."):
        return Decimal(0)
    return parse_decimal(re.sub("[ \xa0\t\r\n]", "", text.strip()).replace(",", "."))


def figure(text: str | None) -> Decimal | None:
    return (
        None if present(text) is None or text.strip() in ("", ".") else tolerant(text)
    )


def instant(text: str | None) -> datetime | None:
    for pattern in _DATE_PATTERNS:
        if match := re.fullmatch(pattern, (text or "").strip(), re.ASCII):
            parts = {name: part for name, part in match.groupdict().items() if part}
            offset = parts.get("offset", "+00:00")
            utc_offset = timedelta(
                hours=int(offset[:3]), minutes=int(offset[0] + offset[4:])
            )
            try:
                local_dt = datetime(
                    *(int(parts.get(name, 0)) for name in "y m d h mi s".split())
                )
            except ValueError:
                return None
            return (
                local_dt + timedelta(seconds=float(parts.get("part", 0))) - utc_offset
            )
    return None


def is_sales_code(text: str | None) -> bool:
    return parse_decimal((text or "").strip()) == 0


def parse_month(label: str | None) -> int | None:
    name = (label or "").strip().lower()
    return MONTH_NAMES.index(name) + 1 if name in MONTH_NAMES else None


def split_outside_quotes(text: str, separator: str | None) -> list[str]:
    parts, in_quotes = [[]], False
    for character in text:
        in_quotes ^= character == '"'
        if character == separator and not in_quotes:
            parts.append([])
        else:
            parts[-1].append(character)
    return ["".join(part) for part in parts]


@dataclass
class Table:
    """A table parsed from delimited text. The first item in ``lines`` is the header."""

    lines: list[str] = field(default_factory=list)
    separator: str | None = None

    def __post_init__(self):
        rows = [
            [
                re.sub(r'(?s)^"(.*)"\Z', lambda m: m[1].replace('""', '"'), cell)
                for cell in cells
            ]
            for cells in (
                split_outside_quotes(line, self.separator) for line in self.lines
            )
        ]
        self.written, *self.ragged = rows or [[]]
        self.header = [name.strip().lower() for name in self.written]
        width = len(self.header)
        self.surplus = [any(cells[width:]) for cells in self.ragged]
        self.records = [
            list(map(present, (cells + [""] * width)[:width])) for cells in self.ragged
        ]

    @classmethod
    def of(cls, text: str, separators: str = ";,\t|") -> "Table":
        *terminated, last = split_outside_quotes(text, "\n")
        lines = list(
            filter(None, [*(line.removesuffix("\r") for line in terminated), last])
        )
        detected = [
            sep
            for sep in separators
            if lines and split_outside_quotes(lines[0], sep)[1:]
        ]
        return cls(
            lines, separators if len(separators) == 1 else next(iter(detected), None)
        )

    @property
    def fault(self) -> str | None:
        return (
            "empty"
            if not self.lines
            else "surplus_field" if any(self.surplus) else None
        )

    def column(self, aliases) -> list[str | None] | None:
        for alias in aliases:
            if alias in self.header:
                return [record[self.header.index(alias)] for record in self.records]
        return None

    def roles(self, aliases) -> list[tuple]:
        """Return the raw date, code, weight and value strings for each record."""
        return list(
            zip(
                *(self.column(names) or [None] * len(self.records) for names in aliases)
            )
        )

    def sales(self, aliases, parse_number, required) -> tuple[list[tuple], str | None]:
        """Return (timestamp, weight, value) per dated sale, and the table's error code, if any."""
        sales = [
            (instant(date), parse_number(weight), parse_number(value))
            for date, code, weight, value in self.roles(aliases)
            if instant(date)
            and (is_sales_code(code) or self.column(aliases.code) is None)
        ]
        if any(self.column(getattr(aliases, role)) is None for role in required):
            return sales, self.fault or "missing_column"
        return sales, self.fault or (
            "bad_number" if any(None in sale for sale in sales) else None
        )


class Delivery:
    def __init__(self, row: dict, id_column: str):
        self.id = row[id_column]
        self.path = row["file_path"]
        self.content = row["file_bytes"]
        self.order = row["delivered_at"], self.id
        self.folder, _, self.name = self.path.rpartition("/")


class Archive(Delivery):
    def __init__(self, row: dict):
        super().__init__(row, "archive_id")
        name_match = re.fullmatch(r"fangstdata_([0-9]{4})\.csv\.zip", self.name)
        self.year = name_match and int(name_match[1])
        self.member, self.table = None, Table()
        self.fault = self._read()
        self.is_readable = self.fault is None and bool(self.table.lines)
        self.sales, error = self.table.sales(
            LEDGER_ALIASES, strict, ["date", "code", "weight"]
        )
        self.fault = self.fault or error

    def _read(self) -> str | None:
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.content))
            is_corrupt = archive.testzip() is not None
            for member in archive.infolist():
                del member.CRC
            members = {name: archive.read(name) for name in archive.namelist()}
        except (zipfile.BadZipFile, zlib.error):
            return "not_zip"
        for self.member in filter(re.compile(r"(?i).*\.csv").fullmatch, members):
            text = members[self.member].decode("utf-8-sig", "replace")
            self.table = Table.of(text, ";")
            if not is_corrupt:
                return "bad_encoding" if "\ufffd" in text else None
            self.member = None
            break
        return "not_zip" if is_corrupt else "no_csv"


class Export(Delivery):
    def __init__(self, row: dict):
        super().__init__(row, "file_id")
        self.encoding, text = self._decode()
        self.table = Table.of(text)
        self.crosstab_origin = next(
            (o for o in ORIGINS if o.crosstab_file == self.name), None
        )
        self.ledger_origin = next(
            (o for o in ORIGINS if o.ledger_file == self.name), None
        )
        if self.ledger_origin:
            aliases = self.ledger_origin.aliases
            self.sales, self.fault = self.table.sales(
                aliases, tolerant, ["date", "weight"]
            )
        if self.crosstab_origin:
            self._read_crosstab()

    def _decode(self) -> tuple[str, str]:
        has_utf16_bom = self.content[:2] in (b"\xff\xfe", b"\xfe\xff")
        for name, codec in [("utf-8", "utf-8-sig"), ("utf-16", "utf-16")][
            : 1 + has_utf16_bom
        ]:
            try:
                return name, self.content.decode(codec)
            except UnicodeDecodeError:
                continue
        return "latin-1", self.content.decode("latin-1")

    def _read_crosstab(self) -> None:
        table = self.table
        aliases = self.crosstab_origin.aliases
        self.years = {
            n: table.header.index(n) for n in table.header if re.fullmatch("[0-9]+", n)
        }
        non_year_positions = [
            i for i, name in enumerate(table.header, 1) if name not in self.years
        ]
        self.label_no = min(non_year_positions, default=None)
        self.cells = [
            (int(year), month, tolerant(record[i]))
            for record, (date, code, _, _) in zip(table.records, table.roles(aliases))
            if self.label_no and (month := parse_month(record[self.label_no - 1]))
            if instant(date) or not set(aliases.date) & set(table.header)
            if is_sales_code(code) or not set(aliases.code) & set(table.header)
            for year, i in self.years.items()
            if "rundvekt" not in (record[i] or "").lower()
        ]
        errors = {
            "no_label": not self.label_no,
            "no_year": not self.years,
            "bad_number": any(None in cell for cell in self.cells),
        }
        self.fault = table.fault or next(
            (name for name in errors if errors[name]), None
        )


def latest(deliveries) -> list:
    """Return the latest delivery for each path."""
    return list(
        {file.path: file for file in sorted(deliveries, key=lambda d: d.order)}.values()
    )


def groups(items, key) -> dict:
    grouped = {}
    for item in items:
        grouped.setdefault(key(item), []).append(item)
    return grouped


def months(deliveries) -> list[tuple]:
    """Aggregate the deliveries' sales into (year, month, weight, value, count) rows."""
    sales = [sale for delivery in deliveries for sale in delivery.sales]
    return [
        (
            *month,
            sum(sale[1] for sale in group),
            sum(sale[2] for sale in group),
            len(group),
        )
        for month, group in groups(
            sales, lambda sale: (sale[0].year, sale[0].month)
        ).items()
    ]


def figures(sheet_rows) -> dict[tuple, list[tuple]]:
    """Map (receiver, origin, year, month) to sorted (published_at, sheet, row, value) tuples."""
    editions_by_key = {}
    for row, year in product(sheet_rows, YEARS):
        month = parse_month(row["month_name"])
        value = figure(row.get(f"y{year}"))
        if month and value is not None:
            edition = row["published_at"], row["sheet_id"], row["row_no"], value
            editions_by_key.setdefault(
                (row["receiver_id"], row["origin"], year, month), []
            ).append(edition)
    return {key: sorted(editions) for key, editions in editions_by_key.items()}


def get_sales_lines(ledger_rows, current: bool = False) -> list[SimpleNamespace]:
    """Return valid sales lines, using only each line's latest version if ``current`` is set."""
    if current:
        sorted_rows = sorted(
            ledger_rows, key=lambda row: (row["version_no"], row["received_at"])
        )
        ledger_rows = {
            (row["document_id"], row["line_no"]): row for row in sorted_rows
        }.values()
    lines = []
    for row in ledger_rows:
        landed_at = instant(row["landingsdato"])
        amounts = {
            "weight": strict(row["rundvekt"]),
            "value": strict(row["forstehandsverdi"]),
        }
        if (
            landed_at
            and is_sales_code(row["dokumenttype"])
            and None not in amounts.values()
        ):
            lines.append(
                SimpleNamespace(
                    **row, **amounts, year=landed_at.year, month=landed_at.month
                )
            )
    return lines
