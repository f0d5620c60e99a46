"""Reference model for parsing bank statement files, one file at a time."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime

from tests.models.text import cells_by_header, parse_csv, split_lines, respelled, when

# The required headers of each plain CSV layout, in detection order.
HEADERS = {
    "amazonvisa": "Datum|Beschreibung|Betrag",
    "cepteteb": "Tarih|Valör|Saat|Açıklama|Tutar|Bakiye|Dekont|Kur",
    "comdirect": "Buchungstag|Wertstellung (Valuta)|Vorgang|Buchungstext|Umsatz in EUR",
    "enparacc": "İşlem Tarihi|Açıklama|Tutar",
    "enpara": "Tarih|Açıklama|İşlem Tutarı (TL)|Bakiye (TL)",
    "paypal": "Date|Time|Time Zone|Description|Currency|Net|Balance|Transaction ID|Name|Fee",
    "revolut": "Product|Started Date|Completed Date|Description|Amount|Fee|Currency|State|Balance",
    "vwbank": "Buchungsdatum|Umsatzart|Wertstellung|Soll (EUR)|Haben (EUR)",
    "wallet": "Date|Payee|Amount|Currency|Balance",
}
COOP_HEADERS = {"coop": "Posted|Counterparty|Debit|Credit|Ccy|Reference"}

# Export layout -> (file extension, event time columns, event time format, sub-account suffixes by label).
EXPORTS = {
    "revolut": ("csv", ["Completed Date"], "%Y-%m-%d %H:%M:%S", None),
    "paypal": ("csv", ["Date", "Time"], "%d.%m.%Y %H:%M:%S", None),
    "vwbank": ("csv", ["Buchungsdatum"], "%d.%m.%Y", None),
    "comdirect": (
        "csv",
        ["Buchungstag"],
        "%d.%m.%Y",
        {"Girokonto": "", "Tagesgeld PLUS-Konto": "sav"},
    ),
    "amazonvisa": ("xls", ["Datum", "Zeit"], "%d.%m.%Y %H:%M Uhr", None),
    "enpara": ("xls", ["Tarih"], "%d/%m/%Y", {"Vadesiz TL": "", "Birikim TL": "sav"}),
    "cepteteb": (
        "xls",
        ["Tarih", "Saat"],
        "%d/%m/%Y %H:%M",
        {"CEPTETEB TL": "", "CEPTETEB EUR": "eur"},
    ),
    "enparacc": ("pdf", ["İşlem Tarihi"], "%d/%m/%Y", None),
}
NORMALIZED_NUMBER_COLUMNS = {
    "revolut": ["Amount", "Fee", "Balance"],
    "enpara": ["İşlem Tutarı (TL)", "Bakiye (TL)"],
}
NEWEST_FIRST_LAYOUTS = ("enpara", "cepteteb")


@dataclass(eq=False)
class File:
    file_id: int
    book_id: int
    acct: str
    file_name: str
    received_at: datetime
    body: bytes | str | None
    layout: str | None = None
    status: str = "ok"
    suffix: str | None = None
    fitting: int = 0
    records: list = field(default_factory=list)


@dataclass(eq=False)
class Record:
    file: File
    row_no: int
    cells: dict
    typed: dict = field(default_factory=dict)
    event_time: datetime | None = None
    chunk: str | None = None
    from_export: bool = False


def _split_header_and_rows(table):
    return (table[0] if table else []), dict(enumerate(table[1:], start=1))


def _open_text(layout, body):
    """Parse a CSV or HTML export into (sub-account label, header, rows by row number)."""
    text = (
        body
        if isinstance(body, str)
        else body.decode("latin-1" if layout == "comdirect" else "utf-8-sig")
    )
    if layout == "comdirect":
        lines = split_lines(text)
        label = re.search(r'Umsätze\s+([^"]*)', "".join(lines[1:2]))
        return label and label[1], *_split_header_and_rows(
            parse_csv("\n".join(lines[4:-3]), ";")
        )
    if layout == "vwbank":
        return None, *_split_header_and_rows(
            parse_csv("\n".join(list(filter(None, split_lines(text)))[6:]), ";")
        )
    if layout != "cepteteb":
        return None, *_split_header_and_rows(parse_csv(text))

    def find_tag_contents(tag, markup):
        return re.findall(rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}>", markup)

    def extract_text(cell):
        return " ".join(html.unescape(re.sub("<[^>]*>", "", cell)).split())

    tables = [
        [
            [extract_text(cell) for cell in find_tag_contents("t[dh]", row)]
            for row in find_tag_contents("tr", table)
        ]
        for table in find_tag_contents(
            "table", re.sub(r"(?is)<thead.*?</thead>", "", text)
        )
    ] + [[]] * 4
    label = "".join(cell for row in tables[2][3:4] for cell in row[1:2])
    return label, *_split_header_and_rows(
        tables[3][:1] + [row for row in tables[3][1:] if any(row)]
    )


def _open_sheet(layout, grid):
    last_row = max(row for row, _ in grid) - (4 if layout == "enpara" else 0)
    columns = (
        [2, 3, 6, 8, 9]
        if layout == "enpara"
        else sorted({column for _, column in grid})
    )
    rows = {
        row: [grid.get((row, column), "") for column in columns]
        for row in sorted({11, *(row for row, _ in grid)})
    }
    return (
        grid.get((3, 5)),
        rows[11],
        {
            row: cells
            for row, cells in rows.items()
            if 11 < row <= last_row and any(cells)
        },
    )


def _open_pdf(_, lines):
    pattern = r"([0-9]{2}/[0-9]{2}/[0-9]{4})\s+(.+?)\s+(-?\s*[0-9.]+,[0-9]{2}\sTL)"
    rows = {
        no: list(match.groups())
        for no in sorted(lines)
        if (match := re.fullmatch(pattern, lines[no].strip()))
    }
    return None, HEADERS["enparacc"].split("|") if rows else [], rows


def _open_export(file, grid, lines):
    """Parse an export, populate ``file.records`` in place and return the file's status."""
    if file.layout not in EXPORTS:
        return "unknown_layout"
    extension, time_columns, time_format, suffixes = EXPORTS[file.layout]
    if not file.file_name.endswith("." + extension):
        return "bad_extension"
    decoded_inputs = {
        "amazonvisa": (_open_sheet, grid),
        "enpara": (_open_sheet, grid),
        "enparacc": (_open_pdf, lines),
    }
    parser, content = decoded_inputs.get(file.layout, (_open_text, file.body))
    if not content:
        return "empty"
    try:
        label, header, rows = parser(file.layout, content)
    except UnicodeDecodeError:
        return "bad_encoding"
    if suffixes and label not in suffixes:
        return "unknown_subtype"
    if {*HEADERS[file.layout].split("|"), *time_columns} - {"Kur", *header}:
        return "missing_column"

    file.suffix = suffixes[label] if suffixes else ""
    file.records = [
        Record(file, no, cells_by_header(header, cells), from_export=True)
        for no, cells in rows.items()
    ]
    for name in NORMALIZED_NUMBER_COLUMNS.get(file.layout, []):
        for record, cell in zip(
            file.records, respelled([record.cells[name] for record in file.records])
        ):
            record.typed[name] = cell
    for record in file.records:
        if file.layout == "cepteteb":
            receipt_match = re.fullmatch("[0-9]{1,18}", record.cells["Dekont"])
            record.typed = {
                "Kur": label.split()[1],
                "Dekont": int(receipt_match[0]) if receipt_match else None,
            }
        record.event_time = when(
            " ".join(record.cells[name] for name in time_columns), time_format
        )
        if record.event_time and None not in record.typed.values():
            record.chunk = f"{record.event_time:%Y%m}-{file.layout}{file.suffix}.csv"
    return "ok"


def open_exports(tables):
    grids = defaultdict(dict)
    pdf_lines = defaultdict(dict)
    for cell in tables["sheet_cells"]:
        grids[cell["file_id"]][cell["row_no"], cell["col_no"]] = cell["cell"] or ""
    for line in tables["pdf_lines"]:
        pdf_lines[line["file_id"]][line["line_no"]] = line["line_text"] or ""
    files = [File(**row) for row in tables["export_files"]]
    for file in files:
        file.status = _open_export(file, grids[file.file_id], pdf_lines[file.file_id])
    return sorted(files, key=lambda file: (file.received_at, file.file_id))


def open_csv_files(tables, headers=HEADERS):
    files = [File(**row) for row in tables["csv_files"]]
    for file in files:
        header, rows = _split_header_and_rows(parse_csv(file.body))
        matches = [
            layout
            for layout, names in headers.items()
            if all(name in header for name in names.split("|"))
        ]
        file.fitting, file.status = len(matches), (
            "ok" if matches else "unknown" if header else "empty"
        )
        if matches:
            file.layout = matches[0]
            file.records = [
                Record(file, no, cells_by_header(header, cells))
                for no, cells in rows.items()
            ]
    return sorted(files, key=lambda file: (file.received_at, file.file_id))
