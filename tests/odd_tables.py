"""Edge-case input for all tables. All data, including the corrupted cells and files, is synthetic.

Values are sampled from small pools so that ties, duplicates, cycles and hot keys are common. IDs are spaced so
that every ordered group spans several blocks.
"""

import html
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from random import Random

from tests.builders import CHECKING, SAVINGS, csv_text
from tests.models.bookings import booked
from tests.models.exports import COOP_HEADERS, EXPORTS, HEADERS
from tests.models.results import ExpectedResults

# Greater than every ID in the sample tables, so the two datasets can be unioned without collisions.
FIRST_ID = 50_000_000
BOOKS = [FIRST_ID] * 4 + [FIRST_ID + 1, FIRST_ID + 2, FIRST_ID + 3]

BANK_ACCOUNTS = (
    [CHECKING] * 4
    + [SAVINGS] * 3
    + [f"{CHECKING}:Savings", "Liabilities:Ü/x:Checking", "Assets:Bank", ""]
)
OTHER_ACCOUNTS = [
    *["Expenses:Food", "Expenses:Rent"] * 3,
    *[
        "Expenses:Misc",
        "Expenses:Finance:Revolut",
        "Expenses:Finance:",
        "Expenses::Odd:",
        "Income:Pay",
        "Assets",
    ],
    *[
        "Assets:BankOld",
        "Assets:SAVINGS box",
        "Assets:ſavings",
        "Expenses:" + "Long" * 20,
    ],
]
PAYEES = [
    *["Corner Shop", "Own account"] * 6,
    *[
        "corner  shop 12",
        "Corner Shap",
        "Corner Sha",
        "Corner Sh",
        "To Corner Shop",
        "From To Own account",
        "123",
        "45",
    ],
    *[
        "Net interest paid to X\nfor May",
        'O\'Neil "Bar"',
        "it's",
        "back\\slash",
        "tab\tand\N{NO-BREAK SPACE}gap",
        "",
    ],
    *[
        "\N{MELTING FACE} Café\N{ZERO WIDTH SPACE}",
        "\N{HERB} Café\N{ZERO WIDTH SPACE}\N{TAG SPACE}",
        "a;b , c,d",
        "NA",
    ],
    *["%4 kampanyalı faiz oranı ile 1 günlük", "<b> & co", " padded "],
]
US_AMOUNTS = [
    "-5.00",
    "5.00",
    "-5",
    "5",
    "0",
    "-0.00",
    "+007.10",
    "2.125",
    "-0.004",
    "-99999999999.9999",
]
EU_AMOUNTS = ["-5,00", "5,00", "1.234,565", "0,00", "-0,00", "+3", "1.5"]
BAD_NUMBERS = [
    "",
    "n/a",
    "1e3",
    " 5",
    "5.",
    "123456789012",
    "5\n",
    "\N{ARABIC-INDIC DIGIT FIVE}",
]
DAYS = [
    date(2023, 9, 3),
    date(2023, 12, 31),
    *(date(2024, 2, 27) + timedelta(n) for n in range(5)),
    date(2024, 9, 8),
]


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = Random(seed)
        self.file_ids = count(FIRST_ID)

    def pick(self, common, edge_cases=(), edge_case_rate=0.05):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else common
        )

    def day_text(self, template):
        day = self.pick(DAYS)
        parts = (f"{day.year}", f"{day.month:02}", f"{day.day:02}")
        edge_cases = [
            (day.year, day.month, day.day),
            ("2023", "02", "29"),
            ("0000", "01", "01"),
            ("24", "01", "01"),
        ]
        return self.pick(
            [template.format(*self.pick([parts], edge_cases, 0.15))],
            ["", "offen"],
            0.03,
        )

    def feed_time(self):
        time = self.pick(
            [" 00:30:00", " 00:30:00", " 0:30:1", "  23:59:59"],
            [" 24:00:00", "T10:00:00", ""],
            0.02,
        )
        return self.day_text("{}-{}-{}") + time

    def delivery(self, **extra_fields):
        received_at = datetime(2024, 3, 1) + timedelta(
            days=self.pick([0, 0, 1, 90, 91, 180]), seconds=self.pick([0, 0, 1800])
        )
        account_key = {"book_id": self.pick(BOOKS), "acct": self.pick(BANK_ACCOUNTS)}
        return {
            "file_id": next(self.file_ids),
            **account_key,
            "received_at": received_at,
            **extra_fields,
        }

    def cell(self, layout, header, is_export, integers_only):
        def us_amount():
            return (
                self.pick(["-5", "5", "0", "+010"])
                if integers_only
                else self.pick(US_AMOUNTS, BAD_NUMBERS, 0.03)
            )

        def eu_amount():
            return self.pick(EU_AMOUNTS, BAD_NUMBERS)

        def turkish_amount():
            if layout == "enparacc":
                return self.pick(
                    ["5,00 TL", "- 1.000,00 TL", "-0,00 TL", "0,00 TL"],
                    ["-  5,00 TL", "5,00\tTL", "5 $ x"],
                    0.2,
                )
            return eu_amount() if is_export else us_amount()

        factories = {
            "Started Date|Completed Date": self.feed_time,
            "Date": lambda: self.day_text(
                "{}{}{}" if layout == "wallet" else "{2}.{1}.{0}"
            ),
            "Buchungsdatum|Wertstellung|Buchungstag|Wertstellung (Valuta)": lambda: self.day_text(
                "{2}.{1}.{0}"
            ),
            "Datum": lambda: self.day_text("{2}.{1}.{0}")
            + self.pick([" "], ["", "  "], 0.2),
            "Tarih|Valör|İşlem Tarihi": lambda: self.day_text("{2}/{1}/{0}"),
            "Posted": lambda: self.day_text("{}-{}-{}"),
            "Time": lambda: self.pick(["00:30:00", "9:5:7"], ["25:00:00", ""]),
            "Zeit": lambda: self.pick(["00:30 Uhr", "9:5  Uhr"], ["09:05", ""]),
            "Saat": lambda: self.pick(["00:30", "9:5"], ["x"]),
            "Product": lambda: self.pick(["Current", "Deposit"], [""]),
            "State": lambda: self.pick(
                ["COMPLETED"], ["PENDING", "REVERTED", "BOOKED", ""], 0.3
            ),
            "Amount|Fee|Balance|İşlem Tutarı (TL)|Bakiye (TL)": (
                eu_amount if layout == "paypal" else us_amount
            ),
            "Net|Umsatz in EUR": eu_amount,
            "Soll (EUR)|Haben (EUR)": lambda: self.pick(["", eu_amount()]),
            "Debit|Credit": lambda: self.pick(["", us_amount()]),
            "Tutar|Bakiye": turkish_amount,
            "Betrag": lambda: eu_amount()
            + self.pick([" €", "\N{NO-BREAK SPACE}$ ", " CHF"], ["", " € x"]),
            "Currency|Kur|Ccy": lambda: self.pick(["EUR", "EUR", "€", "TL", "", " "]),
            "Transaction ID|Dekont|Reference": lambda: self.pick(
                [f"{n:03}" for n in range(40)], ["", "9" * 19, "x"], 0.1
            ),
            "Buchungstext": lambda: self.pick(
                [f"Ref.  no Ref. {n}/x Ref. y" for n in range(40)],
                ["Ref.", "Ref.7"],
                0.1,
            ),
            "Unused": lambda: "",
        }
        factory = next(
            (
                factory
                for headers, factory in factories.items()
                if header in headers.split("|")
            ),
            None,
        )
        return factory() if factory else self.pick(PAYEES)

    def records(self, layout, is_export, extras=("Nr.", "Unused", "Memo")):
        """Return a shuffled header followed by data rows. The header may have a missing or duplicate column."""
        header = (
            (HEADERS | COOP_HEADERS)[layout].split("|")
            + list(extras)
            + ["Zeit"] * (layout == "amazonvisa")
        )
        self.random.shuffle(header)
        header = self.pick([header], [header[1:], header + header[:1]], 0.15)
        integers_only = self.random.random() < 0.3
        rows = [
            [self.cell(layout, name, is_export, integers_only) for name in header]
            for _ in range(self.pick([6, 12], [0], 0.1))
        ]
        return [
            header,
            *(
                self.pick([row], [row[:-2], [*row, "surplus"], []])
                for row in rows + rows[:2]
            ),
        ]

    def csv(self, rows, separator=","):
        text = csv_text(
            rows,
            delimiter=separator,
            lineterminator=self.pick(["\n", "\r\n"]),
            quoting=self.pick([0, 1]),
        )
        return self.pick([text, text + "\n", text.rstrip("\r\n")])

    def html_page(self, label):
        def render_cell(text):
            markup = (
                html.escape(text)
                .encode("ascii", "xmlcharrefreplace")
                .decode()
                .replace("&#246;", "&ouml;")
            )
            return self.pick(
                [
                    "<td>{}</td>",
                    "<TH>{}</TH>",
                    '<td class="v">\n <span>{}</span>&nbsp;</td>',
                ]
            ).format(markup)

        rows = "\n".join(
            f"<tr>{''.join(map(render_cell, row))}</tr>"
            for row in self.records("cepteteb", True)
        )
        account_info = (
            "<tr><td>a</td></tr>" * 3 + f"<tr><td>Hesap</td>{render_cell(label)}</tr>"
        )
        contents = ["", "", account_info, f"<thead><tr><th></th></tr></thead>{rows}"]
        return "".join(f"<table>{content}</table>" for content in contents)

    def body(self, layout, label):
        if layout == "comdirect":
            table = self.csv(self.records(layout, True), ";").rstrip("\r\n")
            return (
                f';\r\n"Umsätze  {label}";"x"\n\n\n{table}\n\n"Saldo";"1"\n\n'.encode(
                    "latin-1", "replace"
                )
            )
        if layout == "vwbank":
            text = '\na\r\n\r\n"b\nc\n \n\nd\ne\n\n' + self.csv(
                self.records(layout, True), ";"
            )
        else:
            text = (
                self.html_page(label)
                if layout == "cepteteb"
                else self.csv(self.records(layout, True))
            )
        return self.pick(
            [text.encode(), text.encode("utf-8-sig")],
            [text.encode("utf-16"), b"", None, b"\n"],
            0.15,
        )

    def sheet(self, layout, label, file_id):
        rows = self.records(layout, True, extras=["Memo"])
        columns = [2, 3, 6, 8, 9] if layout == "enpara" else [1, 2, 4, 5, 30, 31, 32]
        grid = {
            (3, 5): label,
            (13, 7): "stray",
            (11 + len(rows) + self.pick([2, 3, 4]), 1): self.pick(["end", None]),
        }
        for row_no, row in enumerate(rows, start=11):
            grid |= {
                (row_no, col_no): cell or self.pick(["", None])
                for col_no, cell in zip(columns, row)
            }
        cells = [
            {"file_id": file_id, "row_no": pos[0], "col_no": pos[1], "cell": cell}
            for pos, cell in grid.items()
        ]
        return self.pick([cells + cells[::7]], [[], cells[:1]], 0.15)

    def pdf(self, file_id):
        headers = HEADERS["enparacc"].split("|")
        texts = [
            " ".join(self.cell("enparacc", name, True, False) for name in headers)
            for _ in range(10)
        ]
        texts = self.pick(
            [["Kart", None, *texts, f"\N{NO-BREAK SPACE}{texts[0]} "]],
            [[], [None]],
            0.2,
        )
        lines = [
            {"file_id": file_id, "line_no": i, "page_no": 1, "line_text": text}
            for i, text in enumerate(texts, 1)
        ]
        return lines + lines[::5]

    def exports(self):
        files, cells, lines = [], [], []
        for layout, (extension, _, _, labels) in list(EXPORTS.items()) * 9:
            file = self.delivery(
                layout=self.pick([layout], ["wallet"]),
                file_name=self.pick([f"a.{extension}"], ["a.CSV"]),
            )
            label = self.pick(list(labels or [""]), ["Depot"])
            if layout == "enparacc":
                lines += self.pdf(file["file_id"])
            elif layout in ("amazonvisa", "enpara"):
                cells += self.sheet(layout, label, file["file_id"])
            files.append(
                {
                    **file,
                    "body": (
                        self.body(layout, label)
                        if extension == "csv" or layout == "cepteteb"
                        else None
                    ),
                }
            )
        return {"export_files": files, "sheet_cells": cells, "pdf_lines": lines}

    def csv_files(self):
        for layout in list(HEADERS | COOP_HEADERS) * 4:
            extras = self.pick([["", "Unused"]], [HEADERS["enparacc"].split("|")], 0.2)
            text = self.pick(["", "\N{BYTE ORDER MARK}", "\n"]) + self.csv(
                self.records(layout, False, extras)
            )
            yield self.delivery(
                file_name="a", body=self.pick([text], [None, "", "\r\n", '""'], 0.1)
            )

    def feed(self):
        rows, row_ids = [], count(FIRST_ID, 701)
        for _ in range(70):
            file = self.delivery()
            integers_only = self.random.random() < 0.2
            for _ in range(self.pick([1, 4, 12])):
                timestamp = self.feed_time()
                cells = {
                    "product": self.pick(
                        ["Deposit" if file["acct"].endswith("Savings") else "Current"],
                        [None],
                    ),
                    "started": self.pick([timestamp, "2024-02-27 00:30:00"]),
                    "completed": timestamp,
                    "description": self.pick(PAYEES, [None]),
                    "amount": (
                        self.pick(["-5", "5"])
                        if integers_only
                        else self.pick(["-5.00", "5.0"], US_AMOUNTS, 0.2)
                    ),
                    "fee": self.pick(
                        ["0"], ["1", "-1"] if integers_only else ["0.50", None], 0.2
                    ),
                    "currency": self.pick(["EUR"], ["USD", None]),
                    "txn_state": self.pick(
                        ["COMPLETED"], ["PENDING", "PENDING", "REVERTED", None], 0.25
                    ),
                    "balance": self.pick(
                        ["0", "5", "10"],
                        [] if integers_only else ["5.00", *BAD_NUMBERS],
                    ),
                }
                rows.append({**file, "row_id": next(row_ids), **cells})
        return rows + rows[::9]

    def journal(self, csvids):
        """Generate postings for interleaved entries. Payees may vary within an entry, and IDs repeat across books."""
        postings = []
        for _ in range(400):
            entry_fields = {
                "book_id": self.pick(BOOKS),
                "xact_id": self.random.randrange(1500),
                "entry_date": self.pick(DAYS),
                "aux_date": self.pick([None], DAYS, 0.2),
                "cleared": self.pick([True, False]),
                "commodity": self.pick(["EUR"], ["$", "", None], 0.1),
            }
            payee = self.pick(PAYEES, [None])
            amount = Decimal(self.pick(["5", "-5"], US_AMOUNTS, 0.3))
            accounts = [
                self.pick(OTHER_ACCOUNTS, BANK_ACCOUNTS, 0.3),
                self.pick(BANK_ACCOUNTS),
                self.pick(BANK_ACCOUNTS),
            ]
            for pos in range(self.pick([2], [1, 3], 0.15)):
                tags = [
                    (
                        "csvid",
                        self.pick(csvids[entry_fields["book_id"]], ["", "twice"], 0.2),
                    )
                ] * (pos == 1)
                noisy_tags = [
                    ("CSVID", "x"),
                    ("csvid", "overridden"),
                    *tags,
                    ("csvid", None),
                    (None, "b"),
                    ("Ä", ""),
                ]
                meta = [
                    {"tag": tag, "val": val}
                    for tag, val in self.pick([tags], [noisy_tags, []], 0.4)
                ]
                posting = {
                    "payee": self.pick([payee], PAYEES),
                    "account": accounts[pos],
                    "amount": (-amount if pos else amount) + 0,
                    "asserted": self.pick(
                        [None], [Decimal(0), Decimal(5), Decimal(-5)], 0.4
                    ),
                    "meta": self.pick([meta], [None]),
                }
                postings.insert(
                    len(postings) - self.pick([0], [1, 5, 300], 0.2),
                    entry_fields | posting,
                )
        return [
            {**posting, "posting_id": posting_id}
            for posting_id, posting in zip(count(FIRST_ID, 997), postings)
        ]

    def journal_files(self):
        headings = [
            "{}",
            "{} * Shop ",
            "{}=2024/1/2 ! (7) Shop",
            "{}  (a b)",
            "{} *Shop",
            "{} * * (x) y",
            "{}=x Shop",
        ]
        lines = [
            *["    A:b c  5.00 EUR", "\tA:x\t-5 EUR = 7.5 $", "  A:rest  "] * 4,
            *[
                "  A  1 USD",
                "  A  5,0 EUR",
                "  A  5 EUR = 5",
                "  A = 3 EUR",
                "  A 5 EUR",
                "   ",
                "account A",
                "",
            ],
            *[
                "  ; csvid: one ",
                "  ; csvid:",
                "  ; csvid:two words",
                "  ; CSVID: no",
                "  ; note",
            ],
        ]
        for _ in range(6):
            entries = (
                [
                    self.pick(headings).format(self.day_text("{}/{}/{}")),
                    *self.random.choices(lines, k=self.pick([1, 3, 5])),
                ]
                for _ in range(30)
            )
            body = self.pick(["\n", "\r\n"]).join(
                line for entry in entries for line in entry
            )
            yield {
                "file_id": next(self.file_ids),
                "book_id": self.pick(BOOKS),
                "file_name": "a",
                "body": body,
            }
        yield {
            "file_id": next(self.file_ids),
            "book_id": FIRST_ID,
            "file_name": "a",
            "body": None,
        }

    def related_lines(self):
        for line_id in range(FIRST_ID, FIRST_ID + 150):
            fields = [
                "2024/01/01",
                "",
                self.pick(PAYEES),
                self.pick(OTHER_ACCOUNTS),
                "EUR",
                "5",
                "*",
                '","',
            ]
            line = ",".join(
                '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'
                for field in fields
            )
            text = self.pick(
                [line, line.replace("S", "\\S")],
                [None, "", line[:-1], line + "\n", line + ',""'],
                0.2,
            )
            yield {
                "line_id": line_id,
                "book_id": self.pick(BOOKS),
                "acct": CHECKING,
                "line_text": text,
            }


def generate_edge_case_tables(seed):
    """Generate all eight tables as lists of dicts. The journal contains the csvids of some of the statement rows."""
    gen = EdgeCaseTableGenerator(seed)
    tables = {
        **gen.exports(),
        "csv_files": list(gen.csv_files()),
        "statement_rows": gen.feed(),
        "journal_postings": [],
    }
    model = ExpectedResults(tables)
    txns = booked(model.exports + model.csv_files + model.feed)
    for file in model.feed:
        file.records[0].typed.clear()
    txns += booked(model.feed)
    csvids = {
        book: ["unknown", *(txn.csvid for txn in txns if txn.file.book_id == book)]
        for book in BOOKS
    }
    text_tables = {
        "journal_files": list(gen.journal_files()),
        "related_lines": list(gen.related_lines()),
    }
    return {**tables, "journal_postings": gen.journal(csvids), **text_tables}
