"""Builders for test input rows. All names, accounts and amounts in the tests are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

from bookfeed.sources.exports import Exports
from bookfeed.sources.tables import SCHEMAS

CHECKING = "Assets:Bank:Checking"
SAVINGS = "Assets:Bank:Savings"
REVOLUT_HEADER = "Type,Product,Started Date,Completed Date,Description,Amount,Fee,Currency,State,Balance"


def table(spark, name, rows):
    """Create a DataFrame for the named input table from dicts. Omitted columns are null."""
    return spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2)


def exports(spark, files, cells=(), lines=()):
    return Exports(
        table(spark, "export_files", files),
        table(spark, "sheet_cells", cells),
        table(spark, "pdf_lines", lines),
    )


def csv_text(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def revolut_line(day, payee, amount, fee="0.00", balance="100.00"):
    """Build one Revolut CSV record. ``day`` is the completion date, such as ``2024-01-05``."""
    return f"Card,Current,{day} 10:00:00,{day} 10:00:00,{payee},{amount},{fee},EUR,COMPLETED,{balance}"


def export_file(
    file_id, body, layout="revolut", name="export.csv", received_day=1, acct=CHECKING
):
    """Build an ``export_files`` row. ``body`` is either raw bytes or a list of Revolut CSV records."""
    return {
        "file_id": file_id,
        "book_id": 1,
        "acct": acct,
        "layout": layout,
        "file_name": name,
        "received_at": datetime(2025, 1, received_day),
        "body": (
            "\n".join([REVOLUT_HEADER, *body]).encode()
            if isinstance(body, list)
            else body
        ),
    }


def feed_row(
    row_id, file_id, payee, amount, acct=CHECKING, time="2024-03-01 10:00:00", **cells
):
    return {
        "row_id": row_id,
        "file_id": file_id,
        "book_id": 1,
        "acct": acct,
        "received_at": datetime(2024, 3, 2),
        "product": "Deposit" if acct.endswith("Savings") else "Current",
        "started": time,
        "completed": time,
        "description": payee,
        "amount": amount,
        "fee": "0.00",
        "currency": "EUR",
        "txn_state": "COMPLETED",
        "balance": str(row_id),
        **cells,
    }


def entry(xact_id, payee, *legs, day=date(2024, 3, 1), csvid=None, book_id=1):
    """Build the postings of a journal entry from ``(account, amount)`` legs. The last posting has the csvid tag."""
    postings = [
        {
            "posting_id": xact_id * 10 + pos,
            "book_id": book_id,
            "xact_id": xact_id,
            "entry_date": day,
            "cleared": True,
            "payee": payee,
            "account": account,
            "commodity": "EUR",
            "amount": Decimal(amount),
        }
        for pos, (account, amount) in enumerate(legs)
    ]
    postings[-1]["meta"] = [{"tag": "csvid", "val": csvid}]
    return postings


def purchase(xact_id, payee, account, amount="5", **kwargs):
    return entry(
        xact_id, payee, (account, amount), (CHECKING, -Decimal(amount)), **kwargs
    )


def wallet(spark, *payees):
    body = "Date,Payee,Amount,Currency,Balance\n" + "".join(
        f"20240105,{payee},-1,$,\n" for payee in payees
    )
    return table(
        spark, "csv_files", [{**export_file(1, None, acct="Assets:Cash"), "body": body}]
    )
