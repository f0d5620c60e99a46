"""Layouts for Turkish banks, which use dates such as ``31/12/2024`` and sort account statements newest first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookfeed.functions.dates import parse_date
from bookfeed.functions.numbers import to_currency_code, eu_to_us
from bookfeed.functions.text import words
from bookfeed.layouts.spec import (
    Booking,
    Export,
    HtmlTable,
    Layout,
    PdfLines,
    Record,
    Sheet,
)

DATE_PATTERN = "d/M/yyyy"

# Variable parts of Enpara descriptions: the transfer details after the comma, and the rate on daily interest.
TRANSFER_DETAILS_REGEX = r"(?dU)\s*,.*$"
INTEREST_RATE_REGEX = r"(?U)%\S*( kampanyalı)* faiz oranı ile 1 g"
# Matches a purchase line on the card statement: date, description and an amount such as "- 1.000,00 TL".
CARD_LINE_REGEX = (
    r"(?dU)^([0-9]{2}/[0-9]{2}/[0-9]{4})\s+(.+?)\s++(-?\s*+[0-9.]++,[0-9]{2}\sTL)$"
)


def _parse_enpara_booking(record: Record) -> Booking:
    payee = F.regexp_replace(
        F.regexp_replace(record["Açıklama"], TRANSFER_DETAILS_REGEX, ""),
        INTEREST_RATE_REGEX,
        "G",
    )
    return Booking(
        entry_date=parse_date(record["Tarih"], DATE_PATTERN),
        payee=payee,
        amount=record["İşlem Tutarı (TL)"],
        balance=record["Bakiye (TL)"],
        currency="TRY",
        hashed=record.cells(replacing={"Açıklama": payee}),
    )


ENPARA = Layout(
    name="enpara",
    headers=("Tarih", "Açıklama", "İşlem Tutarı (TL)", "Bakiye (TL)"),
    rule=_parse_enpara_booking,
    export=Export(
        extension="xls",
        container=Sheet(
            header_row=11, columns=(2, 3, 6, 8, 9), footer_rows=4, label_at=(3, 5)
        ),
        time_headers=("Tarih",),
        time_pattern=DATE_PATTERN,
        sub_accounts={"Vadesiz TL": "", "Birikim TL": "sav"},
        newest_first=True,
        respelled=("İşlem Tutarı (TL)", "Bakiye (TL)"),
    ),
)


def _parse_enpara_card_booking(record: Record) -> Booking:
    amount_and_currency = F.split(
        F.replace(record["Tutar"], F.lit("- "), F.lit("-")), " "
    )
    return Booking(
        entry_date=parse_date(record["İşlem Tarihi"], DATE_PATTERN),
        payee=record["Açıklama"],
        amount=F.when(
            F.size(amount_and_currency) >= 2, eu_to_us(F.get(amount_and_currency, 0))
        ),
        inverted=True,
        currency=to_currency_code(F.get(amount_and_currency, 1)),
        hashed=record.cells(),
    )


ENPARACC = Layout(
    name="enparacc",
    headers=("İşlem Tarihi", "Açıklama", "Tutar"),
    rule=_parse_enpara_card_booking,
    export=Export(
        extension="pdf",
        container=PdfLines(CARD_LINE_REGEX),
        time_headers=("İşlem Tarihi",),
        time_pattern="dd/MM/yyyy",
    ),
)


def _parse_cepteteb_booking(record: Record) -> Booking:
    currency = to_currency_code(record["Kur"])
    # Both legs of an exchange between the lira and euro accounts share a receipt number, so prefix ids by currency.
    id_prefix = F.when(currency == "EUR", "ceptetebeur.").otherwise("cepteteb.")
    return Booking(
        entry_date=parse_date(record["Tarih"], DATE_PATTERN),
        value_date=parse_date(record["Valör"], DATE_PATTERN),
        payee=record["Açıklama"],
        amount=record["Tutar"],
        balance=record["Bakiye"],
        currency=currency,
        csvid=F.concat(id_prefix, record["Dekont"]),
    )


def _parse_receipt_number(cell: Column) -> Column:
    """Strip leading zeros from a value of 1 to 18 digits; return '' for any other value."""
    return F.regexp_extract(cell, r"\A(?=[0-9]{1,18}\z)0*([0-9]+)", 1)


def _extract_currency(label: Column) -> Column:
    return F.get(words(label), 1)


CEPTETEB = Layout(
    name="cepteteb",
    headers=("Tarih", "Valör", "Saat", "Açıklama", "Tutar", "Bakiye", "Dekont", "Kur"),
    rule=_parse_cepteteb_booking,
    export=Export(
        extension="xls",
        container=HtmlTable(table_no=4, label_at=(3, 4, 2)),
        time_headers=("Tarih", "Saat"),
        time_pattern="d/M/yyyy H:m",
        sub_accounts={"CEPTETEB TL": "", "CEPTETEB EUR": "eur"},
        newest_first=True,
        rewritten={
            "Tutar": eu_to_us,
            "Bakiye": eu_to_us,
            "Dekont": _parse_receipt_number,
        },
        from_label={"Kur": _extract_currency},
        id_header="Dekont",
    ),
)
