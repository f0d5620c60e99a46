"""Layouts for statements with German date and number formats: ``31.12.2024`` and ``-1.234,56``."""

from pyspark.sql import functions as F

from bookfeed.functions.dates import parse_date
from bookfeed.functions.numbers import to_currency_code, to_signed_amount, eu_to_us
from bookfeed.functions.text import words
from bookfeed.layouts.spec import Booking, DelimitedText, Export, Layout, Record, Sheet

DATE_PATTERN = "d.M.yyyy"

# Existing journals use this prefix for both comdirect and PayPal ids; changing it would resync all those bookings.
BANK_ID_PREFIX = "comdirect."
# Extracts the booking reference from comdirect's free-text field.
REFERENCE_REGEX = r"(?U)Ref\.\s(\S+)"


def _parse_paypal_booking(record: Record) -> Booking:
    return Booking(
        entry_date=parse_date(record["Date"], DATE_PATTERN),
        payee=F.when(record["Name"] != "", record["Name"]).otherwise(
            record["Description"]
        ),
        amount=eu_to_us(record["Net"]),
        fee=eu_to_us(record["Fee"]),
        balance=eu_to_us(record["Balance"]),
        currency=record["Currency"],
        csvid=F.concat(F.lit(BANK_ID_PREFIX), record["Transaction ID"]),
    )


PAYPAL = Layout(
    name="paypal",
    headers=(
        "Date",
        "Time",
        "Time Zone",
        "Description",
        "Currency",
        "Net",
        "Balance",
        "Transaction ID",
        "Name",
        "Fee",
    ),
    rule=_parse_paypal_booking,
    export=Export(
        extension="csv",
        container=DelimitedText(),
        time_headers=("Date", "Time"),
        time_pattern="d.M.yyyy H:m:s",
    ),
)


def _parse_vwbank_booking(record: Record) -> Booking:
    return Booking(
        entry_date=parse_date(record["Buchungsdatum"], DATE_PATTERN),
        value_date=parse_date(record["Wertstellung"], DATE_PATTERN),
        payee=record["Umsatzart"],
        amount=eu_to_us(to_signed_amount(record["Soll (EUR)"], record["Haben (EUR)"])),
        currency="EUR",
        hashed=record.cells(),
    )


VWBANK = Layout(
    name="vwbank",
    headers=("Buchungsdatum", "Umsatzart", "Wertstellung", "Soll (EUR)", "Haben (EUR)"),
    rule=_parse_vwbank_booking,
    export=Export(
        extension="csv",
        container=DelimitedText(
            separator=";", filled_preamble_lines=6, drop_empty_columns=True
        ),
        time_headers=("Buchungsdatum",),
        time_pattern=DATE_PATTERN,
        dropped=("Nr.",),
    ),
)


def _parse_comdirect_booking(record: Record) -> Booking:
    reference = F.nullif(
        F.regexp_extract(record["Buchungstext"], REFERENCE_REGEX, 1), F.lit("")
    )
    return Booking(
        entry_date=parse_date(record["Buchungstag"], DATE_PATTERN),
        value_date=parse_date(record["Wertstellung (Valuta)"], DATE_PATTERN),
        payee=record["Vorgang"],
        amount=eu_to_us(record["Umsatz in EUR"]),
        currency="EUR",
        csvid=F.concat(F.lit(BANK_ID_PREFIX), reference),
    )


COMDIRECT = Layout(
    name="comdirect",
    headers=(
        "Buchungstag",
        "Wertstellung (Valuta)",
        "Vorgang",
        "Buchungstext",
        "Umsatz in EUR",
    ),
    rule=_parse_comdirect_booking,
    export=Export(
        extension="csv",
        container=DelimitedText(
            separator=";",
            encoding="ISO-8859-1",
            preamble_lines=4,
            footer_lines=3,
            label_at=(2, r'(?U)Umsätze\s+([^"]+)'),
            drop_empty_columns=True,
        ),
        time_headers=("Buchungstag",),
        time_pattern=DATE_PATTERN,
        sub_accounts={"Girokonto": "", "Tagesgeld PLUS-Konto": "sav"},
    ),
)


def _parse_amazonvisa_booking(record: Record) -> Booking:
    amount_and_currency = words(record["Betrag"])
    return Booking(
        # Dates in this export have a trailing space.
        entry_date=parse_date(record["Datum"], "d.M.yyyy "),
        payee=record["Beschreibung"],
        amount=F.when(
            F.size(amount_and_currency) == 2, eu_to_us(F.get(amount_and_currency, 0))
        ),
        currency=to_currency_code(F.get(amount_and_currency, 1)),
        hashed=record.cells(),
    )


AMAZONVISA = Layout(
    name="amazonvisa",
    headers=("Datum", "Beschreibung", "Betrag"),
    rule=_parse_amazonvisa_booking,
    export=Export(
        extension="xls",
        container=Sheet(header_row=11),
        time_headers=("Datum", "Zeit"),
        time_pattern="d.M.yyyy H:m 'Uhr'",
    ),
)
