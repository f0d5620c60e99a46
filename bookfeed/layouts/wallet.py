"""Layout for manually entered cash transactions. Currency is optional, and the balance is only recorded occasionally."""

from pyspark.sql import functions as F

from bookfeed.functions.dates import parse_date
from bookfeed.layouts.spec import Booking, Layout, Record

DEFAULT_CURRENCY = "EUR"


def _parse_booking(record: Record) -> Booking:
    currency = F.when(record["Currency"] != "", record["Currency"]).otherwise(
        DEFAULT_CURRENCY
    )
    return Booking(
        entry_date=parse_date(record["Date"], "yyyyMMdd"),
        payee=record["Payee"],
        amount=record["Amount"],
        balance=F.nullif(record["Balance"], F.lit("")),
        currency=currency,
        hashed=record.cells(replacing={"Currency": currency}),
    )


WALLET = Layout(
    name="wallet",
    headers=("Date", "Payee", "Amount", "Currency", "Balance"),
    rule=_parse_booking,
)
