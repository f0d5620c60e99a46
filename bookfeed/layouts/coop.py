"""Example of a custom layout, for a cooperative bank that isn't in the built-in catalog. Register it to use it::

run_convert(csv_files, journal, out, catalog=BUILT_IN.register(COOP))
"""

from pyspark.sql import functions as F

from bookfeed.functions.dates import parse_date
from bookfeed.functions.numbers import to_currency_code, to_signed_amount
from bookfeed.layouts.spec import Booking, Layout, Record


def _parse_booking(record: Record) -> Booking:
    return Booking(
        entry_date=parse_date(record["Posted"], "yyyy-M-d"),
        payee=record["Counterparty"],
        amount=to_signed_amount(record["Debit"], record["Credit"]),
        currency=to_currency_code(record["Ccy"]),
        csvid=F.concat(F.lit("coop."), F.nullif(record["Reference"], F.lit(""))),
    )


COOP = Layout(
    name="coop",
    headers=("Posted", "Counterparty", "Debit", "Credit", "Ccy", "Reference"),
    rule=_parse_booking,
)
