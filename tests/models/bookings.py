"""Reference model for parsing each bank's records into bookings and journal entries."""

import re
from dataclasses import dataclass
from decimal import Decimal

from tests.models.exports import HEADERS, Record
from tests.models.text import CURRENCY_CODES, digest, entry_text, eu, us, when

GERMAN = "%d.%m.%Y"
TURKISH = "%d/%m/%Y"
ISO_TIME = "%Y-%m-%d %H:%M:%S"


@dataclass(eq=False)
class Booking:
    """A parsed record. Unparseable ``dates`` and ``numbers`` are None; ``numbers`` is ordered amount, balance, fee."""

    dates: list
    numbers: list
    payee: str
    currency: str
    csvid: str | None
    refusal: str | None = None
    record: Record | None = None
    counter_account: str | None = None

    @property
    def file(self):
        return self.record.file

    @property
    def outcome(self):
        errors = {
            "bad_date": None in self.dates,
            "bad_amount": None in self.numbers,
            "no_id": self.csvid is None,
        }
        return self.refusal or next(
            (reason for reason, failed in errors.items() if failed), "booked"
        )

    @property
    def days(self):
        entry_date = self.dates[0].date()
        aux_date = self.dates[-1].date()
        return entry_date, aux_date if aux_date != entry_date else None

    @property
    def heading(self):
        is_cleared = (
            self.file.layout != "revolut" or self.record.cells["State"] == "COMPLETED"
        )
        return *self.days, is_cleared, self.payee

    @property
    def balance(self):
        return self.numbers[1] if self.numbers[1:] else None

    @property
    def fee(self):
        return self.numbers[2] if self.numbers[2:] else Decimal(0)

    @property
    def net(self):
        return self.numbers[0] - self.fee

    def postings(self):
        """Yield (account, amount, currency, asserted balance, csvid) for each posting."""
        yield self.counter_account, self.numbers[
            0
        ].copy_negate(), self.currency, None, None
        yield self.file.acct, self.net, self.currency, self.balance, self.csvid
        if self.fee > 0:
            yield f"Expenses:Finance:{self.file.layout.title()}", self.fee, self.currency, None, None

    def posting_rows(self):
        record_key = self.file.file_id, self.record.row_no
        return [
            (*record_key, pos, *self.heading, *posting)
            for pos, posting in enumerate(self.postings())
        ]

    def text(self):
        postings = [
            (*rest, [("csvid", csvid)] if csvid else [])
            for *rest, csvid in self.postings()
        ]
        return entry_text(*self.heading, postings)


def _parse_revolut(
    record,
    product,
    started,
    completed,
    description,
    amount,
    fee,
    currency,
    state,
    balance,
):
    payee = re.sub("^(From|To|Payment from) ", "", description)
    if payee.startswith("Net interest paid to "):
        payee = "Net interest paid" + "".join(payee.partition("\n")[1:])
    expected_product = {"Checking": "Current", "Savings": "Deposit"}.get(
        record.file.acct.rpartition(":")[2]
    )
    is_skipped = product != expected_product or state in ("PENDING", "REVERTED")
    reject_reason = (
        "bad_account" if not expected_product else "skipped" if is_skipped else None
    )
    csvid = digest(
        product, started, completed, payee, amount, fee, currency, state, balance
    )
    dates = [when(started, ISO_TIME), when(completed, ISO_TIME)]
    return Booking(
        dates, [us(amount), us(balance), us(fee)], payee, currency, csvid, reject_reason
    )


def _parse_paypal(
    _, day, _time, _zone, description, currency, net, balance, bank_id, name, fee
):
    numbers = [eu(net), eu(balance), eu(fee)]
    return Booking(
        [when(day, GERMAN)],
        numbers,
        name or description,
        currency,
        "comdirect." + bank_id,
    )


def _parse_vwbank(_, day, kind, value_day, debit, credit):
    csvid = digest(day, kind, value_day, debit, credit)
    return Booking(
        [when(day, GERMAN), when(value_day, GERMAN)],
        [eu(credit or "-" + debit)],
        kind,
        "EUR",
        csvid,
    )


def _parse_comdirect(_, day, value_day, kind, details, amount):
    ref_match = re.search(r"Ref\.\s(\S+)", details)
    csvid = ref_match and "comdirect." + ref_match[1]
    return Booking(
        [when(day, GERMAN), when(value_day, GERMAN)], [eu(amount)], kind, "EUR", csvid
    )


def _parse_amazonvisa(_, day, payee, amount):
    number, sign = amount.split() if len(amount.split()) == 2 else ("", "")
    return Booking(
        [when(day, GERMAN + " ")],
        [eu(number)],
        payee,
        CURRENCY_CODES.get(sign, sign),
        digest(day, payee, amount),
    )


def _parse_enpara(_, day, description, amount, balance):
    payee = re.sub(
        r"%\S*( kampanyalı)* faiz oranı ile 1 g",
        "G",
        re.sub(r"\s*,.*$", "", description),
    )
    return Booking(
        [when(day, TURKISH)],
        [us(amount), us(balance)],
        payee,
        "TRY",
        digest(day, payee, amount, balance),
    )


def _parse_cepteteb(
    record, day, value_day, _time, payee, amount, balance, receipt, sign
):
    parse_number = eu if record.from_export else us
    currency = CURRENCY_CODES.get(sign, sign)
    csvid = (
        None
        if receipt is None
        else ("ceptetebeur." if currency == "EUR" else "cepteteb.") + str(receipt)
    )
    dates = [when(day, TURKISH), when(value_day, TURKISH)]
    return Booking(
        dates, [parse_number(amount), parse_number(balance)], payee, currency, csvid
    )


def _parse_enparacc(_, day, payee, amount):
    number, *rest = amount.replace("- ", "-").split(" ")
    negated_amount = (
        eu(number).copy_negate() if rest and eu(number) is not None else None
    )
    sign = "".join(rest[:1])
    return Booking(
        [when(day, TURKISH)],
        [negated_amount],
        payee,
        CURRENCY_CODES.get(sign, sign),
        digest(day, payee, amount),
    )


def _parse_wallet(_, day, payee, amount, currency, balance):
    dates = [
        (
            when(f"{day[:4]}-{day[4:6]}-{day[6:]}", "%Y-%m-%d")
            if re.fullmatch("[0-9]{8}", day)
            else None
        )
    ]
    numbers = [us(amount), us(balance)] if balance else [us(amount)]
    return Booking(
        dates,
        numbers,
        payee,
        currency or "EUR",
        digest(day, payee, amount, currency or "EUR", balance),
    )


def _parse_coop(_, day, payee, debit, credit, sign, reference):
    csvid = "coop." + reference if reference else None
    return Booking(
        [when(day, "%Y-%m-%d")],
        [us(credit or "-" + debit)],
        payee,
        CURRENCY_CODES.get(sign, sign),
        csvid,
    )


BOOKING_PARSERS = {
    "revolut": _parse_revolut,
    "paypal": _parse_paypal,
    "vwbank": _parse_vwbank,
    "comdirect": _parse_comdirect,
    "amazonvisa": _parse_amazonvisa,
    "enpara": _parse_enpara,
    "cepteteb": _parse_cepteteb,
    "enparacc": _parse_enparacc,
    "wallet": _parse_wallet,
    "coop": _parse_coop,
}


def parse_bookings(files, headers=HEADERS):
    """Yield a booking for every record, including invalid ones, in arrival order."""
    for file in files:
        for record in file.records:
            cells = {**record.cells, **record.typed}
            booking = BOOKING_PARSERS[file.layout](
                record, *(cells[name] for name in headers[file.layout].split("|"))
            )
            booking.record = record
            yield booking


def booked(files, headers=HEADERS):
    return [
        booking
        for booking in parse_bookings(files, headers)
        if booking.outcome == "booked"
    ]


def new_entries(bookings, journal):
    entries = [
        booking
        for booking in bookings
        if not journal.has(booking.file.book_id, booking.csvid)
    ]
    for entry in entries:
        entry.counter_account = journal.counter_account(
            entry.file.book_id, entry.file.acct, entry.payee
        )
    return entries


def deduplicate_by_csvid(entries):
    return list(
        {
            (entry.file.book_id, entry.csvid): entry for entry in reversed(entries)
        }.values()
    )
