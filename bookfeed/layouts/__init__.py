"""Statement layout definitions: how to locate the records in a bank's files and parse them into bookings."""

from bookfeed.layouts.banks import BUILT_IN
from bookfeed.layouts.spec import (
    Booking,
    Catalog,
    DelimitedText,
    Export,
    HtmlTable,
    Layout,
    PdfLines,
    Record,
    Sheet,
)

__all__ = [
    "BUILT_IN",
    "Booking",
    "Catalog",
    "DelimitedText",
    "Export",
    "HtmlTable",
    "Layout",
    "PdfLines",
    "Record",
    "Sheet",
]
