"""Dataclasses for declaring statement layouts.

A layout contains no read or join logic. Jobs compile the whole :class:`Catalog` into ``CASE`` expressions
on the ``layout`` column, so files from all banks are processed in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookfeed.functions.text import lookup_constant

CellRule = Callable[[Column], Column]


@dataclass(frozen=True)
class DelimitedText:
    """Read options for a CSV export. Line numbers are 1-based.

    Attributes:
        preamble_lines: Number of lines before the header, including empty lines.
        filled_preamble_lines: Number of non-empty lines before the header, for exports with variable padding.
        footer_lines: Number of lines after the last record, including empty lines.
        label_at: The line number of the sub-account label, and a regex whose capture group extracts it.
        drop_empty_columns: Whether to omit optional columns that are empty throughout a file from its monthly files.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    preamble_lines: int = 0
    filled_preamble_lines: int = 0
    footer_lines: int = 0
    label_at: tuple[int, str] | None = None
    drop_empty_columns: bool = False


@dataclass(frozen=True)
class HtmlTable:
    """Read options for an HTML export. ``label_at`` is the 1-based table, row and cell of the sub-account label."""

    table_no: int
    label_at: tuple[int, int, int] | None = None
    encoding: str = "UTF-8"


@dataclass(frozen=True)
class Sheet:
    """Read options for a spreadsheet export. Row and column numbers are 1-based.

    Attributes:
        columns: The columns to read records from, or None for all columns.
        label_at: The row and column of the sub-account label.
    """

    header_row: int
    columns: tuple[int, ...] | None = None
    footer_rows: int = 0
    label_at: tuple[int, int] | None = None


@dataclass(frozen=True)
class PdfLines:
    """Read options for a PDF export. Records are stripped lines matching ``pattern``, one capture group per header."""

    pattern: str


@dataclass(frozen=True, eq=False)
class Export:
    """Settings for reading a bank's raw export and normalizing it to the layout's plain CSV format.

    Attributes:
        time_headers: Columns that are joined with a space and parsed with ``time_pattern`` to get the event time.
        sub_accounts: Maps each allowed sub-account label to the suffix it adds to monthly file names.
        newest_first: Whether the bank lists records in reverse chronological order.
        respelled: Numeric columns that are normalized to the canonical format before hashing or writing.
        rewritten: Per-column transformations from the raw value to its plain CSV value.
        from_label: Columns missing from the raw export that are derived from its sub-account label.
        id_header: A column that must be populated for a record to be written to a monthly file or synced.
        dropped: Columns omitted from the monthly files.
    """

    extension: str
    container: DelimitedText | HtmlTable | Sheet | PdfLines
    time_headers: tuple[str, ...]
    time_pattern: str
    sub_accounts: Mapping[str, str] = field(default_factory=dict)
    newest_first: bool = False
    respelled: tuple[str, ...] = ()
    rewritten: Mapping[str, CellRule] = field(default_factory=dict)
    from_label: Mapping[str, CellRule] = field(default_factory=dict)
    id_header: str | None = None
    dropped: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        is_text = isinstance(self.container, DelimitedText | HtmlTable)
        if self.respelled and not (
            is_text or (isinstance(self.container, Sheet) and self.container.columns)
        ):
            raise ValueError(
                "numbers can only be respelled in text exports and in sheets with fixed columns"
            )


@dataclass(frozen=True)
class Record:
    """Field accessor passed to booking rules: ``record["Amount"]`` returns that field, which is never null."""

    headers: tuple[str, ...]

    def __getitem__(self, header: str) -> Column:
        if header not in self.headers:
            raise KeyError(
                f"{header!r} isn't among the layout's headers {self.headers}"
            )
        return F.get("fields", self.headers.index(header))

    @property
    def account(self) -> Column:
        """The journal account that the file was submitted for."""
        return F.col("acct")

    def cells(self, replacing: Mapping[str, Column] | None = None) -> list[Column]:
        """Return all required fields in header order, substituting any cleaned values given in ``replacing``."""
        replacing = replacing or {}
        return [
            replacing[header] if header in replacing else self[header]
            for header in self.headers
        ]


@dataclass(frozen=True, eq=False)
class Booking:
    """Column expressions that map a record to a booking. Numbers are US-format strings, which preserves signed zeros.

    A record is rejected if any of its dates is null or any of its numbers can't be parsed.

    Attributes:
        amount: The balance change before fees.
        csvid: The bank-assigned record id; records with a null id are rejected.
        hashed: The fields hashed into a surrogate id, for banks that don't provide ids.
        balance: The balance to assert after the booking; null means no assertion.
        inverted: Whether the statement shows spending as positive amounts, as credit cards do.
        reject: A reject reason that takes precedence over all other checks, or null.
        skip: A reason to skip the record as not applicable to this account, or null.
    """

    entry_date: Column
    payee: Column
    amount: Column
    currency: Column | str
    csvid: Column | None = None
    hashed: Sequence[Column] | None = None
    value_date: Column | None = None
    fee: Column | str = "0"
    balance: Column | None = None
    cleared: Column | bool = True
    inverted: bool = False
    reject: Column | None = None
    skip: Column | None = None

    def __post_init__(self) -> None:
        if (self.csvid is None) == (self.hashed is None):
            raise ValueError("a booking needs either a csvid or cells to hash")


@dataclass(frozen=True, eq=False)
class Layout:
    """Definition of one statement format.

    Attributes:
        headers: The required columns of the plain CSV format, also used to detect the layout.
        rule: Builds the booking expressions for a record.
        export: How to read the bank's raw export; None for layouts that only exist as plain CSV.
    """

    name: str
    headers: tuple[str, ...]
    rule: Callable[[Record], Booking]
    export: Export | None = None

    @property
    def export_headers(self) -> tuple[str, ...]:
        """The columns required in a raw export."""
        required_headers = dict.fromkeys(self.headers + self.export.time_headers)
        return tuple(
            header
            for header in required_headers
            if header not in self.export.from_label
        )


@dataclass(frozen=True)
class Catalog:
    """An immutable list of layouts, in detection order."""

    layouts: tuple[Layout, ...]

    def __post_init__(self) -> None:
        duplicate_names = sorted(
            {name for name in self.names if self.names.count(name) > 1}
        )
        if duplicate_names:
            raise ValueError(f"layout already registered: {', '.join(duplicate_names)}")

    def __iter__(self) -> Iterator[Layout]:
        return iter(self.layouts)

    def __len__(self) -> int:
        return len(self.layouts)

    def __getitem__(self, name: str) -> Layout:
        if name not in self.names:
            raise KeyError(
                f"unknown layout {name!r}; known are {', '.join(self.names)}"
            )
        return self.layouts[self.names.index(name)]

    @property
    def names(self) -> list[str]:
        """The layout names, in detection order."""
        return [layout.name for layout in self.layouts]

    def register(self, layout: Layout) -> Catalog:
        """Return a new catalog with ``layout`` added last in detection order."""
        return Catalog((*self.layouts, layout))

    def exported_as(self, *container_types: type) -> Catalog:
        """Return a catalog of the layouts that define an export, optionally filtered by container type."""
        allowed_types = container_types or object
        return Catalog(
            tuple(
                layout
                for layout in self
                if layout.export and isinstance(layout.export.container, allowed_types)
            )
        )

    def case(self, build_expr: Callable[[Layout], Column]) -> Column:
        """Build a ``CASE`` on the ``layout`` column with one branch per layout; null for unknown layouts."""
        layout_col = F.col("layout")
        first, *rest = self.layouts
        case_expr = F.when(layout_col == first.name, build_expr(first))
        for layout in rest:
            case_expr = case_expr.when(layout_col == layout.name, build_expr(layout))
        return case_expr

    def setting(self, get_value: Callable[[Layout], object], value_type: str) -> Column:
        """Look up a per-layout constant by the ``layout`` column; null for unknown layouts."""
        return lookup_constant(
            {layout.name: get_value(layout) for layout in self}, "layout", value_type
        )
