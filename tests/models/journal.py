"""Reference model of an in-memory journal and a line-by-line journal text parser."""

import posixpath
import re
from collections import defaultdict

from tests.models.text import entry_text, split_lines, us, when


def get_csvid(posting):
    values = [
        item["val"]
        for item in posting["meta"] or []
        if item["tag"] == "csvid" and item["val"] is not None
    ]
    return values[-1] if values else None


def is_on(account, parent):
    return account == parent or account.startswith(parent + ":")


class Journal:
    """In-memory journal holding each book's entries in ``posting_id`` order."""

    def __init__(self, postings):
        self.entries = defaultdict(dict)
        self.id_counts = defaultdict(int)
        self._by_payee = defaultdict(list)
        for posting in sorted(postings, key=lambda posting: posting["posting_id"]):
            self.add(posting)

    def add(self, posting):
        entry = self.entries[posting["book_id"]].setdefault(posting["xact_id"], [])
        entry.append(posting)
        self._by_payee[posting["book_id"], posting["payee"]].append(
            (posting["account"], entry)
        )
        self.id_counts[posting["book_id"], get_csvid(posting)] += 1

    def has(self, book_id, csvid):
        return self.id_counts[book_id, csvid] > 0

    def election(self, book_id, payee, matches):
        """Return the payee's top counter account, its count and the total count, in entries where an account ``matches``."""
        candidates = [
            account
            for account, entry in self._by_payee[book_id, payee]
            if not matches(account)
            and any(matches(posting["account"]) for posting in entry)
        ]
        top_account = max(
            dict.fromkeys(candidates), key=candidates.count, default="Expenses:Misc"
        )
        return top_account, candidates.count(top_account), len(candidates)

    def counter_account(self, book_id, acct, payee):
        return self.election(book_id, payee, lambda account: is_on(account, acct))[0]

    def rendered(self):
        for book_id, entries in self.entries.items():
            for xact_id, entry in entries.items():
                postings = [
                    (
                        *(
                            posting[name]
                            for name in ("account", "amount", "commodity", "asserted")
                        ),
                        [
                            (item["tag"] or "", item["val"] or "")
                            for item in posting["meta"] or []
                            if item
                        ],
                    )
                    for posting in entry
                ]
                heading = (
                    entry[0][name]
                    for name in ("entry_date", "aux_date", "cleared", "payee")
                )
                yield book_id, xact_id, entry_text(*heading, postings)


def _split_text_entries(body):
    entry = None
    for line_no, line in enumerate(
        [*split_lines((body or "").removeprefix("\N{BYTE ORDER MARK}")), ""], start=1
    ):
        if line[:1] in (" ", "\t") and line.strip():
            if entry:
                entry[2].append(line)
            continue
        if entry:
            yield entry
        entry = (line_no, line, []) if re.match("[0-9]", line) else None


def _parse_amount(text):
    number, _, commodity = text.strip().partition(" ")
    if us(number) is None or commodity.split() != [commodity]:
        raise ValueError(text)
    return us(number), commodity


def _parse_entry(heading, lines):
    date_text, _, rest = heading.strip().partition(" ")
    dates = [when(text, "%Y/%m/%d") for text in date_text.split("=", 1)]
    status, payee = re.fullmatch(
        r"(?s) *(?:([*!])(?: +|$))?(?:\([^)]*\)(?: +|$))?(.*)", rest
    ).groups()
    postings = []
    for line in map(str.strip, lines):
        if not line.startswith(";"):
            posting, _, asserted = line.partition(" = ")
            account, *amount = re.split(r"\t|  ", posting.strip(), maxsplit=1)
            value, commodity = _parse_amount(amount[0]) if amount else (None, None)
            postings.append(
                [
                    account.strip(),
                    commodity,
                    value,
                    _parse_amount(asserted)[0] if asserted else None,
                    None,
                ]
            )
        elif postings and line.startswith("; csvid:") and line[8:].strip():
            postings[-1][4] = line[8:].strip()

    explicit_postings = [posting for posting in postings if posting[2] is not None]
    if None in dates or len(postings) < 2 or len(explicit_postings) < len(postings) - 1:
        raise ValueError(heading)
    for posting in postings:
        if posting[2] is None:
            (posting[1],) = {other[1] for other in explicit_postings}
            posting[2] = -sum(other[2] for other in explicit_postings)
    heading = (
        dates[0].date(),
        dates[1].date() if dates[1:] else None,
        status == "*",
        payee.strip() or None,
    )
    return [(pos, *heading, *posting) for pos, posting in enumerate(postings)]


def parse_text_postings(files):
    for file in files:
        for line_no, heading, lines in _split_text_entries(file["body"]):
            try:
                postings = _parse_entry(heading, lines)
            except ValueError:
                continue
            yield from ((file["file_id"], line_no, *posting) for posting in postings)


def _parse_tags(lines):
    """Yield (line offset from the heading, posting index, name, value) for each tag."""
    pos = None
    for offset, line in enumerate(map(str.strip, lines), start=1):
        tag, colon, value = line[1:].strip().partition(":")
        if not line.startswith(";"):
            pos = 0 if pos is None else pos + 1
        elif colon and tag.split() == [tag]:
            yield offset, pos, tag, value.strip()


def parse_text_tags(files):
    for file in files:
        for line_no, _, lines in _split_text_entries(file["body"]):
            for offset, pos, tag, value in _parse_tags(lines):
                yield file["file_id"], line_no + offset, file[
                    "book_id"
                ], line_no, pos, tag, value or None


def reprint_entries(files):
    for file in files:
        for line_no, heading, lines in _split_text_entries(file["body"]):
            entry_key, meta = (file["file_id"], line_no, file["book_id"]), defaultdict(
                list
            )
            for _, pos, *item in _parse_tags(lines):
                meta[pos].append(item)
            try:
                rows = _parse_entry(heading, lines)
            except ValueError:
                yield *entry_key, False, "".join(
                    line + "\n" for line in [heading, *lines]
                )
                continue
            postings = [
                (
                    row[5],
                    +row[7],
                    row[6],
                    None if row[8] is None else +row[8],
                    meta[row[0]],
                )
                for row in rows
            ]
            yield *entry_key, True, entry_text(
                *rows[0][1:5], postings, meta[None], min_gap=2
            )


def round_trip_journal(journal):
    """Render a journal and parse it back, returning the parsed journal and its (book_id, csvid) pairs."""
    texts = defaultdict(list)
    for book_id, _, text in journal.rendered():
        texts[book_id].append(text + "\n")
    files = [
        {"file_id": book_id, "body": "".join(entries)}
        for book_id, entries in texts.items()
    ]
    postings = [
        {
            "posting_id": index,
            "book_id": row[0],
            "xact_id": row[1],
            "payee": row[6],
            "account": row[7],
            "meta": None,
        }
        for index, row in enumerate(parse_text_postings(files))
    ]
    csvids = {
        (file["file_id"], value)
        for file in files
        for *_, tag, value in _parse_tags(
            line for line in split_lines(file["body"]) if line[:1] in (" ", "\t")
        )
        if tag == "csvid"
    }
    return Journal(postings), csvids


def audit_lines(bodies):
    """Yield (path, line number, kind, value, include resolved) for each finding in one book's files, keyed by path."""
    for path, body in bodies.items():
        entry_lengths = {
            line_no: len(lines) for line_no, _, lines in _split_text_entries(body)
        }
        entry_line_nos = {
            line_no + offset
            for line_no, length in entry_lengths.items()
            for offset in range(length + 1)
        }
        valid_entry_starts = {
            line_no
            for _, line_no, *_ in parse_text_postings([{"file_id": path, "body": body}])
        }
        for line_no, line in enumerate(
            split_lines((body or "").removeprefix("\N{BYTE ORDER MARK}")), start=1
        ):
            if line[:1] in (" ", "\t") and line.strip().startswith("; csvid:"):
                yield path, line_no, "csvid", line.strip()[8:].strip(), None
            elif re.match(r"include\s", line):
                target = posixpath.normpath(
                    posixpath.join(posixpath.dirname(path), line[7:].strip())
                )
                yield path, line_no, "include", line[7:].strip(), target in bodies
            elif line_no in entry_lengths and line_no not in valid_entry_starts:
                yield path, line_no, "unsound", line, None
            elif line_no not in entry_line_nos and line.strip()[:1] not in ("", ";"):
                yield path, line_no, "ignored", line, None
