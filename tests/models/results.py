"""Reference implementations that compute the expected rows of each non-SQL query, one method per query."""

import re
from collections import Counter, defaultdict
from contextlib import suppress
from decimal import Decimal
from functools import cached_property, partialmethod
from itertools import combinations

from tests.models.bookings import (
    BOOKING_PARSERS,
    booked,
    parse_bookings,
    deduplicate_by_csvid,
    new_entries,
)
from tests.models.exports import (
    COOP_HEADERS,
    EXPORTS,
    HEADERS,
    NEWEST_FIRST_LAYOUTS,
    File,
    Record,
    open_csv_files,
    open_exports,
)
from tests.models.journal import (
    Journal,
    get_csvid,
    round_trip_journal,
    reprint_entries,
    parse_text_postings,
    parse_text_tags,
)
from tests.models.text import parse_csv, eu, normalize_payee, respelled, us

FEED_CELLS = "product started completed description amount fee currency txn_state balance".split()


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def components(nodes, edges):
    """Yield each connected component as a dict mapping each node to its distance from the smallest node."""
    neighbours, visited = defaultdict(set), set()
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        if root not in visited:
            distances, queue = {root: 0}, [root]
            for node in queue:
                for neighbour in neighbours[node] - distances.keys():
                    distances[neighbour] = distances[node] + 1
                    queue.append(neighbour)
            visited.update(distances)
            yield distances


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    first_diff = next(
        (
            index
            for index, pair in enumerate(zip(shorter, longer))
            if pair[0] != pair[1]
        ),
        len(shorter),
    )
    return (
        longer[first_diff + 1 :]
        == shorter[first_diff + (len(shorter) == len(longer)) :]
    )


def sync_order(entry):
    file = entry.file
    event_time = entry.record.event_time
    row_order = (
        -entry.record.row_no
        if file.layout in NEWEST_FIRST_LAYOUTS
        else entry.record.row_no
    )
    return file.received_at, file.file_id, event_time is None, event_time, row_order


class ExpectedResults:
    """Compute expected query results from ``tables``, a mapping of table name to a list of row dicts."""

    def __init__(self, tables):
        self.tables = tables
        self.journal = Journal(tables["journal_postings"])

    @cached_property
    def exports(self):
        return open_exports(self.tables)

    @cached_property
    def csv_files(self):
        return open_csv_files(self.tables)

    @cached_property
    def statements(self):
        return booked(self.exports)

    @cached_property
    def synced(self):
        return new_entries(self.statements, self.journal)

    @cached_property
    def converted(self):
        return new_entries(booked(self.csv_files), self.journal)

    @cached_property
    def months(self):
        """Map each monthly chunk to its records, grouped by export. The last export overwrites the others."""
        records = [
            record for file in self.exports for record in file.records if record.chunk
        ]
        months = group_by(
            records,
            lambda record: (record.file.book_id, record.file.acct, record.chunk),
        )
        return {
            month: list(group_by(group, lambda record: record.file).values())
            for month, group in months.items()
        }

    @cached_property
    def feed(self):
        """Return each feed row as a single-record file, using the row ID as the record's ``row_no``."""
        rows = sorted(
            {row["row_id"]: row for row in self.tables["statement_rows"]}.items()
        )
        files = []
        for row_id, row in rows:
            file = File(
                row["file_id"],
                row["book_id"],
                row["acct"],
                "",
                row["received_at"],
                None,
                "revolut",
            )
            cells = dict(
                zip(
                    HEADERS["revolut"].split("|"),
                    (row[name] or "" for name in FEED_CELLS),
                )
            )
            file.records = [Record(file, row_id, cells)]
            files.append(file)
        for records in group_by(
            (file.records[0] for file in files), lambda record: record.file.file_id
        ).values():
            for name in ("Amount", "Fee", "Balance"):
                for record, cell in zip(
                    records, respelled([record.cells[name] for record in records])
                ):
                    record.typed[name] = cell
        return files

    def validate_exports(self):
        return [(file.file_id, file.status, file.suffix) for file in self.exports]

    def _parsed(self, layout, selector):
        for file in self.exports:
            for index, record in enumerate(
                file.records if file.layout == layout else []
            ):
                seq = (
                    [len(file.records) - index]
                    if layout in NEWEST_FIRST_LAYOUTS
                    else []
                )
                cells = (
                    selector(record)
                    if callable(selector)
                    else [record.cells[name] for name in selector.split("|")]
                )
                yield file.file_id, record.row_no, *seq, record.event_time, record.chunk, *cells

    parse_revolut = partialmethod(
        _parsed,
        "revolut",
        "Product|Started Date|Description|Amount|Fee|Currency|State|Balance",
    )
    parse_paypal = partialmethod(
        _parsed,
        "paypal",
        "Time Zone|Description|Currency|Net|Fee|Balance|Transaction ID|Name",
    )
    parse_vwbank = partialmethod(
        _parsed, "vwbank", "Wertstellung|Umsatzart|Soll (EUR)|Haben (EUR)"
    )
    parse_comdirect = partialmethod(
        _parsed, "comdirect", "Wertstellung (Valuta)|Vorgang|Buchungstext|Umsatz in EUR"
    )
    parse_amazonvisa = partialmethod(_parsed, "amazonvisa", "Datum|Beschreibung|Betrag")
    parse_enpara = partialmethod(
        _parsed, "enpara", "Açıklama|İşlem Tutarı (TL)|Bakiye (TL)"
    )
    parse_enparacc = partialmethod(_parsed, "enparacc", "İşlem Tarihi|Açıklama|Tutar")

    def parse_cepteteb(self):
        def select_cells(record):
            cells = {**record.cells, **record.typed}
            amounts = eu(cells["Tutar"]), eu(cells["Bakiye"])
            return (
                cells["Valör"],
                cells["Açıklama"],
                *amounts,
                cells["Dekont"],
                cells["Kur"],
            )

        return self._parsed("cepteteb", select_cells)

    def parse_monthly_chunks(self):
        for month, (*overwritten, records) in self.months.items():
            event_times = [record.event_time for record in records]
            yield *month, records[0].file.file_id, len(records), min(event_times), max(
                event_times
            ), len(overwritten)

    def stream_monthly_chunks(self):
        return [row[:5] for row in self.parse_monthly_chunks()]

    def _synced_postings(self, layout):
        return [
            row
            for entry in self.synced
            if entry.file.layout == layout
            for row in entry.posting_rows()
        ]

    sync_revolut = partialmethod(_synced_postings, "revolut")
    sync_paypal = partialmethod(_synced_postings, "paypal")
    sync_vwbank = partialmethod(_synced_postings, "vwbank")
    sync_comdirect = partialmethod(_synced_postings, "comdirect")
    sync_amazonvisa = partialmethod(_synced_postings, "amazonvisa")
    sync_enpara = partialmethod(_synced_postings, "enpara")
    sync_cepteteb = partialmethod(_synced_postings, "cepteteb")
    sync_enparacc = partialmethod(_synced_postings, "enparacc")

    def sync_all_exports(self):
        for account, entries in group_by(
            self.synced, lambda entry: (entry.file.book_id, entry.file.acct)
        ).items():
            for seq, entry in enumerate(sorted(entries, key=sync_order), start=1):
                yield entry.file.file_id, entry.record.row_no, *account, seq, entry.csvid, entry.text()

    def stream_sync_exports(self):
        for entry in deduplicate_by_csvid(self.synced):
            for pos, posting in enumerate(entry.postings()):
                yield entry.file.book_id, entry.csvid, pos, entry.file.file_id, entry.days[
                    0
                ], entry.payee, *posting[
                    :3
                ]

    def sync_append_journal(self):
        existing_rows = [
            (row["book_id"], row["account"], row["commodity"], 0, row["amount"])
            for row in self.tables["journal_postings"]
        ]
        new_rows = [
            (row[0], row[6], row[8], 1, row[7]) for row in self.stream_sync_exports()
        ]
        for key, rows in group_by(
            existing_rows + new_rows, lambda row: row[:3]
        ).items():
            yield *key, len(rows), sum(row[3] for row in rows), sum(
                row[4] for row in rows
            )

    def sync_text_journal(self):
        journal, existing_keys = round_trip_journal(self.journal)
        sources = {"export": booked(self.exports), "csv": booked(self.csv_files)}
        arrivals = [
            ((txn.file.received_at, name, txn.file.file_id), txn)
            for name in sources
            for txn in sources[name]
        ]
        by_id = group_by(
            arrivals,
            lambda pair: (
                pair[1].file.book_id,
                pair[1].csvid.partition("\n")[0].strip(),
            ),
        )
        for candidates in (by_id[key] for key in by_id.keys() - existing_keys):
            earliest = min(arrival for arrival, _ in candidates)
            for txn in new_entries(
                [txn for arrival, txn in candidates if arrival == earliest], journal
            ):
                yield *earliest[
                    1:
                ], txn.record.row_no, txn.file.book_id, txn.csvid, txn.text()

    def sync_with_account_pattern(self):
        for source, files in (("export", self.exports), ("csv", self.csv_files)):
            for txn in new_entries(booked(files), self.journal):
                contains_acct = re.compile(
                    re.escape(txn.file.acct), re.ASCII | re.IGNORECASE
                ).search
                lookup_result = self.journal.election(
                    txn.file.book_id, txn.payee, contains_acct
                )
                txn.counter_account = lookup_result[0]
                yield source, txn.file.file_id, txn.record.row_no, txn.csvid, *lookup_result, txn.text()

    def recover_quarantined_exports(self):
        statuses = {
            file.file_id: file.status for file in self.exports if file.status != "ok"
        }
        retries = []
        for row in (
            dict(row)
            for row in self.tables["export_files"]
            if row["file_id"] in statuses
        ):
            if (row["body"] or b"")[:2] in (b"\xff\xfe", b"\xfe\xff"):
                with suppress(UnicodeDecodeError):
                    row["body"] = (
                        row["body"].decode("utf-16").lstrip("\N{BYTE ORDER MARK}")
                    )
            retries += (
                row | {"layout": layout, "file_name": f"a.{EXPORTS[layout][0]}"}
                for layout in EXPORTS
            )
        valid_files = (
            file
            for file in open_exports(self.tables | {"export_files": retries})
            if file.status == "ok"
        )
        matches = group_by(valid_files, lambda file: file.file_id)
        seen_keys = {(txn.file.book_id, txn.csvid) for txn in self.statements}
        for file_id, status in statuses.items():
            recovered = matches[file_id] if len(matches[file_id]) == 1 else []
            keys = [(txn.file.book_id, txn.csvid) for txn in booked(recovered)]
            new_keys = {
                key
                for key in keys
                if key not in seen_keys and not self.journal.has(*key)
            }
            seen_keys |= new_keys
            yield file_id, status, recovered[0].layout if recovered else None, len(
                keys
            ), len(new_keys)

    def export_csvid_migration(self):
        id_mapping = dict.fromkeys(
            (txn.file.book_id, txn.csvid) for txn in self.statements
        )
        for txn in sorted(
            self.statements, key=lambda txn: (txn.file.file_id, txn.record.row_no)
        ):
            if txn.file.layout in (
                "revolut",
                "vwbank",
                "amazonvisa",
                "enpara",
                "enparacc",
            ):
                nan_filled = {
                    name: cell or "nan"
                    for name, cell in (txn.record.cells | txn.record.typed).items()
                }
                for kind, cells in (("raw", txn.record.cells), ("nan", nan_filled)):
                    legacy = BOOKING_PARSERS[txn.file.layout](
                        txn.record, *map(cells.get, HEADERS[txn.file.layout].split("|"))
                    )
                    id_mapping.setdefault(
                        (txn.file.book_id, legacy.csvid), (txn.csvid, kind)
                    )
        return [
            (*key, *target, self.journal.id_counts[key])
            for key, target in id_mapping.items()
            if target
        ]

    def journal_text_tags(self):
        return parse_text_tags(self.tables["journal_files"])

    def reprint_text_journals(self):
        return reprint_entries(self.tables["journal_files"])

    def normalize_statements(self):
        for txn in self.statements:
            lineage = (
                txn.file.file_id,
                txn.record.row_no,
                txn.file.book_id,
                txn.file.acct,
                txn.file.layout,
            )
            amounts = txn.net, txn.fee, txn.balance
            yield *lineage, txn.record.event_time, *txn.days, txn.payee, *amounts, txn.currency, txn.csvid

    def sync_rejects(self):
        rejects = (
            txn
            for txn in parse_bookings(self.exports)
            if txn.outcome not in ("booked", "skipped")
        )
        return [
            (txn.file.file_id, txn.record.row_no, txn.file.layout, txn.outcome)
            for txn in rejects
        ]

    def _report(self, files):
        def classify_outcome(txn):
            if txn.outcome == "booked":
                return (
                    "synced"
                    if self.journal.has(txn.file.book_id, txn.csvid)
                    else "emitted"
                )
            return "skipped" if txn.outcome == "skipped" else "rejected"

        for file in files:
            outcome_counts = Counter(map(classify_outcome, parse_bookings([file])))
            counts = (
                outcome_counts[name]
                for name in ("skipped", "rejected", "synced", "emitted")
            )
            yield file.file_id, file.status, len(file.records), *counts

    def sync_run_report(self):
        return self._report(self.exports)

    def convert_run_report(self):
        return self._report(self.csv_files)

    def detect_csv_layouts(self):
        return [
            (file.file_id, file.status, file.layout, file.fitting)
            for file in self.csv_files
        ]

    def csv_column_profile(self):
        for file in self.csv_files:
            header, *records = parse_csv(file.body) or [[]]
            for index, name in enumerate(header):
                non_empty = [
                    cells[index] for cells in records if any(cells[index : index + 1])
                ]
                is_numeric = all(us(cell) is not None for cell in non_empty)
                is_integer = (
                    is_numeric
                    and len(non_empty) == len(records)
                    and "." not in "".join(non_empty)
                )
                dtype = (
                    "empty"
                    if not non_empty
                    else (
                        "integer" if is_integer else "decimal" if is_numeric else "text"
                    )
                )
                yield file.file_id, index + 1, name, len(non_empty), dtype

    def convert_csv_files(self):
        return [
            (
                txn.file.file_id,
                txn.record.row_no,
                txn.file.layout,
                txn.csvid,
                txn.text(),
            )
            for txn in self.converted
        ]

    def stream_convert_csv(self):
        entries = deduplicate_by_csvid(self.converted)
        return [
            (txn.file.book_id, txn.csvid, txn.file.file_id, txn.file.layout, txn.text())
            for txn in entries
        ]

    def convert_wallet(self):
        return [
            row
            for entry in self.converted
            if entry.file.layout == "wallet"
            for row in entry.posting_rows()
        ]

    def convert_custom_layout(self):
        headers = HEADERS | COOP_HEADERS
        files = [
            file
            for file in open_csv_files(self.tables, headers)
            if file.layout == "coop"
        ]
        rows = (
            row
            for entry in new_entries(booked(files, headers), self.journal)
            for row in entry.posting_rows()
        )
        return [(*row[:4], *row[6:10], row[11]) for row in rows]

    def parse_then_convert(self):
        latest_records = {
            record for versions in self.months.values() for record in versions[-1]
        }
        entries = (txn for txn in self.synced if txn.record in latest_records)
        return [
            (txn.file.book_id, txn.file.acct, txn.record.chunk, txn.csvid, txn.text())
            for txn in entries
        ]

    def hidden_twin_rows(self):
        for key, txns in group_by(
            self.statements, lambda txn: (txn.file.book_id, txn.csvid)
        ).items():
            counts_by_file = Counter(txn.file.file_id for txn in txns)
            max_copies, posted_count = (
                max(counts_by_file.values()),
                self.journal.id_counts[key],
            )
            if max_copies >= 2:
                file_id = min(
                    file_id
                    for file_id, count in counts_by_file.items()
                    if count == max_copies
                )
                yield *key, file_id, max_copies, posted_count, (
                    max(max_copies - posted_count, 0) if posted_count else 0
                )

    def csvid_collisions(self):
        for key, txns in group_by(
            self.statements, lambda txn: (txn.file.book_id, txn.csvid)
        ).items():
            variants = {
                (txn.file.acct, txn.days[0], txn.numbers[0], txn.currency)
                for txn in txns
            }
            if len(variants) > 1:
                accounts = {txn.file.acct for txn in txns}
                first_file_id = min(txn.file.file_id for txn in txns)
                yield *key, len(variants), len(
                    accounts
                ) > 1, first_file_id, self.journal.id_counts[key]

    def chunk_overwrite_losses(self):
        csvids = {txn.record: txn.csvid for txn in self.statements}
        for month, versions in self.months.items():
            *previous, latest = (
                {csvids[record] for record in records if record in csvids}
                for records in versions
            )
            for csvid, file_count in Counter(
                csvid for ids in previous for csvid in ids - latest
            ).items():
                yield *month, csvid, file_count, self.journal.has(month[0], csvid)

    def statement_journal_reconcile(self):
        net_amounts = {
            (txn.file.book_id, txn.file.acct, txn.csvid): txn.net
            for txn in reversed(self.statements)
        }
        accounts = {(file.book_id, file.acct) for file in self.exports}
        postings = group_by(
            self.tables["journal_postings"],
            lambda row: (row["book_id"], row["account"], get_csvid(row)),
        )
        for key in {
            *net_amounts,
            *(key for key in postings if key[:2] in accounts and key[2] is not None),
        }:
            total = (
                sum(row["amount"] for row in postings[key]) if postings[key] else None
            )
            if total is None or key not in net_amounts:
                status = "statement_only" if total is None else "journal_only"
            else:
                cent = Decimal("0.01")
                status = (
                    "matched"
                    if total.quantize(cent) == net_amounts[key].quantize(cent)
                    else "differs"
                )
            yield *key, status, net_amounts.get(key), total, len(postings[key])

    def balance_chain_order(self):
        rows = (txn for txn in self.statements if txn.file.layout == "enpara")
        for account, txns in group_by(
            rows, lambda txn: (txn.file.book_id, txn.file.acct)
        ).items():
            nodes = {txn.csvid: txn for txn in txns}.values()
            edges = [
                (src.csvid, dst.csvid)
                for src in nodes
                for dst in nodes
                if src is not dst
                and dst.balance - dst.net == src.balance
                and dst.days[0] >= src.days[0]
            ]
            out_degree, in_degree = Counter(src for src, _ in edges), Counter(
                dst for _, dst in edges
            )
            successors = {
                src: dst for src, dst in edges if out_degree[src] == in_degree[dst] == 1
            }
            positions = {}
            for head in {txn.csvid for txn in nodes} - set(successors.values()):
                chain = [head]
                while chain[-1] in successors:
                    chain.append(successors[chain[-1]])
                positions |= {
                    csvid: (head, position, len(chain))
                    for position, csvid in enumerate(chain, start=1)
                }
            yield from (
                (*account, txn.csvid, *positions.get(txn.csvid, [None] * 3))
                for txn in nodes
            )

    def journal_text_load(self):
        return parse_text_postings(self.tables["journal_files"])

    def render_journal(self):
        return self.journal.rendered()

    def render_round_trip_losses(self):
        names = [
            "entry_date",
            "aux_date",
            "cleared",
            "payee",
            "account",
            "commodity",
            "amount",
            "asserted",
            "csvid",
        ]
        checks = {
            "accounts": ["account"],
            "amounts": names[4:8],
            "csvids": ["account", "csvid"],
            "heading": names[:4],
        }

        def count_by(postings, columns):
            return Counter(
                tuple(posting[name] for name in columns) for posting in postings
            )

        for book_id, xact_id, text in self.journal.rendered():
            entry = self.journal.entries[book_id][xact_id]
            written = [
                {
                    **posting,
                    "payee": posting["payee"] or None,
                    "csvid": get_csvid(posting),
                }
                for posting in entry
            ]
            parsed = [
                dict(zip(names, row[3:]))
                for row in parse_text_postings([{"file_id": 0, "body": text}])
            ]
            failed_checks = [
                check
                for check, columns in checks.items()
                if count_by(written, columns) != count_by(parsed, columns)
            ]
            if failed_checks:
                yield book_id, xact_id, failed_checks[0] if parsed else "unreadable"

    def linked_account_groups(self):
        for book_id, entries in self.journal.entries.items():
            accounts = {
                row["account"]
                for entry in entries.values()
                for row in entry
                if get_csvid(row) is not None
            }
            cliques = (
                accounts & {row["account"] for row in entry}
                for entry in entries.values()
            )
            for group in components(
                accounts,
                (pair for clique in cliques for pair in combinations(clique, 2)),
            ):
                yield from (
                    (book_id, account, min(group), len(group), hops)
                    for account, hops in group.items()
                )

    def payee_alias_groups(self):
        for book_id, rows in group_by(
            self.tables["journal_postings"], lambda row: row["book_id"]
        ).items():
            payee_counts = Counter(
                row["payee"] for row in rows if row["payee"] is not None
            )
            edges = (
                (src, dst)
                for (src, a), (dst, b) in combinations(
                    [(payee, normalize_payee(payee)) for payee in payee_counts], 2
                )
                if (
                    a != ""
                    if a == b
                    else min(len(a), len(b)) >= 8 and is_one_edit_apart(a, b)
                )
            )
            for group in components(payee_counts, edges):
                canonical = min(group, key=lambda payee: (-payee_counts[payee], payee))
                yield from ((book_id, payee, canonical, len(group)) for payee in group)

    def export_overlap_groups(self):
        def dedup_key(txn):
            return (
                txn.file.book_id,
                txn.file.acct,
                *txn.dates,
                *txn.numbers,
                txn.payee,
                txn.currency,
            )

        file_sets = [
            {txn.file.file_id for txn in copies}
            for copies in group_by(booked(self.feed), dedup_key).values()
        ]
        totals = Counter(file_id for files in file_sets for file_id in files)
        new_counts = Counter(map(min, file_sets))
        for group in components(
            totals, (pair for files in file_sets for pair in combinations(files, 2))
        ):
            yield from (
                (file_id, min(group), len(group), totals[file_id], new_counts[file_id])
                for file_id in group
            )

    def replay_sync_runs(self):
        journal = Journal(self.tables["journal_postings"])
        run_numbers = Counter()
        for (book_id, _), files in group_by(
            self.feed, lambda file: (file.book_id, file.file_id)
        ).items():
            run_numbers[book_id] += 1
            for entry in new_entries(booked(files), journal):
                entry_fields = {
                    "book_id": book_id,
                    "xact_id": ("new", entry.record.row_no),
                    "payee": entry.payee,
                }
                for account, *_, csvid in entry.postings():
                    journal.add(
                        {
                            **entry_fields,
                            "account": account,
                            "meta": [{"tag": "csvid", "val": csvid}],
                        }
                    )
                yield entry.record.row_no, book_id, run_numbers[
                    book_id
                ], entry.csvid, entry.counter_account
