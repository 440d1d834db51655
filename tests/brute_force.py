"""Naive single-machine reference implementations, used to verify Spark jobs that cannot be expressed in SQL."""

import io
import math
import re
import zipfile
from collections import defaultdict, deque
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

from filingworks.schemas import ISSUER_FIELDS, OWNER_FIELDS, TRANSACTION_FIELDS

TRANSACTIONS, SUBMISSIONS, OWNERS = MEMBERS = (
    "NONDERIV_TRANS.tsv",
    "SUBMISSION.tsv",
    "REPORTINGOWNER.tsv",
)
FIELDS_BY_MEMBER = {
    TRANSACTIONS: TRANSACTION_FIELDS,
    SUBMISSIONS: ("accession_number", "period_of_report", *ISSUER_FIELDS),
    OWNERS: ("accession_number", *OWNER_FIELDS),
}
DATE_FORMATS = {
    r"\d\d?-[A-Za-z]{3}-\d{4}": "%d-%b-%Y",
    r"\d\d?-\d\d?-\d{4}": "%d-%m-%Y",
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{8}": "%Y%m%d",
}


def select_columns(row, columns):
    return {name: row[name] for name in columns}


def number(text):
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE ") else math.nan
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def day(text):
    for pattern, date_format in DATE_FORMATS.items():
        if re.fullmatch(pattern, text or "", re.ASCII):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def parse_field(name, text):
    if name.endswith("_date") or name == "period_of_report":
        return day(text)
    if name in ("trans_shares", "trans_pricepershare") or name.endswith(
        "_folwng_trans"
    ):
        return number(text)
    if name == "nonderiv_trans_sk":
        return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None
    return text


class InMemoryArchive:
    """A row of the archive table with its ZIP contents extracted in memory."""

    def __init__(self, row):
        self.row = row
        self.origin = select_columns(row, ["archive_id", "src_quarter"])
        self.status, self.texts = self._open(row["zip_bytes"])

    @staticmethod
    def _open(zip_bytes):
        failure_status = "not_zip"
        try:
            archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
            failure_status = "missing_member"
            entries = [archive.getinfo(member) for member in MEMBERS]
            failure_status = "damaged_member"
            contents = [archive.read(entry) for entry in entries]
            failure_status = "bad_encoding"
            return "sound", dict(
                zip(
                    MEMBERS,
                    [[line.decode() for line in raw.splitlines()] for raw in contents],
                )
            )
        except Exception:
            return failure_status, {member: [] for member in MEMBERS}

    def header(self, member):
        return self.texts[member][0].split("\t") if self.texts[member] else []

    def lines(self, member):
        return list(enumerate(self.texts[member][1:], start=1))

    def raw_records(self, member):
        columns = self.header(member)
        fields_by_line = {
            line_no: text.split("\t") for line_no, text in self.lines(member)
        }
        return {
            line_no: dict(zip(columns, fields))
            for line_no, fields in fields_by_line.items()
            if len(fields) >= len(columns)
        }

    def records(self, member):
        return [
            self.origin
            | {"line_no": line_no}
            | {
                name: parse_field(name, raw.get(name.upper()))
                for name in FIELDS_BY_MEMBER[member]
            }
            for line_no, raw in self.raw_records(member).items()
        ]

    def trades(self):
        transactions = [
            record
            | {
                "transdollars": (record["trans_shares"] or 0)
                * (record["trans_pricepershare"] or 0)
            }
            for record in self.records(TRANSACTIONS)
        ]
        return [
            record
            for record in transactions
            if 0 < abs(record["transdollars"]) < math.inf
        ]

    def matched_trades(self):
        issuers = {
            record["accession_number"]: select_columns(record, ISSUER_FIELDS)
            for record in self.records(SUBMISSIONS)
        }
        owners = {
            record["accession_number"]: select_columns(record, OWNER_FIELDS)
            for record in self.records(OWNERS)
        }
        trades = self.trades()
        first_seen = {
            trade["transdollars"]: trade["line_no"] for trade in reversed(trades)
        }
        return [
            self.row
            | trade
            | issuers[filing]
            | owners[filing]
            | {"first_seen": first_seen[trade["transdollars"]]}
            for trade in trades
            if (filing := trade["accession_number"]) in issuers and filing in owners
        ]

    def passes_strict_load(self):
        amounts = [
            (raw.get("TRANS_SHARES"), raw.get("TRANS_PRICEPERSHARE"))
            for raw in self.raw_records(TRANSACTIONS).values()
        ]
        all_parseable = all(
            None not in map(number, pair) for pair in amounts if all(pair)
        )
        return all_parseable and len(self.matched_trades()) == len(self.trades())


def get_first_trade_per_filing(trades, sort_key):
    first_by_filing = {}
    for trade in sorted(trades, key=sort_key):
        first_by_filing.setdefault(trade["accession_number"], trade)
    return list(first_by_filing.values())


def get_largest_trade_per_filing(trades, priority_columns):
    return get_first_trade_per_filing(
        trades,
        lambda t: (
            *(t[name] for name in priority_columns),
            -t["transdollars"],
            t["line_no"],
        ),
    )


def add_report_positions(rows, columns):
    return [
        {"report_pos": position} | select_columns(row, columns)
        for position, row in enumerate(rows, start=1)
    ]


def sort_by_dollars_desc(rows):
    return sorted(rows, key=lambda row: (-row["transdollars"], row["accession_number"]))


class _StartTagParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.tags = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.tags.append(
            (
                tag,
                [
                    value
                    for name, value in attrs
                    if name == "href" and value is not None
                ],
            )
        )


def extract_first_cell_link(html):
    tags = _StartTagParser(html or "").tags
    links = (
        hrefs[-1]
        for (prev_tag, _), (tag, hrefs) in zip(tags, tags[1:])
        if (prev_tag, tag) == ("td", "a") and hrefs
    )
    return next(links, None)


def find_archive_announcements(pages):
    parsed_pages = [
        page
        | {
            "file_name": (extract_first_cell_link(page["html"]) or "").rpartition("/")[
                2
            ]
        }
        for page in pages
    ]
    return [page for page in parsed_pages if page["file_name"].endswith("_form345.zip")]


def match_sales_fifo(trades):
    lots, sales = defaultdict(deque), []
    for trade in sorted(trades, key=lambda t: (t["trans_date"], t["src_pos"])):
        open_lots = lots[trade["issuercik"], trade["rptownercik"]]
        shares = Decimal(repr(trade["trans_shares"])).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        if trade["trans_code"] == "P":
            open_lots.append((shares, trade["trans_pricepershare"]))
            continue
        matched_shares, cost_basis = Decimal(0), 0.0
        while open_lots and matched_shares < shares:
            lot_shares, price = open_lots.popleft()
            sold_shares = min(lot_shares, shares - matched_shares)
            matched_shares = matched_shares + sold_shares
            cost_basis = cost_basis + float(sold_shares) * price
            if sold_shares < lot_shares:
                open_lots.appendleft((lot_shares - sold_shares, price))
        match_result = {
            "matched_shares": float(matched_shares),
            "unmatched_shares": float(shares - matched_shares),
            "cost_basis": cost_basis,
        }
        proceeds = float(matched_shares) * trade["trans_pricepershare"]
        sales.append(
            select_columns(trade, ["src_pos", "issuercik", "rptownercik"])
            | match_result
            | {"proceeds": proceeds}
        )
    return sales


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for owner, issuer in edges:
        adjacency["owner", owner].add(("issuer", issuer))
        adjacency["issuer", issuer].add(("owner", owner))
    return adjacency


def compute_page_ranks(edges):
    adjacency = build_adjacency(edges)
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(200):
        scores = {
            node: 0.15 + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    return [
        {
            "node_kind": kind,
            "cik": cik,
            "n_links": len(adjacency[kind, cik]),
            "score": score,
        }
        for (kind, cik), score in scores.items()
    ]


def distances(watchlist, edges):
    adjacency = build_adjacency(edges)
    nearest_by_owner = {}
    for source in watchlist:
        depths = {("owner", source): 0}
        queue = deque([("owner", source)])
        while queue:
            node = queue.popleft()
            for neighbour in adjacency[node] - depths.keys():
                depths[neighbour] = depths[node] + 1
                queue.append(neighbour)
        for (kind, cik), depth in depths.items():
            if kind == "owner":
                nearest_by_owner[cik] = min(
                    nearest_by_owner.get(cik, (math.inf,)), (depth // 2, source)
                )
    return [
        {"rptownercik": cik, "hops": hops, "nearest_cik": nearest}
        for cik, (hops, nearest) in nearest_by_owner.items()
    ]


def modularity(edges, community_by_node):
    volumes = defaultdict(int)
    for node, neighbours in build_adjacency(edges).items():
        volumes[community_by_node[node]] += len(neighbours)
    n_internal_edges = sum(
        community_by_node["owner", owner] == community_by_node["issuer", issuer]
        for owner, issuer in edges
    )
    return n_internal_edges / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
