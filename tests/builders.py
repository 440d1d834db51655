"""Builders for small raw tables and archives. All names, numbers and data errors are synthetic."""

import io
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from filingworks import schemas

_RAW_TABLE_SPECS = {
    "transactions": ("nonderiv_trans", schemas.TRANSACTIONS_SCHEMA),
    "submissions": ("submissions", schemas.SUBMISSIONS_SCHEMA),
    "owners": ("reporting_owners", schemas.OWNERS_SCHEMA),
    "prices": ("ticker_prices", schemas.PRICES_SCHEMA),
    "archives": ("quarter_archives", schemas.ARCHIVES_SCHEMA),
    "pages": ("listing_pages", schemas.PAGES_SCHEMA),
}
QUARTERS = [f"{year}q{number}" for year in (2024, 2025) for number in (1, 2, 3, 4)]


def write_tables(data_dir, **tables):
    """Write all six raw tables from lists of dicts (empty if omitted). ``src_pos`` defaults to the row number."""
    for table_key, (name, schema) in _RAW_TABLE_SPECS.items():
        rows = [
            {"src_pos": position} | row
            for position, row in enumerate(tables.get(table_key, []), start=1)
        ]
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            table_dir / "part-0.parquet",
        )
    return str(data_dir)


def trade(
    filing,
    shares="100",
    price="10",
    day="05-JAN-2025",
    code="P",
    quarter="2025q1",
    **fields,
):
    """Build a raw transaction record."""
    return {
        "src_quarter": quarter,
        "accession_number": filing,
        "security_title": "Common Stock",
        "trans_date": day,
        "trans_code": code,
        "trans_shares": shares,
        "trans_pricepershare": price,
        "trans_acquired_disp_cd": "D" if code == "S" else "A",
    } | fields


def submission(filing, issuer="I1", quarter="2025q1", **fields):
    """Build a raw submission record."""
    return {
        "src_quarter": quarter,
        "accession_number": filing,
        "filing_date": "07-JAN-2025",
        "period_of_report": "05-JAN-2025",
        "document_type": "4",
        "issuercik": issuer,
        "issuername": f"Issuer {issuer}",
        "issuertradingsymbol": "AAA",
    } | fields


def owner(filing, cik="O1", quarter="2025q1", **fields):
    """Build a raw reporting owner record."""
    record = {
        "src_quarter": quarter,
        "accession_number": filing,
        "rptownercik": cik,
        "rptownername": f"Owner {cik}",
    }
    return record | {"rptowner_relationship": "Director"} | fields


def close(day, price, symbol="AAA"):
    """Build a raw closing price record."""
    return {
        "symbol": symbol,
        "price_date": date.fromisoformat(str(day)),
        "close_price": price,
    }


def build_member_tsv(rows, fields, line_terminator="\n"):
    """Serialize rows as the TSV content of an archive member, including the header."""
    lines = [
        [name.upper() for name in fields],
        *([row.get(name) or "" for name in fields] for row in rows),
    ]
    return "".join("\t".join(line) + line_terminator for line in lines)


def zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    """Build an in-memory ZIP file from a mapping of member names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def build_archive_members(transactions=(), submissions=(), owners=()):
    """Build the three TSV members of an archive with their standard headers."""
    return {
        "NONDERIV_TRANS.tsv": build_member_tsv(
            transactions, schemas.TRANSACTIONS_SCHEMA.names[2:]
        ),
        "SUBMISSION.tsv": build_member_tsv(
            submissions, schemas.SUBMISSIONS_SCHEMA.names[2:]
        ),
        "REPORTINGOWNER.tsv": build_member_tsv(owners, schemas.OWNERS_SCHEMA.names[2:]),
    }


def build_complete_archive(*transactions):
    """Build a ZIP file of transactions with a matching submission and owner for each filing."""
    filings = dict.fromkeys(record["accession_number"] for record in transactions)
    return zip_bytes(
        build_archive_members(
            transactions, map(submission, filings), map(owner, filings)
        )
    )


def build_archive_row(archive_id, content, quarter="2025q1", landed_day=1):
    """Build a row of the archive table."""
    return {
        "archive_id": archive_id,
        "file_name": f"{quarter}_form345.zip",
        "src_quarter": quarter,
        "landed_at": datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=landed_day),
        "zip_bytes": content,
    }


class RandomFilingGenerator:
    """Generates filings with low-cardinality issuers, owners, dates and amounts, so ties and bad data are common."""

    ODD_NUMBERS = [
        None,
        "",
        " ",
        "0",
        "-0.0",
        "-5",
        " 7.5 ",
        "+2e1",
        ".5",
        "5.",
        "1,200",
        "$5",
        "NaN",
        "inf",
        "1d",
        "1e999",
    ]
    ODD_DATES = [
        None,
        "",
        "31-FEB-2025",
        "01/02/2025",
        " 05-JAN-2025",
        "5-Jan-1925",
        "1-1-0025",
        "1-1-2052",
        "2025-1-5",
        "20231215",
    ]
    NAMES = [
        "Ann Lee",
        "ANN LEE",
        "Anne Lee",
        "Ann Lea",
        "An, Le.",
        "Änn Lee",
        "änn lee",
        "Bo Straße",
        "B",
        "",
        None,
        " .",
    ]
    ROLES = [
        "Director",
        "Director,Officer",
        " Officer , Director,Director",
        "director",
        "TenPercentOwner",
        ",",
        "*",
        None,
    ]
    TEXTS = [None, "", ' a "quoted", back\\slash ', '""', "O'Dell", "Ünï 𝒳", "x" * 3000]

    def __init__(self, seed):
        self.random = random.Random(seed)

    def _mostly(self, default, alternatives, alternative_rate=0.1):
        return (
            self.random.choice(alternatives)
            if self.random.random() < alternative_rate
            else default
        )

    def _spell(self, day):
        date_strings = [
            f"{day:%d-%b-%Y}".upper(),
            f"{day:%d-%b-%Y}",
            f"{day.day}-{day.month}-{day.year}",
            f"{day}",
            f"{day:%Y%m%d}",
        ]
        return self._mostly(self.random.choice(date_strings), self.ODD_DATES, 0.06)

    def _trade(self, filing, quarter, day):
        choice = self.random.choice
        code = self._mostly(choice("PPSSSAM"), [None, "", "p", "*"])
        return trade(
            filing,
            self._mostly(
                choice(["100", "200", "3", "50.00005", "0.00004", "40000"]),
                self.ODD_NUMBERS,
            ),
            self._mostly(
                choice(["10", "5", "0.125", "20.5", "25", "100"]), self.ODD_NUMBERS
            ),
            self._spell(day + timedelta(choice([0, 0, 0, 1, 7, 8, 13, 14]))),
            code,
            quarter,
            nonderiv_trans_sk=choice(["1", "2", "007", "-1", "1" * 19, None]),
            security_title=self._mostly(
                "Common Stock",
                [None, "", "Class A Common Stock", "Shares", " Stock"],
                0.3,
            ),
            deemed_execution_date=self._mostly("", [self._spell(day)]),
            trans_timeliness=self._mostly(None, ["L", "l", "E"]),
            trans_acquired_disp_cd=self._mostly(
                "D" if code == "S" else "A", [None, "", "a", "D"]
            ),
            shrs_ownd_folwng_trans=self._mostly(
                choice(["100", "200", "301.5", "0"]), self.ODD_NUMBERS
            ),
            direct_indirect_ownership=self._mostly("D", ["I", "", None]),
            nature_of_ownership=self._mostly("", self.TEXTS),
        )

    def _submission(self, filing, quarter, day):
        choice = self.random.choice
        issuer = choice("1111223456")
        return submission(
            filing,
            self._mostly(f"0{issuer}", [None, ""], 0.05),
            quarter,
            filing_date=self._spell(day + timedelta(choice([-1, 0, 2, 3, 4, 5, 40]))),
            period_of_report=self._spell(day),
            document_type=self._mostly(
                "4", ["4/A", "4/A", "4/A", "5", "5/A", "", None], 0.4
            ),
            issuername=self._mostly(
                f"Issuer {issuer}",
                [f" issuer {issuer} ", "Société", " ", *self.TEXTS],
                0.2,
            ),
            issuertradingsymbol=self._mostly(
                f"S{issuer}", [None, "", "NONE", "N/A", "s1", " S1", "ZYVQRA"], 0.2
            ),
        )

    def _owner(self, filing, quarter, cik):
        return owner(
            filing,
            self._mostly(f"{cik:02}", [None, ""], 0.05),
            quarter,
            rptownername=self.random.choice(self.NAMES),
            rptowner_relationship=self.random.choice(self.ROLES),
            rptowner_title=self._mostly("", self.TEXTS),
        )

    def filings(self, n):
        """Generate about ``n`` filings as raw records with random positions. Some are republished, incomplete or huge."""
        choice = self.random.choice
        tables = {"transactions": [], "submissions": [], "owners": []}
        for index in range(n):
            filing = f"{index % 3}-{self._mostly(index, range(n), 0.2):04}"
            day = date(2024, 1, 1) + timedelta(
                choice([0, 85, 91, 182, 267, 268, 345, 450, 457, 540, 550, 725])
            )
            quarter = self._mostly(f"{day.year}q{(day.month + 2) // 3}", QUARTERS, 0.2)
            cik = self._mostly(1, range(1, 30), 0.7)
            for _ in range(n if index == 0 else choice([0, 1, 1, 2, 3, 6])):
                tables["transactions"] += [
                    self._trade(filing, quarter, day)
                ] * self._mostly(1, [2, 3])
            for _ in range(self._mostly(1, [0, 2, 3], 0.2)):
                tables["submissions"] += [
                    self._submission(filing, quarter, day)
                ] * self._mostly(1, [2])
            for owner_index in range(self._mostly(1, [0, 2, 2], 0.12)):
                tables["owners"] += [
                    self._owner(filing, quarter, cik + owner_index)
                ] * self._mostly(1, [2])
        return {table_key: self._placed(rows) for table_key, rows in tables.items()}

    def prices(self):
        """Generate price records with random positions, missing dates, duplicates and invalid closing prices."""
        rows = []
        for symbol, coverage in {
            "S1": 0.7,
            "S2": 0.7,
            "S3": 0.1,
            "ZYVQRA": 0.7,
            "": 0.5,
        }.items():
            for offset in range(-20, 750):
                while self.random.random() < coverage * 0.8:
                    price = self.random.choice(
                        [10.0, 10.0, 10.0, 10.0, 10.5, 11.0, 11.1, 9.0, 20.0]
                    )
                    raw_price = self._mostly(
                        price, [None, 0.0, -1.0, float("nan"), float("inf")]
                    )
                    rows.append(
                        close(date(2024, 1, 1) + timedelta(offset), raw_price, symbol)
                    )
        return self._placed(rows)

    def _placed(self, rows):
        positions = self.random.sample(range(1, 5_000_000), len(rows))
        return [row | {"src_pos": position} for row, position in zip(rows, positions)]
