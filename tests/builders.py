"""Test data builders. All names, addresses and VINs are synthetic, and the dirty values are intentional."""

import io
import random
import shutil
import zipfile
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.operators.mapping import ColumnRule
from forecourt.schemas import RAW_TABLES, ColumnKind
from tests.support import data_dir

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_ARROW_TYPES = {
    ColumnKind.INTEGER: pa.int64(),
    ColumnKind.TEXT: pa.string(),
    ColumnKind.TIME: pa.timestamp("us"),
}

DATE_STYLE, TIME_STYLE, DAYS_STYLE = 1, 2, 3
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


@dataclass
class XmlCell:
    """A worksheet cell defined by its raw attributes and inner XML."""

    attributes: str
    content: str


def build_workbook(
    sheets: dict[str, list[list]],
    shared_strings: tuple[str, ...] = (),
    date1904: bool = False,
) -> bytes:
    """Build an .xlsx file whose cells are text, numbers, :class:`XmlCell`, or ``None`` for an empty cell."""

    def build_rels_xml(targets: list[tuple[str, str]]) -> str:
        items = (
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for i, (rel_type, path) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_RELATIONSHIPS_NS}">{"".join(items)}</Relationships>'

    paths = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    workbook_xml = (
        f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheets_xml}</sheets>'
    )
    targets = [
        *(("worksheet", path) for path in paths),
        ("styles", "/xl/styles.xml"),
        ("sharedStrings", "strings.xml"),
    ]
    parts = {
        "_rels/.rels": build_rels_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": build_rels_xml(targets),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES}</styleSheet>',
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
        **{
            f"xl/{path}": _build_sheet_xml(rows)
            for path, rows in zip(paths, sheets.values())
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _build_sheet_xml(rows: list[list]) -> str:
    def build_cell_xml(address: str, value: object) -> str:
        if isinstance(value, str):
            value = XmlCell(
                't="inlineStr"', f"<is><t>{escape(value, {chr(13): '&#13;'})}</t></is>"
            )
        elif not isinstance(value, XmlCell):
            value = XmlCell("", f"<v>{value}</v>")
        return f'<c r="{address}" {value.attributes}>{value.content}</c>'

    def to_column_letters(index: int) -> str:
        return (to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
            ord("A") + index % 26
        )

    body = (
        "".join(
            build_cell_xml(f"{to_column_letters(i)}{row_no}", value)
            for i, value in enumerate(row)
            if value is not None
        )
        for row_no, row in enumerate(rows, start=1)
    )
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData><row>{"</row><row>".join(body)}</row></sheetData></worksheet>'


def build_mapping_workbook(rules: list[ColumnRule]) -> bytes:
    return build_workbook(
        {"rules": [list("abcdefg"), *(list(vars(rule).values()) for rule in rules)]}
    )


def write_raw(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [
            (column.name, _ARROW_TYPES[column.kind])
            for column in RAW_TABLES[table].columns
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    """Write the smallest sample plus low-cardinality rows with many ties, duplicates, nulls and boundary cases."""
    rng = random.Random(seed)

    def choose_or_null(*values):
        return rng.choice([None, values[0], values[0], *values, *values])

    def random_text(*values: str) -> str | None:
        value = rng.choice([values[0], *values])
        variants = [
            value,
            value.upper(),
            value.lower(),
            f"\t{value} ",
            "-",
            "N/A",
            "x" * 51,
            "y" * 256,
            None,
        ]
        return rng.choices(variants, [30, 6, 6, 4, 1, 1, 1, 1, 3])[0]

    def random_date(start_date: date, days: int) -> str | None:
        sampled_date = start_date + timedelta(
            rng.choice([0, 14, 15, 90, 91, 364, 365, rng.randrange(days)])
        )
        formats = [
            "%Y-%m-%d",
            "%d/%m/%Y",
            "%m/%d/%Y 01:02:03",
            "%a %d.%m.%Y",
            "%d %B %Y",
            "%Y%m%d",
            "%m-%d-%Y",
        ]
        return choose_or_null(
            *map(sampled_date.strftime, formats),
            f"{sampled_date} 23:59:59.5",
            "31/02/2024",
        )

    def random_timestamp() -> datetime | None:
        base_times = [
            (2024, 3, 10, 2, 30),
            (2025, 1, 1),
            (2025, 1, 20),
            (2025, 7, 1),
            (2025, 11, 2, 1, 30),
            (2025, 12, 1),
        ]
        return choose_or_null(
            *(
                datetime(*base)
                + timedelta(seconds=rng.choice([-0.6, -0.5, 0, 1, 2, 60]))
                for base in base_times
            )
        )

    def random_customer_id() -> int | None:
        return choose_or_null(2**40, 2**40, *range(-1, 12))

    def random_vin() -> str | None:
        return random_text(
            "0" * 17, *(f"TESTV1N00000000{i:02}" for i in range(25)), "Tést-1"
        )

    def random_model() -> str | None:
        return random_text(
            "Élan Tour",
            "Elan Tour",
            "E\u0301lan Tour",
            "Zeta 1.5",
            "Зорвик",
            "Zeta Extra Long Range Edition",
        )

    def random_price() -> str | None:
        amounts = [
            "Rp 50,000,000",
            "100000000",
            "250000000.50",
            "125.000.000",
            "Rp 1.250,505",
            "2147483647.5",
            "0",
        ]
        return choose_or_null(
            *amounts,
            "9999999999999.995",
            "1.2.3456789012345",
            "free",
            str(rng.randrange(10**8)),
        )

    row_factories = {
        "customers_raw": (
            25,
            lambda: (
                random_customer_id(),
                random_text("Ana Test", "Ána Test", "Budi"),
                random_date(date(1984, 2, 29), 20000),
                random_timestamp(),
            ),
        ),
        "customer_addresses": (
            160,
            lambda: (
                choose_or_null(*range(9)),
                random_customer_id(),
                random_text("1 Test Road", "1 Tést Road", "2 Test Lane"),
                random_text("Alphaton", "Alphaton", "Betaville"),
                random_text(*["Northmark"] * 15, "Southmark"),
                random_timestamp(),
            ),
        ),
        "sales_raw": (
            90,
            lambda: (
                random_vin(),
                random_customer_id(),
                random_model(),
                random_date(date(2024, 2, 29), 600),
                random_price(),
                random_timestamp(),
            ),
        ),
        "after_sales_raw": (
            300,
            lambda: (
                random_text(*(f"T-{i}" for i in range(60))),
                random_vin(),
                random_customer_id(),
                random_model(),
                random_date(date(2024, 2, 29), 750),
                random_text("Periodic", "Tyres", "Révision"),
                random_timestamp(),
            ),
        ),
    }
    for table, (count, make_row) in row_factories.items():
        rows = [make_row() for _ in range(count)]
        sample = [
            tuple(row.values())
            for row in pq.read_table(
                f"{data_dir('sf0.001')}/{table}.parquet"
            ).to_pylist()
        ]
        write_raw(
            output_dir / f"{table}.parquet",
            table,
            sample + rows + rows[::7] + [(None,) * len(rows[0])] * 2,
        )
    for table in ("column_mapping", "mapping_files", "workbook_files", "address_files"):
        shutil.copy(f"{data_dir('sf0.01')}/{table}.parquet", output_dir)
    return str(output_dir)
