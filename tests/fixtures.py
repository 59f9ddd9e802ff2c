"""Small inputs built by the tests: billing and rule files, and workbooks.

Amounts and dates follow a worked example of three resource groups billed
over four reports; account, group and project names are made up.
"""

from __future__ import annotations

import csv
import io
import os
import zipfile

from costshare.schemas import BILLING_REPORT_COLUMNS, RULE_FILE_HEADER

GROUPS = ["rg-dev", "rg-sit", "rg-uat"]

# (batch, file, service day, cost) for each group.
BILLING_ROWS = [
    (0, "20250402-Billing-Report-20250104.csv", "2025-01-04", "127594.218879218"),
    (0, "20250402-Billing-Report-20250105.csv", "2025-01-04", "227594.218879218"),
    (0, "20250402-Billing-Report-20250105.csv", "2025-01-05", "327594.218879218"),
    (0, "20250402-Billing-Report-20250106.csv", "2025-01-05", "427594.218879218"),
    (0, "20250402-Billing-Report-20250106.csv", "2025-01-06", "527594.218879218"),
    (1, "20250409-Billing-Report-20250108.csv", "2025-01-08", "100000.0"),
]

# (batch, file, group, projects, share)
RULE_ROWS = [
    (0, "20250402-Project-Allocation.csv", "rg-dev", "Alpha", "80"),
    (0, "20250402-Project-Allocation.csv", "rg-dev", "Beta", "20"),
    (0, "20250402-Project-Allocation.csv", "rg-uat", "Alpha; Gamma Team", "Equal"),
    (0, "20250402-Project-Allocation.csv", "rg-sit", "Alpha", "60"),
    (0, "20250402-Project-Allocation.csv", "rg-sit", "Gamma Team", "20"),
    (0, "20250402-Project-Allocation.csv", "rg-sit", "Beta", "20"),
    (1, "20250409-Project-Allocation.csv", "rg-dev", "Alpha", "60"),
    (1, "20250409-Project-Allocation.csv", "rg-dev", "Beta", "40"),
]

TOTAL_AFTER_BATCH = {0: 1182782.656637654, 1: 1282782.656637654}

# resource_group, projects, share, version, allocation
EXPECTED_ALLOCATION = [
    ("rg-dev", "Alpha", 60.0, "2025-04-09", 769669.5939825923),
    ("rg-dev", "Beta", 40.0, "2025-04-09", 513113.06265506154),
    ("rg-sit", "Alpha", 60.0, "2025-04-02", 769669.5939825923),
    ("rg-sit", "Beta", 20.0, "2025-04-02", 256556.53132753077),
    ("rg-sit", "Gamma Team", 20.0, "2025-04-02", 256556.53132753077),
    ("rg-uat", "Alpha", 50.0, "2025-04-02", 641391.328318827),
    ("rg-uat", "Gamma Team", 50.0, "2025-04-02", 641391.328318827),
]

# Made-up tags text with doubled quotes and an embedded comma, as exports have.
TAGS = '{"team":"Data, Ops","app":" 007"}'


def billing_line(group: str, day: str, cost: str) -> dict:
    row = {c: "" for c in BILLING_REPORT_COLUMNS}
    row.update(
        {
            "invoiceId": "INV-0001",
            "servicePeriodEndDate": day,
            "servicePeriodStartDate": day,
            "date": day,
            "resourceGroupName": group,
            "costInBillingCurrency": cost,
            "quantity": "3",
            "isAzureCreditEligible": "True",
            "tags": TAGS,
            "provider": "Azure",
        }
    )
    return row


def write_csv_file(path: str, header: list[str], rows: list[dict]) -> None:
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.DictWriter(handle, fieldnames=header, quoting=csv.QUOTE_MINIMAL)
        writer.writeheader()
        for r in rows:
            writer.writerow(r)


def write_billing_batch(folder: str, batch: int) -> None:
    os.makedirs(folder, exist_ok=True)
    files: dict[str, list[dict]] = {}
    for b, name, day, cost in BILLING_ROWS:
        if b == batch:
            files.setdefault(name, []).extend(billing_line(g, day, cost) for g in GROUPS)
    for name, rows in files.items():
        write_csv_file(os.path.join(folder, name), BILLING_REPORT_COLUMNS, rows)


def write_rule_batch(folder: str, batch: int) -> None:
    os.makedirs(folder, exist_ok=True)
    files: dict[str, list[dict]] = {}
    for b, name, group, projects, share in RULE_ROWS:
        if b == batch:
            files.setdefault(name, []).append(
                dict(zip(RULE_FILE_HEADER, ["sub-a", group, "", "Stream A", projects, share]))
            )
    for name, rows in files.items():
        write_csv_file(os.path.join(folder, name), RULE_FILE_HEADER, rows)


# --- workbooks -------------------------------------------------------------

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col_name(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def _esc(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def make_workbook(sheets: list[tuple[str, list[list]]], date1904: bool = False) -> bytes:
    """A minimal ``.xlsx``: each sheet a title and rows of cell values.

    A cell value is ``None`` (absent), ``str`` (shared string), ``("inline",
    s)``, ``bool``, a number, or ``("date", serial)`` for a date-styled number.
    """
    shared: list[str] = []
    sheet_xml = []
    for _, rows in sheets:
        out = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row, start=1):
                ref = f"{_col_name(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, bool):
                    cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                elif isinstance(v, tuple) and v[0] == "inline":
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_esc(v[1])}</t></is></c>')
                elif isinstance(v, tuple) and v[0] == "date":
                    cells.append(f'<c r="{ref}" s="1"><v>{v[1]}</v></c>')
                elif isinstance(v, str):
                    if v not in shared:
                        shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
            out.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml.append(f'<?xml version="1.0" encoding="UTF-8"?><worksheet {_NS}><sheetData>{"".join(out)}</sheetData></worksheet>')
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    book = (
        f'<?xml version="1.0" encoding="UTF-8"?><workbook {_NS} {_RNS}>{pr}<sheets>'
        + "".join(f'<sheet name="{_esc(t)}" sheetId="{i}" r:id="rId{i}"/>' for i, (t, _) in enumerate(sheets, start=1))
        + "</sheets></workbook>"
    )
    rels = (
        '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(
            f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        + "</Relationships>"
    )
    sst = (
        f'<?xml version="1.0" encoding="UTF-8"?><sst {_NS} count="{len(shared)}" uniqueCount="{len(shared)}">'
        + "".join(f'<si><t xml:space="preserve">{_esc(s)}</t></si>' for s in shared)
        + "</sst>"
    )
    styles = (
        f'<?xml version="1.0" encoding="UTF-8"?><styleSheet {_NS}><cellXfs count="2">'
        '<xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)
        for i, xml in enumerate(sheet_xml, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", xml)
    return buf.getvalue()
