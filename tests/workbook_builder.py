"""Build minimal XLSX workbooks from row XML for use in tests."""

import io
import zipfile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_text_row(*texts: str) -> str:
    cells = "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)
    return f"<row>{cells}</row>"


def build_workbook(
    sheets: dict[str, str],
    shared_strings_xml: str = "",
    number_formats: list = (),
    date1904: bool = False,
) -> bytes:
    """Build an XLSX workbook from a mapping of sheet names to row XML.

    Tabs follow the order of ``sheets``, but the worksheet files are numbered in reverse.
    Each entry in ``number_formats`` (a built-in ID or a custom format code) becomes a cell style.
    """

    def build_relationships_xml(*relationships):
        elements = "".join(
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f"<Relationships>{elements}</Relationships>"

    sheet_numbers = {name: len(sheets) - index for index, name in enumerate(sheets)}
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{number}"/>'
        for name, number in sheet_numbers.items()
    )
    custom_format_ids = {
        fmt: 170 + index
        for index, fmt in enumerate(number_formats)
        if isinstance(fmt, str)
    }
    formats_xml = "".join(
        f"<numFmt numFmtId='{format_id}' formatCode='{code}'/>"
        for code, format_id in custom_format_ids.items()
    )
    cell_styles_xml = "".join(
        f'<xf numFmtId="{custom_format_ids.get(fmt, fmt)}"/>' for fmt in number_formats
    )
    members = {
        "xl/styles.xml": (
            f"<styleSheet><numFmts>{formats_xml}</numFmts><cellXfs>{cell_styles_xml}</cellXfs></styleSheet>"
        ),
        "_rels/.rels": build_relationships_xml(
            ("r0", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
            f'<workbookPr date1904="{date1904:d}"/><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("s", "styles", "styles.xml"),
            ("r0", "sharedStrings", "/xl/sharedStrings.xml"),
            *(
                (f"r{number}", "worksheet", f"sheet{number}.xml")
                for number in sheet_numbers.values()
            ),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for name, rows_xml in sheets.items():
        worksheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        members[f"xl/sheet{sheet_numbers[name]}.xml"] = worksheet_xml
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for member, xml in members.items():
            archive.writestr(member, xml)
    return buffer.getvalue()
