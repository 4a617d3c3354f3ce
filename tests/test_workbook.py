import datetime as dt
import io
import zipfile

from fuelwatch import jobs
from fuelwatch.operators import bulletin as B

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _book(sheet_xml: str, date1904: bool = False) -> bytes:
    """A hand-written workbook: one sheet, a custom date format, shared and inline strings."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {NS} {RNS}><workbookPr date1904="{int(date1904)}"/>'
                   '<sheets><sheet name="Prices with taxes" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships {PKG}><Relationship Id="rId7" Target="/xl/worksheets/s.xml"/></Relationships>')
        z.writestr("xl/styles.xml",
                   f'<styleSheet {NS}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/>'
                   '<numFmt numFmtId="171" formatCode="0.0&quot;d&quot;"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {NS}><si><t>ES_price_with_tax_euro95</t></si>'
                   '<si><r><t>1542</t></r><r><t>.5</t></r></si></sst>')
        z.writestr("xl/worksheets/s.xml", f'<worksheet {NS}><sheetData>{sheet_xml}</sheetData></worksheet>')
    return buf.getvalue()


SHEET = ('<row r="1"><c r="B1" t="s"><v>0</v></c></row>'
         '<row r="4"><c r="A4" s="1"><v>46216.5</v></c><c r="B4"><v>1542.5</v></c>'
         '<c r="D4" t="s"><v>1</v></c><c r="E4" t="inlineStr"><is><t>n.a.</t></is></c>'
         '<c r="F4" s="2"><v>7</v></c><c r="G4"/></row>')


def test_archived_workbooks_are_decoded_whole(spark, data_dir):
    cells = jobs.workbook_scan(spark, f"{data_dir}/sf0.001")
    assert {r.source_path.rpartition("/")[2] for r in cells.select("source_path").distinct().collect()} == {"eu_bulletin_history.xlsx"}
    typed = {"s": "text_value", "n": "num_value", "d": "date_value"}
    for kind, column in typed.items():
        of_kind = cells.where(f"cell_type = '{kind}'")
        assert of_kind.count() > 0 and of_kind.where(f"{column} is null").count() == 0
    # Both price sheets of every workbook give prices that a load can use.
    books = cells.select("source_path").distinct().count()
    priced = B.price_cells(cells).select("source_path", "sheet").distinct()
    assert priced.count() == 2 * books > 0
