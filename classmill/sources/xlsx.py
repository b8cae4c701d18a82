"""The two steps of reading xlsx (ECMA-376 SpreadsheetML) that Spark cannot express.

One task unzips a workbook and splits its sheets into self-contained fragments. Any task can then parse a
fragment into cells. :mod:`classmill.sources.excel` orchestrates these steps.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

# Exceptions that can be raised when opening a corrupt, encrypted or non-xlsx file.
_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
CORRUPT_WORKBOOK_ERRORS = (
    *_ARCHIVE_ERRORS,
    expat.ExpatError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)

# A fragment holds a sheet's opening tags followed by complete rows, plus the metadata needed to parse them.
FRAGMENT_SCHEMA = "struct<xml: string, strings: map<int, string>, date_styles: array<string>, from_1904: boolean>"
FRAGMENT_CHARACTERS = 1 << 18

# The ids of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

_SHEET_DATA_START_PATTERN = re.compile(r"(?s).*?<(?:\w+:)?sheetData\s*>")
_COMPLETE_ROWS_PATTERN = re.compile(r"(?s).*</(?:\w+:)?row\s*>")
_INTEGER_VALUE_PATTERN = re.compile(r">\s*([0-9]{1,9})\s*</(?:\w+:)?v\s*>")
_ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")

Row = dict[int, tuple[str, str]]


class Workbook:
    """An xlsx workbook reader. ``with_cells`` validates every sheet's XML up front, so a read cannot fail partway."""

    def __init__(self, content: bytes, with_cells: bool = True):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = dict(self._links("").values())["officeDocument"]
        workbook = self._part(workbook_path)
        relationships = self._links(workbook_path)
        sheets = [
            {key.rpartition("}")[2]: value for key, value in sheet.items()}
            for sheet in workbook.findall("{*}sheets/*")
        ]
        if not sheets:
            raise ValueError("the file lists no sheets")
        self.sheet_names = [sheet["name"] for sheet in sheets]
        self._sheets = [relationships[sheet["id"]][1] for sheet in sheets]
        if with_cells:
            self._prepare_cells(workbook, dict(relationships.values()))

    def _prepare_cells(self, workbook: Element, part_paths: dict[str, str]) -> None:
        for sheet_path in self._sheets:
            expat.ParserCreate(namespace_separator="}").ParseFile(
                self._archive.open(sheet_path)
            )
        self._strings = (
            list(self._shared_strings(part_paths["sharedStrings"]))
            if "sharedStrings" in part_paths
            else []
        )
        self._calendar = {
            "date_styles": (
                _find_date_styles(self._part(part_paths["styles"]))
                if "styles" in part_paths
                else []
            ),
            "from_1904": any(
                item.get("date1904") in ("1", "true")
                for item in workbook.findall("{*}workbookPr")
            ),
        }

    def fragments(self, sheet_index: int) -> Iterator[dict]:
        """Yield one or more fragments matching ``FRAGMENT_SCHEMA``, in row order."""
        stream = self._archive.open(self._sheets[sheet_index])
        encoding = (
            "utf-16"
            if stream.peek(2).startswith((b"\xff\xfe", b"\xfe\xff"))
            else "utf-8-sig"
        )
        reader = io.TextIOWrapper(stream, encoding, errors="replace")
        opening_tags = None
        buffer = ""
        while block := reader.read(FRAGMENT_CHARACTERS):
            opening_tags = opening_tags or _SHEET_DATA_START_PATTERN.match(buffer)
            # A closing row tag inside a comment or CDATA section is plain text, so it is not a safe split point.
            if (
                opening_tags
                and "<!" not in buffer
                and (complete_rows := _COMPLETE_ROWS_PATTERN.match(buffer))
            ):
                yield self._fragment(complete_rows[0])
                buffer = opening_tags[0] + buffer[complete_rows.end() :]
            buffer += block
        yield self._fragment(buffer)

    def _fragment(self, xml: str) -> dict:
        candidate_indices = (
            set(map(int, _INTEGER_VALUE_PATTERN.findall(xml))) if self._strings else ()
        )
        strings = {
            index: self._strings[index]
            for index in candidate_indices
            if index < len(self._strings)
        }
        return {"xml": xml, "strings": strings, **self._calendar}

    def _shared_strings(self, path: str) -> Iterator[str]:
        for _, element in ElementTree.iterparse(self._archive.open(path)):
            if element.tag.endswith("si"):
                yield _extract_plain_text(element)
                element.clear()

    def _part(self, path: str) -> Element:
        return ElementTree.fromstring(self._archive.read(path))

    def _links(self, path: str) -> dict[str, tuple[str, str]]:
        """Map a part's relationship ids to (type, target path), skipping targets missing from the archive."""
        directory, name = posixpath.split(path)
        archive_paths = set(self._archive.namelist())
        relationships = {}
        for relationship in self._part(
            posixpath.join(directory, "_rels", f"{name}.rels")
        ):
            target = posixpath.normpath(
                posixpath.join(directory, relationship.attrib["Target"])
            ).lstrip("/")
            if target in archive_paths:
                relationships[relationship.attrib["Id"]] = (
                    posixpath.basename(relationship.attrib["Type"]),
                    target,
                )
        return relationships


def parse_fragment_rows(fragment: dict) -> list[Row]:
    """Parse a fragment's non-empty rows, each as a map from column number (A is 1) to (kind, text)."""
    builder = ElementTree.TreeBuilder()
    root = builder.start("fragment", {})
    ElementTree.XMLParser(target=builder).feed(fragment["xml"])
    strings, rows = dict(fragment["strings"]), []
    for row in root.iterfind("*/{*}sheetData/{*}row"):
        cells = {}
        column_no = 0
        value_tag = row.tag.removesuffix("row") + "v"
        for cell in row:
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            try:
                kind, text = _decode_cell_value(
                    cell, cell.findtext(value_tag), strings, fragment
                )
            except (ValueError, KeyError, OverflowError):
                continue
            if text:
                cells[column_no] = (kind, text)
        if cells:
            rows.append(cells)
    return rows


def _decode_cell_value(
    cell: Element, raw_value: str | None, strings: dict[int, str], fragment: dict
) -> tuple[str, str]:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "text", "".join(
            _extract_plain_text(item) for item in cell if item.tag.endswith("is")
        )
    if not raw_value or cell_type == "e":
        return "empty", ""
    if cell_type in ("s", "str"):
        return "text", (
            strings[int(raw_value)] if cell_type == "s" else _unescape(raw_value)
        )
    if cell_type == "b":
        return "boolean", "true" if raw_value in ("1", "true") else "false"
    if cell_type == "d":
        return "date", raw_value
    number = float(raw_value)
    if cell.get("s", "0") not in fragment["date_styles"]:
        return "number", str(int(number)) if number.is_integer() else repr(number)
    # Excel's 1900 date system wrongly treats 1900 as a leap year, with 29 February as day 60.
    epoch = (
        datetime(1904, 1, 1)
        if fragment["from_1904"]
        else datetime(1899, 12, 31 if number < 60 else 30)
    )
    return "date", str(
        epoch + timedelta(milliseconds=round(number * 86_400_000))
    ).removesuffix(" 00:00:00")


def _extract_plain_text(item: Element) -> str:
    """Return the text of a string item, without formatting or phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    return "".join(
        [
            _unescape(run.findtext(namespace + "t", ""))
            for run in (item, *item.findall(namespace + "r"))
        ]
    )


def _unescape(text: str) -> str:
    """Replace each ``_xHHHH_`` escape with its UTF-16 code unit, in a single left-to-right pass."""
    if "_x" not in text:
        return text
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _find_date_styles(styles: Element) -> list[str]:
    """Return the indices of the cell styles that format a number as a date or time."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date[int(custom_format.attrib["numFmtId"])] = any(
            letter in format_code for letter in "ymdhs"
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return [
        str(style_index)
        for style_index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    ]


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference such as ``AB12``, or 0 if it has no column."""
    number = 0
    for letter in cell_ref.rstrip("0123456789")[:3]:
        number = 26 * number + ord(letter) % 32
    return number
