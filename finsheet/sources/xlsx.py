"""Read the cell text of one .xlsx workbook, inside a task. Uses only the standard library."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from xml.etree import ElementTree

# Built-in number formats that show a date or time (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_CODES = re.compile(r"[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)


class Workbook:
    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        book_path = dict(self._links("").values())["officeDocument"]
        book = self._parse(book_path)
        links = self._links(book_path)
        parts = dict(links.values())
        settings = book.find("{*}workbookPr")
        is_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        self._epoch = _EPOCH_1904 if is_1904 else _EPOCH_1900
        self._tabs = [
            (tab.get("name"), links[_relationship_id(tab)][1])
            for tab in book.iterfind("{*}sheets/{*}sheet")
        ]
        self._date_styles = (
            _date_styles(self._parse(parts["styles"])) if "styles" in parts else set()
        )
        shared = (
            self._elements(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [_text(item) for item in shared]
        self._position_of, self._date_of = cache(_column_index), cache(self._date_text)

    def rows(self) -> Iterator[tuple[int, str, int, list[str | None]]]:
        """(sheet_idx, sheet_name, row_no, cells) of every row with a value; cells end at the last value."""
        for sheet_idx, (sheet_name, path) in enumerate(self._tabs):
            row_no, seen = 0, set()
            for row in self._elements(path, "row"):
                row_no = int(row.get("r", row_no + 1))
                if row_no in seen or not 1 <= row_no <= MAX_ROWS:
                    raise ValueError(
                        f"row {row_no} of sheet {sheet_name!r} is repeated or out of range"
                    )
                seen.add(row_no)
                if cells := self._cells(row):
                    yield sheet_idx, sheet_name, row_no, cells

    def _cells(self, row: ElementTree.Element) -> list[str | None]:
        cell_tag, value_tag, inline_tag = (
            row.tag.removesuffix("row") + name for name in ("c", "v", "is")
        )
        values, position = {}, -1
        for cell in row.iter(cell_tag):
            address, kind = cell.get("r"), cell.get("t", "n")
            position = (
                self._position_of(address.rstrip("0123456789"))
                if address
                else position + 1
            )
            stored = (
                "".join(map(_text, cell.iter(inline_tag)))
                if kind == "inlineStr"
                else cell.findtext(value_tag)
            )
            if value := self._value(stored, kind, cell.get("s", "0")):
                values[position] = value
        return list(map(values.get, range(max(values, default=-1) + 1)))

    def _value(self, stored: str | None, kind: str, style: str) -> str | None:
        if not stored or kind == "e":
            return None
        if kind == "s":
            return self._strings[int(stored)]
        if kind == "b":
            return str(stored.strip() in ("1", "true"))
        if kind == "d" or (kind == "n" and style in self._date_styles):
            return self._date_of(stored, kind == "d")
        return stored

    def _date_text(self, stored: str, is_iso: bool) -> str:
        """A value that no calendar date corresponds to stays as it is stored."""
        try:
            moment = (
                datetime.fromisoformat(stored)
                if is_iso
                else self._from_serial(float(stored))
            )
        except (OverflowError, ValueError):
            return stored
        return moment.replace(tzinfo=None).isoformat(sep=" ", timespec="seconds")

    def _from_serial(self, days: float) -> datetime:
        # The 1900 system counts a 29 February 1900 that never was, so earlier serials are one day behind.
        if self._epoch == _EPOCH_1900 and 1 <= days < 60:
            days += 1
        return self._epoch + timedelta(seconds=round(days * 86_400))

    def _parse(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._zip.read(path))

    def _elements(self, path: str, name: str) -> Iterator[ElementTree.Element]:
        """The elements of one name in a large part, each freed after use."""
        suffix = "}" + name
        with self._zip.open(path) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()

    def _links(self, path: str) -> dict[str, tuple[str, str]]:
        """(kind, path) of the parts that a part refers to, by link id."""
        folder, name = posixpath.split(path)
        links = {}
        for link in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, link.get("Target"))
            ).lstrip("/")
            links[link.get("Id")] = (posixpath.basename(link.get("Type")), target)
        return links


def _relationship_id(tab: ElementTree.Element) -> str:
    return {name.rpartition("}")[2]: value for name, value in tab.items()}["id"]


def _date_styles(styles: ElementTree.Element) -> set[str]:
    is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom in styles.iterfind("{*}numFmts/{*}numFmt"):
        codes = _FORMAT_LITERALS.sub("", custom.get("formatCode", ""))
        is_date[int(custom.get("numFmtId"))] = bool(_DATE_CODES.search(codes))
    formats = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(number)
        for number, format_id in enumerate(formats)
        if is_date.get(format_id)
    }


def _text(item: ElementTree.Element) -> str:
    """Plain text or formatted runs joined, without phonetic hints."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    text = "".join(
        holder.findtext(f"{namespace}t", "")
        for holder in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda escape: chr(int(escape[1], 16)), text)


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= MAX_COLUMNS:
        raise ValueError(f"column {letters!r} is out of range")
    return number - 1
