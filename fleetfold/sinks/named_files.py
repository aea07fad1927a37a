"""Data sources that write files under names taken from the rows.

Spark's own file formats choose the file names themselves. Here every task
writes whole files into a folder of its own beside the results, and only the
commit of the job moves them to their names. So a task that is repeated leaves no
second copy, and a job that fails leaves nothing. Rows must arrive grouped by
``path``.
"""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from fleetfold.sources.workbooks import MAIN_NAMESPACE, PACKAGE_NAMESPACE, REFERENCE_NAMESPACE, column_letters, escaped_text

# Files that the commit moves at the same time.
MOVES = 16


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """The store that a path or URI lies in, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", location))


def safe_path(path: str) -> str:
    """``path`` as a relative path that cannot leave its folder."""
    parts = [p.replace(".", "%2E") if p in (".", "..") else p for p in path.split("/") if p]
    return "/".join(parts) or "%20"


@dataclass
class Written(WriterCommitMessage):
    """Files that a task has written: where they are and what they are to be called."""

    files: list[tuple[str, str]]


class NamedFileWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.out = options["path"].rstrip("/")
        self.staging = f"{self.out}/_unfinished-{uuid4().hex}"
        self.options = options

    def write_file(self, out, rows: Iterable[tuple]) -> None:
        """Write the rows of one file, without their path, to the binary stream ``out``."""
        raise NotImplementedError

    def write(self, batches: Iterator) -> Written:
        store, folder = file_system(f"{self.staging}/{uuid4().hex}")
        store.create_dir(folder)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        files = []
        for path, group in groupby(rows, key=itemgetter(0)):
            name = f"{folder}/{len(files)}"
            with store.open_output_stream(name) as out:
                self.write_file(out, (row[1:] for row in group))
            files.append((name, safe_path(path)))
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, out = file_system(self.out)
        moves = [(name, f"{out}/{path}") for message in messages if message for name, path in message.files]
        for folder in {path.rpartition("/")[0] for _, path in moves}:
            store.create_dir(folder)
        with ThreadPoolExecutor(MOVES) as pool:
            list(pool.map(lambda move: store.move(*move), moves))
        self._remove_staging()

    def abort(self, messages: list[Written | None]) -> None:
        self._remove_staging()

    def _remove_staging(self) -> None:
        store, folder = file_system(self.staging)
        if store.get_file_info(folder).type == fs.FileType.Directory:
            store.delete_dir(folder)


class TextFileWriter(NamedFileWriter):
    def write_file(self, out, rows):
        for (text,) in rows:
            out.write((text or "").encode())


class TextFiles(DataSource):
    """Rows (path, text) as UTF-8 files."""

    @classmethod
    def name(cls) -> str:
        return "named_text_files"

    def writer(self, schema, overwrite):
        return TextFileWriter(dict(self.options))


_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"


class WorkbookWriter(NamedFileWriter):
    def write_file(self, out, rows):
        parts = {
            "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPE}.sheet.main+xml"/>'
            f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_TYPE}.worksheet+xml"/></Types>',
            "_rels/.rels": self._link("officeDocument", "xl/workbook.xml"),
            "xl/workbook.xml": f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{REFERENCE_NAMESPACE}"><sheets>'
            f'<sheet name="{escaped_text(self.options["sheet"])}" sheetId="1" r:id="rId1"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": self._link("worksheet", "worksheets/sheet1.xml"),
        }
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
            for name, text in parts.items():
                book.writestr(name, _XML + text)
            with book.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
                sheet.write(f'{_XML}<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>'.encode())
                for row, cells in groupby(rows, key=itemgetter(0)):
                    sheet.write(f'<row r="{row + 1}">'.encode())
                    for _, column, text in cells:
                        place = f"{column_letters(column)}{row + 1}"
                        text = f'<is><t xml:space="preserve">{escaped_text(text)}</t></is>'
                        sheet.write(f'<c r="{place}" t="inlineStr">{text}</c>'.encode())
                    sheet.write(b"</row>")
                sheet.write(b"</sheetData></worksheet>")

    @staticmethod
    def _link(kind: str, target: str) -> str:
        return (
            f'<Relationships xmlns="{PACKAGE_NAMESPACE}"><Relationship Id="rId1" '
            f'Type="{REFERENCE_NAMESPACE}/{kind}" Target="{target}"/></Relationships>'
        )


class Workbooks(DataSource):
    """Rows (path, row_pos, col_pos, value) as workbooks with one worksheet of text cells."""

    @classmethod
    def name(cls) -> str:
        return "named_workbooks"

    def writer(self, schema, overwrite):
        return WorkbookWriter(dict(self.options))
