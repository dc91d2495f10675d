"""Spreadsheet workbooks as a cell table ``(file, sheet, row, col, value)``.

A folder of XLSX files is read with the ``binaryFile`` source and each file is
decoded inside its own task by ``mapInArrow`` (the format is a zip of XML parts:
workbook, shared strings and one part per sheet), so many workbooks are decoded in
parallel and only cells leave the executors. Rows and columns are 0-based; sheets
are numbered in workbook order from 0. Cells hold their text as shown (numbers as
their stored text).
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = "file string, sheet int, row int, col int, value string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def decode_xlsx(name: str, content: bytes):
    """Yield ``(file, sheet, row, col, value)`` for every non-empty cell of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        for index, sheet in enumerate(wb.find("m:sheets", _NS)):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            part = target if target.startswith("xl/") else "xl/" + target
            root = ET.fromstring(z.read(part))
            for c in root.iter(f"{{{_NS['m']}}}c"):
                m = _REF.match(c.get("r", ""))
                if not m:
                    continue
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif kind == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    value = _text(is_) if is_ is not None else None
                else:
                    value = v.text if v is not None else None
                if value is not None and value != "":
                    yield name, index, int(m.group(2)) - 1, _col_index(m.group(1)), value


def _decode_batches(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        rows = [cell for p, c in zip(paths, contents) for cell in decode_xlsx(p.rsplit("/", 1)[-1], c)]
        cols = list(zip(*rows)) if rows else [[], [], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.int32()), pa.array(cols[2], pa.int32()),
             pa.array(cols[3], pa.int32()), pa.array(cols[4], pa.string())],
            names=["file", "sheet", "row", "col", "value"],
        )


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """All cells of the workbooks in ``folder`` as one distributed cell table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    return files.mapInArrow(_decode_batches, CELL_SCHEMA)
