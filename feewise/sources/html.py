"""Saved HTML report pages to positional rows.

A page is parsed once, on an executor, with the standard library's
``html.parser`` inside ``mapInArrow``; everything after that (binding
columns, typing, filtering, sections) is ordinary Spark expressions.

The parser emits the page as an ordered list of *blocks*:

* ``row`` blocks, one per ``tr`` with at least one ``td``/``th`` cell:
  ``table_no`` (0-based table position on the page), ``table_class``,
  ``row_no`` (0-based ``tr`` position in its table), ``is_header`` (the row
  has ``th`` cells) and ``cells`` (cell texts in document order);
* ``text`` blocks, one per non-empty line of text outside tables.  Every tag
  boundary starts a new line, as when a report's markup is flattened to text.

Cell and line text has entities decoded and Unicode white space stripped at
both ends.  Unclosed ``td``/``tr`` tags are closed by the next cell, row or
the end of the table.  Pages are small (a report page holds at most a few
hundred records), so a page is the unit of parallelism.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.StringType(), False),
        T.StructField("block_no", T.IntegerType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("table_no", T.IntegerType(), True),
        T.StructField("table_class", T.StringType(), True),
        T.StructField("row_no", T.LongType(), True),
        T.StructField("is_header", T.BooleanType(), True),
        T.StructField("cells", T.ArrayType(T.StringType(), True), True),
        T.StructField("text", T.StringType(), True),
    ]
)

# A whole row of plain cells, as nearly all rows of a report are.
PLAIN_ROW = re.compile(r"<tr>((?:<td>[^<]*+</td>)++)</tr>\s*+")


@dataclass
class _Table:
    """An open table, with the row and the cell that are open in it."""

    number: int
    class_: str | None
    next_row: int = 0
    row: list[str] | None = None
    is_header: bool = False
    cell: list[str] | None = None


class _PageParser(HTMLParser):
    """Collects the blocks of one page; see the module docstring."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple] = []
        self._open: list[_Table] = []  # a table in a cell of another one stands above it
        self._count = 0

    def _close_cell(self) -> None:
        table = self._open[-1]
        if table.cell is not None:
            table.row.append("".join(table.cell).strip())
        table.cell = None

    def _close_row(self) -> None:
        self._close_cell()
        table = self._open[-1]
        if table.row is not None:
            if table.row:
                self.blocks.append(("row", table.number, table.class_, table.next_row, table.is_header, table.row, None))
            table.next_row += 1
        table.row, table.is_header = None, False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._open.append(_Table(self._count, dict(attrs).get("class")))
            self._count += 1
        elif not self._open:
            return
        elif tag == "tr":
            self._close_row()
            self._open[-1].row = []
        elif tag in ("td", "th"):
            self._close_cell()
            table = self._open[-1]
            table.row = [] if table.row is None else table.row
            table.cell = []
            table.is_header |= tag == "th"

    def handle_endtag(self, tag):
        if not self._open:
            return
        if tag == "table":
            self._close_row()
            self._open.pop()
        elif tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()

    def handle_data(self, data):
        # The text of a cell includes that of the tables in it.
        for table in self._open:
            if table.cell is not None:
                table.cell.append(data)
        if not self._open:
            lines = (line.strip() for line in data.splitlines())
            self.blocks += [("text", None, None, None, None, None, line) for line in lines if line]

    def is_between_tags(self) -> bool:
        """Whether all of the page so far is handled and a tag can follow; not so inside a comment or script."""
        return not self.rawdata and self.cdata_elem is None

    def add_plain_row(self, cells: str) -> bool:
        """Take the cells of a ``PLAIN_ROW`` at once, if it stands between the rows of a table outside others."""
        if len(self._open) != 1 or self._open[0].row is not None:
            return False
        table = self._open[0]
        row = [unescape(cell).strip() for cell in cells[len("<td>") : -len("</td>")].split("</td><td>")]
        self.blocks.append(("row", table.number, table.class_, table.next_row, False, row, None))
        table.next_row += 1
        return True

    def finish(self) -> list[tuple]:
        self.close()
        while self._open:
            self._close_row()
            self._open.pop()
        return self.blocks


def parse_page(html: str | None) -> list[tuple]:
    """Blocks of one page as ``(kind, table_no, table_class, row_no, is_header, cells, text)``.

    Rows of plain cells are taken whole, which is many times as fast as tag by tag.
    """
    parser, html, done = _PageParser(), html or "", 0
    for row in PLAIN_ROW.finditer(html):
        if row.start() > done:
            parser.feed(html[done : row.start()])
        if not parser.is_between_tags():
            # What looks like a row is part of something else, so the page is parsed in one piece.
            parser, done = _PageParser(), 0
            break
        if not parser.add_plain_row(row[1]):
            parser.feed(row[0])
        done = row.end()
    parser.feed(html[done:])
    return parser.finish()


BATCH_ROWS = 20_000


def _blocks_fn(carry: tuple[str, ...], arrow_schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[] for _ in arrow_schema]
            arrays = [pa.array(c, f.type) for c, f in zip(columns, arrow_schema, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

        for batch in batches:
            extra = zip(*[batch.column(c).to_pylist() for c in carry], strict=True) if carry else [()] * batch.num_rows
            for page_id, html, more in zip(batch.column("page_id"), batch.column("html"), extra, strict=True):
                page = page_id.as_py()
                rows += [(page, i, *block, *more) for i, block in enumerate(parse_page(html.as_py()))]
                if len(rows) >= BATCH_ROWS:
                    yield batch_of(rows)
                    rows = []
        yield batch_of(rows)

    return run


def page_blocks(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``(page_id, html)`` rows into blocks (schema ``BLOCK_SCHEMA``).

    Columns named in ``carry`` are copied from the page onto each of its
    blocks, so page attributes need no join after parsing.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    fields = list(BLOCK_SCHEMA.fields) + [pages.schema[c] for c in carry]
    schema = T.StructType(fields)
    arrow_schema = to_arrow_schema(schema)
    return pages.select("page_id", "html", *carry).mapInArrow(_blocks_fn(tuple(carry), arrow_schema), schema)


def html_grid_rows(pages: DataFrame) -> DataFrame:
    """Every table row of every page: page_id, table_no, row_no, is_header, cells."""
    blocks = page_blocks(pages)
    return blocks.filter("kind = 'row'").select("page_id", "table_no", "row_no", "is_header", "cells")
