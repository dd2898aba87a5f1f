"""HTML tables and links from stored web pages.

Table extraction needs an HTML tokenizer, which Spark lacks, so it runs as
an Arrow-batched ``mapInPandas`` over pages with the standard library's
``html.parser``.  The pass only splits markup into rows of cell texts; every
cleaning and typing step afterwards is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_ROWS_SCHEMA = ("url string, fetched_at timestamp, table_no int, row_no int, cells array<string>, "
                     "attrs array<string>, header array<string>")


class Table:
    """Rows of (attribute, pieces of text) cells, and the cell now open."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[str | None, list[str]]]] = []
        self.cell: list[str] | None = None


class Tables(HTMLParser):
    """A page's tables in the order they open.

    A table inside a cell is a table of its own; its text also belongs to
    the cell around it.
    """

    def __init__(self, attribute: str | None):
        super().__init__(convert_charrefs=True)
        self.attribute = attribute
        self.tables: list[Table] = []
        self.open: list[Table] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(Table())
            self.open.append(self.tables[-1])
        elif self.open and tag == "tr":
            self.open[-1].rows.append([])
            self.open[-1].cell = None
        elif self.open and self.open[-1].rows and tag in ("td", "th"):
            self.open[-1].cell = []
            self.open[-1].rows[-1].append((dict(attrs).get(self.attribute), self.open[-1].cell))

    def handle_endtag(self, tag):
        if self.open and tag == "table":
            self.open.pop()
        elif self.open and tag in ("tr", "td", "th"):
            self.open[-1].cell = None

    def handle_data(self, data):
        for table in self.open:
            if table.cell is not None:
                table.cell.append(data)

    def parse_marked_section(self, i, report=1):
        """Unknown ``<![...]>`` sections are comments, as in browsers."""
        return self.parse_bogus_comment(i)


def table_rows(pages: DataFrame, url: str = "url", html: str = "html", fetched_at: str = "fetched_at",
               attribute: str | None = None) -> DataFrame:
    """One row per HTML table row: its cell texts in order, with the cells of
    the table's first row as ``header``.

    With ``attribute``, ``attrs`` holds that attribute of each cell (for
    example ``data-stat``), so cells can be keyed by name instead of
    position.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in TABLE_ROWS_SCHEMA.split(", ")]
        for pages_read in batches:
            for page_url, page_time, page in pages_read.itertuples(index=False):
                parser = Tables(attribute)
                parser.feed(page)
                parser.close()
                found = []
                for table_no, table in enumerate(parser.tables):
                    texts = [["".join(text).strip() for _, text in row] for row in table.rows]
                    found += [(page_url, page_time, table_no, row_no, cells, [value for value, _ in row],
                               texts[0]) for row_no, (cells, row) in enumerate(zip(texts, table.rows))]
                yield pd.DataFrame(found, columns=names)

    return pages.where(F.col(html).isNotNull()).select(url, fetched_at, html).mapInPandas(parse, TABLE_ROWS_SCHEMA)


# One attribute that is not href: its name, then perhaps a value, quoted or bare.
_OTHER_ATTRIBUTE = r"""(?:[\s/]+|(?<=["']))(?!href[\s=>/])[^\s=>/"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?"""
_ANCHOR_HREF = rf"""(?i)<a(?=[\s/])(?:{_OTHER_ATTRIBUTE})*+(?:[\s/]+|(?<=["']))href\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*)"""


def anchor_links(html: Column) -> Column:
    """The href of every anchor outside comments, as written."""
    shown = F.regexp_replace(html, r"(?s)<!--.*?-->", "")
    return F.transform(F.regexp_extract_all(shown, F.lit(_ANCHOR_HREF), 1),
                       lambda href: F.regexp_replace(href, r"""^["']|["']$""", ""))


def normalize_header(c):
    """Trim, lower-case, runs of non-word characters to ``_``, outer ``_`` removed."""
    s = F.regexp_replace(F.lower(F.trim(c)), r"\W+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def zipped_rows(rows: DataFrame, min_cells: int) -> DataFrame:
    """Rows of tables with at least two rows, keyed by the table's header.

    The first row of each table is its header; later rows with at least
    ``min_cells`` cells become a map from header name to cell (missing cells
    null).  Header names are normalised and made unique with a ``_n`` suffix.
    """
    j = rows.where((F.col("row_no") > 0) & (F.size("cells") >= min_cells) & (F.size("header") > 0))
    names = F.transform("header", lambda h: normalize_header(h))
    unique = F.transform(names, lambda n, i: F.when(
        F.array_position(F.slice(names, 1, F.greatest(i, F.lit(1))), n).between(1, i), F.concat(n, F.lit("_"), (i + 1).cast("string")))
        .otherwise(n))
    padded = F.transform(F.sequence(F.lit(0), F.size("header") - 1), lambda i: F.get(F.col("cells"), i))
    return j.select("url", "fetched_at", "table_no", "row_no",
                    F.map_from_arrays(unique, padded).alias("record"))
