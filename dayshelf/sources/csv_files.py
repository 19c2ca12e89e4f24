"""CSV export reader supporting any encoding, quoted line breaks, and any number of columns in any order.

Fields may contain line breaks, so files aren't splittable: each is streamed by one task in a single pass.
"""

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice, zip_longest

import pyarrow as pa
import pyarrow.compute as pc

from dayshelf.config import CsvDialect, FeedFileConfig
from dayshelf.schemas import FILE_FAULTS

LINES_PER_PORTION = 10_000


def read_lines(
    file: pa.NativeFile, feed: str, dialect: CsvDialect, file_config: FeedFileConfig
) -> Iterator[dict]:
    """Yield batches of numbered data rows, resolving columns from the file's header.

    Empty values and missing columns are null. If the file has data rows but lacks a required column, an extra row
    reports the error.
    """
    csv.field_size_limit(sys.maxsize)
    text_stream = io.TextIOWrapper(
        file, file_config.codec, errors="replace", newline=""
    )
    records = filter(None, csv.reader(text_stream, delimiter=file_config.separator))
    header, line_no = next(records, []), 1
    header_names = dict(
        zip(dialect.columns(feed).values(), dialect.headers(feed).values(), strict=True)
    )
    column_indices = {
        column: header.index(header_name)
        for column, header_name in header_names.items()
        if header_name in header
    }
    while rows := list(islice(records, LINES_PER_PORTION)):
        columns = list(islice(zip_longest(*rows), len(header)))
        arrays = {
            name: pa.array(columns[index], pa.string())
            for name, index in column_indices.items()
            if index < len(columns)
        }
        yield {"line_no": pa.arange(line_no, line_no + len(rows))} | {
            name: pc.if_else(pc.equal(values, ""), None, values)
            for name, values in arrays.items()
        }
        line_no += len(rows)
    if line_no > 1 and (
        missing_headers := sorted(set(dialect.required(feed)) - set(header))
    ):
        yield {
            FILE_FAULTS: [
                [
                    (header_name, None, "missing_field")
                    for header_name in missing_headers
                ]
            ]
        }
