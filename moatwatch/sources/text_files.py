"""Text datasets of very many small files, such as one for each export."""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    nullif,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from moatwatch.folders import Folder

# The characters that are written as %XX in the name of a ``column=value`` folder.
_RESERVED_PATH_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_text_files(
    lines: DataFrame,
    path: str,
    split_by: Sequence[str],
    writer: Callable[[DataFrame], DataFrameWriter] = lambda rows: rows.write,
    line_end: str = "\n",
    lines_per_file: int = 0,
    compact: bool = False,
) -> None:
    """Write each ``line`` to the ``column=value`` subfolder that its ``split_by`` columns name.

    All lines of a file must lie in one partition. With ``lines_per_file``, a subfolder is filled
    file after file in the order of ``position``, which counts its lines from 0.

    On a mounted disk, Hadoop without its native library starts a process for every file, checksum
    and folder, and the driver then moves the folders one by one. So there the ``writer`` only
    prepares the dataset, and the tasks create its files. Each appears whole, and ``_SUCCESS`` last.
    If they are ``compact``, each file there takes the place and the name of its subfolder.
    """
    if compact and lines_per_file:
        raise ValueError(
            "a compact file has no subfolder in which it could be continued"
        )
    order = ["position"] if lines_per_file else []
    ordered = lines.sortWithinPartitions(*split_by, *order)
    texts = ordered.select(*split_by, "line")
    folder = Folder(lines.sparkSession, path)
    if (mounted := folder.mounted_path()) is None:
        whole = writer(texts).option("maxRecordsPerFile", lines_per_file)
        whole.partitionBy(*split_by).text(path, lineSep=line_end)
        return

    empty = writer(texts.limit(0)).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    empty.partitionBy(*split_by).text(path)
    part = expr(f"position div {lines_per_file}") if lines_per_file else lit(0)
    contents = ordered.select(
        *(col(name).cast("string") for name in split_by),
        part.alias("part"),
        concat_ws("", "line", lit(line_end)).cast("binary").alias("content"),
    )
    _create_files(contents, mounted, split_by, compact)
    folder.publish_text("_SUCCESS", "")


def extract_partition_value(name: str) -> Column:
    """For the rows of a file scan, the value in the ``name=value`` folder that holds their file."""
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    value = escaped = substr(folder, lit(len(name) + 2))
    # It is escaped twice: in the folder's name, and again in the file's address.
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    return nullif(
        when(escaped.contains("%"), value).otherwise(escaped),
        lit(_DEFAULT_PARTITION_NAME),
    )


def _create_files(
    contents: DataFrame, top: str, split_by: Sequence[str], compact: bool
) -> None:
    """A file's name follows from its rows, so a task that runs twice leaves it only once."""

    def subfolder(name: str, value: str | None) -> str:
        escaped = _RESERVED_PATH_CHARS.sub(
            lambda found: f"%{ord(found[0]):02X}", value or _DEFAULT_PARTITION_NAME
        )
        return f"{name}={escaped}"

    def joined(batch: pa.RecordBatch) -> Iterator[tuple]:
        """One row for all the lines that a file has in the batch."""
        *keys, content = batch.columns
        ends = {
            end for key in keys for end in pc.run_end_encode(key).run_ends.to_pylist()
        }
        bounds = pa.array([0, *sorted(ends)], pa.int32())
        lines = pa.ListArray.from_arrays(bounds, content)
        texts = pc.binary_join(lines, pa.scalar(b"", content.type))
        return zip(*(key.take(bounds[:-1]).to_pylist() for key in keys), texts)

    def create(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in joined(batch))
        for (*values, part), lines in groupby(rows, lambda row: row[:-1]):
            place = Path(top, *map(subfolder, split_by, values))
            file = place if compact else place / f"part-{part:08d}.txt"
            file.parent.mkdir(parents=True, exist_ok=True)
            draft = file.with_name(f"_draft-{uuid4().hex}")
            with draft.open("wb") as stream:
                stream.writelines(line[-1].as_buffer() for line in lines)
            draft.replace(file)
        yield from ()

    contents.mapInArrow(create, "part bigint").write.save(format="noop", mode="append")
