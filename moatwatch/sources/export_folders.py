"""Read firewall exports stored as one folder per export, each with four CSV files."""

import re
from collections.abc import Callable, Mapping
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from moatwatch.folders import Folder, list_input_files
from moatwatch.operators.joins import lookup
from moatwatch.session import batched_listing, session_settings
from moatwatch.sources import csv_files
from moatwatch.sources.large_csv import assemble_records
from moatwatch.sources.layout import FILE_NAMES, HEADERS
from moatwatch.workspace import stage

MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024

# Spark's default file open cost is 4 MB, which results in one task per 32 tiny files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(64 * 1024)}

_PARTITIONED_PATH_PATTERN = r"\Aexport_id=([^/]+)/file_name=([^/]+)(?:/part-[^/]+)?\z"


class ExportFolders:
    """Recursively reads the export files under a root folder using Spark's file sources.

    The export ID is the folder path relative to the root (or the root's name for files directly in
    it), cast to ``id_type``. A ``file_names`` value containing a slash is the path of a file shared
    by all exports. Spark cannot name its output files, so a single part file in the folder
    ``export_id=7/file_name=rules.csv`` is treated as ``7/rules.csv``, as is a file at that path.

    Files of up to ``whole_file_limit`` bytes are parsed whole, without a shuffle. Larger files are
    split across tasks, even if they have multiline cells. Both methods produce the same records.
    Files are pruned by name and size using Spark's listing, so no other files are opened. With
    ``stage_texts``, the small files of each kind are read, split into records and validated only
    once, then staged for reuse.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_names: Mapping[str, str] = FILE_NAMES,
        id_type: str = "string",
        whole_file_limit: int = MAX_WHOLE_FILE_BYTES,
        stage_texts: bool = False,
    ):
        self.file_names = {**FILE_NAMES, **file_names}
        self._spark = spark
        self._top = Folder(spark, path).locate().rstrip("/")
        self._id_type = id_type
        self._stage_texts = stage_texts
        self._is_large = col("size") > min(whole_file_limit, MAX_WHOLE_FILE_BYTES)
        names = self.file_names.values()
        self._shared = {
            name: Folder(spark, name).locate() for name in names if "/" in name
        }
        self._scans: dict[tuple, DataFrame] = {}
        self._small: dict[str, DataFrame] = {}
        self._large: dict[str, tuple[DataFrame, DataFrame] | None] = {}

    @cached_property
    def listing(self) -> DataFrame:
        """The ``export_id``, ``file_name`` and ``path`` of every file, including empty files.

        Unrecognized files are included so that a folder containing nothing else is reported as an
        incomplete export. Those directly in the root folder belong to no export and are skipped.
        """
        paths = list_input_files(self._scan(_read_whole_files, self._top)).select(
            _uri_to_path(col("uri"))
        )
        folder, name = self._folder_and_name()
        export_files = stage(
            paths.where(name.isin(*self.file_names.values()) | (folder != ""))
            .where(~col("path").isin(*self._shared.values()))
            .select(self._export_id(), name.alias("file_name"), "path")
        )
        return reduce(
            DataFrame.union,
            self._lent_to(export_files.select("export_id").distinct()),
            export_files,
        )

    def files(self, kind: str) -> DataFrame:
        """List the files of the given kind with their validation errors."""
        error_columns = ["export_id", *csv_files.FILE_ERRORS]
        layouts = self._small_layouts(kind).select(error_columns)
        if large_files := self._read_large(kind):
            layouts = layouts.union(large_files[1].select(error_columns))
        # Spark lists empty files but does not read them.
        missing_headers = coalesce("missing_headers", lit(sorted(HEADERS[kind])))
        files = self._listed(kind).join(layouts, "export_id", "left")
        return files.withColumn("missing_headers", missing_headers).fillna(False)

    def records(self, kind: str) -> DataFrame:
        """Return the raw table of the given kind, with ``extras`` and file-level errors."""
        return csv_files.records_to_raw_table(self.record_texts(kind), kind)

    def record_texts(self, kind: str) -> DataFrame:
        """Return each unparsed ``record`` of the given kind, with its file's layout and errors."""
        records = csv_files.explode_records(self._small_layouts(kind))
        if large_files := self._read_large(kind):
            data_records = large_files[0].where(csv_files.is_data_record())
            records = records.unionByName(
                lookup(data_records, large_files[1], ["export_id"])
            )
        return records

    def _folder_and_name(self) -> list[Column]:
        relative_path = substr("path", lit(len(self._top) + 2))
        normalized_path = regexp_replace(
            relative_path, _PARTITIONED_PATH_PATTERN, "$1/$2"
        )
        return [
            regexp_extract(normalized_path, r"(?s)(?:(.*)/)?(.*)", group)
            for group in (1, 2)
        ]

    def _export_id(self) -> Column:
        folder, _ = self._folder_and_name()
        export_id = when(folder != "", folder).otherwise(self._top.rpartition("/")[2])
        return export_id.cast(self._id_type).alias("export_id")

    def _lent_to(self, exports: DataFrame) -> list[DataFrame]:
        """Return one listing per shared file, with a row for each of the given exports."""
        return [
            exports.withColumns({"file_name": lit(name), "path": lit(path)})
            for name, path in self._shared.items()
        ]

    def _listed(self, kind: str) -> DataFrame:
        return self.listing.where(col("file_name") == self.file_names[kind])

    def _scan(
        self, reader: Callable[[SparkSession, str], DataFrame], root: str
    ) -> DataFrame:
        """Return a memoized scan, so a folder is not listed again for each kind of file."""
        if (reader, root) not in self._scans:
            with batched_listing(self._spark):
                self._scans[reader, root] = reader(self._spark, root)
        return self._scans[reader, root]

    def _of_kind(
        self,
        kind: str,
        reader: Callable[[SparkSession, str], DataFrame],
        size_filter: Column,
    ) -> DataFrame:
        """Scan files of one kind, filtering on size first as it is far cheaper than path parsing."""
        name = self.file_names[kind]
        if name in self._shared:
            return self._scan(reader, self._shared[name]).where(size_filter)
        return self._scan(reader, self._top).where(
            size_filter & (self._folder_and_name()[1] == name)
        )

    def _with_export(self, kind: str, df: DataFrame) -> DataFrame:
        """Replace each row's file ``path`` with the corresponding ``export_id``."""
        if self.file_names[kind] in self._shared:
            return lookup(self._listed(kind).drop("file_name"), df, ["path"]).drop(
                "path"
            )
        return df.select(self._export_id(), "*").drop("path")

    def _small_layouts(self, kind: str) -> DataFrame:
        if kind not in self._small:
            texts = self._of_kind(kind, _read_whole_files, ~self._is_large).drop("size")
            layouts = csv_files.parse_text_files(texts, lit(list(HEADERS[kind])))
            if self._stage_texts:
                with session_settings(self._spark, _SMALL_FILE_SETTINGS):
                    layouts = stage(layouts)
            self._small[kind] = self._with_export(kind, layouts)
        return self._small[kind]

    def _read_large(self, kind: str) -> tuple[DataFrame, DataFrame] | None:
        """Return the records and layouts of a kind's large files, or None if there are none."""
        if kind not in self._large:
            large_files = self._of_kind(kind, _read_whole_files, self._is_large)
            self._large[kind] = None if large_files.isEmpty() else self._assembled(kind)
        return self._large[kind]

    def _assembled(self, kind: str) -> tuple[DataFrame, DataFrame]:
        records = assemble_records(
            self._of_kind(kind, _lines, self._is_large).drop("size")
        )
        paths = self._of_kind(kind, _read_whole_files, self._is_large).select("path")
        error_flags = (
            bool_or(name).eqNullSafe(True).alias(name)
            for name in csv_files.QUOTE_ERRORS
        )
        file_summaries = (
            records.where("seq = 0 OR record IS NULL")
            .unionByName(paths, allowMissingColumns=True)
            .groupBy("path")
            .agg(F.max("record").alias("header"), *error_flags)
        )
        layouts = csv_files.with_header_layout(
            file_summaries, col("header"), lit(list(HEADERS[kind]))
        )
        return (
            self._with_export(kind, records.drop(*csv_files.QUOTE_ERRORS)),
            stage(self._with_export(kind, layouts.drop("header"))),
        )


class SingleExport(ExportFolders):
    """A single export read from ``paths``, which maps each kind to a file in any location."""

    def __init__(self, spark: SparkSession, export_id: int, paths: Mapping[str, str]):
        super().__init__(spark, next(iter(paths.values())))
        self.export_id = export_id
        self._shared = {
            FILE_NAMES[kind]: Folder(spark, paths[kind]).locate() for kind in paths
        }

    @cached_property
    def listing(self) -> DataFrame:
        export = self._spark.range(self.export_id, self.export_id + 1, 1, 1).toDF(
            "export_id"
        )
        return reduce(DataFrame.union, self._lent_to(export))


def _read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    files = spark.read.load(_escape_glob(root), "binaryFile", recursiveFileLookup=True)
    return files.select(
        *_path_and_size(), col("content").cast("string").alias("csv_text")
    )


def _lines(spark: SparkSession, root: str) -> DataFrame:
    lines = spark.read.text(_escape_glob(root), lineSep="\n", recursiveFileLookup=True)
    block = col("_metadata.file_block_start").alias("block")
    return lines.select(*_path_and_size(), block, col("value").alias("line"))


def _path_and_size() -> list[Column]:
    return [
        _uri_to_path(col("_metadata.file_path")),
        col("_metadata.file_size").alias("size"),
    ]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _uri_to_path(uri: Column) -> Column:
    """Convert a URI to a Hadoop-style ``path``: URL-decoded, with ``file:/a`` for ``file:///a``."""
    path = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(path, r"\A([^:/]+):///", "$1:/").alias("path")
