"""Executor-side listing and I/O for delivery folders and the raw zone.

Only paths are shuffled here. File contents stay in the task that opens the file.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.errors import RequestError
from rollbook.functions.keys import audit_id
from rollbook.operators.relations import repartition_for_parallelism
from rollbook.session import limit_arrow_batches, create_local_df
from rollbook.sources import objects, pieces
from rollbook.sources.objects import FolderClient
from rollbook.storage.files import Location

# Pickle the file helpers by value so that executors do not need Rollbook installed.
cloudpickle.register_pickle_by_value(objects)
cloudpickle.register_pickle_by_value(pieces)

SPLIT_BYTES = 16 << 20

_ENTRY_SCHEMA = "path string, is_file boolean, modified_at timestamp"
_SPLIT_SCHEMA = (
    "path string, offset long, size long, crc long, records_before long, head binary"
)


def read_deliveries(
    spark: SparkSession, inbox: str, manifest_name: str, only: DataFrame | None = None
) -> DataFrame:
    """List and checksum files of any size at ``<inbox>/<job name>/<delivery>/<file>``.

    Rows match the ``inbox_files`` table, except that ``content`` is loaded only for manifests;
    every file has an ``origin`` to read it from instead. ``only`` restricts the listing to the
    delivery folders in its ``path`` column, relative to the inbox. A file's modification time is
    used as its delivery time, and a rewritten file counts as a new arrival.
    """
    location = Location(spark, inbox)
    if not location.exists():
        raise RequestError(f"the inbox {inbox} does not exist")
    uri = location.uri()
    folders = (
        _list_folders_at_depth(spark, uri, 2)
        if only is None
        else repartition_for_parallelism(only, "path")
    )
    return _with_checksum_and_size(
        _list_entries(folders, uri).where("is_file"), uri, manifest_name
    ).select(
        audit_id("path", "modified_at", "sha256_checksum").alias("inbox_file_id"),
        audit_id(substring_index("path", "/", 2)).alias("delivery_id"),
        substring_index("path", "/", 1).alias("job_name"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modified_at").alias("delivered_at"),
        "content",
        "sha256_checksum",
        "file_size_bytes",
        struct(lit(uri).alias("root"), "path").alias("origin"),
    )


class RawZone:
    """Unmodified copies of delivered files, stored at ``<store root>/raw/<object_path>``.

    Tasks call ``put`` to store each object; recovery tests inject an implementation that fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_root: str,
        put: Callable[..., None] = FolderClient.put,
        piece_bytes: int = SPLIT_BYTES,
    ):
        self._spark = spark
        self._uri = Location(spark, f"{store_root}/raw").uri()
        self._put = put
        self._piece_bytes = piece_bytes

    def upload(self, files: DataFrame) -> DataFrame:
        """Write each file to its ``object_path``, from either its ``content`` or its ``origin``.

        Returns ``inbox_file_id`` and ``upload_error``. Uploads run when the result is evaluated
        and are idempotent, so lost tasks can be retried. A file whose path is ``contested`` by an
        earlier file uses the checksum-suffixed path, which avoids write races between tasks.
        """
        put = self._put

        def upload_file(client: FolderClient, file: dict) -> Iterator[dict]:
            checksum = file["sha256_checksum"]
            origin = file.get("origin")
            error = None
            candidate_paths = objects.places(file["object_path"], checksum)[
                file["contested"] :
            ]
            try:
                if origin:
                    put(
                        client,
                        candidate_paths,
                        checksum,
                        FolderClient(origin["root"]).chunks(origin["path"]),
                    )
                else:
                    put(client, candidate_paths, checksum, [file["content"]])
            except OSError as exc:
                error = str(exc)
            yield {"upload_error": error, "content": None}

        return _map_rows(
            files, self._uri, upload_file, "inbox_file_id long, upload_error string"
        )

    def fetch(self, files: DataFrame, splitter: pieces.RecordSplitter) -> DataFrame:
        """Read landed files as splits: ``source_file_id, run_id, records_before, content``.

        A first pass streams each file to verify its checksum and find record boundaries. The
        splits are then read in parallel across the cluster. A file that fails yields a split with
        a ``fetch_fault``: ``unreadable`` if the copy is missing or modified, else ``malformed``.
        """
        split_bytes = self._piece_bytes

        def plan_splits(client: FolderClient, file: dict) -> list[dict]:
            for path in objects.places(file["object_path"], file["sha256_checksum"]):
                chunks = objects.verify_checksum(
                    client.chunks(path, split_bytes), file["sha256_checksum"]
                )
                try:
                    return [
                        split._asdict() | {"path": path}
                        for split in splitter.pieces(chunks)
                    ]
                except pieces.RecordTooLong:
                    return [{"fetch_fault": "malformed"}]
                except OSError:
                    continue
            return [{"fetch_fault": "unreadable"}]

        def read_split(client: FolderClient, split: dict) -> list[dict]:
            if not split["fetch_fault"]:
                with suppress(OSError):
                    content = client.read(split["path"], split["offset"], split["size"])
                    if zlib.crc32(content) == split["crc"]:
                        return [{"content": split["head"] + content}]
            return [
                {"content": b"", "fetch_fault": split["fetch_fault"] or "unreadable"}
            ]

        file_ddl = "source_file_id long, run_id long, fetch_fault string"
        splits = _map_rows(
            repartition_for_parallelism(files, "source_file_id"),
            self._uri,
            plan_splits,
            f"{file_ddl}, {_SPLIT_SCHEMA}",
        )
        repartitioned = repartition_for_parallelism(splits, "source_file_id", "offset")
        return _map_rows(
            repartitioned,
            self._uri,
            read_split,
            f"{file_ddl}, records_before long, content binary",
        )

    def inventory(self) -> DataFrame:
        """List each stored object's ``object_path``, ``source_system`` and ``sha256_checksum``."""
        entries = _list_entries(
            _list_folders_at_depth(self._spark, self._uri, 3), self._uri, recursive=True
        )
        committed_files = entries.where("is_file AND NOT contains(path, '/.draft-')")
        base_path_sql = "replace(path, '.' || coalesce(sha256_checksum, '/'), '')"
        return _with_checksum_and_size(committed_files, self._uri).selectExpr(
            f"coalesce(try_url_decode(replace({base_path_sql}, '+', '%2B')), path) AS object_path",
            "substring_index(path, '/', 1) AS source_system",
            "sha256_checksum",
        )


def _list_folders_at_depth(spark: SparkSession, uri: str, depth: int) -> DataFrame:
    """List the folders ``depth`` levels below a root. Each level is listed in parallel."""
    folders = create_local_df(spark, [("",)], "path string")
    for _ in range(depth):
        folders = repartition_for_parallelism(
            _list_entries(folders, uri).where("NOT is_file"), "path"
        )
    return folders


def _list_entries(folders: DataFrame, uri: str, recursive: bool = False) -> DataFrame:
    return _map_rows(
        folders,
        uri,
        lambda client, folder: client.entries(folder["path"], recursive),
        _ENTRY_SCHEMA,
    )


def _with_checksum_and_size(
    files: DataFrame, uri: str, name_to_load: str | None = None
) -> DataFrame:
    """Add checksum and size (null if unreadable), and content for files named ``name_to_load``."""

    def checksum_file(client: FolderClient, file: dict) -> list[dict]:
        with suppress(OSError):
            checksum, size = client.measure(path := file["path"])
            content = (
                client.read(path, 0, size)
                if path.rpartition("/")[2] == name_to_load
                else None
            )
            return [
                {
                    "sha256_checksum": checksum,
                    "file_size_bytes": size,
                    "content": content,
                }
            ]
        return [{}]

    schema_ddl = (
        f"{_ENTRY_SCHEMA}, sha256_checksum string, file_size_bytes long, content binary"
    )
    return _map_rows(
        repartition_for_parallelism(files, "path"), uri, checksum_file, schema_ddl
    )


def _map_rows(
    df: DataFrame,
    uri: str,
    func: Callable[[FolderClient, dict], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(
        partial(objects.for_each_row, uri, func, arrow_schema), schema_ddl
    )
