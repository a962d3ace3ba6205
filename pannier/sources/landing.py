"""The landing directory for incoming CSV export files.

A file normally keeps its name and uses its modification time as its arrival time. An archived file's name may not be
valid on a file system, so it is restored under a hash of that name, which is used to look up its name and arrival time.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    make_valid_utf8,
    replace,
    sha2,
    substring_index,
    unix_micros,
    url_decode,
)

from pannier.functions.times import micros_to_timestamp
from pannier.operators.joins import broadcast_if_small
from pannier.settings import BATCH_BYTES
from pannier.sinks.paths import SharedPath
from pannier.sources.csv_records import parse_split_files
from pannier.sources.export import explode_records
from pannier.sources.tables import read_table


@dataclass(frozen=True)
class Landing:
    """A directory of CSV files. For restored files, `origins` is a lookup table of `file_name` and `arrived_at`."""

    folder: SharedPath
    origins: DataFrame | None = None

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, csv_dir: str | None, out_dir: str
    ) -> "Landing":
        """Use `csv_dir` if given; otherwise restore the files archived in `export_files` under `out_dir`."""
        if csv_dir is not None:
            return cls(SharedPath(spark, csv_dir))
        folder = SharedPath(spark, f"{out_dir}/landing")
        archive = read_table(spark, data_dir, "export_files")
        folder.make_folder()
        # Hadoop and Arrow use different URI schemes for S3.
        restore = partial(
            _restore_archived_files, uri=folder.uri().replace("s3a://", "s3://", 1)
        )
        archive.mapInArrow(restore, "file_name string").count()
        hashed_name = concat(sha2("file_name", 256), lit(".csv")).alias("name")
        return cls(
            folder,
            broadcast_if_small(archive.select(hashed_name, "file_name", "arrived_at")),
        )

    def read(self) -> DataFrame:
        """Read the files as text lines to pass to `records`."""
        return _with_file_metadata(
            self.folder.spark.read.text(self.folder.path, lineSep="\n")
        )

    def watch(self) -> DataFrame:
        """Stream the files as text lines. Each micro-batch contains whole files and can be passed to `records`."""
        spark = self.folder.spark
        # By default, a file stream skips files more than a week older than the newest one it has seen.
        reader = spark.readStream.options(
            maxBytesPerTrigger=BATCH_BYTES.of(spark), maxFileAge="36500d"
        )
        return _with_file_metadata(reader.text(self.folder.path, lineSep="\n"))

    def records(self, lines: DataFrame) -> DataFrame:
        """Parse text lines into CSV records within the partitions that read them."""
        name = url_decode(
            replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
        )
        parsed = parse_split_files(lines)
        if self.origins is None:
            return explode_records(
                parsed.withColumns(
                    {"file_name": name, "arrived_at": micros_to_timestamp(col("stamp"))}
                )
            )
        return explode_records(
            parsed.withColumn("name", name).join(self.origins, "name")
        )

    def hidden_files(self) -> list[str]:
        """List the CSV files that Spark skips because a leading `_` or `.` marks them as temporary."""
        return self.folder.names_matching("[_.]*.[cC][sS][vV]")


def _max_unsplit_bytes(spark: SparkSession) -> int:
    """Return the largest file size that Spark never splits, regardless of the other files in the scan."""

    def get_conf_bytes(key: str) -> int:
        number, unit = re.fullmatch(
            r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
        ).groups()
        return int(number) * 1024 ** ["", *"kmgtp"].index(unit)

    return min(
        get_conf_bytes("spark.sql.files.maxPartitionBytes"),
        get_conf_bytes("spark.sql.files.openCostInBytes"),
    )


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    # File sizes come from the listing, so a scan for split files can prune small files without opening them.
    is_large = col("_metadata.file_size") > _max_unsplit_bytes(lines.sparkSession)
    return lines.select(
        col("_metadata.file_path").alias("file"),
        unix_micros("_metadata.file_modification_time").alias("stamp"),
        col("_metadata.file_block_start").alias("piece"),
        (is_large & expr("_metadata.file_block_length < _metadata.file_size")).alias(
            "is_split"
        ),
        make_valid_utf8("value").alias("text"),
    )


def _restore_archived_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Restore archived files to `uri` via hidden temporary files, skipping any that already exist."""
    file_system, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for name, text in zip(batch["file_name"].to_pylist(), batch["csv_text"]):
            path = f"{folder}/{hashlib.sha256(name.encode()).hexdigest()}.csv"
            if not file_system.get_file_info(path).is_file:
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(text.as_py().encode())
                file_system.move(temp_path, path)
        yield batch.select(["file_name"])
