"""Keyed tables stored as Parquet, changed key by key in whole versions.

Rows lie in hash buckets of their key.  A change writes the buckets that it
touches anew, beside the old ones, and then one small file that says which
folder holds each bucket.  That file is the version: until it is in place the
table is as it was, so a job that dies at any moment loses and doubles
nothing, and readers never see half a change.

The number of buckets grows with the table, so a bucket stays near
``BUCKET_BYTES`` whatever the table's size.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweeplab.operators.ordered import null_safe_join

_BUCKET = "__bucket"
BUCKET_BYTES = 128 * 1024 * 1024
# So many versions stay readable after they have been replaced.
KEPT_VERSIONS = 2


class BucketedTable:
    """A stored table replaced per key: ``upsert`` swaps every row of the affected keys.

    One writer changes a table at a time; any number of readers may look on.
    ``buckets`` is the number to begin with.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], bucket_keys: Sequence[str] | None = None,
                 buckets: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.bucket_keys = list(bucket_keys or keys)
        self.first_buckets = buckets
        self._made: list[str] = []  # folders written through this object and not yet removed

    # --- versions ---------------------------------------------------------------------------------

    def _hadoop(self, *parts: str):
        """File system and path of something in the table's folder."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def version_numbers(self) -> list[int]:
        files, folder = self._hadoop("versions")
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit())

    def version(self, number: int | None = None) -> dict | None:
        """The current version or an earlier one: folder and bytes of every bucket, number of buckets, schema."""
        if number is None:
            numbers = self.version_numbers()
            if not numbers:
                return None
            number = numbers[-1]
        files, path = self._hadoop("versions", f"{number:012d}.json")
        stream = files.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text) | {"number": number}

    def _commit(self, number: int, version: dict) -> None:
        """Put the version's file in place under its final name only when it is complete."""
        files, unfinished = self._hadoop("versions", f"_{uuid.uuid4().hex}")
        stream = files.create(unfinished, False)
        stream.write(bytearray(json.dumps(version).encode()))
        stream.close()
        _, final = self._hadoop("versions", f"{number:012d}.json")
        if files.exists(final) or not files.rename(unfinished, final):
            raise RuntimeError(f"version {number} of {self.path} was written by another job")

    def exists(self) -> bool:
        """Whether the table was written; a first write that was interrupted doesn't count."""
        return bool(self.version_numbers())

    # --- rows -------------------------------------------------------------------------------------

    def read(self, number: int | None = None) -> DataFrame:
        """Rows of the current version, or of an earlier one that is still kept."""
        version = self.version(number)
        if version is None:
            raise ValueError(f"no table at {self.path}")
        return self._rows(version)

    def _rows(self, version: dict, buckets: set[int] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(version["schema"])
        paths = [f"{self.path}/{folder}/{_BUCKET}={b}" for b, folder in version["buckets"].items()
                 if buckets is None or int(b) in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def bucket_of(self, count: int | None = None) -> Column:
        count = count or (self.version() or {"count": self.first_buckets})["count"]
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.bucket_keys]), F.lit(count)).cast("int")

    def _touched(self, version: dict, keys: DataFrame) -> set[int]:
        return {r[0] for r in keys.select(self.bucket_of(version["count"])).distinct().collect()}

    def matching(self, keys: DataFrame) -> DataFrame | None:
        """Stored rows whose key is in ``keys``, read from their buckets alone; None without a table."""
        version = self.version()
        if version is None:
            return None
        return null_safe_join(self._rows(version, self._touched(version, keys)), keys.select(*self.keys).distinct(),
                              self.keys, "left_semi")

    def upsert(self, rows: DataFrame, affected: DataFrame | None = None) -> None:
        """Replace all stored rows whose key is in ``affected`` (default: the keys of ``rows``) by ``rows``.

        ``affected`` must carry the bucket columns as well as the key columns.
        """
        old, touched = self.version(), None
        if old is None:
            old = {"number": 0, "count": self.first_buckets, "buckets": {}, "bytes": {}, "schema": None}
        else:
            cols = list(dict.fromkeys([*self.keys, *self.bucket_keys]))
            affected = (affected if affected is not None else rows).select(*cols).distinct()
            touched = self._touched(old, affected)
            if not touched:
                return
            kept = null_safe_join(self._rows(old, touched), affected, self.keys, "left_anti")
            rows = kept.unionByName(rows.select(*kept.columns))
        version = self._replace(old, rows, touched)
        wanted = version["count"]
        while sum(version["bytes"].values()) > 2 * wanted * BUCKET_BYTES:
            wanted *= 2
        if wanted > version["count"]:
            self._replace(version | {"count": wanted}, self._rows(version), None)
        self._remove_old()

    def _replace(self, old: dict, rows: DataFrame, touched: set[int] | None) -> dict:
        """A new version with ``rows`` as the content of the ``touched`` buckets (None: of all)."""
        folder = f"rows-{uuid.uuid4().hex}"
        self._made.append(folder)
        # Rows are gathered by bucket, so that the number of files follows the amount of data.
        (rows.withColumn(_BUCKET, self.bucket_of(old["count"])).hint("rebalance", _BUCKET)
         .write.partitionBy(_BUCKET).parquet(f"{self.path}/{folder}"))
        files, path = self._hadoop(folder)
        sizes = {status.getPath().getName().partition("=")[2]: files.getContentSummary(status.getPath()).getLength()
                 for status in files.listStatus(path) if status.isDirectory()}
        left = {} if touched is None else {b: f for b, f in old["buckets"].items() if int(b) not in touched}
        version = {"count": old["count"], "buckets": left | dict.fromkeys(sizes, folder),
                   "bytes": {b: old["bytes"][b] for b in left} | sizes,
                   "schema": old["schema"] or json.loads(rows.schema.json())}
        self._commit(old["number"] + 1, version)
        return version | {"number": old["number"] + 1}

    def _remove_old(self) -> None:
        """Remove folders that this object wrote and that none of the latest versions needs."""
        needed = {f for number in self.version_numbers()[-1 - KEPT_VERSIONS:]
                  for f in self.version(number)["buckets"].values()}
        for folder in [f for f in self._made if f not in needed]:
            files, path = self._hadoop(folder)
            files.delete(path, True)
            self._made.remove(folder)
