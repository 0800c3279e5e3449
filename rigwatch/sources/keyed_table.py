"""A Parquet table kept at one row per key and updated by merges.

Layout under ``path``::

    data/<version>-<attempt>/_bucket=<b>/part-*.parquet     rows written by one merge
    dropped/<version>-<attempt>/_bucket=<b>/part-*.parquet  keys and versions of rows that no longer count
    _manifest/<version>.json                                 bucket -> its folders

Rows are spread over ``buckets`` buckets by a hash of the key, so every copy of
a key lives in one bucket. A merge writes its batch as one more folder and
compares only keys and order with the rows stored before. Where a key was there
already, the row that lost is listed as dropped, and reading leaves it out. A bucket is
rewritten only when it has more than ``max_folders`` folders or when more than
an eighth of its rows are dropped, so what merges write grows with their batches
and not with the table. Each merge commits by writing the next manifest: a merge that
stops before that leaves unreferenced folders and no visible change, so it can simply be
run again, and merging the same batch twice yields the same rows. Nothing is
deleted or overwritten in place.

File-system calls go through Hadoop's FileSystem API, so ``path`` may be on
any store the cluster can write (HDFS, object stores, local disk).
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
VERSION = "_version"
#: Layout of the manifests and data folders.
FORMAT = 2


class _FileSystem:
    """The few Hadoop FileSystem calls the table needs."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._root = self._Path(root)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self._root
        for part in parts:
            p = self._Path(p, part)
        return p

    def exists(self, p) -> bool:
        return bool(self._fs.exists(p))

    def list_names(self, p) -> list[str]:
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def read_text(self, p) -> str:
        stream = self._fs.open(p)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_new(self, p, text: str) -> bool:
        """Create ``p`` with ``text``; False if it already exists (someone committed first)."""
        tmp = self._Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(tmp, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        return bool(self._fs.rename(tmp, p))


@dataclass(frozen=True)
class Staged:
    """A batch that is written and compared with the stored rows, but not part of the table yet."""

    base: int
    folder: str
    #: Per bucket the batch's rows, those that lose to a stored row, and the stored rows they replace.
    written: dict[str, int]
    lost: dict[str, int]
    replacing: dict[str, int]
    #: The batch's rows that will count, and the stored rows that they replace.
    added: DataFrame
    replaced: DataFrame


class KeyedTable:
    """One row per ``key``; on conflict the row with the lowest ``order`` wins."""

    #: Whether rows of one key add up (see ``_combine``) instead of replacing each other.
    adds_up = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: T.StructType,
        order: str = "src_order",
        buckets: int = 64,
        max_folders: int = 8,
    ):
        """Choose ``buckets`` for the size the table will reach, so that one bucket,
        which one task rewrites at times, stays around a gigabyte. It can't change
        later: a table with more buckets is a new one, merged from the old one's rows."""
        self.spark = spark
        self.path = path
        self.key = key
        self.order = order
        self.schema = schema
        self.buckets = buckets
        self.max_folders = max_folders
        self._fs = _FileSystem(spark, path)

    # ------------------------------------------------------------ manifests

    def _versions(self) -> list[int]:
        names = self._fs.list_names(self._fs.path("_manifest"))
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def version(self) -> int:
        """The last committed version, 0 for an empty table."""
        v = self._versions()
        return v[-1] if v else 0

    def _manifest_doc(self, version: int) -> dict:
        if version == 0:
            return {"buckets": {}, "dropped": {}, "rows": {}, "gone": {}, "meta": {}}
        text = self._fs.read_text(self._fs.path("_manifest", f"{version:012d}.json"))
        doc = json.loads(text)
        if doc.get("format") != FORMAT:
            raise ValueError(f"{self.path} has an older layout; merge its rows into a new table")
        if doc["n_buckets"] != self.buckets:
            raise ValueError(f"{self.path} has {doc['n_buckets']} buckets; with {self.buckets} its keys wouldn't be found")
        return doc

    def _manifest(self, version: int) -> dict[str, list[str]]:
        return self._manifest_doc(version)["buckets"]

    def meta(self) -> dict:
        """What the last committed merge recorded about itself (for example a batch ID)."""
        return self._manifest_doc(self.version()).get("meta", {})

    # ------------------------------------------------------------ reading

    def _bucket_of(self, c: Column) -> Column:
        """The partition to which ``repartition(buckets, key)`` brings a row."""
        return F.pmod(F.hash(c), F.lit(self.buckets))

    def _folders(self, kind: str, folders: dict[str, list[str]], schema: T.StructType) -> DataFrame:
        paths = [self._fs.path(kind, f, f"{BUCKET}={b}").toString() for b in sorted(folders, key=int) for f in folders[b]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Each path is a leaf folder, so no partition discovery spans versions.
        return self.spark.read.schema(schema).parquet(*paths)

    def _stored(self, folders: dict[str, list[str]]) -> DataFrame:
        """All rows in ``folders`` with the version that wrote them, dropped ones included."""
        return self._folders("data", folders, T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())]))

    def _without(self, rows: DataFrame, dropped: DataFrame, how: str = "left_anti") -> DataFrame:
        gone = dropped.select(F.col(self.key).alias("_gone"), F.col(VERSION).alias("_of"))
        return rows.join(gone, F.col(self.key).eqNullSafe(F.col("_gone")) & (F.col(VERSION) == F.col("_of")), how)

    def _dropped(self, folders: dict[str, list[str]]) -> DataFrame:
        fields = [self.schema[self.key], T.StructField(VERSION, T.LongType()), T.StructField("replaced", T.BooleanType())]
        return self._folders("dropped", folders, T.StructType(fields))

    def _current(self, doc: dict, wanted: set[str] | None = None) -> DataFrame:
        """The rows that count in the ``wanted`` buckets (all when None), with their versions."""

        def chosen(folders: dict[str, list[str]]) -> dict[str, list[str]]:
            return {b: f for b, f in folders.items() if wanted is None or b in wanted}

        rows, dropped = self._stored(chosen(doc["buckets"])), chosen(doc["dropped"])
        if dropped:
            rows = self._without(rows, self._dropped(dropped))
        return self._combine(rows) if self.adds_up else rows

    def read(self) -> DataFrame:
        """The committed rows of the last version."""
        return self._current(self._manifest_doc(self.version())).select(*self.schema.fieldNames())

    # ------------------------------------------------------------ merging

    def _combine(self, both: DataFrame) -> DataFrame:
        """One row per key: the one with the lowest ``order``."""
        w = Window.partitionBy(self.key).orderBy(F.col(self.order).asc_nulls_last())
        return both.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")

    def placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt to tasks as the table deals them to buckets.

        Cleaning that groups by the key, and then the merge, need not move them again.
        """
        return rows.repartition(self.buckets, self.key)

    def _write(self, rows: DataFrame, kind: str, folder: str) -> list[str]:
        """Write rows that are placed by key, and return the buckets they fall into."""
        path = self._fs.path(kind, folder)
        rows = rows.withColumn(BUCKET, self._bucket_of(F.col(self.key)))
        rows.write.mode("errorifexists").partitionBy(BUCKET).parquet(path.toString())
        return [n.split("=", 1)[1] for n in self._fs.list_names(path) if n.startswith(f"{BUCKET}=")]

    def _per_bucket(self, rows: DataFrame, condition: Column | None = None) -> dict[str, int]:
        """Rows per bucket; at most ``buckets`` numbers come to the driver."""
        rows = rows if condition is None else rows.filter(condition)
        return {str(b): n for b, n in rows.groupBy(self._bucket_of(F.col(self.key))).count().collect()}

    def stage(self, batch: DataFrame, placed: bool = False) -> Staged:
        """Write ``batch`` (in the table's schema) and find out what it changes, without changing the table.

        ``placed`` says that its rows come from ``placed``.
        """
        batch = batch.select(*self.schema.fieldNames())
        base = self.version()
        stored = self._manifest(base)
        folder = f"{base + 1:012d}-{uuid.uuid4().hex[:12]}"
        if self.adds_up:
            rows = self.placed(self._combine(batch))
        else:
            rows = self._combine(batch if placed else self.placed(batch))
        written = self._write(rows.withColumn(VERSION, F.lit(base + 1).cast("long")), "data", folder)
        new = self._stored({b: [folder] for b in written})
        counts = self._per_bucket(new)
        shared = {b: stored[b] for b in written if b in stored}
        if self.adds_up or not shared:
            return Staged(base, folder, counts, {}, {}, new, new.limit(0))

        before = self._stored(shared)
        old = before.select(F.col(self.key).alias("_key"), F.col(self.order).alias("_rank"), F.col(VERSION).alias("_of"))
        wins = F.coalesce(F.col(self.order) < F.col("_rank"), F.col(self.order).isNotNull() & F.col("_rank").isNull())
        met = new.select(self.key, self.order, VERSION).join(old, F.col(self.key).eqNullSafe(F.col("_key")))
        met = met.select(self.key, F.when(wins, F.col("_of")).otherwise(F.col(VERSION)).alias(VERSION), wins.alias("replaced"))
        found = self._write(self.placed(met).distinct(), "dropped", folder)
        dropped = self._dropped({b: [folder] for b in found})
        lost, replacing = self._per_bucket(dropped, ~F.col("replaced")), self._per_bucket(dropped, F.col("replaced"))
        added = self._without(new, dropped.filter("NOT replaced")) if lost else new
        replaced = before.limit(0)
        if replacing:
            # A row that an earlier merge had dropped can lose again, but is not replaced again.
            rows = self._current(self._manifest_doc(base), set(replacing))
            replaced = self._without(rows, dropped.filter("replaced"), "left_semi")
        return Staged(base, folder, counts, lost, replacing, added, replaced)

    def commit(self, staged: Staged, meta: dict | None = None) -> int:
        """Make a staged batch part of the table; returns the version."""
        doc, folder = self._manifest_doc(staged.base), staged.folder
        # Where every row lost, the bucket stays as it is.
        changed = {b: n for b, n in staged.written.items() if staged.lost.get(b, 0) < n}
        if not changed and not meta:
            return staged.base
        for b, n in changed.items():
            doc["buckets"].setdefault(b, []).append(folder)
            doc["rows"][b] = doc["rows"].get(b, 0) + n
            gone = staged.lost.get(b, 0) + staged.replacing.get(b, 0)
            if gone:
                doc["dropped"].setdefault(b, []).append(folder)
                doc["gone"][b] = doc["gone"].get(b, 0) + gone
        rewrite = {
            b for b in changed if len(doc["buckets"][b]) > self.max_folders or 8 * doc["gone"].get(b, 0) > doc["rows"][b]
        }
        if rewrite:
            self._write(self.placed(self._current(doc, rewrite)), "data", f"{folder}-rewritten")
            for b in rewrite:
                doc["buckets"][b] = [f"{folder}-rewritten"]
                doc["rows"][b] -= doc["gone"].pop(b, 0)
                doc["dropped"].pop(b, None)
        doc |= {"format": FORMAT, "version": staged.base + 1, "n_buckets": self.buckets, "meta": meta or {}}
        manifest = self._fs.path("_manifest", f"{staged.base + 1:012d}.json")
        if not self._fs.write_new(manifest, json.dumps(doc, sort_keys=True)):
            raise RuntimeError(f"another writer committed version {staged.base + 1} of {self.path} first")
        return staged.base + 1

    def merge(self, batch: DataFrame, meta: dict | None = None, placed: bool = False) -> int:
        """Merge ``batch`` (already in the table's schema) and commit; returns the version."""
        return self.commit(self.stage(batch, placed), meta)
