"""Versioned tables over plain Parquet.

Layout of a table at ``<path>``::

    <path>/data/write=<id>/version=<n>/[<partition>=<v>/]part-*.parquet
    <path>/_log/<first>-<last>.json      one JSON line per committed version
    <path>/_retain/<id>.json             retention marks

Every write is one Spark job into a fresh ``write=<id>`` folder, followed by
the driver writing its log file (through a temporary name and a rename).  A
version exists only once its log line does, so readers never see an
unfinished write, and a failed attempt just leaves an orphan folder that no
version points to.  Each version records its
*base*: the version where the visible history starts (an overwrite starts a
new base).  Reading as of *n* scans the versions ``base(n)..n`` of the
folders that hold them, pruned by the ``version`` partition column, with the
schema saved in version *n*'s log row.

One writer at a time is assumed; the log is small metadata read on the driver.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.sources import files

SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")

# Folders written by this process; only these may be removed by retention.
_WRITTEN_HERE: set[str] = set()


class VersionError(ValueError):
    """Raised for a version that does not exist or is no longer readable."""


@dataclass(frozen=True)
class Version:
    version: int
    base: int
    write_id: str
    schema: T.StructType
    partition_by: tuple[str, ...]
    mode: str
    tag: str | None = None


def check_version(version) -> int:
    if isinstance(version, bool) or not isinstance(version, int):
        raise ValueError(f"not a version number: {version!r}")
    if version < 0:
        raise ValueError(f"versions start at 0, not {version}")
    return version


class VersionedTable:
    """A table whose every write is a new, readable version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # ---- log -------------------------------------------------------------
    def _read_lines(self, sub: str) -> list[dict]:
        folder = f"{self.path}/{sub}"
        out = []
        for name in files.list_names(self.spark, folder):
            if name.endswith(".json") and not name.startswith("."):
                text = files.read_text(self.spark, f"{folder}/{name}")
                out.extend(json.loads(line) for line in text.splitlines() if line.strip())
        return out

    def versions(self) -> list[Version]:
        out = [
            Version(
                r["version"],
                r["base"],
                r["write_id"],
                T.StructType.fromJson(json.loads(r["schema"])),
                tuple(r.get("partition_by") or ()),
                r["mode"],
                r.get("tag"),
            )
            for r in self._read_lines("_log")
        ]
        return sorted(out, key=lambda v: v.version)

    def min_readable(self) -> int:
        return max([r["min_version"] for r in self._read_lines("_retain")], default=0)

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1].version if vs else None

    def _commit(self, entries: list[tuple]) -> None:
        first, last = entries[0][0], entries[-1][0]
        now = _dt.datetime.now().isoformat()
        keys = ["version", "base", "write_id", "schema", "partition_by", "mode"]
        lines = []
        for e in entries:
            row = dict(zip(keys, e[:6]))
            row["partition_by"] = list(row["partition_by"] or [])
            row["committed_at"] = now
            row["tag"] = e[6] if len(e) > 6 else None
            lines.append(json.dumps(row))
        files.write_text(self.spark, f"{self.path}/_log/{first:012d}-{last:012d}.json", "\n".join(lines) + "\n")

    # ---- write -----------------------------------------------------------
    def _conform(self, df: DataFrame, previous: Version | None, merge_schema: bool) -> DataFrame:
        """Match an appended frame to the table schema by name (missing columns read null)."""
        if previous is None:
            return df
        old = {f.name: f.dataType for f in previous.schema.fields}
        new = {f.name: f.dataType for f in df.schema.fields}
        added = [n for n in new if n not in old]
        if added and not merge_schema:
            raise ValueError(f"columns {added} are not in the table schema")
        changed = [n for n in new if n in old and new[n] != old[n]]
        if changed:
            raise ValueError(f"columns {changed} change type")
        cols = [
            F.col(n) if n in new else F.lit(None).cast(t).alias(n) for n, t in old.items()
        ] + [F.col(n) for n in added]
        return df.select(*cols)

    def _prepare(self, mode, partition_by):
        mode = (mode or "errorifexists").lower()
        if mode not in SAVE_MODES:
            raise ValueError(f"Unsupported save mode: {mode}")
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
        existing = self.versions()
        if existing and mode in ("error", "errorifexists"):
            raise ValueError(f"table {self.path} already exists")
        if existing and mode == "ignore":
            return None
        previous = existing[-1] if existing else None
        if previous is not None and mode == "append":
            if parts and tuple(parts) != previous.partition_by:
                raise ValueError("partition columns differ from the table's")
            parts = list(previous.partition_by)
        start = previous.version + 1 if previous else 0
        return mode, parts, previous if mode == "append" else None, start

    def _store(self, data: DataFrame, columns, schema, versions, mode, parts, previous,
               tags=None, each_overwrites: bool = False, before_commit=None,
               rows_per_file: int | None = None) -> list[int]:
        write_id = uuid.uuid4().hex
        out = f"{self.path}/data/write={write_id}"
        # Rows of one folder come together (few files per folder); the rebalance
        # hint lets adaptive execution split a folder holding a third of the rows.
        laid_out = data.select(*columns, "version")
        if rows_per_file is None:
            laid_out = laid_out.hint("rebalance", "version", *parts)
        writer = laid_out.write.option("maxRecordsPerFile", rows_per_file or 0)
        writer.partitionBy("version", *parts).parquet(out)
        _WRITTEN_HERE.add(out)
        if before_commit is not None:
            before_commit()
        base = previous.base if previous is not None else versions[0]
        tags = tags or [None] * len(versions)
        self._commit([
            (v, v if each_overwrites else base, write_id, schema.json(), parts, mode, t)
            for v, t in zip(versions, tags)
        ])
        return versions

    def write(
        self,
        df: DataFrame,
        mode: str | None = None,
        partition_by: list[str] | str | None = None,
        merge_schema: bool = False,
        tag: str | None = None,
        stop=None,
        rows_per_file: int | None = None,
    ) -> int | None:
        """Write ``df`` as the next version; returns it, or None when ``ignore`` skipped it.

        Save modes: ``append`` keeps the visible rows and adds these,
        ``overwrite`` starts a new history, ``ignore`` does nothing on an
        existing table and the default fails on one.  An append matches columns
        by name; a missing column reads null, a new one is rejected unless
        ``merge_schema``, and a changed type is rejected.  With
        ``rows_per_file`` the frame's own distribution over tasks is kept and
        no file holds more rows.
        """
        prep = self._prepare(mode, partition_by)
        if prep is None:
            return None
        mode, parts, previous, start = prep
        body = self._conform(df, previous, merge_schema)
        data = body.withColumn("version", F.lit(start).cast("long"))
        return self._store(data, body.columns, body.schema, [start], mode, parts, previous, [tag],
                           before_commit=stop, rows_per_file=rows_per_file)[0]

    def write_many(
        self,
        df: DataFrame,
        load_order: list[str],
        mode: str | None = None,
        partition_by: list[str] | str | None = None,
        merge_schema: bool = False,
        drop_keys: list[str] | None = None,
        each_overwrites: bool = False,
        keys: list[tuple] | None = None,
        tag: str | None = None,
        stop=None,
    ) -> list[int]:
        """Write each distinct ``load_order`` key of ``df`` as its own version, in key order.

        All loads are written by one Spark job and committed together, which
        equals one append per load at the cost of a single write.  With
        ``overwrite`` the first load starts a new history and the rest append.
        Columns in ``drop_keys`` are used for ordering only and not stored.
        With ``each_overwrites`` every load replaces the one before it (each
        version starts its own history).  Each version is tagged with ``tag``,
        by default its key values.  The distinct keys (one row per load) are
        collected on the driver to number the versions, unless the caller
        passes them as ``keys`` (tuples in ``load_order`` order), which spares a
        scan of ``df``; a row whose key is not among them fails the write.
        """
        prep = self._prepare(mode, partition_by)
        if prep is None:
            return []
        mode, parts, previous, start = prep
        drop = list(drop_keys or [])
        body = self._conform(df.drop(*drop), previous, merge_schema)
        key_schema = T.StructType(
            [T.StructField(k, df.schema[k].dataType) for k in load_order] + [T.StructField("version", T.LongType())]
        )
        if keys is None:
            keys = [tuple(r) for r in df.select(*load_order).distinct().collect()]
        ordered = sorted(set(keys), key=lambda t: tuple((v is not None, v) for v in t))
        rows = [(*k, start + i) for i, k in enumerate(ordered)]
        n_loads = len(rows)
        if n_loads == 0:
            return [self.write(df.drop(*drop), mode, parts or None, merge_schema)]
        tags = [tag or "/".join(str(v) for v in k) for k in ordered]
        # One row per load, already on the driver: broadcast it below a checked bound.
        side = self.spark.createDataFrame(rows, key_schema).select(
            *[F.col(k).alias(f"_key_{k}") for k in load_order], F.col("version").alias("_position")
        )
        side = F.broadcast(side) if n_loads <= 1_000_000 else side
        same_key = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in load_order]
        unknown = F.raise_error(F.lit("a row's load is not among the given keys")).cast("long")
        joined = df.join(side, same_key, "left").withColumn("version", F.coalesce("_position", unknown))
        present = set(joined.columns)
        data = joined.select(
            *[F.col(c) if c in present else F.lit(None).cast(body.schema[c].dataType).alias(c)
              for c in body.columns],
            "version",
        )
        versions = list(range(start, start + n_loads))
        return self._store(data, body.columns, body.schema, versions, mode, parts, previous,
                           tags, each_overwrites, before_commit=stop)

    # ---- read ------------------------------------------------------------
    def read(self, version: int | None = None, only: bool = False,
             with_version: bool = False) -> DataFrame:
        """The table as of ``version`` (default latest); ``only`` reads that load alone.

        ``with_version`` adds ``_version``, the version that wrote each row.
        """
        vs = self.versions()
        if not vs:
            raise VersionError(f"table {self.path} has no versions")
        v = vs[-1].version if version is None else check_version(version)
        by_id = {x.version: x for x in vs}
        if v not in by_id:
            raise VersionError(f"version {v} of {self.path} does not exist")
        if v < self.min_readable():
            raise VersionError(f"version {v} of {self.path} has expired")
        target = by_id[v]
        visible = [x for x in vs if (x.version == v if only else target.base <= x.version <= v)]
        df = self._scan(visible, target)
        return df if with_version else df.drop("_version")

    def read_each(self, tagged_as: str = "tag") -> DataFrame:
        """Every readable version's own rows, with the version's tag as column ``tagged_as``.

        For a table whose versions each start their own history this is every
        version's full content, read in one scan.
        """
        vs = [x for x in self.versions() if x.version >= self.min_readable()]
        if not vs:
            raise VersionError(f"table {self.path} has no versions")
        last = vs[-1]
        if all(x.schema == last.schema and x.partition_by == last.partition_by for x in vs):
            rows = self._scan(vs, last)
        else:
            frames = [self.read(x.version, only=True, with_version=True) for x in vs]
            rows = frames[0]
            for f in frames[1:]:
                rows = rows.unionByName(f, allowMissingColumns=True)
        tags = self.spark.createDataFrame(
            [(x.version, x.tag) for x in vs], f"_version long, {tagged_as} string"
        )
        return rows.join(F.broadcast(tags), "_version").drop("_version")

    def _scan(self, visible, target: Version, *more) -> DataFrame:
        """Rows of the ``visible`` versions with ``_version`` and ``more`` columns, in ``target``'s schema."""
        schema = target.schema
        part_fields = [schema[p] for p in target.partition_by]
        data_fields = [f for f in schema.fields if f.name not in target.partition_by]
        read_schema = T.StructType(
            data_fields
            + [T.StructField("write", T.StringType()), T.StructField("version", T.LongType())]
            + part_fields
        )
        paths = sorted({f"{self.path}/data/write={x.write_id}" for x in visible})
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", f"{self.path}/data")
            .parquet(*paths)
            .where(F.col("version").between(visible[0].version, visible[-1].version))
        )
        return df.select(*schema.names, F.col("version").alias("_version"), *more)

    def data_files(self) -> DataFrame:
        """The files that hold the latest version's rows: its partition columns, path, n_rows, n_bytes."""
        vs = self.versions()
        target = vs[-1]
        df = self._scan([x for x in vs if target.base <= x.version], target, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("n_bytes"))
        return df.groupBy(*target.partition_by, "path", "n_bytes").agg(F.count("*").alias("n_rows")).select(*target.partition_by, "path", "n_rows", "n_bytes")

    def row_counts(self) -> DataFrame:
        """Rows visible at each readable version, from one scan of per-version counts."""
        vs = self.versions()
        keep = self.min_readable()
        paths = sorted({f"{self.path}/data/write={x.write_id}" for x in vs})
        per = {
            r.version: r["count"]
            for r in self.spark.read.schema("write string, version long")
            .option("basePath", f"{self.path}/data")
            .parquet(*paths)
            .groupBy("version")
            .count()
            .collect()
        }
        rows = [
            (x.version, sum(per.get(u.version, 0) for u in vs if x.base <= u.version <= x.version))
            for x in vs
            if x.version >= keep
        ]
        return self.spark.createDataFrame(rows, "version long, n_rows long")

    # ---- retention -------------------------------------------------------
    def expire(self, keep_last: int) -> list[str]:
        """Keep only the last ``keep_last`` versions readable.

        Records the retention mark, then removes the data that only expired
        versions reach, when this process wrote it.  Returns the folders that
        are no longer needed.
        """
        vs = self.versions()
        if keep_last < 1 or not vs:
            raise ValueError("keep_last must be at least 1 on a table with versions")
        kept = vs[-keep_last:]
        min_version = kept[0].version
        files.write_text(
            self.spark, f"{self.path}/_retain/{uuid.uuid4().hex}.json",
            json.dumps({"min_version": min_version}) + "\n",
        )
        needed = set()
        for k in kept:
            needed.update(x.version for x in vs if k.base <= x.version <= k.version)
        unneeded = [
            f"{self.path}/data/write={x.write_id}/version={x.version}"
            for x in vs
            if x.version not in needed
        ]
        for folder in unneeded:
            parent = folder.rsplit("/", 1)[0]
            if parent in _WRITTEN_HERE:
                files.delete(self.spark, folder)
        return unneeded
