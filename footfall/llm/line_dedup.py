"""Incremental, reversible deduplication of lines shared by many documents.

A `LineIndex` tracks exactly which documents contain each line, and how many. Lines frequent enough
to be removed are also stored in one cuckoo filter per shard. Cleaning probes the filters first, so
only the few matching lines are joined with the exact counts.

Inserting or deleting documents recounts only their lines. A line that crosses the threshold is
inserted into or deleted from its filter; a Bloom filter would not support deletion. Source texts
are never modified, so cleaning after a deletion restores lines that no longer count as duplicates.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import map_groups, make_sliced_udf
from footfall.llm.cuckoo import CuckooFilter
from footfall.llm.frames import with_struct_fields, with_doc_aggregate
from footfall.operators.joins import lookup
from footfall.sources.files import Location
from footfall.sources.scratch import materialize

# Maximum number of lines probed in one batch; larger shards are split.
PROBE_BATCH_SIZE = 1_000_000

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id long",
    "counts": "key binary, n_docs long, keeper long",
    "filters": "shard int, slots binary",
}


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds and sharding for line deduplication.

    A line of at least `least_chars` code points that occurs in at least `least_docs` documents is
    kept only in the document with the highest id.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    `shards` is the number of filters; each should hold at most a few million frequent lines.
    """

    least_chars: int = 20
    least_docs: int = 3
    shards: int = 256

    def key(self, line: bytes) -> bytes | None:
        """Return a 128-bit digest of the normalised line, or None if it is too short to remove."""
        normalised = line.strip().lower()
        if (
            len(normalised[: 4 * self.least_chars].decode(errors="replace"))
            < self.least_chars
        ):
            return None
        return blake2b(normalised, digest_size=16).digest()

    def shard(self) -> Column:
        """Return a column that assigns each row to a shard by hashing its `key`."""
        return F.pmod(F.hash("key"), F.lit(self.shards)).alias("shard")


def _split_lines(texts: pa.StringArray) -> Iterator[list[bytes]]:
    return ((text or b"").split(b"\n") for text in texts.cast(pa.binary()).to_pylist())


def _extract_line_references(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the distinct (`key`, `doc_id`) pairs for the lines in `docs`."""

    def extract_line_keys(texts: pa.StringArray) -> pa.ListArray:
        keys = [
            sorted(set(map(rule.key, lines)) - {None}) for lines in _split_lines(texts)
        ]
        return pa.array(keys, pa.list_(pa.binary()))

    keys = F.explode(make_sliced_udf(extract_line_keys, "array<binary>")("text")).alias(
        "key"
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        keys, F.col("doc_id").cast("long").alias("doc_id")
    ).distinct()


def _patch_filter(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply (`hash`, `enters`) updates to a shard's filter, yielding null `slots` on overflow."""
    rows = pa.concat_batches(list(parts))
    to_insert = sorted(rows["hash"].filter(rows["enters"]).to_pylist())
    if existing_slots := rows["slots"].drop_null().to_pylist():
        cuckoo = CuckooFilter(*existing_slots)
        for key_hash in rows["hash"].filter(pc.invert(rows["enters"])).to_pylist():
            cuckoo.delete(key_hash)
        slots = cuckoo.to_bytes() if all(map(cuckoo.insert, to_insert)) else None
    else:
        slots = CuckooFilter.holding(to_insert).to_bytes()
    yield pa.record_batch(
        {"shard": rows["shard"][:1], "slots": pa.array([slots], pa.binary())}
    )


def _update_filters(
    filters: DataFrame, changes: DataFrame, rule: LineDedupRule
) -> DataFrame:
    """Return the filters with each key in `changes` inserted or deleted based on its `n_docs`."""
    is_insert = (F.col("n_docs") >= rule.least_docs).alias("enters")
    updates = changes.select(rule.shard(), F.xxhash64("key").alias("hash"), is_insert)
    rows = updates.unionByName(filters, allowMissingColumns=True)
    return materialize(
        map_groups(rows, "shard", _patch_filter, _TABLE_SCHEMAS["filters"])
    )


def _probe_filter(lines: pa.Table, filters: pa.Table) -> pa.Table:
    if len(lines):
        cuckoo = CuckooFilter(filters["slots"][0].as_py())
        lines = lines.filter(cuckoo.contains(lines["hash"].to_numpy()))
    return lines.select(["key", "doc_id"])


@dataclass(frozen=True)
class LineIndex:
    """An immutable inverted index from lines to documents. Every update returns a new index.

    `references` has one row per line key and document. `counts` has one row per key, with its
    `n_docs` and `keeper` (the document that retains the line). `filters` has one row per shard
    that has had a frequent line. Rows with the same `doc_id` are treated as one document, and rows
    with a null id are neither counted nor cleaned.
    """

    rule: LineDedupRule
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, rule: LineDedupRule = LineDedupRule()
    ) -> "LineIndex":
        """Create an empty index."""
        return cls(
            rule,
            *(
                spark.createDataFrame([], schema).limit(0)
                for schema in _TABLE_SCHEMAS.values()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by `save`."""
        rule = LineDedupRule(
            **json.loads((Location(spark, path) / "rule.json").read_text())
        )
        tables = (
            spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{path}/{name}")
            for name in _TABLE_SCHEMAS
        )
        return cls(rule, *tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. It cannot be loaded until the write completes."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        rule_file = Location(self.counts.sparkSession, path) / "rule.json"
        rule_file.publish(json.dumps(asdict(self.rule)).encode())

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents idempotently. To replace a document's text, delete it first."""
        refs = _extract_line_references(docs, self.rule)
        return self._with(
            materialize(refs.join(self.references, refs.columns, "left_anti"))
        )

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents by `doc_id`. The `text` column is not required."""
        ids = docs.select("doc_id")
        remaining = self.references.join(ids, "doc_id", "left_anti").select(
            "key", "doc_id"
        )
        remaining = materialize(remaining)
        removed_counts = (
            self.references.join(ids, "doc_id", "left_semi").groupBy("key").count()
        )
        affected_refs = lookup(remaining, removed_counts, ["key"])
        new_keepers = affected_refs.groupBy("key").agg(F.max("doc_id").alias("heir"))
        changes = removed_counts.join(self.counts, "key").join(
            new_keepers, "key", "left"
        )
        return self._changed(
            remaining, changes, F.col("n_docs") - F.col("count"), F.col("heir")
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove frequent lines from each `text`, except in the line's `keeper` document.

        Adds `n_lines` (before removal) and `n_dropped`, replacing any columns with those names.
        Null and empty texts count as one empty line and are left unchanged. No rows are dropped.
        """
        return self._cleaned(
            docs, materialize(_extract_line_references(docs, self.rule))
        )

    def _with(self, new_refs: DataFrame) -> "LineIndex":
        added = new_refs.groupBy("key").agg(
            F.count("*").alias("added"), F.max("doc_id").alias("newest")
        )
        return self._changed(
            self.references.unionByName(new_refs),
            added.join(self.counts, "key", "left").fillna({"n_docs": 0}),
            F.col("n_docs") + F.col("added"),
            F.greatest("keeper", "newest"),
        )

    def _changed(
        self,
        references: DataFrame,
        affected_counts: DataFrame,
        n_docs: Column,
        keeper: Column,
    ) -> "LineIndex":
        """Return a new index with `n_docs` and `keeper` upserted for the affected keys."""
        columns = (
            n_docs.alias("n_docs"),
            keeper.alias("keeper"),
            F.col("n_docs").alias("before"),
        )
        changes = materialize(affected_counts.select("key", *columns))
        unchanged = self.counts.join(changes, "key", "left_anti")
        counts = unchanged.unionByName(
            changes.filter(F.col("n_docs") > 0).drop("before")
        )

        is_frequent = F.col("n_docs") >= self.rule.least_docs
        crossed_threshold = changes.filter(
            is_frequent != (F.col("before") >= self.rule.least_docs)
        )
        filters = _update_filters(self.filters, crossed_threshold, self.rule)
        overflowed = filters.filter(F.col("slots").isNull())
        if not overflowed.isEmpty():
            to_reinsert = counts.filter(is_frequent).join(
                overflowed, self.rule.shard() == overflowed["shard"], "semi"
            )
            filters = _update_filters(filters.dropna(), to_reinsert, self.rule)
        return LineIndex(self.rule, references, counts, filters)

    def _reported(self, references: DataFrame) -> DataFrame:
        """Return the references whose key matches its shard's cuckoo filter.

        A hot key, such as a line in a third of all documents, skews its shard. Large shards are
        therefore salted by document (the `lane` column), with the filter replicated to each salt.
        """
        lines = references.select(
            "*", self.rule.shard(), F.xxhash64("key").alias("hash")
        )
        batch_size = min(
            2 * references.count() // self.rule.shards + 1, PROBE_BATCH_SIZE
        )
        sizes = lines.groupBy("shard").agg(
            F.ceil(F.count("*") / batch_size).alias("lanes")
        )
        filters = materialize(self.filters.join(sizes, "shard"))
        salt_counts = F.broadcast(filters.select("shard", "lanes"))
        salted = lines.join(salt_counts, "shard").withColumn(
            "lane", F.pmod(F.xxhash64("doc_id"), "lanes")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        replicas = filters.select("shard", "slots", all_salts).toDF(
            "shard", "slots", "lane"
        )
        probes, replicas = (
            df.groupBy("shard", "lane") for df in (salted.drop("lanes"), replicas)
        )
        return probes.cogroup(replicas).applyInArrow(
            _probe_filter, _TABLE_SCHEMAS["references"]
        )

    def _cleaned(
        self, docs: DataFrame, references: DataFrame, counted: bool = True
    ) -> DataFrame:
        rule = self.rule

        def drop_lines(texts: pa.StringArray, keys: pa.ListArray) -> pa.StructArray:
            rows = []
            for lines, drop_keys in zip(_split_lines(texts), keys.to_pylist()):
                drop_keys = set(drop_keys or ())
                cleaned = (
                    [line for line in lines if rule.key(line) not in drop_keys]
                    if drop_keys
                    else lines
                )
                rows.append(
                    (b"\n".join(cleaned), len(lines), len(lines) - len(cleaned))
                )
            cleaned, *counts = map(pa.array, zip(*rows))
            cleaned = pc.if_else(texts.is_null(), None, cleaned.view(pa.string()))
            return pa.StructArray.from_arrays(
                [cleaned, *counts], ["text", "n_lines", "n_dropped"]
            )

        frequent = self.counts.filter(F.col("n_docs") >= rule.least_docs)
        duplicates = (
            self._reported(references).join(frequent, "key").filter("doc_id != keeper")
        )
        annotated, keys_col = with_doc_aggregate(
            docs, duplicates, F.collect_list("key")
        )
        clean_udf = make_sliced_udf(
            drop_lines, "text string, n_lines long, n_dropped long"
        )
        if not counted:
            return annotated.withColumn(
                "text", clean_udf("text", keys_col)["text"]
            ).drop(keys_col)
        return with_struct_fields(annotated, clean_udf("text", keys_col)).drop(keys_col)


def dedupe_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule(), counted: bool = True
) -> DataFrame:
    """Build a new index from `docs` and remove duplicate lines as in `LineIndex.clean`.

    If `counted` is false, only `text` is updated and no columns are added.
    """
    references = materialize(_extract_line_references(docs, rule))
    index = LineIndex.empty(docs.sparkSession, rule)._with(references)
    return index._cleaned(docs, references, counted)
