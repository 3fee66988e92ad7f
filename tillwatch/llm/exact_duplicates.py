"""Exact deduplication with a persistent index: one cuckoo filter per digest bucket prefilters lookups of stored texts.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is treated as empty.
"""

import math
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.functions.columns import with_columns_evaluated_once
from tillwatch.llm.cuckoo import CuckooFilter, FilterFullError
from tillwatch.llm.documents import text_or_empty
from tillwatch.operators.skew import join_lookup
from tillwatch.session import prepare_session, get_shuffle_partitions
from tillwatch.storage.scratch import Workspace, materialize, new_scratch_path
from tillwatch.storage.tables import Table, new_write_folder

_DOCUMENTS_PER_BUCKET = 500_000
_BLOOM_FILTER_WORDS = 1 << 20

_CONTENT_SCHEMA = "doc_id bigint, digest binary, content string, change int, bucket int"
_DELETION_SCHEMA = "digest binary, deleted_by int"

# Output of a per-bucket task: one row per filter hit, plus one with the serialized filter or its required capacity.
_FILTER_RESULT_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "digest": pa.binary(),
        "slots": pa.binary(),
        "needs": pa.int64(),
    }
)


def find_exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group exact duplicates by running :meth:`DigestIndex.insert` on a new index sized for ``docs``."""
    spark = docs.sparkSession
    prepare_session(spark)
    buckets = max(
        get_shuffle_partitions(spark), math.ceil(docs.count() / _DOCUMENTS_PER_BUCKET)
    )
    return DigestIndex(spark, new_scratch_path(spark, "digests"), buckets).insert(docs)


class DigestIndex:
    """An incremental index of the live (non-deleted) texts in a corpus, stored at ``path``.

    A filter miss means the text is new, so no stored text is read. A hit may be a false positive and is verified
    against the texts in its bucket. Use about one bucket per 500,000 expected documents; an existing index keeps its
    bucket count. Each change takes effect atomically when its filters are committed.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1024):
        self.spark, self.path = spark, path
        self.filters = Table(spark, f"{path}/filters", "bucket int, slots binary")
        self.buckets = self.filters.note("buckets", buckets)

    def insert(self, docs: DataFrame) -> DataFrame:
        """Add documents, and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each.

        Each duplicate group keeps the document from the earliest insert, breaking ties by lowest id, nulls last.
        Rows in the same insert with the same id and equal texts count once.
        """
        version = self.filters.note("change", 0) + 1
        folder = new_write_folder()
        folders = [*self.filters.note("content", []), folder]
        with Workspace(self.spark) as workspace:
            incoming = self._digested(docs).withColumn("change", F.lit(version))
            # Range partitioning writes few files per bucket while still spreading a text's duplicates across tasks.
            partitioned = incoming.withColumn(
                "split", F.spark_partition_id()
            ).repartitionByRange("bucket", "split")
            partitioned.drop("split").write.partitionBy("bucket").parquet(
                f"{self.path}/content/{folder}"
            )
            inserted = self._content([folder])

            filters, hits = self._admit(
                self.filters.read(), _build_probes(inserted), self._live(), workspace
            )
            candidates = workspace.store(self._with_digests(self._live(folders), hits))
            filters = self._admit_false_hits(
                filters, hits, candidates, version, self._live(folders), workspace
            )
            results = materialize(
                _resolve_duplicates(inserted, hits, candidates, version)
            )
            self.filters.replace(
                filters,
                notes={"buckets": self.buckets, "change": version, "content": folders},
            )
        return results

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``keep_id`` for rows that match a live text, without modifying the index."""
        with Workspace(self.spark) as workspace:
            return materialize(
                self._matches(docs, workspace).select(
                    "doc_id", F.col("keeper.doc_id").alias("keep_id")
                )
            )

    def delete(self, docs: DataFrame) -> None:
        """Delete these texts and all their duplicates, so they count as new again. Unknown texts are ignored."""
        version = self.filters.note("change", 0) + 1
        folder = new_write_folder()
        with Workspace(self.spark) as workspace:
            tombstones = (
                self._matches(docs, workspace)
                .select("bucket", "digest", F.lit(version).alias("deleted_by"))
                .distinct()
            )
            deleted = materialize(tombstones, f"{self.path}/deletions/{folder}")
            metadata = {
                "change": version,
                "deletions": [*self.filters.note("deletions", []), folder],
            }
            self.filters.replace(
                _apply_per_bucket(self.filters.read(), deleted, _remove), notes=metadata
            )

    def _digested(self, docs: DataFrame) -> DataFrame:
        # The pattern skips single spaces, which account for nearly all whitespace.
        content = F.regexp_replace(
            text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
        normalized = with_columns_evaluated_once(
            docs.select(F.col("doc_id").cast("long"), "text"), content=content
        )
        hashed = with_columns_evaluated_once(
            normalized.drop("text"), digest=F.unhex(F.sha2("content", 256))
        )
        return hashed.withColumn(
            "bucket", F.pmod(F.xxhash64("digest"), F.lit(self.buckets)).cast("int")
        )

    def _admit(
        self,
        filters: DataFrame,
        offers: DataFrame,
        live: DataFrame,
        workspace: Workspace,
    ) -> list[DataFrame]:
        """Probe the filters, which hold the digests in ``live``, and insert misses. Return the new filters and hits."""
        while True:
            results, overflow_count = workspace.store_counted(
                _apply_per_bucket(filters, offers, _probe_or_add), "needs IS NOT NULL"
            )
            if not overflow_count:
                return [_extract_filters(results), _extract_hits(results)]
            filters = workspace.store(_resize_full_filters(filters, results, live))

    def _admit_false_hits(
        self,
        filters: DataFrame,
        hits: DataFrame,
        candidates: DataFrame,
        version: int,
        live: DataFrame,
        workspace: Workspace,
    ) -> DataFrame:
        """Insert new digests that were false positives, so deleting a colliding digest cannot cause a false negative."""
        digest_stats = candidates.groupBy("bucket", "digest").agg(
            F.min("change").alias("since"), _capped_probe_count()
        )
        hit_counts = hits.groupBy("digest").agg(F.count("*").alias("times"))
        false_positives = digest_stats.where(F.col("since") == version).join(
            hit_counts, ["digest", "times"], "left_semi"
        )
        false_positives, false_positive_count = workspace.store_counted(false_positives)
        if not false_positive_count:
            return filters
        results = workspace.store(_apply_per_bucket(filters, false_positives, _add))
        return _resize_full_filters(_extract_filters(results), results, live)

    def _matches(self, docs: DataFrame, workspace: Workspace) -> DataFrame:
        queries = self._digested(docs)
        hits = workspace.store(
            _extract_hits(
                _apply_per_bucket(self.filters.read(), _build_probes(queries), _probe)
            )
        )
        indexed_groups = _group_duplicates(self._with_digests(self._live(), hits))
        return join_lookup(
            queries.join(hits, "digest", "left_semi"),
            indexed_groups,
            ["digest", "content"],
        )

    def _with_digests(self, content: DataFrame, hits: DataFrame) -> DataFrame:
        """Return the stored rows whose digest is in ``hits``, reading only their buckets (the bucket count is fixed).

        A fixed-size Bloom filter is broadcast first to drop most non-matching rows before the join's shuffle.
        """
        buckets = [row.bucket for row in hits.select("bucket").distinct().collect()]
        bloom_hash = F.xxhash64("digest", F.lit(1))
        word = F.pmod(bloom_hash, F.lit(_BLOOM_FILTER_WORDS))
        bit = F.shiftrightunsigned(bloom_hash, 58).cast("int")
        bit_positions = hits.select(word.alias("word"), bit.alias("bit"))
        bloom_filter = bit_positions.groupBy("word").agg(
            F.expr("bit_or(1L << bit) AS bits")
        )
        return (
            content.where(F.col("bucket").isin(buckets))
            .join(
                F.broadcast(bloom_filter),
                (word == F.col("word")) & (F.getbit("bits", bit) == 1),
                "left_semi",
            )
            .join(hits, "digest", "left_semi")
        )

    def _live(self, folders: list[str] | None = None) -> DataFrame:
        content = self._content(folders or self.filters.note("content", []))
        if not (deletions := self.filters.note("deletions")):
            return content
        deleted = self.spark.read.schema(_DELETION_SCHEMA).parquet(
            *[f"{self.path}/deletions/{d}" for d in deletions]
        )
        return content.join(
            deleted,
            (content.digest == deleted.digest) & F.expr("deleted_by > change"),
            "left_anti",
        )

    def _content(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], _CONTENT_SCHEMA)
        reader = self.spark.read.schema(_CONTENT_SCHEMA).option(
            "basePath", f"{self.path}/content"
        )
        return reader.parquet(
            *[f"{self.path}/content/{folder}" for folder in folders]
        ).drop("write")


def _capped_probe_count() -> Column:
    """Count the probes for a digest, capped at two because the second probe is guaranteed to hit."""
    return F.least(F.count("*"), F.lit(2)).alias("times")


def _build_probes(df: DataFrame) -> DataFrame:
    return df.groupBy("bucket", "digest").agg(_capped_probe_count())


def _group_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the canonical document (``keeper``) and ``group_size`` for each distinct text."""
    sort_key = F.struct("change", F.isnull("doc_id").alias("anonymous"), "doc_id")
    return candidates.groupBy("digest", "content").agg(
        F.min(sort_key).alias("keeper"), F.count_distinct(sort_key).alias("group_size")
    )


def _resolve_duplicates(
    inserted: DataFrame, hits: DataFrame, candidates: DataFrame, version: int
) -> DataFrame:
    """Assign inserted rows to duplicate groups. Filter misses are singletons, and hits are grouped by text."""
    singletons = inserted.join(hits, "digest", "left_anti").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    )
    is_canonical = (F.col("keeper.change") == version) & F.col(
        "keeper.doc_id"
    ).eqNullSafe(F.col("doc_id"))
    verified = join_lookup(
        candidates.where(F.col("change") == version),
        _group_duplicates(candidates),
        ["digest", "content"],
    ).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        is_canonical.alias("kept"),
        "digest",
    )
    return (
        singletons.unionByName(verified.distinct())
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .drop("digest")
    )


def _apply_per_bucket(
    filters: DataFrame, digests: DataFrame, func: Callable
) -> DataFrame:
    cogrouped = filters.groupBy("bucket").cogroup(digests.groupBy("bucket"))
    return cogrouped.applyInArrow(func, from_arrow_schema(_FILTER_RESULT_SCHEMA))


def _extract_filters(results: DataFrame) -> DataFrame:
    return results.where("slots IS NOT NULL").select("bucket", "slots")


def _extract_hits(results: DataFrame) -> DataFrame:
    return results.where("digest IS NOT NULL").select("bucket", "digest")


def _resize_full_filters(
    filters: DataFrame, results: DataFrame, live: DataFrame
) -> DataFrame:
    """Rebuild overflowed filters with more capacity from the digests stored in their buckets."""
    full = results.where("needs IS NOT NULL").select("bucket", "needs")
    stored = (
        live.join(full, "bucket", "left_semi").select("bucket", "digest").distinct()
    )
    return filters.join(full, "bucket", "left_anti").unionByName(
        _extract_filters(_apply_per_bucket(full, stored, _rebuild))
    )


def _build_filter_result(
    key: tuple, hits: Iterable[bytes] = (), **filter_fields
) -> pa.Table:
    bucket = {"bucket": key[0].as_py()}
    return pa.Table.from_pylist(
        [bucket | filter_fields, *(bucket | {"digest": digest} for digest in hits)],
        _FILTER_RESULT_SCHEMA,
    )


def _load_or_create_filter(stored: pa.Table, expected_count: int = 0) -> CuckooFilter:
    return (
        CuckooFilter(stored["slots"][0].as_py())
        if len(stored)
        else CuckooFilter.holding([], expected_count * 5 // 4)
    )


def _probe_or_add(key: tuple, stored: pa.Table, offers: pa.Table) -> pa.Table:
    cuckoo = _load_or_create_filter(stored, len(offers))
    hits = []
    try:
        for digest, probe_count in sorted(
            zip(offers["digest"].to_pylist(), offers["times"].to_pylist())
        ):
            for _ in range(probe_count):
                if digest in cuckoo:
                    hits.append(digest)
                else:
                    cuckoo.add(digest)
    except FilterFullError:
        return _build_filter_result(
            key, needs=cuckoo.capacity + max(cuckoo.capacity, len(offers))
        )
    return _build_filter_result(key, hits, slots=bytes(cuckoo))


def _probe(key: tuple, stored: pa.Table, offers: pa.Table) -> pa.Table:
    cuckoo = _load_or_create_filter(stored)
    return _build_filter_result(
        key, [digest for digest in offers["digest"].to_pylist() if digest in cuckoo]
    )


def _add(key: tuple, stored: pa.Table, digests: pa.Table) -> pa.Table:
    cuckoo = _load_or_create_filter(stored)
    try:
        for digest in digests["digest"].to_pylist():
            cuckoo.add(digest)
    except FilterFullError:
        return _build_filter_result(key, needs=2 * cuckoo.capacity)
    return _build_filter_result(key, slots=bytes(cuckoo))


def _remove(key: tuple, stored: pa.Table, digests: pa.Table) -> pa.Table:
    cuckoo = _load_or_create_filter(stored)
    for digest in digests["digest"].to_pylist():
        cuckoo.remove(digest)
    return _build_filter_result(key, slots=bytes(cuckoo))


def _rebuild(key: tuple, full: pa.Table, digests: pa.Table) -> pa.Table:
    return _build_filter_result(
        key,
        slots=bytes(
            CuckooFilter.holding(
                digests["digest"].to_pylist(), full["needs"][0].as_py()
            )
        ),
    )
