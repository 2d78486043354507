"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition starts as a run of digests, and each digest hashes to a target partition. With partition
ids written in base ``fan_in``, shuffle ``n`` routes an entry by replacing digit ``n`` of its current partition
id with the same digit of its target. The paths to each target form a binomial tree, and all trees are
processed in parallel, so no level has fewer tasks than the first. Each task merges ``fan_in`` runs and emits
one entry per digest. Above the leaves, a task therefore sees at most ``fan_in`` entries per text, regardless
of the number of duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    filter_by_ids,
    select_texts,
    exclude_by_ids,
    working_tables,
)
from tallyhouse.operators.skew import salted_lookup, task_count
from tallyhouse.storage import stored


class DigestCollisionError(RuntimeError):
    """Raised when different texts share a digest and cannot be safely deduplicated."""


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, which need no rewriting."""
    return F.regexp_replace(text, r"\s{2,}|[\t-\r]", " ")


def find_exact_duplicates(documents: DataFrame, fan_in: int = 4) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 ``digest`` for each row.

    Texts are duplicates if they are identical after :func:`normalise_whitespace`; null and empty texts form one
    group. The smallest id in each group is kept. Every copy of a repeated input row counts towards its group and
    appears in the output. To detect digest collisions, each merge compares lengths and a second hash, and a final
    check compares the full texts in each group. A collision fails the job to prevent data loss.
    """
    if fan_in < 2:
        raise ValueError("A merge takes at least two runs.")
    texts = select_texts(documents)
    with working_tables(documents.sparkSession, "exact-dedup") as materialise:
        digests = materialise(_digests(texts))
        groups = materialise(merge_runs(digests, fan_in))
        members = salted_lookup(
            digests.select("doc_id", "digest"),
            groups,
            "digest",
            "group_size",
            spread_by="doc_id",
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        assignments = stored(
            members.select("doc_id", "keep_id", "group_size", is_kept, "digest")
        )
        _check_digest_collisions(texts, assignments)
    return assignments


def drop_exact_duplicates(documents: DataFrame, fan_in: int = 4) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all input columns.

    Repeated input rows are kept once. They share an id, so only these rows go through ``dropDuplicates``.
    """
    keep_counts = (
        find_exact_duplicates(documents, fan_in)
        .groupBy("doc_id")
        .agg(F.count_if("kept").alias("times_kept"))
    )
    dropped_or_repeated = stored(keep_counts.filter("times_kept != 1"))
    unique_documents = exclude_by_ids(documents, dropped_or_repeated.select("doc_id"))
    repeated_ids = dropped_or_repeated.filter("times_kept > 1").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_documents
    return unique_documents.union(
        filter_by_ids(documents, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def merge_runs(digests: DataFrame, fan_in: int) -> DataFrame:
    """Reduce ``(run, digest, witness, doc_id)`` entries to ``digest``, ``keep_id`` and ``group_size``."""
    strides = [1]
    while strides[-1] * fan_in < task_count(digests.sparkSession):
        strides.append(strides[-1] * fan_in)
    n_partitions = strides[-1] * fan_in
    target_partition = F.pmod(F.xxhash64("digest"), F.lit(n_partitions))

    def extract_digit(partition_id: Column, stride: int) -> Column:
        return F.floor(partition_id / stride) % fan_in

    runs = digests.withColumns(
        {
            "run": F.col("run") % n_partitions,
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1),
        }
    )
    for stride in strides:
        next_partition = (
            F.col("run")
            + (
                extract_digit(target_partition, stride)
                - extract_digit(F.col("run"), stride)
            )
            * stride
        )
        runs = _merged(
            runs.withColumn("run", next_partition.cast("int")).repartitionById(
                n_partitions, "run"
            )
        )
    return runs.select("digest", "keep_id", "group_size")


def _digests(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", normalise_whitespace("text")).select(
        "doc_id",
        F.spark_partition_id().alias("run"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.struct(
            F.octet_length("text").alias("length"), F.xxhash64("text").alias("checksum")
        ).alias("witness"),
    )


def _merged(runs: DataFrame) -> DataFrame:
    """Merge one tree level. Spark uses sort-based aggregation for structs, so each task emits its run in digest order."""
    collision_error = F.raise_error(
        F.concat(F.lit("Different texts have the digest "), F.hex("digest"))
    )
    return runs.groupBy("run", "digest").agg(
        F.when(F.min("witness") == F.max("witness"), F.min("keep_id"))
        .otherwise(collision_error)
        .alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min("witness").alias("witness"),
    )


def _check_digest_collisions(texts: DataFrame, assignments: DataFrame) -> None:
    """Raise if distinct texts share a digest. With partial aggregation, each task shuffles a given text only once."""
    duplicate_texts = filter_by_ids(
        texts, assignments.filter("group_size > 1").select("doc_id")
    )
    distinct_texts = duplicate_texts.groupBy(
        normalise_whitespace("text").alias("text")
    ).agg(F.min("doc_id").alias("doc_id"))
    by_digest = (
        _digests(distinct_texts)
        .groupBy("digest")
        .agg(F.count("*").alias("texts"), F.max("doc_id").alias("doc_id"))
    )
    colliding_id = by_digest.filter("texts > 1").agg(F.min("doc_id")).first()[0]
    if colliding_id is not None:
        raise DigestCollisionError(
            f"Document {colliding_id} has the digest of a different text."
        )
