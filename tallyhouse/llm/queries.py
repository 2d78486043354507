"""Queries that apply the corpus operators to the tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    boilerplate,
    chat,
    decontamination,
    exact_dedup,
    mixing,
    near_dedup,
    quality,
    secret_scan,
    toxicity,
    warc,
)
from tallyhouse.llm.linear import LinearModel
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_work_folder

FOLDS = 5


def held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the fifth of the documents excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def train_quality_model(documents: DataFrame, labels: DataFrame) -> LinearModel:
    """Train a three-grade quality model: 0 is low quality, 1 is well-formed but toxic, 2 is well-formed and non-toxic."""
    well_formed_grade = F.when(F.col("toxic") == 1, 1).otherwise(2)
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, well_formed_grade
    )
    return quality.fit_quality(
        documents,
        labels.filter(~held_out()).select("doc_id", grade.alias("grade")),
        grades=3,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 80% Jaccard similarity on word bigrams."""
    documents = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        documents, near_dedup.SimilarityRule(shingle_words=2)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC, read the archives back, and return each page's record and payload metadata."""
    folder = new_work_folder(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    index = warc.build_page_index(warc.read_warc(spark, folder))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on the labels outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in ten or more sources."""
    return boilerplate.strip_boilerplate(read_table(spark, data_dir, "documents"))


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is predicted to be grade 1 or higher."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return quality.score_quality(documents, model).withColumn("held_out", held_out())


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling plan for a corpus-sized training stream with temperature-smoothed source weights."""
    return mixing.plan_mixture(read_table(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with token ids and a loss mask."""
    return chat.with_token_masks(
        chat.render_participant_examples(read_table(spark, data_dir, "conversations"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring differences in whitespace."""
    duplicates = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matched benchmark items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the base rules' findings."""
    scan_cache = secret_scan.BlobScanCache(spark, new_work_folder(spark, "blob-ledger"))
    scanned = scan_cache.scan(
        read_table(spark, data_dir, "documents"), keys=["doc_id"], content="text"
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )
