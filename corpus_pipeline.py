"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last returns an unmodified subset of its input rows, with
all columns preserved. Null text is treated as empty, rows without a ``doc_id`` are dropped, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from tallyhouse.llm.queries import train_quality_model
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import scratch_tables, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the labelled ones. Keep all rows if there are no labels."""
    return quality.filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping a single row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster linked by 80% five-word shingle similarity. Texts with no words are all kept."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input word count with smoothed source weights, in ``step`` and ``source_offset`` order."""
    return mixing.mix_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus-pipeline") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
