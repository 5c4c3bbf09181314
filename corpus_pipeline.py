"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. All stages but the
last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from footfall.llm import tables
from footfall.llm.mixing import Mixture, mix
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.packing import WINDOW, pack_pieces
from footfall.llm.quality import drop_low_quality
from footfall.llm.secret_scan import mask_secrets
from footfall.llm.tokens import tokenize_documents
from footfall.storage.scratch import materialize, work_folder

# The corpus is already deduplicated, so meet the target weights without upsampling any document.
MIXTURE = Mixture(tables.DOMAIN_WEIGHTS, budget=0.6, max_rate=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null and empty texts."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask leaked credentials and recompute `n_chars`, preserving all rows and null values."""
    masked = mask_secrets(docs, tables.fit_default_secret_forest(spark), "source")
    return masked.withColumn("n_chars", length("text").cast("bigint"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the domain weights. Duplicate rows are kept or dropped together."""
    return mix(docs, tables.fit_domain_classifier_from_labels(spark, sf_dir), MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each text, with its token `ids` and position in a sequence."""
    pieces = tokenize_documents(
        docs, tables.resolve_tokenizer_path(), WINDOW, tables.END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each stage's output as Parquet."""
    docs = tables.read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with work_folder(spark) as scratch_dir:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))
