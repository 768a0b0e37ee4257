"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last return exactly the columns of `documents`. Every filtering stage drops rows with a null
`doc_id`, because they cannot be traced. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from careerlake.llm import decontamination, language, packing, quality, simhash
from careerlake.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_id, read_corpus
from careerlake.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER
from careerlake.llm.tokenizing import tokenizer_file
from careerlake.sources.inputs import spread
from careerlake.sources.scratch import (
    RollingCheckpoint,
    materialize,
    trigger_context_cleanup,
)


def _drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS).dropna(subset="doc_id")


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents against the rejected ids.

    The ids are materialized first so that Spark knows their size and can broadcast a small set
    instead of shuffling the text. The upstream broadcasts and shuffles are then released.
    """
    rejected_ids = materialize(rejected.select("doc_id"), "rejected")
    trigger_context_cleanup(docs.sparkSession)
    return docs.join(rejected_ids, "doc_id", "left_anti")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a quality model fitted on `docs`. Drop texts with no words."""
    docs = spread(_drop_null_ids(docs))
    scored = quality.with_quality_scores(docs, quality.fit_quality_model(docs))
    return scored.filter("accepted").select(*DOCUMENT_COLUMNS)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents confidently identified as one of the languages in the `documents` table.

    Texts with no letters are dropped. A null `lang` or `source` only reduces the evidence. Rows
    that share an id are all dropped if any of them is rejected.
    """
    docs = _drop_null_ids(docs)
    model = language.fit_trigram_model(read_corpus(spark, sf_dir, "documents"))
    predictions = language.identify_languages(
        language.extract_document_evidence(docs, "doc_id"), model
    )
    return _exclude_rejected(docs, predictions.filter("NOT accepted"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id, then keep the document with the smallest id in each SimHash group.

    Null and empty texts are duplicates of each other.
    """
    docs = deduplicate_by_id(_drop_null_ids(docs), "doc_id")
    groups = simhash.find_near_duplicate_groups(
        docs, simhash.SHINGLE_WORDS, simhash.HAMMING_RADIUS
    )
    return _exclude_rejected(docs, groups.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are at least 5% `benchmark` text. Null texts are kept."""
    docs = _drop_null_ids(docs)
    report = decontamination.detect_contamination(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )
    return _exclude_rejected(docs, report.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row with `packing.pack_documents`, adding a CRC32 of each segment's token ids."""
    segments = packing.pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    return segments.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", drop_junk),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`.

    Each stage's output is checkpointed as Parquet and deleted once the next stage has finished.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark, "stages")
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
