"""Jobs that apply each corpus operator to a full table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, expr, length, lit, lower, lpad

from careerlake.llm import (
    chat,
    decontamination,
    embedding_dedup,
    language,
    packing,
    quality,
    sharding,
    simhash,
    token_files,
    url_filter,
)
from careerlake.llm.corpus import read_corpus
from careerlake.llm.tokenizing import tokenizer_file
from careerlake.sources.inputs import Inputs, spread
from careerlake.sources.scratch import scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0

URL_RULES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def packed_pieces(
    spark: SparkSession,
    inputs: Inputs,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = PACKING_END_ID,
    window: int = packing.DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into sequences, and return the position and checksum of each piece."""
    documents = spread(read_corpus(spark, inputs, "documents"))
    pieces = packing.pack_documents(
        documents, tokenizer_file(tokenizer), end_id, window
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_sequences(
    spark: SparkSession,
    inputs: Inputs,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = PACKING_END_ID,
    window: int = packing.DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents, and return the assembled sequences padded with `end_id`."""
    documents = spread(read_corpus(spark, inputs, "documents"))
    pieces = packing.pack_documents(
        documents, tokenizer_file(tokenizer), end_id, window
    )
    return packing.assemble_sequences(pieces, end_id, window)


def benchmark_overlap(
    spark: SparkSession,
    inputs: Inputs,
    width: int = decontamination.WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report each document's benchmark overlap, with a count and checksum of the matched items."""
    documents, benchmark = (
        read_corpus(spark, inputs, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(
        documents, benchmark, width, slop=slop
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', sort_array(item_ids::array<string>)), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(
    spark: SparkSession, inputs: Inputs, threshold: float = 0.5
) -> DataFrame:
    """Fit a quality model on heuristic labels for this corpus, and score every document."""
    documents = spread(read_corpus(spark, inputs, "documents").select("doc_id", "text"))
    model = quality.fit_quality_model(documents)
    return quality.with_quality_scores(documents, model, threshold).drop("text")


def token_export(
    spark: SparkSession,
    inputs: Inputs,
    folder: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to Arrow token files, and return each document's offset and checksum.

    Without a `folder`, the files are written to scratch storage and removed when the run ends.
    """
    folder = folder or scratch_path(spark, "tokens")
    documents = read_corpus(spark, inputs, "documents")
    token_files.write_token_files(documents, folder, tokenizer_file(tokenizer), end_id)
    exported = token_files.read_documents(spark, folder)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(
    spark: SparkSession,
    inputs: Inputs,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.HAMMING_RADIUS,
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    documents = spread(read_corpus(spark, inputs, "documents"))
    groups = simhash.find_near_duplicate_groups(documents, shingle_words, radius)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def chat_windows(
    spark: SparkSession, inputs: Inputs, budget: int = 1024, history: int = 256
) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return chat.format_windows(
        read_corpus(spark, inputs, "conversations"), budget, history
    )


def url_verdicts(
    spark: SparkSession, inputs: Inputs, labels: str | None = None
) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a boosted tree model.

    `labels` is the path to Parquet training data with `url` and `blocked` columns. If omitted, the
    pages are labelled by the words in their hostnames.
    """
    pages = read_corpus(spark, inputs, "pages")
    training_df = (
        spark.read.parquet(labels) if labels else url_filter.label_by_host_words(pages)
    )
    return url_filter.classify_urls(
        pages, url_filter.fit_url_model(training_df), URL_RULES
    )


def embedding_groups(
    spark: SparkSession,
    inputs: Inputs,
    threshold: float = embedding_dedup.COSINE_THRESHOLD,
) -> DataFrame:
    """Group near-duplicate embeddings within each label, and flag the one to keep per group."""
    embeddings = read_corpus(spark, inputs, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(embeddings, threshold)


def stratified_shards(
    spark: SparkSession, inputs: Inputs, shards: int = 40, seed: int = 0
) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_corpus(spark, inputs, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_stratified_shards(
        doc_metadata, shards, seed=seed
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def text_languages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Identify the language of every document and page. Each row has a `doc_id` or a `page_id`."""
    documents, pages = (
        read_corpus(spark, inputs, name) for name in ("documents", "pages")
    )
    document_key = expr("struct(doc_id, bigint(NULL) AS page_id) AS ids")
    page_key = expr("struct(bigint(NULL) AS doc_id, page_id) AS ids")
    evidence = language.extract_document_evidence(documents, document_key).union(
        language.extract_page_evidence(pages, page_key)
    )
    predictions = language.identify_languages(
        evidence, language.fit_trigram_model(documents), key="ids"
    )
    return predictions.select("ids.*", *predictions.columns[1:])
