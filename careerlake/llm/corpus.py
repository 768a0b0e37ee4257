"""Corpus table access and column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from careerlake.sources.inputs import Inputs, table_path
from careerlake.sources.scratch import materialize

TABLES = ("documents", "benchmark", "pages", "embeddings", "conversations")
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)(?:\?([^#]*+))?"


def read_corpus(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    return spark.read.parquet(table_path(inputs, table))


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null `key`, and keep the minimum row (compared column by column) per key.

    Duplicates are detected on the key column alone, so full rows are not shuffled if there are none.
    """
    df = df.dropna(subset=key)
    duplicate_ids = materialize(
        df.groupBy(key).count().filter("count > 1").select(key), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return df
    duplicate_groups = df.join(duplicate_ids, key, "semi").groupBy(key)
    deduplicated = duplicate_groups.agg(
        F.min(struct(*df.columns)).alias("least")
    ).select("least.*")
    return deduplicated.unionByName(df.join(duplicate_ids, key, "anti"))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII strings use the much cheaper `lower`."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random value in [0, 1) that is stable across retries and reruns."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if absent."""
    return _extract_url_part(url, 2)


def url_query(url: Column | str) -> Column:
    """Extract the query string, from the `?` after the path up to `#`. Empty if absent."""
    return _extract_url_part(url, 3)


def host_suffix(host: Column | str, n_labels: int = 1) -> Column:
    """Return the last `n_labels` labels of a hostname, without the port or trailing dot."""
    return substring_index(
        regexp_replace(host, r"\.?(?::[0-9]*+)?\z", ""), ".", -n_labels
    )
