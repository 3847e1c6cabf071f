"""Corpus jobs: each reads a table folder, runs one operator over the whole table and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phylloscope.llm import quality_rules as rules
from phylloscope.llm import bpe, decontaminate, quality_model, secrets, sharding, similarity, substrings, toxicity
from phylloscope.llm import vector_codes, warc
from phylloscope.llm.components import write_table
from phylloscope.session import configure, fresh_dir
from phylloscope.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Place every document in one of ``shards`` equal shards by its id."""
    documents = _read(spark, tables_dir, "documents")
    body = F.coalesce("text", F.lit(""))
    placed = sharding.shard_records(documents, "doc_id", [1.0] * shards, payload={
        "size": (F.octet_length(body) + 1).cast("long"),
        "text_crc32": F.crc32(body.cast("binary")).cast("long")})
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                         "shard", "slot", "grown_shard")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the quality rules to every document."""
    return rules.quality_rules(_read(spark, tables_dir, "documents"))


def vocabulary_path() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode it again and return digests of ids and text.

    ``vocabulary`` is the path of a vocabulary file.
    """
    return bpe.round_trip_digests(_read(spark, tables_dir, "documents"),
                                  bpe.read_vocabulary(vocabulary or vocabulary_path()))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find passages of the benchmark's items in every document."""
    found = decontaminate.contamination(_read(spark, tables_dir, "documents"),
                                        _read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, learning from ``labels.quality``."""
    return quality_model.score_quality(_read(spark, tables_dir, "documents"),
                                       _read(spark, tables_dir, "labels"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from ``labels.toxic``."""
    return toxicity.score_toxicity(_read(spark, tables_dir, "documents"),
                                   _read(spark, tables_dir, "labels"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document."""
    found = secrets.find_secrets(_read(spark, tables_dir, "documents"))
    # Spans come in order of start, then kind.
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count("novel").alias("n_novel"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that are connected by links of at least 0.9 similarity."""
    return similarity.similar_documents(_read(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every page to WARC archives in ``folder`` and return what is read back from them."""
    pages = _read(spark, tables_dir, "pages")
    archives = warc.write_archives(pages, folder or fresh_dir(spark, "warc"))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).cast("long")
    return warc.read_archives(archives, payloads=False).where("kind != 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the passages of every document that an earlier document has too."""
    return substrings.without_repeats(_read(spark, tables_dir, "documents"), texts=False)


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress every vector to a code of 4 bytes, with its error and that of all vectors of its label."""
    vectors = _read(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, "
                                         "codebooks_sha256 string")
    coded = write_table(vector_codes.encode_vectors(vectors, books), "vector-codes")
    # As a table, the totals have a known size, by which Spark chooses the join.
    totals = write_table(coded.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error")),
                         "label-errors")
    return coded.join(totals, coded["label"].eqNullSafe(totals["name"])).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
