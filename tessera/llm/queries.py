"""Queries of this package: each applies one operator to a whole table of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (language_id, line_templates, personal_data, piece_codec, shingle_join, source_mix,
                         token_counts, token_files, vector_links, vector_search, web_archive)
from tessera.session import require_checkpoint_dir, scratch_path
from tessera.sources.tables import read_source

TOKEN_LIMIT = 512


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the lines whose template recurs across documents."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents.

    ``held_out`` marks the fifth, by a checksum of the id, that is not learned from.
    """
    docs = read_source(spark, source_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"))
    model = language_id.train_language_model(docs.where(~F.col("held_out")))
    return language_id.with_language(docs.drop("lang"), model).drop("text")


def embedding_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all embeddings: cosine of 0.9 or more."""
    return vector_links.link_vectors(read_source(spark, source_dir, "embeddings"), threshold=0.9)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """A mix of half as many words again as all documents have, sources weighing 3, 1 and 2 in turn."""
    require_checkpoint_dir(spark)
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text", "source")
    mix = source_mix.mix_sources(docs, weights=[3, 1, 2], share=1.5)
    sources = spark.createDataFrame([(s, n, mix.targets[s]) for s, n in mix.sizes.items()],
                                    "source string, source_size long, target double")
    rows = mix.docs.drop("text").alias("d").join(F.broadcast(sources).alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    return rows.select("doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = read_source(spark, source_dir, "documents")
    return (token_counts.with_token_counts(docs, tokenizer("byte_bpe_50k.json"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data spans of every document."""
    docs = read_source(spark, source_dir, "documents")
    return personal_data.with_personal_data(docs, personal_data.train_field(docs))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece numbers of every document, and whether decoding restores its text."""
    return piece_codec.with_pieces(read_source(spark, source_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth."""
    return vector_search.search(read_source(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of near-duplicate documents: 85 % of four-word shingles in common."""
    return shingle_join.similar_documents(read_source(spark, source_dir, "documents"), size=4, least=85)


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page under the shared folder and list the records read back."""
    pages = read_source(spark, source_dir, "pages")
    require_checkpoint_dir(spark)
    archives = web_archive.write_archives(pages, scratch_path(spark, "archive"), web_archive.train_dictionary(pages))
    return (web_archive.read_archives(archives).drop("payload")
            .withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")}))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token numbers of every document to files under the shared folder and sum up what they hold."""
    docs = read_source(spark, source_dir, "documents")
    require_checkpoint_dir(spark)
    files = token_files.write_token_files(docs, scratch_path(spark, "tokens"), tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
