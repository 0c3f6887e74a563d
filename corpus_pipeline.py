"""Pipeline from raw documents to token numbers ready for training.

``STAGES`` are applied in order.  Each takes and returns documents (columns
``doc_id, text, lang, source, n_chars``); the last returns token numbers.
``run`` writes every stage's result as Parquet under the shared folder and
reads it back, so a stage that fails can start again from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language_id, line_templates, piece_codec, shingle_join, source_mix
from tessera.llm.queries import tokenizer
from tessera.session import scratch_path
from tessera.sources.tables import read_source

# Posterior probability from which a language counts as identified.
LEAST_LANGUAGE_SCORE = 0.5


def identified_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language can be told; the model learns from their own labels."""
    model = language_id.train_language_model(docs)
    found = language_id.with_language(docs, model)
    told = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(told).select(*docs.columns)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those that had no others go."""
    found = line_templates.drop_recurring_lines(docs)
    changed = F.col("dropped_lines") > 0
    return (found.where(~changed | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near duplicates: 80 % of five-word shingles in common.

    Of rows with the same id and text one stays.  Rows that share only the id
    are one document, and stay or go together.
    """
    classes = shingle_join.similar_documents(docs)
    extra = classes.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    # After the join, rows of an id are in one place already.
    return docs.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """As many words as before, all sources alike as far as two passes over the small ones allow.

    A document taken twice is there twice; one taken in part is there whole.
    """
    mix = source_mix.mix_sources(docs, weights=[1], share=1.0)
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return (mix.docs.where(F.col("taken") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
            .select(*docs.columns))


def token_numbers(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """SentencePiece numbers of every document."""
    return piece_codec.with_pieces(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("language identification", identified_languages),
    ("line deduplication", without_recurring_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("tokenization", token_numbers),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a source folder."""
    docs = read_source(spark, source_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
