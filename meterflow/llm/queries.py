"""Ready-made queries over a folder of training-data tables.

Each function takes a SparkSession and the folder that holds ``documents``,
``labels``, ``conversations``, ``pages`` and ``embeddings`` (one Parquet folder or file
each, named ``<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import alignment, ann, bpe, compression, extraction, language, lm, packing, pii, quality, simhash, toxicity
from meterflow.llm.batches import use_small_batches
from meterflow.llm.folds import fold
from meterflow.session import materialize
from meterflow.sources.requests import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, data_dir, "documents")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    judged = quality.ledger(_documents(spark, data_dir).select("doc_id", "text"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.rejected(quality.BASE).alias("base_failed"),
        (~quality.rejected(quality.BASE) & ~quality.rejected(quality.STANDARD)).alias("kept"),
        "failed_bits",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_documents(spark, data_dir), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang", (fold(F.col("doc_id"), 3) == 1).alias("held_out"))
    references = language.reference_words(docs.where(~F.col("held_out")), "text", "lang")
    found = docs.select("doc_id", "held_out", language.predictions(F.col("text"), references).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def tokenized_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    definition = bpe.tokenizer_from_ranks(spark, path)
    ids = _documents(spark, data_dir).select("doc_id", bpe.encoded(F.col("text"), definition).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decoded(F.col("ids"), definition).alias("decoded"))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / bpe.ID_BYTES).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(_documents(spark, data_dir), bpe.tokenizer_from_file(spark, path), size=2048)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data.

    The key comes from the setting ``meterflow.pseudonym.key``. Without it a
    fresh one is drawn, which links equal values within this run only.
    """
    new = pii.pseudonyms(F.col("text"), pseudonym_key(spark))
    return _documents(spark, data_dir).select("doc_id", new.alias("new")).select("doc_id", "new.*")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The configured secret key for pseudonyms, or a fresh one."""
    named = spark.conf.get("meterflow.pseudonym.key", None)
    return hashlib.blake2b(named.encode(), digest_size=32).digest() if named else secrets.token_bytes(32)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labelled ones."""
    docs = _documents(spark, data_dir).select("doc_id", "text", (fold(F.col("doc_id"), 3) == 1).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    grammar = toxicity.learn(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    found = docs.select("doc_id", "held_out", toxicity.scores(F.col("text"), grammar).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of them."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 7) == 2
    return lm.score(docs, learns=~held_out).withColumn("held_out", held_out)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all other vectors to every twentieth one."""
    return ann.search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as a code of 16 bytes, with its error and that of all vectors of its label."""
    coded, books = compression.compress(read_table(spark, data_dir, "embeddings"), carry=("label",))
    coded = materialize(coded)
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books and books.digest()).cast("string").alias("codebooks_sha256"),
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = bpe.tokenizer_from_file(spark, os.path.join(folder, "byte_bpe_50k.json"))
    model = alignment.read_pieces(spark, os.path.join(folder, "piece_bpe_32k.model"))
    return alignment.agreement(_documents(spark, data_dir), definition, model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    use_small_batches(spark)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = pages.select("page_id", "url", extraction.main_text(F.col("html"), extraction.learn(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
