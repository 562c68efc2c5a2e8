"""Jobs over the corpus tables: each applies one operator to every document.

All take ``(spark, root)``, with ``root`` the folder of the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.decontamination import benchmark_passages, with_coverage
from lakeward.llm.exact_dedup import exact_duplicates
from lakeward.llm.language import fit_languages, identify_languages
from lakeward.llm.language_model import score_texts
from lakeward.llm.licenses import license_notices
from lakeward.llm.manifest import dataset_manifest, proof_digest
from lakeward.llm.near_dedup import near_duplicates
from lakeward.llm.phrases import collocations
from lakeward.llm.repeated_spans import remove_repeats
from lakeward.llm.secrets import secrets_in
from lakeward.llm.tokens import encode_texts
from lakeward.llm.toxicity import fit_toxicity, score_toxicity
from lakeward.llm.vectors import nearest_vectors
from lakeward.session import checkpoint_root, read_table


def _documents(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return read_table(spark, root, "documents")


def fold(parts: int) -> Column:
    """The part from 0 to ``parts - 1`` that a document's id falls in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return exact_duplicates(_documents(spark, root))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and whether that makes it contaminated."""
    found = with_coverage(benchmark_passages(_documents(spark, root), read_table(spark, root, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "spans",
    )


def token_round_trip(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(_documents(spark, root), path).select(
        "doc_id", "n_tokens", F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, judged on shingles of four words."""
    return near_duplicates(_documents(spark, root), words=4)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; one label in five is held out from learning."""
    docs = _documents(spark, root)
    model = fit_toxicity(docs, read_table(spark, root, "labels").filter(fold(5) != 0))
    return score_toxicity(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that each document names, by phrase and by template."""
    places = F.col("places").cast("array<bigint>")
    return license_notices(_documents(spark, root)).select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every finding that may be a secret, with the probability that it is one."""
    return secrets_in(_documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; one document in four is held out from learning."""
    docs = _documents(spark, root)
    field = fit_languages(docs.filter(fold(4) != 2))
    return identify_languages(docs, field).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "n_switches"
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without the byte strings that stand earlier in the corpus."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(_documents(spark, root)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model finds each document; one document in seven is held out from learning."""
    docs = _documents(spark, root)
    return score_texts(docs, docs.filter(fold(7) != 2)).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The digest tree over all documents, checked against copies of which half lost their line breaks."""
    even = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return dataset_manifest(_documents(spark, root), found).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", "verified"
    )


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest word pairs and triples of each language."""
    return collocations(_documents(spark, root))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most similar vectors of every embedding whose id 20 divides."""
    checkpoint_root(spark)
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
