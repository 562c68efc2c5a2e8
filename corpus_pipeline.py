"""Clean a document corpus for training and turn it into tokens.

``run`` applies the stages in order.  Each takes ``(spark, docs, sf_dir)``,
with ``docs`` in the columns of ``documents`` and ``sf_dir`` the folder of
the tables, and returns what it keeps; the last returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeward.llm.decontamination import benchmark_passages, with_coverage
from lakeward.llm.exact_dedup import exact_duplicates
from lakeward.llm.jobs import fold
from lakeward.llm.near_dedup import near_duplicates
from lakeward.llm.storage import stored
from lakeward.llm.tokens import encode_texts
from lakeward.llm.toxicity import fit_toxicity, without_toxic
from lakeward.session import checkpoint_root, read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not in ``dropped``; rows with a null id stay."""
    return docs.join(stored(dropped.select("doc_id").dropna().distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    checkpoint_root(spark)
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(fold(5) != 0)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    checkpoint_root(spark)
    return _without(docs, exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    checkpoint_root(spark)
    return _without(docs, near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than one word in twenty."""
    checkpoint_root(spark)
    found = benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, with_coverage(found).filter("contaminated"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    tokens = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.select("doc_id", "n_tokens", "ids", tokens.decoded.alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
