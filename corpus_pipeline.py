"""From raw documents to training tokens.

Five stages, each of which reads what the one before it wrote:

1. toxicity: documents that score as toxic go.
2. exact copies: one document of each text stays.
3. near copies: one document of each group of similar texts stays.
4. source mix: documents are repeated or left out so that sources reach their target weights.
5. tokens: every document is encoded with the word-level vocabulary.

All but the last keep the columns of ``documents``. A stage that is stopped can
be started again from the output of the one before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacepark.llm import bpe, exact_dedup, jaccard_join, mixing, toxicity
from pacepark.llm.common import written
from pacepark.session import new_work_dir
from pacepark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold, learnt from the labelled ones among them."""
    return toxicity.without_toxic(docs, toxicity.learnt_from_labels(spark, sf_dir, docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text: the longest original, then the smallest id."""
    index = exact_dedup.open_index(spark, f"{new_work_dir(spark, 'digest-index')}/index")
    return exact_dedup.without_copies(docs, exact_dedup.deduplicate(docs, index))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of similar texts: the one with the smallest id."""
    groups = jaccard_join.similar_groups(docs)
    others = groups.where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mixing.repeated(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, in a column token_ids."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run_stages(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Name and output of each stage, written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one wrote."""
    *_, (_, docs) = run_stages(spark, sf_dir)
    return docs


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, with the rows and the different documents that each one keeps.

    The source mix repeats documents, so from there on rows and documents differ.
    """
    steps = [("documents", read_table(spark, sf_dir, "documents")), *run_stages(spark, sf_dir)]
    counts = [
        docs.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("documents")).select(
            F.lit(number).alias("step"), F.lit(name).alias("stage"), "rows", "documents"
        )
        for number, (name, docs) in enumerate(steps)
    ]
    return reduce(DataFrame.unionByName, counts)
