"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and returns them with
its decisions applied.  ``run`` writes every stage's result to shared storage
before the next reads it, so a stage can be inspected and a lost executor costs
no earlier work.

Stages take any table with ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``.  Further columns come back as they were, whatever their names, and an
empty table gives an empty one.  What each stage does with null and empty texts
and with repeated rows is said there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.decontamination import mark_leaks
from cargolake.llm.fingerprints import one_of_each_group
from cargolake.llm.mixing import mixed_documents
from cargolake.llm.passages import remove_passages
from cargolake.llm.quality_rules import default_tokenizer, judge_fertility, measure_documents
from cargolake.llm.tables import read_corpus, settle


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Stage) -> Stage:
    """Let ``stage`` see further columns under neutral names, so that they can't be
    taken for its own, and name them again afterwards.

    A column that the stage adds gets ``mix_`` before its name if that is taken."""

    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        neutral = {name: name if name in DOCUMENT_COLUMNS else f"column_{i}" for i, name in enumerate(docs.columns)}
        result = stage(spark, docs.select(*(F.col(f"`{old}`").alias(new) for old, new in neutral.items())), sf_dir)
        columns = [F.col(new).alias(old) for old, new in neutral.items()]
        for added in (name for name in result.columns if name not in neutral.values()):
            name = added
            while name in neutral:
                name = f"mix_{name}"
            columns.append(F.col(added).alias(name))
        return result.select(*columns)

    return renamed


@keeps_columns
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and empty texts don't; equal
    rows share their verdict.  Few words alone are no fault: short texts are judged
    by their repetition and fertility like all others."""
    measured = settle(measure_documents(docs, default_tokenizer(), keep_text=True), "measured-documents")
    return judge_fertility(measured, min_words=1).where("kept").select(*docs.columns)


@keeps_columns
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints.  Texts without
    words, null ones included, are one group; of repeated rows one stays."""
    return one_of_each_group(docs)


@keeps_columns
def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that another has already.  Null, empty and
    short texts pass as they are; repeated rows are treated alike."""
    return remove_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@keeps_columns
def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.  Null and empty texts hold none."""
    items = read_corpus(spark, sf_dir, "benchmark").select("item_id", "text")
    return mark_leaks(docs, items).where(F.size("leaks") == 0).select(*docs.columns)


@keeps_columns
def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each with its number of ``copies``.  Texts without
    words are never taken; repeated rows are taken equally often."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("substring dedup", repeated_passages),
    ("benchmark decontamination", benchmark_leaks),
    ("mixing sources to target weights", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
