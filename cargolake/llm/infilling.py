"""Fill-in-the-middle training examples from whole documents.

A text is cut at two line ends into prefix, middle and suffix, which are put
together again with the middle last, so that a model learns to fill gaps.
Which cuts and which order a document gets is drawn from its id alone: reruns
and retried tasks give the same examples.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import read_corpus, small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"

# A text is a run of lines.  The group keeps the end of each one, and the
# possessive repeats keep the matcher from storing ways back.
LINES = regex.compile(r"([^\n]*+\n|[^\n]++)*+")

ADDED = "n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class InfillRule:
    """Percentages are of documents (``infilled``) and of infilled ones (``suffix_first``)."""

    seed: int = 7
    infilled: int = 100
    suffix_first: int = 50


def draws(seed: int, doc_id: str) -> list[int]:
    """Four 32-bit numbers that depend on nothing but the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def infill(doc_id: str, text: str, rule: InfillRule) -> tuple:
    """Number of lines, form, lengths of prefix and middle, and the example."""
    ends = [0, *LINES.fullmatch(text).ends(1)]
    first, second, chosen, order = draws(rule.seed, doc_id)
    marked = any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or chosen % 100 >= rule.infilled:
        return len(ends) - 1, PLAIN, None, None, text
    a, b = sorted((ends[first % len(ends)], ends[second % len(ends)]))
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if order % 100 < rule.suffix_first:
        return len(ends) - 1, SUFFIX_FIRST, a, b - a, suffix + prefix + middle
    return len(ends) - 1, PREFIX_FIRST, a, b - a, prefix + suffix + middle


def infill_documents(docs: DataFrame, rule: InfillRule = InfillRule()) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, more) with the training example of each row.

    Adds ``n`` (lines), ``form`` (``psm``: prefix, suffix, middle; ``spm``:
    suffix first; ``plain``: the text as it is), ``prefix_chars`` and
    ``middle_chars`` (code points, null for ``plain``) and ``output``.  Texts
    that are empty or hold a marker stay plain.  A null text is an empty one, a
    null id draws like an empty one, and repeated rows get equal examples.
    Columns of ``docs`` that are named like an added one are replaced.
    """
    small_batches(docs.sparkSession)
    names = [part.split()[0] for part in ADDED.split(", ")]

    @F.pandas_udf(ADDED)
    def examples(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([infill(*row, rule) for row in zip(ids, texts)], columns=names, dtype=object)
        return found.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    key, text = F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))
    kept = docs.select(*(f"`{name}`" for name in docs.columns if name not in names), examples(key, text).alias("_example"))
    return kept.select(*(f"`{name}`" for name in kept.columns[:-1]), "_example.*")


def original_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from, put together from its marked parts."""

    def part(marker: str, following: str | None) -> Column:
        rest = F.split_part(output, F.lit(marker), F.lit(2))
        return F.split_part(rest, F.lit(following), F.lit(1)) if following else rest

    return (
        F.when(form == PREFIX_FIRST, F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE)))
        .when(form == SUFFIX_FIRST, F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document's example, with hashes of the example and
    of the text restored from it."""
    examples = infill_documents(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
