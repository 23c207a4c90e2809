"""Quality rules from tokeniser fertility.

A public tokeniser is a yardstick for text: prose in a language it knows
needs few tokens for its characters, rarely falls back to raw bytes and uses
a broad mix of tokens.  Every document is measured on three figures:

- ``chars_per_token``: characters in words for each token,
- ``byte_share``: share of tokens that are single bytes, which stand for
  characters the vocabulary lacks,
- ``token_entropy``: entropy of the document's tokens in bits, divided by the
  largest value a text of that many tokens can have (0 to 1).

Tokenisers favour some languages and the figures settle as texts get longer,
so the accepted band of each figure belongs to a group of documents: those of
one recorded language (where it is missing, of one script) and of one length
class, which doubles from class to class.  Bands are centred on the group's
median and are as wide as a multiple of its typical deviation, both taken over
all documents.  A group of few documents takes those of the nearest length classes
of its language in as well.

Plain counts of words, symbols, repeated lines and repeated word windows
come with the measurement; very short and very repetitive texts fail on
those alone.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cargolake.llm.tables import map_texts, read_corpus, settle

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "n_tokens": "long",
    "chars_per_token": "double",
    "byte_share": "double",
    "token_entropy": "double",
    "script": "string",
}
FIGURES = ("chars_per_token", "byte_share", "token_entropy")
# Least half-width of each figure's band; it keeps a very uniform group from
# rejecting documents over differences that mean nothing.
LEAST_WIDTH = {"chars_per_token": 0.05, "byte_share": 0.02, "token_entropy": 0.01}
# Documents that a band comes from, at least.
ENOUGH = 50
# Code-point ranges of the scripts that are told apart, first and last letter.
SCRIPTS = {
    "latin": (0x41, 0x24F),
    "greek": (0x370, 0x3FF),
    "cyrillic": (0x400, 0x52F),
    "hebrew": (0x590, 0x5FF),
    "arabic": (0x600, 0x77F),
    "indic": (0x900, 0xDFF),
    "thai": (0xE00, 0xE7F),
    "kana": (0x3040, 0x30FF),
    "han": (0x4E00, 0x9FFF),
    "hangul": (0xAC00, 0xD7AF),
}


def repeated_window_words(words: np.ndarray, size: int = 3) -> int:
    """Words inside any window of ``size`` words that occurs twice or more.

    ``words`` holds a number for each word, equal for equal words."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    windows = words[:n]
    for i in range(1, size):
        _, windows = np.unique(windows, return_inverse=True)
        windows = windows * (int(words.max()) + 1) + words[i : n + i]
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    inside = np.zeros(len(words), dtype=bool)
    for i in range(size):
        inside[i : n + i] |= repeated
    return int(inside.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def main_script(sample: str) -> str:
    """The script most letters of ``sample`` belong to; ``none`` without letters."""
    points = np.frombuffer(sample.encode("utf-32-le"), dtype=np.uint32)
    letters = {name: int(((points >= a) & (points <= b)).sum()) for name, (a, b) in SCRIPTS.items()}
    best = max(letters, key=letters.get)
    return best if letters[best] else "none"


class WordPieces:
    """Token ids of words, remembered between batches up to ``keep`` words.

    Pieces never span white space, so a text's tokens are those of its words.
    """

    def __init__(self, model: str, keep: int = 300_000):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=model)
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(self.processor.get_piece_size())])
        self.keep = keep
        self.forget()

    def forget(self) -> None:
        self.index: dict[bytes, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)

    def learn(self, words: set[bytes]) -> None:
        if len(self.index) > self.keep:
            self.forget()
        new = [word for word in words if word not in self.index]
        if not new:
            return
        pieces = self.processor.encode([word.decode() for word in new], num_threads=1)
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter((i for piece in pieces for i in piece), np.int32, int(lengths.sum()))
        self.ids = np.concatenate([self.ids, flat])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def tokens(self, words: np.ndarray) -> np.ndarray:
        """All token ids of the words with these index numbers, in order."""
        first, lengths = self.starts[words], self.starts[words + 1] - self.starts[words]
        ends = np.cumsum(lengths)
        return self.ids[np.arange(ends[-1]) + np.repeat(first - (ends - lengths), lengths)]


def measure_text(text: str, pieces: WordPieces) -> tuple:
    """The columns of ``MEASURES`` for one text."""
    raw = text.encode().split()
    if not raw:
        return 0, 0, sum(map(text.count, SYMBOLS)), 0, 0, 0, None, None, None, "none"
    words = np.fromiter(map(pieces.index.__getitem__, raw), np.int64, len(raw))
    word_chars = len(text) - sum(map(text.count, SPACES))
    tokens = pieces.tokens(words)
    n = len(tokens)
    if not n:  # words of characters that the tokeniser drops
        figures = None, None, None
    else:
        share = np.unique(tokens, return_counts=True)[1] / n
        entropy = float(-(share * np.log2(share)).sum()) / np.log2(n) if n > 1 else 0.0
        figures = word_chars / n, float(pieces.is_byte[tokens].mean()), float(entropy)
    return (
        len(raw),
        word_chars,
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeated_window_words(np.unique(words, return_inverse=True)[1]),
        n,
        *figures,
        main_script(text),
    )


def measure_documents(docs: DataFrame, tokenizer_model: str, keep_text: bool = False) -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` in place of its ``text``.

    Null texts count as empty.  Each text is measured whole, by one task, without
    a shuffle.
    """

    def start():
        pieces = WordPieces(tokenizer_model)

        def measure(texts: list[str]) -> list[tuple]:
            pieces.learn({word for text in texts for word in text.encode().split()})
            return [measure_text(text, pieces) for text in texts]

        return measure

    return map_texts(docs, "text", MEASURES, start, keep_text)


def band_sources(sound: DataFrame) -> DataFrame:
    """(fertility_group, language, length): the length classes whose documents make
    the bands of each group, its own and the nearest until they are ``ENOUGH``.
    Languages with fewer documents have none."""
    sizes = sound.groupBy("fertility_group", "language", "length").count()
    near = sizes.select("fertility_group", "language", F.col("length").alias("own")).join(sizes.drop("fertility_group"), "language")
    group = Window.partitionBy("fertility_group")
    nearer = group.orderBy("apart").rangeBetween(Window.unboundedPreceding, -1)
    near = near.withColumn("apart", F.abs(F.col("length") - F.col("own")))
    near = near.withColumns({"nearer": F.coalesce(F.sum("count").over(nearer), F.lit(0)), "all": F.sum("count").over(group)})
    return near.where((F.col("nearer") < ENOUGH) & (F.col("all") >= ENOUGH)).select("fertility_group", "language", "length")


def judge_fertility(measured: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, width: float = 8.0) -> DataFrame:
    """Add ``base_failed``, ``fertility_group``, ``out_of_band`` and ``kept``.

    ``measured`` comes from ``measure_documents`` and has a column ``lang``.
    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows.  Bands come
    from all documents of the group that pass those rules, and of the nearest
    length classes while these are few: median plus or minus ``width`` times the
    median deviation.  A language with fewer than ``ENOUGH`` such documents
    rejects none by its bands.
    """
    language = F.coalesce(F.concat(F.lit("lang:"), "lang"), F.concat(F.lit("script:"), "script"))
    length = F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = measured.withColumns(
        {
            "base_failed": failed,
            "fertility_group": F.concat_ws("/", language, length.cast("string")),
        }
    )
    sound = judged.where(~F.col("base_failed")).select("fertility_group", language.alias("language"), length.alias("length"), *FIGURES)
    sound = sound.drop("fertility_group").join(band_sources(sound), ["language", "length"])
    medians = sound.groupBy("fertility_group").agg(*(F.percentile_approx(c, 0.5, 1000).alias(f"{c}_mid") for c in FIGURES))
    apart = sound.join(medians, "fertility_group").groupBy("fertility_group")
    widths = apart.agg(
        *(F.percentile_approx(F.abs(F.col(c) - F.col(f"{c}_mid")), 0.5, 1000).alias(f"{c}_off") for c in FIGURES)
    )
    bands = medians.join(widths, "fertility_group")
    outside = [
        F.abs(F.col(c) - F.col(f"{c}_mid")) > F.greatest(width * F.col(f"{c}_off"), F.lit(LEAST_WIDTH[c])) for c in FIGURES
    ]
    flags = F.filter(
        F.array(*(F.when(out, F.lit(c)) for out, c in zip(outside, FIGURES))), lambda name: name.isNotNull()
    )
    return (
        judged.join(bands, "fertility_group", "left")
        .withColumn("out_of_band", flags)
        .withColumn("kept", ~F.col("base_failed") & (F.size("out_of_band") == 0))
        .drop(*(f"{c}_{end}" for c in FIGURES for end in ("mid", "off")))
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, fertility figures and verdict."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = settle(measure_documents(docs, default_tokenizer()), "quality")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    extra = ["n_tokens", *FIGURES, "fertility_group", "out_of_band"]
    return judge_fertility(measured).select("doc_id", *counts, "base_failed", "kept", *extra)
