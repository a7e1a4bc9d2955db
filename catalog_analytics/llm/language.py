"""Language identification with character language models.

One interpolated Kneser-Ney model of character trigrams is learned per
language. Texts are lower-cased and every run of characters that are no letters
becomes one space. Trigrams of all training texts are counted with Spark; from
those counts follow the lower orders, as in Kneser-Ney smoothing a shorter
context counts the distinct characters around it.

The models are kept as sorted arrays of n-gram hashes with one log-probability
per language, and looked up by binary search. Every trigram that occurs is kept,
so they grow with the variety of the texts, and rare characters are known too.
The prediction is the language with the lowest cross-entropy per character.

Rejection is calibrated on all training texts: per language, the median
cross-entropy of its own texts and its 99th percentile say how far a text of
that language may lie above the median. Short texts are given more room.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .worker import keep, limit_batches

UNKNOWN = "und"
DISCOUNT = 0.75
UNSEEN = 0.01  # probability of all characters that a language's texts lack
SPACE = 32
BITS = 21  # of a code point
SLICE_CHARS = 500_000  # handled at once; arrays over them take about 100 bytes for each
CONFIDENT_CHARS = 50  # length from which more text adds no confidence
REACH = 6.0
LEAST_SPREAD = 0.25  # of cross-entropy; a few texts can be more alike than their language is


def _letters() -> np.ndarray:
    """For every code point: its lower case, or a space where it is no letter."""
    lower = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            lower[code] = ord(low) if len(low) == 1 else code
    return lower


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all trigrams, and where each text's begin. Every text is read
    with two spaces around it, so one without letters has two trigrams."""
    lower = keep("letters", _letters)
    chars = lower[np.frombuffer("  ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.concatenate([[0], np.cumsum(lengths + 2)])
    kept = np.ones(len(chars), bool)
    kept[1:] = (chars[1:] != SPACE) | (chars[:-1] != SPACE)
    kept[starts] = kept[starts + 1] = True
    places = np.concatenate([[0], np.cumsum(kept)])[starts]
    chars = chars[kept].astype(np.uint64)
    codes = (chars[:-2] << np.uint64(2 * BITS)) | (chars[1:-1] << np.uint64(BITS)) | chars[2:]
    return codes[:places[-1]], places[:-1]


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``SLICE_CHARS`` characters."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def count_trigrams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, code, n)``: how often each trigram occurs in each language.
    Rows without text or language are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for lang, group in table.groupby("lang"):
                texts = group["text"].tolist()
                for a, b in _slices(texts):
                    codes, n = np.unique(_trigrams(texts[a:b])[0], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([lang] * len(codes), pa.string()),
                                           "code": pa.array(codes.astype(np.int64)), "n": pa.array(n, pa.int64())})

    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    return rows.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModels:
    """Sorted n-gram hashes with a column of log-probabilities per language,
    from trigrams down to single characters. ``backoff`` holds what an unseen
    trigram adds to the shorter n-gram's log-probability after its context."""

    languages: list[str]
    trigrams: tuple[np.ndarray, np.ndarray]
    backoff: tuple[np.ndarray, np.ndarray]
    bigrams: tuple[np.ndarray, np.ndarray]
    characters: tuple[np.ndarray, np.ndarray]
    rare: np.ndarray
    usual: np.ndarray | None = None  # median cross-entropy of own texts, and how far nearly all stay above it at most

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.minimum(np.searchsorted(table[0], codes), len(table[0]) - 1)
        return places, table[0][places] == codes

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """One row per trigram code, one column per language."""
        places, known = self._find(self.trigrams, codes)
        found = self.trigrams[1][places]
        if not known.all():
            found[~known] = self._shorter(codes[~known])
        return found

    def _shorter(self, codes: np.ndarray) -> np.ndarray:
        pair = np.uint64((1 << 2 * BITS) - 1)
        char = np.uint64((1 << BITS) - 1)
        places, known = self._find(self.bigrams, codes & pair)
        found = self.bigrams[1][places]
        single, seen = self._find(self.characters, codes & char)
        last = np.where(seen[:, None], self.characters[1][single], self.rare)
        found = np.where(known[:, None], found, last + np.log(DISCOUNT).astype(np.float32))
        places, known = self._find(self.backoff, codes >> np.uint64(BITS))
        return found + np.where(known[:, None], self.backoff[1][places], 0)

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language, and the number of characters scored."""
        codes, starts = _trigrams(texts)
        sizes = np.diff(np.append(starts, len(codes)))
        total = np.add.reduceat(self.log_probability(codes), starts, axis=0, dtype=np.float64)
        return -total / sizes[:, None], sizes


def _kneser_ney(counts: pd.DataFrame) -> dict[str, pd.Series]:
    """Interpolated probabilities of one language from its trigram counts."""
    code, n = counts["code"].to_numpy(np.uint64), counts["n"].to_numpy(np.float64)
    low, char = np.uint64((1 << 2 * BITS) - 1), np.uint64((1 << BITS) - 1)
    pairs, before = np.unique(code & low, return_counts=True)  # distinct characters before each pair
    chars, pairs_ending = np.unique(pairs & char, return_counts=True)
    single = (1 - UNSEEN) * pd.Series(pairs_ending / len(pairs), chars) + UNSEEN / (len(chars) + 1)
    pair = pd.DataFrame({"context": pairs >> np.uint64(BITS), "before": before})
    context = pair.groupby("context")["before"].agg(["sum", "size"]).loc[pair["context"]].to_numpy()
    both = (before - DISCOUNT + DISCOUNT * context[:, 1] * single.loc[pairs & char].to_numpy()) / context[:, 0]
    bigram = pd.Series(both, pairs)
    triple = pd.DataFrame({"context": code >> np.uint64(BITS), "n": n})
    totals = triple.groupby("context")["n"].agg(["sum", "size"])
    weight = DISCOUNT * totals["size"] / totals["sum"]
    own = totals["sum"].loc[triple["context"]].to_numpy()
    trigram = pd.Series((n - DISCOUNT) / own + weight.loc[triple["context"]].to_numpy() * bigram.loc[code & low].to_numpy(), code)
    return {"trigrams": trigram, "backoff": weight, "bigrams": bigram, "characters": single}


def learn_models(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels | None:
    """Learn one model per non-NULL value of ``lang_col``.

    All rows are counted, and limits for rejection come from all labelled rows.
    One count per language and trigram reaches the driver. Without any labelled
    text there are no models.
    """
    table = count_trigrams(docs, text_col, lang_col).toPandas()
    if table.empty:
        return None
    languages = sorted(table["lang"].unique())
    parts = [_kneser_ney(table[table["lang"] == lang]) for lang in languages]
    rare = np.log([UNSEEN / (len(part["characters"]) + 1) for part in parts]).astype(np.float32)

    def merged(kind: str) -> pd.DataFrame:
        return pd.concat([np.log(part[kind]) for part in parts], axis=1).sort_index()

    def arrays(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return frame.index.to_numpy(np.uint64), frame.to_numpy(np.float32)

    models = LanguageModels(languages, *[arrays(merged(kind).fillna(0 if kind == "backoff" else np.nan))
                                         for kind in ("trigrams", "backoff", "bigrams", "characters")], rare)
    # Fill what one language lacks and another has from the next shorter n-gram.
    singles = models.characters[1]
    singles[:] = np.where(np.isnan(singles), rare, singles)
    char, low = np.uint64((1 << BITS) - 1), np.uint64((1 << 2 * BITS) - 1)
    codes, values = models.bigrams
    shorter = singles[np.searchsorted(models.characters[0], codes & char)] + np.log(DISCOUNT).astype(np.float32)
    values[:] = np.where(np.isnan(values), shorter, values)
    codes, values = models.trigrams
    values[:] = np.where(np.isnan(values), models._shorter(codes), values)
    models.usual = _calibrate(docs, models, text_col, lang_col)
    return models


def _calibrate(docs: DataFrame, models: LanguageModels, text_col: str, lang_col: str) -> np.ndarray:
    """Per language, the median cross-entropy of its texts and how far nearly
    all stay above it at most. Texts that another language's model fits better
    may be labelled wrongly and count only where a language has no others.
    Without a text with letters there is nothing to accept a text by."""
    scored = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("own"), _own_scorer(models)(text_col, lang_col).alias("found")).where("found.entropy is not null")
    percentiles = [F.percentile_approx(entropy, [0.5, 0.99]) for entropy in (
        F.when(F.col("found.fits"), F.col("found.entropy")), F.col("found.entropy"))]
    limits = {row["own"]: row["limits"] for row in scored.groupBy("own").agg(F.coalesce(*percentiles).alias("limits")).collect()}
    return np.array([[limits[lang][0], max(limits[lang][1] - limits[lang][0], LEAST_SPREAD)] if lang in limits else [-np.inf, 0]
                     for lang in models.languages])


def _own_scorer(models: LanguageModels):
    """Text and its label to (entropy, fits): the cross-entropy in the label's
    model, NULL for a text without letters, and whether no other's is lower."""
    def score(texts: pd.Series, labels: pd.Series) -> pd.DataFrame:
        values, own = texts.fillna("").tolist(), np.searchsorted(models.languages, labels.to_numpy(str))
        own = np.minimum(own, len(models.languages) - 1)
        parts = [pd.DataFrame({"entropy": [], "fits": []}).astype({"entropy": float, "fits": bool})]
        for a, b in _slices(values):
            entropy, sizes = models.cross_entropy(values[a:b])
            found = entropy[np.arange(b - a), own[a:b]]
            parts.append(pd.DataFrame({"entropy": np.where(sizes <= 2, np.nan, found), "fits": found <= entropy.min(axis=1)}))
        return pd.concat(parts)

    score.__annotations__ = {"texts": pd.Series, "labels": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(score, "entropy double, fits boolean")


def _scorer(models: LanguageModels):
    """Text to (language, score, entropy, rejected)."""
    def score(texts: pd.Series) -> pd.DataFrame:
        values = texts.fillna("").tolist()
        parts = []
        for a, b in _slices(values):
            entropy, sizes = models.cross_entropy(values[a:b])
            best = entropy.argmin(axis=1)
            lowest = entropy[np.arange(len(best)), best]
            likelihood = np.exp((lowest[:, None] - entropy) * np.minimum(sizes, CONFIDENT_CHARS)[:, None])
            silent = sizes <= 2
            found = pd.DataFrame({"language": np.where(silent, UNKNOWN, np.array(models.languages, object)[best]),
                                  "score": np.where(silent, 0, 1 / likelihood.sum(axis=1)), "entropy": lowest})
            if models.usual is not None:
                usual, spread = models.usual[best].T
                room = REACH * spread * (1 + np.sqrt(CONFIDENT_CHARS / sizes))
                found["rejected"] = silent | (lowest > usual + room)
            else:
                found["rejected"] = silent
            parts.append(found)
        return pd.concat(parts) if parts else pd.DataFrame(columns=["language", "score", "entropy", "rejected"])

    score.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(score, "language string, score double, entropy double, rejected boolean")


def identify_languages(docs: DataFrame, models: LanguageModels | None, text_col: str = "text") -> DataFrame:
    """``(row, found)`` for every row of ``docs``: the row as a struct, and
    ``language`` (``UNKNOWN`` for a text that is NULL or has no letter),
    ``score`` (its share of the likelihood among all languages, 0 if unknown),
    ``entropy`` (per character) and ``rejected``. Without models all languages
    are unknown, and only texts without a letter are rejected."""
    limit_batches(docs.sparkSession)
    if models is None:
        silent = ~F.coalesce(F.col(text_col), F.lit("")).rlike(r"\p{L}")
        nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("entropy"), silent.alias("rejected"))
        return docs.select(F.struct("*").alias("row"), nothing.alias("found"))
    return docs.select(F.struct("*").alias("row"), _scorer(models)(F.col(text_col)).alias("found"))


def keep_identified(docs: DataFrame, models: LanguageModels | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages."""
    return identify_languages(docs, models, text_col).where("not found.rejected").select("row.*")
