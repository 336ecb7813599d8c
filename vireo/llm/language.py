"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of ``ORDER``-character sequences.  All models share one
sorted array of sequence hashes per order, with one column of log probabilities per
language, so a text is looked up once for all languages.  The language with the
lowest cross-entropy per character wins; a text that fits even its best language much
worse than that language's own documents do is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.batches import bound_batches
from vireo.llm.sampling import sample_per_class
from vireo.sources.workspace import materialize

ORDER = 4
# Documents sampled per language; the models learn from four fifths of them.
DOCS_PER_LANGUAGE = 1500
# Rejection: at most this many times the excess cross-entropy that 99 % of a language's own
# documents stay under, and at most halfway from there to where those of other languages begin.
SLACK = 4.0
# A few documents may hardly differ, so this share of the usual cross-entropy is always borne.
BORNE = 1 / 3
# Below about this many characters the cross-entropy of a text is mostly chance.
SHORT = 50
UNDETERMINED = "und"

SPACE = 32
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to its lower-case letter; everything that is no letter to a space."""
    table = np.full(0x110000, SPACE, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def letters_only(text: str | None) -> np.ndarray:
    """The text's letters in lower case, runs of anything else as one space; empty without letters.

    The result starts with ``ORDER - 1`` spaces, the context of the first letter.
    """
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    if not (codes != SPACE).any():
        return codes[:0]
    keep = codes != SPACE
    keep[1:] |= codes[:-1] != SPACE
    keep[0] = codes[0] != SPACE
    return np.concatenate([np.full(ORDER - 1, SPACE, np.uint32), codes[keep]])


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` characters that ends at or after position ``ORDER - 1``."""
    n = len(codes) - ORDER + 1
    out = np.zeros(n, np.uint64)
    for i in range(ORDER - size, ORDER):
        out = out * MULTIPLIER + codes[i : i + n]
    return out


@dataclass
class LanguageModels:
    """Per order, from single characters up: sequence hashes with log probabilities, and
    context hashes with the log weight that a context leaves to the order below."""

    languages: list[str]
    sequences: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None

    def cross_entropy(self, codes: np.ndarray) -> np.ndarray:
        """Nats per character under each language's model."""
        n = len(codes) - ORDER + 1
        total = np.zeros(len(self.languages))
        at = slice(None)
        for size in range(ORDER, 0, -1):
            keys, logp = self.sequences[size - 1]
            wanted = _hashes(codes, size)[at]
            found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            missed = np.flatnonzero(keys[found] != wanted)
            # Add up all rows, then take back those that are no hits.
            total += logp.take(found, 0).sum(0, dtype=np.float64) - logp[found[missed]].sum(0, dtype=np.float64)
            if not len(missed):
                return -total / n
            at = missed if size == ORDER else at[missed]
            # A context's hash is that of the sequence before its last character.
            heads = (wanted[missed] - codes[at + ORDER - 1]) * _inverse()
            keys, weight = self.contexts[size - 1]
            found = np.minimum(np.searchsorted(keys, heads), len(keys) - 1)
            total += np.where((keys[found] == heads)[:, None], weight[found], 0).sum(0, dtype=np.float64)
        return -(total + len(at) * self.floor) / n


@lru_cache(maxsize=1)
def _inverse() -> np.uint64:
    """The number that undoes a multiplication by ``MULTIPLIER``."""
    return np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


def kneser_ney(grams: np.ndarray, counts: np.ndarray, languages: list[str]) -> LanguageModels:
    """Models from distinct ``ORDER``-character rows and their counts in each language."""
    sizes, tables = range(ORDER, 0, -1), {}
    for size in sizes:
        tables[size] = (grams, counts)
        shorter, at = np.unique(grams[:, 1:], axis=0, return_inverse=True)
        fewer = np.zeros((len(shorter), counts.shape[1]))
        np.add.at(fewer, at.ravel(), counts > 0)
        grams, counts = shorter, fewer
    characters = len(tables[1][0]) + 1
    below = np.full((1, len(languages)), 1.0 / characters)
    sequences, contexts = [], []
    for size in range(1, ORDER + 1):
        grams, counts = tables[size]
        suffix = np.unique(grams[:, 1:], axis=0, return_inverse=True)[1].ravel() if size > 1 else np.zeros(len(grams), int)
        heads, head = np.unique(grams[:, :-1], axis=0, return_inverse=True) if size > 1 else (grams[:1, :0], np.zeros(len(grams), int))
        head = head.ravel()
        seen, kinds = np.zeros((2, len(heads), len(languages)))
        np.add.at(seen, head, counts)
        np.add.at(kinds, head, counts > 0)
        once, twice = (counts == 1).sum(0), (counts == 2).sum(0)
        discount = np.where(once + twice > 0, (once + 0.5) / (once + 2 * twice + 1), 0.5)
        weight = np.where(seen > 0, discount * kinds / np.maximum(seen, 1), 1.0)
        p = np.maximum(counts - discount, 0) / np.maximum(seen[head], 1) + weight[head] * below[suffix]
        for out, rows, values in ((sequences, grams, p), (contexts, heads, weight)):
            keys = np.zeros(len(rows), np.uint64)
            for i in range(rows.shape[1]):
                keys = keys * MULTIPLIER + rows[:, i]
            order = np.argsort(keys)
            out.append((keys[order], np.log(values[order]).astype(np.float32)))
        below = p
    return LanguageModels(languages, sequences, contexts, float(-np.log(characters)))


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            codes = [c for c in map(letters_only, texts) if len(c)]
            if codes:
                rows = np.concatenate([np.lib.stride_tricks.sliding_window_view(c, ORDER) for c in codes])
                _, first, n = np.unique(np.concatenate([_hashes(c, ORDER) for c in codes]), return_index=True, return_counts=True)
                rows = rows[first]
                yield pd.DataFrame({"lang": lang, "gram": [r.tobytes().decode("utf-32-le") for r in rows], "n": n})


def fit_languages(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> LanguageModels | None:
    """Learn from ``doc_id``, ``text`` and ``lang`` of about ``per_language`` documents of each language.

    Null texts and languages are left out; without any labelled letters there is no model.
    """
    bound_batches(docs)
    rows = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull())
    sample = materialize(sample_per_class(rows, "doc_id", "lang", per_language), "language-sample")
    calibrates = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(5)) == 0
    counted = sample.where(~calibrates).select("text", "lang").mapInPandas(_count_grams, "lang string, gram string, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if table.empty:
        return None
    languages = sorted(table["lang"].unique())
    wide = table.pivot_table(index="gram", columns="lang", values="n", fill_value=0)[languages]
    grams = np.frombuffer("".join(wide.index).encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
    order = np.lexsort(grams.T[::-1])
    models = kneser_ney(grams[order], wide.to_numpy(float)[order], languages)
    learned = sample.where(~calibrates).select("doc_id").distinct()
    # The sample's size is bounded by ``per_language``, so every task can hold its ids.
    calibrate(models, rows.where(F.col("lang").isNotNull()).join(F.broadcast(learned), "doc_id", "left_anti"))
    return models


def calibrate(models: LanguageModels, docs: DataFrame) -> None:
    """Set what is usual in each language and where rejection begins, from all of ``docs``.

    A language without documents here rejects what fits it worse than chance.
    """

    @F.pandas_udf("n_letters long, entropy array<double>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        codes = [letters_only(t) for t in texts]
        return pd.DataFrame({"n_letters": [max(0, len(c) - ORDER + 1) for c in codes], "entropy": [models.cross_entropy(c) if len(c) else None for c in codes]})

    measured = docs.select("lang", measure("text").alias("_m")).select("lang", "_m.*").where("n_letters > 0")
    # Documents that fit another language better than their label tell nothing about either.
    place = F.array_position(F.array(*map(F.lit, models.languages)), F.col("lang"))
    measured = materialize(measured.where(F.array_position("entropy", F.array_min("entropy")) == place), "cross-entropies")
    own = F.element_at("entropy", place.cast("int"))
    usual = {r[0]: r[1] for r in measured.groupBy("lang").agg(F.percentile_approx(own, 0.5)).collect()}
    models.usual = np.array([usual.get(x, -models.floor) for x in models.languages])
    each = measured.select("lang", "n_letters", F.posexplode("entropy").alias("model", "entropy"))
    excess = (F.col("entropy") - F.get(F.array(*map(F.lit, models.usual.tolist())), F.col("model"))) * F.sqrt(F.col("n_letters") / (F.col("n_letters") + SHORT))
    spread = each.groupBy("lang", "model").agg(F.percentile_approx(excess, [0.01, 0.99])).collect()
    most = {models.languages[i]: high for lang, i, (_, high) in spread if models.languages[i] == lang}
    models.limit = np.zeros(len(models.languages))
    for i, x in enumerate(models.languages):
        if x in most:
            others = [low for lang, model, (low, _) in spread if model == i and lang != x]
            halfway = [(most[x] + max(most[x], low)) / 2 for low in others]
            models.limit[i] = min([max(SLACK * most[x], BORNE * models.usual[i]), *halfway])


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Add ``language``, ``confidence`` (0 to 1), ``cross_entropy``, ``n_letters`` and ``rejected``.

    Whole texts are read.  A null text or one without a letter gets the language
    ``und``, confidence 0 and is rejected, as does every text when there is no model.
    Columns of these names are replaced; all other columns and rows stay as they are.
    """
    bound_batches(docs)

    @F.pandas_udf("language string, confidence double, cross_entropy double, n_letters long, rejected boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            codes = letters_only(text)
            if models is None or not len(codes):
                out.append((UNDETERMINED, 0.0, None, 0, True))
                continue
            n = len(codes) - ORDER + 1
            entropy = models.cross_entropy(codes)
            best = int(entropy.argmin())
            share = np.exp((entropy[best] - entropy) * min(n, SHORT))
            rejected = models.limit is not None and (entropy[best] - models.usual[best]) * np.sqrt(n / (n + SHORT)) > models.limit[best]
            out.append((models.languages[best], float(1 / share.sum()), float(entropy[best]), n, bool(rejected)))
        return pd.DataFrame(out, columns=["language", "confidence", "cross_entropy", "n_letters", "rejected"])

    added = ["language", "confidence", "cross_entropy", "n_letters", "rejected"]
    return docs.withColumn("_judged", judge("text")).withColumns({c: F.col(f"_judged.{c}") for c in added}).drop("_judged")
