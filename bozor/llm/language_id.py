"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit, a logistic
model over hashed letter n-grams of the whole text, predicts it. The losses of
a text's bit margins against each codeword give the nearest one; a text whose
second-nearest codeword is almost as near is flagged as ambiguous.
"""

import functools
import pickle
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.llm.shingles import mix
from bozor.llm.worker_memory import returning_memory
from bozor.sources.tables import table_path

UNDETERMINED = "und"
FEATURES = 1 << 12
#: About so many labelled documents of each language are read for training, chosen by a hash of their rows.
TRAINING_DOCUMENTS = 500
AMBIGUOUS_BELOW = 0.6
_WORDLIKE = re.compile(r"[^\W\d_]")  # letters, but also signs such as a half or a raised two
_GAP = re.compile(r"[\W\d_]+")
_PIECE = 1 << 20
_U = np.uint64


def ngram_shares(text: str | None) -> np.ndarray | None:
    """How a text's letter n-grams (one to four bytes) spread over the feature buckets; None without letters."""
    if not text or not any(found.group().isalpha() for found in _WORDLIKE.finditer(text)):
        return None
    counts = np.zeros(FEATURES)
    end = 0
    while end < len(text):  # long texts go piece by piece, cut between words
        at, gap = end, _GAP.search(text, end + _PIECE)
        end = gap.end() if gap else len(text)
        letters = f" {_GAP.sub(' ', text[at:end]).strip().lower()} ".encode("utf-8", "replace")
        codes = np.frombuffer(letters, np.uint8).astype(np.uint32)
        gram = np.zeros_like(codes)
        for n in range(4):
            gram = (gram[: codes.size - n] << np.uint32(8)) | codes[n:] if n else codes
            hashed = (gram * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(20)
            counts += np.bincount(hashed, minlength=FEATURES)
    return np.sqrt(counts / counts.sum())


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language. Few languages get every possible split, many a fixed random choice."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(1, languages - 1))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1)
    bits = int(np.ceil(10 * np.log2(languages)))
    names = np.arange(languages, dtype=_U)[:, None] * _U(1009) + np.arange(bits, dtype=_U)
    code = np.where(mix(names + _U(1)) >> _U(63), 1, -1)
    return code[:, np.abs(code.sum(0)) < languages]


class LanguageCodes:
    """One logistic classifier for each bit of the codewords."""

    def __init__(self, shares: np.ndarray, languages: list[str], rounds: int = 200, decay: float = 1e-5):
        self.languages = sorted(set(languages))
        self.code = codewords(len(self.languages))
        row = {name: i for i, name in enumerate(self.languages)}
        index = np.array([row[x] for x in languages])
        wanted = self.code[index].astype(np.float32)
        weight = (1 / len(self.languages) / np.bincount(index)[index][:, None]).astype(np.float32)  # each language counts alike
        self.weights, self.bias = np.zeros((FEATURES, self.code.shape[1]), np.float32), np.zeros(self.code.shape[1], np.float32)
        past, speed = self.weights, np.float32(20)
        for step in range(rounds):  # gradient steps with momentum
            ahead = self.weights + np.float32(step / (step + 3)) * (self.weights - past)
            slope = -weight * wanted / (1 + np.exp(wanted * (shares @ ahead + self.bias)))
            past = self.weights
            self.weights = ahead - speed * (shares.T @ slope + np.float32(decay) * ahead)
            self.bias -= slope.sum(0)

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword, and how sure it is among all of them (0 to 1)."""
        margins = shares @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(2)
        # Bits that separate two languages number about half of all; this scales their losses to one decision.
        near = np.exp((loss.min(1, keepdims=True) - loss) * 2 / self.code.shape[1])
        near = near**2
        return loss.argmin(1), near.max(1) / near.sum(1)


def train_language_codes(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageCodes | None:
    """Fit the classifiers on ``docs`` (doc_id, text, lang); None if no row has both letters and a lang.

    About ``documents`` rows of each language are used, spread evenly by a hash of the row; equal texts count once.
    Their n-gram shares, of one fixed size each, meet in one task, which sends back the classifiers alone.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    # One row per language value.
    counts = {r.lang: r["count"] for r in docs.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    if not counts:
        return None
    spot = F.pmod(F.xxhash64(F.lit(5), "doc_id", "text"), F.lit(1_000_000))
    least = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1_000_000, 1_000_000 * documents // n + 1))])
    chosen = known.where(spot < least[F.col("lang")]).select("lang", "text")

    @returning_memory
    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngram_shares(t) for t in batch["text"]]
            rows = [(lang, x.astype(np.float32).tobytes()) for lang, x in zip(batch["lang"], found, strict=True) if x is not None]
            yield pd.DataFrame(rows, columns=["lang", "shares"])

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["lang", "shares"])
        model = LanguageCodes(np.stack([np.frombuffer(x, np.float32) for x in sample["shares"]]), sample["lang"].tolist())
        return pd.DataFrame({"model": [pickle.dumps(model)]})

    sample = chosen.mapInPandas(shares, "lang string, shares binary").distinct()
    fitted = sample.groupBy().applyInPandas(fit, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else None


def identify_languages(docs: DataFrame, model: LanguageCodes | None) -> DataFrame:
    """``docs`` with lang_pred, score and ambiguous, from the whole ``text`` of every row.

    Texts that are null or hold no letter are ``und`` with score 0, as is every
    text when there is no model. The three columns replace columns of those
    names; all others pass unchanged.
    """

    own = ("lang_pred", "score", "ambiguous")
    kept = docs.drop(*own)

    def judged(texts: pd.Series) -> pd.DataFrame:
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for at in range(0, len(texts), 256):
            found = [ngram_shares(t) if model else None for t in texts.iloc[at : at + 256]]
            rows = [i for i, x in enumerate(found) if x is not None]
            if rows:
                best, sure = model.predict(np.stack([found[i] for i in rows]))
                names[[at + i for i in rows]] = [model.languages[b] for b in best]
                scores[[at + i for i in rows]] = sure
        return pd.DataFrame({"lang_pred": names, "score": scores, "ambiguous": scores < AMBIGUOUS_BELOW})

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from returning_memory(functools.partial(map, judged))(batches)

    named = kept.withColumn("_language", predict(F.col("text").cast("string")))
    return named.withColumns({c: F.col(f"_language.{c}") for c in own}).drop("_language")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every stored document. A quarter of them, set by doc_id, is held out from training."""
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = train_language_codes(docs.where(~held_out).select("doc_id", "text", "lang"))
    named = identify_languages(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
