"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The features are rates over the whole text: insults, insults close to a second
person, insults spelled with look-alike characters, capitals and punctuation,
and telling words. Those are found by counting: words of any language that
labelled toxic documents use far more often than clean ones. Counts also strike
out listed insults that are harmless words in another language.

The trees learn from labelled documents, and an isotonic fit on labelled
documents that the trees have not seen turns their output into a probability.
A labelled document's telling words are always counted on other documents, so
that they tell as much there as in a new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossmark.llm.hashing import byte_table, small_batches, utf8, word_hashes
from crossmark.llm.storage import Workspace

#: English insults and slurs against a person's worth, in plain spelling.
INSULTS = """
    airhead bastard bigot bitch blockhead bonehead bozo brainless buffoon clown coward
    creep cretin degenerate dimwit disgrace disgusting dolt douche dumb dumbass dunce
    freak garbage halfwit hypocrite idiot idiotic imbecile jackass jerk liar loser
    lowlife lunatic maggot monster moron moronic nitwit numbskull parasite pathetic
    pervert psycho punk repulsive retard rubbish scum scumbag shameful sicko sleazy
    stupid swine thug trash traitor twit ugly vermin vile wacko weakling weasel wimp
    worthless
""".split()
#: Words that address a person.
SECOND_PERSON = "you your yours yourself yourselves youre u ur thou du dein dich euch tu toi te vous usted ustedes".split()
#: Characters that stand for a letter in obfuscated spelling.
LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "l"}
#: Words between an insult and the address that still count as close.
REACH = 4
FEATURES = (
    "insults", "insult_rate", "kinds", "aimed_rate", "hidden_rate", "telling", "telling_rate", "telling_kinds",
    "capital_rate", "shout_rate", "mark_rate", "symbol_rate",
)
#: Toxic documents that use a telling word, at least, and how many times as common it is in them as in clean ones.
LEAST_TOXIC, TELLING_RATIO = 3, 16
#: Parts of the labelled documents; each part's telling words are counted on the others, and part 0 calibrates.
PARTS = 4

_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
_UNMASKED = _LETTERS.copy()
_UNMASKED[[ord(c) for c in LOOK_ALIKES]] = [ord(c) for c in LOOK_ALIKES.values()]


def _hashes(words: list[str]) -> np.ndarray:
    return word_hashes(*utf8(pa.array(words)))[0]


def _per_row(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[first[1:]] - total[first[:-1]]


def _among(words: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which words are listed; a table of the hashes' low bits leaves few to look up."""
    low = np.uint64(0xFFFF)
    table = np.zeros(1 << 16, bool)
    table[listed & low] = True
    out = table[words & low]
    maybe = np.flatnonzero(out)
    out[maybe] = np.isin(words[maybe], listed)
    return out


def _distinct(row: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places of each row's different words, one for each."""
    order = np.lexsort((words, row))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(row[order]) != 0) | (words[order][1:] != words[order][:-1])
    return order[fresh]


def _kinds(row: np.ndarray, words: np.ndarray, flags: np.ndarray, rows: int) -> np.ndarray:
    which = np.flatnonzero(flags)
    return np.bincount(row[which][_distinct(row[which], words[which])], minlength=rows)


def features(texts: pa.Array, insults: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """The dense features of each text, in the order of ``FEATURES``; all 0 for an empty one.

    ``insults`` and ``telling`` are hashes of words.
    """
    raw, at = utf8(texts)
    words, first = word_hashes(raw, at, _LETTERS)
    insult, tells = _among(words, insults), _among(words, telling)
    address = _among(words, _hashes(SECOND_PERSON))
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    aimed = np.zeros(len(words), bool)
    for d in range(1, REACH + 1):
        together = row[d:] == row[:-d]
        aimed[d:] |= insult[d:] & address[:-d] & together
        aimed[:-d] |= insult[:-d] & address[d:] & together
    open_words, open_first = word_hashes(raw, at, _UNMASKED)
    hits, told = _per_row(insult, first), _per_row(tells, first)
    hidden = np.maximum(_per_row(_among(open_words, insults), open_first) - hits, 0)
    count = np.maximum(np.diff(first), 1)
    size = np.maximum(np.diff(at), 1)
    capital = (raw >= 65) & (raw <= 90)
    shout = capital.copy()
    shout[1:] &= capital[:-1]
    kinds, told_kinds = (_kinds(row, words, flags, len(at) - 1) for flags in (insult, tells))
    of_words = [hits, hits / count, kinds, _per_row(aimed, first) / count, hidden / count, told, told / count, told_kinds]
    rates = [_per_row(x, at) / size for x in (capital, shout, np.isin(raw, list(b"!?")), np.isin(raw, list(b"#$%&*@^~")))]
    return np.stack([*of_words, *rates], axis=1).astype(np.float64)


def _featured(lexicons: list[tuple[np.ndarray, np.ndarray]]):
    """``key, part, values``: the features of each text by the insults and telling words of its part."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in small_batches(batch, "text"):
                for part in pc.unique(piece.column("part")).to_pylist():
                    rows = piece.filter(pc.equal(piece.column("part"), part))
                    values = features(rows.column("text"), *lexicons[part])
                    ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES))
                    lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
                    yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("label"), rows.column("part"), lists], ["key", "label", "part", "values"])

    return scan


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different word of each document, with the document's label and part."""
    for batch in batches:
        for piece in small_batches(batch, "text"):
            words, first = word_hashes(*utf8(piece.column("text")), _LETTERS)
            row = np.repeat(np.arange(piece.num_rows), np.diff(first))
            once = _distinct(row, words)
            of = pa.array(row[once])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[once].view(np.int64)), piece.column("label").take(of), piece.column("part").take(of)],
                ["word", "label", "part"],
            )


def _lexicons(learn: DataFrame, sizes: dict[int, tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Insults and telling words for each part, counted on the other parts, and last those counted on all.

    ``sizes`` has the numbers of toxic and clean documents by part.
    """
    toxic, clean = F.col("label"), 1 - F.col("label")
    of_part = [
        F.sum(F.when(F.col("part") == k, kind).otherwise(0.0)).alias(f"{name}{k}")
        for k in range(PARTS)
        for name, kind in (("toxic", toxic), ("clean", clean))
    ]
    counts = learn.mapInArrow(_vocabulary, "word long, label double, part int").groupBy("word").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"), *of_part
    )
    listed = _hashes(INSULTS)
    tells, harmless = [], []
    for k in range(PARTS + 1):
        t, c = (F.col(n) - F.col(f"{n}{k}") if k < PARTS else F.col(n) for n in ("toxic", "clean"))
        n_toxic, n_clean = (float(sum(n[i] for part, n in sizes.items() if part != k)) for i in (0, 1))
        tells.append((t >= LEAST_TOXIC) & (t * n_clean >= TELLING_RATIO * (c + 1) * n_toxic))
        harmless.append(F.col("word").isin(listed.view(np.int64).tolist()) & (c >= 3) & (t * n_clean < 2 * c * n_toxic))
    flags = [f.alias(f"{name}_{k}") for name, group in (("tells", tells), ("harmless", harmless)) for k, f in enumerate(group)]
    found = counts.select("word", *flags).where(" or ".join(f"{n}_{k}" for n in ("tells", "harmless") for k in range(PARTS + 1))).toArrow()
    word = found.column("word").to_numpy().view(np.uint64)

    def those(name: str) -> np.ndarray:
        return word[found.column(name).to_numpy().astype(bool)]

    return [(np.setdiff1d(listed, those(f"harmless_{k}")), those(f"tells_{k}")) for k in range(PARTS + 1)]


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample: int = 20_000,
    trees: int = 20,
) -> DataFrame:
    """``key`` and a ``score`` from 0 to 1 for every document; higher means more likely toxic.

    ``labels`` holds ``key`` and a 0/1 column ``label`` of the documents to learn
    from; at most ``sample`` of them, spread over all keys, are used. Labels of
    unknown documents and null labels are ignored. Without labels of both kinds
    every score is the labels' mean, 0 without any. Null texts count as empty.
    Repeated rows get a score each.
    """
    work = Workspace(documents.sparkSession, "toxicity")
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).cast(kind).alias("key"), F.col(label).cast("double").alias("label"))
    picked = work.store(known.join(rows.select("key"), "key", "left_semi").distinct().orderBy(F.xxhash64("key"), "key").limit(sample))
    part = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(PARTS)).cast("int")
    sizes = {r["part"]: (r["toxic"], r["n"] - r["toxic"]) for r in picked.groupBy(part.alias("part")).agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect()}
    trained = [sum(n[i] for k, n in sizes.items() if k) for i in (0, 1)]
    if 0 not in sizes or min(trained) <= 0:
        n = sum(map(sum, sizes.values()))
        mean = sum(toxic for toxic, _ in sizes.values()) / n if n else 0.0
        return rows.select(F.col("key").alias(key), F.lit(mean).alias("score"))
    # repeated rows of a key count once
    learn = work.store(rows.join(F.broadcast(picked), "key").groupBy("key", "label").agg(F.min("text").alias("text")).withColumn("part", part))
    lexicons = _lexicons(learn, sizes)
    columns = f"key {kind}, label double, part int, values array<double>"
    learn = work.store(
        learn.mapInArrow(_featured(lexicons), columns).select(
            array_to_vector("values").alias("features"), "label", (F.col("part") == 0).alias("calibrate")
        )
    )
    every = rows.select("key", "text", F.lit(None).cast("double").alias("label"), F.lit(PARTS).alias("part"))
    rows = work.store(every.mapInArrow(_featured(lexicons), columns).select("key", "values"))
    booster = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, minInstancesPerNode=10, seed=1)
    model = booster.fit(learn.where(~F.col("calibrate")))

    def raw_score(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("raw", vector_to_array("probability")[1])

    curve = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        raw_score(learn.where("calibrate")).select("raw", "label")
    )
    scored = raw_score(rows.select("key", array_to_vector("values").alias("features"))).select("key", "raw")
    return curve.transform(scored).select(
        F.col("key").alias(key), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score")
    )
