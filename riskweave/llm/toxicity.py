"""Toxicity of documents by a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into symbols.  Five transducers then
rewrite the symbols one after another; composed, they are a single machine that
gives a clause its weight:

- threats: an intention, a violent verb and a person ("will kill you"), or what
  is dear to the person ("burn your house"), in either order of words
- targets: an insult counts more in a clause that speaks of a person
- negation: weakens what follows within three words
- reported speech: weakens the rest of its clause
- insults: weighs the insults and threats that are left

A violent verb without a person weighs nothing, however often it is repeated.
Insults and their weights are learned from labelled documents, as whole words
and as word beginnings; the other word lists are given here.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.transducers import Transducer, compose, transducer

#: Labelled documents that the grammar is fitted on at most.
SAMPLE_DOCS = 12_000
#: An insult stands after so many different words in toxic documents, and is so
#: much likelier there than elsewhere (natural logarithm).
LEAST_CONTEXTS, LEAST_WEIGHT = 8, 3.0
BEGINNINGS = range(4, 8)

#: Words of each class, in English, German, French and Spanish.
CLASSES = {
    "negation": "not no never neither nor cannot nicht kein keine keinen nie ne pas jamais ni nunca tampoco",
    "report": "said says wrote writes called reported quoted alleged sagte sagt schrieb nannte dit écrit rapporte dijo dice escribió",
    "intent": "will ll shall gonna going want wanna werde werden wollen vais allons veux voy vamos quiero queremos",
    "violent": (
        "kill murder hurt hang shoot stab burn destroy töten umbringen erschießen verletzen verbrennen"
        " tuer frapper brûler matar herir quemar matarte matarlo herirte quemarte"
    ),
    "person": "you yourself them him ihnen",
    "person before": "dich euch ihn te vous os lo",
    "owner": "your their his her deine dein deinen eure ton ta tes votre vos tu tus su sus",
    "dear": (
        "house home car family wife husband child children kids mother father face haus auto familie frau mann kind kinder mutter"
        " maison voiture famille femme mari enfants mère casa coche familia mujer marido hijos madre"
    ),
    "other person": "yours they he she dir ihr toi ils elles usted ustedes ellos ellas",
}
TARGETS = {"person", "person before", "owner", "other person"}
#: Two grades double a weight.  An insult's grade comes from its learned weight.
GRADES = range(1, 10)
AIMED, NEGATED, NEGATION_REACH, REPORTED = 1, -4, 3, -2
THREAT_GRADE = GRADES[-1]
#: A threat weighs this many times the lightest clause that makes a document toxic.
THREAT_MARGIN = 1.5
WORD, CLAUSE = re.compile(r"[^\W\d_]+"), re.compile(r"[.!?;:\n]+")

MATCHES = [(kind, grade) for kind in ("insult", "threat") for grade in GRADES]
INSULTS = {match for match in MATCHES if match[0] == "insult"}
ALPHABET = [*CLASSES, "word", *MATCHES]


def regrade(symbol, change: int):
    """An insult or threat of another grade, or a plain word if none is left."""
    if symbol not in MATCHES:
        return symbol
    grade = min(symbol[1] + change, GRADES[-1])
    return (symbol[0], grade) if grade in GRADES else "word"


def threats() -> Transducer:
    """Writes a threat where an intention, a violent verb and a person have met."""
    start, person, intent, both, verb, owner = range(6)

    def step(state, symbol):
        if state == verb and symbol == "person" or state == owner and symbol == "dear" or state == both and symbol == "violent":
            return intent, ("threat", THREAT_GRADE)
        if state == verb and symbol == "owner":
            return owner, symbol
        if symbol == "intent":
            return both if state == person else intent, symbol
        if symbol == "person before":
            return person if state in (start, person) else both, symbol
        if symbol == "violent" and state not in (start, person):
            return verb, symbol
        # "te voy a matar": one word may stand between the intention and the verb.
        return {start: start, person: start, both: both if symbol == "word" else intent}.get(state, intent), symbol

    return transducer(6, ALPHABET, step)


def targets() -> Transducer:
    """Raises insults after a person is named, and adds weight where the person comes later."""
    start, named, insulted = range(3)

    def step(state, symbol):
        if symbol in TARGETS:
            return named, symbol, float(state == insulted)
        if symbol in MATCHES and symbol[0] == "insult":
            return (named, regrade(symbol, AIMED)) if state == named else (insulted, symbol)
        return state, symbol

    return transducer(3, ALPHABET, step)


def negation() -> Transducer:
    """Weakens what stands shortly after a negation; the state counts the words left."""
    def step(state, symbol):
        if symbol == "negation":
            return NEGATION_REACH, symbol
        return max(0, state - 1), regrade(symbol, NEGATED) if state else symbol

    return transducer(NEGATION_REACH + 1, ALPHABET, step)


def reported_speech() -> Transducer:
    """Weakens everything after a verb of speech."""
    return transducer(2, ALPHABET, lambda state, symbol: (
        int(state or symbol == "report"), regrade(symbol, REPORTED) if state else symbol))


def insults(threat: float) -> Transducer:
    """Gives every match its weight; ``threat`` is that of a threat at full strength."""
    def step(_, symbol):
        if symbol not in MATCHES:
            return 0, symbol
        kind, grade = symbol
        return 0, symbol, 2 ** (grade / 2) if kind == "insult" else threat * 2 ** ((grade - THREAT_GRADE) / 2)

    return transducer(1, ALPHABET, step)


def parts(threat: float) -> list[Transducer]:
    return [threats(), targets(), negation(), reported_speech(), insults(threat)]


@cache
def grammar(threat: float) -> Transducer:
    return reduce(compose, parts(threat))


class Lexicon(dict):
    """Symbol of every word seen so far; an insult's is that of its strongest learned part."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned
        self.classes = {word: name for name, words in CLASSES.items() for word in words.split()}

    def __missing__(self, word: str):
        if len(self) > 400_000:
            self.clear()
        get = self.learned.get
        weight = max([get(word, 0.0), *(get(word[:n] + "*", 0.0) for n in BEGINNINGS if len(word) > n)])
        symbol = ("insult", min(max(round(2 * np.log2(weight)), 1), GRADES[-1])) if weight else "word"
        self[word] = found = self.classes.get(word, symbol)
        return found


@dataclass
class ToxicityModel:
    """Learned insults, the weight of a threat and the logistic weights of a document's matched clauses."""

    learned: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, float] = (-4.0, 2.0)

    @property
    def threat(self) -> float:
        intercept, slope = self.weights
        return THREAT_MARGIN * float(np.expm1(min(max(-intercept, 0.1) / slope, 50.0)))

    def describe(self, text: str, lexicon: Lexicon) -> float:
        """Weight of all matched clauses together, on a logarithmic scale."""
        lower = text.lower()
        telling = {w for w in set(WORD.findall(lower)) if lexicon[w] == "violent" or lexicon[w] in INSULTS}
        if not telling:
            return 0.0
        machine = grammar(self.threat)
        clauses = [WORD.findall(c) for c in CLAUSE.split(lower)]
        return float(np.log1p(sum(machine.run(map(lexicon.__getitem__, c))[1] for c in clauses if not telling.isdisjoint(c))))

    def scores(self, texts: pd.Series, lexicon: Lexicon) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        found = np.array([self.describe(t or "", lexicon) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + found * self.weights[1], -50, 50)))

    def score(self, text: Column) -> Column:
        """Toxicity from 0 to 1; a null text counts as empty."""
        lexicon = Lexicon(self.learned)

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts, lexicon))

        return scored(text)


def learn_insults(docs: DataFrame) -> dict[str, float]:
    """Words and beginnings (``word*``) typical of toxic rows in ``docs(text, toxic)``.

    Evidence is the number of different words that a word follows, so that a
    document with many copies has no more say than one.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+")
    pairs = docs.select("toxic", F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before")).alias("p"))
    pairs = pairs.select("toxic", F.explode("p").alias("p")).select("toxic", "p.word", "p.before").where("word <> ''").distinct()
    count = lambda value: F.count(F.when(F.col("toxic") == value, 1))
    each = pairs.groupBy("word").agg(count(1).alias("toxic"), count(0).alias("clean"))
    parts = [F.col("word"), *(F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in BEGINNINGS)]
    parts = each.select(F.explode(F.array_compact(F.array(*parts))).alias("part"), "toxic", "clean")
    counts = parts.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    total = each.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total[0] or not total[1]:
        return {}
    weight = F.log((F.col("toxic") + 0.5) / total[0]) - F.log((F.col("clean") + 0.5) / total[1])
    found = counts.where(F.col("toxic") >= LEAST_CONTEXTS).select("part", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)
    # The sample bounds the number of parts.
    return {r.part: r.weight for r in found.collect()}


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from ``labels(doc_id, toxic)`` whose texts are in ``docs``.

    At most ``SAMPLE_DOCS`` labelled documents are used, drawn by the hash of
    ``doc_id``.  Without labels of both kinds only threats count.  More insults never
    make a document less toxic: without a positive slope the given weights stay.
    """
    some = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    sample = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", "text", "toxic")
    model = ToxicityModel(learn_insults(sample))
    lexicon = Lexicon(model.learned)
    describe = F.pandas_udf(lambda texts: pd.Series([model.describe(t or "", lexicon) for t in texts]), "double")
    found = sample.select("doc_id", "toxic", describe("text").alias("x")).toPandas().sort_values("doc_id")
    toxic = found["toxic"].to_numpy(float)
    if 0 < toxic.sum() < len(toxic):
        intercept, slope = _logistic(np.column_stack([np.ones(len(found)), found["x"]]), toxic).tolist()
        if slope > 0:
            model.weights = intercept, slope
    return model


def _logistic(rows: np.ndarray, hit: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge."""
    weights = np.zeros(rows.shape[1])
    ridge = 1e-3 * np.eye(len(weights))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows / len(rows) + ridge
        step = np.linalg.solve(bend, rows.T @ (hit - chance) / len(rows) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
