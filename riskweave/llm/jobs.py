"""Jobs over a folder of corpus tables; each takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import (
    byte_pairs,
    exact_copies,
    licences,
    manifest,
    nearest,
    packing,
    quality,
    simhash,
    similar_lines,
    symbol_merges,
    token_files,
    toxicity,
    word_runs,
)
from riskweave.llm.rows import read
from riskweave.session import table_path

#: Id that ends every document in token files and packed sequences.
END_ID = 2
#: Labelled rows whose ``doc_id`` hashes to this remainder are held out.
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
LEAST_QUALITY, LEAST_TOXICITY = 0.7, 0.5


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, remainder: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == remainder


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Known licences that each document is or cites."""
    return licences.scan(read(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical texts, and which document of each stays."""
    return exact_copies.exact_copies(read(spark, root, "documents"))


def token_table(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files and reports what the files hold."""
    path = table_path(spark, "token_files")
    token_files.write_tokens(read(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), END_ID, path)
    return token_files.read_tokens(spark, path).drop("ids")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that stand elsewhere in the corpus."""
    return similar_lines.without_repeats(read(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle_words=4, max_bits=4)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality ranking, learned from labels that aren't held out."""
    return quality.fit(docs, labels.where(~held_out(QUALITY_FOLDS, QUALITY_HELD_OUT)))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity grammar, learned from labels that aren't held out."""
    return toxicity.fit(docs, labels.where(~held_out(TOXICITY_FOLDS, TOXICITY_HELD_OUT)))


def _scored(docs: DataFrame, score, least: float, held) -> DataFrame:
    scores = docs.select("doc_id", held.alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= least).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read(spark, root, "documents")
    model = quality_model(docs, read(spark, root, "labels"))
    return _scored(docs, model.score(F.col("text")), LEAST_QUALITY, held_out(QUALITY_FOLDS, QUALITY_HELD_OUT))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read(spark, root, "documents")
    model = toxicity_model(docs, read(spark, root, "labels"))
    return _scored(docs, model.score(F.col("text")), LEAST_TOXICITY, held_out(TOXICITY_FOLDS, TOXICITY_HELD_OUT))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, root, "embeddings")
    return nearest.search(vectors, vectors.where("vec_id % 50 = 0"), nearest=5)


def byte_pair_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(read(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 1024 tokens."""
    return packing.pack(read(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), END_ID, capacity=1024)


def sentence_piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, begin and end included, and of the text they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = symbol_merges.decode(symbol_merges.encode(read(spark, root, "documents"), model), model)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def longest_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest one, and digests of all runs and of the rest.

    Of runs of equal length the first counts, then the one with the smallest
    period.  A document without runs has nulls for the longest.
    """
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    order = lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))
    found = word_runs.periodic_runs(docs).withColumn("best", F.array_min(F.transform("runs", order)))
    length = -F.col("best.less")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        length.alias("length"),
        "best.period",
        F.floor(1000 * length / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def audited_rows(rows: DataFrame, tree: str, key: str) -> DataFrame:
    """Tests every row as received against the manifest of the rows as sent.

    ``rows`` has the digest of each row as sent in ``leaf`` and as received in
    ``received``, null if it is the same.
    """
    proven = manifest.manifest(rows, tree, key, carry=("received",))
    siblings = F.flatten(F.transform("proof", lambda step: F.array(step["left"], step["right"])))
    folded = manifest.folded(F.coalesce("received", "leaf"), F.col("proof"))
    tested = proven.withColumn("proof_sha256", F.sha2(F.array_join(siblings, ""), 256)).withColumn("folded_root", folded)
    return tested.select(key, "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
