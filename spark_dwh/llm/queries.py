"""Each corpus operator applied to its whole table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_dwh.llm import (byte_bpe, exact_search, merkle, minhash_dedup, mixing, packing, pii, quality_rules, secrets_crf,
                           token_alignment, token_counts, toxicity, wrappers)
from spark_dwh.llm.tables import stored
from spark_dwh.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word runs; the smallest id is kept."""
    return minhash_dedup.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, percent=85)


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str, ranks: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to.

    ``ranks`` is a rank file; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    definition = byte_bpe.tokenizer_definition(byte_bpe.read_ranks(ranks))
    encoded = byte_bpe.encode(read_table(spark, sf_dir, "documents").select("doc_id", "text"), definition)
    counted = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return byte_bpe.decode(counted, definition).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, sources weighing 5, 2, 1."""
    return mixing.mix(read_table(spark, sf_dir, "documents"), [5, 2, 1], 150).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def _listed(spans: str, kinds: list[str], most: int) -> Column:
    """Spans of the first ``most`` kinds as kind:start:end, joined by commas."""
    return F.array_join(F.transform(F.filter(spans, lambda s: s["kind"] < most), lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, kinds)), s["kind"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts per pattern, and all spans with the disclosing terms."""
    found = pii.with_spans(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = {k})) as long)").alias(f"n_{kind}")
              for k, kind in enumerate(pii.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listed("spans", pii.KINDS, len(pii.PATTERNS)), 256).alias("base_sha256"),
                        _listed("spans", pii.KINDS, len(pii.KINDS)).alias("spans"))


def toxic_documents(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score of every document; a third of the documents, by a checksum of the id, is held out of training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out)
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= threshold).cast("int").alias("predicted"))


def unigram_token_counts(spark: SparkSession, sf_dir: str, pieces: str | None = None) -> DataFrame:
    """Unigram tokens of every document; ``pieces`` is a SentencePiece file, by default piece_bpe_32k.model in TOKENIZER_DIR."""
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                     token_counts.read_pieces(pieces))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, on components in 1/1024 steps."""
    vectors = read_table(spark, sf_dir, "embeddings").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))").select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector"))
    return exact_search.top_k(vectors.where("id % 100 = 0"), vectors).select(
        "query_id", "rank", "vec_id", "score")


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, and all spans with those of the trained field."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = secrets_crf.find(docs, secrets_crf.fit(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in secrets_crf.PATTERNS]
    base = F.filter("spans", lambda s: s["kind"] != "crf")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return wrappers.extract(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def tamper_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle manifest of all documents per language, and whether each still proves its place.

    The texts of a third of the documents, by a checksum of the id, are lower-cased after the
    manifest was made: their proofs lead to another root unless the text had no capitals.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    leaves = read_table(spark, sf_dir, "documents").select("doc_id", "lang", merkle.leaf_digest(*fields, "text").alias("leaf"), F.when(
        changed, merkle.leaf_digest(*fields, F.translate("text", capitals, capitals.lower()))).alias("changed"))
    return merkle.manifest(leaves, "lang", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof_sha256"),
        merkle.folded(F.coalesce("changed", "leaf")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def tokenizer_links(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document.

    ``folder`` holds byte_bpe_50k.json and piece_bpe_32k.model; by default the one TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                    token_alignment.read_byte_level(os.path.join(folder, "byte_bpe_50k.json")),
                                    token_alignment.read_pieces(os.path.join(folder, "piece_bpe_32k.model")))
    return token_alignment.score_links(aligned.select(
        "doc_id", *token_alignment.COUNTS, "links",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))).select(
        "doc_id", *token_alignment.COUNTS, "n_best", "count_sum", "groups_sha256")


def training_sequences(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 2,048 tokens.

    ``tokenizer`` is a file of the tokenizers library, by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, sf_dir, "documents").select("doc_id", "text"), packing.read_tokenizer(tokenizer))
    return packing.pack(stored(pieces.drop("ids"), "pieces"))
