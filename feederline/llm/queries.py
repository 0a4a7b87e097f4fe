"""The corpus operators over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederline.llm import bpe, contamination, lang_id, line_runs, mixing, quality, ranking, resharding, secrets, shingle_join, spelling, warc, word_model


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their component of texts that share 85 % of their four-word shingles."""
    return shingle_join.similar_classes(_table(spark, root, "documents"), words_per_shingle=4, percent=85)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with sources evened out: each weighs the square root of its size."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def resharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents moved from 16 hashed shards to 24 of equal bytes, moving as little as possible."""
    docs = _table(spark, root, "documents").select(
        "doc_id", "text", resharding.document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = resharding.reshard(docs, resharding.hashed_shard(16), 16, [1] * 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from compressed web archives, equal payloads stored once."""
    folder = warc.archive_folder(spark)
    archives = warc.write_archives(_table(spark, root, "pages"), folder)
    return warc.read_archives(archives, folder).drop("payload", "url")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold passwords, keys, tokens and other random strings."""
    return secrets.find_secrets(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document from rules whose accuracy is estimated from the corpus."""
    return quality.judge_quality(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = lang_id.identify(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy", "accepted")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a word model of the corpus without a seventh of it."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = word_model.fit(docs.where(~held_out))
    found = word_model.score_texts(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without line runs that an earlier document, or its own beginning, has already."""
    return line_runs.remove_repeated_lines(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return contamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def encoded_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of the tokens and of the text they decode to.

    ``tokenizer`` is the vocabulary file; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    encoder = bpe.Encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = bpe.decode_tokens(bpe.encode_texts(_table(spark, root, "documents"), encoder), encoder)
    return found.select("doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words of the corpus with the common word each may be a misspelling of.

    The corpus is mostly well spelt, so one of 97 words loses a letter first.
    """
    return spelling.spelling_variants(_table(spark, root, "documents"), typo_rate=97)


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, by lexical score."""
    return ranking.best_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
