"""Training-text jobs over whole tables: each takes (spark, folder of Parquet tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myceliq.llm import (
    bpe,
    collocations,
    decontaminate,
    fingerprints,
    importance,
    language_id,
    line_dedup,
    merkle,
    pii,
    quality_rules,
    substring_dedup,
    token_counts,
    warc,
)

#: At most about so many labelled documents are read to describe target text.
LABELLED_DOCUMENTS = 20_000
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest doc_id of its group of near duplicates."""
    return fingerprints.near_duplicates(_table(spark, root, "documents"), shingle_words=4, radius=4)


def quality_sample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, log_weight) of the documents kept as good text.

    Labelled good documents are the target, and their share among the labelled ones says how many to keep.
    """
    total, good = labels.agg(F.count("quality"), F.sum("quality")).first()
    if not good:
        return importance.resample(docs, docs.limit(0), 1.0, seed=seed)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(min(1 << 20, LABELLED_DOCUMENTS * (1 << 20) // total))
    chosen = labels.where(part & (F.col("quality") == 1)).select("doc_id").distinct()
    target = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    return importance.resample(docs, target, good / total, seed=seed)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that importance resampling keeps as good text, with their log weights."""
    return quality_sample(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, chosen by a checksum of their id, is held out from training.
    """
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    description = _tokenizer_file("byte_bpe_50k.json", tokenizer_folder).decode()
    decoded = bpe.decode(bpe.encode(_table(spark, root, "documents"), description), description)
    return digests(decoded)


def digests(decoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded and decoded texts."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document and whether it has more tokens than a context of TOKEN_LIMIT."""
    model = _tokenizer_file("piece_bpe_32k.model", tokenizer_folder)
    counts = token_counts.prefix_counts(_table(spark, root, "documents"), model)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document and whether the base and the prose policy keep it."""
    ledger = quality_rules.ledger(_table(spark, root, "documents"))
    measured = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base, prose = quality_rules.fails(quality_rules.BASE), quality_rules.fails(quality_rules.PROSE)
    return ledger.select(*measured, base.alias("base_failed"), (~prose).alias("kept"), "failures")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, normalise these, and describe every page as read back from them."""
    folder = warc.archive_folder(spark)
    archives = warc.write_archives(_table(spark, root, "pages"), f"{folder}/streams")
    records = warc.read_records(warc.normalise_archives(archives, f"{folder}/members"))
    page = [F.substring_index(c, ":", -1).try_cast("long").alias(name) for c, name in (("record_id", "page_id"), ("refers_to", "refers_to"))]
    return records.select(page[0], "payload_bytes", "payload_digest", "record_type", page[1])


def pseudonymised_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    The key is a secret of the data owner: an argument, or PSEUDONYM_KEY in the environment. Without either, a fixed
    key makes results repeatable but not secret.
    """
    return pii.pseudonymised(_table(spark, root, "documents"), key or os.environ.get("PSEUDONYM_KEY", "no secret"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that occur earlier in the corpus, near copies included."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents hold, with the place and similarity of the best match."""
    return decontaminate.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many lie in passages of an earlier document, and a digest of the text without these."""
    cut = substring_dedup.remove_repeats(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "repeats")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the Merkle tree of the table, checked by a trial: each seventh gets a wrong length and must not verify."""
    docs = _table(spark, root, "documents")
    tried = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf, changed = (merkle.row_digest([F.col(c) for c in ("doc_id", "source", "lang")] + [n, F.col("text")]) for n in (F.col("n_chars"), F.col("n_chars") + 1))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tried, changed).alias("changed"))
    proven = merkle.manifest(leaves, "lang", ["doc_id"])
    proof = F.sha2(merkle.siblings(F.col("witness")), 256).alias("proof_sha256")
    result = proven.select("doc_id", "leaf", "subroot", "root", proof, merkle.folded(F.coalesce("changed", "leaf"), F.col("witness")).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, root, "documents"))
