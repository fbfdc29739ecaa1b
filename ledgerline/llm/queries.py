"""Ready-to-run corpus jobs over a folder of tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import archive, bpe, idfiles, language, manifest, neighbours, ngrams, packing, rules, simhash, subwords, webtext, whitening
from ledgerline.llm.common import fold, staged
from ledgerline.session import work_dir


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three documents in four."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    model = language.learn(docs.filter(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.bits")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is kept, with failures weighed by source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    judged = rules.verdicts(docs)
    return judged.select("doc_id", *(f"quality.{m}" for m in (*rules.MEASURES, "base_failed", "kept")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document that it reaches over near-duplicate links."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = staged(docs.select("doc_id", simhash.fingerprints(F.col("text")).alias("print")), "fingerprints")
    grouped = staged(simhash.with_groups(rows), "fingerprint-groups")
    smallest = staged(grouped.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group-names")
    return grouped.join(smallest, "group").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC files written for the purpose."""
    path = work_dir(spark, "archive")
    archive.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    read = archive.read_archive(spark, path)
    digest = F.coalesce(archive.base32_sha1(F.col("payload")), F.col("digest"))
    return read.select(F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", F.col("refers_to").try_cast("long").alias("refers_to"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.when(finite, F.transform(numbers, lambda x: F.floor(x * 64)))
    found = neighbours.nearest(rows.select("vec_id", whole.alias("whole")), F.col("vec_id") % 20 == 0, "vec_id", "whole")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = webtext.extract(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), name="text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _tokenizer(name: str) -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return packing.pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), _tokenizer("byte_bpe_50k.json"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    shared = spark.sparkContext.broadcast(_tokenizer("byte_bpe_50k.json"))

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        encoder = bpe.encoder(shared.value)
        found = []
        for text in texts:
            count, encoded, decoded = 0, hashlib.sha256(), hashlib.sha256()

            def parts() -> Iterator[bytes]:
                nonlocal count
                for ids in encoder.stream(text.as_py()):
                    count += len(ids) // 4
                    encoded.update(ids)
                    yield ids

            for part in bpe.decode_stream(parts(), encoder.vocabulary):
                decoded.update(part.encode())
            found.append((count, encoded.hexdigest(), decoded.hexdigest()))
        counts, ids, texts = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, size and checksum as read back from compressed files of token ids."""
    path = work_dir(spark, "token-files")
    idfiles.write_ids(spark.read.parquet(f"{folder}/documents.parquet"), path, _tokenizer("word_bpe_49k.json"))
    read = idfiles.read_ids(spark, path)
    return read.select(F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a word model learned from four documents in five."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = ngrams.score_documents(docs, fold(F.col("doc_id"), 5) != 1)
    return found.select(F.col("key").alias("doc_id"), (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a hash tree over the corpus, and whether its proof still leads to the root.

    To show that a change is noticed, one document in seven is checked with its length off by one.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def leaf(n_chars: Column) -> Column:
        return manifest.digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(changed & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1)).alias("changed"))
    found = manifest.with_proofs(rows, "leaf", "lang", "doc_id")
    found = found.withColumn("folded_root", manifest.folded(F.coalesce("changed", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a sentence-piece vocabulary and decoded again, as digests of both."""
    shared = spark.sparkContext.broadcast((Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes())

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        encoder = subwords.encoder(shared.value)
        counts, ids, decoded = [], [], []
        for text in texts:
            found = encoder.encode(text.as_py())
            counts.append(len(found) // 4)
            ids.append(hashlib.sha256(found).hexdigest())
            decoded.append(hashlib.sha256(subwords.decode(found, encoder.vocabulary).encode()).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's values on the four leading components of all different vectors, scaled to unit variance."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    rows = whitening.whole_vectors(table, "embedding", 256, "whole")
    model = whitening.fit(rows, "whole")
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    found = whitening.whiten(rows, "whole", model).select("vec_id", F.col("white.deviation").try_cast("bigint").alias("deviation"), F.posexplode("white.values").alias("at", "whitened"))
    shares = F.array(*(F.lit(float(v / model.total) if model.total else None).cast("double") for v in model.values))
    return found.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(model.error).alias("identity_error"))
