"""The operators applied to the tables of a folder, each as a function of (spark, root).

The folder holds Parquet tables named ``documents``, ``benchmark``, ``labels`` and ``pages``.
Texts stay in the tables: the results carry ids, counts and digests, by which runs and
corpora can be compared.  Vocabulary files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import bpe, chat, decontaminate, exact_dedup, packing, quality, simhash_dedup, substring_dedup, token_counts, toxicity, warc
from tillflow.llm.labelled import held_out
from tillflow.session import fresh_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many of them repeat earlier passages of 20 words, and what is left."""
    kept = substring_dedup.remove_repeated_passages(table(spark, root, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Formats chats (conv_id, ``turns``) and reads the result back."""
    formatted = chat.format_chats(chats, "conv_id")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chat.read_formatted_chats(formatted, "conv_id").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the one that stays of all with the same text apart from white space."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents")).drop("version")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words stand in passages of ten words of the benchmark, and of which items."""
    found = decontaminate.find_benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"), ["doc_id"], window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["after"] - s["first"])
    return found.select(
        "row.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, vocabulary("word_bpe_49k.json"), decoded_col="decoded").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _scores(scored: DataFrame, folds: int, fold: int) -> DataFrame:
    doc_id = F.col("row.doc_id")
    return scored.select(doc_id, held_out(doc_id, folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the chance that its text is of good quality."""
    docs = table(spark, root, "documents")
    model = quality.train_quality_model(docs, table(spark, root, "labels"), folds=3, fold=1)
    return _scores(quality.score_quality(docs, model, ["doc_id"]), 3, 1)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the chance that its text is toxic."""
    docs = table(spark, root, "documents")
    model = toxicity.train_toxicity_model(docs, table(spark, root, "labels"), folds=5, fold=0)
    return _scores(toxicity.score_toxicity(docs, model, ["doc_id"]), 5, 0)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Writes the pages as archives to a new folder, and lists the records read back from it."""
    folder = fresh_folder(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_totals_after(spark: SparkSession, snapshots: list[DataFrame]) -> DataFrame:
    """Commits snapshots of one corpus in turn to a new rollup, and returns its totals."""
    folder = fresh_folder(spark, "token_totals")
    name = "byte_bpe_50k"
    counter = token_counts.rank_counter(vocabulary(f"{name}.tiktoken"))
    for number, docs in enumerate(snapshots):
        token_counts.commit_snapshot(docs, folder, f"snapshot {number}", name, counter)
    return token_counts.token_totals(spark, folder)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint over three-word shingles, and the group reached over at most two differing bits."""
    return simhash_dedup.near_duplicate_groups(table(spark, root, "documents"), shingle_words=3, radius=2).drop("version")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: its tokens, and its place among sequences of 1024 tokens."""
    ranks, special = packing.vocabulary_files(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    docs = table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.cut_into_pieces(docs, ranks, end_id=2, length=1024, special=special)
    return packing.place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), room=1024)


def _ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the ids that end at each node, from rows sorted by node and id."""
    names = ["node", "ends_sha256"]
    node, digest = None, None
    for batch in batches:
        done = []
        for at, chat in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if at != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(str(chat).encode())
            else:
                digest.update(f",{chat}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()], pa.string())], names=names)


def trie_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Per node of a trie of conversations: its counts, and a digest of the conversations that end there.

    The ids are streamed in order, so that any number of them may end at one node.
    """
    digests = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_ends_digests, "node binary, ends_sha256 string")
    return nodes.join(digests, "node", "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]).drop("node")
