"""Keep token totals up to date as a corpus changes, without counting it all again.

Every batch of changes is a folder with two tables:

* ``counts``: signed rows by document.  A new document adds one row; a deleted one adds the
  same row with a minus sign; a changed one takes its old count back and adds the new one.
* ``totals``: the sums of these rows by source, language and tokenizer version.

Totals are additive, so those of the corpus are the sums of a few rows of each batch, and the
documents needn't be read again.  A batch counts from the moment its folder is recorded, in one
commit.  One that is tried again after a crash, or by two jobs at once, counts once, and a batch
that another one overtakes is worked out anew from the state which that one left.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.catalog import publish, published

#: Texts in, token counts out.  Made once in each task by the factory that is passed in.
Counter = Callable[[list[str]], list[int]]

_COUNTS = "doc_id long, source string, lang string, tokenizer string, digest string, sign int, tokens long"
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"

#: How texts are split before byte pairs are merged, for vocabularies kept as ranks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_counter(path: str, split: str = SPLIT) -> Callable[[], Counter]:
    """Counts by a file of byte-pair ranks (base64 token and rank on each line).

    The file is read here, on the driver, so tasks need no copy of it.
    """
    with open(path, "rb") as file:
        lines = file.read().splitlines()

    def make() -> Counter:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encode = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda texts: [len(encode(text)) for text in texts]

    return make


def _committed(spark: SparkSession, batches: Iterable[str], table: str, schema: str) -> DataFrame:
    paths = [f"{batch}/{table}" for batch in batches]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def committed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The signed rows of all committed batches."""
    return _committed(spark, published(spark, f"{folder}/commits")[1].values(), "counts", _COUNTS)


def _summed(rows: DataFrame, documents: str, tokens: str) -> DataFrame:
    return rows.groupBy("source", "lang", "tokenizer").agg(F.expr(f"sum({documents})").alias("documents"), F.expr(f"sum({tokens})").alias("tokens"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens); groups without documents are left out."""
    batches = published(spark, f"{folder}/commits")[1].values()
    return _summed(_committed(spark, batches, "totals", _TOTALS), "documents", "tokens").where("documents != 0")


def _current(counts: DataFrame, tokenizer: str) -> DataFrame:
    """What the folder says now of each document under one tokenizer version."""
    keys = ["doc_id", "source", "lang", "digest", "tokens"]
    live = counts.where(F.col("tokenizer") == tokenizer).groupBy(*keys).agg(F.sum("sign").alias("copies")).where("copies != 0")
    return live.select(*[F.col(k).alias(f"old_{k}") for k in keys], "copies")


def commit_snapshot(docs: DataFrame, folder: str, batch: str, tokenizer: str, make_counter: Callable[[], Counter]) -> bool:
    """Brings the totals of one tokenizer version to ``docs`` (doc_id, text, source, lang).

    Only new and changed texts are counted.  Returns False, and does nothing, if the batch
    is committed already.  Of different batches committed at once, the one that ends last sets the totals.

    A NULL text has no tokens.  NULL ids, sources and languages are values like any
    other.  A row that the snapshot repeats counts as often as it stands there.  Other columns are not read.
    """
    spark = docs.sparkSession
    while True:
        version, batches = published(spark, f"{folder}/commits")
        if batch in batches:
            return False
        path = f"{folder}/{uuid.uuid4().hex}"
        old = _current(_committed(spark, batches.values(), "counts", _COUNTS), tokenizer)
        _changes(docs, old, make_counter).withColumn("tokenizer", F.lit(tokenizer)).write.parquet(f"{path}/counts")
        written = _committed(spark, [path], "counts", _COUNTS)
        _summed(written, "sign", "sign * tokens").coalesce(1).write.parquet(f"{path}/totals")
        if publish(spark, f"{folder}/commits", version, {batch: path}):
            return True


def _changes(docs: DataFrame, old: DataFrame, make_counter: Callable[[], Counter]) -> DataFrame:
    """Signed rows that lead from ``old``, the state by :func:`_current`, to ``docs``."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col("text").cast("string"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    )
    known = old.select(F.col("old_doc_id").alias("id"), F.col("old_digest").alias("known_digest"), F.col("old_tokens").alias("tokens")).distinct()
    counted = texts.join(known, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("known_digest")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = make_counter()
        for part in batches:
            tokens = part.column("tokens").to_pylist()
            missing = [i for i, n in enumerate(tokens) if n is None]
            for at in range(0, len(missing), 256):
                rows = missing[at : at + 256]
                for i, n in zip(rows, count([part.column("text")[i].as_py() or "" for i in rows])):
                    tokens[i] = n
            names = ["doc_id", "source", "lang", "digest"]
            yield pa.RecordBatch.from_arrays([*map(part.column, names), pa.array(tokens, pa.int64())], names=[*names, "tokens"])

    new = (
        counted.select("doc_id", "source", "lang", "text", "digest", "tokens")
        .mapInArrow(run, "doc_id long, source string, lang string, digest string, tokens long")
        .withColumn("sign", F.lit(1))
    )
    back = old.select(*[F.col(f"old_{k}").alias(k) for k in ("doc_id", "source", "lang", "digest", "tokens")], (-F.col("copies")).cast("int").alias("sign"))
    # What didn't change cancels out and isn't written.
    return new.union(back).groupBy("doc_id", "source", "lang", "digest", "tokens").agg(F.sum("sign").cast("int").alias("sign")).where("sign != 0")
