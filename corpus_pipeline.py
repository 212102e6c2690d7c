"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept. ``run`` stores each stage's result as Parquet
in the shared folder named by ``spark.checkpoint.dir`` and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.llm.exact_dedup import DigestIndex, deduplicate
from rewardflow.llm.language import UNDETERMINED, identify, learn_languages
from rewardflow.llm.mixing import mix
from rewardflow.llm.ngram_join import similar_documents
from rewardflow.llm.packing import default_tokenizer, pack, token_pieces
from rewardflow.llm.rows import passing_steps, read_corpus, stored
from rewardflow.session import scratch_path


# The id and a hash of the text: it tells apart documents that share an id or have none.
ROW = "struct(doc_id, xxhash64(coalesce(text, '')) AS text_hash) AS row"


def with_row_key(docs: DataFrame) -> DataFrame:
    """What the operators read of a document, with ``row`` as its key."""
    return docs.selectExpr(ROW, "text", "lang", "source")


def packed(docs: DataFrame) -> DataFrame:
    """Each document's ``row`` key and, in ``doc``, all its columns, whatever their names."""
    return docs.selectExpr(ROW, "struct(*) AS doc")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row key is not a ``doc_id`` of ``dropped``.

    The dropped keys are stored first: Spark then knows their size and shuffles no texts if they are few.
    """
    keys = stored(dropped.select(F.col("doc_id").alias("row")).distinct())
    return packed(docs).join(keys, "row", "left_anti").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters. Those in several languages stay, however small the largest share is.

    If no document says its language, nothing can be learned, and all documents with letters stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(with_row_key(docs), model, id_col="row")
    return without(docs, found.where(F.col("lang") == UNDETERMINED))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the copy with the largest id of every text. Rows that repeat both id and text become one."""
    keyed = with_row_key(docs)
    index = DigestIndex(spark, scratch_path(spark, "digest-index"), keyed.schema["row"].dataType.simpleString())
    kept = packed(without(docs, deduplicate(keyed, index, id_col="row").where("NOT kept")))
    repeated = stored(kept.groupBy("row").count().where("count > 1").select("row"))
    single = kept.join(repeated, "row", "left_anti")
    return single.union(kept.join(repeated, "row", "left_semi").dropDuplicates(["row"])).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group that shares four fifths of its five-word sequences.

    One without an id comes before all others. The steps of the comparison take several times the room of the
    texts, so they are deleted as soon as it is known which documents to drop.
    """
    path = scratch_path(spark, "near-copies-dropped")
    with passing_steps(spark):
        similar_documents(with_row_key(docs), n=5, percent=80, id_col="row").where("doc_id <> component_id").select("doc_id").write.parquet(path)
    return without(docs, spark.read.parquet(path))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents, so that the sources' words come near their target shares.

    A document appears as often as the mix takes its words. A last incomplete pass counts as a whole one for
    as large a share of documents as it covers, chosen by a hash of its id and text.
    """
    sized, mixed, _ = mix(with_row_key(docs), id_col="row")
    taken = mixed.groupBy("doc_id").agg(F.sum(F.col("until") - F.col("first")).alias("taken"))
    words = sized.groupBy("doc_id").agg(F.sum("size").alias("size"))
    chance = F.pmod(F.xxhash64(F.lit("pass"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    times = taken.join(words, "doc_id").select(F.col("doc_id").alias("row"), F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("times")).where("times > 0")
    return packed(docs).join(times, "row").select("doc", F.explode(F.expr("sequence(1, times)"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2,048 ids."""
    path = scratch_path(spark, "token-pieces")
    token_pieces(docs, default_tokenizer()).write.parquet(path)
    return pack(spark.read.parquet(path))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
